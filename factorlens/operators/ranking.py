"""Tie-aware ranking and positions that scale past one task.

An average rank gives tied values the mean of their positions (10, 20, 20
rank 1, 2.5, 2.5 ascending); nulls and NaN are not ranked.  Spark has no such
window function, and a window ordered over a whole table without a partition
runs in a single task.  ``average_rank`` therefore ranks in a distributed way:

1. count each distinct value (map-side combined, so a value held by a third
   of all rows costs one row after the partial aggregation);
2. range-partition the distinct values into buckets, so every bucket holds a
   contiguous, ordered slice of the values, and write that bucketed table
   once (bucket bounds come from sampling, so they are fixed by writing);
3. within each bucket, a running sum gives how many rows precede each value;
4. the small table of bucket totals gives each bucket's offset;
5. rank = offset + rows before + (count + 1) / 2, joined back on the value.

In the join back, values held by a large share of the rows are looked up from
a small broadcast table, and neither their rows nor those without a value are
shuffled by value, so no task gathers them.

A descending rank is ``m + 1`` minus the ascending one, ``m`` being the number
of ranked rows, which keeps ties exact.  ``by`` columns rank within groups;
buckets may straddle groups, and offsets are taken per group.

``average_rank_window`` is the plain window form for inputs with a proven
small bound (such as a 30-row shortlist).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from ..session import default_buckets, materialize


def _ranked_value(df: DataFrame, value: str) -> Column:
    dtype = df.schema[value].dataType.typeName()
    c = F.col(value)
    return nan_to_null(c) if dtype in ("double", "float") else c


def start_positions(
    keys: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    weight: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``_start`` and ``_total`` to a table of distinct ordered keys.

    ``_start`` is the number of rows (weighted by ``weight``, else 1 each)
    that precede the key within its ``by`` group in ``order``; ``_total`` is
    the group's total weight.  Keys must be distinct within each group.
    """
    spark = keys.sparkSession
    nb = buckets or default_buckets(spark)
    by = list(by)
    w_col = F.col(weight) if weight else F.lit(1).cast("long")
    staged = (
        keys.withColumn("_w", w_col)
        .repartitionByRange(nb, *[F.col(c).asc_nulls_last() for c in by], *order)
        .withColumn("_bucket", F.spark_partition_id())
    )
    # The bucket of a key depends on sampled range bounds, so it must be
    # computed once: both the running sums and the bucket totals read this copy
    # (a recomputation could sample differently), and a lost executor cannot
    # change it either.
    staged = materialize(staged, "rank_buckets")
    before = Window.partitionBy("_bucket", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_before", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    totals = staged.groupBy(*by, "_bucket").agg(F.sum("_w").alias("_bt"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    totals = totals.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bt").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bt").over(group).alias("_total"),
    )
    return (
        staged.join(totals, [*by, "_bucket"])
        .withColumn("_start", F.col("_off") + F.col("_before"))
        .drop("_off", "_before", "_bucket", "_w")
    )


def _with_ranks(base: DataFrame, ranks: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """``base`` with ``out`` looked up by ``keys``; frequent and missing values are spread over all tasks."""
    # a value is frequent if a quarter of a task's even share of rows has it, so
    # at most four values for each task (and group) are broadcast
    share = 4 * default_buckets(base.sparkSession)
    frequent = ranks.where(F.col("_n") * share > F.col("_total"))
    hot = frequent.select(*[F.col(k).alias(f"_h{i}") for i, k in enumerate(keys)], F.col(out).alias("_hot"))
    rest = ranks.where(F.col("_n") * share <= F.col("_total")).select(*keys, F.lit(0).cast("long").alias("_spread"), out)
    match = [F.col(k).eqNullSafe(F.col(f"_h{i}")) for i, k in enumerate(keys)]
    looked_up = base.join(F.broadcast(hot), match, "left").drop(*[f"_h{i}" for i in range(len(keys))])
    settled = F.col("_hot").isNotNull() | F.col(value).isNull()
    row = F.shiftrightunsigned(F.xxhash64(*base.columns), 2) + 1
    looked_up = looked_up.withColumn("_spread", F.when(settled, row).otherwise(F.lit(0)))
    joined = looked_up.join(rest, [*keys, "_spread"], "left").withColumn(out, F.coalesce("_hot", out))
    return joined.select(*base.columns, out)


def average_rank(
    df: DataFrame,
    value: str,
    out: str,
    ascending: bool = True,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``out``, the average rank of ``value`` (1 = first), ties sharing the mean.

    Null and NaN values get a null rank and take no position.  Works for any
    orderable type (numbers, strings compared by code point).  ``by`` ranks
    within each group.
    """
    by = list(by)
    rv = "_rank_value"
    base = df.withColumn(rv, _ranked_value(df, value))
    counts = base.where(F.col(rv).isNotNull()).groupBy(*by, rv).agg(F.count(F.lit(1)).alias("_n"))
    pos = start_positions(counts, [F.col(rv).asc()], by=by, weight="_n", buckets=buckets)
    asc_rank = F.col("_start") + (F.col("_n") + F.lit(1)) / F.lit(2.0)
    rank = asc_rank if ascending else F.col("_total") + F.lit(1) - asc_rank
    ranks = pos.select(*by, rv, rank.cast("double").alias(out), "_n", "_total")
    return _with_ranks(base.drop(out), ranks, [*by, rv], rv, out).drop(rv)


def average_rank_window(
    df: DataFrame, value: str, out: str, ascending: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Window form of ``average_rank`` for inputs of a proven small size.

    With the default RANGE frame, ``count`` over the ordered window counts the
    rows up to the last tie, so (rank + count) / 2 is the mean position.
    Without ``by`` this runs in one task: use it only on bounded inputs.
    """
    rv = "_rank_value"
    base = df.withColumn(rv, _ranked_value(df, value))
    order = F.col(rv).asc_nulls_last() if ascending else F.col(rv).desc_nulls_last()
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(order)
    r = (F.rank().over(w) + F.count(F.lit(1)).over(w)) / F.lit(2.0)
    return base.withColumn(out, F.when(F.col(rv).isNotNull(), r)).drop(rv)


def group_medians(df: DataFrame, by: str, values: Sequence[str]) -> DataFrame:
    """One row per ``by`` value, null included, with the exact median of each of ``values`` under its own name.

    The median is the middle value or the mean of the two middle ones; null and
    NaN are left out; a group without any value has no row.  The middle is found
    from counts of distinct values, so no task holds a whole group.
    """
    long = df.select(by, F.inline(F.array(*[F.struct(F.lit(v).alias("_of"), _ranked_value(df, v).alias("_value")) for v in values])))
    counts = long.where(F.col("_value").isNotNull()).groupBy("_of", by, "_value").agg(F.count(F.lit(1)).alias("_n"))
    # a group is known by its text form, since a null does not join
    counts = counts.withColumn("_group", F.to_json(F.struct("_of", by)))
    pos = start_positions(counts, [F.col("_value").asc()], by=["_group"], weight="_n")

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_start") <= position) & (position < F.col("_start") + F.col("_n")), F.col("_value")))

    middle = pos.groupBy(by, "_of").agg(((at(F.expr("(_total - 1) div 2")) + at(F.expr("_total div 2"))) / 2).alias("_median"))
    return middle.groupBy(by).agg(*[F.max(F.when(F.col("_of") == v, F.col("_median"))).alias(v) for v in values])


_DIRECTIONS = {
    "asc": lambda c: c.asc_nulls_first(),
    "asc_nulls_last": lambda c: c.asc_nulls_last(),
    "desc": lambda c: c.desc_nulls_last(),
    "desc_nulls_first": lambda c: c.desc_nulls_first(),
}


def ordered_positions(
    df: DataFrame,
    order: Sequence[tuple[str, str]],
    out: str,
    by: Sequence[str] = (),
    base: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``out``, each row's position in ``order`` (from ``base``), per ``by`` group.

    ``order`` lists ``(column, direction)`` pairs, direction being one of
    ``asc`` (nulls first), ``asc_nulls_last``, ``desc`` (nulls last) or
    ``desc_nulls_first``.  Rows equal in every order column take consecutive
    positions in no particular order among themselves.  The numbering comes
    from per-bucket counts, never from moving the whole table into one task.
    """
    by = list(by)
    names = [c for c, _ in order]
    order_cols = [_DIRECTIONS[d](F.col(c)) for c, d in order]
    counts = df.groupBy(*by, *names).agg(F.count(F.lit(1)).alias("_n"))
    keys = [*by, *names]
    starts = start_positions(counts, order_cols, by=by, weight="_n", buckets=buckets)
    pos = starts.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(keys)], "_start")
    # order keys may be null (unranked rows), so match them null-safely
    cond = [F.col(k).eqNullSafe(F.col(f"_p{i}")) for i, k in enumerate(keys)]
    tie = Window.partitionBy(*keys).orderBy(F.lit(0))
    return (
        df.join(pos, cond, "left")
        .drop(*[f"_p{i}" for i in range(len(keys))])
        .withColumn(out, (F.col("_start") + F.row_number().over(tie) - F.lit(1) + F.lit(base)).cast("int"))
        .drop("_start")
    )
