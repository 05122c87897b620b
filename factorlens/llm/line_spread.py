"""Boilerplate lines: those that many distinct sites share.

A HyperLogLog sketch of its sites goes with every distinct line and merges by
aggregation, so a line on every page costs one small sketch for each task.  A
sketch only estimates; lines whose estimate lies near the threshold get an
exact count of distinct sites before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import default_buckets, materialize

#: 2**12 registers: a standard error of about 1.6 %
REGISTERS, ERROR = 12, 0.016


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    """A line's identity: its text without white space at either end."""
    return F.xxhash64(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))


def with_lines(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``line`` is in ``wanted`` (line, n), a written table with the number of rows of each.

    The most frequent lines, four for each task, are looked up where the rows
    are; any other line has at most a quarter of a task's even share of rows,
    so no task gathers the rows of a common line.
    """
    most = wanted.orderBy(F.col("n").desc(), "line").limit(4 * default_buckets(rows.sparkSession))
    rest = wanted.join(F.broadcast(most), "line", "left_anti").select(F.col("line").alias("_dealt"), F.lit(True).alias("_rest"))
    found = rows.join(F.broadcast(most.select("line", F.lit(True).alias("_most"))), "line", "left")
    dealt = F.when(F.col("_most"), F.xxhash64(*rows.columns)).otherwise(F.col("line"))
    found = found.withColumn("_dealt", dealt).join(rest, "_dealt", "left")
    return found.where("_most or _rest").select(*rows.columns)


def widespread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """``line`` keys, from rows (line, site), that occur on ``least_sites`` distinct sites or more, and ``n``, their rows."""
    # six standard errors each way, and one site where that is less
    margin = max(1.0, 6 * ERROR * least_sites)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("sites"), F.count(F.lit(1)).alias("n")
    )
    spread = materialize(spread.where(F.col("sites") >= least_sites - margin), "spread")
    sure = spread.where(F.col("sites") > least_sites + margin).select("line", "n")
    near = spread.where(F.col("sites") <= least_sites + margin).select("line", "n")
    counted = with_lines(lines, near).distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return sure.unionByName(near.join(counted.where(F.col("sites") >= least_sites), "line", "left_semi"))


def drop_boilerplate(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", least_sites: int = 10
) -> DataFrame:
    """Per row: id, text without lines found on ``least_sites`` sites or more, ``n_lines`` and ``n_removed``.

    Lines are compared without white space at their ends; blank lines always
    stay, as do a text's other lines, in order.  A null text stays null, with
    no lines; a null site counts as no site.  Rows that repeat an id each keep
    their own text.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(site_col).cast("string").alias("site"))
    lines = rows.select("site", F.explode(_lines("_text")).alias("_line")).where(F.col("_line").rlike(r"[^\x20\x09-\x0D]"))
    common = widespread_lines(lines.select(_line_key(F.col("_line")).alias("line"), "site"), least_sites)
    common = materialize(common, "lines")
    hit = with_lines(lines_with_ids(rows), common).groupBy("_id").agg(F.collect_set("line").alias("_common"))
    joined = rows.join(hit.withColumnRenamed("_id", "_hit"), F.col("_id").eqNullSafe(F.col("_hit")), "left")
    kept = F.filter(_lines("_text"), lambda x: ~F.coalesce(F.array_contains("_common", _line_key(x)), F.lit(False)))
    n = F.when(F.col("_text").isNull(), 0).otherwise(F.size(_lines("_text")))
    return joined.select(
        F.col("_id").alias(id_col),
        F.when(F.col("_common").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n")).alias(text_col),
        n.cast("bigint").alias("n_lines"),
        F.when(F.col("_common").isNull(), 0).otherwise(n - F.size(kept)).cast("bigint").alias("n_removed"),
    )


def lines_with_ids(rows: DataFrame) -> DataFrame:
    found = rows.select("_id", F.explode(F.array_distinct(_lines("_text"))).alias("_line"))
    return found.where(F.col("_line").rlike(r"[^\x20\x09-\x0D]")).select("_id", _line_key(F.col("_line")).alias("line"))
