"""Approximate average rank with a bounded error.

For universes too large to rank exactly, values are placed into ``k``
buckets cut at approximate quantiles (``approxQuantile``, a one-pass
sketch), buckets are counted exactly, and a value's rank is estimated as its
bucket's offset plus its place inside the bucket (interpolated between the
bucket's smallest and largest value).  A value equal to a cut point gets a
bucket of its own, so a heavily tied value (which the sketch returns as
several equal cuts) gets its exact average rank; any other bucket holds at
most about ``n / k + 2 * rel_error * n`` values, which bounds the error.  Nothing is sorted or joined per value: the
bucket table has at most ``k`` rows and is broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null


def approx_rank(
    df: DataFrame, value: str, out: str, rel_error: float = 0.0001, ascending: bool = False, k: int = 1000
) -> DataFrame:
    """Adds ``out``, an approximate average rank of ``value`` (largest first by default).

    Null and NaN values get a null rank.
    """
    v = "_approx_value"
    base = df.withColumn(v, nan_to_null(F.col(value)))
    probs = [i / k for i in range(1, k)]
    cuts = base.where(F.col(v).isNotNull()).approxQuantile(v, probs, rel_error)
    endless = float("inf")
    cuts = sorted({c + 0.0 for c in cuts if abs(c) < endless}) or [0.0]
    # a binary search gives the number of cuts up to a value
    search = Bucketizer(splits=[-endless, *cuts, endless], inputCol="_double", outputCol="_upto", handleInvalid="keep")
    plain = F.when(F.col(v) == 0, F.lit(0.0)).otherwise(F.col(v).cast("double"))  # no negative zero
    base = search.transform(base.withColumn("_double", plain))
    upto = F.col("_upto").cast("int")
    # values equal to a cut point (heavy ties make several equal cuts) get a
    # bucket of their own, so a tie is never spread across interpolation; so do infinities
    on_cut = F.coalesce(F.get(F.array(*[F.lit(c) for c in cuts]), upto - 1) == F.col("_double"), F.lit(False))
    bucket = (
        F.when(F.col("_double") == endless, F.lit(2 * len(cuts) + 1))
        .when(F.col("_double") == -endless, F.lit(-1))
        .otherwise(upto * 2 - on_cut.cast("int"))
    )
    staged = base.withColumn("_bucket", F.when(F.col(v).isNotNull(), bucket))
    counts = staged.where(F.col("_bucket").isNotNull()).groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(v).alias("_lo"), F.max(v).alias("_hi")
    )
    # at most k rows: one ordered window over them is bounded
    w = Window.partitionBy(F.lit(0)).orderBy("_bucket")
    counts = counts.select(
        "_bucket",
        "_cnt",
        "_lo",
        "_hi",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    middle = F.col("_off") + (F.col("_cnt") + F.lit(1)) / F.lit(2.0)
    spread = F.col("_hi") - F.col("_lo")
    finite = ~F.isnan(spread) & (F.abs(spread) < F.lit(float("inf"))) & (spread > 0)
    # within a bucket of several values, place the value by linear interpolation
    inside = F.col("_off") + F.lit(1) + (F.col(v) - F.col("_lo")) / spread * (F.col("_cnt") - F.lit(1))
    asc_est = F.when(finite, inside).otherwise(middle)
    rank = asc_est if ascending else F.col("_total") + F.lit(1) - asc_est
    return staged.join(F.broadcast(counts), "_bucket", "left").withColumn(out, rank.cast("double")).drop(
        "_bucket", "_cnt", "_lo", "_hi", "_off", "_total", "_double", "_upto", v
    )
