"""Reading the screen history across runs.

Each screen run appends one row per published company.  Comparing a
company's final rank with its rank in the previous run that published it
shows which names are climbing or falling out of favour.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from ..operators.ranking import average_rank
from ..operators.reshape import ratings_periods
from ..schemas import CURRENT_PERIOD_LABEL, DEFAULT_RATING_WEIGHTS
from ..session import default_buckets, materialize


def rank_changes(history: DataFrame) -> DataFrame:
    """Per ticker and run: final_rank, the previous run's final_rank and the change.

    Exact repeats of a run are counted once.  Runs are ordered by their
    newest snapshot stamp, then run id; rank_change is final_rank minus the
    previous final_rank (negative is an improvement), null when either is.
    A company appears once per run, so each window holds one row per run.
    """
    rows = history.select("ticker", "run_id", "snapshot_ns", nan_to_null("final_rank").alias("final_rank")).distinct()
    run_time = rows.groupBy("run_id").agg(F.max("snapshot_ns").alias("run_ns"))
    rows = rows.join(run_time, "run_id")
    w = Window.partitionBy("ticker").orderBy("run_ns", "run_id")
    return rows.select(
        "ticker",
        "run_id",
        "run_ns",
        "final_rank",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("final_rank").over(w).alias("prev_final_rank"),
    ).withColumn("rank_change", F.col("final_rank") - F.col("prev_final_rank"))


#: columns of a ratings table, oldest first
RATING_PERIODS = [("3 Months Ago", "then"), ("1 Month Ago", "between"), (CURRENT_PERIOD_LABEL, "now")]


def analyst_revisions(ratings_pages: DataFrame, table: int, weights: Mapping[str, int] = DEFAULT_RATING_WEIGHTS) -> DataFrame:
    """Per company with current ratings: its analyst score three months and a month ago and now, and the rank of the change.

    A score is null when a count of its period is missing.  The largest rise
    ranks first, equal ones share their mean position.
    """
    rated = ratings_periods(ratings_pages, ["ticker"], table, RATING_PERIODS)

    def score(period: str) -> Column:
        return reduce(add, [F.col(f"{period}.{name}") * F.lit(weight) for name, weight in weights.items()])

    scores = rated.select(
        "ticker",
        score("then").alias("score_3m"),
        score("between").alias("score_1m"),
        score("now").alias("score_now"),
        F.col("then.consensus").alias("consensus_3m"),
        F.col("now.consensus").alias("consensus_now"),
    ).withColumn("score_change", F.col("score_now") - F.col("score_3m"))
    # written once: the rank counts its values first and then looks them up
    return average_rank(materialize(scores, "analyst_scores"), "score_change", "change_rank", ascending=False)


NS_PER_DAY = 86_400 * 10**9


def snapshot_staleness(members: DataFrame, snapshots: DataFrame, stale_days: float = 30.0) -> DataFrame:
    """Per index member: its newest snapshot stamp and how far it lags the newest stamp of all.

    days_behind is null for a member without any snapshot (the screen cannot
    rank it at all); stale is true when it lags by more than ``stale_days``
    or has no snapshot.  The overall newest stamp is one row, joined on a
    constant key as a broadcast.
    """
    latest = snapshots.groupBy("ticker").agg(F.max("snapshot_ns").alias("latest_ns"))
    newest = snapshots.agg(F.max("snapshot_ns").alias("_newest")).withColumn("_k", F.lit(1))
    j = members.select("ticker", "index_name").join(latest, "ticker", "left").withColumn("_k", F.lit(1))
    j = j.join(F.broadcast(newest), "_k", "left")
    days = (F.col("_newest") - F.col("latest_ns")).cast("double") / F.lit(float(NS_PER_DAY))
    return j.select(
        "ticker",
        "index_name",
        "latest_ns",
        days.alias("days_behind"),
        F.coalesce(days > F.lit(stale_days), F.lit(True)).alias("stale"),
    )


#: reported figures that change when a company reports, not with its share price
REPORTED_FIGURES = (
    "shares_in_issue", "dividends_per_share", "dividend_cover", "nav_per_share", "earnings_per_share", "net_gearing", "gross_gearing",
    "debt_ratio", "debt_to_equity", "assets_to_equity", "cash_to_equity", "roce", "eps_growth", "dps_growth",
)


def figure_timeline(snapshots: DataFrame, figures: Sequence[str] = REPORTED_FIGURES) -> DataFrame:
    """Per ticker and figure, the unbroken stretches of equal values in order of time, numbered from 1.

    Copies of a snapshot count once; null and NaN are left out.  The history is
    cut into pieces of time first, and each piece gives its own stretches, so a
    company that was looked at very often never lies in one task; then
    stretches that go on across a cut are joined.
    """
    keys = ["ticker", "snapshot_ns", "run_id"]
    rows = snapshots.select(*keys, *figures).dropDuplicates(keys)
    pieces = rows.repartitionByRange(default_buckets(snapshots.sparkSession), *keys).withColumn("_piece", F.spark_partition_id())
    pieces = materialize(pieces, "snapshot_pieces")  # the cuts come from sampling, so they are fixed by writing
    told = F.inline(F.array(*[F.struct(F.lit(f).alias("figure"), (F.col(f) + F.lit(0.0)).alias("value")) for f in figures]))
    values = pieces.select(*keys, "_piece", told).where(F.col("value").isNotNull() & ~F.isnan("value"))

    def stretches(rows: DataFrame, within: Sequence[str], order: Sequence[str]) -> DataFrame:
        """Numbers the stretches of equal neighbours in each group."""
        w = Window.partitionBy(*within).orderBy(*order)
        new = F.when(F.lag("value").over(w) == F.col("value"), 0).otherwise(1)
        return rows.withColumn("_new", new).withColumn("span_no", F.sum("_new").over(w).cast("int"))

    of_piece = ["_piece", "ticker", "figure"]
    parts = stretches(values, of_piece, ["snapshot_ns", "run_id"]).groupBy(*of_piece, F.col("span_no").alias("_part")).agg(
        F.min("value").alias("value"), F.min("snapshot_ns").alias("first_ns"), F.max("snapshot_ns").alias("last_ns"), F.count("value").alias("n")
    )
    return stretches(parts, ["ticker", "figure"], ["_piece", "_part"]).groupBy("ticker", "figure", "span_no").agg(
        F.min("value").alias("value"), F.min("first_ns").alias("first_ns"), F.max("last_ns").alias("last_ns"), F.sum("n").alias("n_snapshots")
    )
