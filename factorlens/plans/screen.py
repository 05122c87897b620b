"""The value and quality screen and the analyst overlay.

Universe: each company's latest snapshot joined one-to-one with its latest
statement.  Cheapness is earnings yield (operating profit over enterprise
value), quality is the reported return on capital; both are ranked over the
whole universe with average ranks, their sum is ranked again, and the best
``n`` form the shortlist.  The overlay reads analyst ratings for the
shortlisted companies only, scores them, ranks the score among the kept
rows and adds the composite rank to give the final order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import earnings_yield, enterprise_value, legacy_text_rating, weighted_rating
from ..functions.numbers import nans_to_nulls
from ..operators.latest import latest_snapshot, latest_statement
from ..operators.ranking import average_rank, average_rank_window, group_medians
from ..operators.reshape import ratings_record, ratings_texts
from ..session import materialize
from ..sources.html_cells import extract_tables
from ..sources.pages import DEFAULT_LAYOUT, PageLayout, is_usable, usable_for_urls

SNAPSHOT_FIELDS = ["ticker", "name", "snapshot_ns", "run_id", "sector", "market_cap", "roce"]
STATEMENT_FIELDS = ["ticker", "fiscal_year", "period_idx", "total_liabilities", "cash", "operating_profit"]

SCREEN_COLUMNS = [
    "ticker", "name", "snapshot_ns", "fiscal_year", "market_cap", "total_liabilities", "cash",
    "operating_profit", "roce", "enterprise_value", "earnings_yield", "value_rank", "quality_rank",
    "composite_score", "composite_rank",
]

OVERLAY_COLUMNS = [
    "ticker", "shortlist_pos", "composite_rank", "buy", "overweight", "hold", "underweight", "sell",
    "consensus", "analyst_score", "analyst_rank", "final_score", "final_rank",
]


def joined_latest(snapshots: DataFrame, statements: DataFrame) -> DataFrame:
    """Latest snapshot and latest statement per ticker, inner-joined; NaN as null.

    Only the columns the screen uses are read from storage.
    """
    snap = latest_snapshot(snapshots.select(*SNAPSHOT_FIELDS))
    stmt = latest_statement(statements.select(*STATEMENT_FIELDS))
    return nans_to_nulls(snap.join(stmt, "ticker"))


def with_measures(joined: DataFrame, on_zero: str = "null") -> DataFrame:
    """Adds enterprise_value and earnings_yield."""
    return joined.withColumn("enterprise_value", enterprise_value()).withColumn(
        "earnings_yield", earnings_yield(on_zero=on_zero)
    )


def factor_ranks(universe: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """value_rank and quality_rank (per ``by`` group)."""
    r = average_rank(universe, "earnings_yield", "value_rank", ascending=False, by=by)
    return average_rank(r, "roce", "quality_rank", ascending=False, by=by)


def rank_factors(universe: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """value_rank, quality_rank, composite_score and composite_rank (per ``by`` group)."""
    r = factor_ranks(universe, by)
    # written once: the composite rank counts its values first and then looks them up
    r = materialize(r.withColumn("composite_score", F.col("value_rank") + F.col("quality_rank")), "factor_ranks")
    return average_rank(r, "composite_score", "composite_rank", ascending=True, by=by)


def ranked_universe(
    snapshots: DataFrame,
    statements: DataFrame,
    on_zero: str = "null",
    persist: bool = True,
    keep_ranked: bool = True,
) -> DataFrame:
    """Every joined company with its measures and ranks, before any cut.

    The joined universe is written once to the shared folder, since each of
    the three ranks reads it.  With ``keep_ranked`` the ranked result is
    written too, for callers that read it more than once; a single top-k
    read needs no second copy.
    """
    universe = with_measures(joined_latest(snapshots, statements), on_zero)
    if persist:
        universe = materialize(universe, "universe")
    ranked = rank_factors(universe)
    return materialize(ranked, "ranked") if persist and keep_ranked else ranked


def rank_order() -> list[Column]:
    """Composite rank ascending, unranked last, ties by ticker in code-point order."""
    return [F.col("composite_rank").asc_nulls_last(), F.col("ticker").asc()]


def shortlist(ranked: DataFrame, n: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows by composite rank (nulls last, ties by ticker), with
    shortlist_pos 1..n; a tie at the cut is split by ticker.

    Without groups this is a top-k (each task keeps its own best ``n``).
    With groups, ``row_number() <= n`` per group lets Spark keep each
    group's best ``n`` on every task before the shuffle, so a large group
    never gathers all its rows in one task before the cut.
    """
    if not by:
        top = ranked.orderBy(*rank_order()).limit(n)
        w = Window.partitionBy(F.lit(0)).orderBy(*rank_order())
        return top.withColumn("shortlist_pos", F.row_number().over(w))
    w = Window.partitionBy(*by).orderBy(*rank_order())
    return ranked.withColumn("shortlist_pos", F.row_number().over(w)).where(F.col("shortlist_pos") <= n)


def value_quality_screen(
    snapshots: DataFrame, statements: DataFrame, n: int = 30, on_zero: str = "null"
) -> DataFrame:
    """The shortlist of the ``n`` best companies on cheapness plus quality."""
    ranked = ranked_universe(snapshots, statements, on_zero, keep_ranked=False)
    return shortlist(ranked, n).select(*SCREEN_COLUMNS, "shortlist_pos")


def sector_benchmarks(snapshots: DataFrame, statements: DataFrame, n: int = 30) -> DataFrame:
    """Per sector of the screened companies: how many, how many shortlisted, total value, median yield and return on capital.

    Companies without a sector form one group.
    """
    ranked = ranked_universe(snapshots, statements)
    picks = shortlist(ranked, n).select("ticker", F.lit(True).alias("_picked"))  # at most n rows
    sums = ranked.join(F.broadcast(picks), "ticker", "left").groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_companies"), F.count("_picked").alias("n_shortlisted"), F.sum("market_cap").alias("total_market_cap")
    )
    medians = group_medians(ranked, "sector", ["earnings_yield", "roce"]).withColumnRenamed("sector", "_sector")
    return sums.join(medians, F.col("sector").eqNullSafe(F.col("_sector")), "left").select(
        "sector",
        "n_companies",
        "n_shortlisted",
        "total_market_cap",
        F.col("earnings_yield").alias("median_earnings_yield"),
        F.col("roce").alias("median_roce"),
    )


# ---------------------------------------------------------------------------
# Analyst overlay
# ---------------------------------------------------------------------------


def shortlist_ratings_pages(short: DataFrame, pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Tables of the shortlisted tickers' usable ratings pages: ticker, url and tables.

    The shortlist is bounded by ``n``, so its URL list is broadcast and the
    crawl log is filtered before any page is parsed.
    """
    urls = short.select("ticker", layout.ratings_url(F.col("ticker")).alias("url"))
    own = pages.where(layout.is_ratings_url(F.col("url"))).join(F.broadcast(urls.select("url")), "url", "left_semi")
    usable = usable_for_urls(own, urls).join(F.broadcast(urls), "url")
    return extract_tables(usable, ["ticker", "url"], spread_on="url")


def rate_shortlist(
    short: DataFrame,
    ratings: DataFrame,
    weights: dict[str, int] | None = None,
    legacy_texts: DataFrame | None = None,
) -> DataFrame:
    """Score and re-rank shortlisted companies that have ratings.

    ``ratings`` holds ticker, buy, overweight, hold, underweight, sell and
    consensus.  analyst_rank ranks the score largest first among the kept
    rows; final_score adds the shortlist's own composite_rank (not
    recomputed); final_rank ranks final_score smallest first.  With
    ``legacy_texts`` (ticker, buy, overweight, hold as cell text) the score is
    the old text-repetition rule, ranked as text by code point.
    """
    base = short.select("ticker", "shortlist_pos", "composite_rank")
    j = base.join(ratings, "ticker")
    if legacy_texts is not None:
        texts = legacy_texts.select("ticker", legacy_text_rating().alias("analyst_score"))
        j = j.join(texts, "ticker", "left")
    else:
        j = j.withColumn("analyst_score", weighted_rating(weights))
    # the shortlist holds at most n rows, so the window ranks are bounded
    j = average_rank_window(j, "analyst_score", "analyst_rank", ascending=False)
    j = j.withColumn("final_score", F.col("analyst_rank") + F.col("composite_rank"))
    j = average_rank_window(j, "final_score", "final_rank", ascending=True)
    return j.select(*OVERLAY_COLUMNS)


def analyst_overlay(
    short: DataFrame,
    pages: DataFrame,
    weights: dict[str, int] | None = None,
    legacy: bool = False,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Re-rank the shortlist by analyst rating plus composite rank.

    Ratings pages are read for the shortlisted tickers only.  Shortlisted
    tickers without a usable ratings table drop out and are not replaced.
    ``legacy`` scores with the old text-repetition rule (see
    ``rate_shortlist``).
    """
    rows = shortlist_ratings_pages(short, pages, layout)
    ratings = ratings_record(rows, ["ticker"], layout.ratings_table)
    texts = ratings_texts(rows, ["ticker"], layout.ratings_table) if legacy else None
    return rate_shortlist(short, ratings, weights, texts)


def ratings_losses(short: DataFrame, pages: DataFrame, overlay: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Shortlisted tickers the overlay drops, with the reason.

    no_page: no fetch of the ratings URL; fetch_error: none usable;
    no_ratings_table: the usable page has no ratings table with a Current column.
    """
    lost = short.join(overlay.select("ticker"), "ticker", "left_anti").select(
        "ticker", "shortlist_pos", "composite_rank", layout.ratings_url(F.col("ticker")).alias("url")
    )
    seen = (
        pages.join(F.broadcast(lost.select("url")), "url", "left_semi")
        .select("url", is_usable().alias("_ok"))
        .groupBy("url")
        .agg(F.max("_ok").alias("_any_ok"))
    )
    reason = (
        F.when(F.col("_any_ok").isNull(), "no_page")
        .when(~F.col("_any_ok"), "fetch_error")
        .otherwise("no_ratings_table")
    )
    return lost.join(seen, "url", "left").select("ticker", "shortlist_pos", "composite_rank", "url", reason.alias("reason"))
