"""What happened to share prices after a screen, and what the screen would have picked in the past.

Prices are the snapshots with a finite share price above zero.  The price at
an instant is the newest one up to it.  To find it for many instants, each
price is first dealt to the next instant after it and only the newest of each
deal is kept, so a company with very many snapshots costs one row per instant
and task, and no window runs over its whole history.  What was known of a company
at each of many dates is found in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_reporting_date
from ..functions.numbers import nans_to_nulls
from ..operators.latest import latest_snapshot, latest_statement
from ..session import materialize
from .history import NS_PER_DAY
from .screen import SNAPSHOT_FIELDS, STATEMENT_FIELDS, factor_ranks, rank_factors, shortlist, with_measures


def share_prices(snapshots: DataFrame) -> DataFrame:
    """Snapshots with a usable share price: ticker, snapshot_ns, run_id, share_price."""
    p = F.col("share_price")
    usable = (p > 0) & ~F.isnan(p) & (p != F.lit(float("inf")))
    return snapshots.select("ticker", "snapshot_ns", "run_id", "share_price").where(usable)


def _newest_before_each(prices: DataFrame, next_instant: Column) -> DataFrame:
    """Per ticker, ``closes``: the newest price before each of the instants that ``next_instant`` deals prices to."""
    price = F.struct("snapshot_ns", "run_id", "share_price")
    newest = prices.groupBy("ticker", next_instant.alias("_next")).agg(F.max(price).alias("_price"))
    return newest.groupBy("ticker").agg(F.collect_list("_price").alias("closes"))


def track_record(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per published run and company: its share price then and now, the growth, and the full days between.

    Repeated rows of a run count once.  ``latest_price`` is null unless it is
    newer than the screen.
    """
    screens = history.select("run_id", "ticker", "snapshot_ns", "final_rank").dropDuplicates(["run_id", "ticker"])
    stamps = screens.groupBy("ticker").agg(F.collect_set("snapshot_ns").alias("_stamps"))  # one for each run at most
    prices = share_prices(snapshots).join(stamps, "ticker")
    following = F.array_min(F.filter("_stamps", lambda s: s >= F.col("snapshot_ns")))
    rows = screens.join(_newest_before_each(prices, following), "ticker", "left")
    entry = F.array_max(F.filter("closes", lambda c: c["snapshot_ns"] <= F.col("snapshot_ns")))
    latest = F.array_max("closes")
    rows = rows.withColumns({"_entry": entry, "_latest": F.when(latest["snapshot_ns"] > F.col("snapshot_ns"), latest)})
    days = F.expr(f"(_latest.snapshot_ns - snapshot_ns) div {NS_PER_DAY}")
    return rows.select(
        "run_id",
        "ticker",
        "snapshot_ns",
        "final_rank",
        F.col("_entry.share_price").alias("entry_price"),
        F.col("_latest.share_price").alias("latest_price"),
        (F.col("_latest.share_price") / F.col("_entry.share_price")).alias("growth"),
        days.alias("days_held"),
    )


def _ns(day: Column) -> Column:
    return F.unix_micros(day.cast("timestamp")) * 1000


def _days(dates: Sequence[str]) -> Column:
    return F.array(*[F.to_date(F.lit(d)) for d in dates])


def known_companies(snapshots: DataFrame, statements: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Per date (``as_of``) and ticker: the newest snapshot and statement known before the date, with the screen's measures.

    Snapshots stamped and statements reported from the date on are not seen,
    nor are statements without a readable reporting date.
    """
    days = _days(dates)

    def newest(rows: DataFrame, known: Callable[[Column], Column], latest: Callable[..., DataFrame]) -> DataFrame:
        # only the newest row between two dates can be the newest one known at a later date
        first = F.array_min(F.filter(days, known))
        dealt = latest(rows.withColumn("as_of", first).where(F.col("as_of").isNotNull()), "as_of", "ticker")
        since = F.filter(days, lambda d: d >= F.col("as_of"))
        return latest(dealt.withColumn("as_of", F.explode(since)), "as_of", "ticker")

    snaps = newest(snapshots.select(*SNAPSHOT_FIELDS), lambda d: F.col("snapshot_ns") < _ns(d), latest_snapshot)
    dated = statements.select(*STATEMENT_FIELDS, parse_reporting_date("reporting_date").alias("_reported"))
    stmts = newest(dated, lambda d: F.col("_reported") < d, latest_statement).drop("_reported")
    return with_measures(nans_to_nulls(snaps.join(stmts, ["as_of", "ticker"])))


def with_growth(rows: DataFrame, snapshots: DataFrame, dates: Sequence[str], months: Mapping[str, int]) -> DataFrame:
    """Adds the ``share_price`` before each row's ``as_of`` and, per name in ``months``, its growth over so many months.

    A company without a price before the date, or without a newer one within
    the months, has no growth.
    """
    starts = [F.to_date(F.lit(d)) for d in dates]
    instants = F.array_distinct(F.array(*[_ns(F.add_months(d, m)) for d in starts for m in (0, *months.values())]))
    following = F.array_min(F.filter(instants, lambda i: i > F.col("snapshot_ns")))
    closes = _newest_before_each(share_prices(snapshots), following)

    def price(months_on: int) -> Column:
        before = _ns(F.add_months("as_of", months_on))
        return F.array_max(F.filter("closes", lambda c: c["snapshot_ns"] < before))

    def growth(months_on: int) -> Column:
        later = price(months_on)
        return F.when(later["snapshot_ns"] >= _ns(F.col("as_of")), later["share_price"] / F.col("share_price"))

    priced = rows.join(closes, "ticker", "left").withColumn("share_price", price(0)["share_price"])
    return priced.withColumns({name: growth(m) for name, m in months.items()}).drop("closes")


def backtest(snapshots: DataFrame, statements: DataFrame, dates: Sequence[str], months: int = 6, n: int = 30) -> DataFrame:
    """Per date: mean growth of the then shortlist's share prices over the next months, beside that of all companies.

    All dates are screened in one pass, ranked date by date.
    """
    universe = materialize(known_companies(snapshots, statements, dates), "universe_by_date")
    ranked = rank_factors(universe, by=["as_of"]).select("as_of", "ticker", "composite_rank")
    picks = shortlist(ranked, n, by=["as_of"]).select("as_of", "ticker", F.lit(True).alias("_picked"))
    rows = with_growth(universe.select("as_of", "ticker"), snapshots, dates, {"growth": months})
    rows = rows.join(F.broadcast(picks), ["as_of", "ticker"], "left")
    picked = F.when(F.col("_picked"), F.col("growth"))
    found = rows.groupBy("as_of").agg(
        F.count("_picked").alias("n_picks"),
        F.count(picked).alias("n_priced"),
        F.avg(picked).alias("pick_growth"),
        F.count("growth").alias("n_universe"),
        F.avg("growth").alias("universe_growth"),
    )
    asked = snapshots.sparkSession.range(1).select(F.explode(_days(dates)).alias("as_of"))
    return asked.join(found, "as_of", "left").fillna(0, ["n_picks", "n_priced", "n_universe"])


PANEL_COLUMNS = [
    "as_of", "ticker", "snapshot_ns", "fiscal_year", "market_cap", "roce", "enterprise_value", "earnings_yield",
    "value_rank", "quality_rank", "composite_rank", "share_price",
]


def panel(snapshots: DataFrame, statements: DataFrame, dates: Sequence[str], months: Sequence[int] = (6, 12)) -> DataFrame:
    """Per date and company: the screen's figures and ranks as known then, and the share price's growth afterwards.

    ``growth_<m>m`` is null where the ``m`` months end after the last date.
    """
    universe = materialize(known_companies(snapshots, statements, dates), "universe_by_date")
    names = {f"growth_{m}m": m for m in months}
    rows = with_growth(rank_factors(universe, by=["as_of"]), snapshots, dates, names)
    last = F.array_max(_days(dates))
    over = [F.when(F.add_months("as_of", m) <= last, F.col(name)).alias(name) for name, m in names.items()]
    return rows.select(*PANEL_COLUMNS, *over)


def settings_sweep(
    snapshots: DataFrame,
    statements: DataFrame,
    dates: Sequence[str],
    sizes: Sequence[int],
    value_weights: Sequence[float],
    months: int = 6,
) -> DataFrame:
    """Per shortlist size and weight of cheapness against quality: how the picks of past dates would have done.

    A company's score is its value rank times the weight plus its quality rank
    times the rest; without either rank it comes last.  Growth is averaged over
    the dates on which a pick has one; ``universe_growth`` is that of all
    companies on the same dates.  ``mean_replaced`` counts the picks that were
    not picks on the date before, null for a single date.
    """
    dates = sorted(set(dates))
    setting = ["shortlist_size", "value_weight"]
    universe = materialize(known_companies(snapshots, statements, dates), "universe_by_date")
    rows = with_growth(factor_ranks(universe, by=["as_of"]), snapshots, dates, {"growth": months})
    rows = materialize(rows.select("as_of", "ticker", "value_rank", "quality_rank", "growth"), "growth_by_date")

    weights, lengths = F.array(*[F.lit(float(w)) for w in value_weights]), F.array(*[F.lit(int(n)) for n in sizes])
    w = F.col("value_weight")
    scored = rows.withColumn("value_weight", F.explode(weights)).withColumn("_score", w * F.col("value_rank") + (1 - w) * F.col("quality_rank"))
    best = Window.partitionBy("as_of", "value_weight").orderBy(F.col("_score").asc_nulls_last(), "ticker")
    top = scored.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= max(sizes))
    picks = top.withColumn("shortlist_size", F.explode(F.filter(lengths, lambda n: n >= F.col("_place"))))

    nth = F.array_position(_days(dates), F.col("as_of"))
    held = F.lag("_nth").over(Window.partitionBy(*setting, "ticker").orderBy("_nth"))
    picks = picks.withColumn("_nth", nth).withColumn("_new", (F.col("_nth") > 1) & ~held.eqNullSafe(F.col("_nth") - 1))
    by_date = picks.groupBy(*setting, "as_of").agg(F.avg("growth").alias("_growth"), F.count_if("_new").alias("_new"))
    everyone = rows.groupBy("as_of").agg(F.avg("growth").alias("_everyone"))  # one row a date
    found = by_date.join(F.broadcast(everyone), "as_of").groupBy(*setting).agg(
        F.count("_growth").alias("n_dates"),
        F.avg("_growth").alias("mean_growth"),
        F.min("_growth").alias("worst_growth"),
        F.avg(F.when(F.col("_growth").isNotNull(), F.col("_everyone"))).alias("universe_growth"),
        F.sum("_new").alias("_replaced"),
    )
    tried = snapshots.sparkSession.range(1).select(F.explode(lengths).alias("shortlist_size"), F.lit(weights).alias("_weights"))
    tried = tried.select("shortlist_size", F.explode("_weights").alias("value_weight"))
    replaced = F.col("_replaced") / F.lit(len(dates) - 1) if len(dates) > 1 else F.lit(None).cast("double")
    return tried.join(found, setting, "left").fillna(0, ["n_dates", "_replaced"]).withColumn("mean_replaced", replaced).drop("_replaced")
