"""Publishing a screen run, the whole refresh, and catching up on missed ones.

A screen run ranks the stored tables, shortlists, overlays analyst ratings,
then writes a wide tab-separated report (overwritten) and appends thirteen
columns to the screen history under a run id.  Each run has its own folder in
the history, so a run that stops part way and is started again with the same
id ends with the same report, history and rows as one clean run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.columns import drop_empty_rows
from ..schemas import MEMBERSHIP_SCHEMA, RATING_BUCKETS, REJECT_SCHEMA, SCREEN_HISTORY_COLUMNS, SNAPSHOT_SCHEMA
from ..session import materialize
from ..sources.pages import DEFAULT_LAYOUT, PageLayout
from ..sources.sinks import write_tsv
from ..store import Store
from . import ingest, screen

HISTORY_FIELDS = [n for n, _ in SCREEN_HISTORY_COLUMNS]

#: rows of the analyst overlay, kept for every screen run
RESULT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("ticker", T.StringType()), T.StructField("shortlist_pos", T.IntegerType())]
    + [T.StructField("composite_rank", T.DoubleType())]
    + [T.StructField(name, T.IntegerType()) for _, name in RATING_BUCKETS]
    + [T.StructField("consensus", T.StringType()), T.StructField("analyst_score", T.IntegerType())]
    + [T.StructField(name, T.DoubleType()) for name in ("analyst_rank", "final_score", "final_rank")]
)


def final_rows(overlay: DataFrame, short: DataFrame) -> DataFrame:
    """Overlay rows with the screen's columns of the same tickers (the wide report)."""
    extra = [c for c in short.columns if c not in overlay.columns]
    return overlay.join(short.select("ticker", *extra), "ticker")


def history_rows(final: DataFrame, run_id: str) -> DataFrame:
    """The thirteen history columns plus run_id; all-null rows are not written."""
    rows = final.select(*[F.col(c) for c in HISTORY_FIELDS if c != "run_id"]).withColumn("run_id", F.lit(run_id))
    return drop_empty_rows(rows.drop("run_id")).withColumn("run_id", F.lit(run_id))


def report_rows(final: DataFrame) -> DataFrame:
    """The report: a leading unnamed 0-based ordinal, rows by final_rank.

    The report holds the shortlist's survivors only (at most ``n`` rows), so
    one ordered window is bounded.
    """
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("final_rank").asc_nulls_last(), F.col("ticker"))
    ordinal = (F.row_number().over(w) - 1).alias("")
    return final.select(ordinal, *final.columns)


def publish_screen(final: DataFrame, store: Store, run_id: str) -> None:
    """Overwrite the report and append this run to the history (replacing a rerun)."""
    write_tsv(report_rows(final), store.path("screen_report"), single_file=True)
    store.append("screen_history", history_rows(final, run_id), run_id)


@dataclass
class ScreenRun:
    """The frames of one screen run: ranked universe, shortlist, overlay, losses and report rows."""

    ranked: DataFrame
    shortlist: DataFrame
    overlay: DataFrame
    losses: DataFrame
    final: DataFrame


def run_screen(
    snapshots: DataFrame,
    statements: DataFrame,
    pages: DataFrame,
    n: int = 30,
    weights: dict[str, int] | None = None,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> ScreenRun:
    """Rank, shortlist, read the shortlist's ratings and re-rank (nothing written yet)."""
    # the ranked universe is read once, by the top-n cut
    ranked = screen.ranked_universe(snapshots, statements, keep_ranked=False)
    short = materialize(screen.shortlist(ranked, n), "shortlist")
    overlay = materialize(screen.analyst_overlay(short, pages, weights, layout=layout), "overlay")
    losses = screen.ratings_losses(short, pages, overlay, layout)
    return ScreenRun(ranked, short, overlay, losses, final_rows(overlay, short))


def ratings_rejects(losses: DataFrame) -> DataFrame:
    """Shortlist losses as reject rows of the ratings stage."""
    return losses.select(F.lit("ratings").alias("stage"), "ticker", "url", "reason")


def full_refresh(
    store: Store,
    sources: DataFrame,
    pages: DataFrame,
    snapshot_run_id: str,
    screen_run_id: str,
    n: int = 30,
    weights: dict[str, int] | None = None,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Membership, then statements and a snapshot run, then the screen over what is stored by then.

    Every step writes its tables and its rejects before it is marked as
    finished, so a refresh that was stopped goes on with the first unfinished
    step when it is started again with the same run ids, and one that is done
    only returns its rows.  An empty membership or statement result keeps the
    stored table, which later steps then use.
    """

    def step(name: str, work: Callable[[], DataFrame]) -> None:
        """Do the work of a step and keep the rejects it returns, unless an earlier try finished it."""
        if not store.finished(f"{screen_run_id}.{name}"):
            rejects = work().select(*[F.col(f.name).cast(f.dataType) for f in REJECT_SCHEMA.fields])
            store.append("rejects", rejects, f"{screen_run_id}.{name}")
            store.finish(f"{screen_run_id}.{name}")

    def company_pages() -> ingest.CompanyPages:
        return ingest.company_pages(store.table("membership", MEMBERSHIP_SCHEMA), pages, layout, store.page_tables)

    def membership() -> DataFrame:
        tables = ingest.source_tables(sources, pages, "constituents_url", store.page_tables)
        store.replace("membership", ingest.index_membership(tables, layout))
        return ingest.source_rejects(sources, pages, tables, layout)

    def statements() -> DataFrame:
        rows, rejects = ingest.statement_history(company_pages())
        store.replace("balance_history", rows)
        return rejects

    def snapshot() -> DataFrame:
        figures = ingest.source_tables(sources, pages, "fundamentals_url", store.page_tables)
        rows, rejects = ingest.fundamentals_snapshot(figures, company_pages(), snapshot_run_id)
        store.append("fund_snapshots", rows.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMA.fields]), snapshot_run_id)
        return rejects

    def screening() -> DataFrame:
        run = run_screen(store.history("fund_snapshots", SNAPSHOT_SCHEMA), store.table("balance_history"), pages, n, weights, layout)
        publish_screen(run.final, store, screen_run_id)
        store.append("screen_results", run.overlay, screen_run_id)
        return ratings_rejects(run.losses)

    for name, work in (("membership", membership), ("statements", statements), ("snapshot", snapshot), ("ratings", screening)):
        step(name, work)
    return store.run("screen_results", screen_run_id, RESULT_SCHEMA)


def refresh_backfill(
    store: Store, sources: DataFrame, pages: DataFrame, days: Sequence[str], snapshot_prefix: str = "week-", screen_prefix: str = "screen-", **options
) -> DataFrame:
    """Catch up on missed refreshes: one full refresh for each day, in order.

    Each sees only the pages fetched before its day (00:00 UTC) and starts from
    the tables as the refresh before left them.  Finished refreshes are not run
    again, so a later one never changes what an earlier one saw.  Returns the
    rows of all their screens.
    """
    if list(days) != sorted(set(days)):
        raise ValueError("days must be in order, without repeats")
    rows = []
    for day in days:
        seen = pages.where(F.col("fetched_at") < F.to_timestamp(F.lit(f"{day} 00:00:00")))
        rows.append(full_refresh(store, sources, seen, f"{snapshot_prefix}{day}", f"{screen_prefix}{day}", **options))
    return reduce(DataFrame.unionByName, rows)
