"""Runnable jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(index_sources, fetched_pages, fund_snapshots, balance_history,
screen_history) and returns a DataFrame.  Jobs that write (sinks, history
appends, streaming) write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions.dates import parse_reporting_date
from .functions.measures import enterprise_value, legacy_text_rating, weighted_rating
from .functions.numbers import is_number_text, nan_to_null, nans_to_nulls, parse_integer, parse_number
from .functions.stamps import ns_to_timestamp, timestamp_to_ns
from .operators import columns as cols
from .operators.latest import first_by_priority, latest_snapshot, latest_statement
from .operators.ranking import average_rank, ordered_positions
from .operators.reshape import (
    company_record,
    first_cells,
    header_labels,
    key_number_pairs,
    key_number_record,
    numbered_rows,
    profile_record,
    ratings_record,
    ratings_texts,
    statement_periods,
    table_at,
    table_cells,
)
from .operators.approx import approx_rank
from .plans import history, ingest, publish, returns, screen, statements
from .schemas import (
    KEY_NUMBER_LABELS,
    SCREEN_HISTORY_SCHEMA,
    SNAPSHOT_SCHEMA,
    STATEMENT_COLUMNS,
)
from .session import materialize, use_utc, work_path
from .sources.html_cells import extract_tables, long_cells
from .sources.page_tables import tables_of
from .sources.pages import DEFAULT_LAYOUT, fetch_counts, is_usable, lookup_pages, usable_fetches
from .sources.sinks import (
    KeyedTable,
    append_run,
    overwrite_table,
    read_history,
    read_keyed,
    read_tsv,
    upsert_by_key,
    write_keyed,
    write_one_tsv,
)
from .sources.tables import read_pages, read_sources, read_table, scan_snapshots, table_path
from .store import Store
from .streaming.page_cells import run_page_cells
from .streaming.snapshot_latest import run_latest_snapshot

L = DEFAULT_LAYOUT


def _snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fund_snapshots")


def _statements(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "balance_history")


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "screen_history")


def _place(spark: SparkSession, target: str | None, name: str) -> str:
    """Where a job writes a table: in its lasting target folder, or in a new work folder."""
    return f"{target.rstrip('/')}/{name}" if target else work_path(spark, name)


def _keep_rejects(rejects: DataFrame, store: Store, name: str) -> None:
    """Store a stage's rejects beside its rows; none leave an empty table."""
    overwrite_table(rejects, store.path(f"{name}_rejects"), skip_empty=False)


def _members(spark: SparkSession, base: str, pages: DataFrame, store: Store | None = None) -> DataFrame:
    """Index membership, written once since several steps read it."""
    tables = ingest.source_tables(read_sources(spark, base), pages, "constituents_url", store and store.page_tables)
    return materialize(ingest.index_membership(tables), "membership")


def _company_tables(spark: SparkSession, base: str, *only: int) -> DataFrame:
    """Texts of the tables at positions ``only`` of every usable company page, keyed by ticker."""
    pages = read_pages(spark, base).where(L.is_company_url(F.col("url")))
    usable = usable_fetches(pages).withColumn("ticker", L.company_ticker(F.col("url")))
    return extract_tables(usable, ["ticker"], spread_on="url", only=only)


def _index_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """Tables of every usable index fundamentals page, keyed by url."""
    pages = read_pages(spark, base).where(F.col("url").rlike(r"/indices/[^/]+/fundamentals$"))
    return extract_tables(usable_fetches(pages), ["url"])


# ---------------------------------------------------------------------------
# Column shaping over the stored tables
# ---------------------------------------------------------------------------


def select_columns(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot history narrowed to ticker, name, stamp, sector, market cap and return on capital."""
    use_utc(spark)
    return cols.select_columns(_snapshots(spark, base), ["ticker", "name", "snapshot_ns", "sector", "market_cap", "roce"])


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot history without the index P/E text and index share count; fails on an absent name."""
    use_utc(spark)
    return cols.drop_columns_strict(_snapshots(spark, base), ["index_pe_ratio", "index_shares_in_issue"])


def move_column_first(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot history with the run id first, for reading runs side by side."""
    use_utc(spark)
    return cols.move_column_first(_snapshots(spark, base), "run_id")


def drop_empty_rows(spark: SparkSession, base: str) -> DataFrame:
    """Screen history without rows whose every value is missing."""
    use_utc(spark)
    return cols.drop_empty_rows(_history(spark, base))


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The whole snapshot history with NaN as null and stamps as UTC timestamps."""
    use_utc(spark)
    return scan_snapshots(_snapshots(spark, base))


def snapshot_dedup_reruns(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot history with the exact repeats left by rerun appends removed."""
    use_utc(spark)
    return _snapshots(spark, base).distinct()


def timestamp_to_epoch_ns(spark: SparkSession, base: str) -> DataFrame:
    """Each stored nanosecond stamp as a timestamp and back, showing the round trip is exact."""
    use_utc(spark)
    ns = _snapshots(spark, base).select("snapshot_ns").distinct()
    ts = ns.withColumn("snapshot_ts", ns_to_timestamp("snapshot_ns"))
    return ts.withColumn("ns_back", timestamp_to_ns("snapshot_ts"))


def parse_reporting_dates(spark: SparkSession, base: str) -> DataFrame:
    """Statement reporting dates (day, month abbreviation, year) as dates; impossible dates give null."""
    use_utc(spark)
    st = _statements(spark, base)
    return st.select("ticker", "period_idx", "reporting_date", parse_reporting_date("reporting_date").alias("report_date"))


# ---------------------------------------------------------------------------
# Latest rows, ranks and orders
# ---------------------------------------------------------------------------


def first_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Each company's newest statement column by explicit order, not storage order."""
    use_utc(spark)
    return latest_statement(_statements(spark, base))


def last_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Each company's newest snapshot row, however old, with its own missing values kept."""
    use_utc(spark)
    return latest_snapshot(_snapshots(spark, base))


def row_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's statement rows numbered from the newest (0)."""
    use_utc(spark)
    st = _statements(spark, base).select("ticker", "period_idx", "fiscal_year")
    # numbered from per-bucket counts, so a ticker with very many rows is split across tasks
    out = ordered_positions(st, [("fiscal_year", "desc"), ("period_idx", "asc")], "period_pos", by=["ticker"])
    return out.select("ticker", "period_idx", "fiscal_year", "period_pos")


def average_rank_desc(spark: SparkSession, base: str) -> DataFrame:
    """Average rank of operating profit over every statement row, largest first."""
    use_utc(spark)
    st = _statements(spark, base).select("ticker", "period_idx", "operating_profit")
    return average_rank(st, "operating_profit", "profit_rank", ascending=False)


def average_rank_asc(spark: SparkSession, base: str) -> DataFrame:
    """Average rank of market cap over the distinct snapshot rows, smallest first."""
    use_utc(spark)
    snaps = _snapshots(spark, base).select("ticker", "snapshot_ns", "run_id", "market_cap").distinct()
    return average_rank(snaps, "market_cap", "cap_rank", ascending=True)


def rank_sum(spark: SparkSession, base: str) -> DataFrame:
    """Return-on-capital and dividend-yield ranks of each latest snapshot, and the rank of their sum."""
    use_utc(spark)
    latest = latest_snapshot(_snapshots(spark, base).select("ticker", "snapshot_ns", "run_id", "roce", "dividend_yield"))
    latest = nans_to_nulls(latest.select("ticker", "roce", "dividend_yield"))
    r = average_rank(latest, "roce", "roce_rank", ascending=False)
    r = average_rank(r, "dividend_yield", "yield_rank", ascending=False)
    r = r.withColumn("score", F.col("roce_rank") + F.col("yield_rank"))
    return average_rank(r, "score", "score_rank", ascending=True)


def sort_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The company universe in ticker order with each ticker's 0-based position."""
    use_utc(spark)
    tickers = _snapshots(spark, base).select("ticker").distinct()
    return ordered_positions(tickers, [("ticker", "asc")], "pos")


def key_prefix(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` tickers in code-point order, for a trial run."""
    use_utc(spark)
    top = _statements(spark, base).select("ticker").distinct().orderBy("ticker").limit(n)
    return top.withColumn("pos", (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("ticker")) - 1).cast("int"))


def sort_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """The whole ranked universe ordered by composite rank (unranked last) with 1-based positions."""
    use_utc(spark)
    ranked = screen.ranked_universe(_snapshots(spark, base), _statements(spark, base))
    out = ordered_positions(
        ranked.select("ticker", "composite_rank"), [("composite_rank", "asc_nulls_last"), ("ticker", "asc")], "pos", base=1
    )
    return out.select("ticker", "composite_rank", "pos")


def top_n(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first ``n`` companies of the ranked universe; a tie at the cut is split by ticker."""
    use_utc(spark)
    ranked = screen.ranked_universe(_snapshots(spark, base), _statements(spark, base))
    return screen.shortlist(ranked.select("ticker", "composite_rank"), n).select(
        "ticker", "composite_rank", F.col("shortlist_pos").cast("int").alias("pos")
    )


# ---------------------------------------------------------------------------
# The screen
# ---------------------------------------------------------------------------


def join_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest snapshot joined one-to-one with the latest statement per company."""
    use_utc(spark)
    j = screen.joined_latest(_snapshots(spark, base), _statements(spark, base))
    return j.select(
        "ticker", "snapshot_ns", "run_id", "fiscal_year", "period_idx", "market_cap", "roce",
        "total_liabilities", "cash", "operating_profit",
    )


def enterprise_values(spark: SparkSession, base: str) -> DataFrame:
    """Enterprise value of each joined company: index market cap + total liabilities - cash."""
    use_utc(spark)
    j = screen.joined_latest(_snapshots(spark, base), _statements(spark, base))
    return j.select("ticker", "market_cap", "total_liabilities", "cash", enterprise_value().alias("enterprise_value"))


def earnings_yields(spark: SparkSession, base: str) -> DataFrame:
    """Earnings yield of each joined company: operating profit / enterprise value, in percent."""
    use_utc(spark)
    j = screen.with_measures(screen.joined_latest(_snapshots(spark, base), _statements(spark, base)))
    return j.select("ticker", "operating_profit", "enterprise_value", "earnings_yield")


def value_quality_screen(spark: SparkSession, base: str) -> DataFrame:
    """The 30 best companies on earnings yield plus return on capital."""
    use_utc(spark)
    return screen.value_quality_screen(_snapshots(spark, base), _statements(spark, base))


def value_quality_screen_zero_inf(spark: SparkSession, base: str) -> DataFrame:
    """The screen with a zero enterprise value giving an infinite yield instead of none."""
    use_utc(spark)
    return screen.value_quality_screen(_snapshots(spark, base), _statements(spark, base), on_zero="inf")


# ---------------------------------------------------------------------------
# Crawl log and page cells
# ---------------------------------------------------------------------------


def html_table_extract(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Cells of every distinct fetch that has a body, parsed once and stored for all jobs with this target."""
    use_utc(spark)
    pages = read_pages(spark, base).where(F.col("html").isNotNull())
    fetches = pages.select("fetch_id", "url").distinct()
    return long_cells(tables_of(fetches, pages, Store(spark, base, target).page_tables), ["fetch_id", "url"])


def latest_usable_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Each URL's newest successful fetch and the number of its fetches."""
    use_utc(spark)
    pages = read_pages(spark, base)
    return usable_fetches(pages, with_html=False).join(fetch_counts(pages), "url")


def page_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each known ticker's company page URL and its newest usable fetch, if any."""
    use_utc(spark)
    return lookup_pages(_snapshots(spark, base).select("ticker"), read_pages(spark, base))


def reject_isolation(spark: SparkSession, base: str) -> DataFrame:
    """Why each unusable company page cannot be used, one row per failing ticker."""
    use_utc(spark)
    cp = ingest.company_pages(_snapshots(spark, base).select("ticker"), read_pages(spark, base), read_once=True)
    return ingest.company_rejects(cp, "company_page").select(
        "ticker", "url", F.lit("company_page").alias("stage"), "reason"
    )


def select_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Each key-number row split into its two label/value blocks by column position."""
    use_utc(spark)
    return key_number_pairs(_company_tables(spark, base, L.key_number_table), ["ticker"], L.key_number_table)


def drop_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Index fundamentals table cells without the seventh (chart link) column."""
    use_utc(spark)
    cells = long_cells(_index_fundamentals(spark, base), ["url"]).where(F.col("table_idx") == L.index_table)
    return cells.where(F.col("col_idx") != 6).select("url", "row_idx", "col_idx", "is_header", "text")


def rename_columns(spark: SparkSession, base: str) -> DataFrame:
    """Profile label/value rows with the page's 'Activites' label renamed 'Activity'."""
    use_utc(spark)
    rows = numbered_rows(_company_tables(spark, base, L.profile_table), ["ticker"], L.profile_table)
    kv = rows.select("ticker", "row_idx", F.get("cells", F.lit(0)).alias("label"), F.get("cells", F.lit(1)).alias("value"))
    return kv.withColumn("label", F.when(F.col("label") == "Activites", F.lit("Activity")).otherwise(F.col("label")))


def skip_leading_rows(spark: SparkSession, base: str) -> DataFrame:
    """Statement table cells without each page's own header row of years."""
    use_utc(spark)
    return table_cells(_company_tables(spark, base, L.statement_table), ["ticker"], L.statement_table).where(F.col("row_idx") >= 1)


def promote_header(spark: SparkSession, base: str) -> DataFrame:
    """Index fundamentals data cells labelled by their column's header cell."""
    use_utc(spark)
    return header_labels(_index_fundamentals(spark, base), ["url"], L.index_table)


def kv_to_record(spark: SparkSession, base: str) -> DataFrame:
    """Each company's profile table as one record: name, sector and activity."""
    use_utc(spark)
    return profile_record(_company_tables(spark, base, L.profile_table), ["ticker"], L.profile_table)


def paired_kv_to_record(spark: SparkSession, base: str) -> DataFrame:
    """Each company's two key-number blocks as one typed record."""
    use_utc(spark)
    return key_number_record(_company_tables(spark, base, L.key_number_table), ["ticker"], L.key_number_table)


def statement_transpose(spark: SparkSession, base: str) -> DataFrame:
    """Each company's line-item by year table as one typed row per statement column."""
    use_utc(spark)
    stmts = statement_periods(_company_tables(spark, base, L.statement_table), ["ticker"], L.statement_table)
    return stmts.select(*[F.col(n).cast(t) for n, t in STATEMENT_COLUMNS])


def _ratings_tables(spark: SparkSession, base: str) -> DataFrame:
    pages = read_pages(spark, base).where(L.is_ratings_url(F.col("url")))
    usable = usable_fetches(pages).withColumn("ticker", L.ratings_ticker(F.col("url")))
    return extract_tables(usable, ["ticker"], spread_on="url")


def ratings_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Current analyst counts and consensus of every ratings page."""
    use_utc(spark)
    return ratings_record(_ratings_tables(spark, base), ["ticker"], L.ratings_table)


def weighted_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Weighted analyst score of every ratings page."""
    use_utc(spark)
    r = ratings_record(_ratings_tables(spark, base), ["ticker"], L.ratings_table)
    return r.select("ticker", weighted_rating().alias("analyst_score"))


def legacy_text_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The old text-repetition score of every ratings page and its code-point rank."""
    use_utc(spark)
    t = ratings_texts(_ratings_tables(spark, base), ["ticker"], L.ratings_table)
    t = t.select("ticker", legacy_text_rating().alias("legacy_score"))
    return average_rank(t, "legacy_score", "legacy_rank", ascending=False)


def join_profile_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Left key numbers, profile and right key numbers of each company in one record."""
    use_utc(spark)
    tables = _company_tables(spark, base, L.profile_table, L.key_number_table)
    return company_record(tables, ["ticker"], L.profile_table, L.key_number_table, split_blocks=True)


def _index_rows(spark: SparkSession, base: str) -> DataFrame:
    return ingest.index_figures(ingest.source_tables(read_sources(spark, base), read_pages(spark, base), "fundamentals_url"))


def join_index_details(spark: SparkSession, base: str) -> DataFrame:
    """Index-page figures with each company's details; a ticker on two pages stays twice."""
    use_utc(spark)
    figs = _index_rows(spark, base).select(
        "index_name", "ticker", "name", "market_cap", "index_shares_in_issue", "index_dividend_yield"
    )
    return figs.join(join_profile_blocks(spark, base), "ticker").select(
        "index_name", "ticker", "name", "market_cap", "index_shares_in_issue", "index_dividend_yield",
        "sector", "activity", *[c for _, c in KEY_NUMBER_LABELS],
    )


def tag_source(spark: SparkSession, base: str) -> DataFrame:
    """Constituent rows of every enabled index, tagged with the index they came from."""
    use_utc(spark)
    rows = ingest.constituents(ingest.source_tables(read_sources(spark, base), read_pages(spark, base), "constituents_url"))
    return rows.select("index_name", "row_idx", "ticker", "name")


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Index fundamentals rows of every enabled source stacked, with each source's priority."""
    use_utc(spark)
    return _index_rows(spark, base).select("priority", "index_name", "row_idx", "ticker", "name")


def dedup_by_priority(spark: SparkSession, base: str) -> DataFrame:
    """One index row per ticker, from the highest-priority source."""
    use_utc(spark)
    rows = _index_rows(spark, base).where(F.col("ticker").isNotNull())
    best = first_by_priority(rows.select("ticker", "priority", "row_idx", "index_name", "name", "market_cap"))
    return best.select("ticker", "index_name", "name", "market_cap")


def snapshot_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Each index row stamped with its own page's fetch time."""
    use_utc(spark)
    return _index_rows(spark, base).select("index_name", "ticker", F.col("fetched_at").alias("snapshot_ts"))


def coerce_numeric_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per key-number label: numeric when every non-empty value parses."""
    use_utc(spark)
    pairs = key_number_pairs(_company_tables(spark, base, L.key_number_table), ["ticker"], L.key_number_table)
    order = F.struct("row_idx", "block")
    firsts = pairs.where(F.col("label").isNotNull()).groupBy("ticker", "label").agg(
        F.min_by(F.struct("value"), order)["value"].alias("value")
    )
    labels = spark.createDataFrame([(lab,) for lab, _ in KEY_NUMBER_LABELS], "label string")
    stats = firsts.join(F.broadcast(labels), "label").where(F.length("value") > 0).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sum((~is_number_text("value")).cast("long")).alias("n_unparsed"),
    )
    out = labels.join(stats, "label", "left").select(
        "label",
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.coalesce("n_unparsed", F.lit(0)).cast("long").alias("n_unparsed"),
    )
    return out.select("label", (F.col("n_unparsed") == 0).alias("numeric"), "n_values", "n_unparsed")


def parse_numeric_cells(spark: SparkSession, base: str) -> DataFrame:
    """Statement table cells read as numbers (thousands commas removed), with whether each read."""
    use_utc(spark)
    cells = table_cells(_company_tables(spark, base, L.statement_table), ["ticker"], L.statement_table)
    return cells.select(
        "ticker", "row_idx", "col_idx", "text",
        parse_number("text").alias("value"), is_number_text("text").alias("numeric"),
    )


def union_drifting_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Statement frames of each company stacked by column name.

    Every page's statement table becomes its own frame of the labels it
    actually holds; frames are stacked by label with absent columns null.  In
    Spark the stacking falls out of one pivot over all pages, columns ordered
    by where they are first seen.  A column is numeric if all its values parse,
    else text; blank, ``-`` and ``n/a`` are missing values.  Every distinct
    label has a column of its own, named by ``column_names``; the labels come
    to the driver, as they are the schema.
    """
    use_utc(spark)
    keys, missing = ["ticker", "period_idx", "fiscal_year"], ["", "-", "n/a"]
    tables = _company_tables(spark, base, L.statement_table).select("ticker", table_at(L.statement_table).alias("_t"))
    tables = materialize(tables.where(F.size("_t") > 0), "statement_tables")
    # labels below the header row; the n-th of them belongs to row n
    labels = F.slice(first_cells("_t"), 2, F.size("_t"))
    rows = tables.select("ticker", labels.alias("_labels"), F.posexplode("_t").alias("row_idx", "cells"))
    rows = rows.withColumn("label", F.get("cells", F.lit(0))).where((F.col("row_idx") >= 1) & (F.length("label") > 0))
    rows = rows.where(F.array_position("_labels", F.col("label")) == F.col("row_idx"))  # the first of each label
    # every label makes a column, even one whose row holds no values
    stated = F.filter(F.slice("cells", 2, F.size("cells")), lambda c: ~c.isin(missing))
    seen = rows.groupBy("label").agg(F.min(F.struct("ticker", "row_idx")).alias("_first"), F.bool_and(F.forall(stated, is_number_text)).alias("numeric"))
    found = seen.orderBy("_first").collect()
    names = cols.column_names([r["label"] for r in found], taken=keys)
    values = rows.select("ticker", "label", F.posexplode("cells").alias("_c", "text")).where("_c >= 1")
    wide = values.groupBy("ticker", (F.col("_c") - 1).alias("period_idx")).pivot("label", [r["label"] for r in found]).agg(F.min("text"))
    wide = wide.toDF("ticker", "period_idx", *names)
    header = tables.select("ticker", F.posexplode(F.get("_t", F.lit(0))).alias("_c", "text")).where("_c >= 1")
    header = header.select("ticker", (F.col("_c") - 1).alias("period_idx"), parse_integer("text").alias("fiscal_year"))
    columns = [
        (parse_number(name) if r["numeric"] else F.when(~F.col(name).isin(missing), F.col(name))).alias(name) for name, r in zip(names, found)
    ]
    return header.join(wide, ["ticker", "period_idx"], "full").select("ticker", F.col("period_idx").cast("int"), "fiscal_year", *columns)


# ---------------------------------------------------------------------------
# Ingest jobs
# ---------------------------------------------------------------------------


def index_membership(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Membership, stored in full with its rejects (an empty result keeps the stored table)."""
    use_utc(spark)
    store, sources, pages = Store(spark, base, target), read_sources(spark, base), read_pages(spark, base)
    tables = ingest.source_tables(sources, pages, "constituents_url", store.page_tables)
    members = materialize(ingest.index_membership(tables), "membership")
    store.replace("membership", members, stage=False)
    _keep_rejects(ingest.source_rejects(sources, pages, tables), store, "membership")
    return members


def statement_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Statements of every member, stored by full replacement (never by an empty result), and the rejects."""
    use_utc(spark)
    store, pages = Store(spark, base, target), read_pages(spark, base)
    members = _members(spark, base, pages, store)
    stmts, rejects = ingest.statement_history(ingest.company_pages(members, pages, store=store.page_tables))
    _keep_rejects(rejects, store, "balance_history")
    return store.table("balance_history") if store.replace("balance_history", stmts) else stmts


def fundamentals_snapshot(
    spark: SparkSession, base: str, run_id: str = "run-test-0001", target: str | None = None
) -> DataFrame:
    """One snapshot run appended to the snapshot history, with its rejects; returns the run's rows."""
    use_utc(spark)
    store, pages = Store(spark, base, target), read_pages(spark, base)
    figures = ingest.source_tables(read_sources(spark, base), pages, "fundamentals_url", store.page_tables)
    companies = ingest.company_pages(_members(spark, base, pages, store), pages, store=store.page_tables)
    rows, rejects = ingest.fundamentals_snapshot(figures, companies, run_id)
    _keep_rejects(rejects, store, "fund_snapshots")
    store.append("fund_snapshots", rows.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMA.fields]), run_id)
    return store.run("fund_snapshots", run_id, SNAPSHOT_SCHEMA).select(*ingest.SNAPSHOT_OUTPUT)


def statement_merge_upsert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Fresh statements replace each refreshed ticker's rows; other tickers keep theirs.

    The statements are kept in buckets by ticker, and only the buckets of
    refreshed tickers are written.  The stored table is copied there once,
    when the target does not exist yet.
    """
    use_utc(spark)
    stored = _statements(spark, base)
    path = _place(spark, target, "statements_by_ticker")
    if KeyedTable.open(spark, path) is None:
        write_keyed(stored, path)
    upsert_by_key(statement_history(spark, base, target), path)
    return read_keyed(spark, path, stored.schema)


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected source and ticker of all ingest stages, with stage and reason."""
    use_utc(spark)
    pages = read_pages(spark, base)
    sources = read_sources(spark, base)
    # the constituents pages are parsed once, for the membership and its rejects
    tables = ingest.source_tables(sources, pages, "constituents_url")
    cp = ingest.company_pages(materialize(ingest.index_membership(tables), "membership"), pages)
    run = publish.run_screen(_snapshots(spark, base), _statements(spark, base), pages)
    return (
        ingest.source_rejects(sources, pages, tables)
        .unionByName(ingest.company_rejects(cp, "statements"))
        .unionByName(ingest.company_rejects(cp, "snapshot"))
        .unionByName(publish.ratings_rejects(run.losses))
    )


def universe_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which inputs the screen has for every index member."""
    use_utc(spark)
    pages = read_pages(spark, base)
    members = _members(spark, base, pages)
    member_urls = members.select(L.company_url(F.col("ticker")).alias("url")).unionByName(
        members.select(L.ratings_url(F.col("ticker")).alias("url"))
    )
    usable_urls = pages.join(member_urls, "url", "left_semi").where(is_usable()).select("url").distinct()
    snap = _snapshots(spark, base).select("ticker").distinct().withColumn("has_snapshot", F.lit(True))
    stmt = _statements(spark, base).select("ticker").distinct().withColumn("has_statement", F.lit(True))
    comp = usable_urls.select(F.col("url").alias("_cu"), F.lit(True).alias("has_company_page"))
    rat = usable_urls.select(F.col("url").alias("_ru"), F.lit(True).alias("has_ratings_page"))
    m = members.select("ticker", "index_name").withColumns(
        {"_cu": L.company_url(F.col("ticker")), "_ru": L.ratings_url(F.col("ticker"))}
    )
    out = m.join(snap, "ticker", "left").join(stmt, "ticker", "left").join(comp, "_cu", "left").join(rat, "_ru", "left")
    return out.select(
        "ticker", "index_name",
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c)
            for c in ("has_snapshot", "has_statement", "has_company_page", "has_ratings_page")
        ],
    )


# ---------------------------------------------------------------------------
# Screen variants, overlay and publishing
# ---------------------------------------------------------------------------


def _shortlist(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    ranked = screen.ranked_universe(_snapshots(spark, base), _statements(spark, base), keep_ranked=False)
    return materialize(screen.shortlist(ranked, n), "shortlist")


def join_shortlist_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The shortlist with analyst counts; shortlisted companies without ratings drop out."""
    use_utc(spark)
    short = _shortlist(spark, base)
    rows = screen.shortlist_ratings_pages(short, read_pages(spark, base))
    ratings = ratings_record(rows, ["ticker"], L.ratings_table)
    return short.select("ticker", "shortlist_pos", "composite_rank").join(ratings, "ticker")


def analyst_overlay(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The shortlist re-ranked by weighted analyst score plus composite rank; companies without ratings are rejects."""
    use_utc(spark)
    pages = read_pages(spark, base)
    short = _shortlist(spark, base)
    overlay = materialize(screen.analyst_overlay(short, pages), "overlay")
    _keep_rejects(publish.ratings_rejects(screen.ratings_losses(short, pages, overlay)), Store(spark, base, target), "ratings")
    return overlay


def analyst_overlay_legacy(spark: SparkSession, base: str) -> DataFrame:
    """The shortlist re-ranked with the old text-repetition score, to reproduce old runs."""
    use_utc(spark)
    return screen.analyst_overlay(_shortlist(spark, base), read_pages(spark, base), legacy=True)


def shortlist_losses(spark: SparkSession, base: str) -> DataFrame:
    """Shortlisted companies the overlay drops, with the reason."""
    use_utc(spark)
    pages = read_pages(spark, base)
    short = _shortlist(spark, base)
    overlay = screen.analyst_overlay(short, pages)
    return screen.ratings_losses(short, pages, overlay).select("ticker", "shortlist_pos", "composite_rank", "reason")


def join_with_suffixes(spark: SparkSession, base: str) -> DataFrame:
    """Latest snapshot beside the latest screen result per company, clashing names suffixed."""
    use_utc(spark)
    fields = ["ticker", "name", "snapshot_ns", "sector", "market_cap", "roce", "run_id"]
    left = nans_to_nulls(latest_snapshot(_snapshots(spark, base).select(*fields)))
    right = nans_to_nulls(
        latest_snapshot(_history(spark, base).select(*fields, "composite_rank", "consensus", "final_rank"))
    )
    j = cols.join_with_suffixes(left, right, ["ticker"])
    return j.select(
        "ticker", *[f"{c}_x" for c in fields[1:]], *[f"{c}_y" for c in fields[1:]],
        "composite_rank", "consensus", "final_rank",
    )


def screen_as_of(spark: SparkSession, base: str, instant: str = "2024-06-30 00:00:00") -> DataFrame:
    """The screen computed only from data known before ``instant`` (UTC)."""
    use_utc(spark)
    cutoff_ns = F.unix_micros(F.to_timestamp(F.lit(instant))) * F.lit(1000)
    snaps = _snapshots(spark, base).where(F.col("snapshot_ns") < cutoff_ns)
    day = F.to_date(F.to_timestamp(F.lit(instant)))
    stmts = _statements(spark, base).where(parse_reporting_date("reporting_date") < day)
    return screen.value_quality_screen(snaps, stmts)


def screen_per_index(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """The screen run separately within each index of the membership."""
    use_utc(spark)
    members = _members(spark, base, read_pages(spark, base)).select("ticker", "index_name")
    universe = screen.with_measures(screen.joined_latest(_snapshots(spark, base), _statements(spark, base)))
    universe = materialize(universe.join(members, "ticker"), "universe_by_index")
    ranked = screen.rank_factors(universe, by=["index_name"])
    return screen.shortlist(ranked, n, by=["index_name"]).select("index_name", *screen.SCREEN_COLUMNS, "shortlist_pos")


def approx_factor_rank(spark: SparkSession, base: str, rel_error: float = 0.001) -> DataFrame:
    """Earnings-yield rank approximated from quantile cut points.

    Each yield's rank is read off ``approxQuantile`` cuts of the yields
    (interpolated), so no sort or per-value join runs over the universe; the
    error stays within ``2 * rel_error * n`` positions, inside 0.01 n.
    """
    use_utc(spark)
    universe = materialize(
        screen.with_measures(screen.joined_latest(_snapshots(spark, base), _statements(spark, base))),
        "universe",
    )
    return approx_rank(universe.select("ticker", "earnings_yield"), "earnings_yield", "value_rank_approx", rel_error)


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def sink_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """The statement panel written over a target table and read back."""
    use_utc(spark)
    target = work_path(spark, "balance_history")
    overwrite_table(_statements(spark, base), target)
    return spark.read.parquet(target)


def sink_append(spark: SparkSession, base: str) -> DataFrame:
    """Seed a history with screen_history, then append its newest run again as a rerun."""
    use_utc(spark)
    hist = _history(spark, base)
    target = work_path(spark, "screen_history")
    append_run(hist, target)
    newest = hist.agg(F.max("run_id").alias("run_id"))
    batch = hist.join(newest, "run_id", "left_semi").distinct()
    append_run(batch.select(*hist.columns), target)
    return read_history(spark, target, SCREEN_HISTORY_SCHEMA)


TSV_SCHEMA = T.StructType([T.StructField("ordinal", T.IntegerType())] + list(SCREEN_HISTORY_SCHEMA.fields))


def sink_tsv(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write screen_history as one ordered tab-separated file and read it back.

    Rows are numbered by run, then final rank (missing last), then ticker,
    from per-bucket counts rather than one ordered task, and written in that
    order by parallel tasks, whose parts the file system joins.
    """
    use_utc(spark)
    hist = _history(spark, base)
    keyed = hist.withColumn("_final", nan_to_null("final_rank"))
    numbered = ordered_positions(
        keyed, [("run_id", "asc"), ("_final", "asc_nulls_last"), ("ticker", "asc")], "_ordinal"
    )
    report = numbered.select(F.col("_ordinal").alias(""), *hist.columns).orderBy(F.col(""))
    path = f"{_place(spark, target, 'history_report')}/screen_history.tsv"
    write_one_tsv(report, path)
    return read_tsv(spark, path, TSV_SCHEMA)


def _run_screen(store: Store, n: int, weights: dict[str, int] | None) -> publish.ScreenRun:
    """The screen over everything stored, earlier runs in the store's target included."""
    snapshots = store.history("fund_snapshots", SNAPSHOT_SCHEMA)
    return publish.run_screen(snapshots, store.table("balance_history"), read_pages(store.spark, store.base), n, weights)


def publish_screen(
    spark: SparkSession,
    base: str,
    run_id: str = "screen-test-0001",
    target: str | None = None,
    n: int = 30,
    weights: dict[str, int] | None = None,
) -> DataFrame:
    """Publish the screen; returns the screen history after publishing, with all runs published to this target."""
    use_utc(spark)
    store = Store(spark, base, target)
    publish.publish_screen(_run_screen(store, n, weights).final, store, run_id)
    return store.history("screen_history", SCREEN_HISTORY_SCHEMA)


def screen_run(
    spark: SparkSession,
    base: str,
    run_id: str = "screen-test-0001",
    target: str | None = None,
    n: int = 30,
    weights: dict[str, int] | None = None,
) -> DataFrame:
    """The whole screen from stored tables to the published report and history."""
    use_utc(spark)
    store = Store(spark, base, target)
    run = _run_screen(store, n, weights)
    publish.publish_screen(run.final, store, run_id)
    _keep_rejects(publish.ratings_rejects(run.losses), store, "ratings")
    return run.overlay


def full_refresh(
    spark: SparkSession,
    base: str,
    snapshot_run_id: str = "run-test-0001",
    screen_run_id: str = "screen-test-0001",
    target: str | None = None,
    n: int = 30,
    weights: dict[str, int] | None = None,
) -> DataFrame:
    """Membership, statements and a snapshot run, then the screen over the refreshed tables.

    Started again with the same target and run ids, it goes on with the first
    unfinished step.
    """
    use_utc(spark)
    store = Store(spark, base, target)
    rows = publish.full_refresh(store, read_sources(spark, base), read_pages(spark, base), snapshot_run_id, screen_run_id, n, weights)
    return rows.drop("run_id")


#: the Sundays whose refreshes are to be caught up on
MISSED_WEEKS = ("2024-12-08", "2024-12-15", "2024-12-22", "2024-12-29")


def refresh_backfill(
    spark: SparkSession,
    base: str,
    days: tuple[str, ...] = MISSED_WEEKS,
    target: str | None = None,
    n: int = 30,
    weights: dict[str, int] | None = None,
) -> DataFrame:
    """Missed weekly refreshes made up in order, each on the history the one before left; the rows of their screens."""
    use_utc(spark)
    store = Store(spark, base, target)
    rows = publish.refresh_backfill(store, read_sources(spark, base), read_pages(spark, base), days, n=n, weights=weights)
    return rows.withColumnRenamed("run_id", "screen_run_id")


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def _stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """A stored table read as a stream of its files.

    A table stored as a folder streams that folder; a table stored as one
    file streams its parent folder restricted to that file name.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def snapshot_stream_latest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Latest snapshot per ticker, maintained from the snapshot history read as a stream."""
    use_utc(spark)
    schema = _snapshots(spark, base).schema
    stream = _stream_table(spark, base, "fund_snapshots", schema)
    return run_latest_snapshot(spark, stream, _place(spark, target, "latest_snapshot"), schema)


def page_stream_extract(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Cells of each URL's newest usable fetch, maintained from the crawl log read as a stream."""
    use_utc(spark)
    schema = read_table(spark, base, "fetched_pages").schema
    stream = _stream_table(spark, base, "fetched_pages", schema)
    out = run_page_cells(spark, stream, _place(spark, target, "page_cells"))
    return out.select("url", "fetch_id", "table_idx", "row_idx", "col_idx", "is_header", "text")


def screen_rank_changes(spark: SparkSession, base: str) -> DataFrame:
    """How each company's final rank moved since the previous screen run that published it."""
    use_utc(spark)
    return history.rank_changes(_history(spark, base))


def snapshot_staleness(spark: SparkSession, base: str) -> DataFrame:
    """For every index member, how old its newest snapshot is next to the newest snapshot run."""
    use_utc(spark)
    members = _members(spark, base, read_pages(spark, base))
    return history.snapshot_staleness(members, _snapshots(spark, base).select("ticker", "snapshot_ns"))


def analyst_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How analyst opinion of every company with a ratings page has moved over three months, and the rank of that move."""
    use_utc(spark)
    return history.analyst_revisions(_ratings_tables(spark, base), L.ratings_table)


def figure_timeline(spark: SparkSession, base: str) -> DataFrame:
    """The spans of the snapshot history in which each reported figure of a company stayed the same."""
    use_utc(spark)
    return history.figure_timeline(_snapshots(spark, base))


def earnings_growth(spark: SparkSession, base: str) -> DataFrame:
    """Turnover, margin and operating profit of each company year by year, with its run of profit growth."""
    use_utc(spark)
    return statements.earnings_growth(_statements(spark, base))


def statement_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Every figure that freshly fetched statements would change in the stored ones."""
    use_utc(spark)
    fresh = materialize(statement_history(spark, base), "fresh_statements")
    return statements.restatements(_statements(spark, base), fresh)


def sector_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """How cheap and how profitable each sector is, and how many of its companies are shortlisted."""
    use_utc(spark)
    return screen.sector_benchmarks(_snapshots(spark, base), _statements(spark, base))


def screen_track_record(spark: SparkSession, base: str) -> DataFrame:
    """How the share price of every company in past published screens has moved since."""
    use_utc(spark)
    return returns.track_record(_history(spark, base), _snapshots(spark, base))


#: quarters whose six months that follow lie in the stored history
BACKTEST_DATES = ("2023-04-01", "2023-07-01", "2023-10-01", "2024-01-01", "2024-04-01", "2024-07-01")


def screen_backtest(spark: SparkSession, base: str, dates: tuple[str, ...] = BACKTEST_DATES) -> DataFrame:
    """Six-month share-price growth of each quarter's shortlist beside that of all companies."""
    use_utc(spark)
    return returns.backtest(_snapshots(spark, base), _statements(spark, base), dates)


#: the first day of every month from February 2023 to January 2025
PANEL_DATES = tuple(f"{2023 + m // 12}-{m % 12 + 1:02d}-01" for m in range(1, 25))


def monthly_panel(spark: SparkSession, base: str, dates: tuple[str, ...] = PANEL_DATES) -> DataFrame:
    """Every company month by month as it was known then, with its later share-price growth, to study what predicts growth."""
    use_utc(spark)
    return returns.panel(_snapshots(spark, base), _statements(spark, base), dates)


def screen_settings_sweep(
    spark: SparkSession,
    base: str,
    sizes: tuple[int, ...] = (10, 20, 30, 50, 100),
    value_weights: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0),
    dates: tuple[str, ...] = BACKTEST_DATES,
) -> DataFrame:
    """How shortlists of several sizes and weightings of cheapness against quality would have done in the past."""
    use_utc(spark)
    return returns.settings_sweep(_snapshots(spark, base), _statements(spark, base), dates, sizes, value_weights)
