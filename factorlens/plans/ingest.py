"""Ingest: index membership, yearly statements and fundamentals snapshots.

Index pages are read for the enabled sources only, company pages for the
index members only; both are joined to the crawl log before any page is
parsed.  A page that cannot be used never stops the others: it becomes a
reject row with a stage and a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_number
from ..functions.stamps import timestamp_to_ns
from ..operators.latest import first_by_priority
from ..operators.reshape import company_record, first_cells, labelled_columns, statement_periods, table_at
from ..schemas import (
    INDEX_FIGURE_LABELS,
    INDEX_NUMERIC,
    KEY_NUMBER_LABELS,
    REPORTING_DATE_LABEL,
    STATEMENT_COLUMNS,
)
from ..sources.page_tables import PageTables, parsed_pages, tables_of
from ..sources.pages import DEFAULT_LAYOUT, PageLayout, is_usable, usable_for_urls

SOURCE_KEYS = ["index_name", "priority", "url", "fetch_id", "fetched_at"]


# ---------------------------------------------------------------------------
# Index pages
# ---------------------------------------------------------------------------


def source_tables(sources: DataFrame, pages: DataFrame, url_col: str, store: PageTables | None = None) -> DataFrame:
    """Tables of the usable fetch of each enabled source's page named by ``url_col``, one row for each source."""
    wanted = sources.select("index_name", "priority", F.col(url_col).alias("url"))
    fetches = wanted.join(usable_for_urls(pages, wanted, with_html=False), "url")
    return tables_of(fetches.select(*SOURCE_KEYS), pages, store)


def constituents(tables: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Member rows of the constituents pages in ``tables``.

    One row per later row with a non-empty cell under ``Epic``: index_name,
    priority, row_idx, ticker and name (the cell under ``Name``).
    """
    members = labelled_columns(tables, SOURCE_KEYS, layout.index_table, [("Epic", "ticker"), ("Name", "name")])
    return members.where(F.length("ticker") > 0)


def index_figures(tables: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows of the index fundamentals pages in ``tables``, those without cells included.

    index_name, priority, url, fetch_id, fetched_at, row_idx, ticker, name,
    market_cap, index_shares_in_issue, index_dividend_yield (numbers) and
    index_pe_ratio (text).  The seventh column (a chart link) is not read.
    """
    figs = labelled_columns(tables, SOURCE_KEYS, layout.index_table, INDEX_FIGURE_LABELS)
    return figs.withColumns({c: parse_number(c) for c in INDEX_NUMERIC})


def index_membership(tables: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per ticker (verbatim) of the constituents pages in ``tables``,
    tagged with the highest-priority index listing it: ticker, name, index_name."""
    rows = constituents(tables, layout)
    return first_by_priority(rows.select("ticker", "priority", "row_idx", "name", "index_name")).select(
        "ticker", "name", "index_name"
    )


# ---------------------------------------------------------------------------
# Rejects
# ---------------------------------------------------------------------------


def classify_pages(keys: DataFrame, pages: DataFrame, checks: DataFrame, stage: str) -> DataFrame:
    """Reject rows for keys whose page cannot be used.

    ``keys`` holds ticker and url; ``checks`` holds, per url with a usable
    fetch, ``enough_tables`` and ``labels_ok``.  Reasons, first match wins:
    no_page, fetch_error, too_few_tables, wrong_labels.
    """
    # only the keys' URLs are looked at, so the rest of the crawl log is not aggregated
    wanted = pages.join(keys.select("url").distinct(), "url", "left_semi")
    seen = wanted.select("url", is_usable().alias("_ok")).groupBy("url").agg(F.max("_ok").alias("_any_ok"))
    j = keys.join(seen, "url", "left").join(checks, "url", "left")
    reason = (
        F.when(F.col("_any_ok").isNull(), "no_page")
        .when(~F.col("_any_ok"), "fetch_error")
        .when(~F.coalesce(F.col("enough_tables"), F.lit(False)), "too_few_tables")
        .when(~F.coalesce(F.col("labels_ok"), F.lit(False)), "wrong_labels")
    )
    return j.select(F.lit(stage).alias("stage"), "ticker", "url", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def source_rejects(sources: DataFrame, pages: DataFrame, tables: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One reject per enabled source whose constituents page has no usable
    fetch or no index table (ticker null).  ``tables`` are these pages' tables."""
    keys = sources.select(F.lit(None).cast("string").alias("ticker"), F.col("constituents_url").alias("url"))
    enough = F.size("texts") > layout.index_table
    checks = tables.select("url", enough.alias("enough_tables"), F.lit(True).alias("labels_ok")).distinct()
    return classify_pages(keys, pages, checks, "membership")


# ---------------------------------------------------------------------------
# Company pages
# ---------------------------------------------------------------------------


@dataclass
class CompanyPages:
    """Parsed company pages of a key list, shared by the statement and snapshot jobs.

    ``keys``: ticker and url of every requested ticker.  ``fetches``: ticker,
    url and fetch_id of each one's usable page.  ``tables``: the profile,
    key-number and statement tables of these fetches in their places, perhaps
    among others, by fetch_id.  ``pages``: the crawl log.
    """

    keys: DataFrame
    fetches: DataFrame
    tables: DataFrame
    pages: DataFrame
    layout: PageLayout

    def with_keys(self, rows: DataFrame) -> DataFrame:
        """Rows made from ``tables`` with the ticker and url of their fetch; only these rows are shuffled, not the tables."""
        return self.fetches.join(rows, "fetch_id")

    def has(self, table: int, label: str) -> Column:
        """Whether a row of the table opens with ``label``."""
        return F.coalesce(F.array_contains(first_cells(table_at(table)), F.lit(label)), F.lit(False))

    def fit(self, use: str) -> tuple[Column, Column]:
        """Whether a page has enough tables, and the labelled rows, for one use.

        ``statements`` needs ten tables and a Reporting date row; ``snapshot``
        needs the profile and key-number tables with their Name and Latest
        Share Price rows; ``company_page`` needs all of these.
        """
        lay = self.layout
        dated = self.has(lay.statement_table, REPORTING_DATE_LABEL)
        described = self.has(lay.profile_table, "Name") & self.has(lay.key_number_table, KEY_NUMBER_LABELS[0][0])
        tables = F.size("texts")
        return {
            "statements": (tables >= lay.company_min_tables, dated),
            "snapshot": (tables > lay.key_number_table, described),
            "company_page": (tables >= lay.company_min_tables, described & dated),
        }[use]


def company_pages(
    tickers: DataFrame, pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT, store: PageTables | None = None, read_once: bool = False
) -> CompanyPages:
    """Parse the usable company page of each listed ticker once; pages in ``store`` are not parsed again.

    For ``read_once`` see ``parsed_pages``.
    """
    keys = tickers.select("ticker").distinct().withColumn("url", layout.company_url(F.col("ticker")))
    own = pages.where(layout.is_company_url(F.col("url")))
    usable = usable_for_urls(own, keys, with_html=False)
    fetches = usable.select(layout.company_ticker(F.col("url")).alias("ticker"), "url", "fetch_id")
    read = [layout.profile_table, layout.key_number_table, layout.statement_table]
    return CompanyPages(keys, fetches, parsed_pages(fetches, own, store, read, read_once), pages, layout)


def company_rejects(cp: CompanyPages, stage: str) -> DataFrame:
    """Rejects for one use of the company pages (see ``CompanyPages.fit``)."""
    enough, labelled = cp.fit(stage)
    checks = cp.with_keys(cp.tables.select("fetch_id", enough.alias("enough_tables"), labelled.alias("labels_ok")))
    return classify_pages(cp.keys, cp.pages, checks.select("url", "enough_tables", "labels_ok"), stage)


def statement_history(cp: CompanyPages) -> tuple[DataFrame, DataFrame]:
    """Typed statement rows of every accepted company page, and the rejects.

    A page is accepted with ten or more tables and a Reporting date row in the
    statement table; it gives one row per statement column.
    """
    enough, labelled = cp.fit("statements")
    stmts = cp.with_keys(statement_periods(cp.tables.where(enough & labelled), ["fetch_id"], cp.layout.statement_table))
    return stmts.select(*[F.col(n).cast(t) for n, t in STATEMENT_COLUMNS]), company_rejects(cp, "statements")


def company_details(cp: CompanyPages) -> DataFrame:
    """Profile (sector, activity) and the twenty key numbers of each accepted page."""
    enough, labelled = cp.fit("snapshot")
    details = company_record(cp.tables.where(enough & labelled), ["fetch_id"], cp.layout.profile_table, cp.layout.key_number_table)
    return cp.with_keys(details).drop("fetch_id", "url")


SNAPSHOT_OUTPUT = [
    "ticker", "name", "market_cap", "index_shares_in_issue", "index_dividend_yield", "snapshot_ns",
    "share_price", "page_market_cap", "shares_in_issue", "pe_ratio", "dividends_per_share",
    "dividend_yield", "dividend_cover", "nav_per_share", "earnings_per_share", "high_low_52w",
    "sector", "activity", "net_gearing", "gross_gearing", "debt_ratio", "debt_to_equity",
    "assets_to_equity", "cash_to_equity", "price_to_book", "roce", "eps_growth", "dps_growth", "run_id",
]


def fundamentals_snapshot(index_tables: DataFrame, cp: CompanyPages, run_id: str) -> tuple[DataFrame, DataFrame]:
    """One stamped snapshot row per index row whose ticker has accepted details.

    Index figures come from each source's fundamentals page (``index_tables``)
    and are stamped with that page's own fetch time (epoch nanoseconds); a
    ticker on two index pages gives two rows.  ``cp`` holds the members' pages.
    Returns the rows (with index_pe_ratio kept for the stored history) and the
    rejects of members without accepted details.
    """
    figs = index_figures(index_tables, cp.layout).where(F.length("ticker") > 0)
    figs = figs.withColumn("snapshot_ns", timestamp_to_ns("fetched_at"))
    rows = figs.join(company_details(cp), "ticker").withColumn("run_id", F.lit(run_id))
    cols = SNAPSHOT_OUTPUT[:5] + ["index_pe_ratio"] + SNAPSHOT_OUTPUT[5:]
    return rows.select(*cols), company_rejects(cp, "snapshot")
