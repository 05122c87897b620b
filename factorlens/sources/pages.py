"""The crawl log of fetched pages: usable fetches, URL keys and page cells.

A URL may be fetched many times.  Its *usable* fetch is the newest successful
one: http_status 200 with no fetch error, greatest fetched_at, then greatest
fetch_id.  Key lists (tickers, index sources) are joined to the crawl log as
DataFrames, never collected, and only the pages a job needs are parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class PageLayout:
    """Where pages live and where their tables sit (positions counted from 0)."""

    company_url_prefix: str = "https://quotes.example.net/fundamentals/?epic="
    ratings_url_prefix: str = "https://research.example.org/uk/"
    ratings_url_suffix: str = "/research-ratings"
    index_table: int = 1
    profile_table: int = 2
    key_number_table: int = 3
    statement_table: int = 9
    ratings_table: int = 8
    company_min_tables: int = 10

    def company_url(self, ticker: Column) -> Column:
        """The company page URL of a ticker."""
        return F.concat(F.lit(self.company_url_prefix), ticker)

    def ratings_url(self, ticker: Column) -> Column:
        """The ratings page URL of a ticker."""
        return F.concat(F.lit(self.ratings_url_prefix), ticker, F.lit(self.ratings_url_suffix))

    def is_company_url(self, url: Column) -> Column:
        """True for a company page URL."""
        return url.startswith(self.company_url_prefix)

    def is_ratings_url(self, url: Column) -> Column:
        """True for a ratings page URL."""
        return url.startswith(self.ratings_url_prefix) & url.endswith(self.ratings_url_suffix)

    def company_ticker(self, url: Column) -> Column:
        """The text after ``epic=``."""
        return F.substring(url, len(self.company_url_prefix) + 1, 1 << 30)

    def ratings_ticker(self, url: Column) -> Column:
        """The path segment before the ratings suffix."""
        start = len(self.ratings_url_prefix) + 1
        return F.substring(url, F.lit(start), F.length(url) - F.lit(start - 1 + len(self.ratings_url_suffix)))


DEFAULT_LAYOUT = PageLayout()


def is_usable(pages: DataFrame | None = None) -> Column:
    """A successful fetch: status 200 and no fetch error (never null: no response is False)."""
    return F.coalesce((F.col("http_status") == 200) & F.col("fetch_error").isNull(), F.lit(False))


def usable_fetches(pages: DataFrame, with_html: bool = True) -> DataFrame:
    """One row per URL with a successful fetch: its newest such fetch.

    Columns url, fetch_id, fetched_at (and html).  Exact repeats of a fetch
    are identical, so either copy serves.  The choice is a partially
    aggregated ``max_by``, so a URL fetched very often does not gather all
    its fetches in one task.
    """
    payload = ["fetch_id", "fetched_at"] + (["html"] if with_html else [])
    pick = F.max_by(F.struct(*payload), F.struct("fetched_at", "fetch_id"))
    return (
        pages.where(is_usable())
        .groupBy("url")
        .agg(pick.alias("_f"))
        .select("url", *[F.col("_f")[c].alias(c) for c in payload])
    )


def fetch_counts(pages: DataFrame) -> DataFrame:
    """Per URL: the number of distinct fetches, failed ones included."""
    return pages.groupBy("url").agg(F.count_distinct("fetch_id").alias("n_fetches"))


def usable_for_urls(pages: DataFrame, urls: DataFrame, with_html: bool = True) -> DataFrame:
    """Usable fetches of the URLs listed in ``urls`` only (semi-join first)."""
    wanted = pages.join(urls.select("url").distinct(), "url", "left_semi")
    return usable_fetches(wanted, with_html=with_html)


def lookup_pages(keys: DataFrame, pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Each ticker's company page URL and its usable fetch; tickers without one are kept.

    Columns ticker, url, fetch_id, fetched_at (null when there is no usable fetch).
    """
    urls = keys.select("ticker").distinct().withColumn("url", layout.company_url(F.col("ticker")))
    fetched = usable_for_urls(pages, urls, with_html=False)
    return urls.join(fetched, "url", "left").select("ticker", "url", "fetch_id", "fetched_at")
