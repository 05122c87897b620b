"""Parsed pages kept in a folder, so that every fetch is parsed once, whichever job needs it first.

Jobs ask for the tables of some fetches.  Those not yet stored are parsed and
added as a new batch, which counts once its folder has its final name; a stop
before that leaves the store as it was.  One job at a time may add to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..session import hadoop_path, materialize
from .html_cells import extract_tables

BATCH, UNFINISHED = "batch-", "unfinished-"


@dataclass(frozen=True)
class PageTables:
    """The store in the folder ``path``: fetch_id, ``texts`` and ``headers`` of every fetch parsed so far."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame | None:
        """Everything stored; None when there is nothing."""
        fs, folder = hadoop_path(self.spark, self.path)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        batches = [f"{self.path}/{n}" for n in names if n.startswith(BATCH)]
        return self.spark.read.parquet(*batches) if batches else None

    def add(self, parsed: DataFrame) -> None:
        """Store more parsed fetches."""
        name = uuid.uuid4().hex
        parsed.write.parquet(f"{self.path}/{UNFINISHED}{name}")
        fs, made = hadoop_path(self.spark, f"{self.path}/{UNFINISHED}{name}")
        if not fs.rename(made, hadoop_path(self.spark, f"{self.path}/{BATCH}{name}")[1]):
            raise RuntimeError(f"cannot add a batch to {self.path}")


def tables_of(fetches: DataFrame, pages: DataFrame, store: PageTables | None = None) -> DataFrame:
    """``fetches`` (fetch_id and other columns) with the tables of each, from the crawl log ``pages``."""
    return fetches.join(parsed_pages(fetches, pages, store), "fetch_id")


def parsed_pages(
    fetches: DataFrame,
    pages: DataFrame,
    store: PageTables | None = None,
    only: Sequence[int] | None = None,
    read_once: bool = False,
) -> DataFrame:
    """The tables of at least the given fetches, by fetch_id, from the crawl log ``pages``.

    What is not in ``store`` yet is parsed and added to it; without a store the
    tables are written to a work folder, with ``only`` just the texts of those
    at these positions (see ``parse_pages``).  With ``read_once`` they are not
    written but parsed as they are read, so read them in one place only.  Only
    the bodies of fetches to be parsed are read, and of repeated rows one.

    Tables are many times larger than what is read from them, so take that
    first and join it to the fetches afterwards.
    """
    new = fetches.select("fetch_id").distinct()
    stored = store.read() if store else None
    if stored is not None:
        new = new.join(stored.select("fetch_id"), "fetch_id", "left_anti")
    bodies = pages.select("fetch_id", "html").join(new, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    if store is None:
        parsed = extract_tables(bodies, ["fetch_id"], only=only)
        return parsed if read_once else materialize(parsed, "page_tables")
    store.add(extract_tables(bodies, ["fetch_id"]))
    return store.read()
