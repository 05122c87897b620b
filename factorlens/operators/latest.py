"""Choosing one whole row per key by an explicit order.

Stored tables carry no meaningful row order, so "latest" and "first" are
always defined by order columns.  The choice is an aggregate,
``max_by(struct(row), struct(order))``, rather than a window: the partial
aggregation keeps one candidate per key on each task before the shuffle, so
a key holding a large share of the rows (a ticker polled many times) costs
one row per task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], largest: bool = True
) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is largest (or smallest).

    All columns are returned as stored, in their stored order.  Rows equal in
    the order tuple must be exact copies for the result to be unique.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    by = F.struct(*order)
    pick = F.max_by(row, by) if largest else F.min_by(row, by)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*[F.col("_row")[c].alias(c) for c in cols])


def latest_snapshot(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Each ticker's newest snapshot: greatest snapshot_ns, then greatest run_id.

    However old that row is, its missing values are kept, never filled from
    earlier rows.  Other ``keys`` than the ticker may be given.
    """
    return pick_per_key(snapshots, keys or ["ticker"], [F.col("snapshot_ns"), F.col("run_id")])


def latest_statement(statements: DataFrame, *keys: str) -> DataFrame:
    """Each ticker's newest statement column: greatest fiscal_year (null years
    last), then the smallest period_idx (the newest column on the page)."""
    order = [F.col("fiscal_year").isNotNull(), F.col("fiscal_year"), -F.col("period_idx")]
    return pick_per_key(statements, keys or ["ticker"], order)


def first_by_priority(rows: DataFrame, key: str = "ticker", priority: str = "priority", position: str = "row_idx") -> DataFrame:
    """One row per key from the source with the smallest priority, then the earliest row."""
    return pick_per_key(rows, [key], [F.col(priority), F.col(position)], largest=False)
