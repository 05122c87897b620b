"""Random order without moving a group into one task.

Rows get a random 62-bit key from a hash of their columns, so a rerun of a lost
task gives the same key.  The key's leading part deals a group out in pieces;
counts of the pieces give each one's first number, and only the rows of one
piece are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

BITS = 62


def random_key(seed: int, columns: Sequence[str]) -> Column:
    """A number below 2**62 that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - BITS)


def random_positions(df: DataFrame, by: str, keys: Sequence[str], out: str, seed: int, pieces: int = 64) -> DataFrame:
    """``df`` with ``out``, each row's place (from 0, without gaps) in a random order of its ``by`` group.

    ``keys`` tell rows apart; rows equal in all of them take neighbouring
    places.  The number of groups must be bounded, as one count for each group
    and piece is sent to every task.  A group of n rows is sorted in ``pieces``
    tasks of about n / pieces rows.
    """
    drawn = df.withColumn("_key", random_key(seed, keys)).withColumn(
        "_piece", F.expr(f"cast(_key div {-(-(1 << BITS) // pieces)} as int)")
    )
    drawn = materialize(drawn, "positions")
    before = Window.partitionBy(by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        drawn.groupBy(by, "_piece")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(F.col(by).alias("_by"), F.col("_piece").alias("_p"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy(by, "_piece").orderBy("_key", *keys)
    return (
        drawn.withColumn("_nth", F.row_number().over(inside))
        .join(F.broadcast(first), F.col(by).eqNullSafe(F.col("_by")) & (F.col("_piece") == F.col("_p")))
        .withColumn(out, F.col("_first") + F.col("_nth") - 1)
        .drop("_key", "_piece", "_by", "_p", "_first", "_nth")
    )
