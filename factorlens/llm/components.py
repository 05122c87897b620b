"""Connected components of a graph kept as a table of links.

Alternates two steps until the links no longer change: every node passes its
smallest neighbour to its larger neighbours, then to its smaller ones.  The
links end up as stars around each component's smallest node, in a number of
rounds that grows with the logarithm of the longest chain.  Each round is
written to the shared folder, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, release


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = _smallest(both).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    near = _smallest(links)
    moved = links.join(near, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(near.select("a", F.col("m").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between comparable ids: (node, component), component being the smallest id reachable.

    Nodes without links do not appear.  Links from a node to itself, repeated
    links and links with a null end are ignored.
    """
    now = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _state(now)
    while True:
        larger = materialize(_to_larger(now), "links")
        after = materialize(_to_smaller(larger), "links")
        release(now, larger)
        now, before, state = after, state, _state(after)
        if state == before:
            break
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
