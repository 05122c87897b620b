"""A uniform shuffle of rows into shards whose sizes differ by one row at most.

Rows lie in blocks.  How many rows of each block go to each shard is drawn
first, as a matrix with the block sizes as row sums and the shard sizes as
column sums (a multivariate hypergeometric draw, what a full shuffle would
give).  Each block is then put in random order and cut by its row of the
matrix, the rows are exchanged, and each shard is put in random order again.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .numbering import random_key, random_positions

#: blocks of even the smallest table, so that a few tasks share it
LEAST_BLOCKS = 64

def communication_matrix(block_sizes: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many rows of each block go to each shard; shard sizes are at most one apart."""
    total = sum(block_sizes)
    left = np.full(shards, total // shards, np.int64)
    left[: total % shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(block_sizes), shards), np.int64)
    for block, size in enumerate(block_sizes):
        rest, over = int(size), int(left.sum())
        for shard in range(shards):
            over -= int(left[shard])
            matrix[block, shard] = taken = _hypergeometric(draw, int(left[shard]), over, rest)
            rest -= taken
        left -= matrix[block]
    return matrix


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """Good ones among ``taken`` drawn from good + bad, by rejection from the binomial law, at any size.

    If every item is taken with the same chance, the numbers of good and bad
    ones are binomial, and given their sum the good ones follow the law wanted
    here.  So the good ones are drawn first and kept as often as the bad ones
    would then come to the right sum, relative to their most likely number.
    """
    if good > bad:
        return taken - _hypergeometric(draw, bad, good, taken)
    total = good + bad
    if taken == 0 or good == 0 or taken == total:
        return min(good, taken)
    chance, odds = taken / total, taken / (total - taken)
    likely = min(bad, (bad + 1) * taken // total)
    while True:
        found = int(draw.binomial(good, chance))
        other = taken - found
        if 0 <= other <= bad:
            steps = np.arange(min(other, likely) + 1, max(other, likely) + 1, dtype=np.float64)
            change = float(np.log((bad - steps + 1) / steps * odds).sum())
            if np.log(draw.random()) <= (change if other > likely else -change):
                return found


def shuffle_into_shards(df: DataFrame, keys: Sequence[str], shards: int, seed: int = 7, rows_in_task: int = 1_000_000) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot``, the row's place in its shard, from 0 without gaps.

    ``keys`` tell rows apart and may be null; rows equal in all keys are put
    next to each other before the exchange.  Columns already named ``shard`` or
    ``slot`` are replaced.  Select narrow columns before calling and join wide
    ones afterwards.  There are as many blocks as keep the rows sorted in one
    task at about ``rows_in_task``; the matrix has a number for each block and
    shard.  An empty table gives an empty result.
    """
    keys = list(keys)
    blocks = -(-df.count() // rows_in_task) + LEAST_BLOCKS
    rows = df.drop("shard", "slot").withColumn("_block", (random_key(seed, keys) % blocks).cast("int"))
    rows = materialize(rows, "blocks")
    sizes = dict(rows.groupBy("_block").count().collect())  # one number for each block
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    ends = json.dumps([{"_block": i, "_ends": row} for i, row in enumerate(np.cumsum(matrix, axis=1).tolist())])
    ends = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(ends), "array<struct<_block: int, _ends: array<bigint>>>")))
    local = Window.partitionBy("_block").orderBy(random_key(seed + 1, keys), *keys)
    cut = (
        rows.withColumn("_row", F.row_number().over(local))
        .join(F.broadcast(ends), "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_row"))))
        .drop("_block", "_row", "_ends")
    )
    return random_positions(cut, "shard", keys, "slot", seed + 2, pieces=-(-blocks // shards) + 1)

