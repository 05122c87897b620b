"""Interleaving sources so that every stretch of the output follows the target weights.

Each source is cut into blocks of rows.  With weight w, block j of a source is
released at slot floor(j / w) and due by slot ceil((j + 1) / w); taking the
released block that is due first keeps every source within one block of its
share at every slot (a Pfair schedule on one line).  Weights are whole parts,
so the schedule repeats after as many slots as there are parts, and only one
such turn is worked out; a block's slot then follows from its number.  When a
source runs out, the others go on with their weights in proportion.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import random_positions


def pfair_turn(parts: Mapping[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one turn of sum(parts) slots, earliest deadline first."""
    turn = sum(parts.values())
    waiting = [(0, -(-turn // n), source, 0) for source, n in parts.items()]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {source: [] for source in parts}
    for slot in range(turn):
        while waiting and waiting[0][0] <= slot:
            _, due, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (due, source, block))
        _, source, block = heapq.heappop(ready)
        slots[source].append(slot)
        if block + 1 < (n := parts[source]):
            heapq.heappush(waiting, ((block + 1) * turn // n, -(-(block + 2) * turn // n), source, block + 1))
    return slots


def schedule(blocks: Mapping[str, int], parts: Mapping[str, int]) -> list[tuple]:
    """Phases as (source, first block, end block, parts, turn, first slot, slots in a turn).

    Every phase ends when a source has no blocks left.
    """
    left, done = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0)
    out, start = [], 0
    while left:
        active = {s: parts[s] for s in sorted(left)}
        turn, slots = sum(active.values()), pfair_turn(active)
        end = min((n - 1) // active[s] * turn + slots[s][(n - 1) % active[s]] for s, n in left.items()) + 1
        for s in active:
            taken = end // turn * active[s] + sum(x < end % turn for x in slots[s])
            if taken:
                out.append((s, done[s], done[s] + taken, active[s], turn, start, slots[s]))
            done[s] += taken
            left[s] -= taken
        left = {s: n for s, n in left.items() if n}
        start += end
    return out


def smoothed_parts(counts: Mapping[str, int], power: float = 0.5, total: int = 1000) -> dict[str, int]:
    """Target weights in ``total`` parts from source sizes raised to ``power``; each source has one part at least.

    A power under one gives small sources more than their share of the rows.
    """
    raised = {s: n**power for s, n in counts.items() if n}
    return {s: max(1, round(total * x / sum(raised.values()))) for s, x in raised.items()}


def mix_sources(
    df: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    parts: Mapping[str, int] | None = None,
    block_rows: int = 64,
    seed: int = 11,
) -> DataFrame:
    """(id, source, ``block``, ``slot``, ``place``) of every row; order by slot and place to read the mixture.

    ``parts`` gives each source's weight in whole parts (default:
    ``smoothed_parts``); a source without an entry gets one part.  Rows of a
    source are in random order, ``block_rows`` to a block.  No row is dropped
    or repeated.  A null source counts as the empty name.  The number of
    sources, not of rows, bounds what is planned on the driver.
    """
    rows = df.select(F.col(id_col).alias("_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"))
    counts = dict(rows.groupBy("_source").count().collect())
    given = smoothed_parts(counts) if parts is None else parts
    phases = schedule({s: -(-n // block_rows) for s, n in counts.items()}, {s: max(1, int(given.get(s, 1))) for s in counts})
    kinds = "_s string, _from bigint, _to bigint, _parts bigint, _turn bigint, _start bigint, _slots array<int>"
    plan = F.broadcast(df.sparkSession.createDataFrame(phases, kinds))  # sources x phases rows
    placed = random_positions(rows, "_source", ["_id"], "_row", seed).withColumn("block", F.expr(f"_row div {block_rows}"))
    at = placed.join(plan, (F.col("_source") == F.col("_s")) & (F.col("block") >= F.col("_from")) & (F.col("block") < F.col("_to")))
    slot = F.expr("_start + (block - _from) div _parts * _turn + _slots[cast((block - _from) % _parts as int)]")
    return at.select(
        F.col("_id").alias(id_col), F.col("_source").alias(source_col), "block", slot.alias("slot"), (F.col("_row") % block_rows).cast("int").alias("place")
    )


def in_mixed_order(df: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """All rows and columns of ``df``, ordered as ``mix_sources`` lays them out.

    Rows that share an id keep one place each and stay together.
    """
    order = mix_sources(df, id_col, source_col, **options)
    order = order.groupBy(F.col(id_col).alias("_mixed")).agg(F.min(F.struct("slot", "place")).alias("_at"))
    return df.join(order, F.col(id_col).eqNullSafe(F.col("_mixed"))).orderBy("_at").drop("_mixed", "_at")
