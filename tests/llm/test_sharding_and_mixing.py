"""Shard sizes, slots and their uniformity; the schedule's distance from the target weights."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorlens.llm.mixing import in_mixed_order, mix_sources, schedule
from factorlens.llm.sharding import _hypergeometric, communication_matrix, shuffle_into_shards


@pytest.mark.parametrize("n", [0, 1, 39, 1003])
def test_sizes_and_slots(spark, n):
    df = spark.range(n).selectExpr("if(id % 10 = 3, null, id) k", "id % 3 v", "'x' shard")
    rows = shuffle_into_shards(df, ["k", "v"], 40, rows_in_task=50).collect()
    assert Counter((r.k, r.v) for r in rows) == Counter((r.k, r.v) for r in df.collect())
    sizes = Counter(r.shard for r in rows)
    assert all(sizes.get(s, 0) in (n // 40, -(-n // 40)) for s in range(40))
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(c)) for s, c in sizes.items())


def test_every_row_reaches_every_shard_and_slot_alike(spark):
    hits, first = np.zeros((12, 3)), Counter()
    for seed in range(60):
        rows = shuffle_into_shards(spark.range(12), ["id"], 3, seed=10 * seed).collect()
        for r in rows:
            hits[r.id, r.shard] += 1
            first[r.id] += r.slot == 0
    assert hits.min() > 6 and hits.max() < 36  # 20 expected
    assert max(first.values()) < 32 and len(first) == 12  # 15 expected


def test_matrix_sums_and_mean():
    sizes = [0, 10, 300, 7, 90]
    draws = [communication_matrix(sizes, 4, seed) for seed in range(400)]
    for m in draws:
        assert m.sum(axis=1).tolist() == sizes
        assert m.sum(axis=0).tolist() == [102, 102, 102, 101]
    assert np.allclose(np.mean(draws, axis=0)[2], 300 / 4, atol=1)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.sampled_from("abcdef"), st.tuples(st.integers(0, 60), st.integers(1, 20)), min_size=1))
def test_schedule_stays_within_one_block(sources):
    blocks, parts = {s: n for s, (n, _) in sources.items()}, {s: p for s, (_, p) in sources.items()}
    line: dict[int, str] = {}
    ends = set()
    for s, first, end, n, turn, start, slots in schedule(blocks, parts):
        ends.add(start)
        for b in range(end - first):
            slot = start + b // n * turn + slots[b % n]
            assert slot not in line
            line[slot] = s
    assert sorted(line) == list(range(sum(blocks.values())))
    assert Counter(line.values()) == Counter({s: n for s, n in blocks.items() if n})
    left, since, seen = dict(blocks), 0, Counter()
    for slot in range(len(line)):
        if slot in ends:
            since, seen = slot, Counter()
            active = {s: parts[s] for s, n in left.items() if n}
        seen[line[slot]] += 1
        left[line[slot]] -= 1
        assert all(abs(seen[s] - (slot + 1 - since) * p / sum(active.values())) < 1 for s, p in active.items())


def test_mixture_keeps_every_row(spark):
    df = spark.range(500).selectExpr("id doc_id", "if(id < 300, 'big', if(id < 310, null, 's' || id % 4)) source", "id slot")
    rows = mix_sources(df, parts={"big": 5}, block_rows=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(500))
    assert len({(r.slot, r.place) for r in rows}) == 500
    assert max(Counter(r.slot for r in rows).values()) == 8
    mixed = in_mixed_order(df, parts={"big": 5}, block_rows=8)
    assert mixed.columns == df.columns
    order = sorted(rows, key=lambda r: (r.slot, r.place))
    assert [r.doc_id for r in mixed.collect()] == [r.doc_id for r in order]
    assert in_mixed_order(df.limit(0)).collect() == []


def test_draws_follow_the_law_at_any_size():
    draw = np.random.default_rng(4)
    for good, bad, taken in ((7, 9, 5), (30, 12, 20), (1_000_000_000, 39_000_000_000, 1_000_000), (30_000_000_000, 10_000_000_000, 2_000_000)):
        total, n = good + bad, 3000
        found = np.array([_hypergeometric(draw, good, bad, taken) for _ in range(n)])
        mean = taken * good / total
        variance = mean * (bad / total) * (total - taken) / (total - 1)
        assert abs(found.mean() - mean) < 5 * (variance / n) ** 0.5
        assert 0.85 < found.var() / variance < 1.15
    assert [_hypergeometric(draw, *x) for x in ((0, 5, 3), (5, 0, 3), (4, 5, 9), (4, 5, 0))] == [0, 3, 4, 0]
    sizes = [2_000_000_000, 5, 0, 3_000_000_001]
    matrix = communication_matrix(sizes, 3, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0
