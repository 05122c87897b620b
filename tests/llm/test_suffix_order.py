"""Repeated positions found by induced sorting against a plain search."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from factorlens.llm.suffix_order import SuffixOrder


def plain(text: bytes, depth: int) -> list[bool]:
    padded = text + bytes(depth)
    starts: dict[bytes, int] = {}
    for i in range(len(text)):
        starts[padded[i : i + depth]] = starts.get(padded[i : i + depth], 0) + 1
    return [starts[padded[i : i + depth]] > 1 for i in range(len(text))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=30) | st.text("abcde", max_size=30), max_size=8), st.integers(1, 9), st.sampled_from([1, 7, 1000]))
@example(["aaaaaaaaaaaa", "aaaaaaaab", "baaaaaaaaa"], 5, 1)
@example([], 3, 1)
def test_repeats_of_small_texts(pieces, depth, limit):
    text = b"".join(p.encode() + b"\1" for p in pieces)
    found = SuffixOrder(np.frombuffer(text, np.uint8), depth, limit).run()
    inside = [1 not in text[i : i + depth] and i + depth < len(text) for i in range(len(text))]
    want = plain(text, depth)
    assert [f for f, x in zip(found.tolist(), inside, strict=True) if x] == [w for w, x in zip(want, inside, strict=True) if x]


@pytest.mark.parametrize("limit", [5000, 1 << 23])
def test_long_repeats(limit):
    rng = np.random.default_rng(2)
    pool = [rng.integers(97, 103, n, np.uint8).tobytes() for n in (150, 199, 200, 201, 900)]
    parts = [pool[k] + rng.integers(97, 103, 40, np.uint8).tobytes() for k in rng.integers(0, 5, 60)]
    text = b"\1".join([*parts, b"=" * 1500, b"xy" * 700, b"-" * 150 + b"=" * 260]) + b"\1"
    found = SuffixOrder(np.frombuffer(text, np.uint8), 200, limit).run()
    want = plain(text, 200)
    assert all(f == w for i, (f, w) in enumerate(zip(found.tolist(), want, strict=True)) if 1 not in text[i : i + 200])
