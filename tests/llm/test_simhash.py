"""Fingerprints, the Gray-order index and components against plain computations."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from factorlens.llm import simhash
from factorlens.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list, prints: list[int], most: int = 3) -> dict:
    parent = list(range(len(ids)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    groups: dict = {}
    for i, x in enumerate(ids):
        groups.setdefault(root(i), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def made_up_texts() -> list[str | None]:
    """Invented texts for the test: copies, near copies, white space, long words, empty and null."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeéü"), rng.integers(1, 9))) for _ in range(300)]
    base = [" ".join(rng.choice(words, n)) for n in (0, 1, 2, 3, 40, 300, 900, 900)]
    near = [b.replace(" ", "\n", 1).upper() + " end" * (k % 2) for k, b in enumerate(base) for _ in range(3)]
    return [*base, *near, None, "", " \t\n", "x" * 5000, "a\x0bb\x0cc d", "A b" * 40, "é" * 33 + " b c", *base[4:]]


def test_fingerprints_and_components(spark):
    texts = made_up_texts()
    rows = [(100 - i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_components([r[0] for r in rows], prints)
    assert got == {r[0]: (f"{p:016x}", groups[r[0]]) for r, p in zip(rows, prints, strict=True)}
    kept = simhash.keep_first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect()) == [(0, 4), (0, 4), (4, 4)]


def test_index_links_every_near_pair(spark):
    rng = np.random.default_rng(9)
    base = rng.integers(0, 1 << 63, 60, np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, k, False))) for k in (1, 2, 3, 3, 4, 5) for _ in range(3)]
    codes = sorted({int(b ^ f) for b in base for f in [np.uint64(0), *flips]})
    frame = spark.createDataFrame([(int(np.uint64(c).astype(np.int64)),) for c in codes], "code bigint")
    found = {r.node: r.component for r in components(simhash.near_links(frame, "code")).collect()}
    signed = [int(np.uint64(c).astype(np.int64)) for c in codes]
    want = plain_components(signed, codes)
    assert {c: found.get(c, c) for c in signed} == want


def test_a_group_of_a_third_of_all_codes_is_dealt_out(spark):
    """Codes made up for the test: a third vary one template in few bits, some of them always the same ones."""
    rng = np.random.default_rng(3)
    flips = [sum(1 << int(b) for b in rng.choice(64 if k % 2 else 20, 1 + k % 7, False)) for k in range(500)]
    codes = sorted({0x0123456789ABCDEF ^ f for f in flips} | {int(c) for c in rng.integers(0, 1 << 63, 1000, np.uint64)})
    signed = [int(np.uint64(c).astype(np.int64)) for c in codes]
    frame = spark.createDataFrame([(c,) for c in signed], "code bigint")
    whole = simhash.deal_out(frame, 3, 1 << 14).groupBy("mask", "shared").count().agg({"count": "max"}).first()[0]
    dealt = simhash.deal_out(frame, 3, 40).groupBy("mask", "shared").count().agg({"count": "max"}).first()[0]
    assert whole > 200 and dealt <= 40
    found = {r.node: r.component for r in components(simhash.near_links(frame, "code", most=40)).collect()}
    assert {c: found.get(c, c) for c in signed} == plain_components(signed, codes)


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id + 1 a", "id b").union(spark.sql("select 900L, 901L union all select 5L, 5L"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}
