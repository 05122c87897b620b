"""Bytes left after removing repeated passages, against a search over every string."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlens.llm import repeated_passages
from factorlens.llm.repeated_passages import drop_repeated_passages


def plain(texts: list[bytes], length: int) -> list[tuple]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(t) else 0
        out.append((bytes(b for b, g in zip(t, gone, strict=False) if not g), len(t), int(gone.sum()), spans))
    return out


@pytest.mark.parametrize("key_bytes", [1 << 20, 300, 0])
def test_every_repeated_byte_goes(spark, monkeypatch, key_bytes):
    monkeypatch.setattr(repeated_passages, "KEY_BYTES", key_bytes, raising=False)
    rng = np.random.default_rng(4)
    letters = np.array(list("abcdeé "))
    pool = ["".join(rng.choice(letters, n)) for n in (39, 40, 41, 90, 300)]
    texts = ["".join(rng.choice(letters, 30)) + pool[k % 5] + "".join(rng.choice(letters, k % 7)) for k in range(40)]
    texts += [pool[4], pool[4], None, "", "x" * 300, "ab" * 45, "\0" * 50, "y" * 40, pool[3] + pool[3], pool[4][10:200] + pool[3][:60]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_bytes int")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeated_passages(docs, length=40, anchor=13).collect()}
    want = plain([(t or "").encode() for t in texts], 40)
    assert [got[i] for i in range(len(texts))] == want
    assert drop_repeated_passages(docs.limit(0)).collect() == []


def test_no_task_gets_all_texts_that_share_a_passage(spark, monkeypatch):
    """One passage, followed by different text in each of many texts."""
    letters, rng = np.array(list("abcdefgh ")), np.random.default_rng(6)
    passage = "".join(rng.choice(letters, 250))
    texts = [passage + "".join(rng.choice(letters, 250)) for _ in range(6000)]
    sizes, sort = [], repeated_passages._repeats

    def watched(pieces, *options):
        by_key = pieces.groupBy("key").agg(F.sum(F.octet_length("piece")).alias("n"))
        sizes.append(by_key.agg(F.max("n")).first()[0] or 0)
        return sort(pieces, *options)

    monkeypatch.setattr(repeated_passages, "_repeats", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain([t.encode() for t in texts], 200)
    assert sizes and max(sizes) <= 1 << 20


def test_repeated_rows_are_copies(spark):
    docs = spark.createDataFrame([(None, "a1" * 30), (7, "bcdefgh" * 3 + "x" * 9), (7, "bcdefgh" * 3 + "x" * 9)], "doc_id bigint, text string")
    got = [(r.doc_id, r.n_removed) for r in drop_repeated_passages(docs, length=25, anchor=9).collect()]
    assert sorted(got, key=str) == [(7, 30), (7, 30), (None, 60)]
