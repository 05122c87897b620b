"""Importance resampling against plain counting over whole texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from factorlens.llm.importance import resample


def plain(docs, target, longest=1, buckets=10_000, min_words=20, percent=10):
    def words(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def marks(text):
        w = words(text)
        grams = [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return [zlib.crc32(g.encode()) % buckets for g in grams]

    s, t = Counter(m for _, x in docs for m in marks(x)), Counter(m for x in target for m in marks(x))
    total_s, total_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))

    out = {}
    for i, text in docs:
        weight = sum(map(gain, marks(text)))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(marks(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i, text in docs if len(words(text)) >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(fit[: percent * len(fit) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def made_up_documents():
    """Invented texts for the test, with signs, other scripts, empty texts and one long text."""
    rng = random.Random(5)
    words = ["The", "ÉTÉ", "été", "x1", "don't", "a-b", "naïve", "語", "\x00", "§", *(f"w{i}" for i in range(300))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([5, 19, 20, 60])))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "Word, " * 120_000), (204, docs[3][1]), (205, docs[3][1])]
    return docs, [None, "", *(" ".join(rng.choices(words[:60], k=40)) for _ in range(10))]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_draw(spark, longest):
    docs, target = made_up_documents()
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id bigint, text string, rank int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r[0]: tuple(r)[1:] for r in resample(frame, wanted, longest=longest).collect()}
    assert got == plain(docs, target, longest)
    assert sum(r[3] is not None for r in got.values()) > 5


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "b " * 30), (1, "c " * 30), (1, "c " * 30)], "doc_id bigint, text string")
    none = docs.limit(0)
    rows = resample(docs, none, percent=50).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert resample(none, docs).collect() == []
