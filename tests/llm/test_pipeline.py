"""The corpus pipeline from documents to token files, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from factorlens.session import work_path


def prose(seed: int, n: int = 120) -> str:
    """Invented sentences without repeats."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def test_what_stays_and_how_a_stopped_run_goes_on(spark, tmp_path, monkeypatch):
    passage = prose(99, 30)
    texts = {i: prose(i) for i in range(1, 9)}
    texts |= {10: texts[1], 11: texts[2] + " end", 12: "buy now " * 60, 13: None, 14: "", 15: prose(15) + " " + passage, 16: "# $ % & " * 30}
    docs = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    calls = []

    def noted(name, stage):
        def work(*args):
            calls.append(name)
            if calls.count("source mixing") == 1 and name == "source mixing":
                raise KeyboardInterrupt  # stopped in its fourth stage
            return stage(*args)

        return name, work

    monkeypatch.setattr(pipeline, "STAGES", [noted(*s) for s in pipeline.STAGES])
    target = work_path(spark, "pipeline")
    with pytest.raises(KeyboardInterrupt):
        pipeline.run(spark, str(tmp_path), target)
    rows = pipeline.run(spark, str(tmp_path), target).collect()
    assert {r.doc_id for r in rows} == set(range(1, 9)) and len(rows) == 8
    assert sorted(r.start for r in rows)[0] == 0 and all(r.n_tokens > 120 for r in rows)
    assert calls == [name for name, _ in pipeline.STAGES[:4]] + [name for name, _ in pipeline.STAGES[3:]]
