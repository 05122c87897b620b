"""Repetition measures against plain counting over every window and line."""

from __future__ import annotations

import re

import numpy as np
import pytest

from factorlens.llm.repetition import NGRAM_LIMITS, keep_good, repetition_scores


def plain(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    chars = sum(map(len, words)) or 1

    def marked(n, later_only):
        seen, first, cover = {}, {}, set()
        grams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for g in grams:
            seen[g] = seen.get(g, 0) + 1
        for i, g in enumerate(grams):
            if seen[g] > 1 and not (later_only and first.setdefault(g, i) == i):
                cover |= set(range(i, i + n))
        return cover

    lines, seen, dup = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)], set(), []
    for line in lines:
        if line in seen:
            dup.append(line)
        seen.add(line)
    out = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(dup),
        "n_repeat_words": len(marked(3, False)),
        "dup_line_chars": sum(len(w) for x in dup for w in re.findall(r"[^\x20\x09-\x0D]+", x)) / chars,
    }
    out |= {f"dup_{n}gram_chars": sum(len(words[i]) for i in marked(n, True)) / chars for n in NGRAM_LIMITS}
    out["base_failed"] = len(words) < 50 or 100 * out["n_repeat_words"] > 50 * len(words)
    fine = out["dup_line_chars"] <= 0.2 and out["n_symbols"] <= 0.1 * len(words)
    out["kept"] = not out["base_failed"] and fine and all(out[f"dup_{n}gram_chars"] <= v for n, v in NGRAM_LIMITS.items())
    return out


def made_up_texts() -> list[str | None]:
    """Invented texts for the test, with repeated lines and phrases."""
    rng = np.random.default_rng(3)
    words = ["a", "é<", "#b", "cc", "dd|d", "*"] + [f"w{i}" for i in range(200)]
    prose = [" ".join(rng.choice(words, 70)) for _ in range(6)]
    few = [" ".join(rng.choice(words[:6], 60)) for _ in range(2)]
    return [
        None, "", "\n \n\t", "one", "x " * 500, "\n".join(prose), "\n".join([prose[0]] * 3 + prose[:3]),
        prose[1] + "\n" + prose[1] + " ", *few, *prose, "same line\n\nsame line\nother\n" * 40, "a\rb\x0bc\n" * 3, prose[2] + "\n\n" + prose[3] + "\n" + prose[2],
    ]


def test_measures_and_verdicts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int")
    rows = {r.doc_id: r.asDict() for r in repetition_scores(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text)
        assert {k: rows[i][k] for k in want} == pytest.approx(want), i
    good = keep_good(docs)
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == [i for i, t in enumerate(texts) if plain(t)["kept"]]
    assert repetition_scores(docs.limit(0)).collect() == []


def test_rows_without_an_id_of_their_own_are_judged_apart(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(None, good), (None, "too short"), (3, good), (3, None)]
    kept = keep_good(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[2]} and len(kept) == 2
