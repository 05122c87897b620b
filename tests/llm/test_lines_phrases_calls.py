"""Boilerplate lines, benchmark phrases and tool calls against plain computations."""

from __future__ import annotations

import json
import random
import re

import numpy as np
import pytest

from factorlens.llm.line_spread import drop_boilerplate
from factorlens.llm.phrase_index import build_index, contamination, drop_contaminated, near_matches
from factorlens.llm.tool_calls import call_depths, canonical_json, link_tool_calls


def test_lines_on_many_sites_go(spark):
    lines = {"Home | About": 12, " Share this ": 10, "nine sites": 9, "eleven": 11, "Once": 1}
    rows = [(100 * k + s, f"text {k} {s}\n{line}\n\n{line.strip()}", f"site{s}") for k, (line, n) in enumerate(lines.items()) for s in range(n)]
    rows += [(9000 + i, "nine sites", "site0") for i in range(50)] + [(9100, None, "a"), (9101, "", None), (9102, "eleven", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_boilerplate(docs).collect()}
    common = {x.strip() for x, n in lines.items() if n >= 10}
    for i, text, _ in rows:
        kept = [x for x in (text or "").split("\n") if x.strip() not in common]
        n = 0 if text is None else text.count("\n") + 1
        assert got[i] == (None if text is None else "\n".join(kept), n, n - len(kept) if text else 0), i
    assert drop_boilerplate(docs.limit(0)).collect() == []


def plain_hits(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        size = min(10, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("few_items", [True, False])
def test_benchmark_phrases(spark, few_items):
    """With few items their terms go to every task; with many, which a limit of no bytes stands for, joins shuffle."""
    rng = np.random.default_rng(1)
    words = ["The", "of", "a", "été", "x1"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words, n)) for n in (12, 30, 9, 25, 14)] + ["of a of a of a of a of a of a of", "Zebra!", None, "", "?!"]
    items = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, texts[1]), (None, " ".join(rng.choice(words, 11)))]
    cut = [" ".join(t.split(" ")[a:b]) for t in texts[:4] for a, b in ((0, 10), (1, 12), (0, 9), (2, 40))]
    docs = [f"{rng.choice(words)}, {c.upper()}\n{' '.join(rng.choice(words, 15))} {c} {c}" for c in cut if "É" not in c.upper()]
    docs += [*texts, "of a " * 30, "zebra zebra", "a zebra.", items[-1][1], " ".join(t for t in texts if t)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id bigint, text string, item int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, usual if few_items else "-1")
    try:
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(frame, bench).collect()}
    finally:
        spark.conf.set(limit, usual)
    want = {i: plain_hits(t, items) for i, t in enumerate(docs)}
    assert got == want
    if few_items:
        clean = drop_contaminated(frame, bench)
        assert clean.columns == frame.columns
        assert sorted(r.doc_id for r in clean.collect()) == [i for i in want if not want[i][1]]
        assert [r.n_hit for r in contamination(frame, bench.limit(0)).collect()] == [0] * len(docs)


def test_benchmark_phrases_in_rows_without_an_id_of_their_own(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, f"so {passage}"), (None, "nothing here"), (7, f"{passage} again"), (7, "nothing there"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    got = [(r.doc_id, r.n_words, r.n_hit) for r in contamination(docs, bench).collect()]
    assert sorted(got, key=str) == [(7, 11, 10), (7, 2, 0), (8, 0, 0), (None, 11, 10), (None, 2, 0)]
    assert {tuple(r) for r in drop_contaminated(docs, bench).collect()} == {rows[1], rows[3], rows[4]}


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red big fox"), (2, "fox a a a a red"), (3, "red red")], "doc_id int, text string")
    items = spark.createDataFrame([("q", ["fox", "red"])], "item string, terms array<string>")
    found = near_matches(build_index(docs, "doc_id", "text"), items, 3).collect()
    assert [tuple(r) for r in found] == [(1, "q", 0)]


def test_tool_calls(spark):
    """The calls and results are invented for the test."""
    calls = [
        (1, 1, "c", "add", '{"b": 2.50, "a": 1}', ["b"]),
        (1, 2, "b", "find", '{"text":"x","deep":{"z":1,"a":[true,null]}}', ["a", "gone"]),
        (1, 3, "a", "find", '{"text": 5, "more": 1}', None),
        (1, 4, "p", "add", "[1]", ["q"]),
        (1, 5, "q", "nothing", "{", ["p"]),
        (2, 1, "a", "add", '{"a":"1"}', []),
        (2, 1, None, "add", None, []),
    ]
    results = [(1, "a", "ra"), (1, "a", "ra"), (1, "b", "rb"), (1, "c", None), (3, "a", "lost")]
    params = [("add", [("a", "integer", True), ("b", "number", False)]), ("find", [("text", "string", True), ("deep", "object", False)])]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv int, turn int, id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv int, id string, content string"),
        spark.createDataFrame(params, "name string, params array<struct<name string, kind string, required boolean>>"),
    ).collect()
    found = {(r.conv, r.id): (r.depth, r.status, r.faults) for r in got}
    assert len(got) == 8 and found == {
        (1, "a"): (0, "linked", ["text is integer", "unknown more"]),
        (1, "b"): (1, "linked", []),
        (1, "c"): (2, "linked", []),
        (1, "p"): (None, "circular", ["not a JSON object"]),
        (1, "q"): (None, "circular", ["unknown tool"]),
        (2, "a"): (0, "unanswered", ["a is string"]),
        (2, None): (None, "unanswered", ["not a JSON object"]),
        (3, "a"): (None, "orphan", []),
    }
    lines = {(r.conv, r.id): r.line for r in got}
    assert lines[1, "b"] == '{"arguments":{"deep":{"a":[true,null],"z":1},"text":"x"},"id":"b","name":"find","result":"rb"}'
    assert all(json.loads(x) for x in lines.values())


def test_exchanges_are_numbered_after_what_they_need(spark):
    calls = [(1, 5 - i, f"c{i}", "t", "{}", [f"c{i - 1}"]) for i in range(5)] + [(None, 1, "x", "t", "{}", []), (None, 2, "y", "t", "{}", [])]
    none = spark.createDataFrame([], "conv int, id string, content string")
    tools = spark.createDataFrame([], "name string, params array<struct<name string, kind string, required boolean>>")
    frame = spark.createDataFrame(calls, "conv int, turn int, id string, name string, arguments string, needs array<string>")
    got = link_tool_calls(frame, none, tools).collect()
    assert {(r.conv, r.id): r.place for r in got} == {(1, f"c{i}"): i for i in range(5)} | {(None, "x"): 0, (None, "y"): 1}
    assert link_tool_calls(frame.limit(0), none, tools).collect() == []


def test_equal_numbers_give_equal_json(spark):
    same = [["1e2", "100", "100.0", "1.0E+2"], ["0.1e-9", "1e-10", "0.0000000001"], ["2.50", "2.5"], ["-0.0", "0", "-0"], ["12345678", "1.2345678e7"]]
    rows = [(i, f'{{"b": [{n}, "x:{n}, \\\\"], "a\\"1.0": {n}}}') for i, group in enumerate(same) for n in group]
    rows += [(9, '{"id": 12345678901234567890, "s": "' + "1.0\\n" * 40_000 + '"}'), (10, "{"), (11, None)]
    got = spark.createDataFrame(rows, "i int, text string").select("i", "text", canonical_json("text").alias("json")).collect()
    plain = ["100", "1E-10", "2.5", "0", "12345678"]
    for r in got[:-3]:
        want = json.loads(r.text)
        assert json.loads(r.json) == want and r.json.startswith('{"a\\"1.0":' + plain[r.i] + ',"b":[' + plain[r.i] + ',"x:'), r
    assert got[-3].json.startswith('{"id":12345678901234567890,"s":"1.0\\n1.0') and [r.json for r in got[-2:]] == [None, None]


def test_depths_equal_a_plain_walk(spark):
    """Random needs, long chains, circles and calls that wait for circles."""
    draw = random.Random(5)
    needs = {(1, i): {i - 1} for i in range(1, 70)} | {(1, 0): set()}
    needs |= {(2, i): {draw.randrange(i) for _ in range(draw.randrange(4))} if i else set() for i in range(60)}
    needs |= {(3, i): {draw.randrange(25) for _ in range(draw.randrange(3))} for i in range(25)}
    needs |= {(4, i): {(i + 1) % 3} for i in range(3)} | {(4, 3): {0, 4}, (4, 4): set()}
    needs |= {(5, i): {0, 1, 2} - {i} for i in range(3)} | {(5, 3): {2}, (5, 4): {9}}
    depths: dict[tuple[int, int], int] = {}
    for _ in needs:
        for (conv, i), wants in needs.items():
            known = [depths.get((conv, w)) for w in wants if (conv, w) in needs]
            if None not in known:
                depths[conv, i] = max(known, default=-1) + 1
    rows = [(c, str(i), [str(w) for w in wants]) for (c, i), wants in needs.items()]
    got = call_depths(spark.createDataFrame(rows, "conv int, id string, needs array<string>")).collect()
    assert len(got) == len(needs)
    assert {(r.conv, int(r.id)): r.depth for r in got} == {k: depths.get(k) for k in needs}
    nothing = spark.createDataFrame([], "conv int, id string, needs array<string>")
    assert call_depths(nothing).count() == 0
