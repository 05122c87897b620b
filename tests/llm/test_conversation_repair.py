"""Conversation repair against trying every edit sequence."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from factorlens.llm.conversation_repair import TERMINALS, Grammar, _then, _turn_table, cheapest_edits, joined_digests, repair_conversations

SPACES = " \t\n\x0b\x0c\r"
SOUND = re.compile("(s?(ua)+)?")


def fault(rows, i):
    role, text = rows[i]
    if not text.strip(SPACES):
        return "blank"
    if rows[i] in rows[:i]:
        return "duplicate"
    return "" if text.rstrip(SPACES)[-1] in ".!?" else "truncated"


def plain(turns):
    """Faults, cost, audit and repaired lines of one conversation, by trying all edits up to the price of deleting everything."""
    rows = [(r or "", x or "") for _, r, x in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))]
    faults = [fault(rows, i) for i in range(len(rows))]
    numbers = [t[0] for t in turns if t[0] is not None]
    best = (4 * len(rows), "D" * len(rows), [])

    def go(i, cost, audit, out):
        nonlocal best
        if (cost, audit) > best[:2] and cost >= best[0]:
            return
        if i == len(rows) and SOUND.fullmatch("".join(r[:1] or "?" for r, _ in out)):
            best = min(best, (cost, audit, out))
        for who in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*out, (who, "")])
        if i == len(rows):
            return
        go(i + 1, cost + 4, audit + "D", out)
        if faults[i] not in ("blank", "duplicate"):
            extra = 3 * (faults[i] == "truncated")
            go(i + 1, cost + extra, audit + "K", [*out, rows[i]])
            for who in ("user", "assistant"):
                go(i + 1, cost + extra + 3, audit + "R", [*out, (who, rows[i][1])])

    go(0, 0, "", [])
    initials = [r[:1] for r, _ in rows]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": best[0],
        "audit": best[1],
    }, [":".join(line) for line in best[2]]


def made_up_conversations():
    """Invented chat turns for the test, with every kind of fault."""
    rng = random.Random(8)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", None, "über. ", "ok.\t", "a", "b.", "c.", "d."]
    convs = {c: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for c in range(60)}
    convs[100] = [(i, "user" if i % 2 == 0 else "assistant", f"line {i}.") for i in range(6)]
    convs[101] = [(0, "user", "x" * 700_000), (1, "assistant", "y" * 700_000 + ".")]
    convs[None] = [(None, "user", "Hello."), (None, "assistant", "Hi.")]
    return convs


def test_repairs_equal_trying_everything(spark):
    convs = made_up_conversations()
    rows = [(c, *t, 1) for c, turns in convs.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int")
    found = repair_conversations(frame)
    got = {r.conv_id: r.asDict() for r in found.conversations.collect()}
    lines = {}
    for r in sorted(found.turns.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in joined_digests(found.turns, "conv_id", "place", F.concat_ws(":", "role", "text")).collect()}
    assert got.keys() == convs.keys()
    for c, turns in convs.items():
        want, repaired = plain(turns)
        assert {k: got[c][k] for k in want} == want, (c, turns)
        assert lines.get(c, []) == repaired
        if repaired:
            assert digests[c] == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_a_grammar_changes_no_result():
    plain_tables = {s: _turn_table(s) for s in TERMINALS}
    deep = dict(plain_tables)
    new_signs = [chr(0xE000 + i) for i in range(4)]
    rules = list(zip(["ua", new_signs[0] * 2, "ux", "Ao"], new_signs))
    for pair, new in rules:
        deep[new] = _then(deep[pair[0]], deep[pair[1]])
    rng = random.Random(2)
    for _ in range(300):
        signs = "".join(rng.choices(TERMINALS, k=rng.randrange(30))) + "ua" * rng.randrange(9)
        assert cheapest_edits(signs, Grammar(rules, deep)) == cheapest_edits(signs, Grammar([], plain_tables))


def test_long_and_empty_conversations(spark):
    long = spark.range(30_000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('turn ', id, if(id = 9000, '', '.')) text"
    )
    row = repair_conversations(long).conversations.collect()
    assert [(r.cost, r.audit, r.truncated, r.illegal, r.gaps) for r in row] == [(3, "K" * 30_000, 1, 0, 0)]
    none = repair_conversations(long.limit(0))
    assert none.conversations.collect() == [] and none.turns.collect() == []
