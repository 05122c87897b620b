"""Repairing damaged conversations by the cheapest edits.

A sound conversation is empty, or a system turn at most, then user and
assistant in turns, the assistant last.  Turns may be kept, deleted, given the
other speaker, or empty ones put in; every edit has a price.

Each turn becomes a sign for its speaker and fault, each conversation a string
of signs.  The pairs of signs that are most common over all conversations are
replaced by new signs, round after round (Re-Pair), which gives a grammar that
all conversations share.  For every rule, a table says what the cheapest edits
cost between any two states of a conversation, and which they are; it is made
from the tables of the rule's two halves by min-plus multiplication.  A
conversation then needs one step for each sign that is left, and its audit is a
chain of the rules' audits.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import start_positions
from ..session import materialize
from .text_blocks import map_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RENAME_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3
#: what a conversation may have come to: nothing yet, a system turn, a user turn, an assistant turn
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = "-sua"
#: who speaks next after each state, for turns that are put in or renamed
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: signs: a turn that must go; else the speaker's initial (o: none of them), in capitals if the text is cut off
MUST_GO = "x"
TERMINALS = MUST_GO + "suaoSUAO"
#: signs gathered in one task before a conversation is put together
TURNS_PER_PIECE = 4096

#: costs and edits (K keep, R rename, D delete, I insert) of the cheapest way from one state to another
Table = dict[tuple[int, int], tuple[int, str]]


def _turn_table(sign: str) -> Table:
    """The cheapest ways over one turn, with up to two turns put in before it."""
    best: Table = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        best[start, end] = min(best.get((start, end), (cost, edits)), (cost, edits))

    extra = CUT_OFF_COST if sign.isupper() else 0
    speaker = SPEAKERS.find(sign.lower())
    for start in NEXT:
        state, cost, edits = start, 0, ""
        for _ in range(3):
            offer(start, state, cost + DELETE_COST, edits + "D")
            if sign != MUST_GO:
                offer(start, NEXT[state], cost + extra + RENAME_COST, edits + "R")
                if speaker == NEXT[state] or (speaker == SYSTEM and state == NOTHING):
                    offer(start, speaker, cost + extra, edits + "K")
            state, cost, edits = NEXT[state], cost + INSERT_COST, edits + "I"
    return best


def _then(first: Table, second: Table) -> Table:
    """Min-plus product: the cheapest ways over two stretches, ties to the edits that come first in ASCII order.

    Of two ways with equal cost and states, neither's edits begin with all of
    the other's, so the choice holds whatever follows.
    """
    best: Table = {}
    for (start, middle), (cost, edits) in first.items():
        for (then, end), (more, rest) in second.items():
            if then == middle:
                way = (cost + more, edits + rest)
                best[start, end] = min(best.get((start, end), way), way)
    return best


class Grammar(NamedTuple):
    """Rules (pair, new sign) in the order they were made, and the table of every sign."""

    rules: list[tuple[str, str]]
    tables: dict[str, Table]


def shared_grammar(sequences: DataFrame, rounds: int) -> Grammar:
    """Re-Pair over all strings of ``signs``: each round replaces the most common pairs that share no sign.

    Pairs are counted over distinct strings and weighted; one number for each
    pair of signs comes to the driver.  A pair that occurs once gets no rule.
    """
    strings = materialize(sequences.groupBy("signs").agg(F.count(F.lit(1)).alias("n")), "signs")
    rules, tables = [], {sign: _turn_table(sign) for sign in TERMINALS}
    for _ in range(rounds):
        pairs = strings.select(F.explode(F.regexp_extract_all("signs", F.lit("(?=(..))"), F.lit(1))).alias("pair"), "n")
        counts = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").collect()
        taken: set[str] = set()
        for pair, _n in sorted(counts, key=lambda r: (-r.n, r.pair)):
            if not taken & set(pair):
                taken |= set(pair)
                new = chr(0xE000 + len(rules))
                rules.append((pair, new))
                tables[new] = _then(tables[pair[0]], tables[pair[1]])
                strings = strings.withColumn("signs", F.replace("signs", F.lit(pair), F.lit(new)))
        if not taken:
            break
    return Grammar(rules, tables)


def cheapest_edits(signs: str, grammar: Grammar) -> tuple[int, str]:
    """Cost and edits that make a conversation sound.

    For each state, the way there is a chain of rule audits; the ways are
    numbered in ASCII order, so ties are settled without spelling them out.
    """
    for pair, new in grammar.rules:
        signs = signs.replace(pair, new)
    ways = {NOTHING: (0, 0, None)}  # state: cost, place in ASCII order, chain
    for sign in signs:
        best: dict[int, tuple] = {}
        for (start, end), (cost, edits) in grammar.tables[sign].items():
            if start in ways:
                before, place, chain = ways[start]
                way = (before + cost, place, edits, chain)
                if end not in best or way[:3] < best[end][:3]:
                    best[end] = way
        order = sorted(best, key=lambda end: best[end][1:3])
        ways = {end: (best[end][0], order.index(end), (best[end][3], best[end][2])) for end in best}
    missing = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to put in at the end
    cost, _, end = min((cost + INSERT_COST * missing[end], place, end) for end, (cost, place, _) in ways.items())
    chain, parts = ways[end][2], ["I" * missing[end]]
    while chain:
        chain, edits = chain
        parts.append(edits)
    return cost, "".join(reversed(parts))


def _script(signs: str, audit: str) -> tuple[list[int], str]:
    """For every edit: the number of its turn (-1: put in) and who speaks after it (-: nobody, the turn is gone)."""
    turns, speakers, state, turn = [], [], NOTHING, 0
    for edit in audit:
        if edit == "D":
            speakers.append("-")
        else:
            state = SYSTEM if edit == "K" and signs[turn].lower() == "s" else NEXT[state]
            speakers.append(SPEAKERS[state])
        turns.append(-1 if edit == "I" else turn)
        turn += edit != "I"
    return turns, "".join(speakers)


def _edit_batches(batches: Iterable[pa.RecordBatch], grammar: Grammar) -> Iterator[pa.RecordBatch]:
    known: dict[str, tuple] = {}
    for batch in batches:
        found = []
        for signs in batch.column(1).to_pylist():
            if signs not in known:
                if len(known) > 10_000:
                    known.clear()
                cost, audit = cheapest_edits(signs, grammar)
                known[signs] = (cost, audit, *_script(signs, audit))
            found.append(known[signs])
        kinds = (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.string())
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["_key", "cost", "audit", "turns", "speakers"])


class Repaired(NamedTuple):
    """``conversations``: faults, cost and edits of each; ``turns``: the repaired turns, numbered by ``place``."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", rounds: int = 6
) -> Repaired:
    """Faults of every conversation and its cheapest repair.

    Turns go by number, null numbers first, equal ones by role and text.  The
    first fault of a turn counts: ``blank`` (no visible character),
    ``duplicate`` (role and text seen earlier in the conversation), or
    ``truncated`` (not ended by ``.``, ``!`` or ``?``).  The first two must be
    deleted.  ``gaps`` are numbers missing between the least and the greatest;
    ``illegal`` counts neighbours that may not follow each other.  Null roles
    and texts are empty ones; turns without a conversation form one of their
    own with a null id.  An empty table gives empty tables.

    A conversation's turns are numbered and judged in many tasks; only its
    signs, one byte for each turn, come together in one.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(
        F.to_json(F.struct(F.col(conv).alias("conv"))).alias("_key"),  # a null does not join
        F.col(conv).alias("_conv"),
        F.col(turn).alias("_turn"),
        F.coalesce(F.col(role), F.lit("")).alias("_role"),
        said.alias("_text"),
    )
    order = [F.col("_turn").asc_nulls_first(), F.col("_role").asc(), F.col("_text").asc()]
    placed = start_positions(rows, order, by=["_key"]).withColumnRenamed("_start", "_at").drop("_total")
    placed = materialize(placed, "turns")

    visible = F.regexp_replace("_text", r"[\x20\x09-\x0D]+$", "")
    signs = placed.select(
        "_key", "_conv", "_turn", "_at",
        F.sha2(F.concat_ws("\x00", "_role", "_text"), 256).alias("_content"),
        F.when(F.substring("_role", 1, 1).isin("s", "u", "a"), F.substring("_role", 1, 1)).otherwise("o").alias("_initial"),
        (visible == "").alias("blank"),
        (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("_cut_off"),
    )
    first = signs.groupBy("_key", "_content").agg(F.min("_at").alias("_at")).select("_key", "_at", F.lit(True).alias("_first"))
    signs = signs.join(first, ["_key", "_at"], "left")
    signs = signs.withColumn("duplicate", ~F.col("blank") & F.col("_first").isNull())
    signs = signs.withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("_cut_off"))
    sign = F.when(F.col("blank") | F.col("duplicate"), MUST_GO).when(F.col("truncated"), F.upper("_initial")).otherwise(F.col("_initial"))

    def in_order(column: str, by: str) -> Column:
        """The strings of a group put together by number."""
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, column))), lambda s: s[column]), "")

    faults = ["blank", "duplicate", "truncated"]
    pieces = signs.withColumns({"_sign": sign, "_piece": F.expr(f"_at div {TURNS_PER_PIECE}")}).groupBy("_key", "_piece").agg(
        in_order("_sign", "_at").alias("signs"),
        in_order("_initial", "_at").alias("_initials"),
        F.first("_conv").alias("_conv"),
        F.min("_turn").alias("_least"),
        F.max("_turn").alias("_most"),
        *[F.count_if(f).alias(f) for f in faults],
    )
    whole = pieces.groupBy("_key").agg(
        in_order("signs", "_piece").alias("signs"),
        in_order("_initials", "_piece").alias("_initials"),
        F.first("_conv").alias("_conv"),
        (F.max("_most") - F.min("_least") + 1).alias("_span"),
        *[F.sum(f).alias(f) for f in faults],
    )
    numbers = placed.select("_key", "_turn").distinct().groupBy("_key").agg(F.count("_turn").alias("_numbers"))
    whole = materialize(whole.join(numbers, "_key"), "conversations")

    grammar = shared_grammar(whole, rounds)
    schema = "_key string, cost bigint, audit string, turns array<bigint>, speakers string"
    edits = materialize(whole.select("_key", "signs").mapInArrow(lambda b: _edit_batches(b, grammar), schema), "edits")
    legal = F.regexp_count("_initials", F.lit("(?=su|ua|au)"))
    conversations = whole.join(edits.select("_key", "cost", "audit"), "_key").select(
        F.col("_conv").alias(conv),
        F.coalesce(F.col("_span") - F.col("_numbers"), F.lit(0)).cast("bigint").alias("gaps"),
        *faults,
        (F.length("_initials") - 1 - legal).cast("bigint").alias("illegal"),
        "cost",
        "audit",
    )

    script = edits.select("_key", F.posexplode(F.arrays_zip("turns", F.split("speakers", "").alias("speakers"))).alias("place", "_edit"))
    script = script.select("_key", "place", F.col("_edit.turns").alias("_at"), F.col("_edit.speakers").alias("_speaker")).where("_speaker != '-'")
    ids = whole.select("_key", "_conv")
    named = F.when(F.col("_speaker") == "u", "user").when(F.col("_speaker") == "a", "assistant")
    kept = F.substring("_role", 1, 1) == F.col("_speaker")
    repaired = script.join(placed.drop("_conv", "_turn"), ["_key", "_at"], "left").join(ids, "_key").select(
        F.col("_conv").alias(conv),
        "place",
        F.when(kept, F.col("_role")).otherwise(named).alias(role),
        F.coalesce("_text", F.lit("")).alias(text),
    )
    return Repaired(conversations, repaired)


def joined_digests(rows: DataFrame, by: str, order: str, line: Column) -> DataFrame:
    """SHA-256 of each group's lines, joined by line feeds in order: ``by`` and ``sha256``.

    Lines stream through a task one batch at a time, so a group of any size
    needs no memory, but its lines are read one after another, as the hash is.
    """
    kind = rows.schema[by].dataType.simpleString()

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(group, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([group], group_type), pa.array([digest.hexdigest()])], ["_by", "sha256"])

        digest = current = group_type = None
        for part in batches:
            group_type = part.column(0).type
            for group, said in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if digest is None or group != current:
                    if digest is not None:
                        yield batch(current, digest)
                    digest, current = hashlib.sha256(said.encode()), group
                else:
                    digest.update(b"\n" + said.encode())
        if digest is not None:
            yield batch(current, digest)

    lines = rows.select(F.col(by).alias("_by"), line.alias("_line"), F.col(order).alias("_order"))
    lines = lines.repartition("_by").sortWithinPartitions("_by", "_order")
    return map_texts(lines.select("_by", "_line"), fn, f"_by {kind}, sha256 string").withColumnRenamed("_by", by)
