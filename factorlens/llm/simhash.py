"""Near-duplicate texts by 64-bit fingerprints that differ in few bits.

A fingerprint has a bit set where over half of the text's word shingles have
it set in their XXH64.  Equal fingerprints are collapsed first, so copies cost
one row.  Fingerprints within the allowed distance are then found with an
index in Gray-code order:

* the 64 bits are cut into blocks; two fingerprints within ``max_bits`` agree
  in at least two blocks, so each pair of blocks deals the fingerprints out to
  the tasks by the bits they share there; a group that many fingerprints share
  is dealt out again by the bits it leaves open;
* a task sorts its fingerprints by Gray rank, which puts those with equal
  leading bits side by side, and factors these shared patterns into nodes of
  16, 32, 48 and 64 bits;
* pairs of nodes are compared from the top, adding up the differing bits; a
  pair over the limit drops every fingerprint below it at once.

What a task links it reports as stars, not as all pairs, so a large group of
near copies costs one row for each member.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import default_buckets, materialize
from .components import components
from .text_blocks import SPACE, map_texts, text_blocks, word_bounds

cloudpickle.register_pickle_by_value(sys.modules[__name__])

P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _lanes(data: np.ndarray, kind: str) -> np.ndarray:
    """The little-endian number that starts at every byte."""
    size = np.dtype(kind).itemsize
    return np.ndarray((len(data) - size + 1,), kind, data, 0, (1,))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many byte slices at once; ``data`` needs eight spare bytes at its end."""
    eight, four = _lanes(data, "<u8"), _lanes(data, "<u4")
    at, left = starts.copy(), ends - starts
    with np.errstate(over="ignore"):
        start = np.uint64(seed)
        h = np.full(len(at), start + P5, np.uint64)
        if len(long := np.flatnonzero(left >= 32)):
            lanes = [np.full(len(long), v, np.uint64) for v in (start + P1 + P2, start + P2, start, start - P1)]
            todo = np.arange(len(long))
            while len(todo):
                rows = long[todo]
                for k, lane in enumerate(lanes):
                    lane[todo] = _rotate(lane[todo] + eight[at[rows] + 8 * k] * P2, 31) * P1
                at[rows] += 32
                left[rows] -= 32
                todo = todo[left[rows] >= 32]
            whole = sum((_rotate(lane, r) for lane, r in zip(lanes, (1, 7, 12, 18), strict=True)), np.uint64(0))
            for lane in lanes:
                whole = (whole ^ (_rotate(lane * P2, 31) * P1)) * P1 + P4
            h[long] = whole
        h += (ends - starts).astype(np.uint64)
        todo = np.flatnonzero(left >= 8)
        while len(todo):
            h[todo] = _rotate(h[todo] ^ (_rotate(eight[at[todo]] * P2, 31) * P1), 27) * P1 + P4
            at[todo] += 8
            left[todo] -= 8
            todo = todo[left[todo] >= 8]
        todo = np.flatnonzero(left >= 4)
        h[todo] = _rotate(h[todo] ^ (four[at[todo]].astype(np.uint64) * P1), 23) * P2 + P3
        at[todo] += 4
        left[todo] -= 4
        todo = np.flatnonzero(left)
        while len(todo):
            h[todo] = _rotate(h[todo] ^ (data[at[todo]].astype(np.uint64) * P5), 11) * P1
            at[todo] += 1
            left[todo] -= 1
            todo = todo[left[todo] > 0]
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


#: a byte's eight bits as eight one-byte counters in one number
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For runs of hashes beginning at ``first``: the bits that over half of the run have set."""
    sizes = np.diff(np.append(first, len(hashes)))
    parts = -(-sizes // 255)  # one-byte counters hold 255 at most
    run = np.repeat(np.arange(len(first)), parts)
    run_first = np.cumsum(parts) - parts
    part_at = first[run] + 255 * (np.arange(len(run)) - run_first[run])
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    out = np.zeros(len(first), np.uint64)
    for k in range(8):
        counts = np.add.reduceat(_SPREAD[columns[:, k]], part_at).astype("<u8").view(np.uint8).reshape(-1, 8)
        total = np.add.reduceat(counts.astype(np.int64), run_first, axis=0)
        bits = np.packbits(2 * total > sizes[:, None], axis=1, bitorder="little").ravel()
        out |= bits.astype(np.uint64) << np.uint64(8 * k)
    return out


def fingerprints_of(data: np.ndarray, offsets: np.ndarray, shingle: int, seed: int) -> np.ndarray:
    """The fingerprint of every text of a block; zero for a text without words."""
    out = np.zeros(len(offsets) - 1, np.uint64)
    starts, ends, text = word_bounds(data, offsets)
    if not len(starts):
        return out
    # words joined by one space: of the white space after a word, keep the first character
    space = SPACE[data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    joined = np.append(np.where(space, np.uint8(32), LOWER[data])[keep], np.zeros(8, np.uint8))
    place = np.cumsum(keep) - 1
    starts, ends = place[starts], place[ends - 1] + 1
    n_words = np.bincount(text, minlength=len(out))
    first_word = np.cumsum(n_words) - n_words
    n_shingles = np.maximum(n_words - shingle + 1, np.minimum(n_words, 1))
    owner = np.repeat(np.arange(len(out)), n_shingles)
    first = np.cumsum(n_shingles) - n_shingles
    word = first_word[owner] + np.arange(len(owner)) - first[owner]
    last = np.minimum(word + shingle, first_word[owner] + n_words[owner]) - 1
    hashes = xxh64(joined, starts[word], ends[last], seed)
    some = n_shingles > 0
    out[some] = _majority(hashes, first[some])
    return out


def add_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, out: str = "fingerprint", shingle: int = 3, seed: int = 42
) -> DataFrame:
    """(id, fingerprint as a signed long) of every row; a null text has no words, so its fingerprint is zero."""

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints_of(d, o, shingle, seed) for _, _, d, o in text_blocks(batch.column(1))]
            prints = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["_id", "_fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return map_texts(rows, fn, f"_id {kind}, _fp bigint").select(F.col("_id").alias(id_col), F.col("_fp").alias(out))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in Gray order."""
    for bits in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(bits))
    return codes


def _root(parent: np.ndarray, x: np.ndarray) -> np.ndarray:
    while True:
        up = parent[x]
        if np.array_equal(up, x):
            return x
        parent[x] = parent[up]
        x = up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _root(parent, a), _root(parent, b)
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(parent, b, a)


class GrayIndex:
    """Groups of codes in Gray order, with shared leading bits factored into nodes."""

    LEVELS, WIDTH, PAIRS = 4, 16, 1 << 20

    def __init__(self, group: np.ndarray, codes: np.ndarray) -> None:
        order = np.lexsort((gray_rank(codes), group))
        self.codes, group = codes[order], group[order]
        new = np.ones(len(codes), bool)
        new[1:] = group[1:] != group[:-1]
        self.first = [np.flatnonzero(new)]
        for level in range(1, self.LEVELS + 1):
            top = self.codes >> np.uint64(64 - self.WIDTH * level)
            new = new.copy()
            new[1:] |= top[1:] != top[:-1]
            self.first.append(np.flatnonzero(new))
        # children of node n at a level: child[n] up to child[n + 1] one level below
        self.child = [
            np.append(np.searchsorted(below, above), len(below))
            for above, below in itertools.pairwise(self.first)
        ]

    def stars(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes linked within their groups, each with the first code of its star."""
        parent = np.arange(len(self.first[-1]))
        groups = np.flatnonzero(np.diff(self.child[0]) > 0)
        self._descend(0, groups, groups, np.zeros(len(groups), np.uint8), max_bits, parent)
        leaf = np.arange(len(parent))
        root = _root(parent, leaf.copy())
        moved = root != leaf
        codes = self.codes[self.first[-1]]
        return codes[leaf[moved]], codes[root[moved]]

    def _descend(self, level: int, a: np.ndarray, b: np.ndarray, bits: np.ndarray, most: int, parent: np.ndarray) -> None:
        if level == self.LEVELS:
            _unite(parent, a, b)
            return
        child, first = self.child[level], self.first[level + 1]
        shift, mask = np.uint64(64 - self.WIDTH * (level + 1)), np.uint64((1 << self.WIDTH) - 1)
        width = child[b + 1] - child[b]
        # one child of the left node against all children of the right one
        left = np.repeat(np.arange(len(a)), child[a + 1] - child[a])
        nth = np.arange(len(left)) - np.searchsorted(left, left)
        left_child = child[a[left]] + nth
        ends = np.cumsum(width[left])
        at = 0
        while at < len(left):
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + self.PAIRS, "right")))
            rows = np.arange(at, upto)
            pair = np.repeat(rows, width[left[rows]])
            other = child[b[left[pair]]] + np.arange(len(pair)) - (ends[pair] - width[left[pair]] - done)
            one = left_child[pair]
            apart = (self.codes[first[one]] ^ self.codes[first[other]]) >> shift & mask
            total = bits[left[pair]] + np.bitwise_count(apart)
            keep = (total <= most) & ((a[left[pair]] != b[left[pair]]) | (one <= other))
            if level + 1 == self.LEVELS:
                keep &= one != other
            if keep.any():
                self._descend(level + 1, one[keep], other[keep], total[keep], most, parent)
            at = upto


def _finer_masks(mask: int, max_bits: int) -> list[int]:
    """Masks that add two blocks of the bits outside ``mask``; codes that agree in ``mask`` and link agree in one of them."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = max_bits + 2  # at most ``max_bits`` of them hold a differing bit
    cuts = [round(len(free) * k / blocks) for k in range(blocks + 1)]
    parts = [sum(1 << bit for bit in free[a:b]) for a, b in itertools.pairwise(cuts)]
    return [mask | x | y for x, y in itertools.combinations(parts, 2)]


def _long(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def deal_out(codes: DataFrame, max_bits: int, most: int) -> DataFrame:
    """Distinct codes in groups (mask, shared) of at most ``most``, so that any two that link meet in a group.

    A group has the codes that agree in the bits of its mask.  One that is too
    large is dealt out again by its other bits, until every group is small
    enough; with fewer free bits a group has fewer codes, so this comes to an end.
    """
    most = max(most, 1 << (max_bits + 2))
    key = ["mask", "shared"]
    rest = codes.select(F.lit(0).cast("long").alias("mask"), "code")
    masks, done = [0], None
    while True:
        finer = [(_long(m), F.array(*[_long(x) for x in _finer_masks(m, max_bits)])) for m in masks]
        choices = F.element_at(F.create_map(*itertools.chain(*finer)), F.col("mask"))
        dealt = rest.select(F.explode(choices).alias("mask"), "code")
        if done is not None:
            dealt = dealt.distinct()  # two masks may share a finer one
        dealt = dealt.withColumn("shared", F.col("code").bitwiseAND(F.col("mask")))
        large = materialize(dealt.groupBy(*key).count().where(F.col("count") > most).select(*key), "large_groups")
        split = sorted({r["mask"] % (1 << 64) for r in large.select("mask").distinct().collect()})
        small = (dealt.join(large, key, "left_anti") if split else dealt).select(*key, "code")
        done = small if done is None else done.unionByName(small)
        if not split:
            return done
        masks, rest = split, materialize(dealt.join(large, key, "left_semi").select("mask", "code"), "codes_of_large_groups")


def near_links(prints: DataFrame, code_col: str, max_bits: int = 3, most: int = 1 << 14) -> DataFrame:
    """Links (a, b) that connect distinct codes within ``max_bits`` differing bits, directly or through others.

    Every such pair ends up connected; the links are stars, not all pairs.  No
    more than ``most`` codes are compared with each other in one piece.
    """
    codes = materialize(prints.select(F.col(code_col).alias("code")).distinct(), "codes")
    n = default_buckets(prints.sparkSession)
    dealt = deal_out(codes, max_bits, most).repartition(n, "mask", "shared").sortWithinPartitions("mask", "shared")

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            group = np.cumsum(new)
            shared = np.bincount(group)[group] > 1
            a, b = GrayIndex(group[shared], rows[shared, 2].view(np.uint64)).stars(max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([np.asarray(c).astype(np.int64) for c in batch.columns], axis=1)
            # the last group may go on in the next batch
            same = (rows[:, :2] == rows[-1, :2]).all(axis=1)
            cut = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
            if held and (cut or (held[-1][-1, :2] != rows[0, :2]).any()):
                yield linked(np.concatenate([*held, rows[:cut]]))
                held = [rows[cut:]]
            elif cut:
                yield linked(rows[:cut])
                held = [rows[cut:]]
            else:
                held.append(rows)
        if held:
            yield linked(np.concatenate(held))

    return dealt.mapInArrow(fn, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
    seed: int = 42,
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the row's own id included.  Null and empty texts
    have fingerprint zero and link like any other.  Repeated rows stay; a null
    id stays null and never names a component unless all its members are null.
    An empty table gives an empty result.
    """
    prints = materialize(add_fingerprints(docs, id_col, text_col, "_code", shingle, seed), "fingerprints")
    classes = prints.groupBy("_code").agg(F.min(id_col).alias("_first"))
    found = components(near_links(classes, "_code", max_bits))
    named = classes.join(found.withColumnRenamed("node", "_code"), "_code", "left").withColumn(
        "_group", F.coalesce("component", "_code")
    )
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    by_code = named.join(smallest, "_group").select("_code", "component_id")
    return prints.join(by_code, "_code").select(
        id_col, F.lower(F.lpad(F.hex("_code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest id stays, with all its columns."""
    found = near_duplicates(docs, id_col, text_col, **options)
    first = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(first, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi")
