"""Removal of every long passage that stands more than once in a corpus.

A suffix array over all texts would hold a row for each byte.  Here the texts
are first cut so that equal passages meet and unique text drops out early:

* every stretch of ``length`` bytes is keyed by the smallest hash among its
  parts of ``anchor`` bytes, so equal stretches have equal keys; neighbouring
  stretches mostly share theirs and form one piece;
* keys seen once cannot hold a repeat, which removes most of the text;
* equal pieces are counted and kept once, so thousands of copies cost one.

Pieces with the same key then go to the same task, which orders all their
suffixes by external induced sorting; neighbours that share ``length`` bytes
are the repeats.  A passage that goes on differently in very many texts gives
its key more pieces than a task should hold; the stretches of such a key are
dealt out one by one and counted by their content.  The marked bytes are
collected for each text and cut out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .suffix_order import SuffixOrder
from .text_blocks import BLOCK_BYTES, RollingHash, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: text bytes move up by two: one parts the pieces, zero is the end
SHIFT, PART = 2, b"\x01"
_UP = bytes((b + SHIFT) % 256 for b in range(256))
SHARD_BYTES = 4 << 20
#: a key with more bytes in its pieces is not left to one task
KEY_BYTES = 1 << 20
#: codes for a second hash of the same bytes, as billions of stretches are told apart by hashes alone
_OTHER_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n = len(values)
    rows = -(-n // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    ahead = np.minimum.accumulate(padded.reshape(rows, width), axis=1).ravel()
    back = np.minimum.accumulate(padded.reshape(rows, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def pieces_of(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of stretches that share a key: text number, first byte, number of stretches, key and hash.

    ``twice`` marks a piece in which its own anchor part stands twice, so that
    it may repeat itself.
    """
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        none = np.zeros(0, np.int64)
        return dict(text=none, start=none, n=none, key=none, same=none, twice=none.astype(bool))
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts - offsets[:-1], counts)
    rolling = RollingHash.over_bytes(data)
    parts, width = rolling.windows(anchor), length - anchor + 1
    least = _sliding_min(parts, width)[at]
    new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(at)))
    start, key = at[first], least[first]
    span = n + width - 1
    begins = np.cumsum(span) - span
    inside = np.arange(span.sum()) + np.repeat(start - begins, span)
    twice = np.add.reduceat((parts[inside] == np.repeat(key, span)).astype(np.int32), begins) > 1
    same = rolling.of(start, start + n + length - 1)
    return dict(text=text[first], start=start - offsets[text[first]], n=n, key=key.view(np.int64), same=same.view(np.int64), twice=twice)


def _pieces(rows: DataFrame, length: int, anchor: int) -> DataFrame:
    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                found = pieces_of(data, offsets, length, anchor)
                doc = np.asarray(batch.column(0).slice(row, end - row))[found.pop("text")]
                found["start"], found["n"] = found["start"].astype(np.int32), found["n"].astype(np.int32)
                yield pa.RecordBatch.from_pydict({"doc": doc, **found})

    return rows.select("doc", "text").mapInArrow(fn, "doc bigint, start int, n int, key bigint, same bigint, twice boolean")


def _with_text(chosen: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """The bytes of the chosen pieces (doc, start, n, key, same, copies), cut from the texts."""
    wanted = chosen.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "key", "same", "copies")).alias("pieces"))

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, pieces in zip(batch.column(0), batch.column(1), strict=True):
                data, found = text.as_py().encode(), pieces.as_py()
                cut = [data[p["start"] : p["start"] + p["n"] + length - 1] for p in found]
                columns = [[p[c] for p in found] for c in ("key", "same", "copies")]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(cut, pa.binary())], ["key", "same", "copies", "piece"])

    return rows.select("doc", "text").join(wanted, "doc").select("text", "pieces").mapInArrow(fn, "key bigint, same bigint, copies bigint, piece binary")


def _repeats(pieces: DataFrame, length: int, shards: int) -> DataFrame:
    """Stretches found elsewhere as (key, same, a, b): the a-th up to before the b-th stretch of a piece."""

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, keys, sames, copies = [], [], [], []
        for batch in batches:
            key, same, n, piece = batch.columns
            keys.append(np.asarray(key))
            sames.append(np.asarray(same))
            copies.append(np.asarray(n))
            parts += [p.as_py() for p in piece]
        if not parts:
            return
        key, same, often = np.concatenate(keys), np.concatenate(sames), np.concatenate(copies) > 1
        # a text that stands in the input twice under one id gives its pieces twice
        _, once = np.unique(np.stack([key, same], axis=1), axis=0, return_index=True)
        sizes = np.fromiter((len(parts[k]) for k in once), np.int64, len(once))
        text = np.frombuffer(PART.join([parts[k].translate(_UP) for k in once]), np.uint8)
        del parts
        repeated = SuffixOrder(text, length).run()
        begins = np.cumsum(sizes + 1) - sizes - 1
        n = sizes - length + 1
        owner = np.repeat(np.arange(len(once)), n)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        hit = repeated[begins[owner] + nth] | often[once][owner]
        new = np.append(True, owner[1:] != owner[:-1])
        opens = np.flatnonzero(hit & (new | ~np.append(False, hit[:-1])))
        closes = np.flatnonzero(hit & (np.append(new[1:], True) | ~np.append(hit[1:], False)))
        found = [key[once][owner[opens]], same[once][owner[opens]], nth[opens].astype(np.int32), nth[closes].astype(np.int32) + 1]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(found, ("i8", "i8", "i4", "i4"), strict=True)], ["key", "same", "a", "b"])

    return pieces.repartition(shards, "key").mapInArrow(fn, "key bigint, same bigint, a int, b int")


def stretch_hashes(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every stretch of the pieces: the piece's number, its own number there, and two hashes of its content."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    n = sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), n)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(sizes) - sizes)[owner] + nth
    one, two = (h.windows(length)[at] for h in (RollingHash.over_bytes(data), RollingHash(_OTHER_CODES[data])))
    return owner, nth, one.view(np.int64), two.view(np.int64)


def _repeats_by_content(pieces: DataFrame, length: int) -> DataFrame:
    """The same as ``_repeats``, for keys of any size.

    Stretches are counted by content, so one found in millions of pieces
    leaves each task as one row.  Those found once are then known with their
    piece, and what lies between them is repeated.
    """

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []

        def hashed() -> pa.RecordBatch:
            key, same, first = (np.array(c, np.int64) for c in list(zip(*held, strict=True))[:3])
            owner, nth, one, two = stretch_hashes([h[3] for h in held], length)
            columns = [one, two, key[owner], same[owner], (first[owner] + nth).astype(np.int32)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["one", "two", "key", "same", "nth"])

        n_bytes = 0
        for batch in batches:
            for key, same, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for a in range(0, len(piece) - length + 1, BLOCK_BYTES):
                    held.append((key, same, a, piece[a : a + BLOCK_BYTES + length - 1]))
                    n_bytes += len(held[-1][3])
                    if n_bytes >= BLOCK_BYTES:
                        yield hashed()
                        held, n_bytes = [], 0
        if held:
            yield hashed()

    stretches = pieces.select("key", "same", "piece").mapInArrow(fn, "one bigint, two bigint, key bigint, same bigint, nth int")
    owner = [F.first(c).alias(c) for c in ("key", "same", "nth")]
    single = stretches.groupBy("one", "two").agg(F.count("*").alias("seen"), *owner).where("seen = 1")
    single = single.groupBy("key", "same").agg(F.sort_array(F.collect_list("nth")).alias("single"))
    # a text that stands in the input twice under one id gives its pieces twice
    whole = pieces.select("key", "same", "copies", (F.octet_length("piece") - length + 1).alias("n")).distinct()
    none = F.array().cast("array<int>")
    apart = F.when(F.col("copies") > 1, none).otherwise(F.coalesce("single", none))
    both = whole.join(single, ["key", "same"], "left").select("key", "same", "n", apart.alias("apart"))
    starts, ends = F.concat(F.array(F.lit(0)), F.transform("apart", lambda k: k + 1)), F.concat("apart", F.array("n"))
    return both.select("key", "same", F.inline(F.arrays_zip(starts.alias("a"), ends.alias("b")))).where("a < b")


def repeated_bytes(rows: DataFrame, length: int, anchor: int) -> DataFrame:
    """(doc, spans): the byte ranges (a, b) of every text, in order and apart, that stand elsewhere as well.

    ``rows`` has doc, a bigint that tells texts apart, and text.
    """
    pieces = materialize(_pieces(rows, length, anchor), "pieces")
    keys = pieces.groupBy("key").agg(F.count("*").alias("seen"), F.max("twice").alias("twice"))
    met = materialize(pieces.join(keys.where("seen > 1 or twice").select("key"), "key", "left_semi").drop("twice"), "met")
    one = F.first("doc").alias("doc"), F.first("start").alias("start"), F.first("n").alias("n")
    chosen = materialize(met.groupBy("key", "same").agg(F.count("*").alias("copies"), *one), "chosen")
    n_bytes = chosen.agg(F.sum(F.col("n") + length)).first()[0] or 0
    large = chosen.groupBy("key").agg(F.sum(F.col("n") + length).alias("n_bytes")).where(F.col("n_bytes") > KEY_BYTES)
    large = materialize(large.select("key"), "large_keys")
    texts, shards = _with_text(chosen, rows, length), max(1, -(-n_bytes // SHARD_BYTES))
    if large.isEmpty():
        found = _repeats(texts, length, shards)
    else:
        texts = materialize(texts, "texts")
        found = _repeats(texts.join(large, "key", "left_anti"), length, shards)
        found = found.unionByName(_repeats_by_content(texts.join(large, "key", "left_semi"), length))
    marked = met.join(materialize(found, "repeats"), ["key", "same"])
    spans = marked.select("doc", (F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b") + length - 1).alias("b"))
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("spans"))


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, anchor: int = 64
) -> DataFrame:
    """Per row: id, ``kept`` (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes around it also begins anywhere
    else, in the same text or another; strings are judged on the input, so
    every copy goes.  ``n_spans`` counts the gaps left.  A null text counts as
    empty.  Rows that share id and text are copies of each other, and what
    remains may split a character.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "text"))
    joined = rows.join(repeated_bytes(rows, length, anchor), "doc", "left").select("id", "text", "spans")
    kind = rows.schema["id"].dataType.simpleString()

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                out: list[list] = [[], [], [], []]
                for text, spans in zip(part.column(1), part.column(2), strict=True):
                    data, kept, at, n = text.as_py().encode(), [], 0, 0
                    for span in spans.as_py() or ():
                        if span["a"] > at or not n:
                            kept.append(data[at : span["a"]])
                            n += 1
                        at = max(at, span["b"])
                    kept.append(data[at:])
                    rest = b"".join(kept)
                    for column, value in zip(out, (rest, len(data), len(data) - len(rest), n), strict=True):
                        column.append(value)
                columns = [pa.array(out[0], pa.binary()), *(pa.array(c, pa.int64()) for c in out[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = joined.mapInArrow(fn, f"id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return found.withColumnRenamed("id", id_col)

