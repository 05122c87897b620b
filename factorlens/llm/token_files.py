"""Token ids in flat binary files that training jobs can map into memory.

A folder holds, for each part, ``NNNNN.tokens`` (all ids one after another,
little-endian, unsigned, 16 bits if the vocabulary allows and 32 otherwise),
``NNNNN.offsets`` (64-bit: where each document starts in the part, and the end)
and ``NNNNN.docs`` (64-bit document ids).  The table ``parts`` beside them has
one row for each part with the number of ids in all parts before it, a prefix
sum; adding it gives a document's place in the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import default_buckets
from .files import open_store, put_whole
from .text_blocks import map_texts, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE = "\t-\r \x85\xa0  -     　"
#: Latin letters, and what surely ends a run of letters: white space or a sign in ASCII
LETTER, SIGN = "A-Za-zÀ-ÖØ-öø-ɏ", "!-@[-`{-~"
#: pieces that a byte-level tokenizer's own pattern never joins: white space, or a word with one space before it;
#: a run of letters is always a piece there, so that a word is encoded once and not again with every mark after it
PIECE = re.compile(f"[{WHITE}]+(?![^{WHITE}])| ?[{LETTER}]++(?![^{WHITE}{SIGN}])| ?[^{WHITE}]+|[{WHITE}]")
KNOWN_PIECES = 800_000
#: the tokenizer's results are large objects, so few of them are held at a time
ENCODED_AT_ONCE = 2_000
#: stands for the end of a text among its pieces, none of which is empty
END = ""


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for; ``new`` lists those it had to add."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class Encoder:
    """Ids of whole texts; a piece of text seen before is not encoded again.

    Pieces are cut only where the tokenizer cuts as well.  That holds for the
    usual byte-level pattern; any other tokenizer gets the texts whole.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only wait for each other
        self.tokenizer, self.definition, self.end_id = Tokenizer.from_str(definition), definition, end_id
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not parts["normalizer"]
            and all(t["special"] for t in parts["added_tokens"])
        )
        # a line feed stands alone between words and in no other id, so that many words can be encoded as one text
        between = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.between = between[0] if len(between) == 1 else None
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers({END: 0})
        self.flat = array("I", [self.end_id])
        self.starts, self.sizes = array("q", [0]), array("q", [1])  # of each known piece, by its number

    def _encode(self, texts: Sequence[str]) -> Iterator[list[int]]:
        for at in range(0, len(texts), ENCODED_AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(texts[at : at + ENCODED_AT_ONCE], add_special_tokens=False):
                yield found.ids

    def _learn(self, pieces: Sequence[str]) -> None:
        """Encode the pieces that got the next numbers and keep their ids."""
        alone = np.array([self.between is None or p[-1].isspace() for p in pieces], bool)
        sizes, order = np.zeros(len(pieces), np.int64), np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])
        n_joined = len(pieces) - int(alone.sum())
        for at in range(0, n_joined, ENCODED_AT_ONCE):
            some = order[at : min(at + ENCODED_AT_ONCE, n_joined)]
            (found,) = self._encode(["\n".join([*map(pieces.__getitem__, some), ""])])
            ids = np.array(found, np.uint32)
            sizes[some] = np.diff(np.flatnonzero(ids == self.between), prepend=-1) - 1
            self.flat.frombytes(ids[ids != self.between].tobytes())
        for i, found in zip(order[n_joined:], self._encode([pieces[i] for i in order[n_joined:]]), strict=True):
            sizes[i] = len(found)
            self.flat.extend(found)
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = len(self.flat) - np.cumsum(sizes[order][::-1])[::-1]
        self.starts.frombytes(starts.tobytes())
        self.sizes.frombytes(sizes.tobytes())

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and the number of ids of each text."""
        if not self.by_piece:
            found = [np.array([*ids, self.end_id], np.uint32) for ids in self._encode(texts)]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        rows = [[*PIECE.findall(t), END] for t in texts]
        self.known.new = []
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(rows)), np.int64)
        self._learn(self.known.new)
        starts, flat = np.array(self.starts), np.array(self.flat, np.uint32)
        taken = np.array(self.sizes)[at]
        ends = np.cumsum(taken)
        ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[at] - ends + taken, taken)]
        last = np.cumsum(np.fromiter(map(len, rows), np.int64)) - 1
        return ids, np.diff(ends[last], prepend=0)


@contextmanager
def lasting_encoder(definition: str, end_id: int) -> Iterator[Encoder]:
    """An encoder that still knows the pieces of earlier tasks of the same Python process.

    This module travels with each task and is new there, so the encoder waits in
    a module of its own.  A task that fails does not hand it on, as it may have
    learned only half of its pieces.
    """
    kept = vars(sys.modules.setdefault("_kept_encoder", ModuleType("_kept_encoder")))
    encoder = kept.pop("encoder", None)
    if encoder is None or (encoder.definition, encoder.end_id) != (definition, end_id):
        encoder = Encoder(definition, end_id)
    yield encoder
    kept["encoder"] = encoder


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: Sequence[str | Column] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Write the token files of ``docs`` in ``order`` (default: ascending id) and return the table of parts.

    A null text counts as empty and leaves the end id alone.  Rows with a null
    id are written with id -1, first in the default order; repeated ids keep
    all their rows.  An empty table leaves an empty table of parts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    size = Tokenizer.from_str(definition).get_vocab_size()
    kind = "<u2" if max(size - 1, end_id) < 1 << 16 else "<u4"
    keys = [F.col(c) if isinstance(c, str) else c for c in order or [id_col]]
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("_id"), F.col(text_col).alias("_text"), F.struct(*keys).alias("_order")
    )
    rows = rows.repartitionByRange(parts or default_buckets(docs.sparkSession), "_order").sortWithinPartitions("_order")

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, ids, sizes = f"{folder}/{part:05d}", [], [np.zeros(1, np.int64)]

        def write(out) -> None:
            with lasting_encoder(definition, end_id) as encoder:
                for batch in batches:
                    ids.append(np.asarray(batch.column(0)))
                    for row, end, _, _ in text_blocks(batch.column(1)):
                        texts = [t or "" for t in batch.column(1).slice(row, end - row).to_pylist()]
                        found, taken = encoder.encode(texts)
                        out.write(found.astype(kind).tobytes())
                        sizes.append(taken)

        n_bytes = put_whole(f"{name}.tokens", write)
        if len(ids):
            put_whole(f"{name}.offsets", lambda out: out.write(np.cumsum(np.concatenate(sizes)).astype("<i8").tobytes()))
            put_whole(f"{name}.docs", lambda out: out.write(np.concatenate(ids).astype("<i8").tobytes()))
            row = [[part], [name], [kind], [sum(map(len, ids))], [n_bytes // np.dtype(kind).itemsize]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["part", "name", "kind", "n_docs", "n_tokens"])

    written = map_texts(rows.select("_id", "_text"), fn, "part bigint, name string, kind string, n_docs bigint, n_tokens bigint")
    written.write.mode("overwrite").parquet(f"{folder}/written")
    found = docs.sparkSession.read.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    found.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.mode("overwrite").parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def map_part(name: str, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's ids, offsets and document ids; local files are mapped into memory, not read."""
    out = []
    for ending, dtype in ((".tokens", kind), (".offsets", "<i8"), (".docs", "<i8")):
        store, path = open_store(name + ending)
        if store.type_name == "local":
            with pa.memory_map(path) as f:
                out.append(np.frombuffer(f.read_buffer(), dtype))
        else:
            with store.open_input_file(path) as f:
                out.append(np.frombuffer(f.read_buffer(), dtype))
    return out[0], out[1], out[2]


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a written folder: doc_id, ``start`` in the whole corpus, ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    """

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = map_part(row["name"], row["kind"])
                for at in range(0, len(docs), 10_000):
                    ends = offsets[at : at + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                    columns = [docs[at : at + 10_000], ends[:-1] + row["base"], np.diff(ends), np.array(sums, np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.read.parquet(f"{folder}/parts")
    spread = parts.select("name", "kind", "base").repartition(default_buckets(spark), "name")
    return spread.mapInArrow(fn, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
