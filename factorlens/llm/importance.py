"""Resampling a corpus towards a target: documents that read like the target are drawn more often.

Every text is cut into words, and runs of words are hashed into a fixed number
of buckets.  How much more often a bucket occurs in the target than in the
corpus is its gain; a document's weight is the sum over its features.  Adding
Gumbel noise to the weights and keeping the highest scores draws documents
without replacement in proportion to their importance.

Texts are cut once: their bucket numbers are stored and read again for the
counts and for the weights.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from ..operators.ranking import start_positions
from ..session import materialize
from .text_blocks import map_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: what stands between words: all of ASCII but digits and lower-case letters
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: features whose bucket a task remembers before it starts anew
REMEMBERED = 1_000_000


class _Buckets(dict):
    """The bucket of each feature seen so far."""

    def __init__(self, n: int) -> None:
        super().__init__()
        self.n = n

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = crc32(feature) % self.n
        return bucket


def _feature_batches(batches: Iterable[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    split = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
    bucket_of, kind = _Buckets(buckets), np.min_scalar_type(buckets - 1)
    for batch in batches:
        n_words, marks = [], []
        for text in batch.column(1):
            data = (text.as_py() or "").encode().lower()  # bytes.lower changes A to Z only
            cut = PreTokenizedString(data.decode())
            split.pre_tokenize(cut)
            spans = [span for _, span, _ in cut.get_splits("original", "byte")]
            found = [bucket_of[data[a:b]] for a, b in spans]
            if longest > 1:
                words = [data[a:b] for a, b in spans]
                for n in range(2, longest + 1):
                    found += [bucket_of[b" ".join(words[i : i + n])] for i in range(len(words) - n + 1)]
            n_words.append(len(spans))
            marks.append(np.array(found, kind).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(marks, pa.binary())], ["_id", "_n_words", "_marks"])


def hashed_features(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """Per row: id, number of words, and the bucket numbers of all runs of 1 to ``longest`` words."""

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _feature_batches(batches, longest, buckets)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return map_texts(rows, fn, f"_id {kind}, _n_words bigint, _marks binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds; one number for each bucket comes to the driver."""

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for marks in batch.column(0):
                total += np.bincount(np.frombuffer(marks.as_py(), np.min_scalar_type(buckets - 1)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select("_marks").mapInArrow(fn, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (all_corpus + n) / ((corpus + 1.0) * (all_target + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a hash of the seed and the key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Every document's id, n_features, weight, score and, if it is drawn, its rank from 1.

    ``percent`` of the documents with ``min_words`` words or more are drawn,
    by score, equal scores by id.  A null text has no words: weight 0, never
    drawn.  A null id draws its noise like an empty one.  An empty target or
    corpus counts as holding nothing, so gains come from the smoothing alone.
    """
    features = materialize(hashed_features(docs, id_col, text_col, longest, buckets), "features")
    wanted = hashed_features(target.withColumn("_none", F.lit(0)), "_none", text_col, longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    kind = np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [np.frombuffer(m.as_py(), kind) for m in batch.column(2)]
            columns = [pa.array([len(m) for m in marks], pa.int64()), pa.array([int(gains[m].sum()) for m in marks], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["_id", "_n_words", "n_features", "weight"])

    id_kind = features.schema["_id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"_id {id_kind}, _n_words bigint, n_features bigint, weight bigint")
    scored = weighed.select(
        "_id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("_id"), seed)).alias("score"), (F.col("_n_words") >= min_words).alias("_long")
    )
    placed = start_positions(scored, [F.col("score").desc(), F.col("_id").asc()], by=["_long"])
    drawn = F.col("_long") & (F.col("_start") < F.floor(F.col("_total") * percent / 100))
    return placed.select(
        F.col("_id").alias(id_col), "n_features", "weight", "score", F.when(drawn, F.col("_start") + 1).cast("bigint").alias("rank")
    )
