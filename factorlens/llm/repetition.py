"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Rolling hashes give every n-gram of several lengths and every line a number;
numbers that occur twice in a text mark repeats, and the characters of the
marked words are counted once however many repeats overlap.  The limits are
those published for large web corpora: the share of characters in repeated
n-grams falls from 15 % for five words to 10 % for ten.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_blocks import RollingHash, map_texts, mix, text_blocks, word_bounds

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: largest share of a text's word characters inside later copies of its n-grams, by n
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: largest share of word characters in lines that repeat an earlier line, and most symbols for each word
LINE_CHARS_LIMIT, SYMBOL_LIMIT = 0.20, 0.1
MIN_WORDS, REPEAT_PERCENT, REPEAT_WINDOW = 50, 50, 3

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[*b"#*$%&|<>"]] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    any_copy, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_copy[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return any_copy, later


def _covered(at: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``width`` words that begins at one of ``at``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + width, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray, lengths: Iterable[int]) -> dict[str, np.ndarray]:
    """Counts and repeated shares of every text of a block."""
    n_texts = len(offsets) - 1
    starts, ends, text = word_bounds(data, offsets)
    n_words = len(starts)
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])  # characters, not bytes
    chars = before[ends] - before[starts]

    def total(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, n_texts).astype(np.int64)

    salt = mix(np.arange(1, n_texts + 1, dtype=np.uint64))
    of_bytes = RollingHash.over_bytes(data)
    out = {"n_words": np.bincount(text, minlength=n_texts), "word_chars": total(chars, text)}
    symbols = np.flatnonzero(SYMBOLS[data])
    out["n_symbols"] = np.bincount(np.searchsorted(offsets, symbols, "right") - 1, minlength=n_texts)

    # lines: pieces between line feeds, those without a word left out
    cut = np.zeros(len(data) + 1, bool)
    cut[np.flatnonzero(data == 10) + 1] = True
    cut[offsets] = True
    line_start = np.flatnonzero(cut[:-1])
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - (data[line_end - 1] == 10) if len(line_start) else line_end[:0]
    line_of_word = np.searchsorted(line_start, starts, "right") - 1
    lines, word_line = np.unique(line_of_word, return_inverse=True)
    line_text = np.searchsorted(offsets, line_start[lines], "right") - 1
    _, later = _repeats(mix(of_bytes.of(line_start[lines], line_end[lines]) ^ salt[line_text]))
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=n_texts)
    all_chars = np.maximum(out["word_chars"], 1)
    in_repeat = later[word_line] if n_words else np.zeros(0, bool)
    out["dup_line_chars"] = total(chars * in_repeat, text) / all_chars

    # n-grams: a longer one can only repeat where the shortest repeats
    grams = RollingHash(of_bytes.of(starts, ends))
    at = np.arange(max(0, n_words - REPEAT_WINDOW + 1))
    at = at[text[at] == text[at + REPEAT_WINDOW - 1]]
    any_copy, _ = _repeats(mix(grams.of(at, at + REPEAT_WINDOW) ^ salt[text[at]]))
    at = at[any_copy]
    out["n_repeat_words"] = total(_covered(at, REPEAT_WINDOW, n_words), text)
    for n in sorted(lengths):
        at = at[at + n <= n_words]
        at = at[text[at] == text[at + n - 1]]
        any_copy, later = _repeats(mix(grams.of(at, at + n) ^ salt[text[at]]))
        out[f"dup_{n}gram_chars"] = total(chars * _covered(at[later], n, n_words), text) / all_chars
        at = at[any_copy]
    return out


def repetition_scores(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram_limits: Mapping[int, float] = NGRAM_LIMITS
) -> DataFrame:
    """Measures and verdict of every row: id, counts, repeated shares, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts with over half of
    their words in three-word windows found twice or more.  ``kept`` is false
    for these, for texts over a limit on characters in repeated lines or
    n-grams, and for texts with more than one symbol for every ten words.  A null
    text has no words, so it fails.  Ids may be null or repeated; every row
    gets its own answer.  N-gram lengths must be at least three words.
    """
    limits = dict(sorted(ngram_limits.items()))
    if limits and min(limits) < REPEAT_WINDOW:
        raise ValueError(f"n-grams need at least {REPEAT_WINDOW} words")
    shares = ["dup_line_chars", *(f"dup_{n}gram_chars" for n in limits)]

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                found = measure(data, offsets, limits)
                columns = [pa.array(found[c].astype(np.int64)) for c in COUNTS] + [pa.array(found[c]) for c in shares]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *columns], ["_id", *COUNTS, *shares])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"_id {kind}", *(f"{c} bigint" for c in COUNTS), *(f"{c} double" for c in shares)])
    scored = map_texts(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), fn, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    fine = (F.col("dup_line_chars") <= LINE_CHARS_LIMIT) & (F.col("n_symbols") <= SYMBOL_LIMIT * F.col("n_words"))
    for n, limit in limits.items():
        fine &= F.col(f"dup_{n}gram_chars") <= limit
    return scored.select(
        F.col("_id").alias(id_col), *COUNTS, failed.alias("base_failed"), (~failed & fine).alias("kept"), *shares
    )


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns; ids may be null or repeated."""
    row = F.xxhash64(F.col(id_col), F.col(text_col))  # rows that share id and text get the same verdict
    keyed = docs.select(row.alias("_row"), F.col(text_col).alias("_text"))
    bad = repetition_scores(keyed, "_row", "_text").where(~F.col("kept")).select(F.col("_row").alias("_bad"))
    return docs.join(bad, row == F.col("_bad"), "left_anti")
