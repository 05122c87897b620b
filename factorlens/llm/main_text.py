"""The main text of web pages, found by a conditional random field over their text blocks.

Each block is either part of the article or not.  A linear-chain conditional
random field weighs the marks of every block (the elements around it, their
names, the shape of the text) and which label follows which; Viterbi decoding
gives the most likely labels of a whole page at once.  The field is trained on
labelled pages in a few seconds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled_pages import labelled_pages
from .page_blocks import Block, page_blocks
from .text_blocks import map_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: labelled pages that the default model is trained on
TRAINING_PAGES = 1200
STEPS, STEP_SIZE, PENALTY = 120, 0.1, 1e-4


class BlockModel:
    """Weights of a two-label field: ``marks`` for the main text, ``moves[a, b]`` from label a to b, ``first`` for the first block."""

    def __init__(self, marks: dict[str, float], moves: np.ndarray, first: float) -> None:
        self.marks, self.moves, self.first = marks, moves.tolist(), first

    def main_blocks(self, blocks: list[Block]) -> list[str]:
        """Texts of the blocks that the most likely labelling counts as main text."""
        weight, (m0, m1) = self.marks.get, self.moves
        other, main, back = 0.0, self.first, []
        for i, block in enumerate(blocks):
            if i:
                stay, enter, leave, go_on = other + m0[0], other + m0[1], main + m1[0], main + m1[1]
                back.append((leave > stay, go_on > enter))
                other, main = max(stay, leave), max(enter, go_on)
            main += sum(weight(m, 0.0) for m in block.marks)
        found, label = [], main > other
        for i in range(len(blocks) - 1, -1, -1):
            if label:
                found.append(blocks[i].text)
            if i:
                label = back[i - 1][label]
        return found[::-1]


def train(pages: Iterable[tuple[str, list[str]]]) -> BlockModel:
    """Fit a field to pages given as HTML and the texts of their main blocks.

    All pages are held in memory as one padded array, so give it a bounded
    sample.  Gradients of the likelihood come from forward and backward sums.
    """
    known: dict[str, int] = {}
    rows, labels = [], []
    for html, main in pages:
        blocks, wanted = page_blocks(html), set(" ".join(text.split()) for text in main)
        if blocks:
            rows.append([[known.setdefault(m, len(known)) for m in b.marks] for b in blocks])
            labels.append([b.text in wanted for b in blocks])
    if not rows:
        raise ValueError("no labelled page has any text")
    n, longest = len(rows), max(map(len, rows))
    real, truth = np.zeros((n, longest), bool), np.zeros((n, longest), int)
    for i, page in enumerate(labels):
        real[i, : len(page)], truth[i, : len(page)] = True, page
    of_mark = np.array([m for page in rows for marks in page for m in marks])
    of_block = np.repeat(np.flatnonzero(real), [len(marks) for page in rows for marks in page])
    both = real[:, 1:] & real[:, :-1]

    def pair_counts(p: np.ndarray) -> np.ndarray:
        return p[both].sum(axis=0)

    told = np.eye(2)[truth]
    told_pairs = pair_counts(told[:, :-1, :, None] * told[:, 1:, None, :])
    size = len(known)
    weights, memory, speed = np.zeros(size + 5), np.zeros(size + 5), np.zeros(size + 5)
    for step in range(1, STEPS + 1):
        scores = np.zeros((n, longest, 2))
        scores[..., 1] = np.bincount(of_block, weights[of_mark], real.size).reshape(real.shape)
        scores[:, 0, 1] += weights[size]
        moves = weights[size + 1 :].reshape(2, 2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], onward, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        off = np.where(real, truth - chance, 0)
        slope = np.concatenate([np.bincount(of_mark, off.ravel()[of_block], size), [off[:, 0].sum()], (told_pairs - pair_counts(pairs)).ravel()])
        slope = slope / n - PENALTY * weights
        memory, speed = 0.9 * memory + 0.1 * slope, 0.999 * speed + 0.001 * slope**2
        weights += STEP_SIZE * (memory / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
    return BlockModel({m: float(weights[i]) for m, i in known.items()}, weights[size + 1 :].reshape(2, 2), float(weights[size]))


@lru_cache
def default_model(n_pages: int = TRAINING_PAGES) -> BlockModel:
    """The field trained on invented labelled pages."""
    return train(labelled_pages(n_pages))


def extract_main_text(pages: DataFrame, keep: list[str], html_col: str = "html", model: BlockModel | None = None) -> DataFrame:
    """The columns of ``keep`` and ``text``: the blocks of every page's main text, with an empty line between them.

    White space inside a block is one space.  A null page and a page without
    main text give an empty text.  Every row is read whole and by itself, so
    repeated rows and null keys are fine.  A column named ``text`` in ``keep``
    is an error, as the result could not hold both.
    """
    if "text" in keep:
        raise ValueError("keep cannot hold a column named text")
    field = model or default_model()

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(field.main_blocks(page_blocks(html.as_py()))) for html in batch.column("_html")]
            columns = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*(f"_{i}" for i in range(len(keep))), "text"])

    rows = pages.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], F.col(html_col).alias("_html"))
    kinds = [f"_{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
    return map_texts(rows, fn, ", ".join([*kinds, "text string"])).toDF(*keep, "text")
