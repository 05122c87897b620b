"""Suffixes of a text in order, by induced sorting with queues that wait on disk.

Only some suffixes (those where the text turns from falling to rising) are
sorted directly: pieces between them get names, and names of pairs of names
follow until they tell enough characters apart.  The order of all others is
induced: taken in order, each suffix puts the one that begins a character
earlier into that character's queue, once upwards and once downwards.  What
waits in a queue is a position together with the number of characters it
shares with its neighbour in the queue, so common prefixes come out with the
order.  Queues over a limit move to temporary files.
"""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

from .text_blocks import RollingHash

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEM = np.dtype([("at", "<i8"), ("shared", "u1")])
CHUNK = 1 << 20


class Queues:
    """A queue of items for each character, on disk once ``limit`` items wait in memory."""

    def __init__(self, limit: int) -> None:
        self.limit, self.waiting = limit, 0
        self.held: list[list[np.ndarray]] = [[] for _ in range(256)]
        self.files: dict[int, list] = {}  # character: file, items written, items taken

    def put(self, char: int, items: np.ndarray) -> None:
        self.held[char].append(items)
        self.waiting += len(items)
        if self.waiting > self.limit:
            for c, rows in enumerate(self.held):
                if rows:
                    entry = self.files.setdefault(c, [tempfile.TemporaryFile(), 0, 0])
                    entry[0].seek(entry[1] * ITEM.itemsize)
                    for r in rows:
                        entry[0].write(r.tobytes())
                        entry[1] += len(r)
            self.held, self.waiting = [[] for _ in range(256)], 0

    def _read(self, entry: list, first: int, end: int) -> np.ndarray:
        entry[0].seek(first * ITEM.itemsize)
        return np.frombuffer(entry[0].read((end - first) * ITEM.itemsize), ITEM)

    def take(self, char: int) -> Iterator[np.ndarray]:
        """First in, first out, with what is put there meanwhile."""
        while True:
            entry = self.files.get(char)
            if entry and entry[2] < entry[1]:
                first, entry[2] = entry[2], min(entry[1], entry[2] + CHUNK)
                yield self._read(entry, first, entry[2])
            elif self.held[char]:
                rows, self.held[char] = self.held[char], []
                self.waiting -= sum(map(len, rows))
                yield np.concatenate(rows) if len(rows) > 1 else rows[0]
            else:
                return

    def take_back(self, char: int) -> Iterator[np.ndarray]:
        """Last in, first out; the items of each chunk stay in the order they came in."""
        rows, self.held[char] = self.held[char], []
        self.waiting -= sum(map(len, rows))
        yield from reversed(rows)
        if entry := self.files.get(char):
            for end in range(entry[1], 0, -CHUNK):
                yield self._read(entry, max(0, end - CHUNK), end)


class SuffixOrder:
    """The suffixes of ``text`` in order up to ``depth`` characters.

    ``text`` holds bytes over zero.  ``repeated`` marks every position whose
    next ``depth`` characters also begin somewhere else.
    """

    def __init__(self, text: np.ndarray, depth: int, limit: int = 1 << 23) -> None:
        if not 0 < depth < 255:
            raise ValueError("depth must lie between 1 and 254")
        text = np.append(text, np.uint8(0))  # the end sorts before everything
        self.n, self.depth, self.limit = len(text), depth, limit
        self.text = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
        self.lanes = np.ndarray((len(self.text) - 7,), "<u8", self.text, 0, (1,))
        # rising: smaller than the suffix one character on; a run of one character does as its end does
        turn = np.flatnonzero(text[1:] != text[:-1])
        runs = np.diff(np.concatenate([[-1], turn, [self.n - 1]]))
        self.rising = np.repeat(np.append(text[turn] < text[turn + 1], True), runs)
        self.stars = np.flatnonzero(self.rising[1:] & ~self.rising[:-1]) + 1
        self.repeated = np.zeros(self.n, bool)
        self.last = -1

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Characters shared by pairs of suffixes, ``depth`` at most."""
        out, rows = np.full(len(a), self.depth, np.uint8), np.arange(len(a))
        for at in range(0, self.depth, 8):
            apart = self.lanes[a[rows] + at] ^ self.lanes[b[rows] + at]
            ends = apart != 0
            low = apart[ends]
            same = np.bitwise_count((low & (~low + np.uint64(1))) - np.uint64(1)) // 8
            out[rows[ends]] = np.minimum(at + same, self.depth)
            rows = rows[~ends]
            if not len(rows):
                break
        return out

    def _pass_on(self, items: np.ndarray, rising: bool, queues: Queues, since: np.ndarray | None) -> None:
        """Queue the suffixes one character earlier, of one kind.

        ``since`` has, for each character, the fewest characters shared since
        the last suffix queued for it, or -1 before the first.
        """
        at = items["at"] - 1
        chosen = np.flatnonzero((at >= 0) & (self.rising[at] == rising))
        chars = self.text[at[chosen]]
        order = np.argsort(chars, kind="stable")
        source, chars = chosen[order], chars[order]
        out = np.empty(len(source), ITEM)
        out["at"] = at[source]
        first = np.flatnonzero(np.append(True, chars[1:] != chars[:-1])) if len(chars) else chars.astype(int)
        ends = np.append(first[1:], len(chars))[: len(first)]
        if since is not None:
            shared = items["shared"].astype(np.int16)
            low = np.zeros(len(source), np.int64)
            low[1:] = source[:-1] + 1
            low[first] = 0
            found = _range_minima(shared, low, source)
            found[first] = np.minimum(found[first], since[chars[first]])
            out["shared"] = np.minimum(found + 1, self.depth)
            after = np.append(np.minimum.accumulate(shared[::-1])[::-1], np.int16(255))
            np.minimum(since, after[0], out=since)
            since[chars[first]] = after[source[ends - 1] + 1]
        else:
            out["shared"] = 0
        for char, a, b in zip(chars[first].tolist(), first.tolist(), ends.tolist(), strict=True):
            queues.put(char, out[a:b])

    def _joined(self, items: np.ndarray, char_first: bool) -> np.ndarray:
        """Items with the first one compared with the suffix before it, where its queue does not know it."""
        items = items.copy()
        known = 0 if char_first or self.last < 0 else int(self.common(np.array([self.last]), items["at"][:1])[0])
        items["shared"][0] = known
        return items

    def _mark(self, items: np.ndarray) -> None:
        full = items["shared"] >= self.depth
        before = np.append(self.last, items["at"][:-1])
        self.repeated[items["at"][full]] = True
        self.repeated[before[full]] = True

    def induce(self, stars: np.ndarray, lengths: bool) -> list[np.ndarray]:
        """Sort all suffixes from the stars in order; returns the stars as found, from the last to the first."""
        falling, kept, rising = Queues(self.limit), Queues(self.limit), Queues(self.limit)
        bounds = np.searchsorted(self.text[stars["at"]], np.arange(257))
        since = np.full(256, -1, np.int16) if lengths else None
        for char in range(256):
            self.last = -1
            for items in falling.take(char):
                kept.put(char, items)
                self._pass_on(items, False, falling, since)
                self.last = int(items["at"][-1])
            for a in range(bounds[char], bounds[char + 1], CHUNK):
                items = stars[a : min(a + CHUNK, bounds[char + 1])]
                if a == bounds[char]:
                    items = self._joined(items, self.last < 0) if lengths else items
                self._pass_on(items, False, falling, since)
        since = np.full(256, -1, np.int16) if lengths else None
        found = []
        is_star = np.zeros(self.n, bool)
        is_star[self.stars] = True
        for char in range(255, -1, -1):
            self.last = -1
            for items in rising.take(char):
                if lengths:
                    self._mark(items)
                else:
                    found.append(items["at"][is_star[items["at"]]])
                self._pass_on(items, True, rising, since)
                self.last = int(items["at"][-1])
            for items in kept.take_back(char):
                back = items[::-1].copy()
                back["shared"][1:] = items["shared"][:0:-1]
                back = self._joined(back, self.last < 0) if lengths else back
                if lengths:
                    self._mark(back)
                self._pass_on(back, True, rising, since)
                self.last = int(back["at"][-1])
        return found

    def run(self) -> np.ndarray:
        """Sort, and return ``repeated``."""
        if self.n < 2:
            return self.repeated[:-1]
        # pieces from star to star, in order once the unsorted stars have been put through the queues
        rough = np.zeros(len(self.stars), ITEM)
        rough["at"] = self.stars[np.argsort(self.text[self.stars], kind="stable")]
        pieces = np.concatenate([*self.induce(rough, False), np.array([self.n - 1])])[::-1]
        after = np.append(self.stars[1:], self.n - 1) + 1
        hashes = RollingHash.over_bytes(self.text[: self.n]).of(self.stars, after)
        place = np.searchsorted(self.stars, pieces)
        names = np.empty(len(self.stars), np.uint64)
        names[place] = np.cumsum(np.append(True, hashes[place[1:]] != hashes[place[:-1]]))
        step = 1
        while 2 * step <= self.depth and names.max() < len(names):
            pair = names << np.uint64(32)
            pair[:-step] |= names[step:]
            order = np.argsort(pair)
            names[order] = np.cumsum(np.append(True, pair[order[1:]] != pair[order[:-1]]))
            step *= 2
        stars = np.empty(len(self.stars), ITEM)
        stars["at"] = self.stars[np.argsort(names, kind="stable")]
        stars["shared"][:1] = 0
        stars["shared"][1:] = self.common(stars["at"][1:], stars["at"][:-1])
        self.induce(stars, True)
        return self.repeated[:-1]


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least value from low to high, both included, for many ranges."""
    out = np.empty(len(low), values.dtype)
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1  # whole powers of two that fit
    table, width = values, 1
    for k in range(int(level.max()) + 1 if len(level) else 0):
        rows = np.flatnonzero(level == k)
        out[rows] = np.minimum(table[low[rows]], table[high[rows] - width + 1])
        if len(table) > width:
            table = np.minimum(table[:-width], table[width:])
        width *= 2
    return out
