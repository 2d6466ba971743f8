"""Runs of repeating words in texts, found while the words arrive.

A run is a stretch with a period: words one period apart are identical.  Every run
begins with a square, a sequence of words that stands twice in a row.  Texts are read in
growing pieces.  When a block whose length is a power of two is complete, a catcher is
set at its end for each period between one and two block lengths.  It compares the words
before its place with those a period earlier, and then each new word that is appended.
Once the words that agree span a period, it has caught a square, and when they stop
to agree, the whole run is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.arrow import flat_bytes, runs

BASE = 0x9E3779B97F4A7C15
#: Words of the first piece (each later one doubles what is known), pairs compared at once, bytes of text handled together.
PIECE, PAIRS, BYTES = 256, 1 << 20, 1 << 21


class SquareCatchers:
    """Catchers over several texts that are read at the same pace.

    ``words`` are the numbered words of all texts, text i from ``starts[i]`` to ``starts[i + 1]``.
    ``append`` lets each text grow; ``found`` then holds (start, end, period) of all runs that have ended.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, least: int):
        self.words, self.starts, self.sizes, self.least = words, starts[:-1], np.diff(starts), least
        self.known = np.zeros_like(self.sizes)
        self.live = np.zeros((5, 0), np.int64)
        self.found = [np.zeros((3, 0), np.int64)]
        values = np.random.default_rng(7).integers(0, 1 << 63, int(words.max(initial=0)) + 1, np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = np.full(len(words) + 1, BASE, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(values[words] * self.powers[:-1], out=self.sums[1:])

    def _agreeing(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words from ``at`` on (or back from it) equal those a period earlier, ``most`` at most."""
        count = np.zeros_like(at)
        for step in 1 << np.arange(int(most.max(initial=0)).bit_length())[::-1]:
            tried = np.flatnonzero(count + step <= most)
            first = at[tried] + count[tried] if ahead else at[tried] - count[tried] - step
            before = first - period[tried]
            earlier = (self.sums[before + step] - self.sums[before]) * self.powers[period[tried]]
            count[tried[earlier == self.sums[first + step] - self.sums[first]]] += step
        return count

    def append(self, limit: int) -> None:
        """Let every text grow to ``limit`` words, or to its end."""
        before, self.known = self.known, np.minimum(self.sizes, limit)
        self._advance(self.live)
        waiting = [self.live]
        block = 1
        while 2 * block <= min(limit, int(self.sizes.max(initial=0))):
            new = np.where(self.sizes >= 2 * block, self.known // block - before // block, 0)
            text = np.repeat(np.arange(len(new)), new)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(new) - new, new)
            at = self.starts[text] + (before[text] // block + 1 + nth) * block
            for first in range(0, len(at), max(PAIRS // block, 1)):
                chunk = slice(first, first + max(PAIRS // block, 1))
                self._advance(self._set(text[chunk], at[chunk], block))
                waiting.append(self.live)
            block *= 2
        self.live = np.concatenate(waiting, axis=1)

    def _set(self, text: np.ndarray, at: np.ndarray, block: int) -> np.ndarray:
        """Catchers at the ends of completed blocks, but for those that can't catch anything.

        Half of the words that have to agree stand on one side of the catcher; the
        nearest and the farthest of them are looked at first.
        """
        half = (max(block, self.least - 2 * block + 1) + 1) // 2
        period = np.tile(np.arange(block, 2 * block), len(at))
        text, at = np.repeat(text, block), np.repeat(at, block)
        start, words = self.starts[text], self.words
        known = start + self.known[text]

        def same(place: np.ndarray) -> np.ndarray:
            inside = np.clip(place, 0, len(words) - 1)
            return words[inside] == words[np.maximum(inside - period, 0)]

        back = (at - half - period >= start) & same(at - 1) & same(at - half)
        ahead = np.where(at + half <= known, same(at) & same(at + half - 1), self.known[text] < self.sizes[text])
        kept = np.flatnonzero((back | ahead) & (at - period >= start))
        text, at, period = text[kept], at[kept], period[kept]
        back = self._agreeing(at, period, at - period - self.starts[text], ahead=False)
        return np.stack([text, at, period, back, np.zeros_like(at)])

    def _advance(self, catchers: np.ndarray) -> None:
        """Compare the appended words; report the runs that have ended and keep the catchers that go on."""
        text, at, period, back, ahead = catchers
        end = self.starts[text] + self.known[text]
        ahead = ahead + self._agreeing(at + ahead, period, end - at - ahead, ahead=True)
        going_on = (at + ahead == end) & (self.known[text] < self.sizes[text])
        caught = ~going_on & (back + ahead >= np.maximum(period, self.least - period))
        self.found.append(np.stack([at - back - period, at + ahead, period])[:, caught])
        self.live = np.stack([text, at, period, back, ahead])[:, going_on]

    def finish(self) -> np.ndarray:
        """All runs as rows (start, end, period), each once and with its smallest period."""
        found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort(found[::-1])]
        fresh = np.ones(found.shape[1], bool)
        fresh[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
        return found[:, fresh].T


def runs_by_comparison(words: np.ndarray, least: int) -> np.ndarray:
    """Runs of one text from comparing all words at each distance; takes quadratic time."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = np.r_[False, words[period:] == words[:-period], False]
        borders = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        for first, last in borders[np.diff(borders)[:, 0] >= max(period, least - period)].tolist():
            found.setdefault((first, last + period), period)
    return np.array(sorted((*place, period) for place, period in found.items()), np.int64).reshape(-1, 3)


def word_runs(words: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """(start, end, period) of all runs of at least ``least`` words and two periods, sorted; none crosses a border of texts."""
    catchers = SquareCatchers(words, starts, least)
    limit, longest = PIECE, int(np.diff(starts).max(initial=0))
    catchers.append(limit)
    while limit < longest:
        limit *= 2
        catchers.append(limit)
    found = catchers.finish()
    # Words were compared by sums of hashed words.  Each run is compared word by word as well.
    wrong = [first for first, last, period in found.tolist() if (words[first + period : last] != words[first : last - period]).any()]
    for text in sorted(set(np.searchsorted(starts, wrong, side="right") - 1)):
        first, last = starts[text], starts[text + 1]
        exact = runs_by_comparison(words[first:last], least) + [first, first, 0]
        found = np.concatenate([found[found[:, 0] < first], exact, found[found[:, 0] >= last]])
    return found


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapsed(column: pa.Array, least: int) -> tuple[list, list]:
    texts = [text.as_py().split() for text in column]
    starts = np.array([0, *accumulate(map(len, texts))])
    flat = [word for text in texts for word in text]
    numbers = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy()
    found = word_runs(numbers, starts, least)
    repeated = np.zeros(len(flat) + 1, np.int64)
    np.add.at(repeated, found[:, 0] + found[:, 2], 1)
    np.add.at(repeated, found[:, 1], -1)
    kept = np.cumsum(repeated) == 0
    owner = np.searchsorted(found[:, 0], starts)
    spans, left = [], []
    for i, text in enumerate(texts):
        first = int(starts[i])
        mine = found[owner[i] : owner[i + 1]].tolist()
        spans.append([{"start": a - first, "length": b - a, "period": q} for a, b, q in mine])
        left.append(b" ".join([w for w, k in zip(text, kept[first:].tolist() if mine else (), strict=False) if k] if mine else text))
    return spans, left


def _collapse(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs(flat_bytes(batch.column(1))[0], BYTES):
                spans, left = _collapsed(batch.column(1).slice(first, last - first), least)
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(spans, RUNS), pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(``doc_id``, ``runs``, ``collapsed``) for every row of ``docs``.

    Words of the whole ``text`` are parted by ASCII white space and numbered from 0.  ``runs`` holds
    start, length and smallest period, in words, of every run of at least ``least`` words and two
    periods that no neighbouring word extends, sorted by start and period.  ``collapsed`` has the words joined by single
    spaces, without those that any run contains after its first period.

    Null, empty and blank texts have no runs and an empty ``collapsed``.  Repeated rows give equal
    rows; extra columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_collapse(least), f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
