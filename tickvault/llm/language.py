"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.arrow import flat_bytes, runs

WINDOW = 256
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"


@dataclass
class ByteCNN:
    """Filters of several widths over byte vectors, the largest response of each, then softmax.

    The vector of a byte times a filter column is a constant, so a filter of
    width w is kept as w rows of 256 numbers, and applying it is w look-ups.
    """

    filters: list[np.ndarray]  # for each width: (filters, width, 256)
    bias: np.ndarray  # (all filters,)
    weights: np.ndarray  # (all filters, classes)
    offset: np.ndarray  # (classes,)
    classes: list[str]

    def located(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each window, and where it is."""
        places, pooled, at = windows.astype(np.int64), [], []
        for kind in self.filters:
            n = windows.shape[1] - kind.shape[1] + 1
            for rows in kind:
                response = sum(row.take(places[:, i : i + n], mode="clip") for i, row in enumerate(rows))
                at.append(response.argmax(axis=1))
                pooled.append(response[np.arange(len(windows)), at[-1]])
        return np.stack(pooled, axis=1) + self.bias, np.stack(at, axis=1)

    def by_pairs(self) -> list[list[list[np.ndarray]]]:
        """Each filter as tables of byte pairs, which halves the look-ups."""
        return [[[(r[i][:, None] + r[i + 1]).ravel() if i + 1 < len(r) else r[i] for i in range(0, len(r), 2)] for r in kind] for kind in self.filters]

    def pooled(self, windows: np.ndarray, pairs: list) -> np.ndarray:
        """The largest responses alone; blocks of windows stay in the processor's cache (no index needs clipping)."""
        out = np.empty((len(windows), len(self.bias)), np.float32)
        for first in range(0, len(windows), 32):
            single = windows[first : first + 32].astype(np.int64)
            double = single[:, :-1] * 256 + single[:, 1:]
            column = 0
            for kind, tables in zip(self.filters, pairs, strict=True):
                n = windows.shape[1] - kind.shape[1] + 1
                places = [np.ascontiguousarray((double if len(t) > 256 else single)[:, 2 * i : 2 * i + n]) for i, t in enumerate(tables[0])]
                for parts in tables:
                    response = parts[0].take(places[0], mode="clip")
                    for table, place in zip(parts[1:], places[1:], strict=True):
                        response += table.take(place, mode="clip")
                    out[first : first + 32, column] = response.max(axis=1)
                    column += 1
        return out + self.bias

    def log_odds(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.offset
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(texts: list[bytes], labels: list[str], filters: int = 8, steps: int = 800, seed: int = 7) -> ByteCNN:
    """Fit the network with Adam on random windows of ``texts``.

    Windows are cut at random lengths as well, so that short texts are familiar.
    """
    rng = np.random.default_rng(seed)
    classes = sorted(set(labels))
    target = np.array([classes.index(x) for x in labels])
    groups = [np.flatnonzero(target == c) for c in range(len(classes))]
    total, size = filters * len(WIDTHS), 96
    net = ByteCNN(
        [rng.normal(0, 0.3, (filters, w, 256)).astype(np.float32) for w in WIDTHS],
        np.zeros(total, np.float32),
        rng.normal(0, 0.2, (total, len(classes))).astype(np.float32),
        np.zeros(len(classes), np.float32),
        classes,
    )
    weights = [*net.filters, net.bias, net.weights, net.offset]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in weights]
    for step in range(1, steps + 1):
        pick = np.array([rng.choice(groups[i % len(classes)]) for i in range(size)])
        windows, truth = np.zeros((size, WINDOW), np.uint8), target[pick]
        for row, i in enumerate(pick):
            text = texts[i]
            length = min(len(text), WINDOW if row % 2 else int(rng.integers(8, WINDOW + 1)))
            at = int(rng.integers(0, len(text) - length + 1))
            windows[row, :length] = np.frombuffer(text, np.uint8, length, at)
        pooled, at = net.located(windows)
        error = np.exp(net.log_odds(pooled))
        error[np.arange(size), truth] -= 1
        error /= size
        back = (error @ net.weights.T) * (pooled > 0)
        slopes: list[np.ndarray] = []
        for k, kind in enumerate(net.filters):
            slope = np.zeros_like(kind)
            own = slice(k * filters, (k + 1) * filters)
            for i in range(kind.shape[1]):
                seen = np.take_along_axis(windows, at[:, own] + i, axis=1)
                np.add.at(slope[:, i], (np.arange(filters)[None, :], seen), back[:, own])
            slopes.append(slope)
        slopes += [back.sum(axis=0), np.maximum(pooled, 0).T @ error + 1e-4 * net.weights, error.sum(axis=0)]
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, (m, v) in zip(weights, slopes, state, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def cut_windows(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of equal length, the last padded with zeros, and each window's text."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), count)
    first = np.r_[0, np.cumsum(count)]
    windows = np.zeros((len(owner), WINDOW), np.uint8)
    text = data[offsets[0] : offsets[-1]]
    place = np.arange(len(text)) - np.repeat(offsets[:-1] - offsets[0], sizes) + np.repeat(first[:-1] * WINDOW, sizes)
    windows.reshape(-1)[place] = text
    return windows, owner


def classify(net: ByteCNN, pairs: list, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and probability of each text, from the mean log-probabilities of its windows.

    A window counts by the bytes it holds.  A text without bytes gets class 0.
    """
    windows, owner = cut_windows(offsets, data)
    n = len(offsets) - 1
    votes = np.zeros((n, len(net.classes)))
    if len(windows):
        held = (windows != 0).sum(axis=1)
        np.add.at(votes, owner, net.log_odds(net.pooled(windows, pairs)) * held[:, None])
        votes /= np.maximum(np.bincount(owner, held, n), 1)[:, None]
    odds = np.exp(votes - votes.max(axis=1, keepdims=True))
    odds /= odds.sum(axis=1, keepdims=True)
    return odds.argmax(axis=1), odds.max(axis=1)


def training_sample(docs: DataFrame, may_learn: Column, texts: int, chars: int) -> tuple[list[bytes], list[str]]:
    """At most ``texts`` labelled texts of each language, and at most ``chars`` characters of each.

    Texts fall into ``texts`` parts by a hash and each part gives the one with the
    smallest hash, so the choice is a partly combined minimum and always the same.
    """
    key, length = F.xxhash64("doc_id", "text"), F.length("text")
    start = F.when(length > chars, F.pmod(key, length - chars)).otherwise(0).cast("int") + 1
    rows = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", key.alias("key"), F.col("text").substr(start, F.lit(chars)).alias("text"))
    picked = rows.groupBy("lang", F.pmod("key", F.lit(texts)).alias("part")).agg(F.min_by("text", "key").alias("text"))
    found = sorted((r["lang"], r["text"]) for r in picked.collect())
    return [t.encode() for _, t in found], [x for x, _ in found]


def identify_languages(docs: DataFrame, may_learn: Column | None = None, texts: int = 600, chars: int = 2000) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``) for every row of ``docs``.

    The network learns from ``text`` and ``lang`` of rows that satisfy
    ``may_learn`` (default: all), at most ``texts`` texts of each language and
    ``chars`` characters of each.  Every whole text is then cut into windows of
    256 bytes; its class has the highest mean log-probability, and ``score`` is
    the probability that this mean gives it.

    Texts that are null or hold no letter get ``und`` and score 0, and so does every text
    if no row can be learned from.  Rows with a null ``lang`` aren't learned from.
    Repeated rows give repeated results; extra columns are ignored.
    """
    found, labels = training_sample(docs, F.lit(True) if may_learn is None else may_learn, texts, chars)
    rows = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary")).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    if not found:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = train(found, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = net.by_pairs()
        for batch in batches:
            offsets, data = flat_bytes(batch.column(1))
            names, scores = [], []
            for first, last in runs(offsets, 1 << 20):
                best, score = classify(net, pairs, offsets[first : last + 1], data)
                names.append(best)
                scores.append(score)
            known = np.asarray(batch.column(1).is_valid())
            best, score = np.concatenate([np.zeros(0, int), *names]), np.concatenate([np.zeros(0), *scores])
            called = pa.array([net.classes[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), called, pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, schema)
