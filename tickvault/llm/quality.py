"""Text quality, learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.arrow import flat_bytes, runs
from tickvault.llm.hashing import CHUNK, RollingHash, word_hashes
from tickvault.llm.storage import staged

#: Bytes that features tell apart, each by its kind; all others of ASCII are one kind.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",", "!", "?", "|", "*", "-_", "'\"", "#$%&@", "()[]{}<>")
KIND_OF = np.full(256, len(KINDS), np.int64)
KIND_OF[128:] = len(KINDS) + 1
for _number, _bytes in enumerate(KINDS):
    KIND_OF[np.frombuffer(_bytes.encode(), np.uint8)] = _number
PAIRS = (len(KINDS) + 2) ** 2
FEATURES = PAIRS + 4


def features(hashes: RollingHash, offsets: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each text: how frequent each pair of neighbouring kinds of bytes is, and how much its words repeat."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    counts = np.zeros(n * PAIRS)
    for at in range(int(offsets[0]), int(offsets[-1]), CHUNK):
        stop = min(at + CHUNK + 1, int(offsets[-1]))
        kinds = KIND_OF.take(text[at:stop])
        owner = np.searchsorted(offsets, np.arange(at, stop), side="right") - 1
        pairs = owner[:-1] * PAIRS + kinds[:-1] * (len(KINDS) + 2) + kinds[1:]
        # A text's last byte and the next text's first one are no pair.
        counts += np.bincount(pairs[owner[:-1] == owner[1:]], minlength=n * PAIRS)
    words, owner = word_hashes(hashes, text, offsets)
    total = np.bincount(owner, minlength=n)
    order = np.lexsort((words, owner))
    fresh = np.r_[True, (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])][: len(words)]
    distinct = np.bincount(owner[order][fresh], minlength=n)
    twins = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    more = np.stack([np.log1p(sizes) / 10, distinct / np.maximum(total, 1), twins / np.maximum(total, 1), sizes / np.maximum(total, 1) / 20], axis=1)
    return np.concatenate([np.sqrt(counts.reshape(n, PAIRS) / np.maximum(sizes, 1)[:, None]), more], axis=1)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def hidden(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        return np.concatenate([np.tanh(scaled @ self.inner[:-1] + self.inner[-1]), np.ones((len(rows), 1))], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.hidden(rows) @ self.outer, -30, 30)))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 16, steps: int = 1500, seed: int = 3) -> QualityModel:
    """Minimise the non-negative risk of positive-unlabelled learning with Adam.

    The risk of taking bad texts for good is what unlabelled texts show less the share
    ``prior`` of good ones among them.  That difference can't be negative; in a batch
    where it is, a step goes the other way, which keeps the model from learning the
    trusted texts by heart.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(
        unlabelled.mean(axis=0),
        unlabelled.std(axis=0) + 0.01,
        rng.normal(0, 0.05, (good.shape[1] + 1, units)),
        np.append(rng.normal(0, 0.3, units), 0.0),
    )
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (model.inner, model.outer)]
    for step in range(1, steps + 1):
        p, u = (x[rng.integers(0, len(x), 256)] for x in (good, unlabelled))
        rows = np.concatenate([p, u])
        hidden, scores = model.hidden(rows), model.score(rows)
        # Sigmoid loss: the chance of the other class.  Its slope is s(1 - s).
        slope = scores * (1 - scores)
        excess = scores[256:].mean() - prior * scores[:256].mean()
        as_bad = np.concatenate([-prior * slope[:256], slope[256:]]) / 256
        as_good = np.concatenate([-prior * slope[:256], np.zeros(256)]) / 256
        back = as_good + as_bad if excess >= 0 else -as_bad
        scaled = np.clip((rows - model.mean) / model.spread, -8, 8)
        below = back[:, None] * model.outer[:-1] * (1 - hidden[:, :-1] ** 2)
        slopes = (np.vstack([scaled.T @ below, below.sum(axis=0)]) + 1e-4 * model.inner, hidden.T @ back + 1e-4 * model.outer)
        for weights, g, (m, v) in zip((model.inner, model.outer), slopes, state, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            weights -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, splits: int = 15, seed: int = 5) -> float:
    """The share of good texts among unlabelled ones, from trusted good texts and the unlabelled ones alone.

    A linear model learns from half of the rows what trusted texts have that unlabelled ones lack.  On
    the other half, unlabelled texts reach a high score at least as often as good ones among them do.  So the share can't
    exceed the ratio of the two frequencies at any score, and the smallest ratio is an estimate.
    Only scores that a fifth of the trusted texts reach are asked, as rarer ones say little.  The
    mean over several ``splits`` is returned, as one varies with few rows.
    """
    rng = np.random.default_rng(seed)
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    good, unlabelled = (np.clip((rows - mean) / spread, -8, 8) for rows in (good, unlabelled))
    estimates = []
    for _ in range(splits):
        mixed = [rows[rng.permutation(len(rows))] for rows in (good, unlabelled)]
        (p, p_held), (u, u_held) = ((rows[::2], rows[1::2] if len(rows) > 1 else rows) for rows in mixed)
        slope = np.linalg.solve(p.T @ p / len(p) + u.T @ u / len(u) + 0.05 * np.eye(p.shape[1]), p.mean(axis=0) - u.mean(axis=0))
        scores, others = np.sort(p_held @ slope), np.sort(u_held @ slope)
        reached = np.arange(len(scores), 0, -1) / len(scores)
        ratios = (1 - np.searchsorted(others, scores) / len(others)) / reached
        estimates.append(ratios[reached >= 0.2].min())
    return float(np.clip(np.mean(estimates), 0.05, 0.95))


def _measured(columns: list[str], model: QualityModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash(CHUNK + 1)
        for batch in batches:
            offsets, text = flat_bytes(batch.column(1))
            for head, tail in runs(offsets, CHUNK):
                for first in range(head, tail, 256):
                    last = min(first + 256, tail)
                    rows = features(hashes, offsets[first : last + 1], text)
                    out = pa.array(model.score(rows)) if model else pa.array(list(rows), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), out], columns)

    return run


def _sample(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of the ``rows`` documents whose ids have the smallest hashes."""
    chosen = staged(ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "sample")
    texts = docs.join(chosen, "doc_id", "left_semi").select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).cast("binary"))
    found = texts.mapInArrow(_measured(["id", "features"], None), "id string, features array<double>").collect()
    return np.array([r["features"] for r in sorted(found)]).reshape(-1, FEATURES)


def score_quality(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, rows: int = 4000) -> DataFrame:
    """(``doc_id``, ``score``) for every row of ``docs``: the chance that its whole text is good.

    Learns from at most ``rows`` texts with label ``quality`` 1 and as many texts of any
    kind whose labels it doesn't see, both from rows that satisfy ``may_learn`` (default: all).
    The share of good texts among the latter is estimated from the same rows (see ``estimate_prior``), so labels of bad texts aren't needed.

    Null texts count as empty and get a score like any other.  Labels that are null
    aren't learned from; without any good text to learn from every score is 0.5.
    Repeated rows get equal scores; extra columns are ignored.
    """
    allowed = F.lit(True) if may_learn is None else may_learn
    good = _sample(docs, labels.where(allowed & (F.col("quality") == 1)), rows)
    unlabelled = _sample(docs, docs.where(allowed), rows)
    if not len(good) or not len(unlabelled):
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    model = train(good, unlabelled, estimate_prior(good, unlabelled))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(_measured(["doc_id", "score"], model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
