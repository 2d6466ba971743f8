"""Near-copies by SimHash: fingerprints, and a trie self-join that links close ones."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.llm.storage import staged

HOT_KEY = 256


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint`` as signed BIGINT) for every row of ``docs``.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the
    shingles, repeats included.  A text with fewer words than a shingle is one
    shingle; a text without words, or null, has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [_fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            prints = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def _keys(size: int, offset: int, blocks: int, equal: int) -> list[tuple[int, int]]:
    """(number, bit mask) of each way to take ``equal`` of ``blocks`` blocks of ``size`` bits."""
    masks = [((1 << size) - 1) << (offset + size * i) for i in range(blocks)]
    return list(enumerate(sum(c) for c in combinations(masks, equal)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _prefixes(masks: list[tuple[int, int]]) -> Column:
    """The sub-tries that a fingerprint belongs to: which bits come first, and their values."""
    return F.array(
        *(F.struct(F.lit(n).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("prefix")) for n, m in masks)
    )


def link_close(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds distinct (``fingerprint``, ``rep``); returns (``a``, ``b``)
    of ``rep`` values.  The links returned connect exactly the fingerprints that
    close pairs connect, but a chain of links may stand for a close pair.

    With at most two differing bits, two of four 16-bit blocks agree, so each
    fingerprint enters six tries, one for each choice of the blocks that come
    first and must agree.  Sub-tries below such a prefix are joined on their
    own.  A sub-trie with many members is split again by the same argument over
    the blocks that are left; 48 bits agree then, so it can't exceed 2^16 members.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = _keys(16, 0, 4, 2)
    tries = prints.select("fingerprint", "rep", F.inline(_prefixes(masks)))
    sizes = tries.groupBy("part", "prefix").count().where("count > 1")
    shared = tries.join(sizes, ["part", "prefix"])
    inner = F.lit(None)
    for number, mask in masks:
        free = [16 * i for i in range(4) if not mask >> (16 * i) & 1]
        halves = [((1 << 8) - 1) << (at + 8 * i) for at in free for i in range(2)]
        finer = [(64 * (number + 1) + i, mask | sum(c)) for i, c in enumerate(combinations(halves, 2))]
        inner = F.when(F.col("part") == number, _prefixes(finer)).otherwise(inner)
    whole = F.array(F.struct("part", "prefix"))
    trie = F.inline(F.when(F.col("count") > HOT_KEY, inner).otherwise(whole))
    members = shared.select(trie, "fingerprint", "rep").toDF("part", "prefix", "fingerprint", "rep").repartition("part", "prefix")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, prefix, prints, reps in _whole_groups(batches):
            starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (prefix[1:] != prefix[:-1])])
            a, b = trie_pairs(prints.view(np.uint64), np.r_[starts, len(prints)], max_bits)
            a, b = spanning(a, b, len(prints))
            yield pa.RecordBatch.from_arrays([pa.array(reps[a]), pa.array(reps[b])], ["a", "b"])

    # Flipping the top bit sorts signed values as unsigned ones.
    order = F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)))
    return members.sortWithinPartitions("part", "prefix", order).mapInArrow(run, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut only where (part, prefix) changes."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [np.asarray(c) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)]
        if not len(columns[0]):
            continue
        last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
        cut = int(np.argmax(last))
        if cut:
            yield [c[:cut] for c in columns]
        rest = [c[cut:] for c in columns]
    if rest is not None:
        yield rest


def trie_pairs(prints: np.ndarray, bounds: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within each group whose values differ in at most ``max_bits`` bits.

    ``prints`` is sorted in each group; ``bounds`` are the group borders.  A node
    of the binary trie is a range of the sorted values.  Pairs of nodes go down
    one bit at a time, a node paired with itself at the start; a pair that has
    used up more than ``max_bits`` differing bits is dropped with all below it.
    """
    lo, hi = bounds[:-1], bounds[1:]
    keep = hi - lo > 1
    pairs = np.stack([lo[keep], hi[keep], lo[keep], hi[keep], np.zeros(keep.sum(), np.int64)])
    found = []
    for bit in range(63, -1, -1):
        if not pairs.shape[1]:
            break
        zeros = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)]
        a0, a2, b0, b2, used = pairs
        a1, b1 = a0 + zeros[a2] - zeros[a0], b0 + zeros[b2] - zeros[b0]
        twin = a0 == b0
        down = [(a0, a1, b0, b1, used), (a1, a2, b1, b2, used), (a0, a1, b1, b2, used + 1)]
        down = [np.stack(x) for x in down] + [np.stack((a1, a2, b0, b1, used + 1))[:, ~twin]]
        pairs = np.concatenate(down, axis=1)
        wide_a, wide_b = pairs[1] - pairs[0], pairs[3] - pairs[2]
        alive = (wide_a > 0) & (wide_b > 0) & (pairs[4] <= max_bits) & ~((pairs[0] == pairs[2]) & (wide_a == 1))
        leaves = alive & (wide_a == 1) & (wide_b == 1)
        found.append(pairs[:, leaves][[0, 2]])
        pairs = pairs[:, alive & ~leaves]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = np.concatenate(found, axis=1)
    close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    return a[close], b[close]


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link a node, connecting what the links ``a``-``b`` connect."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(label, before):
            break
    nodes = np.flatnonzero(label != np.arange(n))
    return nodes, label[nodes]


def near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for every row of ``docs``.

    Fingerprints that differ in at most ``max_bits`` bits are linked, equal ones
    included; ``component_id`` is the smallest ``doc_id`` that links reach.
    Documents with equal fingerprints enter the join once.  Null texts count as
    empty, repeated rows are returned as often as they come, a null ``doc_id``
    is treated as no document of its own (its component may be null), extra
    columns are ignored, and an empty table gives an empty result.
    """
    marks = staged(fingerprints(docs, shingle), "fingerprints")
    prints = staged(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    labels = connected_components(link_close(prints, max_bits))
    classes = prints.join(labels, prints.rep == labels.node, "left")
    classes = classes.select("fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return marks.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
