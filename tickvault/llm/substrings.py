"""Remove byte strings that occur more than once in a collection of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.arrow import flat_bytes, runs
from tickvault.llm.hashing import CHUNK, RollingHash
from tickvault.llm.storage import staged

BATCH_BYTES = 1 << 21

#: Runs of one anchor that a task takes together, about 5 MB of text.
CROWD = 1 << 14
SALTS = 64


def anchored_runs(hashes: RollingHash, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes that share an anchor: (anchor hash, first start, last start, anchor, run hash).

    The anchor of a string is its gram with the smallest hash, the first one of
    equals, so equal strings have equal anchors at equal places.  ``ends`` holds
    for each byte the end of its own text; strings do not cross it.
    """
    none = tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.uint64))
    if len(text) < length:
        return none
    gram = length // 3
    sums = hashes.sums(text)
    grams = hashes.grams(sums, gram)
    places = np.uint64((1 << 20) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends[: len(least)])
    if not len(starts):
        return none
    anchor = (least[starts] & places).astype(np.int64)
    cut = np.flatnonzero(anchor[1:] != anchor[:-1])
    head = np.r_[0, cut + 1]
    first, last, anchor = starts[head], starts[np.r_[cut, len(starts) - 1]], anchor[head]
    return grams[anchor], first, last, anchor, hashes.of(sums, first, last + length)


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash(2 * CHUNK)
        for batch in batches:
            rows = batch.column(0)
            offsets, data = flat_bytes(batch.column(1))
            for head, tail in runs(offsets, CHUNK):
                begin, end = offsets[head], offsets[tail]
                ends = np.repeat(offsets[head + 1 : tail + 1], np.diff(offsets[head : tail + 1]))
                owners = np.repeat(np.arange(head, tail), np.diff(offsets[head : tail + 1]))
                # A text longer than a chunk goes on in the next one, which repeats length - 1 bytes.
                for at in range(begin, max(end - length, begin) + 1, CHUNK):
                    stop = min(at + CHUNK + length - 1, end)
                    anchor, first, last, center, whole = anchored_runs(hashes, data[at:stop], ends[at - begin : stop - begin] - at, length)
                    owner = owners[first + at - begin]
                    start = first + at - offsets[owner]
                    size, lead = (last - first + length).astype(np.int32), (center - first).astype(np.int32)
                    columns = [pa.array(c) for c in (anchor.view(np.int64), whole.view(np.int64), start, size, lead)]
                    columns.insert(2, rows.take(pa.array(owner)))
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "run", "row", "first", "size", "lead"])

    return run


def repeated_strings(texts: list[bytes], places: np.ndarray, length: int) -> np.ndarray:
    """For each start in the concatenated texts: does another text have the same ``length`` bytes in the same columns?

    Text i begins ``places[i]`` columns left of column zero, where its anchor is.
    The Burrows-Wheeler transform of the collection is built column by column from
    the right.  Each round puts one more symbol of every text in front of its last
    suffix.  The order of the new suffixes is the old one, sorted stably by the new
    symbols, and neighbours share one byte more than all that stood between them
    before.  Equal strings stand in the same columns, so suffixes of other columns
    are never needed again, and each round reads and writes one column only.
    """
    sizes = np.array([len(t) for t in texts])
    right = int(places.max(initial=0))
    width = right + int((sizes - places).max(initial=0))
    # Symbol 0 stands where a text has no byte; it equals nothing.
    columns = np.zeros((width, len(texts)), np.uint16)
    for i, text in enumerate(texts):
        columns[right - places[i] : right - places[i] + len(text), i] = np.frombuffer(text, np.uint8)
        columns[right - places[i] : right - places[i] + len(text), i] += 1
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, np.int16)
    out, origin = np.zeros(int(sizes.sum()), bool), np.cumsum(sizes) - sizes
    for column in range(width - 1, -1, -1):
        symbols = columns[column].take(order)
        sort = np.argsort(symbols, kind="stable")
        symbols, order = symbols.take(sort), order.take(sort)
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0))
        between = np.stack([sort[same] + 1, sort[same + 1] + 1], axis=1).ravel()
        shared = np.zeros_like(common)
        if len(same):
            shared[same + 1] = np.minimum.reduceat(common, between)[::2] + 1
        common = shared
        long = common >= length
        found = order[long[:-1] | long[1:]]
        out[origin[found] + column - right + places[found]] = True
    return out


def _repeats(length: int):
    """Spans of the pieces of each anchor's texts that occur again, from (anchor, row, first, lead, piece) sorted by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, firsts, leads, texts in _collections(batches):
            again = repeated_strings(texts, leads, length)
            sizes = np.array([len(t) for t in texts])
            edge = np.diff(np.r_[False, again, False].astype(np.int8))
            # No run of starts crosses a text: the last length - 1 places of each are never starts.
            begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            origin = np.r_[0, np.cumsum(sizes)]
            owner = np.searchsorted(origin, begin, side="right") - 1
            first = firsts[owner] + begin - origin[owner]
            yield pa.RecordBatch.from_arrays([rows.take(pa.array(owner)), pa.array(first), pa.array(end - begin + length - 1, pa.int32())], ["row", "first", "size"])

    return run


def _collections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[bytes]]]:
    """Whole groups of equal anchors, several small ones together."""
    held: list[tuple] = []
    size, current = 0, None
    for batch in batches:
        for anchor, *piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if anchor != current and size > BATCH_BYTES:
                yield _columns(held, batch.schema.field("row").type)
                held, size = [], 0
            current = anchor
            held.append(tuple(piece))
            size += len(piece[-1])
    if held:
        yield _columns(held, batch.schema.field("row").type)


def _columns(pieces: list[tuple], row_type: pa.DataType) -> tuple[pa.Array, np.ndarray, np.ndarray, list[bytes]]:
    rows, firsts, leads, texts = zip(*pieces, strict=True)
    return pa.array(rows, row_type), np.array(firsts), np.array(leads), list(texts)


def repeated_spans(rows: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """(``row``, ``first``, ``size``): byte ranges that strings of ``length`` bytes with another occurrence cover.

    ``rows`` holds (``row``, what names a text, and ``text`` BINARY).  Strings that share an
    anchor come in runs.  A run that occurs twice as a whole is repeated, which
    needs only its hash.  Different runs of one anchor are compared as texts, in one
    task if there are at most ``crowd`` runs.  The strings of a larger anchor, such as
    a passage that a third of all texts share, are counted one by one instead.
    """
    row = f"row {rows.schema['row'].dataType.simpleString()}"
    anchors = rows.mapInArrow(_anchors(length), f"anchor long, run long, {row}, first long, size int, lead int")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("run").alias("low"), F.max("run").alias("high")).where("n > 1")
    # Written first, so that the join reads both sides from a shuffle and can split an anchor of very many rows.
    shared = staged(shared.select("anchor", F.expr("low <> high").alias("differ"), (F.col("n") > crowd).alias("crowded")), "repeated-anchors")
    hits = staged(anchors.join(shared, "anchor"), "shared-anchors")
    kinds = hits.where("differ").groupBy("anchor", "run", "crowded")
    kinds = staged(kinds.agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "size", "lead")).alias("at")), "anchor-runs")
    # One run of a crowded anchor can come very often too, so its rows are dealt over SALTS parts.
    again = kinds.where("n > 1").select("anchor", "run", F.explode(F.expr(f"sequence(0, if(crowded, {SALTS - 1}, 0))")).alias("salt"))
    dealt = hits.where("differ").withColumn("salt", F.expr(f"if(crowded, int(pmod(xxhash64(row, first), {SALTS})), 0)"))
    whole = hits.where("not differ").union(dealt.join(again, ["anchor", "run", "salt"]).select(*hits.columns)).select("row", "first", "size")

    # Written once, as fetching the runs' texts shuffles all texts.
    piece = F.expr("substring(text, int(first) + 1, size)").alias("piece")
    pieces = kinds.select("anchor", "crowded", "at.*").join(rows, "row").select("anchor", "crowded", "row", "first", "lead", piece)
    pieces = staged(pieces, "run-texts")
    few = pieces.where("not crowded").select("anchor", "row", "first", "lead", "piece").repartition("anchor").sortWithinPartitions("anchor")
    return whole.union(few.mapInArrow(_repeats(length), f"{row}, first long, size int")).union(_counted_strings(pieces.where("crowded"), length))


def _counted_strings(pieces: DataFrame, length: int) -> DataFrame:
    """(``row``, ``first``, ``size``) of each string in the pieces that another piece of its anchor holds too, by its hash.

    Counts are combined before the shuffle, so a string that very many pieces hold burdens no task.
    """
    hashes = F.expr(f"transform(sequence(0, length(piece) - {length}), i -> xxhash64(substring(piece, i + 1, {length})))")
    strings = pieces.select("anchor", "row", "first", F.posexplode(hashes).alias("at", "string"))
    again = staged(strings.groupBy("anchor", "string").count().where("count > 1").drop("count"), "crowded-strings")
    return strings.join(again, ["anchor", "string"]).select("row", (F.col("first") + F.col("at")).alias("first"), F.lit(length).alias("size"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data, parts, at, n = text.as_py(), [], 0, 0
            for span in sorted((s["first"], s["first"] + s["size"]) for s in found or ()):
                if not n or span[0] > at:
                    parts.append(data[at : span[0]])
                    n += 1
                at = max(at, span[1])
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(n)
        columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Cut out of each text every byte that a string with another occurrence covers.

    A string has ``length`` bytes and counts if it also starts anywhere else, in
    the same text or another, overlapping or not; strings do not cross texts, and
    all are judged on the input.  Returns a row for each row of ``docs``:
    ``doc`` (a struct of its columns but ``text``), ``kept`` (BINARY, what is left
    of the text's UTF-8 bytes), ``n_removed`` and ``n_spans`` (maximal removed runs).

    A null text counts as empty.  Repeated rows repeat each other, so both lose
    their texts.  Extra columns of any name stay inside ``doc``.  ``crowd`` bounds the
    work of one task (see ``repeated_spans``) and changes no result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    others = F.struct(*(c for c in docs.columns if c != "text"))
    source = docs.select(others.alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("row"), text.alias("text"))
    spans = repeated_spans(source.select("row", "text"), length, crowd)
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("first", "size")).alias("spans"))
    joined = source.join(spans, "row", "left").select("doc", "text", "spans")
    return joined.mapInArrow(_cut, f"doc {source.schema['doc'].dataType.simpleString()}, kept binary, n_removed long, n_spans long")
