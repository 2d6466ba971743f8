"""Find benchmark items in training texts, edited copies included."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.arrow import flat_bytes, runs
from tickvault.llm.hashing import CHUNK, RollingHash, word_grams, word_hashes
from tickvault.llm.storage import staged

#: Bits of the filter that is sent to every task, whatever the benchmark's size.
FILTER_BITS = 1 << 23
STEP = 16
#: Scripts written without spaces between words.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
SCORED_AT_ONCE = 256


def _spaced(text: str) -> Column:
    """The text in lower case with spaces between its words: runs of letters and digits, or single characters of ``UNSPACED``."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")
    # Looking a character's script up is slow, and these scripts begin at U+0E00.
    return F.regexp_replace(words, rf"(?![\x00-\x{{DFF}}])([{UNSPACED}])", " $1 ").cast("binary")


def _grams(size: int, filter_words: np.ndarray | None):
    """(id, word, gram) of each text; with a filter, only grams that may be among the wanted ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash(CHUNK + 1)
        for batch in batches:
            ids = batch.column(0)
            offsets, text = flat_bytes(batch.column(1))
            for head, tail in runs(offsets, CHUNK):
                words, owners = word_hashes(hashes, text, offsets[head : tail + 1])
                grams, at = word_grams(words, owners, size)
                if filter_words is not None:
                    bit = grams & np.uint64(FILTER_BITS - 1)
                    hit = (filter_words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
                    grams, at = grams[hit], at[hit]
                owner = owners[at]
                begin = np.searchsorted(owners, owner)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner + head)), pa.array(at - begin), pa.array(grams.view(np.int64))], ["id", "word", "gram"])

    return run


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """A bit for the lower end of each gram, packed into at most FILTER_BITS / 64 rows."""
    bit = F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = seeds.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(gram & 63))")).alias("bits"))
    packed = np.zeros(FILTER_BITS // 64, np.uint64)
    for row in rows.collect():
        packed[row["word"]] = np.uint64(row["bits"] % (1 << 64))
    return packed


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best alignment (Smith-Waterman) of each whole item with a part of its passage: 1 for an equal word, -1 for another or a gap.

    Words of the passage before and after that part are free; words of the item
    without a partner are gaps, at its ends too.  All pairs advance together, one word of the items at a time.
    Gaps along the passage are a running maximum, as each costs the same.
    """
    sizes = np.array([len(item) for item in items])
    rows, width = int(sizes.max()), max(map(len, passages))
    left, right = np.zeros((len(items), rows), np.uint64), np.ones((len(items), width), np.uint64)
    for i, (item, passage) in enumerate(zip(items, passages, strict=True)):
        left[i, : len(item)], right[i, : len(passage)] = item | np.uint64(2), passage | np.uint64(2)
    slope = np.arange(width + 1, dtype=np.int32)
    score, best = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32)
    for row in range(rows):
        fresh = score - 1
        np.maximum(fresh[:, 1:], score[:, :-1] + np.where(right == left[:, row, None], 1, -1), out=fresh[:, 1:])
        score = np.maximum.accumulate(fresh + slope, axis=1) - slope
        ended = sizes == row + 1
        best[ended] = score[ended].max(axis=1)
    return best


def _score(batches: Iterator[pa.RecordBatch], min_similarity: float) -> Iterator[pa.RecordBatch]:
    """Similarity of items and the passages of a text from (doc_id, item_id, text, item, starts).

    A passage has room for as many extra words as ``min_similarity`` allows, before and after.
    """
    hashes = RollingHash(CHUNK + 1)

    def words(text: bytes) -> np.ndarray:
        return word_hashes(hashes, np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]

    for batch in batches:
        pairs: list[tuple[int, np.ndarray, np.ndarray]] = []
        scores, sizes = np.zeros(len(batch), np.int64), np.ones(len(batch), np.int64)
        for row, (text, item, starts) in enumerate(zip(*batch.columns[2:], strict=True)):
            document, wanted = words(text.as_py()), words(item.as_py())
            sizes[row], slack = max(len(wanted), 1), math.ceil(2 * (1 - min_similarity) * len(wanted)) + STEP
            for start in starts.as_py():
                passage = document[max(0, start - slack) : max(0, start + STEP + len(wanted) + slack)]
                pairs.append((row, wanted, passage))
            if len(pairs) >= SCORED_AT_ONCE or row == len(batch) - 1 and pairs:
                owner, items, passages = zip(*pairs, strict=True)
                np.maximum.at(scores, np.array(owner), align(list(items), list(passages)))
                pairs = []
        similarity = (1 + scores / sizes) / 2
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similarity)], ["doc_id", "item_id", "similarity"])


def _candidates(texts: DataFrame, items: DataFrame, seed_words: int) -> DataFrame:
    """(``doc_id``, ``item_id``, ``starts``): where items may begin in texts, from rare runs of ``seed_words`` words that both hold."""
    doc_type, item_type = (t.schema[0].dataType.simpleString() for t in (texts, items))
    grams = staged(items.select("item_id", "item").mapInArrow(_grams(seed_words, None), f"id {item_type}, word long, gram long"), "item-grams")
    grams = grams.select(F.col("id").alias("item_id"), F.col("word").alias("place"), "gram")
    hits = texts.mapInArrow(_grams(seed_words, _filter_of(grams)), f"id {doc_type}, word long, gram long")
    hits = staged(hits.withColumnRenamed("id", "doc_id"), "seed-hits")
    seen = grams.join(hits.groupBy("gram").agg(F.count("*").alias("n")), "gram")
    usual = F.percentile("n", F.lit(0.5)).over(Window.partitionBy("item_id"))
    rare = seen.withColumn("usual", usual).where("n <= 10 * usual").select("item_id", "place", "gram")
    start = F.floor((F.col("word") - F.col("place")) / STEP) * STEP
    return hits.join(rare, "gram").groupBy("doc_id", "item_id").agg(F.collect_set(start).alias("starts"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = 3, min_similarity: float = 0.8) -> DataFrame:
    """(``doc_id``, ``item_id``, ``similarity``) for each benchmark item that a document contains.

    Words are compared in lower case without punctuation; in scripts written without
    spaces, each character is a word.  Seeds are runs of
    ``seed_words`` words that are rare for their item: the corpus holds them at most ten
    times as often as the item's median seed.  The measure is relative, so an item
    that leaked into very many documents keeps its seeds.  A shorter item is its own seed.
    Where a document shares a seed with an item, the passage around it is aligned with the item
    (Smith-Waterman); ``similarity`` is the share of the item's words that match, less
    half the gaps and extra words, and pairs below ``min_similarity`` are left out.

    Null and empty texts and items match nothing.  Repeated rows and items with equal texts are found for each id;
    rows with equal ids count as one document.  Extra columns are ignored.
    """
    raw = docs.select("doc_id", "text").where("text is not null")
    texts = raw.select("doc_id", _spaced("text").alias("text"))
    items = benchmark.select("item_id", _spaced("text").alias("item")).where("item is not null").distinct()
    words = F.size(F.filter(F.split(F.col("item").cast("string"), " "), lambda w: w != ""))
    items = staged(items.withColumn("seed", F.least(words, F.lit(seed_words))).where("seed > 0"), "items")
    doc_type, item_type = (t.schema[0].dataType.simpleString() for t in (texts, items))
    places = _candidates(texts, items.where(F.col("seed") == seed_words), seed_words)
    for shorter in sorted(row["seed"] for row in items.where(F.col("seed") < seed_words).select("seed").distinct().collect()):
        places = places.union(_candidates(texts, items.where(F.col("seed") == shorter), shorter))
    # Only texts of candidates are cut into words again.
    pairs = staged(places, "leak-candidates").join(items, "item_id").join(raw, "doc_id").withColumn("text", _spaced("text"))
    scored = pairs.select("doc_id", "item_id", "text", "item", "starts").mapInArrow(
        partial(_score, min_similarity=min_similarity), f"doc_id {doc_type}, item_id {item_type}, similarity double"
    )
    return scored.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
