"""Each operator applied to the whole of its table, with production parameters.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.credentials import CLEAR_KINDS, find_credentials
from tickvault.llm.decontaminate import find_leaks
from tickvault.llm.language import identify_languages
from tickvault.llm.mixing import mix_sources
from tickvault.llm.neighbours import top_products
from tickvault.llm.pages import extract_main_text
from tickvault.llm.prefixes import end_digests, prefix_trie
from tickvault.llm.quality import score_quality
from tickvault.llm.repetitions import collapse_runs
from tickvault.llm.simhash import near_copies
from tickvault.llm.substrings import remove_repeats
from tickvault.llm.urls import judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A third of the documents, by the CRC-32 of the id's text, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes from each document."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, edited copies included."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text once strings of 200 bytes that occur again are cut out."""
    texts = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(texts).select(
        "doc.doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-copies."""
    groups = near_copies(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, as told by a network that never saw the held-out third."""
    calls = identify_languages(_table(spark, folder, "documents"), ~held_out())
    return calls.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


#: Which parts of the web to take or leave, whatever their addresses say.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the terms in it."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being a good text; labels of the held-out third stay unseen."""
    scores = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products with all other vectors, for every 50th vector id."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    texts = extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def credentials_in_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each clear kind, and where all of them stand."""

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = (F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in CLEAR_KINDS)
    found = find_credentials(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *counts, F.sha2(places(of(*CLEAR_KINDS)), 256).alias("base_sha256"), places(F.col("spans")).alias("spans")
    )


def repetitive_texts(docs: DataFrame) -> DataFrame:
    """How each text repeats itself: its runs of repeating words, the longest of them, and what collapsing leaves."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("top", longest)
    start, length, period = -F.col("top.before"), F.col("top.length"), -F.col("top.finer")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, what a cache of it saves, and which conversations end there."""
    nodes, ends = prefix_trie(turns, conversations)
    found = nodes.join(end_digests(ends), ["depth", "prefix"], "left")
    none = F.sha2(F.lit(""), 256)
    return found.drop("prefix").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
