"""From raw documents to a training mix, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables.  All but the last return the columns of ``documents``.

Documents without a text, or with a null in any other column, pass through the stages like
others, except that no language can be told for a text without letters.  Rows with equal ids are taken or left together, an
empty table stays empty, and further columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.decontaminate import find_leaks
from tickvault.llm.language import UNDETERMINED, identify_languages
from tickvault.llm.mixing import mix_sources
from tickvault.llm.simhash import near_copies
from tickvault.llm.storage import staged
from tickvault.llm.substrings import remove_repeats


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``, which are few and written first, so that their size is known."""
    return docs.join(staged(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no class with a probability of 0.3.

    If no document names its language, none can be learned, and all documents stay.
    """
    if docs.where("lang IS NOT NULL").isEmpty():
        return docs
    calls = identify_languages(docs)
    return _without(docs, calls.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < 0.3)))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    return _without(docs, near_copies(docs).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur again out of the texts.

    A cut can fall inside a character whose first bytes are shared; what is left
    of that character goes too.
    """
    left = remove_repeats(docs)
    # Read as one character per byte, to tell whole characters from such remains.
    whole = r"([\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"
    mended = F.encode(F.regexp_replace(F.decode("kept", "ISO-8859-1"), whole, "$1"), "ISO-8859-1")
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(F.make_valid_utf8(mended.cast("string")))
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or an edited copy of one."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, and how often, in ``copies``, which replaces an input column of that name."""
    taken = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return docs.join(taken, "doc_id").select(*(docs[c] for c in docs.columns if c != "copies"), taken.copies)


STAGES = [
    ("language", keep_known_languages),
    ("near-copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
