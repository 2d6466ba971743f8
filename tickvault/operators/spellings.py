"""Bars stored under misspelt symbols, brought back to their symbol.

The ingest accepts any spelling of a symbol, so one history may be split over `` aapl``, ``aapl``
and full-width letters.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault import session as W
from tickvault.operators.merge import INSERTED, STORED, run_stamp
from tickvault.sources.bar_table import BarTable, touched_partitions

# Full-width characters and the ASCII ones they stand for.
ASCII = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))


def plain_symbol(symbol: Column | str) -> Column:
    """A symbol in ASCII characters and upper case without white space around it; other characters stay."""
    text = F.translate(F.col(symbol) if isinstance(symbol, str) else symbol, FULL_WIDTH, ASCII)
    return F.translate(F.btrim(text, F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)


def unify_symbols(table: BarTable, quarantine: str) -> DataFrame:
    """Store every bar of ``table`` under its plain symbol; returns the bars with ``spellings``, the rows each had.

    A row that already has the plain symbol keeps its values; without one, those of the smallest spelling count,
    with their id.  Replaced rows are first written to the folder ``quarantine``.  Only misspelt rows are
    shuffled and only the partitions that hold them are rewritten.  A run that stopped can be repeated with another
    folder: bars that were stored already are found under their plain symbol.
    """
    spark = table.spark
    table.recover()
    misspelt = table.read().withColumn("plain_symbol", plain_symbol("symbol")).where("symbol <> plain_symbol")
    misspelt.write.parquet(quarantine)
    replaced = spark.read.schema(misspelt.schema).parquet(quarantine)

    rest = [c for c in table.columns if c not in S.KEY]
    moved = replaced.groupBy(F.col("plain_symbol").alias("symbol"), "timestamp").agg(
        F.min_by(F.struct(*rest), "symbol").alias("_row"), F.count(F.lit(1)).alias("_replaced")
    )
    parts = touched_partitions(replaced.select(*S.KEY).union(replaced.select("plain_symbol", "timestamp")))
    plain = table.partitions(parts).where(F.col("symbol") == plain_symbol("symbol"))
    # Checkpointed, as the table that it is computed from is about to change.
    moved = W.checkpointed(moved.join(plain.select(*S.KEY, F.lit(True).alias("_stored")), S.KEY, "left"))
    added = moved.where("_stored IS NULL").select(*S.KEY, "_row.*").withColumn("processed_at", run_stamp())
    rows = plain.withColumn("status", F.lit(STORED)).unionByName(added.withColumn("status", F.lit(INSERTED)))
    table.rewrite(parts, rows, "unify")

    counts = moved.select(*S.KEY, (F.col("_replaced") + F.when(F.col("_stored"), 1).otherwise(0)).alias("_rows"))
    joined = table.business().join(counts, S.KEY, "left")
    return joined.select(*S.BUSINESS, F.coalesce("_rows", F.lit(1)).cast("long").alias("spellings"))
