"""Files of a bar table laid out so that one symbol and one hour can each be read from few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault.operators.reports import with_positions


def write_by_symbol_and_time(stored: DataFrame, path: str, side: int = 8) -> None:
    """Write ``stored`` to ``side`` * ``side`` files of equal size.

    Rows are cut into ``side`` ranges of symbols, and each of these into ``side`` ranges of time.
    Both cuts are by position, so a symbol or an hour with very many rows is split like any other.  A symbol
    lies in one or two ranges of symbols, and an hour in few files of each.  The files'
    statistics on both columns let a reader pass over the rest.
    """
    total = F.greatest(stored.select(F.count("*")).scalar(), F.lit(1))
    placed = with_positions(stored, ["symbol", "timestamp"], "_at")
    ranges = placed.withColumn("_range", F.floor((F.col("_at") - 1) * side / total)).drop("_at")
    cut = with_positions(ranges, ["_range", "timestamp", "symbol"], "_at")
    numbered = cut.withColumn("file", (F.floor((F.col("_at") - 1) * side * side / total) + 1).cast("int")).drop("_at", "_range")
    numbered.repartition(side * side, "file").sortWithinPartitions("file", *S.KEY).write.partitionBy("file").parquet(path)


def read_by_symbol_and_time(spark: SparkSession, path: str) -> DataFrame:
    """The stored columns and ``file``, the number of the file that holds a row."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.STORED_SCHEMA.fields)
    return spark.read.schema(f"{columns}, file int").parquet(path)
