"""Readers for the landed inputs: the bar topic, quote responses and tables.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table.
Every reader declares its schema, so nothing is inferred at read time, and
selects only the columns a job uses so the scan reads no more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas as S

TOPIC = "bar_messages"
RESPONSES = "quote_responses"
PRIMARY = "bar_store"
REPLICA = "replica_store"
WATCHLIST = "watchlist"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over ``tickvault.input.partitions`` partitions, if the session sets that.

    Parsing payloads is work per row, and a small landed file is one scan task.  A session that
    reads such files can ask for more tasks; by default nothing is shuffled.
    """
    wanted = df.sparkSession.conf.get("tickvault.input.partitions", None)
    return df.repartition(int(wanted)) if wanted else df


def stream_path(folder: str, name: str) -> str:
    """A pattern for one landed table, which a file stream reads alike whether it is a file or a folder of files."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The bar topic as raw records ``(seq, msg_key, value, msg_time)``, nothing parsed."""
    df = spark.read.schema(S.TOPIC_SCHEMA).parquet(table_path(folder, TOPIC))
    return spread(df.select(*S.TOPIC_SCHEMA.fieldNames()))


def stream_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The bar topic as a stream of raw records, from the earliest message.

    ``fmt="kafka"`` subscribes to a broker topic (``options`` carries
    ``kafka.bootstrap.servers`` and ``subscribe``) and maps the Kafka columns
    onto the topic schema: the offset becomes ``seq`` and the broker
    ``timestamp`` becomes ``msg_time``, so it never clashes with the bar's own
    time field.  Otherwise ``source`` is a folder of landed message files read
    in arrival order (or one landed table file).
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**opts).load()
        return raw.select(
            F.col("offset").alias("seq"),
            F.col("key").alias("msg_key"),
            "value",
            F.col("timestamp").alias("msg_time"),
        )
    reader = spark.readStream.schema(S.TOPIC_SCHEMA).format(fmt).options(**opts)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source).select(*S.TOPIC_SCHEMA.fieldNames())


def stream_partitioned_topic(
    spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A topic of several partitions as a stream from its earliest records, with the order of arrival as ``seq``.

    ``source`` and ``fmt`` are those of :func:`stream_topic`; landed records name their ``partition`` and ``offset``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        records = reader.option("startingOffsets", "earliest").load()
        records = records.withColumnsRenamed({"key": "msg_key", "timestamp": "msg_time"})
    else:
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        records = reader.schema(S.PARTITIONED_TOPIC_SCHEMA).load(source)
    return records.select(F.struct("msg_time", "partition", "offset").alias("seq"), "msg_key", "value", "msg_time")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed quote responses with their declared schema."""
    df = spark.read.schema(S.RESPONSE_SCHEMA).parquet(table_path(folder, RESPONSES))
    return spread(df.select(*S.RESPONSE_SCHEMA.fieldNames()))


def stream_responses(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed quote responses as a stream, with their declared schema."""
    reader = spark.readStream.schema(S.RESPONSE_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def read_stored(spark: SparkSession, folder: str, name: str = PRIMARY) -> DataFrame:
    """A stored bar table (primary or replica) with the thirteen stored columns."""
    df = read_table(spark, folder, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.STORED_SCHEMA.fields])


def stream_stored(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of a stored bar table as a stream of its writes."""
    reader = spark.readStream.schema(S.STORED_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def read_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WATCHLIST).select("symbol")
