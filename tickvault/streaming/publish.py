"""Publishing the newest bar of each tracked quote response to the bar topic.

One stateless streaming plan: responses in, messages out.  The watchlist is a
static side of a stream-static semi join; messages are keyed by symbol so a
many-partition topic keeps each symbol's revisions in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault import schemas as S
from tickvault.functions import codec
from tickvault.operators import live, responses


def newest_messages(response_rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``(response_id, symbol, timestamp, value)`` for each tracked response with a good newest bar."""
    symbols = watchlist.select("symbol").distinct()
    tracked = response_rows.join(symbols, "symbol", "left_semi")
    newest = responses.newest_in_response(responses.usable_responses(tracked))
    return newest.select("response_id", "symbol", "timestamp", codec.encode_bar(*S.RAW_FIELDS).alias("value"))


def as_topic_records(messages: DataFrame) -> DataFrame:
    """Topic records: arrival order from the response id, key = symbol bytes."""
    return messages.select(
        F.col("response_id").alias("seq"),
        F.encode(F.col("symbol"), "UTF-8").alias("msg_key"),
        "value",
        F.current_timestamp().alias("msg_time"),
    )


def run_publish(
    response_stream: DataFrame,
    watchlist: DataFrame,
    topic: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict | None = None,
    available_now: bool = True,
) -> StreamingQuery | None:
    """Publish messages to the topic with a checkpoint, so a restart publishes nothing twice.

    ``fmt="kafka"`` writes ``key``/``value`` to a broker topic (``options``
    names it); otherwise records land as Parquet files in the ``topic`` folder.
    """
    records = as_topic_records(newest_messages(response_stream, watchlist))
    if fmt == "kafka":
        writer = records.select(F.col("msg_key").alias("key"), "value").writeStream.format("kafka").options(**(options or {}))
    else:
        writer = records.writeStream.format("parquet").option("path", topic)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.start()


def read_published(spark: SparkSession, topic: str) -> DataFrame:
    """Published messages of a Parquet topic folder with the bar's symbol and time."""
    recs = spark.read.schema(S.TOPIC_SCHEMA).parquet(topic)
    decoded = live.decode_messages(recs, keep=["value"])
    return decoded.select(F.col("seq").alias("response_id"), "symbol", "timestamp", "value")
