"""Alerts on price jumps, raised while the topic is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.functions.clock import bar_time
from tickvault.operators import live
from tickvault.streaming.ingest import read_batches

ALERT_SCHEMA = (
    "seq long, symbol string, timestamp string, close decimal(10,4), previous_seq long, previous_close decimal(10,4)"
)
CURRENT_SCHEMA = "symbol string, current struct<time: timestamp_ntz, seq: long, close: decimal(10,4)>"

# Messages of one symbol within a span of this many offsets are handled by one task.
SPAN = 1 << 20


def jumps(bars: DataFrame, current: DataFrame | None = None, share: int = 50, span: int = SPAN) -> tuple[DataFrame, DataFrame]:
    """(alerts, each symbol's current bar afterwards) for accepted bars in ``seq`` order.

    A symbol's current bar has the latest time, and of equal times the largest
    ``seq``, which is a running maximum.  It is taken per span of offsets first and
    carried from span to span, so a symbol with very many messages is spread
    over tasks.  A bar later than the current one alerts when its close differs
    by at least one ``share``-th of the current close.
    """
    timed = bars.select("seq", "symbol", "timestamp", "close", bar_time().alias("time")).where("time IS NOT NULL")
    timed = timed.select(
        "seq", "symbol", "timestamp", F.floor(F.col("seq") / span).alias("span"), F.struct("time", "seq", "close").alias("bar")
    )
    spans = timed.groupBy("symbol", "span").agg(F.max("bar").alias("newest"))
    if current is not None:
        spans = spans.unionByName(current.select("symbol", F.lit(-1).cast("long").alias("span"), F.col("current").alias("newest")))
    before = Window.partitionBy("symbol").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("symbol", "span", F.max("newest").over(before).alias("carried"))
    within = Window.partitionBy("symbol", "span").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    paired = timed.join(carried, ["symbol", "span"]).withColumn("last", F.greatest("carried", F.max("bar").over(within)))
    change = F.abs(F.col("bar.close") - F.col("last.close"))
    jumped = (F.col("bar.time") > F.col("last.time")) & (change > 0) & (change * share >= F.abs("last.close"))
    alerts = paired.where(jumped).select(
        "seq",
        "symbol",
        "timestamp",
        F.col("bar.close").alias("close"),
        F.col("last.seq").alias("previous_seq"),
        F.col("last.close").alias("previous_close"),
    )
    return alerts, spans.groupBy("symbol").agg(F.max("newest").alias("current"))


class JumpAlerts:
    """``foreachBatch`` handler that appends alerts and keeps each symbol's current bar.

    Each batch overwrites its own folders and starts from those of the batch before
    it, so a batch that is run again after a stop repeats no alert.
    """

    def __init__(self, alerts: str, current: str):
        self.alerts = alerts
        self.current = current

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(CURRENT_SCHEMA).parquet(f"{self.current}/batch-{batch_id - 1}") if batch_id else None
        bars = live.accepted_bars(batch).select("seq", "symbol", "timestamp", "close").persist()
        try:
            alerts, current = jumps(bars, before)
            alerts.write.mode("overwrite").parquet(f"{self.alerts}/batch-{batch_id}")
            current.write.mode("overwrite").parquet(f"{self.current}/batch-{batch_id}")
        finally:
            bars.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.alerts, spark.createDataFrame([], ALERT_SCHEMA).schema)


def start_alerts(stream: DataFrame, alerts: JumpAlerts, checkpoint: str) -> StreamingQuery:
    """Raise alerts for everything on the stream, then stop; the checkpoint lets a later start go on."""
    writer = stream.writeStream.foreachBatch(alerts).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
