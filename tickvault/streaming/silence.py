"""A log of silent symbols, kept while the topic is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault import session as W
from tickvault.operators import live
from tickvault.operators.silence import MINUTE, SPANS, heard_spans, joined_spans, silences

LOG = "symbol string, silent_since timestamp, resumed_at timestamp"


class SilenceLog:
    """``foreachBatch`` handler that keeps the silences of tracked symbols as they begin and end.

    Each batch leaves what is known after it in folders of its own: the spans in which symbols were heard, of which
    there are as many as silences, the feed's first and last time, and the log.  It starts from
    the folders of the batch before it, so a batch that is run again after a stop changes nothing.
    """

    def __init__(self, watchlist: DataFrame, path: str, limit: int = 15 * MINUTE):
        self.watchlist = watchlist
        self.path = path
        self.limit = limit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = live.live_stage(live.decode_messages(batch, keep=["msg_time"]))
        heard = staged.select(F.when(F.col("stage") == live.ACCEPTED, F.col("symbol")).alias("symbol"), "msg_time")
        new = heard_spans(heard, self.limit).persist()
        try:
            spans, feed = new.join(self.watchlist, "symbol", "left_semi"), new.select("first", "last")
            if batch_id:
                spans = spans.unionByName(self._kept(spark, "spans", batch_id - 1, SPANS))
                feed = feed.unionByName(self._kept(spark, "feed", batch_id - 1, "first timestamp, last timestamp"))
            self._keep(joined_spans(spans, self.limit), "spans", batch_id)
            self._keep(feed.agg(F.min("first").alias("first"), F.max("last").alias("last")), "feed", batch_id)
        finally:
            new.unpersist()
        spans, feed = self._kept(spark, "spans", batch_id, SPANS), self._kept(spark, "feed", batch_id, "first timestamp, last timestamp")
        self._keep(silences(spans, feed, self.watchlist, self.limit), "log", batch_id)

    def _keep(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/{batch_id:012d}")

    def _kept(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.path}/{name}/{batch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The log after the last complete batch."""
        done = [d for d in W.list_dirs(spark, f"{self.path}/log") if W.path_exists(spark, f"{self.path}/log/{d}/_SUCCESS")]
        return self._kept(spark, "log", int(done[-1]), LOG) if done else spark.createDataFrame([], LOG)


def start_silence_log(stream: DataFrame, log: SilenceLog, checkpoint: str) -> StreamingQuery:
    """Log silences for everything on the stream, then stop; the checkpoint lets a later start go on."""
    return stream.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
