"""Published bars that no write to the table confirmed in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators import live


def unconfirmed(topic: DataFrame, writes: DataFrame, limit: str = "1 day", late: str = "0 seconds") -> DataFrame:
    """Accepted messages of a stream without a write of their key up to ``limit`` after them.

    ``topic`` and ``writes`` are streams; a write counts at its ``processed_at``, taken as UTC.
    This is an outer join whose state expires: a message waits until both streams have
    passed its limit, then it is reported, once, or forgotten.  A write is kept until no earlier message can come.
    ``late`` is how far either stream may be out of the order of time.
    """
    published = live.live_stage(live.decode_messages(topic.withWatermark("msg_time", late), keep=["msg_time"]))
    # Naming the time keeps this filter above the watermark, which every message is meant to move.
    published = published.where(F.when(F.col("msg_time").isNotNull(), F.col("stage") == live.ACCEPTED)).select("seq", "symbol", "timestamp", "msg_time").alias("p")
    at = F.to_timestamp(F.concat(F.col("processed_at").cast("string"), F.lit("Z"))).alias("written_at")
    written = writes.select("symbol", "timestamp", at).withWatermark("written_at", late).alias("w")
    same = F.expr("p.symbol = w.symbol AND p.timestamp = w.timestamp")
    in_time = F.expr(f"w.written_at >= p.msg_time AND w.written_at <= p.msg_time + INTERVAL {limit}")
    joined = published.join(written, same & in_time, "left_outer")
    return joined.where("w.symbol IS NULL").select("p.seq", "p.symbol", "p.timestamp", "p.msg_time")
