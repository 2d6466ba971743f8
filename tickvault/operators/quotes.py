"""Fetched quotes beside the live price that was known at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.clock import bar_time
from tickvault.operators.charts import HOUR
from tickvault.operators.running import running


def price_before_fetch(quotes: DataFrame, bars: DataFrame, span: int = HOUR) -> DataFrame:
    """Each quote with its symbol's newest live bar among the messages that had arrived.

    ``quotes`` has ``response_id``, ``symbol``, ``timestamp``, ``close`` and ``fetched_at``; ``bars`` has ``seq``, ``symbol``,
    ``timestamp``, ``close`` and ``msg_time``.  Quotes and bars form one history per symbol, along which the newest bar
    is carried: the latest bar time counts, and of equal ones the largest ``seq``.  ``span`` microseconds
    of a symbol are handled together.
    """
    bar = F.struct(bar_time().alias("time"), "seq", "timestamp", "close")
    quote = F.struct("response_id", "timestamp", "close")
    known = bars.where(bar_time().isNotNull()).select("symbol", F.unix_micros("msg_time").alias("at"), F.lit(0).alias("asks"), bar.alias("bar"))
    asked = quotes.select("symbol", F.unix_micros("fetched_at").alias("at"), F.lit(1).alias("asks"), quote.alias("quote"))
    history = known.unionByName(asked, allowMissingColumns=True)
    found = running(history, "at", {"live": ("max", "bar")}, ("symbol",), span, ("asks",)).where("asks = 1")
    live_close = F.col("live.close").cast("double")
    return found.select(
        "quote.response_id",
        "symbol",
        "quote.timestamp",
        "quote.close",
        F.col("live.seq").alias("live_seq"),
        F.col("live.timestamp").alias("live_timestamp"),
        F.col("live.close").alias("live_close"),
        F.when(live_close != 0, 100 * (F.col("quote.close") / live_close - 1)).alias("difference_pct"),
    )
