"""Silences of symbols on the live feed, from the spans in which they were heard.

A span is a stretch of time without a silence.  Spans can be merged in any order and more
than once, so what they say does not depend on how the feed was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60 * 1_000_000
SPANS = "symbol string, first timestamp, last timestamp"


def _apart(earlier: Column, later: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def heard_spans(messages: DataFrame, limit: int) -> DataFrame:
    """(``symbol``, ``first``, ``last``) per period of ``limit`` microseconds in which a symbol has a ``msg_time``.

    Times of one period can't hold a silence.  They combine before the shuffle, so a symbol with very
    many messages costs no more than others.
    """
    period = F.floor(F.unix_micros("msg_time") / limit)
    return messages.groupBy("symbol", period.alias("_period")).agg(F.min("msg_time").alias("first"), F.max("msg_time").alias("last")).drop("_period")


def joined_spans(spans: DataFrame, limit: int) -> DataFrame:
    """Spans of a symbol that lie at most ``limit`` microseconds apart become one."""
    order = Window.partitionBy("symbol").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(_apart(before, F.col("first")) > limit, F.lit(True)).cast("int")
    numbered = spans.withColumn("_begins", begins).withColumn("_number", F.sum("_begins").over(order))
    return numbered.groupBy("symbol", "_number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_number")


def silences(spans: DataFrame, feed: DataFrame, watchlist: DataFrame, limit: int) -> DataFrame:
    """One row per tracked symbol and silence of more than ``limit`` microseconds.

    ``feed`` is one row with the ``first`` and ``last`` time of any message.  All tracked symbols count as heard
    when the feed begins; a silence that lasts has no ``resumed_at``.
    """
    tracked = watchlist.select("symbol").distinct()
    start = feed.select("first").scalar()
    begun = tracked.select("symbol", start.alias("first"), start.alias("last")).where("first IS NOT NULL")
    heard = joined_spans(spans.join(tracked, "symbol", "left_semi").select("symbol", "first", "last").union(begun), limit)
    resumed = F.lead("first").over(Window.partitionBy("symbol").orderBy("first"))
    after = heard.select("symbol", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    lasts = _apart(F.col("silent_since"), feed.select("last").scalar()) > limit
    return after.where(F.col("resumed_at").isNotNull() | lasts)
