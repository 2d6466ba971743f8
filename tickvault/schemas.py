"""Column names, types and storage limits of the bar data model.

A bar is one minute of trading for one symbol: open, high, low, close and
volume.  Bars travel as JSON messages on a topic, arrive in bulk inside quote
responses, and end up in a keyed table whose key is ``(symbol, timestamp)``.
The timestamp is text and is compared as text everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The key of a stored bar.  Both parts are compared as exact text.
KEY = ["symbol", "timestamp"]

# The seven fields of a raw bar, in message order.
RAW_FIELDS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]

# Fields added by enrichment.
DERIVED = ["price_change", "movement", "price_range", "volume_category"]

# The eleven business columns of a stored bar (no id, no processing time).
BUSINESS = RAW_FIELDS + DERIVED

# On a key conflict the stored row keeps these (the first accepted write wins) ...
FIRST_WRITE = ["open", "high", "low"]
# ... and takes these from the incoming row (the last accepted write wins).
LAST_WRITE = ["close", "volume", "price_change", "movement", "price_range", "volume_category"]

# The thirteen stored columns.
STORED = ["id"] + BUSINESS + ["processed_at"]

# Storage limits of the bar table.
SYMBOL_MAX_CHARS = 10
TIMESTAMP_MAX_CHARS = 30
LABEL_MAX_CHARS = 10
PRICE_TYPE = T.DecimalType(10, 4)
PRICE_SQL = "DECIMAL(10,4)"

# Volume bounds of the category labels; both are strict ("above").
VOLUME_HIGH_ABOVE = 1_000_000
VOLUME_MEDIUM_ABOVE = 100_000

# Schema of one bar message as the live decoder reads it: all fields nullable,
# prices as 32-bit floats and volume as a 32-bit integer.
LIVE_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("open", T.FloatType()),
        T.StructField("high", T.FloatType()),
        T.StructField("low", T.FloatType()),
        T.StructField("close", T.FloatType()),
        T.StructField("volume", T.IntegerType()),
    ]
)

# Raw records of the bar topic.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

# A message's place in the order of arrival on a topic of several partitions, whose offsets
# repeat from one to the next: by broker time, then partition, then offset.
ARRIVAL_TYPE = T.StructType(
    [
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Raw records of such a topic.
PARTITIONED_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

# Landed quote responses.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Stored bar table: thirteen columns, limits recorded as VARCHAR lengths.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("open", PRICE_TYPE),
        T.StructField("high", PRICE_TYPE),
        T.StructField("low", PRICE_TYPE),
        T.StructField("close", PRICE_TYPE),
        T.StructField("volume", T.IntegerType()),
        T.StructField("price_change", PRICE_TYPE),
        T.StructField("movement", T.StringType()),
        T.StructField("price_range", PRICE_TYPE),
        T.StructField("volume_category", T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
    ]
)

# What a traced table keeps besides: the messages of a key's first and last accepted writes, null for rows
# that no message wrote.
TRACE_FIELDS = [T.StructField("first_write", ARRIVAL_TYPE), T.StructField("last_write", ARRIVAL_TYPE)]

STORED_DDL = f"""
    id BIGINT NOT NULL,
    symbol VARCHAR({SYMBOL_MAX_CHARS}) NOT NULL,
    timestamp VARCHAR({TIMESTAMP_MAX_CHARS}) NOT NULL,
    open {PRICE_SQL} NOT NULL,
    high {PRICE_SQL} NOT NULL,
    low {PRICE_SQL} NOT NULL,
    close {PRICE_SQL} NOT NULL,
    volume INT NOT NULL,
    price_change {PRICE_SQL},
    movement VARCHAR({LABEL_MAX_CHARS}),
    price_range {PRICE_SQL},
    volume_category VARCHAR({LABEL_MAX_CHARS}),
    processed_at TIMESTAMP_NTZ,
    bar_hour STRING
"""
