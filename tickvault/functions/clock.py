"""Bar times: the moment that a bar's time text stands for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, a space or T, hours and minutes, and perhaps seconds; nothing before or after.
BAR_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"


def _plain(timestamp: str) -> Column:
    seconds = F.when(F.char_length(timestamp) == 19, F.substring(timestamp, 17, 3)).otherwise(F.lit(":00"))
    text = F.concat(F.substring(timestamp, 1, 10), F.lit(" "), F.substring(timestamp, 12, 5), seconds)
    return F.when(F.col(timestamp).rlike(BAR_TIME), text)


def bar_time(timestamp: str = "timestamp") -> Column:
    """The bar's time as TIMESTAMP_NTZ, or null when the text is no valid time."""
    return _plain(timestamp).try_cast("timestamp_ntz")


def bar_micros_utc(timestamp: str = "timestamp") -> Column:
    """Microseconds since 1970 of the bar's time taken as UTC, whatever the session's time zone."""
    return F.unix_micros(F.concat(_plain(timestamp), F.lit("Z")).try_cast("timestamp"))


def spelling(timestamp: str = "timestamp") -> Column:
    """Which of the four spellings of one bar time a text is, numbered in text order."""
    with_t = (F.substring(timestamp, 11, 1) == "T").cast("int")
    return with_t * 2 + (F.char_length(timestamp) == 19).cast("int")


def spelled(time: Column, spelling: Column) -> Column:
    """The text that :func:`bar_time` and :func:`spelling` were read from."""
    text = time.cast("string")
    clock = F.when(spelling % 2 == 1, F.substring(text, 12, 8)).otherwise(F.substring(text, 12, 5))
    return F.concat(F.substring(text, 1, 10), F.when(spelling >= 2, F.lit("T")).otherwise(F.lit(" ")), clock)
