"""Jobs behind charts and monitoring: the daily table, indicators, gaps to fetch again and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import session as W
from tickvault.operators import charts, live, quotes, related, responses
from tickvault.plans import store
from tickvault.plans.sql_parts import BARS, DECODED_CTE, SERIES_CTE, merged_sql
from tickvault.sources import tables


def daily_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's daily table, written to the run's workspace and read back."""
    path = W.new_workspace(spark, "daily-dashboard").sub("daily")
    days = charts.daily_bars(tables.read_stored(spark, folder))
    days.write.parquet(path)
    return spark.read.schema(days.schema).parquet(path)


def moving_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Moving average, price channel, volatility and the day's average price beside each stored bar."""
    return charts.moving_indicators(tables.read_stored(spark, folder))


def exponential_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential moving averages and relative strength index beside each stored bar."""
    return charts.exponential_indicators(tables.read_stored(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Prices of the primary table, after the topic, that lie far from those around them."""
    return charts.price_outliers(store.primary_after_topic(spark, W.new_workspace(spark, "outliers"), folder).read())


def price_before_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """The newest bar of each response beside the last live price known when it was fetched."""
    fetched = tables.read_responses(spark, folder)
    newest = responses.newest_in_response(responses.usable_responses(fetched)).join(fetched.select("response_id", "fetched_at"), "response_id")
    staged = live.live_stage(live.decode_messages(tables.read_topic(spark, folder), keep=["msg_time"]))
    return quotes.price_before_fetch(newest, staged.where(F.col("stage") == live.ACCEPTED))


def related_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols whose daily changes move most closely with each symbol's, after the topic."""
    bars = store.primary_after_topic(spark, W.new_workspace(spark, "related"), folder).read()
    return related.related_symbols(charts.changed_days(bars))


def refetch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of minutes that tracked symbols lack in the primary table."""
    return charts.missing_minutes(tables.read_stored(spark, folder), tables.read_watchlist(spark, folder))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, losses, silent tracked symbols and delays of the live feed per hour."""
    return charts.feed_health(tables.read_topic(spark, folder), tables.read_watchlist(spark, folder))


def delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delay percentiles per day and month, from hourly summaries stored in the run's workspace."""
    path = W.new_workspace(spark, "delays").sub("hours")
    charts.delay_summaries(tables.read_topic(spark, folder)).write.parquet(path)
    return charts.delay_profile(spark.read.schema("hour long, delays long, sketch binary").parquet(path))


# -- reference SQL -------------------------------------------------------------
# Independent statements of what the jobs return, for DuckDB over the landed
# tables registered as views under their names.


def bar_time_sql(text: str = "timestamp") -> str:
    """SQL text reading a bar's time text as a TIMESTAMP, null when it is no valid time."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(rpad(replace({text}, 'T', ' '), 19, ':00') AS TIMESTAMP) END"


TIMED_CTE = f"""timed AS (
  SELECT *, {bar_time_sql()} AS t FROM bar_store WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY timestamp DESC) = 1
)"""

DAILY_BARS_SQL = f"""WITH {TIMED_CTE}, days AS (
  SELECT symbol, t::DATE AS trade_date, arg_min(open, t) AS open, max(greatest(high, close)) AS high,
         min(least(low, close)) AS low, arg_max(close, t) AS close, count(*) AS bars, sum(volume)::BIGINT AS volume,
         sum(close::DECIMAL(18,4) * volume)::DECIMAL(38,4) AS traded_value
  FROM timed GROUP BY 1, 2
)
SELECT *, CASE WHEN volume <> 0 THEN traded_value::DOUBLE / volume END AS vwap,
  100.0::DOUBLE * (close::DOUBLE / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0)::DOUBLE - 1) AS change_pct,
  rank() OVER (PARTITION BY trade_date ORDER BY traded_value DESC) AS value_rank
FROM days"""

MISSING_MINUTES_SQL = f"""WITH held AS (
  SELECT DISTINCT symbol, date_trunc('minute', {bar_time_sql()}) AS m FROM bar_store WHERE m IS NOT NULL
), market AS (
  SELECT m, row_number() OVER (PARTITION BY m::DATE ORDER BY m) AS n FROM (SELECT DISTINCT m FROM held)
), lacking AS (
  SELECT w.symbol, k.m, k.n - row_number() OVER (PARTITION BY w.symbol, k.m::DATE ORDER BY k.m) AS run
  FROM (SELECT DISTINCT symbol FROM watchlist) w CROSS JOIN market k
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.symbol = w.symbol AND h.m = k.m)
)
SELECT symbol, strftime(min(m), '%Y-%m-%d %H:%M') AS first_minute, strftime(max(m), '%Y-%m-%d %H:%M') AS last_minute,
       count(*) AS minutes
FROM lacking GROUP BY symbol, m::DATE, run"""

FEED_HEALTH_SQL = f"""WITH {DECODED_CTE}, seen AS (
  SELECT date_trunc('hour', m.msg_time AT TIME ZONE 'UTC') AS hour, a.symbol,
         epoch_us(m.msg_time) - epoch_us({bar_time_sql("a.timestamp")}) AS delay
  FROM bar_messages m LEFT JOIN accepted a USING (seq)
)
SELECT hour, count(*) AS messages, count(symbol) AS accepted,
  (SELECT count(DISTINCT symbol) FROM watchlist)
    - count(DISTINCT symbol) FILTER (WHERE symbol IN (SELECT symbol FROM watchlist)) AS silent_symbols,
  quantile_disc(delay, 0.5) / 1000000 AS median_delay, quantile_disc(delay, 0.95) / 1000000 AS p95_delay,
  max(delay) / 1000000 AS max_delay
FROM seen GROUP BY hour"""

PRICE_OUTLIERS_SQL = f"""WITH {DECODED_CTE}, timed AS (
  SELECT *, {bar_time_sql()} AS t
  FROM ({merged_sql(f"SELECT {BARS} FROM bar_store", f"SELECT {BARS} FROM folded")}) WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY timestamp DESC) = 1
), around AS (
  SELECT *, quantile_disc(close, 0.5) OVER (PARTITION BY symbol ORDER BY t ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS median FROM timed
), prices AS (
  UNPIVOT around ON open, high, low, close INTO NAME field VALUE price
)
SELECT symbol, timestamp, field, price, median, (price - median)::DECIMAL(11,4) AS distance
FROM prices WHERE abs(price - median) * 5 > abs(median)"""

PRICE_BEFORE_FETCH_SQL = f"""WITH {SERIES_CTE}, {DECODED_CTE}, asked AS (
  SELECT t.response_id, u.symbol, t.timestamp, t.close, q.fetched_at FROM typed_ok t JOIN usable u USING (response_id) JOIN quote_responses q USING (response_id)
  WHERE t.good AND t.timestamp = (SELECT max(o.timestamp) FROM typed_ok o WHERE o.response_id = t.response_id)
), known AS (
  SELECT a.seq, a.symbol, a.timestamp, a.close, m.msg_time, {bar_time_sql("a.timestamp")} AS t FROM accepted a JOIN bar_messages m USING (seq) WHERE t IS NOT NULL
), found AS (
  SELECT q.response_id, max({{'t': k.t, 'seq': k.seq, 'timestamp': k.timestamp, 'close': k.close}}) AS live
  FROM asked q JOIN known k ON k.symbol = q.symbol AND k.msg_time <= q.fetched_at GROUP BY 1
)
SELECT q.response_id, q.symbol, q.timestamp, q.close, live.seq AS live_seq, live.timestamp AS live_timestamp, live.close AS live_close,
  CASE WHEN live.close <> 0 THEN 100::DOUBLE * (q.close / live.close::DOUBLE - 1) END AS difference_pct
FROM asked q LEFT JOIN found USING (response_id)"""
