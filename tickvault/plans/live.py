"""Batch jobs over the whole bar topic.

Each job takes a session and the folder holding the landed tables and returns
a DataFrame; nothing is collected.  The live path is: decode, clean, round,
enrich, conform, fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import session as W
from tickvault.operators import fold, live, reports, versions
from tickvault.plans.sql_parts import DECODED_CTE
from tickvault.sources import tables


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded into the seven typed bar fields."""
    return live.decode_messages(tables.read_topic(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages with all seven fields present and no NaN price."""
    return live.drop_incomplete(live.decode_messages(tables.read_topic(spark, folder)))


def round_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Complete messages with prices rounded to cents, as the live path cleans them."""
    return live.round_prices(drop_incomplete(spark, folder))


def enrich_live(spark: SparkSession, folder: str) -> DataFrame:
    """Complete messages with the four derived fields in live arithmetic."""
    return live.enrich_live(live.decode_messages(tables.read_topic(spark, folder)))


def conformed(spark: SparkSession, folder: str) -> DataFrame:
    return live.conform_rows(enrich_live(spark, folder))


def conform_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched bars typed for storage, with accepted/reason.

    They are written once, to a table in the run's workspace that keeps accepted rows apart from
    rejected ones, and read back; its part ``accepted=false`` is the quarantine.
    """
    path = W.new_workspace(spark, "conform").sub("bars")
    out = conformed(spark, folder)
    out.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each live bar with the time it became known, written to a history table by date of arrival."""
    path = W.new_workspace(spark, "versions").sub("history")
    staged = live.live_stage(live.decode_messages(tables.read_topic(spark, folder), keep=["msg_time"]))
    history = versions.bar_versions(staged.where(F.col("stage") == live.ACCEPTED))
    dated = history.withColumn("known_date", F.to_date("known_from"))
    dated.hint("rebalance", "known_date").write.partitionBy("known_date").parquet(path)
    return spark.read.schema(dated.schema).parquet(path).select(*history.columns)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages lost at each live stage."""
    return live.reject_summary(tables.read_topic(spark, folder))


def fold_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Net effect per bar key of all accepted live messages, in arrival order."""
    return fold.fold_revisions(live.accepted_bars(tables.read_topic(spark, folder)))


def latest_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's newest bar from the live feed alone."""
    return reports.latest_per_symbol(fold_revisions(spark, folder).drop("writes"))


def quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages the live path does not apply, per symbol and reason."""
    return reports.quarantine_by_reason(live.live_stage(live.decode_messages(tables.read_topic(spark, folder))))


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how many accepted messages were resends or revisions of a bar."""
    staged = live.live_stage(live.decode_messages(tables.read_topic(spark, folder), keep=["value"]))
    return reports.revision_summary(staged.where(F.col("stage") == live.ACCEPTED))


def approx_distinct_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct bar keys among accepted live messages."""
    return reports.approx_distinct_keys(live.accepted_bars(tables.read_topic(spark, folder)))


# -- reference SQL -------------------------------------------------------------
# Independent statements of what the live jobs return, written for DuckDB over
# the landed tables registered as views under their names.  Tests compare the
# jobs above with them.

DECODED_BARS_SQL = f"WITH {DECODED_CTE} SELECT seq, symbol, timestamp, open, high, low, close, volume FROM decoded"

COMPLETE_BARS_SQL = f"WITH {DECODED_CTE} SELECT seq, symbol, timestamp, open, high, low, close, volume FROM complete"

ROUNDED_BARS_SQL = f"WITH {DECODED_CTE} SELECT seq, symbol, timestamp, open, high, low, close, volume FROM rounded"

LIVE_ENRICHED_BARS_SQL = f"""WITH {DECODED_CTE}
SELECT seq, symbol, timestamp, open, high, low, close, volume, price_change, movement, price_range, volume_category
FROM flagged"""

CONFORMED_BARS_SQL = f"""WITH {DECODED_CTE}
SELECT seq, symbol, timestamp,
       CASE WHEN reason IS NULL THEN open::DECIMAL(10,4) END AS open,
       CASE WHEN reason IS NULL THEN high::DECIMAL(10,4) END AS high,
       CASE WHEN reason IS NULL THEN low::DECIMAL(10,4) END AS low,
       CASE WHEN reason IS NULL THEN close::DECIMAL(10,4) END AS close,
       volume,
       CASE WHEN reason IS NULL THEN price_change::DECIMAL(10,4) END AS price_change,
       movement,
       CASE WHEN reason IS NULL THEN price_range::DECIMAL(10,4) END AS price_range,
       volume_category, reason IS NULL AS accepted, reason
FROM flagged"""

STAGE_COUNTS_SQL = f"""WITH {DECODED_CTE}
SELECT coalesce(f.reason, CASE WHEN f.seq IS NULL THEN 'undecodable' ELSE 'accepted' END) AS stage,
       count(*) AS messages
FROM bar_messages m LEFT JOIN flagged f ON f.seq = m.seq
GROUP BY 1"""

FOLDED_BARS_SQL = f"""WITH {DECODED_CTE}
SELECT symbol, timestamp, open, high, low, close, volume, price_change, movement, price_range,
       volume_category, writes
FROM folded"""

BAR_VERSIONS_SQL = f"""WITH {DECODED_CTE}, compared AS (
  SELECT a.*, m.msg_time,
    lag((close, volume, price_change, movement, price_range, volume_category)) OVER w AS before,
    (close, volume, price_change, movement, price_range, volume_category) AS here,
    first_value(open) OVER w AS first_open, first_value(high) OVER w AS first_high, first_value(low) OVER w AS first_low
  FROM accepted a JOIN bar_messages m USING (seq)
  WINDOW w AS (PARTITION BY symbol, timestamp ORDER BY seq)
)
SELECT seq, symbol, timestamp, first_open AS open, first_high AS high, first_low AS low, close, volume, price_change,
  movement, price_range, volume_category, row_number() OVER v AS version, msg_time AT TIME ZONE 'UTC' AS known_from,
  lead(msg_time) OVER v AT TIME ZONE 'UTC' AS known_to
FROM compared WHERE before IS DISTINCT FROM here
WINDOW v AS (PARTITION BY symbol, timestamp ORDER BY seq)"""

LATEST_FROM_FEED_SQL = f"""WITH {DECODED_CTE}
SELECT symbol, timestamp, open, high, low, close, volume, price_change, movement, price_range, volume_category
FROM folded
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) = 1"""

QUARANTINE_BY_REASON_SQL = f"""WITH {DECODED_CTE}
SELECT d.symbol, coalesce(f.reason, 'undecodable') AS reason, count(*) AS messages
FROM decoded d LEFT JOIN flagged f ON f.seq = d.seq
WHERE f.seq IS NULL OR f.reason IS NOT NULL
GROUP BY 1, 2"""

REVISION_SUMMARY_SQL = f"""WITH {DECODED_CTE}, acc AS (
  SELECT f.symbol, f.timestamp, f.value FROM flagged f WHERE f.reason IS NULL
), per_key AS (
  SELECT symbol, timestamp, count(*) AS writes, count(DISTINCT value) AS payloads FROM acc GROUP BY 1, 2
)
SELECT symbol, sum(writes)::BIGINT AS messages, count(*) AS bars,
       sum(writes - payloads)::BIGINT AS resends, sum(payloads - 1)::BIGINT AS revisions
FROM per_key GROUP BY symbol"""
