"""Streaming jobs: topic reads, live ingest, publishing and streamed backfill.

Each job reads the landed tables as streams from the earliest record, runs
until caught up (``availableNow``) under a checkpoint in the run's workspace,
and returns what it wrote.  Run with another trigger, the same plans keep
running as data lands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault import session as W
from tickvault.operators import live, reports
from tickvault.plans import history, store
from tickvault.plans.charts import bar_time_sql
from tickvault.sources import tables
from tickvault.sources.bar_table import BarTable, TracedBarTable
from tickvault.streaming import ingest, publish
from tickvault.streaming.alerts import JumpAlerts, start_alerts
from tickvault.streaming.confirm import unconfirmed
from tickvault.streaming.silence import SilenceLog, start_silence_log
from tickvault.streaming.windows import ChartWindows
from tickvault.plans.sql_parts import BARS, DECODED_CTE, LIVE_FROM_DECODED_CTE, SERIES_CTE, merged_sql


def topic_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed topic table of ``folder`` as a stream from its first message."""
    return tables.stream_topic(spark, tables.stream_path(folder, tables.TOPIC), files_per_batch=files_per_batch)


def response_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed response table of ``folder`` as a stream."""
    return tables.stream_responses(spark, tables.stream_path(folder, tables.RESPONSES))


def _to_files(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run a stream until caught up into a Parquet folder (exactly once via its log)."""
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    q.awaitTermination()


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record, read as a stream from the earliest message, unchanged."""
    ws = W.new_workspace(spark, "topic-source")
    _to_files(topic_stream(spark, folder), ws.sub("out"), ws.sub("checkpoint"))
    return spark.read.schema(S.TOPIC_SCHEMA).parquet(ws.sub("out"))


def ticker_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A readable ticker line per complete topic message, rendered on the stream."""
    ws = W.new_workspace(spark, "ticker")
    lines = live.ticker_lines(topic_stream(spark, folder))
    _to_files(lines, ws.sub("out"), ws.sub("checkpoint"))
    return spark.read.schema("seq long, line string").parquet(ws.sub("out"))


# -- live ingest ---------------------------------------------------------------


def writer_for(name: str, checkpoint: str) -> str:
    """A writer id tied to a stream's checkpoint: the same after a restart, new for a replay."""
    return f"{name}-{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}"


class IngestRun:
    """One live ingest stream into a bar table, with its side outputs."""

    def __init__(self, spark: SparkSession, ws: W.Workspace, table: BarTable, name: str = "live", latest: bool = False):
        self.spark = spark
        self.ws = ws
        self.table = table
        self.checkpoint = ws.sub(f"{name}/checkpoint")
        self.sink = ingest.LiveIngest(
            table=table,
            quarantine=ws.sub(f"{name}/quarantine"),
            report=ws.sub(f"{name}/report"),
            writer=writer_for(name, self.checkpoint),
            latest=ws.sub(f"{name}/latest") if latest else None,
        )

    def run(self, stream: DataFrame) -> None:
        ingest.start_live_ingest(stream, self.sink, self.checkpoint).awaitTermination()

    def quarantine(self) -> DataFrame:
        return ingest.read_batches(self.spark, self.sink.quarantine, ingest.QUARANTINE_SCHEMA)

    def report(self) -> DataFrame:
        return ingest.read_batches(self.spark, self.sink.report, ingest.REPORT_SCHEMA)


def ingest_topic(spark: SparkSession, folder: str, job: str, latest: bool = False) -> IngestRun:
    """Stream the whole topic into a primary table that starts as ``bar_store``."""
    ws = W.new_workspace(spark, job)
    primary = store.primary_from_store(spark, ws, folder)
    run = IngestRun(spark, ws, primary, latest=latest)
    run.run(topic_stream(spark, folder))
    return run


class TracedIngestRun(IngestRun):
    """A live ingest from a topic of several partitions, with each write traceable to its message."""

    def __init__(self, spark: SparkSession, ws: W.Workspace, table: TracedBarTable, name: str = "traced"):
        super().__init__(spark, ws, table, name)
        self.sink.message = ("seq.partition", "seq.offset")

    def quarantine(self) -> DataFrame:
        return ingest.read_batches(self.spark, self.sink.quarantine, ingest.TRACED_QUARANTINE_SCHEMA)

    def written(self) -> DataFrame:
        """The table's business columns and the partition and offset of each key's last write."""
        last = [F.col(f"last_write.{c}").alias(f"last_{c}") for c in ("partition", "offset")]
        return self.table.read().select(*S.BUSINESS, *last)


def live_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The primary table after streaming the whole topic into it."""
    return ingest_topic(spark, folder, "live-ingest").table.business()


def stream_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows saved per micro-batch id of the live ingest, or that the batch was empty."""
    return ingest_topic(spark, folder, "live-report").report()


def stream_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message the live ingest did not apply, with the reason."""
    return ingest_topic(spark, folder, "live-quarantine").quarantine()


def latest_prices_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's latest stored bar, kept current batch by batch during the ingest."""
    run = ingest_topic(spark, folder, "live-latest", latest=True)
    snap = ingest.latest_snapshot(spark, run.sink.latest)
    return snap if snap is not None else reports.latest_per_symbol(run.table.business())


def stream_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the primary table once the live ingest has consumed the whole topic."""
    return reports.record_count(ingest_topic(spark, folder, "live-count").table.read())


def live_stream_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, then re-read all of it under a new checkpoint; business columns stay."""
    first = ingest_topic(spark, folder, "live-replay")
    replay = IngestRun(spark, first.ws, first.table, name="replay")
    replay.run(topic_stream(spark, folder))
    return first.table.business()


def backfill_and_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill history into the primary table, then stream the whole topic on top."""
    ws = W.new_workspace(spark, "backfill-stream")
    primary = store.primary_from_store(spark, ws, folder)
    _, result = history.run_backfill(spark, folder, {"primary": primary})
    if result.errors:
        raise RuntimeError(f"backfill failed: {result.errors}")
    IngestRun(spark, ws, primary).run(topic_stream(spark, folder))
    return primary.business()


def five_minute_bars_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute chart bars, kept current batch by batch while the topic is ingested."""
    ws = W.new_workspace(spark, "live-windows")
    run = IngestRun(spark, ws, store.primary_from_store(spark, ws, folder))
    windows = ChartWindows(run.table, ws.sub("windows"))
    windows.build()
    run.sink.after_upsert = windows.refresh
    run.run(topic_stream(spark, folder))
    return windows.read()


def price_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for bars that close at least 2% away from their symbol's last known price."""
    ws = W.new_workspace(spark, "jump-alerts")
    alerts = JumpAlerts(ws.sub("alerts"), ws.sub("current"))
    start_alerts(topic_stream(spark, folder), alerts, ws.sub("checkpoint")).awaitTermination()
    return alerts.read(spark)


def silent_symbols_stream(spark: SparkSession, folder: str) -> DataFrame:
    """When each tracked symbol fell silent for more than 15 minutes, and when it was heard again."""
    ws = W.new_workspace(spark, "silences")
    log = SilenceLog(tables.read_watchlist(spark, folder), ws.sub("silences"))
    start_silence_log(topic_stream(spark, folder), log, ws.sub("checkpoint")).awaitTermination()
    return log.read(spark)


def report_unconfirmed(topic: DataFrame, writes: DataFrame, path: str, checkpoint: str) -> None:
    """Append messages without a write within a day to ``path``, until both streams are read."""
    _to_files(unconfirmed(topic, writes), path, checkpoint)


# -- publishing ----------------------------------------------------------------


def live_publish(spark: SparkSession, folder: str) -> DataFrame:
    """One topic message per tracked response, carrying its newest bar."""
    ws = W.new_workspace(spark, "publish")
    watchlist = tables.read_watchlist(spark, folder)
    publish.run_publish(response_stream(spark, folder), watchlist, ws.sub("topic"), ws.sub("publish-checkpoint"))
    return publish.read_published(spark, ws.sub("topic"))


def live_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the newest bar of each tracked response, then ingest the topic into the primary table."""
    ws = W.new_workspace(spark, "end-to-end")
    watchlist = tables.read_watchlist(spark, folder)
    publish.run_publish(response_stream(spark, folder), watchlist, ws.sub("topic"), ws.sub("publish-checkpoint"))
    primary = store.primary_from_store(spark, ws, folder)
    IngestRun(spark, ws, primary).run(tables.stream_topic(spark, ws.sub("topic")))
    return primary.business()


# -- streamed backfill ----------------------------------------------------------


class BackfillBatches:
    """``foreachBatch`` handler applying each micro-batch of responses to every target."""

    def __init__(self, spark: SparkSession, watchlist: DataFrame, targets: dict[str, BarTable], writer: str):
        self.watchlist = watchlist
        self.targets = targets
        self.writer = writer

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        hist = history.tracked_history(batch, self.watchlist)
        _, folded = history.backfill_batch(hist)
        result = history.backfill_into(folded, self.targets, self.writer, batch=str(batch_id))
        if result.errors:
            raise RuntimeError(f"backfill batch {batch_id} failed for {sorted(result.errors)}: {result.errors}")


def history_backfill_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables after backfilling responses as they land, batch by batch."""
    ws = W.new_workspace(spark, "backfill-stream-both")
    targets = history.both_targets(spark, ws, folder)
    sink = BackfillBatches(spark, tables.read_watchlist(spark, folder), targets, writer_for("stream", ws.sub("checkpoint")))
    q = (
        response_stream(spark, folder)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", ws.sub("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return history.labelled(targets)


# -- reference SQL -------------------------------------------------------------
# Independent statements of the final state of the stream jobs, for DuckDB over
# the landed tables registered as views under their names.

QUARANTINE_SQL = f"""WITH {DECODED_CTE}
SELECT m.seq, m.value, coalesce(f.reason, 'undecodable') AS reason
FROM bar_messages m LEFT JOIN flagged f ON f.seq = m.seq
WHERE f.seq IS NULL OR f.reason IS NOT NULL"""

CHART_WINDOWS_SQL = f"""WITH {DECODED_CTE}, timed AS (
  SELECT *, {bar_time_sql()} AS t
  FROM ({merged_sql(f"SELECT {BARS} FROM bar_store", f"SELECT {BARS} FROM folded")}) WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY timestamp DESC) = 1
)
SELECT symbol, strftime(time_bucket(INTERVAL 5 MINUTE, t), '%Y-%m-%d %H:%M:%S') AS window_start,
  arg_min(open, t) AS open, max(greatest(high, close)) AS high, min(least(low, close)) AS low,
  arg_max(close, t) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM timed GROUP BY 1, 2"""

JUMP_ALERTS_SQL = f"""WITH {DECODED_CTE}, timed AS (
  SELECT seq, symbol, timestamp, close, {bar_time_sql()} AS t FROM accepted WHERE t IS NOT NULL
), paired AS (
  SELECT *, max({{'t': t, 'seq': seq, 'close': close}})
    OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM timed
)
SELECT seq, symbol, timestamp, close, p.seq AS previous_seq, p.close AS previous_close
FROM paired WHERE t > p.t AND close <> p.close AND abs(close - p.close) * 50 >= abs(p.close)"""

SILENCES_SQL = f"""WITH {DECODED_CTE}, tracked AS (
  SELECT DISTINCT symbol FROM watchlist
), feed AS (
  SELECT min(msg_time) AS first, max(msg_time) AS last FROM bar_messages
), heard AS (
  SELECT symbol, msg_time AS t FROM accepted JOIN bar_messages USING (seq) WHERE symbol IN (SELECT symbol FROM tracked)
  UNION SELECT symbol, first FROM tracked, feed
), followed AS (
  SELECT *, lead(t) OVER (PARTITION BY symbol ORDER BY t) AS next FROM heard WHERE t IS NOT NULL
)
SELECT symbol, t AT TIME ZONE 'UTC' AS silent_since, next AT TIME ZONE 'UTC' AS resumed_at
FROM followed, feed WHERE coalesce(next, last) - t > INTERVAL 15 MINUTE"""

BACKFILL_THEN_TOPIC_SQL = f"""WITH {SERIES_CTE}, {DECODED_CTE}
{merged_sql(merged_sql(f"SELECT {BARS} FROM bar_store", f"SELECT {BARS} FROM backfill_fold"), f"SELECT {BARS} FROM folded")}"""

END_TO_END_SQL = f"""WITH {SERIES_CTE}, newest AS (
  SELECT t.*, u.symbol, max(t.timestamp) OVER (PARTITION BY t.response_id) AS newest_ts
  FROM typed_ok t JOIN usable u USING (response_id)
), decoded AS (
  SELECT response_id AS seq, NULL::BLOB AS value, symbol, timestamp,
         open::FLOAT AS open, high::FLOAT AS high, low::FLOAT AS low, close::FLOAT AS close,
         CASE WHEN volume BETWEEN -2147483648 AND 2147483647 THEN volume::INTEGER END AS volume
  FROM newest
  WHERE timestamp = newest_ts AND good AND symbol IN (SELECT symbol FROM watchlist)
), {LIVE_FROM_DECODED_CTE}
{merged_sql(f"SELECT {BARS} FROM bar_store", f"SELECT {BARS} FROM folded")}"""
