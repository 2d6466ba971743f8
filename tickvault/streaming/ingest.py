"""Continuous live ingest: topic messages upserted into the bar table.

The stream plan is stateless: every micro-batch is decoded, enriched,
conformed and folded, then merged into the table, which holds all state.  The
sink is a ``foreachBatch`` handler whose every write is safe to repeat, so a
micro-batch re-run after a failure (Spark re-runs the batch id it did not
commit) applies exactly once:

* quarantine and report rows go to a folder named for the batch id and are
  skipped when that folder is already complete;
* the upsert finishes what a stopped run left half published, then merges again,
  which changes nothing the second time.

Only row counts and the list of touched partitions reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickvault import schemas as S
from tickvault import session as W
from tickvault.functions.arithmetic import storage_partition
from tickvault.operators import live, reports
from tickvault.sources import tables
from tickvault.sources.bar_table import BarTable, touched_partitions

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
TRACED_QUARANTINE_SCHEMA = T.StructType(S.PARTITIONED_TOPIC_SCHEMA.fields[:2] + QUARANTINE_SCHEMA.fields[1:])
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("rows_saved", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless an earlier attempt already completed it."""
    if W.path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read every completed per-batch folder under ``root``."""
    if not W.path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


@dataclass
class LiveIngest:
    """``foreachBatch`` handler applying topic micro-batches to a bar table.

    ``writer`` identifies this stream (tie it to the checkpoint) so stages,
    quarantine and reports of different streams never mix.  ``latest`` names
    an optional folder where each batch leaves a fresh snapshot of every
    symbol's latest stored bar.  ``after_upsert(accepted)`` is called with a batch's
    accepted bars once they are in the table, and again if the batch is run again.
    ``message`` names the fields that tell one message from another.
    """

    table: BarTable
    quarantine: str
    report: str
    writer: str
    latest: str | None = None
    stamp: Column | None = None
    on_staged: object = None
    after_upsert: object = None
    message: tuple[str, ...] = ("seq",)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = live.live_stage(live.decode_messages(tables.spread(batch), keep=["value"])).persist()
        try:
            rejected = staged.where(F.col("stage") != live.ACCEPTED).select(
                *self.message, "value", F.col("stage").alias("reason")
            )
            # Rejects are a small share of a batch: let adaptive execution pack them into few files.
            _write_once(rejected.hint("rebalance"), f"{self.quarantine}/batch-{batch_id}")

            accepted = staged.where(F.col("stage") == live.ACCEPTED)
            counts = staged.agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("stage") == live.ACCEPTED).alias("accepted"),
            ).collect()[0]
            if counts["accepted"]:
                self.table.upsert(
                    self.table.fold(accepted),
                    writer=self.writer,
                    batch=str(batch_id),
                    stamp=self.stamp,
                    on_staged=self.on_staged,
                    touching=accepted,
                )
                if self.after_upsert is not None:
                    self.after_upsert(accepted)
                if self.latest:
                    self._refresh_latest(spark, accepted, batch_id)
            status = "saved" if counts["accepted"] else "empty"
            report = spark.createDataFrame(
                [(int(batch_id), int(counts["messages"]), int(counts["accepted"]), status)], REPORT_SCHEMA
            )
            _write_once(report, f"{self.report}/batch-{batch_id}")
        finally:
            staged.unpersist()

    def _refresh_latest(self, spark: SparkSession, accepted: DataFrame, batch_id: int) -> None:
        """New latest-bar snapshot: the previous one plus the partitions this batch touched.

        The first snapshot is taken over the whole table; later ones read only
        the partitions a batch touched, since other rows cannot have changed.
        """
        table = self.table.spark.table(self.table.name)
        previous = latest_snapshot(spark, self.latest)
        parts = touched_partitions(accepted) if previous is not None else None
        if previous is None:
            candidates = self.table.latest()
        else:
            touched = table.where(F.col("bar_hour").isin(parts)).select(*S.BUSINESS)
            # Rows in touched partitions are read fresh from the table instead.
            candidates = touched.unionByName(previous.where(~storage_partition("timestamp", "symbol").isin(parts)))
        snapshot = reports.latest_per_symbol(candidates)
        _write_once(snapshot, f"{self.latest}/batch-{batch_id:012d}")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The most recent complete latest-bar snapshot under ``root``, if any."""
    done = [d for d in W.list_dirs(spark, root) if W.path_exists(spark, f"{root}/{d}/_SUCCESS")]
    if not done:
        return None
    return spark.read.parquet(f"{root}/{done[-1]}").select(*S.BUSINESS)


def start_live_ingest(
    stream: DataFrame,
    sink: LiveIngest,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream with a checkpoint, so a restart resumes where it stopped."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
