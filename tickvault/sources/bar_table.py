"""A keyed bar table on Parquet with a crash-safe partial upsert.

The table is a catalog table partitioned by the date and hour of the bar time.
Its DDL records the storage limits (VARCHAR lengths) and table properties
record the key and the highest id handed out.  Parquet has no MERGE, so an
upsert is:

1. fold the incoming bars per key (done by the caller);
2. read only the stored partitions the batch touches;
3. number the batch's keys and full-outer-join both sides (:func:`merge_bars`);
4. write the merged partitions' rows to a stage folder;
5. mark the stage, raise the id high-water mark, then overwrite exactly those
   partitions from the stage; untouched partitions are never rewritten.

A run can stop anywhere.  The next upsert of the table, whoever makes it, first
looks at the stage that was left: a marked one may be half published, so it is
published again; an unmarked one changed nothing and is passed over.  Then the new
batch is merged, always.  Applying a batch again is harmless: first-write columns are
already fixed and last-write columns are written again with the same values.
One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault import schemas as S
from tickvault import session as W
from tickvault.functions.arithmetic import storage_partition
from tickvault.operators.fold import fold_revisions
from tickvault.operators.merge import INSERTED, STORED, UPDATED, assign_ids, merge_bars, merge_traced, run_stamp

KEY_PROPERTY = "tickvault.key"
MAX_ID_PROPERTY = "tickvault.max_id"
PUBLISHING = "_PUBLISHING"
CLOSED = "_CLOSED"
# What a stage holds besides the stored columns: the merge status and the partition value.
# A stage is one plain folder (files clustered by partition value), so reading
# it back needs no partition discovery; only the publish writes partitions.
STAGED_WITH = [T.StructField("status", T.StringType()), T.StructField("bar_hour", T.StringType())]


def touched_partitions(rows: DataFrame) -> list[str]:
    """Partition values (date and hour) that a batch touches; the calendar bounds their number."""
    return [r[0] for r in rows.select(storage_partition("timestamp", "symbol").alias("p")).distinct().collect()]


@dataclass
class UpsertResult:
    """What one upsert did: its row counts, the partitions it rewrote and the stage, if kept."""

    stage: str | None
    partitions: list[str]
    inserted: int
    updated: int


class BarTable:
    """A stored bar table in a catalog database, staged under ``stage_root``."""

    schema = S.STORED_SCHEMA
    ddl = S.STORED_DDL

    def __init__(self, spark: SparkSession, name: str, stage_root: str):
        self.spark = spark
        self.name = name
        self.stage_root = stage_root.rstrip("/")

    # -- lifecycle ---------------------------------------------------------

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> bool:
        """Create the table only when it is missing; True when it was created."""
        if self.exists():
            return False
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (bar_hour) "
            f"TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(S.KEY)}', '{MAX_ID_PROPERTY}' = '-1')"
        )
        return True

    def drop(self) -> None:
        """Drop the table and its rows if it exists; a no-op otherwise."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def read(self) -> DataFrame:
        """The stored columns."""
        return self.spark.table(self.name).select(*self.columns)

    def business(self) -> DataFrame:
        return self.spark.table(self.name).select(*S.BUSINESS)

    def partitions(self, values: list[str]) -> DataFrame:
        """The stored columns of some partitions."""
        return self.spark.table(self.name).where(F.col("bar_hour").isin(values)).select(*self.columns)

    def latest(self) -> DataFrame:
        """Each symbol's stored row with the greatest time text, reading little of the table.

        First only ``(symbol, timestamp)`` is scanned to find each symbol's
        newest key; full rows are then read only from the partitions that
        hold those keys (usually the latest hour), joined on the key.
        """
        table = self.spark.table(self.name)
        newest = table.groupBy("symbol").agg(F.max("timestamp").alias("timestamp"))
        # One row per symbol, checkpointed so the partition list and the join see the same rows.
        newest = W.checkpointed(newest.withColumn("bar_hour", storage_partition("timestamp", "symbol")))
        parts = [r[0] for r in newest.select("bar_hour").distinct().collect()]
        rows = table.where(F.col("bar_hour").isin(parts))
        return rows.join(newest, ["symbol", "timestamp", "bar_hour"], "left_semi").select(*S.BUSINESS)

    # -- id high-water mark -------------------------------------------------

    def max_id(self) -> int:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{MAX_ID_PROPERTY}')").collect()
        value = rows[0]["value"] if rows else "-1"
        try:
            return int(value)
        except ValueError:
            return -1

    def _reserve_ids(self, highest: int) -> None:
        if highest > self.max_id():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{MAX_ID_PROPERTY}' = '{highest}')"
            )

    # -- writes -------------------------------------------------------------

    def load(self, rows: DataFrame) -> None:
        """Append rows that already meet the table's rules (an initial import)."""
        self.create()
        seen = Observation("load")
        with_part = rows.select(*self.columns).withColumn("bar_hour", storage_partition("timestamp", "symbol"))
        with_part = with_part.observe(seen, F.max("id").alias("top"))
        with_part.hint("rebalance", "bar_hour").write.insertInto(self.name)
        top = seen.get.get("top")
        self._reserve_ids(-1 if top is None else int(top))

    def recover(self) -> None:
        """Finish the publish that a stopped run began, if any, and close every stage left behind."""
        root = f"{self.stage_root}/{self.name}"
        for name in W.list_dirs(self.spark, root):
            stage = f"{root}/{name}"
            if W.path_exists(self.spark, f"{stage}/{CLOSED}"):
                continue
            if W.path_exists(self.spark, f"{stage}/{PUBLISHING}"):
                self._publish(stage)
            W.touch(self.spark, f"{stage}/{CLOSED}")

    def read_stage(self, stage: str) -> DataFrame:
        return self.spark.read.schema(T.StructType(self.schema.fields + STAGED_WITH)).parquet(stage)

    def _publish(self, stage: str) -> None:
        """Overwrite exactly the partitions present in the stage (the table's own overwrite mode)."""
        staged = self.read_stage(stage)
        self._reserve_ids(staged.agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0])
        staged.select(*self.columns, "bar_hour").write.insertInto(self.name, overwrite=True)

    def _replace(self, rows: DataFrame, label: str, keep_stage: bool = False, on_staged=None) -> str | None:
        """Stage the whole new content of some partitions, then publish it; returns the stage if kept."""
        stage = f"{self.stage_root}/{self.name}/{label}-{uuid.uuid4().hex[:8]}"
        # Cluster by partition so each lands in few files; adaptive execution
        # splits one that is larger than the advisory partition size.
        (
            rows.withColumn("bar_hour", storage_partition("timestamp", "symbol"))
            .hint("rebalance", "bar_hour")
            .sortWithinPartitions("bar_hour", *S.KEY)
            .write.parquet(stage)
        )
        if on_staged is not None:
            on_staged(stage)
        W.touch(self.spark, f"{stage}/{PUBLISHING}")
        self._publish(stage)
        if keep_stage:
            W.touch(self.spark, f"{stage}/{CLOSED}")
            return stage
        W.remove_own(self.spark, stage)
        return None

    def rewrite(self, partitions: list[str], rows: DataFrame, label: str) -> None:
        """Make ``rows``, with their ``status``, the whole content of some partitions; those left without rows are dropped.

        A stop before the last drop leaves old rows in partitions that should be gone; rewriting them again drops them.
        """
        if not partitions:
            return
        filled: set[str] = set()
        self._replace(rows, label, on_staged=lambda stage: filled.update(r[0] for r in self.read_stage(stage).select("bar_hour").distinct().collect()))
        for value in sorted(set(partitions) - filled):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (bar_hour = '{value}')")

    def correct(self, prices: DataFrame, stamp: Column | None = None) -> None:
        """Set ``open``, ``high`` and ``low`` of stored keys, which an upsert never changes, and stamp those rows.

        ``prices`` holds one row per key with all three prices; keys that are not stored add nothing.
        """
        self.recover()
        parts = touched_partitions(prices)
        if not parts:
            return
        stored = self.partitions(parts).alias("s")
        joined = stored.join(prices.select(*S.KEY, *S.FIRST_WRITE, F.lit(True).alias("_new")).alias("p"), S.KEY, "left")
        changes = {c: F.col(f"p.{c}") for c in S.FIRST_WRITE} | {"processed_at": stamp if stamp is not None else run_stamp()}
        new = {c: F.when(F.col("_new"), changes[c]).otherwise(F.col(f"s.{c}")) for c in changes}
        status = F.when(F.col("_new"), F.lit(UPDATED)).otherwise(F.lit(STORED))
        self._replace(joined.select(*[new.get(c, F.col(c)).alias(c) for c in self.columns], status.alias("status")), "correct")

    def fold(self, accepted: DataFrame) -> DataFrame:
        """The net effect per key of accepted writes in ``seq`` order, as :meth:`upsert` takes it."""
        return fold_revisions(accepted, count_as=None)

    def merged(self, stored: DataFrame, folded: DataFrame, stamp: Column) -> DataFrame:
        """Stored rows with a folded batch applied, each with its ``status``."""
        return merge_bars(stored, assign_ids(folded.select(*S.BUSINESS), self.max_id()), stamp)

    def upsert(
        self,
        folded: DataFrame,
        writer: str,
        batch: str,
        stamp: Column | None = None,
        keep_stage: bool = False,
        on_staged=None,
        touching: DataFrame | None = None,
    ) -> UpsertResult:
        """Apply a folded batch (one row per key, see :meth:`fold`).

        The partitions to rewrite are listed first, from the keys of ``touching``: rows with all keys of the
        batch that are cheap to read, such as the writes before they were folded.
        By default ``folded`` is read for that too.  ``writer`` and ``batch`` only name the stage.
        ``on_staged(path)`` is called once the stage is complete and before it
        is published, for checks on the staged rows.
        """
        self.create()
        self.recover()
        parts = touched_partitions(folded if touching is None else touching)
        if not parts:
            return UpsertResult(None, [], 0, 0)
        stored = self.partitions(parts)
        merged = self.merged(stored, folded, stamp or run_stamp())
        # Counts are gathered while the stage is written.
        seen = Observation("upsert")
        merged = merged.observe(
            seen,
            F.count_if(F.col("status") == INSERTED).alias("inserted"),
            F.count_if(F.col("status") == UPDATED).alias("updated"),
        )
        stage = self._replace(merged, f"{writer}-{batch}", keep_stage, on_staged)
        counts = seen.get
        return UpsertResult(stage, parts, int(counts["inserted"]), int(counts["updated"]))


class TracedBarTable(BarTable):
    """A bar table that keeps which messages made each row, so that writes may come in any order.

    ``first_write`` and ``last_write`` are places in the order of arrival.  A message that
    is read late, because its partition of the topic was, still counts where it belongs.
    """

    schema = T.StructType(S.STORED_SCHEMA.fields + S.TRACE_FIELDS)
    ddl = S.STORED_DDL + "".join(f", {f.name} {f.dataType.simpleString()}" for f in S.TRACE_FIELDS)

    def load(self, rows: DataFrame) -> None:
        """Append rows that no message made; a traced row keeps its trace."""
        untraced = [f for f in S.TRACE_FIELDS if f.name not in rows.columns]
        super().load(rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in untraced}))

    def fold(self, accepted: DataFrame) -> DataFrame:
        return fold_revisions(accepted, count_as=None, trace=tuple(f.name for f in S.TRACE_FIELDS))

    def merged(self, stored: DataFrame, folded: DataFrame, stamp: Column) -> DataFrame:
        return merge_traced(stored, assign_ids(folded, self.max_id()), stamp)
