"""Bring a replica up to date by comparing only what was written since both tables were equal.

Partitions are never changed in place: a write replaces their files.  The names of a
partition's files therefore tell its version.  A ledger keeps the versions of both tables at
which each partition was last seen to agree, and only partitions with another version are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault import session as W
from tickvault.operators import live, merge
from tickvault.sources.bar_table import BarTable

LEDGER = "bar_hour string, primary_version string, replica_version string"


def versions(table: BarTable) -> DataFrame:
    """(``bar_hour``, ``version``) of each partition; no column of the table is read."""
    files = table.spark.table(table.name).select("bar_hour", F.col("_metadata.file_path").alias("file")).distinct()
    return files.groupBy("bar_hour").agg(F.sha2(F.array_join(F.array_sort(F.collect_set("file")), "\n"), 256).alias("version"))


class ReplicaRepair:
    """Repairs of ``replica`` from ``primary``, with their ledger in the folder ``ledger``."""

    def __init__(self, primary: BarTable, replica: BarTable, ledger: str):
        self.primary = primary
        self.replica = replica
        self.ledger = ledger

    def _versions(self) -> DataFrame:
        ours, theirs = (versions(t).withColumnRenamed("version", name) for t, name in ((self.primary, "primary_version"), (self.replica, "replica_version")))
        return ours.join(theirs, "bar_hour", "left").select("bar_hour", "primary_version", F.coalesce("replica_version", F.lit("")).alias("replica_version"))

    def agree(self) -> None:
        """Note that the replica has all values of the primary now, as after a full sync."""
        self._versions().write.parquet(f"{self.ledger}/{len(W.list_dirs(self.primary.spark, self.ledger)):06d}")

    def suspects(self) -> list[str]:
        """Partitions that either table has written since they last agreed; the calendar bounds their number."""
        spark = self.primary.spark
        now = self._versions()
        noted = [d for d in W.list_dirs(spark, self.ledger) if W.path_exists(spark, f"{self.ledger}/{d}/_SUCCESS")]
        if noted:
            now = now.join(spark.read.schema(LEDGER).parquet(f"{self.ledger}/{noted[-1]}"), now.columns, "left_anti")
        return [r[0] for r in now.select("bar_hour").collect()]

    def differences(self, partitions: list[str]) -> DataFrame:
        """Storable primary rows of some partitions whose key or last-written values the replica lacks."""
        ours, theirs = (t.spark.table(t.name).where(F.col("bar_hour").isin(partitions)) for t in (self.primary, self.replica))
        ours = ours.select(*S.BUSINESS).where(live.rejection_reason().isNull()).alias("p")
        theirs = theirs.select(*S.KEY, *S.LAST_WRITE, F.lit(True).alias("held")).alias("r")
        same = F.col("r.held").isNotNull()
        for c in S.LAST_WRITE:
            same = same & F.col(f"p.{c}").eqNullSafe(F.col(f"r.{c}"))
        return ours.join(theirs, S.KEY, "left").where(~same).select(*S.KEY, *(f"p.{c}" for c in S.BUSINESS if c not in S.KEY))

    def run(self) -> DataFrame:
        """Write the differences and return the written rows, each with its ``change``: inserted or updated."""
        spark = self.primary.spark
        found = W.checkpointed(self.differences(self.suspects()))
        result = self.replica.upsert(found, writer="repair", batch=uuid.uuid4().hex[:8], keep_stage=True)
        self.agree()
        if result.stage is None:
            return found.withColumn("change", F.lit(merge.UPDATED))
        written = self.replica.read_stage(result.stage).where(F.col("status") != merge.STORED)
        return written.select(*S.BUSINESS, F.col("status").alias("change"))
