"""A repair writes what a full sync would, and reads only what was written since the last one."""

from decimal import Decimal

from pyspark.sql import types as T

import compare
from tickvault import schemas as S
from tickvault.plans import store
from tickvault.sources.repair import ReplicaRepair


def test_repair_matches_reference_sql(spark, sf0001):
    only_spark, only_duck, n_spark, n_duck = compare.diff(store.replica_repair(spark, sf0001), compare.duck(sf0001), store.REPLICA_REPAIR_SQL)
    assert (n_spark, n_duck) == (0, 0), (only_spark, only_duck)


def business(table):
    return sorted(table.business().collect(), key=str)


def test_repair_equals_a_full_sync_and_passes_over_equal_partitions(spark, workspace):
    # Made-up bars of three hours; the replica lacks one and has an old close in another.
    schema = T.StructType([f for f in S.STORED_SCHEMA.fields if f.name in S.BUSINESS])

    def bars(*rows):
        return spark.createDataFrame([(s, t, *[Decimal(c)] * 4, 1, None, "UP", Decimal(0), "LOW") for s, t, c in rows], schema)

    primary, replica, synced = (store.open_table(spark, workspace, name) for name in ("primary_bars", "replica_bars", "synced_bars"))
    primary.upsert(bars(("A", "2031-03-05 09:30:00", 1), ("A", "2031-03-05 10:30:00", 2), ("B", "2031-03-05 11:30:00", 3)), "w", "0")
    old = bars(("A", "2031-03-05 09:30:00", 1), ("A", "2031-03-05 10:30:00", 9), ("C", "2031-03-05 11:30:00", 4))
    for table in (replica, synced):
        table.upsert(old, "w", "0")

    repair = ReplicaRepair(primary, replica, workspace.sub("ledger"))
    assert sorted(repair.suspects()) == ["2031-03-05 09", "2031-03-05 10", "2031-03-05 11"]
    before = {r.id: r for r in replica.read().collect()}
    written = {(r.symbol, r.timestamp[11:13], int(r.open), int(r.close), r.change) for r in repair.run().collect()}
    assert written == {("A", "10", 9, 2, "updated"), ("B", "11", 3, 3, "inserted")}
    store.replicate(primary.read(), synced)
    assert business(replica) == business(synced)
    unchanged = [r for r in replica.read().collect() if (r.symbol, r.timestamp[11:13]) in (("A", "09"), ("C", "11"))]
    assert all(before[r.id] == r for r in unchanged) and len(unchanged) == 2

    assert repair.suspects() == [] and repair.run().isEmpty()
    primary.upsert(bars(("A", "2031-03-05 09:30:00", 7)), "w", "1")
    assert repair.suspects() == ["2031-03-05 09"]
    read = repair.differences(repair.suspects()).inputFiles()
    assert read and all("09" in f.split("bar_hour=")[1].split("/")[0] for f in read)
    assert [r.close for r in repair.run().collect()] == [7]
    # A write to the replica alone is noticed, too.
    replica.upsert(bars(("B", "2031-03-05 11:30:00", 8)), "w", "2")
    assert repair.suspects() == ["2031-03-05 11"] and [r.close for r in repair.run().select(*S.BUSINESS).collect()] == [3]
