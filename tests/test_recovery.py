"""Upserts that stop part way, and what the next writer makes of them.  All bars are made up."""

from decimal import Decimal as D

import pytest

from tickvault import schemas as S
from tickvault.plans import history, store
from tickvault.sources.bar_table import PUBLISHING, BarTable

BAR = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.STORED_SCHEMA.fields if f.name in S.BUSINESS)


def bars(spark, *keys, close="1"):
    rows = [(k, "2031-01-02 10:00:00", D(1), D(1), D(1), D(close), 1, D(0), "FLAT", D(0), "LOW") for k in keys]
    return spark.createDataFrame(rows, BAR)


def table(spark, workspace, name):
    t = BarTable(spark, workspace.table(name), workspace.sub("stage"))
    t.create()
    return t


def stop(_):
    raise RuntimeError("stopped")


def symbols(t):
    return sorted(r.symbol for r in t.read().collect())


def test_rows_of_another_writer_survive_a_retry(spark, workspace):
    t = table(spark, workspace, "between")
    with pytest.raises(RuntimeError):
        t.upsert(bars(spark, "A"), writer="backfill", batch="all", on_staged=stop)
    t.upsert(bars(spark, "B", "C"), writer="live", batch="0")
    t.upsert(bars(spark, "A"), writer="backfill", batch="all")
    assert symbols(t) == ["A", "B", "C"]


def test_syncs_after_a_stopped_one_write_again(spark, workspace):
    t = table(spark, workspace, "again")
    with pytest.raises(RuntimeError):
        t.upsert(bars(spark, "A"), writer="sync", batch="all", on_staged=stop)
    for close in ("2", "3"):
        result = t.upsert(bars(spark, "A", close=close), writer="sync", batch="all")
        assert result.inserted + result.updated == 1
        assert t.read().first().close == D(close)


def test_a_half_published_stage_is_finished_and_its_ids_are_reserved(spark, workspace, monkeypatch):
    t = table(spark, workspace, "half")
    publish = BarTable._publish
    monkeypatch.setattr(BarTable, "_publish", lambda self, stage: stop(stage))
    with pytest.raises(RuntimeError):
        t.upsert(bars(spark, *"ABCDEF"), writer="w", batch="0")
    monkeypatch.setattr(BarTable, "_publish", publish)
    t.upsert(bars(spark, *"FGHIJK"), writer="w", batch="1")
    rows = t.read().collect()
    assert sorted(r.symbol for r in rows) == list("ABCDEFGHIJK")
    assert len({r.id for r in rows}) == len(rows)
    assert PUBLISHING


def test_overwriting_partitions_leaves_the_session_alone(spark, workspace):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    t = table(spark, workspace, "mode")
    t.upsert(bars(spark, "A"), writer="w", batch="0")
    other = bars(spark, "A").selectExpr("symbol", "'2031-01-03 11:00:00' AS timestamp", *S.BUSINESS[2:])
    t.upsert(other, writer="w", batch="1")
    assert t.read().count() == 2
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_merge_joins_once(spark, workspace):
    from tickvault.operators.merge import assign_ids, merge_bars

    t = table(spark, workspace, "once")
    merged = merge_bars(t.read(), assign_ids(bars(spark, "A"), -1))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join FullOuter") == 1 and plan.count("Relation ") == 1


def test_single_records_outside_the_limits_are_refused(spark, workspace):
    t = table(spark, workspace, "single")
    record = dict(zip(S.BUSINESS, ("A", "2031-01-02 10:00:00", 1, 1, 1, 1.00005, 5, None, None, None, "LOW"), strict=True))
    for bad in ({"open": 1000000.5}, {"close": float("inf")}, {"symbol": "ABCDEFGHIJK"}, {"volume": None}, {"price_range": 1e12}):
        assert store.upsert_one(t, record | bad) is False
    assert t.read().count() == 0
    assert store.upsert_one(t, record) is True
    assert t.read().first().close == D("1.0001")


def test_a_failed_target_is_reported_after_both_were_tried(spark, sf0001, monkeypatch):
    tried = []
    upsert = BarTable.upsert

    def failing(self, *args, **kwargs):
        tried.append(self.name)
        if "replica" in self.name:
            raise OSError("no space")
        return upsert(self, *args, **kwargs)

    monkeypatch.setattr(BarTable, "upsert", failing)
    with pytest.raises(RuntimeError, match="replica"):
        history.backfill_load_report(spark, sf0001)
    assert len(tried) == 2
