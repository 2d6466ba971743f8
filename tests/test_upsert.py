from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault.operators import fold, merge
from tickvault.sources.bar_table import BarTable

BAR = "seq long, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in S.STORED_SCHEMA.fields if f.name in S.BUSINESS
)


def bar(seq, symbol, ts, o, h, l, c, v, pc, mv, pr, vc):
    return (seq, symbol, ts, D(o), D(h), D(l), D(c), v, None if pc is None else D(pc), mv, None if pr is None else D(pr), vc)


# Two accepted writes of one key, made up for the test (a third, rejected write never reaches the fold).
WRITES = [
    bar(2, "QXZ", "2031-03-05 09:41:00", "10", "11", "9", "10.5", 500, "0.5", "UP", "2", "LOW"),
    bar(3, "QXZ", "2031-03-05 09:41:00", "20", "25", "18", "19", 200000, "-1", "DOWN", "7", "MEDIUM"),
]


def business(df):
    return sorted(tuple(r[c] for c in S.BUSINESS) for r in df.select(*S.BUSINESS).collect())


def test_fold_keeps_first_open_high_low_and_last_rest(spark):
    folded = fold.fold_revisions(spark.createDataFrame(WRITES, BAR)).collect()
    assert len(folded) == 1
    r = folded[0]
    assert (r.open, r.high, r.low) == (D("10"), D("11"), D("9"))
    assert (r.close, r.volume, r.movement, r.price_range, r.writes) == (D("19"), 200000, "DOWN", D("7"), 2)


def new_table(spark, workspace, name="bars"):
    t = BarTable(spark, workspace.table(name), workspace.sub("stage"))
    t.create()
    return t


@pytest.mark.parametrize("split", [[2], [1, 1]])
def test_any_split_into_batches_gives_the_same_row(spark, workspace, split):
    t = new_table(spark, workspace)
    pos = 0
    for i, n in enumerate(split):
        batch = spark.createDataFrame(WRITES[pos:pos + n], BAR)
        t.upsert(fold.fold_revisions(batch, count_as=None), writer="w", batch=str(i))
        pos += n
    rows = t.read().collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.price_change, r.movement) == (
        D("10.0000"), D("11.0000"), D("9.0000"), D("19.0000"), 200000, D("-1.0000"), "DOWN")
    assert r.id is not None and r.processed_at is not None


def test_incoming_null_overwrites(spark, workspace):
    t = new_table(spark, workspace)
    t.upsert(fold.fold_revisions(spark.createDataFrame(WRITES, BAR), count_as=None), writer="w", batch="0")
    later = [bar(4, "QXZ", "2031-03-05 09:41:00", "30", "31", "29", "30", 1, None, None, None, "LOW")]
    t.upsert(fold.fold_revisions(spark.createDataFrame(later, BAR), count_as=None), writer="w", batch="1")
    r = t.read().first()
    assert r.movement is None and r.price_change is None and r.open == D("10.0000") and r.close == D("30.0000")


def test_ids_survive_updates_and_new_ids_are_unique(spark, workspace):
    t = new_table(spark, workspace)
    first = [bar(i, f"S{i % 3}", f"2031-01-0{1 + i % 4} 10:00:00", "1", "1", "1", "1", 1, "0", "FLAT", "0", "LOW") for i in range(12)]
    t.upsert(fold.fold_revisions(spark.createDataFrame(first, BAR), count_as=None), writer="w", batch="0")
    ids = {(r.symbol, r.timestamp): r.id for r in t.read().collect()}
    assert len(set(ids.values())) == len(ids)
    second = [bar(100 + i, f"S{i % 5}", f"2031-01-0{1 + i % 6} 10:00:00", "2", "2", "2", "2", 2, "0", "FLAT", "0", "LOW") for i in range(30)]
    t.upsert(fold.fold_revisions(spark.createDataFrame(second, BAR), count_as=None), writer="w", batch="1")
    after = {(r.symbol, r.timestamp): r.id for r in t.read().collect()}
    assert all(after[k] == v for k, v in ids.items())
    assert len(set(after.values())) == len(after)


def test_untouched_partitions_are_not_rewritten(spark, workspace):
    t = new_table(spark, workspace)
    rows = [bar(i, "X", f"2031-01-0{d} 10:00:00", "1", "1", "1", "1", 1, "0", "FLAT", "0", "LOW") for i, d in enumerate(range(1, 5))]
    t.upsert(fold.fold_revisions(spark.createDataFrame(rows, BAR), count_as=None), writer="w", batch="0")
    stamps = {r.timestamp: r.processed_at for r in t.read().collect()}
    files_before = set(spark.table(t.name).where("bar_hour = '2031-01-01 10'").inputFiles())
    touch = [bar(10, "X", "2031-01-04 10:00:00", "5", "5", "5", "5", 5, "0", "FLAT", "0", "LOW")]
    t.upsert(fold.fold_revisions(spark.createDataFrame(touch, BAR), count_as=None), writer="w", batch="1")
    assert set(spark.table(t.name).where("bar_hour = '2031-01-01 10'").inputFiles()) == files_before
    after = {r.timestamp: r.processed_at for r in t.read().collect()}
    assert after["2031-01-01 10:00:00"] == stamps["2031-01-01 10:00:00"]


def test_stored_side_reads_only_touched_partitions(spark, workspace):
    t = new_table(spark, workspace)
    stored = spark.table(t.name).where(F.col("bar_hour").isin(["2031-01-02 10"]))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bar_hour" in plan and "2031-01-02 10" in plan


def test_cut_short_publish_is_completed_on_retry(spark, workspace):
    t = new_table(spark, workspace)
    batch = fold.fold_revisions(spark.createDataFrame(WRITES, BAR), count_as=None)

    def crash(_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        t.upsert(batch, writer="w", batch="0", on_staged=crash)
    assert t.read().count() == 0
    t.upsert(batch, writer="w", batch="0")
    assert t.read().count() == 1


def test_applying_a_batch_twice_equals_once(spark, workspace):
    t = new_table(spark, workspace)
    batch = fold.fold_revisions(spark.createDataFrame(WRITES, BAR), count_as=None)
    t.upsert(batch, writer="w", batch="0")
    once = business(t.read())
    t.upsert(batch, writer="w", batch="1")
    assert business(t.read()) == once


def model(writes):
    """Row-by-row upsert into an empty table, in seq order."""
    table = {}
    for w in sorted(writes, key=lambda r: r[0]):
        key = (w[1], w[2])
        row = dict(zip(S.BUSINESS, w[1:]))
        if key in table:
            for c in S.LAST_WRITE:
                table[key][c] = row[c]
        else:
            table[key] = row
    return sorted(tuple(r[c] for c in S.BUSINESS) for r in table.values())


write_st = st.tuples(
    st.sampled_from(["A", "B", "a"]),
    st.sampled_from(["t1", "t2", "t1 "]),
    st.integers(0, 50),
    st.one_of(st.none(), st.sampled_from(["UP", "DOWN"])),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(writes=st.lists(write_st, min_size=1, max_size=12), cut=st.integers(0, 12))
def test_fold_then_merge_equals_row_by_row(spark, writes, cut):
    rows = [
        bar(i, s, t, str(p), str(p + 1), str(p), str(p), p, None if mv is None else str(p), mv, "1", "LOW")
        for i, (s, t, p, mv) in enumerate(writes)
    ]
    expected = model(rows)
    cut = min(cut, len(rows))
    stored = spark.createDataFrame([], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.STORED_SCHEMA.fields))
    for part in (rows[:cut], rows[cut:]):
        if not part:
            continue
        batch = fold.fold_revisions(spark.createDataFrame(part, BAR), count_as=None)
        stored = merge.merge_bars(stored, batch, status=False)
    assert business(stored) == expected


def test_fold_refuses_an_unknown_label(spark):
    rows = [bar(1, "A", "t", "1", "1", "1", "1", 1, "0", "SIDEWAYS", "0", "LOW")]
    with pytest.raises(Exception, match="unexpected movement label"):
        fold.fold_revisions(spark.createDataFrame(rows, BAR)).collect()


def test_table_latest_reads_pruned_partitions_and_matches(spark, workspace, sf0001):
    from tickvault.operators import reports
    from tickvault.sources import tables

    t = BarTable(spark, workspace.table("latest"), workspace.sub("stage"))
    t.load(tables.read_stored(spark, sf0001))
    assert business(t.latest()) == business(reports.latest_per_symbol(t.business()))
