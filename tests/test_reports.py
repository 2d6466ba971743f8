from tickvault.operators import live, reports
from tickvault.plans import history, live as live_jobs, store
from tickvault.sources import tables


def test_positions_follow_time_text_even_for_a_hot_value(spark):
    # Made-up keys: a third of the rows share one time text.
    rows = [(f"S{i}", "2031-01-01 10:00:00") for i in range(300)] + [(f"S{i % 7}", f"2031-01-0{1 + i % 9} 1{i % 10}:00:00") for i in range(600)]
    df = spark.createDataFrame(rows, "symbol string, timestamp string").distinct()
    out = reports.with_positions(df, ["timestamp", "symbol"], partitions=8).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(1, len(out) + 1))
    by_pos = sorted(out, key=lambda r: r.position)
    assert all(a.timestamp <= b.timestamp for a, b in zip(by_pos, by_pos[1:]))


def test_export_sorted_is_a_permutation_in_time_order(spark, sf001):
    out = sorted(store.export_sorted(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    assert all(a.timestamp <= b.timestamp for a, b in zip(out, out[1:]))


def test_distinct_estimate_within_two_percent(spark, sf001):
    est = live_jobs.approx_distinct_bars(spark, sf001).first().estimate
    exact = live_jobs.fold_revisions(spark, sf001).count()
    assert abs(est - exact) / exact <= 0.02


def test_latest_per_symbol_compares_text_by_code_point(spark):
    rows = [("A", "2031-03-05 15:59:00", 1), ("A", "2031-03-05T09:31:00", 2), ("a", "2031-03-05 15:59", 3), ("a", "2031-03-05 15:59:00", 4)]
    df = spark.createDataFrame(rows, "symbol string, timestamp string, volume int")
    got = {r.symbol: r.volume for r in reports.latest_per_symbol(df, ["symbol", "timestamp", "volume"]).collect()}
    assert got == {"A": 2, "a": 4}


def test_live_coverage_against_brute_force(spark, sf001):
    got = {r.symbol: (r.history_bars, r.live_bars) for r in history.live_coverage(spark, sf001).collect()}
    resp = tables.read_responses(spark, sf001)
    watch = {r.symbol for r in tables.read_watchlist(spark, sf001).collect()}
    hist = {(r.symbol, r.timestamp) for r in history.type_bars(spark, sf001).collect() if r.symbol in watch}
    live_keys = {(r.symbol, r.timestamp) for r in live.accepted_bars(tables.read_topic(spark, sf001)).select("symbol", "timestamp").collect()}
    want = {}
    for s, t in hist:
        h, lv = want.get(s, (0, 0))
        want[s] = (h + 1, lv + ((s, t) in live_keys))
    assert got == want
    assert resp.count() > 0


def test_replica_diff_counts_differing_columns(spark):
    cols = "symbol string, timestamp string, open decimal(10,4), high decimal(10,4), low decimal(10,4), close decimal(10,4), volume int, price_change decimal(10,4), movement string, price_range decimal(10,4), volume_category string"
    from decimal import Decimal as D

    p = spark.createDataFrame([("A", "t1", D(1), D(2), D(1), D(1), 1, None, "UP", D(1), "LOW"), ("B", "t1", D(1), D(1), D(1), D(1), 1, None, None, None, None)], cols)
    r = spark.createDataFrame([("A", "t1", D("1.0000"), D(2), D(1), D(3), 1, D(0), "UP", D(1), "LOW"), ("C", "t1", D(1), D(1), D(1), D(1), 1, None, None, None, None)], cols)
    got = {r.symbol: (r.status, r.differing) for r in reports.replica_diff(p, r).collect()}
    assert got == {"A": ("different", 2), "B": ("primary_only", None), "C": ("replica_only", None)}
    same = {r.status for r in reports.replica_diff(p, p).collect()}
    assert same == {"same"}
