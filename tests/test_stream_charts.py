"""Chart windows, price alerts and price corrections."""

from decimal import Decimal

import pytest

import compare
from tickvault import session as W
from tickvault.plans import history, store, streams
from tickvault.sources import tables
from tickvault.streaming.alerts import JumpAlerts, jumps, start_alerts

CASES = [
    (streams.five_minute_bars_stream, streams.CHART_WINDOWS_SQL),
    (streams.price_jump_alerts, streams.JUMP_ALERTS_SQL),
    (history.history_corrections, history.PRICE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    only_spark, only_duck, n_spark, n_duck = compare.diff(job(spark, sf001), compare.duck(sf001), sql)
    assert (n_spark, n_duck) == (0, 0), (only_spark, only_duck)


def test_alerts_follow_the_current_bar_whatever_the_span(spark):
    # Made-up bars: a rise of exactly 2%, a late bar, a revision, and a bar measured against the revision.
    rows = [(1, "09:30", "100"), (2, "09:31", "102"), (3, "09:29", "500"), (4, "09:31:00", "200"), (5, "09:32", "203.9999"), (6, "09:33", "100")]
    bars = spark.createDataFrame([(s, "KLM", f"2031-03-05 {t}", Decimal(c)) for s, t, c in rows], "seq long, symbol string, timestamp string, close decimal(10,4)")
    for span in (1, 3, 100):
        alerts, current = jumps(bars, span=span)
        assert {(a.seq, a.previous_seq) for a in alerts.collect()} == {(2, 1), (6, 5)}
        assert current.first().current.seq == 6


def test_alerts_do_not_depend_on_batches(spark, sf0001, workspace):
    topic = tables.read_topic(spark, sf0001)
    last = topic.agg({"seq": "max"}).first()[0]
    sink = JumpAlerts(workspace.sub("alerts"), workspace.sub("current"))
    for part in range(3):
        landed = topic.where(f"seq > {last * part // 3 if part else -1} AND seq <= {last * (part + 1) // 3}")
        landed.coalesce(1).write.mode("append").parquet(workspace.sub("topic"))
        start_alerts(tables.stream_topic(spark, workspace.sub("topic")), sink, workspace.sub("checkpoint")).awaitTermination()
    whole = streams.price_jump_alerts(spark, sf0001)
    assert sorted(sink.read(spark).collect()) == sorted(whole.collect())


def test_corrections_change_only_three_prices_and_are_done_once(spark, sf0001):
    ws = W.new_workspace(spark, "test-corrections")
    table = store.primary_from_store(spark, ws, sf0001)
    before = {(r.symbol, r.timestamp): r.asDict() for r in table.read().collect()}
    key = sorted(before)[0]
    accepted = spark.createDataFrame(
        [(1, *key, Decimal(1), Decimal(2), Decimal(3)), (2, *key, Decimal(7), Decimal(8), Decimal(9)), (3, "NONE", key[1], *[Decimal(1)] * 3)],
        "response_id long, symbol string, timestamp string, open decimal(10,4), high decimal(10,4), low decimal(10,4)",
    )
    found = history.correct_from_history(accepted, table).collect()
    assert [(r.symbol, r.timestamp, r.new_open, r.new_high, r.new_low) for r in found] == [(*key, 7, 8, 9)]
    after = {(r.symbol, r.timestamp): r.asDict() for r in table.read().collect()}
    assert after[key]["processed_at"] != before[key]["processed_at"]
    before[key] |= {"open": 7, "high": 8, "low": 9, "processed_at": after[key]["processed_at"]}
    assert after == before
    assert history.correct_from_history(accepted, table).isEmpty()
