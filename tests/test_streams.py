"""Streams equal their batch results, across restarts and replays."""

import time

import pytest
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault import session as W
from tickvault.operators import fold, live, merge
from tickvault.plans import store, streams
from tickvault.sources import tables
from tickvault.streaming import publish


def land(topic, dest, lo, hi):
    topic.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(dest)
    time.sleep(1.1)  # file streams take files in modification-time order


def business(df):
    return sorted(tuple(r[c] for c in S.BUSINESS) for r in df.select(*S.BUSINESS).collect())


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    stored = tables.read_stored(spark, sf0001)
    batch = fold.fold_revisions(live.accepted_bars(tables.read_topic(spark, sf0001)), count_as=None)
    return business(merge.merge_bars(stored, batch, status=False))


def test_restarted_stream_equals_one_batch(spark, sf0001, expected):
    ws = W.new_workspace(spark, "stream-test")
    primary = store.primary_from_store(spark, ws, sf0001)
    topic = tables.read_topic(spark, sf0001)
    n = topic.agg(F.max("seq")).first()[0] + 1
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    topic_dir = ws.sub("topic")
    run = streams.IngestRun(spark, ws, primary)

    def stream():
        return tables.stream_topic(spark, topic_dir, files_per_batch=1)

    land(topic, topic_dir, cuts[0], cuts[1])
    land(topic, topic_dir, cuts[1], cuts[2])
    run.run(stream())

    land(topic, topic_dir, cuts[2], cuts[3])

    def crash(_):
        raise RuntimeError("cut short")

    run.sink.on_staged = crash
    with pytest.raises(Exception):
        run.run(stream())
    run.sink.on_staged = None
    land(topic, topic_dir, cuts[3], cuts[4])
    run.run(stream())

    assert business(primary.read()) == expected
    quarantined = run.quarantine()
    assert quarantined.count() == quarantined.select("seq").distinct().count()
    staged = live.live_stage(live.decode_messages(topic))
    assert quarantined.count() == staged.where(F.col("stage") != "accepted").count()
    report = run.report().collect()
    assert sorted(r.batch_id for r in report) == [0, 1, 2, 3]
    assert sum(r.messages for r in report) == topic.count()


def test_replay_leaves_business_columns_unchanged(spark, sf0001, expected):
    first = streams.ingest_topic(spark, sf0001, "replay-test")
    before = {(r.symbol, r.timestamp): r.processed_at for r in first.table.read().collect()}
    replay = streams.IngestRun(spark, first.ws, first.table, name="replay")
    replay.run(streams.topic_stream(spark, sf0001))
    assert business(first.table.read()) == expected
    after = {(r.symbol, r.timestamp): r.processed_at for r in first.table.read().collect()}
    assert any(after[k] != v for k, v in before.items())


def test_publish_round_trips_through_decode(spark, sf0001):
    ws = W.new_workspace(spark, "publish-test")
    watch = tables.read_watchlist(spark, sf0001)
    src = streams.response_stream(spark, sf0001)
    publish.run_publish(src, watch, ws.sub("topic"), ws.sub("ckpt"))
    publish.run_publish(streams.response_stream(spark, sf0001), watch, ws.sub("topic"), ws.sub("ckpt"))
    published = publish.read_published(spark, ws.sub("topic")).collect()
    assert len(published) == len({r.response_id for r in published})
    from tickvault.operators import responses as R

    newest = {r.response_id: r for r in R.newest_in_response(R.usable_responses(
        tables.read_responses(spark, sf0001).join(watch.distinct(), "symbol", "left_semi"))).collect()}
    assert {r.response_id for r in published} == set(newest)
    decoded = {r.seq: r for r in live.decode_messages(spark.read.schema(S.TOPIC_SCHEMA).parquet(ws.sub("topic"))).collect()}
    for rid, row in newest.items():
        d = decoded[rid]
        assert (d.symbol, d.timestamp, d.volume) == (row.symbol, row.timestamp, row.volume)
        assert d.close == pytest.approx(row.close, rel=1e-6)


def test_latest_snapshot_stays_current_across_batches(spark, sf0001):
    from tickvault.operators import reports

    ws = W.new_workspace(spark, "latest-test")
    primary = store.primary_from_store(spark, ws, sf0001)
    topic = tables.read_topic(spark, sf0001)
    n = topic.agg(F.max("seq")).first()[0] + 1
    topic_dir = ws.sub("topic")
    run = streams.IngestRun(spark, ws, primary, latest=True)
    for lo, hi in [(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]:
        land(topic, topic_dir, lo, hi)
    run.run(tables.stream_topic(spark, topic_dir, files_per_batch=1))
    from tickvault.streaming import ingest

    snapshot = ingest.latest_snapshot(spark, run.sink.latest)
    assert business(snapshot) == business(reports.latest_per_symbol(primary.business()))


def test_streamed_backfill_over_several_batches_equals_batch(spark, sf0001):
    from tickvault.plans import history

    ws = W.new_workspace(spark, "backfill-stream-test")
    resp = tables.read_responses(spark, sf0001)
    n = resp.agg(F.max("response_id")).first()[0] + 1
    folder = ws.sub("responses")
    for lo, hi in [(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]:
        resp.where((F.col("response_id") >= lo) & (F.col("response_id") < hi)).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    targets = history.both_targets(spark, ws, sf0001)
    sink = streams.BackfillBatches(spark, tables.read_watchlist(spark, sf0001), targets, "test-stream")
    q = (
        tables.stream_responses(spark, folder, files_per_batch=1)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", ws.sub("ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()

    expected_ws = W.new_workspace(spark, "backfill-batch-test")
    expected = history.both_targets(spark, expected_ws, sf0001)
    history.run_backfill(spark, sf0001, expected)
    for name in ("primary", "replica"):
        assert business(targets[name].read()) == business(expected[name].read())
