"""Ingest from a topic of several partitions.  All messages are made up for the test."""

import datetime as dt
import json
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from tickvault import schemas as S
from tickvault.plans import streams
from tickvault.sources import tables
from tickvault.sources.bar_table import TracedBarTable

START = dt.datetime(2031, 3, 5, 9, 30)


def made_up_topic(rng):
    """Records (partition, offset, key, value, time): many writes of few keys, some at the same time, some unreadable."""
    records, offsets = [], [0, 0, 0]
    for i in range(60):
        partition = rng.randrange(3)
        bar = {"symbol": rng.choice("AB"), "timestamp": f"2031-03-05 09:3{rng.randrange(3)}:00", "open": i + 1, "high": i + 2, "low": i + 0.5, "close": i + 1.5, "volume": i}
        value = b"?" if rng.random() < 0.1 else json.dumps(bar).encode()
        records.append((partition, offsets[partition], None, value, START + dt.timedelta(seconds=i // 4)))
        offsets[partition] += 1
    return records


def after_plain_loop(records, stored):
    """{key: (open, close, partition, offset)} of writing the records one by one in order of arrival."""
    table = dict(stored)
    for partition, offset, _, value, _ in sorted(records, key=lambda r: (r[4], r[0], r[1])):
        if value != b"?":
            bar = json.loads(value)
            key = bar["symbol"], bar["timestamp"]
            table[key] = (table.get(key, (bar["open"],))[0], bar["close"], partition, offset)
    return table


def test_batches_in_any_order_end_like_one_write_after_the_other(spark, workspace):
    rng = random.Random(11)
    records = made_up_topic(rng)
    table = TracedBarTable(spark, workspace.table("bars"), workspace.sub("stage"))
    old = [(i, "A", f"2031-03-05 09:3{i}:00", *[9] * 4, 9, None, None, None, None, None) for i in (0, 8)]
    plain = spark.createDataFrame([(i, s, t, 9, None) for i, s, t, *_ in old], "id long, symbol string, timestamp string, volume int, processed_at timestamp_ntz")
    prices = {c: "9" for c in S.PRICES} | {c: "NULL" for c in S.DERIVED}
    table.load(plain.selectExpr(*[f"CAST({prices.get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}" for f in S.STORED_SCHEMA.fields]))

    run = streams.TracedIngestRun(spark, workspace, table)
    shuffled = rng.sample(records, len(records))
    for part in range(3):
        spark.createDataFrame(shuffled[part::3], S.PARTITIONED_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(workspace.sub("topic"))
        time.sleep(1.1)  # file streams take files in modification-time order

    def stop(_):
        if len(run.report().collect()) == 1:
            raise RuntimeError("cut short")

    def stream():
        return tables.stream_partitioned_topic(spark, workspace.sub("topic"), files_per_batch=1)

    run.sink.on_staged = stop
    with pytest.raises(StreamingQueryException):
        run.run(stream())
    run.sink.on_staged = None
    run.run(stream())

    found = {(r.symbol, r.timestamp): (r.open, r.close, r.last_partition, r.last_offset) for r in run.written().collect()}
    stored = {(s, t): (9, 9, None, None) for _, s, t, *_ in old}
    assert found == after_plain_loop(records, stored)
    lost = sorted((r.partition, r.offset, bytes(r.value), r.reason) for r in run.quarantine().collect())
    assert lost == sorted((p, o, v, "undecodable") for p, o, _, v, _ in records if v == b"?")
