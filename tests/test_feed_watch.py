"""Silent symbols and unconfirmed messages, logged while streams run.  All messages are made up for the test."""

import datetime as dt
import json
import random
import time

import pytest

import compare
from tickvault import schemas as S
from tickvault.plans import streams
from tickvault.sources import tables
from tickvault.streaming.silence import SilenceLog, start_silence_log

START = dt.datetime(2031, 3, 5, 9, 30)


def message(seq, symbol, minutes):
    bar = {"symbol": symbol, "timestamp": "2031-03-05 09:30:00", "open": 1, "high": 1, "low": 1, "close": 1, "volume": 1}
    return seq, None, json.dumps(bar).encode() if symbol else b"?", START + dt.timedelta(minutes=minutes)


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    time.sleep(1.1)  # file streams take files in modification-time order


def test_silences_match_reference_sql(spark, sf001):
    only_spark, only_duck, n_spark, n_duck = compare.diff(streams.silent_symbols_stream(spark, sf001), compare.duck(sf001), streams.SILENCES_SQL)
    assert (n_spark, n_duck) == (0, 0), (only_spark, only_duck)


def test_silences_are_logged_while_they_last(spark, workspace):
    watchlist = spark.createDataFrame([("A",), ("A",), ("QUIET",)], "symbol string")
    log = SilenceLog(watchlist, workspace.sub("log"))

    def after(*messages):
        land(spark, list(messages), S.TOPIC_SCHEMA, workspace.sub("topic"))
        start_silence_log(tables.stream_topic(spark, workspace.sub("topic"), files_per_batch=1), log, workspace.sub("checkpoint")).awaitTermination()
        minutes = [(r.symbol, *(t and (t - START).total_seconds() / 60 for t in r[1:])) for r in log.read(spark).collect()]
        return sorted(minutes, key=str)

    assert after(message(1, "A", 0), message(2, "A", 15)) == []
    assert after(message(3, "OTHER", 16)) == [("QUIET", 0, None)]
    assert after(message(4, None, 31)) == [("A", 15, None), ("QUIET", 0, None)]
    assert after(message(5, "A", 40)) == [("A", 15, 40), ("QUIET", 0, None)]
    # A message that was read late fills the silence.
    assert after(message(6, "A", 28)) == [("QUIET", 0, None)]


@pytest.mark.parametrize("ahead", ["messages", "writes"])
def test_unconfirmed_messages_are_reported_once_whichever_stream_is_ahead(spark, workspace, ahead):
    rng = random.Random(5)
    messages = [message(i, rng.choice("ABCDEFGH"), i * 240) for i in range(40)]
    writes = []
    for i in range(60):
        row = dict.fromkeys(S.STORED_SCHEMA.fieldNames()) | {"id": i, "symbol": rng.choice("ABCDEFGH"), "timestamp": "2031-03-05 09:30:00"}
        row["processed_at"] = None if i % 9 == 0 else START + dt.timedelta(minutes=i * 160)
        writes.append(tuple(row.values()))
    expected = []
    for seq, _, value, at in messages:
        symbol = json.loads(value)["symbol"]
        if not any(w[1] == symbol and w[-1] and at <= w[-1] <= at + dt.timedelta(days=1) for w in writes):
            expected.append((seq, symbol, at))
    assert expected
    end = START + dt.timedelta(days=30)
    messages.append((99, None, b"?", end))
    writes.append((99, "", "", *[None] * (len(S.STORED_SCHEMA) - 4), end))

    reports = []
    cuts = [(21, 5), (41, 61)] if ahead == "messages" else [(5, 40), (41, 61)]
    done = (0, 0)
    for cut in cuts:
        land(spark, messages[done[0] : cut[0]], S.TOPIC_SCHEMA, workspace.sub("topic"))
        land(spark, writes[done[1] : cut[1]], S.STORED_SCHEMA, workspace.sub("writes"))
        topic, stored = tables.stream_topic(spark, workspace.sub("topic")), tables.stream_stored(spark, workspace.sub("writes"))
        streams.report_unconfirmed(topic, stored, workspace.sub("out"), workspace.sub("checkpoint"))
        reports.append(spark.read.parquet(workspace.sub("out")).count())
        done = cut
    found = spark.read.parquet(workspace.sub("out")).collect()
    assert sorted((r.seq, r.symbol, r.msg_time) for r in found) == expected
    assert reports[0] < reports[1]
