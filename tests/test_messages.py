import json
import math

import pytest
from pyspark.sql import functions as F

from tickvault.operators import live

GOOD = {"symbol": "ABC", "timestamp": "2031-03-03 09:30:00", "open": 10.5, "high": 11.0, "low": 10.0, "close": 10.75, "volume": 1500}


def msg(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


# Made-up messages covering each way a payload can be damaged.
MESSAGES = {
    1: msg(),
    2: msg(extra="x" * 50),
    3: msg(open=7),
    4: msg(symbol=7),
    5: msg(low=...),
    6: json.dumps({**{k: v for k, v in GOOD.items() if k != "close"}, "Close": 1.0}),
    7: msg(open="10.5"),
    8: msg(volume=3.0),
    9: msg(volume=2147483648),
    10: msg().replace("10.75", "NaN"),
    11: msg().replace("11.0", "Infinity"),
    12: msg()[:40],
    13: "[" + msg() + "]",
    14: "",
    15: None,
    16: msg(symbol="ABCDEFGHIJK"),
    17: msg(open=1000000),
    18: msg(symbol=""),
    19: msg(volume=None),
    20: msg(timestamp="x" * 31),
}


@pytest.fixture()
def topic(spark):
    rows = [(seq, None, None if v is None else bytearray(v.encode()), None) for seq, v in MESSAGES.items()]
    return spark.createDataFrame(rows, "seq long, msg_key binary, value binary, msg_time timestamp")


def test_decode_keeps_one_row_per_message(topic):
    decoded = {r.seq: r for r in live.decode_messages(topic).collect()}
    assert len(decoded) == len(MESSAGES)
    assert decoded[1].volume == 1500 and decoded[1].open == 10.5
    assert decoded[4].symbol == "7"
    assert decoded[5].low is None and decoded[5].open == 10.5
    assert decoded[6].close is None
    assert decoded[7].open is None and decoded[7].high == 11.0
    assert decoded[8].volume is None and decoded[9].volume is None
    assert math.isnan(decoded[10].close)
    assert decoded[11].high == float("inf")
    for seq in (12, 13, 14, 15):
        assert all(decoded[seq][f] is None for f in ["symbol", "timestamp", "open", "high", "low", "close", "volume"])


def test_drop_incomplete(topic):
    kept = {r.seq for r in live.drop_incomplete(live.decode_messages(topic)).collect()}
    assert kept == {1, 2, 3, 4, 11, 16, 17, 18, 20}


def test_stages_partition_the_topic(topic):
    staged = {r.seq: r.stage for r in live.live_stage(live.decode_messages(topic)).collect()}
    assert staged[1] == "accepted" and staged[18] == "accepted"
    assert staged[11] == "price_out_of_range"
    assert staged[16] == "symbol_length"
    assert staged[17] == "price_out_of_range"
    assert staged[20] == "timestamp_length"
    assert staged[5] == staged[12] == staged[15] == "undecodable"
    summary = {r.stage: r.messages for r in live.reject_summary(topic).collect()}
    assert sum(summary.values()) == len(MESSAGES)


def test_conform_splits_accepted_and_rejected(topic):
    enriched = live.enrich_live(live.decode_messages(topic))
    conformed = live.conform_rows(enriched).collect()
    assert len(conformed) == enriched.count()
    rejected = [r for r in conformed if not r.accepted]
    assert all(r.open is None and r.reason for r in rejected)
    first = [r for r in conformed if r.seq == 1][0]
    assert str(first.close) == "10.7500" and first.movement == "UP" and first.volume_category == "LOW"


def test_ticker_line_format(spark):
    # Made-up messages exercising the number spellings of the close price.
    rows = [
        (1, '{"symbol": "AB", "timestamp": "t1", "open": 1, "high": 1, "low": 1, "close": 120, "volume": 1234567}'),
        (2, '{"symbol": "AB", "timestamp": "t2", "open": 1, "high": 1, "low": 1, "close": 336.5179, "volume": -1234}'),
        (3, '{"symbol": "AB", "timestamp": "t3", "open": 1, "high": 1, "low": 1, "close": 1e7, "volume": 937}'),
        (4, '{"symbol": "AB", "timestamp": "t4", "open": 1, "high": 1, "low": 1, "close": 1.5, "volume": 0}'),
    ]
    topic = spark.createDataFrame([(s, None, bytearray(v.encode()), None) for s, v in rows], "seq long, msg_key binary, value binary, msg_time timestamp")
    lines = {r.seq: r.line for r in live.ticker_lines(topic).collect()}
    assert lines[1] == "[t1] AB | Close: $120 | Volume: 1,234,567"
    assert lines[2] == "[t2] AB | Close: $336.5179 | Volume: -1,234"
    assert lines[3] == "[t3] AB | Close: $10000000.0 | Volume: 937"
    assert lines[4] == "[t4] AB | Close: $1.5 | Volume: 0"


def test_decode_parses_the_payload_once(topic):
    plan = live.conform_rows(live.enrich_live(live.decode_messages(topic)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _python_line(payload: str) -> str:
    from decimal import Decimal

    bar = json.loads(payload)
    close = bar["close"]
    if isinstance(close, int):
        text = str(close)
    elif math.isinf(close):
        text = "inf" if close > 0 else "-inf"
    else:
        text = repr(close)
        if "e" in text or "E" in text:
            text = format(Decimal(text), "f")
            text = text if "." in text else text + ".0"
    return f"[{bar['timestamp']}] {bar['symbol']} | Close: ${text} | Volume: {bar['volume']:,}"


def test_ticker_lines_match_a_python_rendering(spark, sf001):
    from tickvault.sources import tables

    topic = tables.read_topic(spark, sf001)
    got = {r.seq: r.line for r in live.ticker_lines(topic).collect()}
    payloads = {r.seq: bytes(r.value).decode() for r in topic.where(F.col("seq").isin(list(got))).select("seq", "value").collect()}
    assert got == {seq: _python_line(p) for seq, p in payloads.items()}
