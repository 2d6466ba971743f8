"""Payloads at the edge of what is valid JSON or fits a number.  All of them are made up."""

import pytest
from pyspark.sql import functions as F

from tickvault.functions import arithmetic as A
from tickvault.functions import codec, series
from tickvault.operators import responses
from tickvault.plans import streams

GOOD = '{"symbol":"A","timestamp":"t","open":1.5,"high":2,"low":1,"close":2,"volume":3}'


def one(spark, column):
    return spark.range(1).select(column.alias("x")).first().x


@pytest.mark.parametrize("bad", [GOOD + " x", GOOD + GOOD, GOOD + ",", GOOD.replace('"', "'"), GOOD + "] x", GOOD + "}", "[1]", "7", ""])
def test_anything_but_one_object_decodes_to_nothing(spark, bad):
    assert one(spark, codec.decode_bar(F.lit(bad))) is None


def test_one_bad_field_leaves_the_others(spark):
    row = one(spark, codec.decode_bar(F.lit(GOOD.replace('"volume":3', '"volume":3.0'))))
    assert (row.symbol, row.close, row.volume) == ("A", 2.0, None)


@pytest.mark.parametrize(
    "close, text",
    [
        ("120", "120"), ("336.5179", "336.5179"), ("1e7", "10000000.0"), ("1e-12", "0.000000000001"),
        ("1.23456789012345e-5", "0.0000123456789012345"), ("1e30", "1" + "0" * 30 + ".0"), ("1e23", "1" + "0" * 23 + ".0"),
        ("5e-324", "0." + "0" * 323 + "5"), ("-2.5e-9", "-0.0000000025"), ("-Infinity", "-inf"), ("1e999", "inf"), ('"Infinity"', "Infinity"),
    ],
)
def test_closes_are_printed_in_full(spark, close, text):
    bar = spark.createDataFrame([("t", "A", 1234567, '{"close":%s}' % close)], "timestamp string, symbol string, volume int, value string")
    line = bar.select(codec.ticker_line(codec.raw_close("value"))).first()[0]
    assert line == f"[t] A | Close: ${text} | Volume: 1,234,567"


def test_infinite_differences_stay_infinite(spark):
    assert one(spark, A.backfill_difference(F.lit(-1e308), F.lit(1e308))) == float("-inf")
    assert one(spark, A.backfill_difference(F.lit(2.675), F.lit(0.0))) == 2.67


def responses_with(spark, *bodies):
    rows = [(i, "A", "1min", 200, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, symbol string, bar_interval string, status int, fetched_at timestamp, body string")


BAR = '{"1. open":"1","2. high":"1","3. low":"1","4. close":"1","5. volume":"1"}'


def test_an_entry_that_is_no_object_is_a_bad_bar(spark):
    found = responses_with(
        spark,
        '{"Time Series (1min)":{"t1":"oops","t2":%s}}' % BAR,
        '{"Time Series (1min)":{"t2":%s}} trailing' % BAR,
        '{"Time Series (1min)":[1]}',
        '{"Time Series (1min)":{"t2":%s}}' % BAR,
    )
    audit = {r.response_id: (r.outcome, r.n_bars) for r in responses.response_audit(found).collect()}
    assert audit == {0: ("bad_bar", 2), 1: ("not_json", None), 2: ("no_series", None), 3: ("ok", 1)}
    newest = responses.newest_in_response(responses.usable_responses(found)).collect()
    assert sorted(r.response_id for r in newest) == [0, 3]


def test_the_last_of_repeated_keys_counts(spark):
    m = series.raw_series(series.top_members(F.lit('{"Time Series (1min)":{"b":{"x":"1"},"a":{"x":"1","x":"2"},"b":{"x":"3"}}}')), F.lit("1min"))
    assert one(spark, series.clean_series(m)) == {"a": {"x": "2"}, "b": {"x": "3"}}


def test_streams_read_a_folder_of_part_files_like_one_file(spark, sf0001, workspace):
    folder = workspace.sub("parts")
    for name in ("bar_messages", "quote_responses", "watchlist"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert streams.topic_source(spark, folder).count() == streams.topic_source(spark, sf0001).count() > 0
    lines = [sorted(map(tuple, streams.ticker_lines(spark, f).collect())) for f in (folder, sf0001)]
    assert lines[0] == lines[1]
    published = [streams.live_publish(spark, f).count() for f in (folder, sf0001)]
    assert published[0] == published[1] > 0
