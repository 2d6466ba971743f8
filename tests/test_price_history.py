"""Indicators, outliers and quotes along long price histories, against plain loops over made-up prices."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import compare
from tickvault.operators import charts
from tickvault.operators.quotes import price_before_fetch
from tickvault.operators.running import running
from tickvault.plans import charts as jobs

BARS = "symbol string, timestamp string, open decimal(10,4), high decimal(10,4), low decimal(10,4), close decimal(10,4), volume int"
START = dt.datetime(2031, 3, 5, 22, 0)


@pytest.mark.parametrize("job,sql", [(jobs.price_before_fetch, jobs.PRICE_BEFORE_FETCH_SQL), (jobs.price_outliers, jobs.PRICE_OUTLIERS_SQL)])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    only_spark, only_duck, n_spark, n_duck = compare.diff(job(spark, sf001), compare.duck(sf001), sql)
    assert (n_spark, n_duck) == (0, 0), (only_spark, only_duck)


def made_up_closes(n, flat=0):
    rng = random.Random(n)
    return [100] * flat + [round(100 + rng.gauss(0, 3), 2) for _ in range(n - flat)]


def history(spark, symbol, closes):
    rows = [(symbol, str(START + dt.timedelta(minutes=i)), *[Decimal(str(c))] * 4, 1) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


def indicators_by_loop(closes):
    fast = slow = closes[0]
    gains, losses, found = [], [], []
    for i, close in enumerate(closes):
        if i:
            fast, slow = 2 / 13 * close + 11 / 13 * fast, 2 / 27 * close + 25 / 27 * slow
            gains.append(max(close - closes[i - 1], 0))
            losses.append(max(closes[i - 1] - close, 0))
        if i == 14:
            gain, loss = sum(gains) / 14, sum(losses) / 14
        elif i > 14:
            gain, loss = (13 * gain + gains[-1]) / 14, (13 * loss + losses[-1]) / 14
        found.append((fast, slow, 100 * gain / (gain + loss) if i >= 14 and gain + loss else None))
    return found


@pytest.mark.parametrize("block", [7, 100, 1000])
def test_exponential_indicators_equal_a_plain_loop(spark, block):
    series = {"A": made_up_closes(330), "B": made_up_closes(40, flat=25), "C": [5]}
    bars = history(spark, "A", series["A"]).union(history(spark, "B", series["B"])).union(history(spark, "C", series["C"]))
    found = charts.exponential_indicators(bars, block).orderBy("symbol", "timestamp").collect()
    expected = [row for symbol in sorted(series) for row in indicators_by_loop(series[symbol])]
    assert len(found) == len(expected)
    for got, row in zip(found, expected, strict=True):
        assert tuple(got)[2:] == tuple(v if v is None else pytest.approx(v, rel=1e-9) for v in row)


@pytest.mark.parametrize("block", [25, 1000])
def test_outliers_equal_a_plain_loop(spark, block):
    rng = random.Random(3)
    closes = [Decimal(rng.choice([10, 10, 11, 12, 13, -10, 0])) for _ in range(130)]
    bars = history(spark, "A", closes)
    expected = set()
    for i, price in enumerate(closes):
        near = sorted(closes[max(i - 10, 0) : i + 11])
        median = near[(len(near) + 1) // 2 - 1]
        if abs(price - median) * 5 > abs(median):
            expected |= {(str(START + dt.timedelta(minutes=i)), f, price, median, price - median) for f in ("open", "high", "low", "close")}
    assert {tuple(r)[1:] for r in charts.price_outliers(bars, block).collect()} == expected


def test_quotes_see_only_what_had_arrived(spark):
    rng = random.Random(9)

    def moment():
        return START + dt.timedelta(minutes=rng.randrange(200))

    # Symbol A has most of the bars.
    bars = [(i, rng.choice("AAAB"), str(START + dt.timedelta(minutes=rng.randrange(40))), Decimal(rng.randrange(5)), moment()) for i in range(150)]
    bars.append((999, "A", "no time", Decimal(1), START))
    quotes = [(i, rng.choice("ABC"), "t", 2.0, moment()) for i in range(60)]
    expected = {}
    for number, symbol, _, close, fetched in quotes:
        known = [b for b in bars if b[1] == symbol and b[4] <= fetched and b[2] != "no time"]
        last = max(known, key=lambda b: (b[2], b[0]), default=None)
        expected[number] = (last[0], last[2], last[3], 100 * (close / float(last[3]) - 1) if last[3] else None) if last else (None,) * 4
    bars = spark.createDataFrame(bars, "seq long, symbol string, timestamp string, close decimal(10,4), msg_time timestamp")
    quotes = spark.createDataFrame(quotes, "response_id long, symbol string, timestamp string, close double, fetched_at timestamp")
    for span in (60 * charts.SECOND, 100 * charts.HOUR):
        found = price_before_fetch(quotes, bars, span).collect()
        assert {r.response_id: tuple(r)[4:] for r in found} == expected


def test_running_totals_do_not_depend_on_blocks(spark):
    rng = random.Random(8)
    rows = [(at % 3, at, rng.randint(-9, 9)) for at in range(200)]
    table = spark.createDataFrame(rows, "g long, at long, v long")
    totals = {"total": ("sum", "v"), "top": ("max", F.when(F.col("at") > 20, F.col("v"))), "xor": ("xor", "v")}
    found = [sorted(map(tuple, running(table, "at", totals, ("g",), block).collect()), key=str) for block in (7, 1000)]
    assert found[0] == found[1]
    mine, values = sorted((r for r in found[0] if r[0] == 1), key=lambda r: r[1]), [r[2] for r in rows if r[0] == 1]
    assert [r[3] for r in mine] == [sum(values[: i + 1]) for i in range(len(values))]
    assert [r[4] for r in mine[:7]] == [None] * 7 and mine[-1][4] == max(values[7:])
