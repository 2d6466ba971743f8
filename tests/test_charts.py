"""Charts and monitoring: reference SQL, a brute-force check and hand-written cases."""

import datetime as dt
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

import compare
from tickvault.operators import charts
from tickvault.plans import charts as jobs

CASES = [
    (jobs.daily_dashboard, jobs.DAILY_BARS_SQL),
    (jobs.refetch_gaps, jobs.MISSING_MINUTES_SQL),
    (jobs.feed_health, jobs.FEED_HEALTH_SQL),
]

BARS = "symbol string, timestamp string, open decimal(10,4), high decimal(10,4), low decimal(10,4), close decimal(10,4), volume int"


def bars(spark, *rows):
    """Made-up bars: (symbol, timestamp, open, high, low, close, volume)."""
    return spark.createDataFrame([(s, t, *map(Decimal, p), v) for s, t, *p, v in rows], BARS)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    only_spark, only_duck, n_spark, n_duck = compare.diff(job(spark, sf001), compare.duck(sf001), sql)
    assert (n_spark, n_duck) == (0, 0), (only_spark, only_duck)


def test_day_bar_counts_the_greatest_spelling_and_the_close(spark):
    rows = bars(
        spark,
        ("KLM", "2031-03-05 09:30", "10", "11", "9", "10", 5),
        ("KLM", "2031-03-05T09:30:00", "20", "21", "19", "25", 2),
        ("KLM", "2031-03-05 09:31:00", "20", "21", "19", "10", 0),
        ("KLM", "2031-03-06 09:30:00", "5", "5", "5", "5", 0),
        ("KLM", "2031-02-30 09:30:00", "1", "1", "1", "1", 1),
        ("KLM", "2031-03-05 09:30:00 ", "1", "1", "1", "1", 1),
    )
    first, second = charts.daily_bars(rows).orderBy("trade_date").collect()
    assert (first.open, first.high, first.low, first.close, first.bars, first.volume) == (20, 25, 10, 10, 2, 2)
    assert (first.traded_value, first.vwap, first.change_pct, first.value_rank) == (50, 25.0, None, 1)
    assert (second.vwap, second.change_pct) == (None, -50.0)


def test_indicators_match_a_plain_loop_whatever_the_block(spark):
    start = dt.datetime(2031, 3, 5, 23, 20)
    rows = []
    for i in range(95):
        close = "0" if i == 40 else str(100 + (i * 37) % 11)
        rows.append(("KLM", str(start + dt.timedelta(minutes=i)), "1", str(110 + i % 7), str(90 - i % 5), close, i % 3))
    rows.append(("XYZ", "2031-03-05 10:00:00", "1", "2", "1", "2", 1))
    got = {}
    for block in (25, 1000):
        found = charts.moving_indicators(bars(spark, *rows), block).where("symbol = 'KLM'").orderBy("timestamp").collect()
        got[block] = [tuple(r) for r in found]
    assert got[25] == got[1000]
    closes = [float(r[5]) for r in rows[:95]]
    value, shares = defaultdict(float), defaultdict(int)
    for i, row in enumerate(got[25]):
        _, text, sma, high, low, volatility, vwap = row
        assert text == rows[i][1]
        day = text[:10]
        value[day] += closes[i] * rows[i][6]
        shares[day] += rows[i][6]
        assert vwap == (pytest.approx(value[day] / shares[day]) if shares[day] else None)
        if i < 19:
            assert (sma, high, low) == (None, None, None)
        else:
            assert sma == pytest.approx(sum(closes[i - 19 : i + 1]) / 20)
            assert high == max(Decimal(r[3]) for r in rows[i - 19 : i + 1])
            assert low == min(Decimal(r[4]) for r in rows[i - 19 : i + 1])
        if i < 20 or 0 in closes[i - 20 : i]:
            assert volatility is None
        else:
            returns = [closes[j] / closes[j - 1] - 1 for j in range(i - 19, i + 1)]
            assert volatility == pytest.approx(statistics.stdev(returns))


def test_gaps_cover_ends_and_symbols_without_bars(spark):
    one = ("1", "1", "1", "1", 1)
    rows = bars(spark, *(("ABC", f"2031-03-05 09:3{i}:00", *one) for i in range(5)), ("KLM", "2031-03-05T09:32", *one))
    watchlist = spark.createDataFrame([("KLM",), ("KLM",), ("klm",), ("ABC",)], "symbol string")
    gaps = {tuple(r) for r in charts.missing_minutes(rows, watchlist).collect()}
    assert gaps == {
        ("KLM", "2031-03-05 09:30", "2031-03-05 09:31", 2),
        ("KLM", "2031-03-05 09:33", "2031-03-05 09:34", 2),
        ("klm", "2031-03-05 09:30", "2031-03-05 09:34", 5),
    }


def test_charts_of_no_bars_are_empty(spark):
    none = bars(spark).limit(0)
    watchlist = spark.createDataFrame([("KLM",)], "symbol string")
    assert charts.daily_bars(none).isEmpty()
    assert charts.moving_indicators(none).isEmpty()
    assert charts.missing_minutes(none, watchlist).isEmpty()
