"""Stored delay summaries, and files laid out by symbol and time."""

from collections import defaultdict

import pytest

import compare
from tickvault.plans import charts, store

DELAYS_SQL = f"""WITH {charts.DECODED_CTE}, seen AS (
  SELECT m.msg_time AT TIME ZONE 'UTC' AS arrived, (epoch_us(m.msg_time) - epoch_us({charts.bar_time_sql("a.timestamp")})) / 1000000 AS delay
  FROM bar_messages m JOIN accepted a USING (seq)
)
SELECT arrived::DATE AS day, date_trunc('month', arrived)::DATE AS month, delay FROM seen WHERE delay IS NOT NULL"""


@pytest.mark.parametrize("scale", ["sf001", "sf0001"])
def test_percentiles_are_within_a_hundredth_of_their_rank(spark, request, scale):
    folder = request.getfixturevalue(scale)
    delays = defaultdict(list)
    for day, month, delay in compare.duck(folder).execute(DELAYS_SQL).fetchall():
        delays["day", day].append(delay)
        delays["month", month].append(delay)
    found = charts.delay_profile(spark, folder).collect()
    assert {(r.period, r.period_start): r.delays for r in found} == {k: len(v) for k, v in delays.items()}
    for r in found:
        own = delays[r.period, r.period_start]
        assert r.p50 <= r.p95 <= r.p99
        for share, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert sum(d < value for d in own) / len(own) <= share + 0.01 and sum(d <= value for d in own) / len(own) >= share - 0.01


def test_a_symbol_and_an_hour_lie_in_few_files(spark, sf001):
    found = store.bars_by_symbol_and_time(spark, sf001)
    rows = found.collect()
    stored = store.tables.read_stored(spark, sf001).collect()
    assert sorted((tuple(r)[:-1] for r in rows), key=str) == sorted(map(tuple, stored), key=str)
    files, sizes = defaultdict(set), defaultdict(int)
    for r in rows:
        for key in (r.file, r.symbol, r.timestamp[:13]):
            sizes[key] += 1
            files[key].add(r.file)
    numbers = {r.file for r in rows}
    assert numbers <= set(range(1, 65)) and all(sizes[n] <= len(rows) / 16 for n in numbers)
    assert len(found.inputFiles()) == len(numbers)
    assert all(len(f) <= 32 for key, f in files.items() if sizes[key] <= len(rows) / 20)
