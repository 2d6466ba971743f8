"""Versions of bars, misspelt symbols and related symbols."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import compare
from tickvault import schemas as S
from tickvault.operators import fold, live, related, spellings, versions
from tickvault.plans import charts as chart_jobs
from tickvault.plans import live as live_jobs
from tickvault.plans import store
from tickvault.sources import tables


@pytest.mark.parametrize(
    "job,sql",
    [(live_jobs.bar_versions, live_jobs.BAR_VERSIONS_SQL), (live_jobs.conform_rows, live_jobs.CONFORMED_BARS_SQL), (store.unify_symbols, store.UNIFIED_SYMBOLS_SQL)],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_job_matches_reference_sql(spark, sf001, job, sql):
    only_spark, only_duck, n_spark, n_duck = compare.diff(job(spark, sf001), compare.duck(sf001), sql)
    assert (n_spark, n_duck) == (0, 0), (only_spark, only_duck)


def test_versions_give_the_table_as_it_stood(spark, sf0001):
    history = live_jobs.bar_versions(spark, sf0001)
    accepted = live.accepted_bars(tables.read_topic(spark, sf0001))
    for seq in [r[0] for r in accepted.select(F.percentile("seq", F.array(F.lit(0.2), F.lit(0.7))).alias("p")).select(F.explode("p")).collect()]:
        stood = fold.fold_revisions(accepted.where(F.col("seq") <= seq), count_as=None)
        known = versions.known_at(history, int(seq))
        assert sorted(known.collect(), key=str) == sorted(stood.collect(), key=str)


def test_returning_to_an_earlier_price_is_a_version_and_a_resend_is_none(spark):
    closes = [5, 5, 6, 5, 5]
    bars = spark.range(5).select(
        F.col("id").alias("seq"), F.lit("A").alias("symbol"), F.lit("2031-03-05 09:30:00").alias("timestamp"),
        *[(F.col("id") + 1).cast("decimal(10,4)").alias(c) for c in S.FIRST_WRITE],
        F.element_at(F.array(*map(F.lit, closes)), (F.col("id") + 1).cast("int")).cast("decimal(10,4)").alias("close"),
        F.lit(1).alias("volume"), F.lit(None).cast("decimal(10,4)").alias("price_change"), F.lit("UP").alias("movement"),
        F.lit(Decimal(0)).alias("price_range"), F.lit("LOW").alias("volume_category"), F.timestamp_seconds("id").alias("msg_time"),
    )
    rows = versions.bar_versions(bars).orderBy("seq").collect()
    assert [(r.seq, r.version, int(r.open), int(r.close)) for r in rows] == [(0, 1, 1, 5), (2, 2, 1, 6), (3, 3, 1, 5)]
    assert [r.known_to for r in rows] == [r.known_from for r in rows[1:]] + [None]


def test_misspelt_symbols_are_unified_once(spark, workspace):
    # Made-up bars; times that are no dates lie in partitions of their own, which must go once they are empty.
    schema = T.StructType([f for f in S.STORED_SCHEMA.fields if f.name in S.BUSINESS])
    bars = [("AB", "t1", 1), (" ab", "t1", 2), ("Ａb", "t1", 3), ("ab\n", "t2", 4), ("aB", "t2", 5), ("é", "t1", 6), ("  ", "t1", 7), ("CD", "2031-03-05 09:30:00", 8), ("cd", "2031-03-05 10:30:00", 9)]
    table = store.open_table(spark, workspace, "bars")
    table.upsert(spark.createDataFrame([(s, t, *[Decimal(c)] * 4, 1, None, "UP", Decimal(0), "LOW") for s, t, c in bars], schema), "w", "0")
    ids = {int(r.close): r.id for r in table.read().collect()}
    result = {(r.symbol, r.timestamp): (int(r.close), r.spellings) for r in spellings.unify_symbols(table, workspace.sub("first")).collect()}
    assert result == {
        ("AB", "t1"): (1, 3), ("AB", "t2"): (5, 2), ("é", "t1"): (6, 1), ("", "t1"): (7, 1),
        ("CD", "2031-03-05 09:30:00"): (8, 1), ("CD", "2031-03-05 10:30:00"): (9, 1),
    }
    assert all(r.id == ids[int(r.close)] for r in table.read().collect())
    assert spark.read.parquet(workspace.sub("first")).count() == 6
    before = sorted(table.business().collect(), key=str)
    again = spellings.unify_symbols(table, workspace.sub("second"))
    assert {r.spellings for r in again.collect()} == {1} and sorted(table.business().collect(), key=str) == before


def plain_correlations(series, least_days):
    """Every pair's coefficient and days, one by one."""
    found = {}
    for a in series:
        for b in series:
            shared = sorted(series[a].keys() & series[b].keys())
            x, y = (np.array([series[s][d] for d in shared]) for s in (a, b))
            if a != b and len(shared) >= least_days and np.ptp(x) > 0 and np.ptp(y) > 0:
                found[a, b] = (np.corrcoef(x, y)[0, 1], len(shared))
    return found


@pytest.mark.parametrize("group", [7, 1000])
def test_related_symbols_equal_a_plain_loop(spark, group):
    # Made-up changes: missing days, symbols that hardly or never move, one with a single leap and one with few days.
    rng = np.random.default_rng(3)
    series = {f"S{i:02}": {d: float(v) for d, v in enumerate(rng.normal(size=20)) if rng.random() < 0.85} for i in range(30)}
    series["FLAT"] = {d: 0.1 for d in range(20)}
    series["LEAP"] = {d: 0.1 if d else 1e6 for d in range(20)}
    series["SLOW"] = {d: 5 + 1e-9 * d for d in range(20)}
    series["NEW"] = {d: float(d) for d in range(9)}
    rows = [(s, d, c) for s, days in series.items() for d, c in days.items()]
    days = spark.createDataFrame(rows, "symbol string, d int, change_pct double").withColumn("trade_date", F.date_add(F.lit("2031-03-05").cast("date"), F.col("d")))
    got = {(r.symbol, r.other): (r.correlation, r.days) for r in related.related_symbols(days, group=group).collect()}
    every = plain_correlations(series, 10)
    for symbol in series:
        best = sorted((-r, other) for (s, other), (r, _) in every.items() if s == symbol)[:10]
        assert {o for s, o in got if s == symbol} == {other for _, other in best}
    assert all(abs(r - every[pair][0]) < 1e-6 and n == every[pair][1] for pair, (r, n) in got.items())
    assert all(got[b, a] == value for (a, b), value in got.items() if (b, a) in got)
    assert related.related_symbols(days.limit(0)).count() == 0


def test_related_symbols_of_the_stored_bars(spark, sf001):
    rows = chart_jobs.related_symbols(spark, sf001).collect()
    assert rows and all(r.symbol != r.other and r.days >= 10 and -1 <= r.correlation <= 1 for r in rows)
