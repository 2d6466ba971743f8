from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickvault.functions import arithmetic as A

# Made-up price pairs where the two paths round differently:
# (open, close, live change, live movement, backfill change, backfill movement)
ROUNDING_CASES = [
    (100.004, 100.006, 0.01, "UP", 0.0, "FLAT"),
    (100.006, 100.004, -0.01, "DOWN", 0.0, "FLAT"),
    (100.000, 100.125, 0.13, "UP", 0.12, "UP"),
    (100.000, 100.015, 0.01, "UP", 0.02, "UP"),
    (100.000, 100.005, 0.0, "FLAT", 0.0, "FLAT"),
    (700000.01, 700000.03, 0.0, "FLAT", 0.02, "UP"),
    (0.0, 2.675, 2.67, "UP", 2.67, "UP"),
]


def test_live_and_backfill_rounding(spark):
    df = spark.createDataFrame([(o, c) for o, c, *_ in ROUNDING_CASES], "o double, c double")
    live_change = A.live_difference(A.cents_half_up(F.col("c").cast("float")), A.cents_half_up(F.col("o").cast("float")))
    back_change = A.backfill_difference("c", "o")
    rows = df.select(
        "o", "c",
        live_change.alias("lc"), A.movement(live_change).alias("lm"),
        back_change.alias("bc"), A.movement(back_change).alias("bm"),
    ).collect()
    got = {(r.o, r.c): r for r in rows}
    for o, c, lc, lm, bc, bm in ROUNDING_CASES:
        r = got[(o, c)]
        assert r.lc == pytest.approx(lc, abs=1e-6), (o, c)
        assert r.lm == lm, (o, c)
        assert r.bc == bc and r.bm == bm, (o, c)


def test_backfill_never_gives_negative_zero(spark):
    r = spark.createDataFrame([(100.006, 100.004)], "o double, c double").select(A.backfill_difference("c", "o").alias("x")).first()
    assert str(r.x) == "0.0"


def test_volume_bounds_are_strict(spark):
    cases = {-1: "LOW", 0: "LOW", 100000: "LOW", 100001: "MEDIUM", 1000000: "MEDIUM", 1000001: "HIGH"}
    df = spark.createDataFrame([(v,) for v in cases], "v int")
    got = {r.v: r.cat for r in df.select("v", A.volume_category("v").alias("cat")).collect()}
    assert got == cases


def test_storage_price_limits(spark):
    df = spark.createDataFrame([(999999.9999,), (1.00005,), (999999.99995,), (1000000.0,), (float("inf"),), (float("nan"),)], "x double")
    got = [r.d for r in df.select(A.storage_price("x").alias("d")).collect()]
    assert got[:2] == [Decimal("999999.9999"), Decimal("1.0001")]
    assert got[2:] == [None, None, None, None]


def test_float_price_is_stored_from_its_exact_value(spark):
    df = spark.createDataFrame([(1500.07,)], "x double").select(F.col("x").cast("float").alias("f"))
    assert df.select(A.storage_price("f").alias("d")).first().d == Decimal("1500.0699")


def test_storage_partition_depends_on_key_only(spark):
    times = ["2031-03-05 09:31:00", "2031-03-05T09:31:00", "2031-03-05"]
    df = spark.createDataFrame([("KLM", t) for t in times], "s string, t string")
    assert [r.d for r in df.select(A.storage_partition("t", "s").alias("d")).collect()] == ["2031-03-05 09", "2031-03-05T09", "2031-03-05"]


def test_keys_with_odd_times_spread_over_catch_all_partitions(spark):
    df = spark.range(300).select(F.concat(F.lit("S"), "id").alias("s"), F.explode(F.array(F.lit("junk"), F.lit(""))).alias("t"))
    found = {(r.s, r.t): r.d for r in df.select("s", "t", A.storage_partition("t", "s").alias("d")).collect()}
    assert all(d.startswith("unknown-") for d in found.values()) and len(set(found.values())) > 32
