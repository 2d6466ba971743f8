import json

import pytest

from tickvault.operators import responses as R


def entry(o="1.0000", h="2.0000", l="0.5000", c="1.5000", v="100"):
    e = {"1. open": o, "2. high": h, "3. low": l, "4. close": c, "5. volume": v}
    return {k: x for k, x in e.items() if x is not None}


def body(series, interval="1min"):
    return json.dumps({"meta": {"note": "made up"}, f"Time Series ({interval})": series})


# Made-up landed responses, one per case.
CASES = {
    1: (200, "1min", body({"2031-01-01 10:01:00": entry(), "2031-01-01 10:03:00": entry(c="2.0000"), "2031-01-01 10:02:00": entry()})),
    2: (200, "1min", "<html>not json</html>"),
    3: (200, "1min", body({"2031-01-01 10:01:00": entry()}, interval="15min")),
    4: (200, "1min", body({})),
    5: (200, "1min", body({"2031-01-01 10:01:00": entry(o="n/a"), "2031-01-01 10:02:00": entry()})),
    6: (200, "1min", body({"2031-01-01 10:01:00": entry(), "2031-01-01 10:02:00": entry(v="12.0")})),
    7: (200, "1min", '{"Time Series (1min)": {"2031-01-01 10:01:00": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1"}, "2031-01-01 10:01:00": {"1. open": "9", "2. high": "9", "3. low": "9", "4. close": "9", "5. volume": " 937"}}}'),
    8: (429, "1min", '{"note": "slow down"}'),
    9: (200, "5min", body({"2031-01-01 10:05:00": entry()}, interval="5min")),
    10: (200, "1min", None),
    11: (200, "1min", body({"2031-01-01 10:01:00": entry(l=None)})),
}


@pytest.fixture()
def landed(spark):
    rows = [(rid, "ABC", interval, status, None, b) for rid, (status, interval, b) in CASES.items()]
    return spark.createDataFrame(rows, "response_id long, symbol string, bar_interval string, status int, fetched_at timestamp, body string")


def test_audit_outcomes(landed):
    got = {r.response_id: (r.outcome, r.n_bars) for r in R.response_audit(landed).collect()}
    assert got[1] == ("ok", 3)
    assert got[2] == ("not_json", None)
    assert got[3] == ("no_series", None)
    assert got[4] == ("empty_series", 0)
    assert got[5] == ("bad_bar", 2)
    assert got[6] == ("bad_bar", 2)
    assert got[7] == ("ok", 1)
    assert got[8] == ("http_error", None)
    assert got[9] == ("other_interval", None)
    assert got[10] == ("not_json", None)
    assert got[11] == ("bad_bar", 1)
    assert {o for o, _ in got.values()} <= set(R.OUTCOMES)


def test_usable_responses(landed):
    usable = {r.response_id: r.n_bars for r in R.usable_responses(landed).collect()}
    assert usable == {1: 3, 5: 2, 6: 2, 7: 1, 11: 1}


def test_history_is_all_or_nothing_and_sorted(landed):
    usable = R.usable_responses(landed)
    typed = R.type_bars(usable).collect()
    assert {r.response_id for r in typed} == {1, 7}
    sorted_rows = sorted((r.response_id, r.position, r.timestamp) for r in R.history_sorted(usable).collect())
    assert [t for rid, _, t in sorted_rows if rid == 1] == ["2031-01-01 10:01:00", "2031-01-01 10:02:00", "2031-01-01 10:03:00"]


def test_repeated_time_key_keeps_its_last_entry(landed):
    r = [x for x in R.type_bars(R.usable_responses(landed)).collect() if x.response_id == 7]
    assert len(r) == 1 and r[0].open == 9.0 and r[0].volume == 937


def test_newest_bar_only_looks_at_the_newest(landed):
    got = {r.response_id: r for r in R.newest_in_response(R.usable_responses(landed)).collect()}
    assert set(got) == {1, 5, 7}
    assert got[1].timestamp == "2031-01-01 10:03:00" and got[1].close == 2.0


def test_flatten_keeps_text(landed):
    rows = [r for r in R.flatten_series(R.usable_responses(landed)).collect() if r.response_id == 5]
    assert sorted(r.open for r in rows) == ["1.0000", "n/a"]


def test_numbers_keep_their_text(spark):
    # Made-up bodies: numbers as values, in lists, next to texts that look like them, and where JSON allows none.
    fields = '{"a": 100.10, "b":1e2 , "c": -0.50, "d": [1.0, {"x": 2.00}], "e": "n: 5.0, \\" 6.0}", "f": true, "g": null, "h": NaN, "i": -Infinity, "j": 7.0}'
    good = f'{{"n": 3.10, "Time Series (1min)": {{"t: 1, 2": {fields}, "u": 5.0}}}}'
    bad = [good.replace("100.10", wrong) for wrong in ("01", "1.", "1.2.3", "--1", "+1", ".5", "1 2", "5x")] + [good.replace('"a"', "5"), good + " 5", "5"]
    long = f'{{"note": {json.dumps("x: 1, " * 200_000)}, "list": [{", ".join(["1.50"] * 100_000)}], "Time Series (1min)": {{"t": {{"a": 1.50}}}}}}'
    rows = [(i, "ABC", "1min", 200, text) for i, text in enumerate([good, long, *bad])]
    landed = spark.createDataFrame(rows, "response_id long, symbol string, bar_interval string, status int, body string")
    series = {r.response_id: r.series for r in R.response_scan(landed).collect()}
    assert series[0]["t: 1, 2"] == {
        "a": "100.10", "b": "1e2", "c": "-0.50", "d": '[1.0,{"x":2.00}]', "e": 'n: 5.0, " 6.0}', "f": "true", "g": None,
        "h": series[0]["t: 1, 2"]["h"], "i": series[0]["t: 1, 2"]["i"], "j": "7.0",
    }
    assert series[0]["u"] == {} and series[1] == {"t": {"a": "1.50"}}
    assert all(series[i + 2] is None for i in range(len(bad)))


def test_backfill_fields_and_conform(spark):
    bars = spark.createDataFrame(
        [(1, "ABC", "t", 100.0, 101.0, 99.0, 100.125, 2000000), (2, "ABCDEFGHIJK", "t", 1.0, 1.0, 1.0, 1.0, 1),
         (3, "ABC", "u", 1.0, 1.0, 1.0, 1.0, 2**31)],
        "response_id long, symbol string, timestamp string, open double, high double, low double, close double, volume long",
    )
    enriched = R.add_backfill_fields(bars)
    rows = {r.response_id: r for r in R.conform_backfill(enriched).collect()}
    assert rows[1].accepted and str(rows[1].price_change) == "0.1200" and rows[1].volume_category == "HIGH"
    assert rows[2].reason == "symbol_length"
    assert rows[3].reason == "price_out_of_range"


def _python_series(status, interval, body):
    if status != 200 or body is None:
        return None
    try:
        top = json.loads(body)
    except ValueError:
        return None
    if not isinstance(top, dict):
        return None
    series = top.get(f"Time Series ({interval})")
    if not isinstance(series, dict) or not all(isinstance(v, dict) for v in series.values()):
        return None
    return {t: {k: (x if isinstance(x, str) else json.dumps(x)) for k, x in e.items()} for t, e in series.items()}


def test_response_scan_matches_python_json(spark, sf001):
    from tickvault.sources import tables

    resp = tables.read_responses(spark, sf001)
    got = {r.response_id: r.series for r in R.response_scan(resp).collect()}
    want = {r.response_id: _python_series(r.status, r.bar_interval, r.body) for r in resp.collect()}
    assert got == want
