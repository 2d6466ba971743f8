"""Landed intraday quote responses, from raw body text to typed history bars.

All work here is per response row: the series is parsed, de-duplicated,
validated and sorted inside the row with higher-order array and map functions,
and only then exploded.  None of it shuffles, so a stream of responses can be
processed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault.functions import arithmetic as A
from tickvault.functions import series as R
from tickvault.functions.plan import let, with_computed
from tickvault.operators import live

DEFAULT_INTERVAL = "1min"

# Outcomes of a landed response, in the order they are tested.
OUTCOMES = ["other_interval", "http_error", "not_json", "no_series", "empty_series", "bad_bar", "ok"]


def _parsed(responses: DataFrame) -> DataFrame:
    """Responses with ``_top`` (top-level members) and ``series``, each computed once.

    Only status-200 bodies are parsed; the series is the one named for the
    row's own interval.
    """
    ok = F.col("status") == 200
    step = with_computed(responses, _numbers=F.coalesce(ok & R.has_numbers(F.col("body")), F.lit(False)))
    body = F.when(F.col("_numbers"), R.numbers_as_text(F.col("body"))).otherwise(F.col("body"))
    step = with_computed(step, _top=F.when(ok, R.top_members(body)))
    step = with_computed(step, _raw=R.raw_series(F.col("_top"), F.col("bar_interval")))
    series = let(R.clean_series(F.col("_raw")), lambda s: F.when(F.col("_numbers"), R.without_marks(s)).otherwise(s))
    return with_computed(step, series=series).drop("_raw", "_numbers")


def response_scan(responses: DataFrame) -> DataFrame:
    """Each response with its bar series for the interval it requested.

    ``series`` is null unless the status is 200 and the body holds the series
    member for the row's own interval as an object.
    """
    return _parsed(responses).select("response_id", "symbol", "bar_interval", "series")


def response_filter(scanned: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Responses for ``interval`` holding at least one bar; ``n_bars`` counts distinct time keys."""
    kept = scanned.where((F.col("bar_interval") == interval) & (F.size("series") > 0))
    return kept.withColumn("n_bars", F.size("series"))


def usable_responses(responses: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Scan and filter in one step: usable responses with their series.

    The interval test is applied before parsing, so it reaches the scan.
    """
    wanted = responses.where(F.col("bar_interval") == interval)
    return response_filter(response_scan(wanted), interval)


def with_typed(usable: DataFrame) -> DataFrame:
    """Add ``typed`` (each entry's five fields converted, null when bad) and ``good``.

    ``good`` is true when every entry of the series converts: a response is
    all-or-nothing.  Both are computed once per response, before exploding.
    """
    typed = with_computed(usable, typed=F.transform_values("series", lambda k, v: R.typed_entry(v)))
    return with_computed(typed, good=F.forall(F.map_values("typed"), R.typed_is_good))


def response_audit(responses: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Classify each landed response by the first thing that happened to it."""
    parsed = _parsed(responses.select("response_id", "symbol", "bar_interval", "status", "body"))
    typed = with_typed(parsed)
    outcome = (
        F.when(F.col("bar_interval") != interval, F.lit("other_interval"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("_top").isNull(), F.lit("not_json"))
        .when(F.col("series").isNull(), F.lit("no_series"))
        .when(F.size("series") == 0, F.lit("empty_series"))
        .when(~F.col("good"), F.lit("bad_bar"))
        .otherwise(F.lit("ok"))
    )
    n_bars = F.when(outcome.isin("empty_series", "bad_bar", "ok"), F.size("series"))
    return typed.select("response_id", "symbol", outcome.alias("outcome"), n_bars.cast("int").alias("n_bars"))


def flatten_series(usable: DataFrame) -> DataFrame:
    """One row per time key of each usable response, the five fields still text."""
    exploded = usable.select("response_id", "symbol", F.explode("series").alias("timestamp", "_entry"))
    return exploded.select(
        "response_id",
        "symbol",
        "timestamp",
        *[F.col("_entry").getItem(m).alias(f) for f, m in R.FIELD_MEMBERS.items()],
    )


def type_bars(usable: DataFrame) -> DataFrame:
    """Typed history bars; a response with any bad bar gives no rows at all.

    Validation runs on the series inside each row before exploding, so
    dropping a whole response needs no grouping.
    """
    good = with_typed(usable).where("good")
    exploded = good.select("response_id", "symbol", F.explode("typed").alias("timestamp", "_t"))
    return exploded.select("response_id", "symbol", "timestamp", "_t.*")


def history_sorted(usable: DataFrame) -> DataFrame:
    """Typed history with ``position`` 1 for each response's oldest bar.

    Time keys are sorted inside each row, so ordering never shuffles.
    """
    good = with_typed(usable).where("good")
    ordered = good.select(
        "response_id",
        "symbol",
        F.posexplode(F.array_sort(F.map_keys("series"))).alias("_pos", "timestamp"),
    )
    return ordered.select("response_id", "symbol", "timestamp", (F.col("_pos") + 1).cast("int").alias("position"))


def newest_in_response(usable: DataFrame) -> DataFrame:
    """The typed bar with the greatest time key of each usable response.

    When that bar has a missing or bad field the response gives nothing; older
    bars are never converted.
    """
    newest = with_computed(usable, timestamp=F.array_max(F.map_keys("series")))
    typed = with_computed(newest, _t=R.typed_entry(F.element_at(F.col("series"), F.col("timestamp"))))
    return typed.where(R.typed_is_good(F.col("_t"))).select("response_id", "symbol", "timestamp", "_t.*")


def add_backfill_fields(bars: DataFrame) -> DataFrame:
    """Add price change, movement, price range and volume category (backfill arithmetic)."""
    return (
        bars.withColumn("price_change", A.backfill_difference("close", "open"))
        .withColumn("movement", A.movement("price_change"))
        .withColumn("price_range", A.backfill_difference("high", "low"))
        .withColumn("volume_category", A.volume_category("volume"))
    )


def path_disagreement(typed: DataFrame) -> DataFrame:
    """History bars whose live and backfill arithmetic disagree on change or movement.

    Live values take the bar's prices as 32-bit floats, round each to cents,
    subtract and round again; backfill values round the exact 64-bit
    difference.  Changes are compared as 4-place decimals.
    """
    live_change = A.live_difference(
        A.cents_half_up(F.col("close").cast("float")), A.cents_half_up(F.col("open").cast("float"))
    )
    changes = with_computed(
        typed.select("response_id", "symbol", "timestamp", "open", "close"),
        _live_f=live_change,
        _back_f=A.backfill_difference("close", "open"),
    )
    wide = "decimal(38,4)"
    compared = changes.select(
        "response_id", "symbol", "timestamp",
        F.col("_live_f").try_cast(wide).alias("_live"),
        F.col("_back_f").try_cast(wide).alias("_back"),
        A.movement("_live_f").alias("live_movement"),
        A.movement("_back_f").alias("backfill_movement"),
    )
    differs = (~F.col("_live").eqNullSafe(F.col("_back"))) | (F.col("live_movement") != F.col("backfill_movement"))
    return compared.where(differs).select(
        "response_id", "symbol", "timestamp",
        F.col("_live").try_cast(S.PRICE_TYPE).alias("live_change"),
        F.col("_back").try_cast(S.PRICE_TYPE).alias("backfill_change"),
        "live_movement", "backfill_movement",
    )


def conform_backfill(enriched: DataFrame) -> DataFrame:
    """Type backfill bars for storage and flag the rows the table would refuse.

    Besides the live path's limits, a volume outside 32 bits is refused.
    Prices are stored rounded half up to 4 places.
    """
    vol_ok = F.col("volume").between(-(2**31), 2**31 - 1)
    flagged = enriched.withColumn("reason", live.rejection_reason(volume_fits=vol_ok))
    ok = F.col("reason").isNull()
    rest = [c for c in flagged.columns if c not in S.BUSINESS + ["reason"]]
    return flagged.select(
        *rest,
        "symbol",
        "timestamp",
        *[F.when(ok, A.storage_price(p)).alias(p) for p in S.PRICES],
        F.when(ok, F.col("volume").cast("int")).alias("volume"),
        F.when(ok, A.storage_price("price_change")).alias("price_change"),
        "movement",
        F.when(ok, A.storage_price("price_range")).alias("price_range"),
        "volume_category",
        ok.alias("accepted"),
        "reason",
    )
