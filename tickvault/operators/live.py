"""The live path, from raw topic records to per-key folded bars.

Every step is a ``DataFrame -> DataFrame`` function built from built-in
expressions, so the same code serves batch jobs and micro-batches of a stream,
and the whole chain up to the fold runs as narrow, codegen'd projections and
filters with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault.functions import arithmetic as A
from tickvault.functions import codec
from tickvault.functions.plan import with_computed

# Reasons a message is not applied, in the order they are tested.
UNDECODABLE = "undecodable"
SYMBOL_LENGTH = "symbol_length"
TIMESTAMP_LENGTH = "timestamp_length"
PRICE_OUT_OF_RANGE = "price_out_of_range"
ACCEPTED = "accepted"

STORED_PRICE_FIELDS = ["open", "high", "low", "close", "price_change", "price_range"]


def decode_messages(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per topic record: ``seq`` and the seven typed bar fields.

    ``keep`` names extra topic columns to carry along (for example ``value``
    for a quarantine).  The payload is parsed once: the struct is expanded
    with ``inline`` so the plan holds a single JSON parse.
    """
    extra = [c for c in (keep or []) if c != "seq"]
    parsed = F.inline(F.array(codec.decode_bar("value")))
    return topic.select("seq", *extra, parsed)


def complete() -> Column:
    """True for a decoded row whose seven fields are present and whose prices are not NaN."""
    present = F.lit(True)
    for f in S.RAW_FIELDS:
        present = present & F.col(f).isNotNull()
    for p in S.PRICES:
        present = present & ~F.isnan(F.col(p))
    return present


def drop_incomplete(decoded: DataFrame) -> DataFrame:
    """Keep decoded rows with all seven fields present and no NaN price.

    Infinite or negative prices, high below low and odd text all pass.
    """
    return decoded.where(complete())


def round_prices(df: DataFrame) -> DataFrame:
    """Round the four 32-bit prices to cents, halves away from zero."""
    return df.withColumns({p: A.cents_half_up(p) for p in S.PRICES})


def add_live_fields(df: DataFrame) -> DataFrame:
    """Add price change, movement, price range and volume category (live arithmetic)."""
    return (
        df.withColumn("price_change", A.live_difference("close", "open"))
        .withColumn("movement", A.movement("price_change"))
        .withColumn("price_range", A.live_difference("high", "low"))
        .withColumn("volume_category", A.volume_category("volume"))
    )


def enrich_live(decoded: DataFrame) -> DataFrame:
    """Clean decoded messages and derive the four fields as the live path does."""
    return decoded.transform(drop_incomplete).transform(round_prices).transform(add_live_fields)


def rejection_reason(price_fields: list[str] = STORED_PRICE_FIELDS, volume_fits: Column | None = None) -> Column:
    """First storage limit a row breaks, or null when it fits the table.

    Symbol over 10 characters, then time text over 30 characters, then any
    present price-like field that is not finite or whose 4-place value reaches
    1,000,000 in absolute value.  Lengths count characters, not bytes.
    """
    price_ok = F.lit(True)
    for f in price_fields:
        # A null is not out of range; required fields are checked for presence elsewhere.
        price_ok = price_ok & (F.col(f).isNull() | A.storage_price(f).isNotNull())
    if volume_fits is not None:
        price_ok = price_ok & volume_fits
    return (
        F.when(F.char_length("symbol") > S.SYMBOL_MAX_CHARS, F.lit(SYMBOL_LENGTH))
        .when(F.char_length("timestamp") > S.TIMESTAMP_MAX_CHARS, F.lit(TIMESTAMP_LENGTH))
        .when(~price_ok, F.lit(PRICE_OUT_OF_RANGE))
    )


def conform_rows(enriched: DataFrame) -> DataFrame:
    """Type enriched bars for storage and flag the rows the table would refuse.

    Adds ``accepted`` and ``reason``; the six price fields become
    DECIMAL(10,4) (the exact 32-bit value rounded half up), null on rejected
    rows.  Accepted plus rejected rows equal the input.
    """
    flagged = enriched.withColumn("reason", rejection_reason())
    ok = F.col("reason").isNull()
    return flagged.select(
        *[c for c in flagged.columns if c not in STORED_PRICE_FIELDS + ["reason"] + S.BUSINESS],
        "symbol",
        "timestamp",
        *[F.when(ok, A.storage_price(p)).alias(p) for p in S.PRICES],
        "volume",
        F.when(ok, A.storage_price("price_change")).alias("price_change"),
        "movement",
        F.when(ok, A.storage_price("price_range")).alias("price_range"),
        "volume_category",
        ok.alias("accepted"),
        "reason",
    )


def live_stage(decoded: DataFrame) -> DataFrame:
    """Every decoded message with the live stage it reaches.

    ``stage`` is ``undecodable`` when cleaning removes the row, else the
    conform reason, else ``accepted``.  Accepted rows carry their stored
    values; the others carry nulls there.
    """
    is_complete = complete()
    cleaned = decoded.withColumn("_complete", F.coalesce(is_complete, F.lit(False)))
    enriched = cleaned.transform(round_prices).transform(add_live_fields)
    conformed = conform_rows(enriched)
    stage = F.when(~F.col("_complete"), F.lit(UNDECODABLE)).otherwise(
        F.coalesce(F.col("reason"), F.lit(ACCEPTED))
    )
    return conformed.withColumn("stage", stage).drop("_complete")


def reject_summary(topic: DataFrame) -> DataFrame:
    """Messages lost at each live stage, so that losses can be audited.

    One row per stage that occurs; the counts add up to the topic's size.
    """
    staged = live_stage(decode_messages(topic))
    return staged.groupBy("stage").agg(F.count(F.lit(1)).alias("messages"))


def accepted_bars(topic: DataFrame) -> DataFrame:
    """Accepted live bars typed for storage, with their arrival ``seq``."""
    staged = conform_rows(enrich_live(decode_messages(topic)))
    return staged.where("accepted").drop("accepted", "reason")


def ticker_lines(topic: DataFrame) -> DataFrame:
    """One readable ticker line per complete message."""
    complete_rows = drop_incomplete(decode_messages(topic, keep=["value"]))
    with_close = with_computed(complete_rows, close_raw=codec.raw_close("value"))
    return with_close.select("seq", codec.ticker_line("close_raw").alias("line"))
