"""Column expressions for the derived bar fields.

Two ingest paths compute the same four fields with different arithmetic:

* the live path reads prices as 32-bit floats, rounds each price to cents,
  subtracts in 32-bit floating point and rounds again, halves away from zero;
* the backfill path keeps 64-bit prices unrounded, subtracts, and rounds the
  exact binary difference to cents with halves to even.

The two can disagree on the change and even on the direction of one bar;
both are kept on purpose because they decide stored values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault.functions.plan import let


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_half_up(c: Column | str) -> Column:
    """Round to 2 places, halves away from zero, keeping the input's type.

    On a FLOAT column this rounds the 32-bit value itself, so 100.015 (stored
    as 100.01499...) becomes 100.01.  Infinite values stay infinite.
    """
    return F.round(_col(c), 2)


def live_difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` in the live path's arithmetic: 32-bit subtraction, then cents half up."""
    return F.round(_col(a) - _col(b), 2)


def backfill_difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` in the backfill path's arithmetic.

    The 64-bit difference is rounded to the nearest cent of its exact binary
    value with halves to even.  ``format_number`` with a fixed pattern does
    exactly that (``bround`` does not: it rounds the shortest decimal text,
    so 2.675 would go up).  Adding 0.0 turns a rounded -0.0 into 0.0.  A
    difference beyond the 64-bit range stays infinite.
    """

    def cents(d: Column) -> Column:
        text = F.call_function("format_number", d, F.lit("0.00"))
        return F.when(F.abs(d) < F.lit(float("inf")), text.try_cast("double") + F.lit(0.0)).otherwise(d)

    return let(_col(a) - _col(b), cents)


def movement(change: Column | str) -> Column:
    """UP, DOWN or FLAT from the sign of the (already rounded) change."""
    c = _col(change)
    return F.when(c > 0, F.lit("UP")).when(c < 0, F.lit("DOWN")).otherwise(F.lit("FLAT"))


def volume_category(
    volume: Column | str,
    high_above: int = S.VOLUME_HIGH_ABOVE,
    medium_above: int = S.VOLUME_MEDIUM_ABOVE,
) -> Column:
    """HIGH above ``high_above``, MEDIUM above ``medium_above``, else LOW (strict bounds)."""
    v = _col(volume)
    return (
        F.when(v > high_above, F.lit("HIGH"))
        .when(v > medium_above, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def storage_price(c: Column | str) -> Column:
    """The value as DECIMAL(10,4), rounded half up; null when it does not fit.

    NaN and infinite values give null as well, so a null result means the
    value breaks the table's price limit.
    """
    return _col(c).try_cast(S.PRICE_TYPE)


def storage_partition(timestamp: Column | str, symbol: Column | str) -> Column:
    """Partition value of a bar: the date and hour of its time text.

    ``2031-03-05 15:59:00`` lands in ``2031-03-05 15``.  It depends on the key
    alone and is never null, so a bar always lands in the same partition; text
    with only a date keeps the date, and text that does not start with a date
    goes to one of 64 catch-all partitions by the key's hash.  An hour of all symbols is what a live
    batch rewrites, so the partition size bounds its write amplification.
    """
    t = _col(timestamp)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}"), F.substring(t, 1, 13))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(t, 1, 10))
        .otherwise(F.concat(F.lit("unknown-"), F.pmod(F.xxhash64(_col(symbol), t), F.lit(64)).cast("string")))
    )
