"""Encoding and decoding of bar messages, and the readable ticker line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault import schemas as S
from tickvault.functions.plan import let


def strict_json(text: Column, schema: T.DataType) -> Column:
    """One JSON object of ``schema``, or null when the text is anything else.

    The JSON reader stops at the end of the first value it finds.  Wrapping the text in
    an array, followed by a mark, makes whatever else it holds an error or a second element.
    """
    wrapper = T.StructType([T.StructField("found", T.ArrayType(schema)), T.StructField("end", T.BooleanType())])
    whole = F.concat(F.lit('{"found":['), text, F.lit('],"end":true}'))
    parsed = F.from_json(whole, wrapper, {"allowSingleQuotes": "false"})
    return let(parsed, lambda p: F.when(p["end"] & (F.size(p["found"]) == 1), p["found"][0]))


def decode_bar(value: Column | str = "value", schema=S.LIVE_BAR_SCHEMA) -> Column:
    """Parse a message payload into a struct of the seven bar fields.

    Field names match exactly (case matters).  A field that is missing, null
    or of the wrong JSON kind comes back null on its own; a payload that is
    null, empty, not JSON (text after the object included) or not an object
    gives a null struct.  JSON numbers
    read as text for ``symbol`` (``7`` gives ``"7"``); the literals NaN and
    Infinity are accepted as prices.
    """
    v = F.col(value) if isinstance(value, str) else value
    return strict_json(v.cast("string"), schema)


def encode_bar(*fields: str) -> Column:
    """UTF-8 JSON of an object with the given bar fields, as message bytes."""
    names = list(fields) or S.RAW_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names])).cast("binary")


def _plain_number_text(raw: Column) -> Column:
    """JSON number text without exponent and with a digit after the point.

    ``raw`` is the number as Spark's JSON reader renders it: an integer keeps
    its digits, and other numbers may have an exponent (``1.0E7``).  Those are
    written again with the fewest digits that read back to the same 64-bit
    value, and the exponent becomes zeros, so 1e7 reads 10000000.0.
    The reader puts an infinite number, but not an infinity that was text already, in
    quotes; the number reads ``inf`` or ``-inf`` and the text stays.
    """

    def shortest(d: Column) -> Column:
        tries = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), d))
        return F.element_at(F.filter(tries, lambda t: t.try_cast("double") == d), 1)

    def plain(text: Column) -> Column:
        def part(i: int) -> Column:
            return F.regexp_extract(text, r"^(-?)(\d)\.?(\d*)e([+-]\d+)$", i)

        power, digits = part(4).try_cast("int"), F.concat(part(2), part(3))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
        padded = F.rpad(digits, F.greatest(power + 2, F.length(digits)), "0")
        large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.substring(padded, power + 2, F.length(padded)))
        return F.concat(part(1), F.when(power < 0, small).otherwise(large))

    return (
        F.when(raw.startswith('"-'), F.lit("-inf"))
        .when(raw.startswith('"'), F.lit("inf"))
        .when(raw.rlike("[0-9][eE]"), let(let(raw.try_cast("double"), shortest), plain))
        .otherwise(raw)
    )


def raw_close(value: Column | str = "value") -> Column:
    """The message's close as text, as the JSON reader renders it.

    Unlike a JSON path lookup, this reader accepts NaN and Infinity elsewhere
    in the message.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v.cast("string"), "close string")["close"]


def ticker_line(close_raw: Column | str = "close_raw") -> Column:
    """``[time] SYMBOL | Close: $close | Volume: 1,234,567`` for one message.

    ``close_raw`` is the close as :func:`raw_close` gives it; it is printed
    unrounded.  The volume is grouped by thousands with commas.
    """
    c = F.col(close_raw) if isinstance(close_raw, str) else close_raw
    return F.concat(
        F.lit("["),
        F.col("timestamp"),
        F.lit("] "),
        F.col("symbol"),
        F.lit(" | Close: $"),
        _plain_number_text(c),
        F.lit(" | Volume: "),
        F.format_number(F.col("volume"), 0),
    )
