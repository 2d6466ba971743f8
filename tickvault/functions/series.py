"""Column expressions over intraday quote responses.

A good response body is a JSON object whose member ``Time Series (<interval>)``
maps bar time text to an object of numbered fields (``1. open`` ... ``5. volume``)
holding numeric text.  Everything here works on one response row at a time,
so parsing and validating a series never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.codec import strict_json
from tickvault.functions.plan import let

# Member names of one bar entry, in the order of the five bar fields.
FIELD_MEMBERS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space; and an integer with optional sign and no point.
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# A number that is a JSON value, and one after all that precedes it since the last: whole strings and other characters.
# The quantifiers never give back, so long bodies are read once.
NUMBER_VALUE = r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+(?:[,}\]]|$))"
NEXT_NUMBER = r'(?s)\G((?:[^"0-9-]|-(?![0-9])|"(?:[^"\\]|\\.)*+")*+)' + NUMBER_VALUE
# A code point that stands for no character, so that texts don't hold it.
MARK = "\ufdd0"


def series_key(interval: Column | str) -> Column:
    """Name of the series member for an interval: ``Time Series (1min)``."""
    i = F.lit(interval) if isinstance(interval, str) else interval
    return F.concat(F.lit("Time Series ("), i, F.lit(")"))


def _last_wins(m: Column) -> Column:
    """Rebuild a map from the last entry of each key, found by sorting the keys with their places."""

    def rebuilt(entries: Column) -> Column:
        places = F.array_sort(F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"))))

        def last(keys: Column) -> Column:
            kept = F.filter(keys, lambda k, i: (i + 1 == F.size(keys)) | (F.get(keys, i + 1)["key"] != k["key"]))
            return F.map_from_entries(F.transform(kept, lambda k: F.struct(k["key"], F.get(entries, k["at"])["value"])))

        return let(places, last)

    return let(F.map_entries(m), rebuilt)


def dedupe_map(m: Column) -> Column:
    """Rebuild a map that may hold a key twice so that the last occurrence wins.

    JSON parsing keeps repeated members in document order; a plain lookup
    would see the first.  Maps without repeats (the common case) pass through
    after an O(n) check.  ``m`` should be a column reference (or a lambda
    variable), not a parse.
    """
    has_repeats = F.size(F.array_distinct(F.map_keys(m))) < F.size(m)
    return F.when(has_repeats, _last_wins(m)).otherwise(m)


def has_numbers(body: Column) -> Column:
    """Whether a JSON text may hold numbers outside of strings."""
    return body.rlike(r"[:,\[]\s*+" + NUMBER_VALUE)


def numbers_as_text(body: Column) -> Column:
    """A JSON text whose numbers are marked strings, as the JSON reader would write 100.10 anew as 100.1."""
    return F.regexp_replace(body, NEXT_NUMBER, f'$1"{MARK}$2{MARK}"')


def without_marks(series: Column) -> Column:
    """A series read from :func:`numbers_as_text`, with each number as it stood in the body."""

    def plain(text: Column) -> Column:
        return F.regexp_replace(text, f'"?{MARK}([^{MARK}]*){MARK}"?', "$1")

    return F.transform_values(series, lambda k, entry: F.transform_values(entry, lambda name, text: plain(text)))


def top_members(body: Column) -> Column:
    """Top-level members of a JSON object body as text, or null when it is not an object."""
    return strict_json(body, T.MapType(T.StringType(), T.StringType()))


def raw_series(top: Column, interval: Column) -> Column:
    """The series object named for ``interval`` (its last occurrence), parsed, repeats kept.

    One entry that is not an object would make the reader drop the series, so such
    a series is read entry by entry, and that entry has no fields.
    """
    wanted = series_key(interval)
    series_text = F.try_element_at(F.filter(F.map_entries(top), lambda e: e["key"] == wanted), F.lit(-1))["value"]

    def parsed(text: Column) -> Column:
        each = F.transform_values(F.from_json(text, "map<string,string>"), lambda k, v: F.coalesce(F.from_json(v, "map<string,string>"), no_fields))
        return F.coalesce(F.from_json(text, "map<string,map<string,string>>"), each)

    no_fields = F.create_map().cast("map<string,string>")
    return let(series_text, parsed)


def clean_series(raw: Column) -> Column:
    """Series with repeated time keys and field names resolved to their last occurrence.

    Each time key maps to a map of member name to text; a JSON string loses
    its quotes (white space kept), any other value is its JSON text.
    """
    return F.transform_values(dedupe_map(raw), lambda k, v: dedupe_map(v))


def decimal_value(text: Column) -> Column:
    """A price text as the nearest 64-bit float, or null when it is not a finite decimal."""
    parsed = F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double")
    return let(parsed, lambda d: F.when(F.abs(d) < F.lit(float("inf")), d))


def integer_value(text: Column) -> Column:
    """A volume text as a 64-bit integer, or null (no point, no exponent, must fit)."""
    return F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("bigint")


def typed_entry(entry: Column) -> Column:
    """Struct of the five typed bar fields of one series entry; fields null when bad."""
    return F.struct(
        *[decimal_value(entry.getItem(FIELD_MEMBERS[f])).alias(f) for f in ("open", "high", "low", "close")],
        integer_value(entry.getItem(FIELD_MEMBERS["volume"])).alias("volume"),
    )


def typed_is_good(t: Column) -> Column:
    """True when all five typed fields are present."""
    return (
        t["open"].isNotNull()
        & t["high"].isNotNull()
        & t["low"].isNotNull()
        & t["close"].isNotNull()
        & t["volume"].isNotNull()
    )
