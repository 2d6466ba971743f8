"""Judge page addresses by rules for hosts and by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: One of these terms is enough to reject an address.
STRICT_TERMS = ("casino", "escort", "hentai", "phishing", "porn", "spam", "viagra", "warez", "xxx")

#: Two different ones of these terms reject an address.
SOFT_TERMS = ("adult", "bet", "bonus", "cheap", "crack", "dating", "discount", "free", "gambling", "loan", "pills", "poker", "sex", "win")


def _judge(strict: tuple[str, ...], soft: tuple[str, ...], soft_limit: int):
    """Adds the number of different strict and soft terms and the vocabulary's verdict to (page_id, host, path, rule, verdict, address)."""
    weights = dict.fromkeys(soft, 1) | dict.fromkeys(strict, soft_limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ahocorasick.Automaton()
        for term in weights:
            terms.add_word(term, term)
        terms.make_automaton()
        for batch in batches:
            counts: tuple[list[int], list[int]] = ([], [])
            verdicts = []
            for address, verdict in zip(batch.column(5).to_pylist(), batch.column(4).to_pylist(), strict=True):
                found = set()
                for last, term in terms.iter(address) if weights else ():
                    first = last - len(term)
                    if not (first >= 0 and address[first].isalnum() or last + 1 < len(address) and address[last + 1].isalnum()):
                        found.add(term)
                for kind, number in zip((strict, soft), counts, strict=True):
                    number.append(len(found.intersection(kind)))
                rejected = sum(weights[term] for term in found) >= soft_limit
                verdicts.append(verdict or ("block" if rejected else "allow"))
            columns = [*batch.columns[:4], pa.array(verdicts, pa.string()), *(pa.array(n, pa.int32()) for n in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    return run


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = (),
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """(``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms``) for every row of ``pages``.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a host with the start of a path,
    like ``example.org/en/``.  A rule fits its host and all hosts below it; the
    longest rule that fits decides.  Addresses without one are judged by the terms in
    them: one strict term or ``soft_limit`` different soft ones reject, where a term
    counts only between characters that are neither letters nor digits.

    Hosts are lower-cased (A-Z) and end at ``/``, ``?`` or ``#``, paths at ``?`` or ``#``.
    A null address, or one without ``://``, has an empty host and path.  An address
    without terms, null included, is allowed.  Repeated rows are judged each; extra
    columns are ignored.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
        F.translate(url, UPPER, LOWER).alias("address"),
    )
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        host, _, start = text.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit("/" + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    rows = rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "address")
    page_id = rows.schema["page_id"].dataType.simpleString()
    schema = f"page_id {page_id}, host string, path string, rule string, verdict string, strict_terms int, soft_terms int"
    return rows.mapInArrow(_judge(strict, soft, soft_limit), schema)
