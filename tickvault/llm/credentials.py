"""Credentials left in texts: clear ones by their form, weak ones by the parts that stand beside them.

A name such as ``user=build`` or a bare run of letters and digits gives nothing away on
its own.  Only an identifier and a secret close together in one scope make a credential,
and only such a pair makes an address beside it worth reporting.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans that are reported wherever they stand, then those that need a complement.
CLEAR_KINDS = ("assign", "access", "hex")
KINDS = (*CLEAR_KINDS, "user", "secret", "endpoint")
IDENTIFIERS = ("access", "user")
SECRETS = ("assign", "hex", "secret")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
USER = re.compile(
    r"""\b(?:user(?:_?name)?|login|account|client_?id|(?:access_?)?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""", re.ASCII | re.IGNORECASE
)
#: A run of 20 characters and more that mixes capitals, small letters and digits.
SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{3,}(?::[0-9]+)?""")
#: Scopes end at blank lines.
SCOPE_END = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, str]


def _clear(text: str) -> list[Span]:
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def _fresh(pattern: re.Pattern, text: str, kind: str, taken: list[Span]) -> list[Span]:
    """Matches that overlap none of the sorted spans ``taken``, which may nest but are few."""
    reach, ends = 0, []
    for span in taken:
        ends.append(reach := max(reach, span[1]))
    starts = [span[0] for span in taken]
    found = []
    for match in pattern.finditer(text):
        before = bisect_right(starts, match.end() - 1)
        if not before or ends[before - 1] <= match.start():
            found.append((*match.span(), kind))
    return found


def _beside(parts: list[Span], others: list[Span], scopes: list[int], reach: int) -> dict[Span, Span]:
    """Interval join: for each part, the nearest of ``others`` that begins in its scope and within ``reach``.

    Both lists are sorted.  Scopes and reaches are intervals around the part, so
    if the neighbours on both sides lie outside, all others do.
    """
    starts = [other[0] for other in others]
    joined = {}
    for part in parts:
        at = bisect_right(starts, part[0])
        near = [o for o in others[max(at - 1, 0) : at + 1] if abs(o[0] - part[0]) <= reach]
        near = [o for o in near if bisect_right(scopes, o[0]) == bisect_right(scopes, part[0])]
        if near:
            joined[part] = min(near, key=lambda o: (abs(o[0] - part[0]), o[0]))
    return joined


def credential_spans(text: str, reach: int = 400) -> list[tuple[Span, int | None]]:
    """Spans of ``text`` in order, each with the start of the identifier that it belongs to, if any."""
    clear = sorted(_clear(text))
    users = _fresh(USER, text, "user", clear)
    identifiers = sorted([s for s in clear if s[2] in IDENTIFIERS] + users)
    spans, owners = clear, {}
    if identifiers:
        scopes = [m.end() for m in SCOPE_END.finditer(text)]
        bare = _fresh(SECRET, text, "secret", sorted(clear + users))
        secrets = sorted([s for s in clear if s[2] in SECRETS] + bare)
        owned = _beside(secrets, identifiers, scopes, reach)
        answered = _beside(identifiers, secrets, scopes, reach)
        pairs = sorted(answered)
        owners = {s: i[0] for s, i in owned.items()} | {i: i[0] for i in pairs}
        if pairs:
            placed = _beside(_fresh(ENDPOINT, text, "endpoint", clear), pairs, scopes, reach)
            owners |= {e: i[0] for e, i in placed.items()}
        spans = set(clear) | owners.keys()
    return [(s, owners.get(s)) for s in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("owner", pa.int64())]))


def _scan(reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end, "owner": owner} for (start, end, kind), owner in credential_spans(text.as_py(), reach)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS)], ["doc_id", "spans"])

    return run


def find_credentials(docs: DataFrame, reach: int = 400) -> DataFrame:
    """(``doc_id``, ``spans``) for every row of ``docs``: what its whole ``text`` gives away.

    ``spans`` are sorted by start, then kind; starts and ends count characters, ends excluded.
    Assigned passwords and tokens (``assign``), access keys (``access``) and long hexadecimal
    strings (``hex``) are always reported.  Names of users (``user``) and bare random strings (``secret``)
    are reported if the one has the other kind of part within ``reach`` characters and no blank
    line between them; addresses (``endpoint``) if such a pair is near.  ``owner`` is the start of the identifier that
    a span belongs to, and null for a clear span that stands alone.

    Null and empty texts have no spans.  Repeated rows give equal rows; extra columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scan(reach), f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, owner: bigint>>")
