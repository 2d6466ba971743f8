"""Folding several writes of one key into their net effect.

The table's upsert rule keeps ``open``, ``high`` and ``low`` from the first
accepted write of a key and takes every other column from the last one.  The
fold states that rule as an aggregation ordered by an explicit arrival column,
so it needs no ordered loop: ``min_by``/``max_by`` are partial aggregates, so a
hot key is combined map-side before the shuffle and never lands whole in one
task.

The two text labels are carried through the aggregation as small integer
codes.  With only fixed-width buffers Spark runs a hash aggregate; a text
buffer would force a sort-based aggregate that sorts every row on both sides
of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault import schemas as S

# Label vocabularies of the derived text columns, as enrichment writes them.
LABELS = {
    "movement": ["UP", "DOWN", "FLAT"],
    "volume_category": ["HIGH", "MEDIUM", "LOW"],
}


def _encode(column: str, labels: list[str]) -> Column:
    c = F.col(column)
    code = F.when(c.isNull(), F.lit(None))
    for i, label in enumerate(labels):
        code = code.when(c == label, F.lit(i))
    unknown = F.raise_error(F.concat(F.lit(f"unexpected {column} label: "), c))
    return code.otherwise(unknown).cast("tinyint")


def _decode(column: str, labels: list[str]) -> Column:
    c = F.col(column)
    text = F.when(c.isNull(), F.lit(None).cast("string"))
    for i, label in enumerate(labels):
        text = text.when(c == i, F.lit(label))
    return text


def fold_revisions(bars: DataFrame, order: str | Column = "seq", count_as: str | None = "writes", trace: tuple[str, ...] = ()) -> DataFrame:
    """Net effect per key of accepted bars written in ``order`` to an empty table.

    ``order`` must be unique within a key.  First-write columns come from the
    smallest ``order``, last-write columns from the largest, nulls included.
    ``count_as`` names the column counting the writes of each key, and ``trace`` the two columns
    for its smallest and largest ``order``, if wanted.
    """
    o = F.col(order) if isinstance(order, str) else order
    coded = bars.withColumns({c: _encode(c, labels) for c, labels in LABELS.items()})
    aggs = [F.min_by(F.col(c), o).alias(c) for c in S.FIRST_WRITE]
    aggs += [F.max_by(F.col(c), o).alias(c) for c in S.LAST_WRITE]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [bound(o).alias(name) for name, bound in zip(trace, (F.min, F.max), strict=False)]
    folded = coded.groupBy(*S.KEY).agg(*aggs)
    folded = folded.withColumns({c: _decode(c, labels) for c, labels in LABELS.items()})
    cols = S.BUSINESS + ([count_as] if count_as else []) + list(trace)
    return folded.select(*cols)
