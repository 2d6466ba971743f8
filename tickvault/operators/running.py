"""Running totals along long histories, without a task that gets a whole history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 14

#: How values of each kind of total combine, many and two at a time.
KINDS = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, F.greatest),
    "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b)),
}


def running(
    rows: DataFrame,
    at: str,
    totals: dict[str, tuple[str, str | Column]],
    group: tuple[str, ...] = (),
    block: int = BLOCK,
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Add running totals along the whole number ``at``, within each ``group``.

    ``totals`` gives each new column its kind and what it adds up; it is null until the first value.
    ``order`` names further columns that order rows with equal ``at``.  Totals are taken per ``block`` of ``at``
    first and carried from block to block, so no task gets more than a block of a group.
    """
    rows = rows.withColumn("_block", F.floor(F.col(at) / block))
    blocks = rows.groupBy(*group, "_block").agg(*(KINDS[kind][0](value).alias(f"_{name}") for name, (kind, value) in totals.items()))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*group, "_block", *(KINDS[kind][0](f"_{name}").over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items()))
    within = Window.partitionBy(*group, "_block").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, 0)

    def both(name: str, kind: str, value: str | Column) -> Column:
        before, here = F.col(f"_{name}"), KINDS[kind][0](value).over(within)
        return F.when(before.isNull(), here).when(here.isNull(), before).otherwise(KINDS[kind][1](before, here))

    added = rows.join(carried, [*group, "_block"]).withColumns({name: both(name, *total) for name, total in totals.items()})
    return added.drop("_block", *(f"_{name}" for name in totals))
