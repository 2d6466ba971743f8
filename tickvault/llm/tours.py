"""Places along a linked list that no single task could hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.storage import staged

#: A list of at most this many items is followed by one task.
SHORT = 1 << 15


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = {}
    for batch in batches:
        item, following, gap = (column.to_pylist() for column in batch.columns)
        steps |= dict(zip(item, zip(following, gap, strict=True), strict=True))
    item = next(iter(steps.keys() - {following for following, _ in steps.values()}), None)
    items, places, place = [], [], 0
    while item is not None:
        items.append(item)
        places.append(place)
        item, gap = steps[item]
        place += gap
    yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(places, pa.int64())], ["item", "place"])


def list_places(links: DataFrame, short: int = SHORT) -> DataFrame:
    """(``item``, ``place``) of every item of one linked list, counted from 0 at its head.

    ``links`` has ``item`` and ``next``, both whole numbers; ``next`` is null at the end.  In each
    round every item draws a coin.  An item with heads behind one with tails is taken out, which makes its
    predecessor's step longer; that shortens the list by a quarter.  What is left at last is followed by one
    task, and the items go back in reverse order, each behind its predecessor.
    All rounds together move about four times the list.
    """
    steps = staged(links.select("item", "next", F.lit(1).cast("long").alias("gap")), "steps")
    taken_out = []
    while steps.count() > short:
        seed = F.lit(len(taken_out))
        heads = F.xxhash64("item", seed) % 2 == 0
        before_heads = F.col("next").isNotNull() & (F.xxhash64("next", seed) % 2 == 0)
        tails = steps.where(~heads & before_heads).select(F.col("item").alias("before"), F.col("next").alias("item"), F.col("gap").alias("to"))
        joined = steps.where(heads).join(tails, "item", "left")
        spliced = joined.select(
            F.coalesce("before", "item").alias("item"),
            "next",
            (F.col("gap") + F.coalesce("to", F.lit(0))).alias("gap"),
            F.when(F.col("before").isNotNull(), F.struct("item", "to")).alias("out"),
        )
        untouched = steps.where(~heads & ~before_heads).withColumn("out", F.lit(None).cast("struct<item: bigint, to: bigint>"))
        shorter = staged(spliced.unionByName(untouched), "steps")
        taken_out.append(shorter.where("out is not null").select(F.col("item").alias("before"), "out.*"))
        steps = shorter.drop("out")
    places = staged(steps.coalesce(1).mapInArrow(_follow, "item long, place long"), "places")
    for out in reversed(taken_out):
        behind = out.join(places.withColumnRenamed("item", "before"), "before").select("item", (F.col("place") + F.col("to")).alias("place"))
        places = staged(places.union(behind), "places")
    return places
