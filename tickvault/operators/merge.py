"""The partial upsert of a keyed bar table, stated on whole tables.

Stored and incoming rows meet in one full outer join on the key.  Each side is
unique per key (the table by its key, the batch because it is folded first),
so the join has no fan-out and a hot symbol is spread over partitions by the
whole key's hash.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault import schemas as S

STORED = "stored"
INSERTED = "inserted"
UPDATED = "updated"

# New ids are spread over this many buckets of the key's hash and numbered
# densely inside each bucket, so numbering needs no global sort.
ID_BUCKETS = 1 << 16


def run_stamp(at: dt.datetime | None = None) -> Column:
    """Processing time of a run as a TIMESTAMP_NTZ literal (UTC wall clock)."""
    t = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(t).cast("timestamp_ntz")


def merge_bars(
    stored: DataFrame,
    batch: DataFrame,
    stamp: Column | None = None,
    status: bool = True,
) -> DataFrame:
    """Upsert a folded ``batch`` into ``stored`` rows under the partial-update rule.

    A key only in ``stored`` keeps its row (status ``stored``); a key only in the
    batch is inserted (``inserted``, with the batch's id, see :func:`assign_ids`); a key
    in both keeps its id, open, high and low and takes every other business
    column from the batch, nulls included (``updated``).  Presence is tested by
    a flag, never by ``coalesce``, so an incoming null overwrites.
    """
    stamp = stamp if stamp is not None else run_stamp()
    s = stored.select(*S.STORED).withColumn("_in_s", F.lit(True)).alias("s")
    new_id = F.col("id") if "id" in batch.columns else F.lit(None).cast("long").alias("id")
    b = batch.select(new_id, *S.BUSINESS).withColumn("_in_b", F.lit(True)).alias("b")
    joined = s.join(b, on=S.KEY, how="full_outer")
    in_s = F.col("s._in_s").isNotNull()
    in_b = F.col("b._in_b").isNotNull()
    cols = [F.when(in_s, F.col("s.id")).otherwise(F.col("b.id")).alias("id"), F.col("symbol"), F.col("timestamp")]
    for c in S.FIRST_WRITE:
        cols.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    for c in S.LAST_WRITE:
        cols.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    cols.append(F.when(in_b, stamp).otherwise(F.col("s.processed_at")).alias("processed_at"))
    if status:
        cols.append(
            F.when(in_s & in_b, F.lit(UPDATED)).when(in_s, F.lit(STORED)).otherwise(F.lit(INSERTED)).alias("status")
        )
    out = joined.select(*cols)
    ordered = S.STORED + (["status"] if status else [])
    return out.select(*ordered)


def merge_traced(stored: DataFrame, batch: DataFrame, stamp: Column) -> DataFrame:
    """Upsert a folded, traced ``batch`` into ``stored`` rows by the order in which messages arrived.

    Either side may hold the earlier first write and the later last write of a key, so
    batches can be merged in any order, and more than once, with the same result.
    Stored rows that no message wrote come before all messages.
    """
    s = stored.withColumn("_in_s", F.lit(True)).alias("s")
    b = batch.select("id", *S.BUSINESS, "first_write", "last_write").withColumn("_in_b", F.lit(True)).alias("b")
    in_s, in_b = F.col("s._in_s").isNotNull(), F.col("b._in_b").isNotNull()
    starts = ~in_s | F.coalesce(F.col("b.first_write") < F.col("s.first_write"), F.lit(False))
    ends = in_b & F.coalesce(F.col("b.last_write") >= F.col("s.last_write"), F.lit(True))
    side = {c: ~in_s for c in ["id"]} | {c: starts for c in [*S.FIRST_WRITE, "first_write"]} | {c: ends for c in [*S.LAST_WRITE, "last_write"]}
    columns = {c: F.when(from_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")) for c, from_batch in side.items()}
    columns["processed_at"] = F.when(in_b, stamp).otherwise(F.col("s.processed_at"))
    status = F.when(in_s & in_b, F.lit(UPDATED)).when(in_s, F.lit(STORED)).otherwise(F.lit(INSERTED))
    joined = s.join(b, on=S.KEY, how="full_outer")
    return joined.select(*[columns.get(c, F.col(c)).alias(c) for c in stored.columns], status.alias("status"))


def assign_ids(batch: DataFrame, base: Column | int, buckets: int = ID_BUCKETS) -> DataFrame:
    """Give each row of a folded batch an id above ``base``, for keys that turn out to be new.

    A key lands in bucket ``b`` of its hash and gets rank ``r`` within the bucket
    (by key text), giving ``base + 1 + r * buckets + b``.  The pair ``(r, b)`` is
    unique, so ids are unique and all exceed ``base`` (the largest id in use).
    Keys that are stored already keep their ids and leave gaps, which do no harm.
    Numbering before the merge needs the batch alone and spreads over its buckets.
    """
    base_col = F.lit(base) if isinstance(base, int) else base
    bucket = F.pmod(F.xxhash64(*S.KEY), F.lit(buckets))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*S.KEY)) - 1
    numbered = batch.withColumn("_bucket", bucket)
    return numbered.withColumn("id", base_col + 1 + rank * F.lit(buckets) + F.col("_bucket")).drop("_bucket")
