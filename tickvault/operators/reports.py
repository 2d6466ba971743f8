"""Reads and reports over stored bars, topics and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickvault import schemas as S

COMPARED = [c for c in S.BUSINESS if c not in S.KEY]


def latest_per_symbol(bars: DataFrame, columns: list[str] = S.BUSINESS) -> DataFrame:
    """Each symbol's row with the greatest time text (code point order).

    ``max_by`` is a partial aggregate: every map task keeps one candidate per
    symbol before the shuffle, so a symbol holding most of the rows costs no
    more than any other.
    """
    rest = [c for c in columns if c != "symbol"]
    best = bars.groupBy("symbol").agg(F.max_by(F.struct(*rest), F.col("timestamp")).alias("_row"))
    return best.select("symbol", *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*columns)


def record_count(bars: DataFrame) -> DataFrame:
    return bars.agg(F.count(F.lit(1)).alias("record_count"))


def table_scan(stored: DataFrame) -> DataFrame:
    """The eleven business columns of every stored row."""
    return stored.select(*S.BUSINESS)


def with_positions(df: DataFrame, order: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based position following ``order`` without a one-task sort.

    Rows are range-partitioned and sorted on ``order`` (the sampled bounds
    split even a hot value across tasks), each row gets its partition and its
    index within it, and partition sizes turn into offsets through a table
    with one row per partition, which is the only thing broadcast.  The tagged
    rows are checkpointed to the shared folder first: partition numbering must
    be the same for the sizes and for the rows they are added to, and a
    re-planned or recomputed shuffle would not guarantee that.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    pos = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1
    return joined.withColumn(name, pos.cast("long")).drop("_mid", "_part", "_idx", "_off")


def export_sorted(stored: DataFrame) -> DataFrame:
    """Stored business columns with ``position`` ascending in time text."""
    return with_positions(table_scan(stored), ["timestamp", "symbol"])


def replica_diff(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Where the replica differs from the primary, per key of either side.

    Decimals compare by value and a null equals only a null.
    """
    p = primary.select(*S.BUSINESS).withColumn("_p", F.lit(True)).alias("p")
    r = replica.select(*S.BUSINESS).withColumn("_r", F.lit(True)).alias("r")
    j = p.join(r, S.KEY, "full_outer")
    in_p = F.col("p._p").isNotNull()
    in_r = F.col("r._r").isNotNull()
    differing = sum((~F.col(f"p.{c}").eqNullSafe(F.col(f"r.{c}"))).cast("int") for c in COMPARED)
    status = (
        F.when(in_p & ~in_r, F.lit("primary_only"))
        .when(in_r & ~in_p, F.lit("replica_only"))
        .when(differing > 0, F.lit("different"))
        .otherwise(F.lit("same"))
    )
    return j.select(
        "symbol",
        "timestamp",
        status.alias("status"),
        F.when(in_p & in_r, differing).cast("int").alias("differing"),
    )


def live_coverage(history_keys: DataFrame, live_keys: DataFrame) -> DataFrame:
    """Per symbol with history: history bars, how many the live feed also had, and the share."""
    h = history_keys.select(*S.KEY).distinct()
    lk = live_keys.select(*S.KEY).distinct().withColumn("_live", F.lit(1))
    j = h.join(lk, S.KEY, "left")
    agg = j.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("history_bars"),
        F.count("_live").alias("live_bars"),
    )
    return agg.withColumn("live_share", F.col("live_bars") / F.col("history_bars"))


def approx_distinct_keys(bars: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct keys, one row; the keys themselves never shuffle.

    Each task builds a DataSketches HLL sketch of the key hash (2^16 buckets,
    about 32 KB, relative standard error about 0.4%) and only the sketches are
    merged, so the estimate stays well inside 2% of the exact count.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*S.KEY), lg_config_k)
    return bars.agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


def quarantine_by_reason(staged: DataFrame) -> DataFrame:
    """Quarantined topic messages per decoded symbol (null when unreadable) and reason."""
    lost = staged.where(F.col("stage") != "accepted")
    return lost.groupBy(F.col("symbol"), F.col("stage").alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


def revision_summary(accepted: DataFrame) -> DataFrame:
    """Per symbol: accepted messages, distinct bars, resends and revisions.

    A resend repeats an earlier accepted payload of its key byte for byte; a
    revision is each further distinct payload of a key after its first.  Both
    steps aggregate partially before their shuffles.
    """
    per_payload = accepted.groupBy(*S.KEY, "value").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_payload.groupBy(*S.KEY).agg(
        F.sum("_n").alias("_writes"),
        F.count(F.lit(1)).alias("_payloads"),
    )
    return per_key.groupBy("symbol").agg(
        F.sum("_writes").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.col("_writes") - F.col("_payloads")).cast("long").alias("resends"),
        F.sum(F.col("_payloads") - 1).cast("long").alias("revisions"),
    )
