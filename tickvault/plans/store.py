"""Jobs on the stored bar tables: reads, lifecycle, merge and replication.

Jobs that write start from the landed tables: the primary table is loaded from
``bar_store`` and the replica from ``replica_store`` into a fresh workspace of
the run, then the job runs against those tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault import session as W
from tickvault.functions.arithmetic import storage_price
from tickvault.operators import fold, live, merge, reports, spellings
from tickvault.plans.sql_parts import BARS, DECODED_CTE, merged_sql
from tickvault.sources import tables
from tickvault.sources.bar_table import BarTable
from tickvault.sources.layout import read_by_symbol_and_time, write_by_symbol_and_time
from tickvault.sources.repair import ReplicaRepair

PRIMARY = "primary_bars"
REPLICA = "replica_bars"


def open_table(spark: SparkSession, ws: W.Workspace, name: str) -> BarTable:
    return BarTable(spark, ws.table(name), ws.sub("stage"))


def primary_from_store(spark: SparkSession, ws: W.Workspace, folder: str) -> BarTable:
    """The primary table of a workspace, loaded with the landed ``bar_store``."""
    t = open_table(spark, ws, PRIMARY)
    t.load(tables.read_stored(spark, folder, tables.PRIMARY))
    return t


def replica_from_store(spark: SparkSession, ws: W.Workspace, folder: str) -> BarTable:
    """The replica table of a workspace, loaded with the landed ``replica_store``."""
    t = open_table(spark, ws, REPLICA)
    t.load(tables.read_stored(spark, folder, tables.REPLICA))
    return t


# -- reads ---------------------------------------------------------------------


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's stored bar with the greatest time text."""
    return reports.latest_per_symbol(tables.read_stored(spark, folder).select(*S.BUSINESS))


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored in the primary table."""
    return reports.record_count(tables.read_table(spark, folder, tables.PRIMARY).select("id"))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored bar's eleven business columns."""
    return reports.table_scan(tables.read_stored(spark, folder))


def export_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The primary table in time-text order, with its position."""
    return reports.export_sorted(tables.read_stored(spark, folder))


def bars_by_symbol_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """The primary table in 64 files from which one symbol or one hour is read by few, with each row's file."""
    path = W.new_workspace(spark, "layout").sub("bars")
    write_by_symbol_and_time(tables.read_stored(spark, folder), path)
    return read_by_symbol_and_time(spark, path)


# -- lifecycle -----------------------------------------------------------------


def primary_table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the primary table only if missing; here it exists, holding bar_store."""
    ws = W.new_workspace(spark, "primary-create")
    t = primary_from_store(spark, ws, folder)
    t.create()
    return t.read()


def replica_table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the replica only if missing; here it exists, holding replica_store."""
    ws = W.new_workspace(spark, "replica-create")
    t = replica_from_store(spark, ws, folder)
    t.create()
    return t.read()


def primary_table_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the primary table (twice in a row), then create it: it reads empty."""
    ws = W.new_workspace(spark, "primary-reset")
    t = primary_from_store(spark, ws, folder)
    t.drop()
    t.drop()
    t.create()
    return t.read()


# -- merge ---------------------------------------------------------------------


def live_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic as one folded live batch."""
    return W.checkpointed(fold.fold_revisions(live.accepted_bars(tables.read_topic(spark, folder)), count_as=None))


def _merged_with_status(spark: SparkSession, folder: str) -> tuple[BarTable, DataFrame]:
    ws = W.new_workspace(spark, "merge")
    t = primary_from_store(spark, ws, folder)
    result = t.upsert(live_batch(spark, folder), writer="merge", batch="all", keep_stage=True)
    table = t.read()
    if result.stage is None:
        return t, table.withColumn("status", F.lit(merge.STORED))
    touched = t.read_stage(result.stage).select(*S.STORED, "status")
    others = spark.table(t.name).where(~F.col("bar_hour").isin(result.partitions)).select(*S.STORED, F.lit(merge.STORED).alias("status"))
    return t, touched.unionByName(others)


def merge_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the folded topic into the primary table; every key with its status."""
    return _merged_with_status(spark, folder)[1]


def row_identity(spark: SparkSession, folder: str) -> DataFrame:
    """The id of every key of the merged primary table."""
    return _merged_with_status(spark, folder)[1].select(*S.KEY, "id")


# -- replication ---------------------------------------------------------------


def sync_batch(primary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Primary rows as a replication batch: (accepted business rows, all rows flagged)."""
    flagged = primary.select(*S.BUSINESS).withColumn("reason", live.rejection_reason())
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged


def replicate(primary: DataFrame, replica: BarTable, writer: str = "sync", changed_since=None) -> int:
    """Upsert every primary row into the replica, one way, deleting nothing.

    Keys only in the replica keep their rows, keys in both keep the replica's
    id, open, high and low.  Returns the rows synced.  With ``changed_since``
    (a timestamp) only rows stamped after it, or never stamped, are synced:
    the upsert is idempotent, so a row that has not changed since the last
    sync would write nothing new, and only the partitions of changed rows are
    rewritten.
    """
    if changed_since is not None:
        stamp = F.col("processed_at")
        primary = primary.where(stamp.isNull() | (stamp > F.lit(changed_since).cast("timestamp_ntz")))
    accepted, _ = sync_batch(primary)
    result = replica.upsert(accepted, writer=writer, batch="all")
    return result.inserted + result.updated


def sync_and_report(spark: SparkSession, ws: W.Workspace, primary: DataFrame, replica: BarTable) -> DataFrame:
    """Sync ``primary`` into ``replica`` and record rows found, rows synced and the final count.

    The three values are reported, not compared; the report is also written
    to the workspace.
    """
    found = primary.count()
    synced = replicate(primary, replica)
    final = replica.read().count()
    report = spark.createDataFrame(
        [(found, synced, final)], "rows_found long, rows_synced long, replica_count long"
    )
    report.write.parquet(ws.sub("sync_report"))
    return report


def replica_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after upserting the whole primary table into it."""
    ws = W.new_workspace(spark, "replica-sync")
    replica = replica_from_store(spark, ws, folder)
    sync_and_report(spark, ws, tables.read_stored(spark, folder), replica)
    return replica.business()


def replica_sync_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows found in the primary, rows synced and the replica's final count."""
    ws = W.new_workspace(spark, "replica-sync-report")
    replica = replica_from_store(spark, ws, folder)
    return sync_and_report(spark, ws, tables.read_stored(spark, folder), replica)


def replica_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on one side only and keys whose values differ between primary and replica."""
    return reports.replica_diff(
        tables.read_stored(spark, folder, tables.PRIMARY), tables.read_stored(spark, folder, tables.REPLICA)
    )


def primary_after_topic(spark: SparkSession, ws: W.Workspace, folder: str) -> BarTable:
    """The primary table of a workspace after the whole topic was applied to it."""
    primary = primary_from_store(spark, ws, folder)
    primary.upsert(live_batch(spark, folder), writer="ingest", batch="all")
    return primary


def ingest_and_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole topic to the primary table, then sync it into the replica."""
    ws = W.new_workspace(spark, "ingest-replicate")
    primary = primary_after_topic(spark, ws, folder)
    replica = replica_from_store(spark, ws, folder)
    replicate(primary.read(), replica)
    return replica.business()


def replica_repair(spark: SparkSession, folder: str) -> DataFrame:
    """What an ingest changed, written to a replica that was in sync before it; the written rows."""
    ws = W.new_workspace(spark, "replica-repair")
    primary, replica = primary_from_store(spark, ws, folder), replica_from_store(spark, ws, folder)
    replicate(primary.read(), replica)
    repair = ReplicaRepair(primary, replica, ws.sub("ledger"))
    repair.agree()
    primary.upsert(live_batch(spark, folder), writer="ingest", batch="all")
    return repair.run()


def unify_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """The primary table, after the topic, with misspelt symbols brought back to their plain form."""
    ws = W.new_workspace(spark, "unify")
    return spellings.unify_symbols(primary_after_topic(spark, ws, folder), ws.sub("replaced"))


# -- single record ---------------------------------------------------------------


def upsert_one(table: BarTable, record: dict, stamp=None) -> bool:
    """Write one enriched bar (eleven business columns) under the partial-update rule.

    Returns False, changing nothing, when a required value is missing, the
    symbol or time text is too long, or a price breaks the 4-place limit;
    True once the row is written (inserted or updated, ``processed_at``
    stamped).  A single record is a batch of one.
    """
    values = [None if v is None else float(v) if c in _PRICE_COLUMNS else v for c, v in ((c, record.get(c)) for c in S.BUSINESS)]
    row = table.spark.createDataFrame([tuple(values)], _RECORD_SCHEMA)
    required = F.lit(True)
    for c in S.RAW_FIELDS:
        required = required & F.col(c).isNotNull()
    fits = F.lit(True)
    for c in _PRICE_COLUMNS:
        fits = fits & (F.col(c).isNull() | storage_price(c).isNotNull())
    flagged = row.withColumn("reason", F.when(~required | ~fits, F.lit("refused")).otherwise(live.rejection_reason()))
    ok = flagged.where(F.col("reason").isNull())
    ok = ok.select(*(storage_price(c).alias(c) if c in _PRICE_COLUMNS else F.col(c) for c in S.BUSINESS))
    if ok.isEmpty():
        return False
    table.upsert(ok, writer="single", batch=uuid.uuid4().hex, stamp=stamp)
    return True


_PRICE_COLUMNS = [f.name for f in S.STORED_SCHEMA.fields if f.dataType == S.PRICE_TYPE]
_RECORD_SCHEMA = ", ".join(
    f"{f.name} {'double' if f.name in _PRICE_COLUMNS else f.dataType.simpleString()}"
    for f in S.STORED_SCHEMA.fields
    if f.name in S.BUSINESS
)


# -- reference SQL -------------------------------------------------------------
# Independent statements of what the stored-table jobs return, for DuckDB over
# the landed tables registered as views under their names.

_STORED_COLS = "id, " + BARS + ", processed_at"
_PRIMARY_AFTER_TOPIC = merged_sql(f"SELECT {BARS} FROM bar_store", f"SELECT {BARS} FROM folded")
_REPLICA_AFTER_SYNC = merged_sql(f"SELECT {BARS} FROM replica_store", f"SELECT {BARS} FROM bar_store")

LATEST_STORED_BARS_SQL = f"""SELECT {BARS} FROM bar_store
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) = 1"""

RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM bar_store"

STORED_BUSINESS_SQL = f"SELECT {BARS} FROM bar_store"

PRIMARY_AS_CREATED_SQL = f"SELECT {_STORED_COLS} FROM bar_store"

REPLICA_AS_CREATED_SQL = f"SELECT {_STORED_COLS} FROM replica_store"

EMPTY_TABLE_SQL = f"SELECT {_STORED_COLS} FROM bar_store WHERE false"

REPLICA_DIFF_SQL = """
SELECT coalesce(p.symbol, r.symbol) AS symbol, coalesce(p.timestamp, r.timestamp) AS timestamp,
  CASE WHEN r.symbol IS NULL THEN 'primary_only' WHEN p.symbol IS NULL THEN 'replica_only'
       WHEN d.n > 0 THEN 'different' ELSE 'same' END AS status,
  CASE WHEN p.symbol IS NOT NULL AND r.symbol IS NOT NULL THEN d.n::INTEGER END AS differing
FROM bar_store p FULL OUTER JOIN replica_store r ON p.symbol = r.symbol AND p.timestamp = r.timestamp,
LATERAL (SELECT (p.open IS DISTINCT FROM r.open)::INT + (p.high IS DISTINCT FROM r.high)::INT
   + (p.low IS DISTINCT FROM r.low)::INT + (p.close IS DISTINCT FROM r.close)::INT
   + (p.volume IS DISTINCT FROM r.volume)::INT + (p.price_change IS DISTINCT FROM r.price_change)::INT
   + (p.movement IS DISTINCT FROM r.movement)::INT + (p.price_range IS DISTINCT FROM r.price_range)::INT
   + (p.volume_category IS DISTINCT FROM r.volume_category)::INT AS n) d"""

REPLICA_AFTER_SYNC_SQL = _REPLICA_AFTER_SYNC

REPLICA_SYNC_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM bar_store) AS rows_found,
       (SELECT count(*) FROM bar_store) AS rows_synced,
       (SELECT count(*) FROM ({_REPLICA_AFTER_SYNC})) AS replica_count"""

PRIMARY_AFTER_TOPIC_SQL = f"WITH {DECODED_CTE} {_PRIMARY_AFTER_TOPIC}"

_PLAIN_SYMBOL = f"""translate(trim(translate(symbol, '{spellings.FULL_WIDTH}', '{spellings.ASCII.replace("'", "''")}'), ' ' || chr(9) || chr(10) || chr(13)),
  'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

UNIFIED_SYMBOLS_SQL = f"""WITH {DECODED_CTE}, spelt AS (SELECT *, {_PLAIN_SYMBOL} AS plain FROM ({_PRIMARY_AFTER_TOPIC}))
SELECT plain AS symbol, * EXCLUDE (symbol, plain), count(*) OVER (PARTITION BY plain, timestamp) AS spellings
FROM spelt QUALIFY row_number() OVER (PARTITION BY plain, timestamp ORDER BY symbol <> plain, symbol) = 1"""

PRIMARY_COUNT_AFTER_TOPIC_SQL = f"WITH {DECODED_CTE} SELECT count(*) AS record_count FROM ({_PRIMARY_AFTER_TOPIC})"

LATEST_AFTER_TOPIC_SQL = f"""WITH {DECODED_CTE} SELECT * FROM ({_PRIMARY_AFTER_TOPIC})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) = 1"""

REPLICA_AFTER_INGEST_SQL = f"""WITH {DECODED_CTE}
{merged_sql(f"SELECT {BARS} FROM replica_store", _PRIMARY_AFTER_TOPIC)}"""

_SAME_VALUES = " AND ".join(f"p.{c} IS NOT DISTINCT FROM r.{c}" for c in S.LAST_WRITE)

REPLICA_REPAIR_SQL = f"""WITH {DECODED_CTE}, p AS ({_PRIMARY_AFTER_TOPIC}), r AS ({_REPLICA_AFTER_SYNC})
SELECT p.symbol, p.timestamp, {", ".join(f"CASE WHEN r.symbol IS NULL THEN p.{c} ELSE r.{c} END AS {c}" for c in S.FIRST_WRITE)},
  {", ".join(f"p.{c}" for c in S.LAST_WRITE)}, CASE WHEN r.symbol IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM p LEFT JOIN r ON p.symbol = r.symbol AND p.timestamp = r.timestamp WHERE r.symbol IS NULL OR NOT ({_SAME_VALUES})"""
