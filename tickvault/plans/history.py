"""Jobs over landed quote responses: history typing, backfill and reports.

The backfill computes its batch once, folds it per key in request order and
merges it into each target on its own, so one failing target never blocks the
other.  All symbols are handled by one distributed plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas as S
from tickvault import session as W
from tickvault.operators import fold, live, reports, responses
from tickvault.plans import store
from tickvault.plans.sql_parts import BARS, DECODED_CTE, SERIES_CTE, merged_sql
from tickvault.sources import tables
from tickvault.sources.bar_table import BarTable

INTERVAL = responses.DEFAULT_INTERVAL


def watchlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose requested symbol is on the watchlist (exact text)."""
    return tracked_responses(spark, folder).select("response_id", "symbol", "bar_interval")


def tracked_responses(spark: SparkSession, folder: str) -> DataFrame:
    resp = tables.read_responses(spark, folder)
    return restrict_to_watchlist(resp, tables.read_watchlist(spark, folder))


def restrict_to_watchlist(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose ``symbol`` equals a watchlist symbol; repeats in the list do not repeat rows."""
    symbols = watchlist.select("symbol").distinct()
    return rows.join(symbols, "symbol", "left_semi")


def response_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed response with its bar series for the requested interval."""
    return responses.response_scan(tables.read_responses(spark, folder))


def response_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Usable responses for the 1min interval, with their bar count."""
    return responses.usable_responses(tables.read_responses(spark, folder), INTERVAL).select(
        "response_id", "symbol", F.col("n_bars").cast("int").alias("n_bars")
    )


def response_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What happened to every landed response."""
    return responses.response_audit(tables.read_responses(spark, folder), INTERVAL)


def newest_in_response(spark: SparkSession, folder: str) -> DataFrame:
    """The typed newest bar of each usable response."""
    return responses.newest_in_response(responses.usable_responses(tables.read_responses(spark, folder)))


def flatten_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bar entry of each usable response, fields as text."""
    return responses.flatten_series(responses.usable_responses(tables.read_responses(spark, folder)))


def type_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed history bars of all-good responses."""
    return responses.type_bars(responses.usable_responses(tables.read_responses(spark, folder)))


def history_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Typed history bars with their position, oldest first, per response."""
    return responses.history_sorted(responses.usable_responses(tables.read_responses(spark, folder)))


def enrich_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Typed history bars with the four derived fields in backfill arithmetic."""
    return responses.add_backfill_fields(type_bars(spark, folder))


def path_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """History bars where the live and backfill arithmetic disagree."""
    return responses.path_disagreement(type_bars(spark, folder))


def tracked_history(responses_df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Backfill-enriched bars of tracked, usable, all-good responses."""
    tracked = restrict_to_watchlist(responses_df, watchlist)
    typed = responses.type_bars(responses.usable_responses(tracked))
    return responses.add_backfill_fields(typed)


def live_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked symbol, how many backfilled bars the live feed also delivered."""
    resp = tables.read_responses(spark, folder)
    history = responses.type_bars(responses.usable_responses(restrict_to_watchlist(resp, tables.read_watchlist(spark, folder))))
    live_keys = live.accepted_bars(tables.read_topic(spark, folder))
    return reports.live_coverage(history, live_keys)


# -- backfill ------------------------------------------------------------------


@dataclass
class BackfillResult:
    """Per-target outcome of one backfill run."""

    written: dict = field(default_factory=dict)
    errors: dict = field(default_factory=dict)


def backfill_batch(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conformed rows, folded accepted batch) of backfill-enriched history.

    Rows are written in order of response id, then time text; a key occurs at
    most once per response, so the response id orders the writes of a key.  The batch is
    checkpointed, so it is folded once however many tables it goes to.
    """
    conformed = W.checkpointed(responses.conform_backfill(history))
    accepted = conformed.where("accepted").drop("accepted", "reason")
    folded = fold.fold_revisions(accepted, order="response_id", count_as=None)
    return conformed, W.checkpointed(folded)


def backfill_into(
    folded: DataFrame,
    targets: dict[str, BarTable],
    writer: str,
    batch: str = "all",
    on_staged=None,
) -> BackfillResult:
    """Merge one folded batch into every target, each on its own.

    Every target is tried; failures are collected per target rather than
    stopping the rest.  The caller decides whether to raise.
    """
    result = BackfillResult()
    for name, table in targets.items():
        try:
            table.upsert(folded, writer=f"{writer}-{name}", batch=batch, on_staged=on_staged)
            result.written[name] = True
        except Exception as e:  # each target succeeds or fails alone
            result.errors[name] = e
    return result


def run_backfill(
    spark: SparkSession,
    folder: str,
    targets: dict[str, BarTable],
    writer: str = "backfill",
    on_staged=None,
) -> tuple[DataFrame, BackfillResult]:
    """Load all tracked history from the landed responses into the targets.

    The typed bars are checkpointed to the shared folder, so responses are parsed
    once for all targets and for the report, and a lost executor does not repeat it.
    """
    history = tracked_history(tables.read_responses(spark, folder), tables.read_watchlist(spark, folder))
    conformed, folded = backfill_batch(history)
    return conformed, backfill_into(folded, targets, writer, on_staged=on_staged)


def both_targets(spark: SparkSession, ws: W.Workspace, folder: str) -> dict[str, BarTable]:
    return {
        "primary": store.primary_from_store(spark, ws, folder),
        "replica": store.replica_from_store(spark, ws, folder),
    }


def labelled(targets: dict[str, BarTable]) -> DataFrame:
    """Business columns of every target, labelled with the target name."""
    parts = [t.business().select(F.lit(n).alias("target"), *S.BUSINESS) for n, t in targets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables after loading all tracked history under the partial-update rule."""
    ws = W.new_workspace(spark, "backfill")
    targets = both_targets(spark, ws, folder)
    conformed, result = run_backfill(spark, folder, targets)
    load_report(spark, folder, conformed, result).write.parquet(ws.sub("load_report"))
    if result.errors:
        raise RuntimeError(f"backfill failed for {sorted(result.errors)}: {result.errors}")
    return labelled(targets)


def load_report(spark: SparkSession, folder: str, conformed: DataFrame, result: BackfillResult) -> DataFrame:
    """Per watchlist symbol: bars fetched and writes accepted per target, plus a total row."""
    per_symbol = conformed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("accepted")).alias("accepted"),
    )
    symbols = tables.read_watchlist(spark, folder).distinct()
    j = symbols.join(per_symbol, "symbol", "left")
    cols = [F.coalesce("fetched", F.lit(0)).alias("fetched")]
    for target in ("primary", "replica"):
        saved = F.coalesce("accepted", F.lit(0)) if target in result.written else F.lit(0)
        cols.append(saved.cast("long").alias(f"{target}_saved"))
    rows = j.select("symbol", *cols)
    totals = rows.agg(*[F.sum(c).cast("long").alias(c) for c in ("fetched", "primary_saved", "replica_saved")])
    return rows.select("symbol", *[F.col(c).cast("long") for c in ("fetched", "primary_saved", "replica_saved")]).unionByName(
        totals.select(F.lit(None).cast("string").alias("symbol"), "*")
    )


def backfill_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill into both tables and report per tracked symbol."""
    ws = W.new_workspace(spark, "backfill-report")
    targets = both_targets(spark, ws, folder)
    conformed, result = run_backfill(spark, folder, targets)
    if result.errors:
        raise RuntimeError(f"backfill failed for {sorted(result.errors)}: {result.errors}")
    return load_report(spark, folder, conformed, result)


def upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the backfill batch into the primary table; the writes accepted."""
    ws = W.new_workspace(spark, "upsert-sink")
    targets = {"primary": store.primary_from_store(spark, ws, folder)}
    conformed, result = run_backfill(spark, folder, targets)
    if result.errors:
        raise RuntimeError(f"upsert failed: {result.errors}")
    return conformed.agg(F.count_if(F.col("accepted")).cast("long").alias("written"))


def fanout_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write one batch to both targets; per target the writes accepted and its row count."""
    ws = W.new_workspace(spark, "fanout")
    targets = both_targets(spark, ws, folder)
    conformed, result = run_backfill(spark, folder, targets)
    if result.errors:
        raise RuntimeError(f"fan-out failed for {sorted(result.errors)}: {result.errors}")
    accepted = conformed.where("accepted").count()
    rows = [(name, accepted, t.read().count()) for name, t in targets.items()]
    return spark.createDataFrame(rows, "target string, written long, rows long")


def contradicted_prices(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored keys whose open, high or low differs from the newest accepted history, with both values.

    The newest row of a key is the one with the largest ``response_id``.
    """
    newest = accepted.groupBy(*S.KEY).agg(*[F.max_by(c, "response_id").alias(f"new_{c}") for c in S.FIRST_WRITE])
    old = stored.select(*S.KEY, *[F.col(c).alias(f"old_{c}") for c in S.FIRST_WRITE])
    pairs = [f"{side}_{c}" for c in S.FIRST_WRITE for side in ("old", "new")]
    differs = " OR ".join(f"old_{c} <> new_{c}" for c in S.FIRST_WRITE)
    return old.join(newest, S.KEY).where(differs).select(*S.KEY, *pairs)


def correct_from_history(accepted: DataFrame, table: BarTable) -> DataFrame:
    """Write contradicted opens, highs and lows to ``table`` and return what was corrected."""
    found = W.checkpointed(contradicted_prices(table.read(), accepted))
    table.correct(found.select(*S.KEY, *[F.col(f"new_{c}").alias(c) for c in S.FIRST_WRITE]))
    return found


def history_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Opens, highs and lows of the primary table that newer history contradicts, corrected there."""
    ws = W.new_workspace(spark, "corrections")
    history = tracked_history(tables.read_responses(spark, folder), tables.read_watchlist(spark, folder))
    accepted = responses.conform_backfill(history).where("accepted")
    return correct_from_history(accepted, store.primary_from_store(spark, ws, folder))


def rebuild_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the primary table, create it empty and backfill all tracked history into it."""
    ws = W.new_workspace(spark, "rebuild")
    primary = store.open_table(spark, ws, store.PRIMARY)
    primary.drop()
    primary.create()
    _, result = run_backfill(spark, folder, {"primary": primary})
    if result.errors:
        raise RuntimeError(f"rebuild failed: {result.errors}")
    return primary.business()


# -- reference SQL -------------------------------------------------------------
# Independent statements of what the response and backfill jobs return, for
# DuckDB over the landed tables registered as views under their names.  Tests
# compare the jobs above with them.

WATCHLIST_RESPONSES_SQL = """
SELECT response_id, symbol, bar_interval FROM quote_responses
WHERE symbol IN (SELECT symbol FROM watchlist)"""

USABLE_RESPONSES_SQL = f"WITH {SERIES_CTE} SELECT response_id, symbol, n_bars::INTEGER AS n_bars FROM usable"

FLAT_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT f.response_id, u.symbol, f.timestamp, f.open, f.high, f.low, f.close, f.volume
FROM flat f JOIN usable u USING (response_id)"""

TYPED_HISTORY_SQL = f"WITH {SERIES_CTE} SELECT response_id, symbol, timestamp, open, high, low, close, volume FROM history"

HISTORY_POSITIONS_SQL = f"""WITH {SERIES_CTE}
SELECT response_id, symbol, timestamp,
       (row_number() OVER (PARTITION BY response_id ORDER BY timestamp))::INTEGER AS position
FROM history"""

NEWEST_BARS_SQL = f"""WITH {SERIES_CTE}, ranked AS (
  SELECT t.*, u.symbol, max(t.timestamp) OVER (PARTITION BY t.response_id) AS newest
  FROM typed_ok t JOIN usable u USING (response_id)
)
SELECT response_id, symbol, timestamp, open, high, low, close, volume
FROM ranked WHERE timestamp = newest AND good"""

RESPONSE_OUTCOMES_SQL = f"""WITH {SERIES_CTE}, counts AS (
  SELECT e.response_id, count(*) AS n FROM entries e GROUP BY 1
), bad AS (SELECT DISTINCT response_id FROM typed_ok WHERE NOT good)
SELECT q.response_id, q.symbol,
  CASE WHEN q.bar_interval <> '1min' THEN 'other_interval'
       WHEN q.status <> 200 THEN 'http_error'
       WHEN r.j IS NULL THEN 'not_json'
       WHEN q.response_id NOT IN (SELECT response_id FROM series_ok) THEN 'no_series'
       WHEN coalesce(c.n, 0) = 0 THEN 'empty_series'
       WHEN q.response_id IN (SELECT response_id FROM bad) THEN 'bad_bar'
       ELSE 'ok' END AS outcome,
  CASE WHEN q.bar_interval = '1min' AND q.status = 200 AND r.j IS NOT NULL
        AND q.response_id IN (SELECT response_id FROM series_ok)
       THEN coalesce(c.n, 0)::INTEGER END AS n_bars
FROM quote_responses q JOIN r USING (response_id) LEFT JOIN counts c USING (response_id)"""

BACKFILL_ENRICHED_SQL = f"""WITH {SERIES_CTE}
SELECT response_id, symbol, timestamp, open, high, low, close, volume,
  printf('%.2f', close - open)::DOUBLE + 0.0 AS price_change,
  CASE WHEN printf('%.2f', close - open)::DOUBLE > 0 THEN 'UP'
       WHEN printf('%.2f', close - open)::DOUBLE < 0 THEN 'DOWN' ELSE 'FLAT' END AS movement,
  printf('%.2f', high - low)::DOUBLE + 0.0 AS price_range,
  CASE WHEN volume > 1000000 THEN 'HIGH' WHEN volume > 100000 THEN 'MEDIUM' ELSE 'LOW' END AS volume_category
FROM history"""

PATH_DISAGREEMENT_SQL = f"""WITH {SERIES_CTE}, both_paths AS (
  SELECT response_id, symbol, timestamp,
    round((round(close::FLOAT, 2)::FLOAT - round(open::FLOAT, 2)::FLOAT)::FLOAT, 2)::FLOAT AS live_f,
    printf('%.2f', close - open)::DOUBLE + 0.0 AS back_f
  FROM history
)
SELECT response_id, symbol, timestamp,
  TRY_CAST(live_f AS DECIMAL(10,4)) AS live_change, TRY_CAST(back_f AS DECIMAL(10,4)) AS backfill_change,
  CASE WHEN live_f > 0 THEN 'UP' WHEN live_f < 0 THEN 'DOWN' ELSE 'FLAT' END AS live_movement,
  CASE WHEN back_f > 0 THEN 'UP' WHEN back_f < 0 THEN 'DOWN' ELSE 'FLAT' END AS backfill_movement
FROM both_paths
WHERE TRY_CAST(live_f AS DECIMAL(38,4)) IS DISTINCT FROM TRY_CAST(back_f AS DECIMAL(38,4))
   OR (CASE WHEN live_f > 0 THEN 1 WHEN live_f < 0 THEN -1 ELSE 0 END)
      <> (CASE WHEN back_f > 0 THEN 1 WHEN back_f < 0 THEN -1 ELSE 0 END)"""

BACKFILLED_TABLES_SQL = f"""WITH {SERIES_CTE}
SELECT 'primary' AS target, * FROM ({merged_sql(f"SELECT {BARS} FROM bar_store", f"SELECT {BARS} FROM backfill_fold")})
UNION ALL
SELECT 'replica' AS target, * FROM ({merged_sql(f"SELECT {BARS} FROM replica_store", f"SELECT {BARS} FROM backfill_fold")})"""

REBUILT_TABLE_SQL = f"WITH {SERIES_CTE} SELECT {BARS} FROM backfill_fold"

BACKFILL_WRITES_SQL = f"WITH {SERIES_CTE} SELECT count(*) FILTER (WHERE accepted) AS written FROM backfill_flagged"

PRICE_CORRECTIONS_SQL = f"""WITH {SERIES_CTE}, newest AS (
  SELECT symbol, timestamp, open::DECIMAL(10,4) AS open, high::DECIMAL(10,4) AS high, low::DECIMAL(10,4) AS low
  FROM backfill_flagged WHERE accepted
  QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY response_id DESC) = 1
)
SELECT symbol, timestamp, s.open AS old_open, n.open AS new_open, s.high AS old_high, n.high AS new_high,
       s.low AS old_low, n.low AS new_low
FROM bar_store s JOIN newest n USING (symbol, timestamp)
WHERE (s.open, s.high, s.low) <> (n.open, n.high, n.low)"""

LOAD_REPORT_SQL = f"""WITH {SERIES_CTE}, per_symbol AS (
  SELECT w.symbol, count(b.symbol) AS fetched, count(*) FILTER (WHERE b.accepted) AS saved
  FROM (SELECT DISTINCT symbol FROM watchlist) w LEFT JOIN backfill_flagged b USING (symbol)
  GROUP BY w.symbol
)
SELECT symbol, fetched, saved AS primary_saved, saved AS replica_saved FROM per_symbol
UNION ALL
SELECT NULL, sum(fetched)::BIGINT, sum(saved)::BIGINT, sum(saved)::BIGINT FROM per_symbol"""

FANOUT_SQL = f"""WITH {SERIES_CTE}, written AS (
  SELECT count(*) FILTER (WHERE accepted) AS n FROM backfill_flagged
)
SELECT 'primary' AS target, (SELECT n FROM written) AS written,
  (SELECT count(*) FROM ({merged_sql(f"SELECT {BARS} FROM bar_store", f"SELECT {BARS} FROM backfill_fold")})) AS rows
UNION ALL
SELECT 'replica', (SELECT n FROM written),
  (SELECT count(*) FROM ({merged_sql(f"SELECT {BARS} FROM replica_store", f"SELECT {BARS} FROM backfill_fold")}))"""

COVERAGE_SQL = f"""WITH {SERIES_CTE}, {DECODED_CTE}, hist AS (
  SELECT DISTINCT symbol, timestamp FROM history WHERE symbol IN (SELECT symbol FROM watchlist)
), live_keys AS (SELECT DISTINCT symbol, timestamp FROM folded)
SELECT h.symbol, count(*) AS history_bars, count(l.symbol) AS live_bars,
       count(l.symbol)::DOUBLE / count(*) AS live_share
FROM hist h LEFT JOIN live_keys l ON l.symbol = h.symbol AND l.timestamp = h.timestamp
GROUP BY h.symbol"""
