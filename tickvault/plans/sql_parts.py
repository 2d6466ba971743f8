"""SQL fragments shared by the reference statements of the jobs.

The jobs' reference SQL (DuckDB, over the landed tables registered as views
under their names) restates each job independently of its Spark code; these
fragments are the common steps: decoding the topic into folded live bars,
and turning responses into folded backfill bars.
"""

DECODED_ONLY_CTE = """
raw AS (
  SELECT seq, value,
         CASE WHEN value IS NOT NULL AND try(json_valid(decode(value)))
              THEN decode(value)::JSON END AS j0
  FROM bar_messages
), obj AS (
  SELECT seq, value, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM raw
), decoded AS (
  SELECT seq, value,
    CASE WHEN json_type(j, '$.symbol') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN j ->> '$.symbol' END AS symbol,
    CASE WHEN json_type(j, '$.timestamp') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN j ->> '$.timestamp' END AS timestamp,
    CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j -> '$.open')::DOUBLE::FLOAT END AS open,
    CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j -> '$.high')::DOUBLE::FLOAT END AS high,
    CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j -> '$.low')::DOUBLE::FLOAT END AS low,
    CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j -> '$.close')::DOUBLE::FLOAT END AS close,
    CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT')
              AND (j ->> '$.volume')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN (j ->> '$.volume')::INTEGER END AS volume
  FROM obj
)"""

# The live path from a relation ``decoded`` (seq and the seven typed fields) to
# per-key folded bars: complete, rounded, enriched, flagged, accepted, folded.
LIVE_FROM_DECODED_CTE = """
complete AS (
  SELECT * FROM decoded
  WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND volume IS NOT NULL
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
), rounded AS (
  SELECT seq, value, symbol, timestamp,
         round(open, 2)::FLOAT AS open, round(high, 2)::FLOAT AS high,
         round(low, 2)::FLOAT AS low, round(close, 2)::FLOAT AS close, volume
  FROM complete
), enriched AS (
  SELECT *, round((close - open)::FLOAT, 2)::FLOAT AS price_change,
         round((high - low)::FLOAT, 2)::FLOAT AS price_range,
         CASE WHEN volume > 1000000 THEN 'HIGH' WHEN volume > 100000 THEN 'MEDIUM' ELSE 'LOW' END AS volume_category
  FROM rounded
), flagged AS (
  SELECT *,
    CASE WHEN price_change > 0 THEN 'UP' WHEN price_change < 0 THEN 'DOWN' ELSE 'FLAT' END AS movement,
    CASE WHEN length(symbol) > 10 THEN 'symbol_length'
         WHEN length(timestamp) > 30 THEN 'timestamp_length'
         WHEN TRY_CAST(open AS DECIMAL(10,4)) IS NULL OR TRY_CAST(high AS DECIMAL(10,4)) IS NULL
           OR TRY_CAST(low AS DECIMAL(10,4)) IS NULL OR TRY_CAST(close AS DECIMAL(10,4)) IS NULL
           OR TRY_CAST(price_change AS DECIMAL(10,4)) IS NULL OR TRY_CAST(price_range AS DECIMAL(10,4)) IS NULL
           OR NOT isfinite(open) OR NOT isfinite(high) OR NOT isfinite(low) OR NOT isfinite(close)
           OR NOT isfinite(price_change) OR NOT isfinite(price_range)
         THEN 'price_out_of_range' END AS reason
  FROM enriched
), accepted AS (
  SELECT seq, symbol, timestamp,
         open::DECIMAL(10,4) AS open, high::DECIMAL(10,4) AS high, low::DECIMAL(10,4) AS low,
         close::DECIMAL(10,4) AS close, volume, price_change::DECIMAL(10,4) AS price_change, movement,
         price_range::DECIMAL(10,4) AS price_range, volume_category
  FROM flagged WHERE reason IS NULL
), folded AS (
  SELECT symbol, timestamp,
         arg_min_null(open, seq) AS open, arg_min_null(high, seq) AS high, arg_min_null(low, seq) AS low,
         arg_max_null(close, seq) AS close, arg_max_null(volume, seq) AS volume,
         arg_max_null(price_change, seq) AS price_change, arg_max_null(movement, seq) AS movement,
         arg_max_null(price_range, seq) AS price_range, arg_max_null(volume_category, seq) AS volume_category,
         count(*) AS writes
  FROM accepted GROUP BY symbol, timestamp
)"""

DECODED_CTE = DECODED_ONLY_CTE + ", " + LIVE_FROM_DECODED_CTE


SERIES_CTE = r"""
r AS (
  SELECT response_id, symbol, bar_interval, status,
         CASE WHEN body IS NOT NULL AND try(json_valid(body)) AND json_type(body::JSON) = 'OBJECT'
              THEN body::JSON END AS j
  FROM quote_responses
), member AS (
  SELECT r.response_id, e.value AS s, e.type AS t
  FROM r, json_each(r.j) e
  WHERE r.status = 200 AND e.key = 'Time Series (' || r.bar_interval || ')'
  QUALIFY row_number() OVER (PARTITION BY r.response_id ORDER BY e.id DESC) = 1
), entries_all AS (
  SELECT m.response_id, e.key AS ts, e.value AS entry, e.type AS t, e.id AS pos
  FROM member m, json_each(m.s) e
  WHERE m.t = 'OBJECT'
), series_ok AS (
  SELECT response_id FROM member WHERE t = 'OBJECT'
  EXCEPT SELECT response_id FROM entries_all WHERE t NOT IN ('OBJECT', 'NULL')
), entries AS (
  SELECT * FROM entries_all WHERE response_id IN (SELECT response_id FROM series_ok)
  QUALIFY row_number() OVER (PARTITION BY response_id, ts ORDER BY pos DESC) = 1
), fields AS (
  SELECT en.response_id, en.ts, f.key AS name,
         CASE WHEN f.type = 'VARCHAR' THEN f.value ->> '$' WHEN f.type = 'NULL' THEN NULL
              ELSE f.value::VARCHAR END AS text
  FROM entries en, json_each(en.entry) f
  QUALIFY row_number() OVER (PARTITION BY en.response_id, en.ts, f.key ORDER BY f.id DESC) = 1
), flat AS (
  SELECT en.response_id, en.ts AS timestamp,
         max(text) FILTER (WHERE name = '1. open') AS open,
         max(text) FILTER (WHERE name = '2. high') AS high,
         max(text) FILTER (WHERE name = '3. low') AS low,
         max(text) FILTER (WHERE name = '4. close') AS close,
         max(text) FILTER (WHERE name = '5. volume') AS volume
  FROM entries en LEFT JOIN fields f ON f.response_id = en.response_id AND f.ts = en.ts
  GROUP BY en.response_id, en.ts
), typed AS (
  SELECT response_id, timestamp,
    CASE WHEN regexp_full_match(open, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(open, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(high, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(high, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(low, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(close, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(close, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(volume, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(volume, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS BIGINT) END AS volume
  FROM flat
), typed_ok AS (
  SELECT *, open IS NOT NULL AND isfinite(open) AND high IS NOT NULL AND isfinite(high)
            AND low IS NOT NULL AND isfinite(low) AND close IS NOT NULL AND isfinite(close)
            AND volume IS NOT NULL AS good
  FROM typed
), usable AS (
  SELECT q.response_id, q.symbol, count(e.ts) AS n_bars
  FROM quote_responses q JOIN series_ok s USING (response_id) JOIN entries e USING (response_id)
  WHERE q.bar_interval = '1min'
  GROUP BY q.response_id, q.symbol
), good_responses AS (
  SELECT response_id FROM usable
  EXCEPT SELECT response_id FROM typed_ok WHERE NOT good
), history AS (
  SELECT t.response_id, u.symbol, t.timestamp, t.open, t.high, t.low, t.close, t.volume
  FROM typed_ok t JOIN usable u USING (response_id)
  WHERE t.response_id IN (SELECT response_id FROM good_responses)
), tracked_history AS (
  SELECT * FROM history WHERE symbol IN (SELECT symbol FROM watchlist)
), backfill_enriched AS (
  SELECT *,
    printf('%.2f', close - open)::DOUBLE + 0.0 AS price_change,
    printf('%.2f', high - low)::DOUBLE + 0.0 AS price_range,
    CASE WHEN volume > 1000000 THEN 'HIGH' WHEN volume > 100000 THEN 'MEDIUM' ELSE 'LOW' END AS volume_category
  FROM tracked_history
), backfill_flagged AS (
  SELECT *,
    CASE WHEN price_change > 0 THEN 'UP' WHEN price_change < 0 THEN 'DOWN' ELSE 'FLAT' END AS movement,
    length(symbol) <= 10 AND length(timestamp) <= 30 AND volume BETWEEN -2147483648 AND 2147483647
      AND TRY_CAST(open AS DECIMAL(10,4)) IS NOT NULL AND TRY_CAST(high AS DECIMAL(10,4)) IS NOT NULL
      AND TRY_CAST(low AS DECIMAL(10,4)) IS NOT NULL AND TRY_CAST(close AS DECIMAL(10,4)) IS NOT NULL
      AND TRY_CAST(price_change AS DECIMAL(10,4)) IS NOT NULL AND TRY_CAST(price_range AS DECIMAL(10,4)) IS NOT NULL
      AS accepted
  FROM backfill_enriched
), backfill_fold AS (
  SELECT symbol, timestamp,
    arg_min_null(open::DECIMAL(10,4), response_id) AS open, arg_min_null(high::DECIMAL(10,4), response_id) AS high,
    arg_min_null(low::DECIMAL(10,4), response_id) AS low, arg_max_null(close::DECIMAL(10,4), response_id) AS close,
    arg_max_null(volume::INTEGER, response_id) AS volume,
    arg_max_null(price_change::DECIMAL(10,4), response_id) AS price_change,
    arg_max_null(movement, response_id) AS movement,
    arg_max_null(price_range::DECIMAL(10,4), response_id) AS price_range,
    arg_max_null(volume_category, response_id) AS volume_category
  FROM backfill_flagged WHERE accepted
  GROUP BY symbol, timestamp
)"""

BARS = "symbol, timestamp, open, high, low, close, volume, price_change, movement, price_range, volume_category"


def merged_sql(stored: str, batch: str) -> str:
    """SQL text merging ``batch`` into ``stored`` under the partial-update rule (business columns)."""
    return f"""
  SELECT coalesce(s.symbol, b.symbol) AS symbol, coalesce(s.timestamp, b.timestamp) AS timestamp,
    CASE WHEN s.symbol IS NOT NULL THEN s.open ELSE b.open END AS open,
    CASE WHEN s.symbol IS NOT NULL THEN s.high ELSE b.high END AS high,
    CASE WHEN s.symbol IS NOT NULL THEN s.low ELSE b.low END AS low,
    CASE WHEN b.symbol IS NOT NULL THEN b.close ELSE s.close END AS close,
    CASE WHEN b.symbol IS NOT NULL THEN b.volume ELSE s.volume END AS volume,
    CASE WHEN b.symbol IS NOT NULL THEN b.price_change ELSE s.price_change END AS price_change,
    CASE WHEN b.symbol IS NOT NULL THEN b.movement ELSE s.movement END AS movement,
    CASE WHEN b.symbol IS NOT NULL THEN b.price_range ELSE s.price_range END AS price_range,
    CASE WHEN b.symbol IS NOT NULL THEN b.volume_category ELSE s.volume_category END AS volume_category
  FROM ({stored}) s FULL OUTER JOIN ({batch}) b ON s.symbol = b.symbol AND s.timestamp = b.timestamp"""


