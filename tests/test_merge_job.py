"""The merge job: statuses and business values against SQL, ids against the rules."""

import compare
from tickvault import schemas as S
from tickvault.plans import store
from tickvault.plans.sql_parts import BARS, DECODED_CTE
from tickvault.sources import tables

# Status of every key after merging the folded topic into bar_store.
MERGE_STATUS_SQL = f"""WITH {DECODED_CTE}
SELECT coalesce(s.symbol, b.symbol) AS symbol, coalesce(s.timestamp, b.timestamp) AS timestamp,
  CASE WHEN s.symbol IS NOT NULL AND b.symbol IS NOT NULL THEN 'updated'
       WHEN s.symbol IS NOT NULL THEN 'stored' ELSE 'inserted' END AS status
FROM (SELECT {BARS} FROM bar_store) s FULL OUTER JOIN folded b ON s.symbol = b.symbol AND s.timestamp = b.timestamp"""


def test_merge_statuses_and_values(spark, sf001):
    merged = store.merge_bars(spark, sf001)
    con = compare.duck(sf001)
    a, b, na, nb = compare.diff(merged.select(*S.KEY, "status"), con, MERGE_STATUS_SQL)
    assert (na, nb) == (0, 0), (a, b)
    a, b, na, nb = compare.diff(merged.select(*S.BUSINESS), con, store.PRIMARY_AFTER_TOPIC_SQL)
    assert (na, nb) == (0, 0), (a, b)


def test_merge_stamps_only_touched_rows(spark, sf001):
    merged = {(r.symbol, r.timestamp): r for r in store.merge_bars(spark, sf001).collect()}
    stored = {(r.symbol, r.timestamp): r for r in tables.read_stored(spark, sf001).collect()}
    for key, row in merged.items():
        if row.status == "stored":
            assert row.processed_at == stored[key].processed_at
        else:
            assert row.processed_at is not None


def test_ids_keep_stored_values_and_new_ones_are_fresh(spark, sf001):
    ids = {(r.symbol, r.timestamp): r.id for r in store.row_identity(spark, sf001).collect()}
    stored = {(r.symbol, r.timestamp): r.id for r in tables.read_stored(spark, sf001).select("symbol", "timestamp", "id").collect()}
    assert all(ids[k] == v for k, v in stored.items())
    new_ids = [v for k, v in ids.items() if k not in stored]
    assert len(set(ids.values())) == len(ids)
    assert not set(new_ids) & set(stored.values())


def test_incremental_sync_matches_full_sync_after_changes(spark, sf0001):
    import datetime as dt

    from tickvault import session as W

    ws = W.new_workspace(spark, "sync-test")
    primary = store.primary_from_store(spark, ws, sf0001)
    replica = store.replica_from_store(spark, ws, sf0001)
    store.replicate(primary.read(), replica, writer="full")
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    primary.upsert(store.live_batch(spark, sf0001), writer="ingest", batch="0")
    store.replicate(primary.read(), replica, writer="incremental", changed_since=before)

    expected = store.replica_from_store(spark, W.new_workspace(spark, "sync-test-full"), sf0001)
    store.replicate(primary.read(), expected, writer="full")
    key = ["symbol", "timestamp"]
    got = sorted(tuple(r) for r in replica.business().orderBy(*key).collect())
    want = sorted(tuple(r) for r in expected.business().orderBy(*key).collect())
    assert got == want
