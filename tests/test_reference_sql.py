"""Each job against its reference SQL (DuckDB over the same landed tables)."""

import pytest

import compare
from tickvault.plans import history, live, store, streams

CASES = [
    (live.decode_messages, live.DECODED_BARS_SQL),
    (live.drop_incomplete, live.COMPLETE_BARS_SQL),
    (live.round_prices, live.ROUNDED_BARS_SQL),
    (live.enrich_live, live.LIVE_ENRICHED_BARS_SQL),
    (live.conformed, live.CONFORMED_BARS_SQL),
    (live.reject_summary, live.STAGE_COUNTS_SQL),
    (live.fold_revisions, live.FOLDED_BARS_SQL),
    (live.latest_from_feed, live.LATEST_FROM_FEED_SQL),
    (live.quarantine_by_reason, live.QUARANTINE_BY_REASON_SQL),
    (live.revision_summary, live.REVISION_SUMMARY_SQL),
    (store.latest_prices, store.LATEST_STORED_BARS_SQL),
    (store.record_count, store.RECORD_COUNT_SQL),
    (store.table_scan, store.STORED_BUSINESS_SQL),
    (store.primary_table_create, store.PRIMARY_AS_CREATED_SQL),
    (store.primary_table_reset, store.EMPTY_TABLE_SQL),
    (store.replica_diff, store.REPLICA_DIFF_SQL),
    (store.replica_sync, store.REPLICA_AFTER_SYNC_SQL),
    (store.replica_sync_report, store.REPLICA_SYNC_REPORT_SQL),
    (store.ingest_and_replicate, store.REPLICA_AFTER_INGEST_SQL),
    (streams.live_stream_ingest, store.PRIMARY_AFTER_TOPIC_SQL),
    (streams.latest_prices_stream, store.LATEST_AFTER_TOPIC_SQL),
    (history.watchlist_filter, history.WATCHLIST_RESPONSES_SQL),
    (history.response_filter, history.USABLE_RESPONSES_SQL),
    (history.response_audit, history.RESPONSE_OUTCOMES_SQL),
    (history.flatten_series, history.FLAT_SERIES_SQL),
    (history.type_bars, history.TYPED_HISTORY_SQL),
    (history.history_sorted, history.HISTORY_POSITIONS_SQL),
    (history.newest_in_response, history.NEWEST_BARS_SQL),
    (history.enrich_backfill, history.BACKFILL_ENRICHED_SQL),
    (history.path_disagreement, history.PATH_DISAGREEMENT_SQL),
    (history.history_backfill, history.BACKFILLED_TABLES_SQL),
    (history.backfill_load_report, history.LOAD_REPORT_SQL),
    (history.fanout_sink, history.FANOUT_SQL),
    (history.rebuild_from_history, history.REBUILT_TABLE_SQL),
    (streams.history_backfill_stream, history.BACKFILLED_TABLES_SQL),
    (history.live_coverage, history.COVERAGE_SQL),
    (streams.stream_reject_quarantine, streams.QUARANTINE_SQL),
    (streams.backfill_and_stream, streams.BACKFILL_THEN_TOPIC_SQL),
    (streams.live_end_to_end, streams.END_TO_END_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    only_spark, only_duck, n_spark, n_duck = compare.diff(job(spark, sf001), con, sql)
    assert (n_spark, n_duck) == (0, 0), (only_spark, only_duck)
