"""Physical plans: built-in expressions only, parse once, prune and push down."""

import pytest

from tickvault.plans import history, live, store


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [live.conformed, live.fold_revisions, live.reject_summary, history.type_bars, history.response_audit,
     history.path_disagreement, history.live_coverage, store.latest_prices, store.replica_diff],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_topic_is_parsed_once(spark, sf0001):
    assert plan_of(live.fold_revisions(spark, sf0001)).count("from_json") == 1


def test_response_body_is_parsed_once(spark, sf0001):
    # One parse of the body and one of the series member it holds; two more stand in
    # the branch that only series with an entry that is no object take.
    assert plan_of(history.type_bars(spark, sf0001)).count("from_json") == 4


def test_interval_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(history.type_bars(spark, sf0001))
    assert "PushedFilters: [IsNotNull(bar_interval), EqualTo(bar_interval,1min)]" in plan


def test_count_reads_no_columns(spark, sf0001):
    plan = plan_of(store.record_count(spark, sf0001))
    assert "ReadSchema: struct<>" in plan


def test_latest_aggregates_before_the_shuffle(spark, sf0001):
    plan = plan_of(store.latest_prices(spark, sf0001))
    assert "partial_max_by" in plan


def test_fold_is_a_hash_aggregate(spark, sf0001):
    plan = plan_of(live.fold_revisions(spark, sf0001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
