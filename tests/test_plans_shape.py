"""Physical plans: no Python UDFs, no single-partition exchanges, filters and columns at the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from daypanel.operators import audits, cleaning, metrics, trends
from daypanel.sources.tables import read_table
from tests.conftest import dataset
from tests.helpers import START, raw_rows, series

AS_OF = dt.date(2026, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, dataset("sf0.001"), "observations")


@pytest.mark.parametrize(
    "build",
    [
        lambda raw: cleaning.clean_observations(raw, ["Anhesfa"], AS_OF),
        lambda raw: metrics.incidence_7d(cleaning.clean_observations(raw, None, AS_OF)),
        lambda raw: metrics.growth_factor_7d(cleaning.clean_observations(raw, None, AS_OF)),
        lambda raw: metrics.growth_factor_7d_cross_entity(cleaning.clean_observations(raw, None, AS_OF)),
        lambda raw: cleaning.observation_rejects(raw, None, AS_OF),
    ],
)
def test_no_python_and_no_single_partition(spark, raw, build):
    plan = _plan(build(raw))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_entity_filter_and_columns_reach_the_scan(spark, raw):
    df = cleaning.clean_observations(raw, ["Anhesfa"], AS_OF)
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(country), In(country, [Anhesfa])]" in plan or (
        "In(country, [Anhesfa])" in plan or "EqualTo(country,Anhesfa)" in plan
    )
    assert "note" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dedupe_is_a_partial_hash_aggregate(spark, raw):
    df = cleaning.clean_observations(raw, None, AS_OF)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "partial_max_by" in plan
    assert "SortAggregate" not in plan


def test_windows_share_one_exchange(spark, raw):
    df = metrics.align_weeks(cleaning.clean_observations(raw, None, AS_OF))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning(country") == 2
    assert plan.count("Window [") == 2 and plan.count("Sort [country") == 1


def test_bucketed_panel_needs_no_shuffle_for_windows(spark, raw):
    import os
    import tempfile

    from daypanel.sinks.writers import write_bucketed

    path = os.path.join(tempfile.mkdtemp(prefix="bucketed-"), "clean_panel")
    clean = cleaning.clean_observations(raw, None, AS_OF)
    stored = write_bucketed(clean, path, "country", sort_by=("country", "date"))
    inc = metrics.incidence_7d(stored)
    assert sorted(map(tuple, inc.collect())) == sorted(map(tuple, metrics.incidence_7d(clean).collect()))
    assert "Exchange" not in _plan(metrics.growth_factor_7d(stored))
    assert "Exchange" not in _plan(inc)


def test_duplicate_rows_are_found_without_joining_whole_rows(spark):
    plan = _plan(audits.exact_duplicate_rows(raw_rows(spark, series("A", [1] * 3))))
    assert "Join" not in plan and plan.count("Exchange ") == 1


def test_revisions_need_one_shuffle(spark):
    assert _plan(audits.revision_history(raw_rows(spark, series("A", [1] * 3)))).count("Exchange ") == 1


def test_outliers_sort_each_list_once(spark):
    plan = _plan(trends.weekday_case_outliers(raw_rows(spark, series("A", [1] * 3)), None, AS_OF))
    assert plan.count("sort_array(") == 2 and "collect_list" not in plan


def test_completeness_reads_and_deals_reports_once(spark):
    batches = spark.createDataFrame([(1, START)], "batch_id long, published_on date")
    plan = _plan(audits.reporting_completeness_by_delay(raw_rows(spark, series("A", [1] * 3)), batches))
    assert plan.count("Exchange hashpartitioning(country") == 1 and plan.count("Scan ExistingRDD[seq") == 1


def test_rejects_read_and_deal_rows_once(spark):
    plan = _plan(cleaning.observation_rejects(raw_rows(spark, series("A", [1] * 3)), None, AS_OF))
    assert plan.count("Exchange ") == 1 and plan.count("Scan ExistingRDD") == 1 and "Join" not in plan
