"""Each exact job against its SQL statement of the same result, on the dirty datasets."""

from __future__ import annotations

import pytest

from daypanel import jobs
from daypanel import jobs_sql as S
from tests.conftest import assert_same_as_sql, dataset, duck

CASES = {
    "load_observations": (jobs.load_observations, S.LOAD_OBSERVATIONS_SQL),
    "clean_observations": (jobs.clean_observations, S.CLEAN_OBSERVATIONS_SQL),
    "cleaning_audit": (jobs.cleaning_audit, S.CLEANING_AUDIT_SQL),
    "observation_rejects": (jobs.observation_rejects, S.OBSERVATION_REJECTS_SQL),
    "incidence_7d": (jobs.incidence_7d, S.INCIDENCE_7D_SQL),
    "growth_factor_7d": (jobs.growth_factor_7d, S.GROWTH_FACTOR_7D_SQL),
    "growth_factor_7d_cross_entity": (jobs.growth_factor_7d_cross_entity, S.GROWTH_FACTOR_7D_CROSS_ENTITY_SQL),
    "report_observations": (jobs.report_observations, S.REPORT_OBSERVATIONS_SQL),
    "report_incidence": (jobs.report_incidence, S.REPORT_INCIDENCE_SQL),
    "report_growth": (jobs.report_growth, S.REPORT_GROWTH_SQL),
    "check_future_dates": (jobs.check_future_dates, S.CHECK_FUTURE_DATES_SQL),
    "check_keys": (jobs.check_keys, S.CHECK_KEYS_SQL),
    "check_incidence_range": (jobs.check_incidence_range, S.CHECK_INCIDENCE_RANGE_SQL),
    "out_of_range_incidence_rows": (jobs.out_of_range_incidence_rows, S.OUT_OF_RANGE_INCIDENCE_ROWS_SQL),
    "profile_observations": (jobs.profile_observations, S.PROFILE_OBSERVATIONS_SQL),
    "profile_export": (jobs.profile_export, S.PROFILE_EXPORT_SQL),
    "table_shape": (jobs.table_shape, S.TABLE_SHAPE_SQL),
    "batch_manifest_reconciliation": (jobs.batch_manifest_reconciliation, S.BATCH_MANIFEST_RECONCILIATION_SQL),
    "unknown_report_entities": (jobs.unknown_report_entities, S.UNKNOWN_REPORT_ENTITIES_SQL),
    "late_rows_per_batch": (jobs.late_rows_per_batch, S.LATE_ROWS_PER_BATCH_SQL),
    "exact_duplicate_rows": (jobs.exact_duplicate_rows, S.EXACT_DUPLICATE_ROWS_SQL),
    "revision_history": (jobs.revision_history, S.REVISION_HISTORY_SQL),
    "population_changes": (jobs.population_changes, S.POPULATION_CHANGES_SQL),
    "reporting_gaps": (jobs.reporting_gaps, S.REPORTING_GAPS_SQL),
    "profile_per_batch": (jobs.profile_per_batch, S.PROFILE_PER_BATCH_SQL),
    "filter_entities": (jobs.filter_entities, S.FILTER_ENTITIES_SQL),
    "filter_not_future": (jobs.filter_not_future, S.FILTER_NOT_FUTURE_SQL),
    "drop_incomplete_rows": (jobs.drop_incomplete_rows, S.DROP_INCOMPLETE_ROWS_SQL),
    "dedupe_keep_last": (jobs.dedupe_keep_last, S.DEDUPE_KEEP_LAST_SQL),
    "align_weeks": (jobs.align_weeks, S.ALIGN_WEEKS_SQL),
    "column_extent": (jobs.column_extent, S.COLUMN_EXTENT_SQL),
    "null_fraction": (jobs.null_fraction, S.NULL_FRACTION_SQL),
    "count_future_rows": (jobs.count_future_rows, S.COUNT_FUTURE_ROWS_SQL),
    "count_incomplete_rows": (jobs.count_incomplete_rows, S.COUNT_INCOMPLETE_ROWS_SQL),
    "count_duplicate_keys": (jobs.count_duplicate_keys, S.COUNT_DUPLICATE_KEYS_SQL),
    "rolling_mean_7": (jobs.rolling_mean_7, S.ROLLING_MEAN_7_SQL),
    "rolling_sum_7": (jobs.rolling_sum_7, S.ROLLING_SUM_7_SQL),
    "lag_weekly_sum": (jobs.lag_weekly_sum, S.LAG_WEEKLY_SUM_SQL),
    "sort_panel": (jobs.sort_panel, S.SORT_PANEL_SQL),
    "coerce_dates": (jobs.coerce_dates, S.COERCE_DATES_SQL),
    "coerce_numbers": (jobs.coerce_numbers, S.COERCE_NUMBERS_SQL),
    "days_ahead": (jobs.days_ahead_of_today, S.DAYS_AHEAD_SQL),
    "daily_incidence_rate": (jobs.daily_incidence_rate, S.DAILY_INCIDENCE_RATE_SQL),
    "latest_metrics_per_entity": (jobs.latest_metrics_per_entity, S.LATEST_METRICS_PER_ENTITY_SQL),
    "approx_incidence_quantiles": (jobs.approx_incidence_quantiles, S.APPROX_INCIDENCE_QUANTILES_SQL),
    "incremental_batch_load": (jobs.incremental_batch_load, S.INCREMENTAL_BATCH_LOAD_SQL),
    "upsert_clean_panel": (jobs.upsert_clean_panel, S.UPSERT_CLEAN_PANEL_SQL),
    "report_per_setting": (jobs.report_per_setting, S.REPORT_PER_SETTING_SQL),
    "quality_report": (jobs.quality_report, S.QUALITY_REPORT_SQL),
    "vintage_incidence": (jobs.vintage_incidence, S.VINTAGE_INCIDENCE_SQL),
    "daily_materialization": (jobs.daily_materialization, S.DAILY_MATERIALIZATION_SQL),
    "checks_per_setting": (jobs.checks_per_setting, S.CHECKS_PER_SETTING_SQL),
    "streaming_clean_panel": (jobs.streaming_clean_panel, S.STREAMING_CLEAN_PANEL_SQL),
    "streaming_cleaning_audit": (jobs.streaming_cleaning_audit, S.STREAMING_CLEANING_AUDIT_SQL),
    "streaming_incidence_7d": (jobs.streaming_incidence_7d, S.STREAMING_INCIDENCE_7D_SQL),
    "streaming_growth_factor_7d": (jobs.streaming_growth_factor_7d, S.STREAMING_GROWTH_FACTOR_7D_SQL),
    "streaming_key_check": (jobs.streaming_key_check, S.STREAMING_KEY_CHECK_SQL),
    "streaming_profile": (jobs.streaming_profile, S.STREAMING_PROFILE_SQL),
    "home_country_comparison": (jobs.home_country_comparison, S.HOME_COUNTRY_COMPARISON_SQL),
    "weekly_incidence_rollup": (jobs.weekly_incidence_rollup, S.WEEKLY_INCIDENCE_ROLLUP_SQL),
    "latest_panel_quality_by_country": (jobs.latest_panel_quality_by_country, S.LATEST_PANEL_QUALITY_BY_COUNTRY_SQL),
    "observed_name_repairs": (jobs.observed_name_repairs, S.OBSERVED_NAME_REPAIRS_SQL),
    "running_total_breaks": (jobs.running_total_breaks, S.RUNNING_TOTAL_BREAKS_SQL),
    "recovered_incidence_7d": (jobs.recovered_incidence_7d, S.RECOVERED_INCIDENCE_7D_SQL),
    "epidemic_waves": (jobs.epidemic_waves, S.EPIDEMIC_WAVES_SQL),
    "reproduction_number": (jobs.reproduction_number, S.REPRODUCTION_NUMBER_SQL),
    "weekday_case_outliers": (jobs.weekday_case_outliers, S.WEEKDAY_CASE_OUTLIERS_SQL),
    "case_totals_by_level": (jobs.case_totals_by_level, S.CASE_TOTALS_BY_LEVEL_SQL),
    "reporting_completeness_by_delay": (jobs.reporting_completeness_by_delay, S.REPORTING_COMPLETENESS_BY_DELAY_SQL),
}

# Means of whole groups are added up in an order that Spark doesn't fix; the others use logarithms or long sums.
WITHIN_ROUNDING = {
    "continent_incidence_7d": (jobs.continent_incidence_7d, S.CONTINENT_INCIDENCE_7D_SQL),
    "incidence_by_vaccination_coverage": (
        jobs.incidence_by_vaccination_coverage,
        S.INCIDENCE_BY_VACCINATION_COVERAGE_SQL,
    ),
    "cases_by_population_period": (jobs.cases_by_population_period, S.CASES_BY_POPULATION_PERIOD_SQL),
    "weekly_case_forecast": (jobs.weekly_case_forecast, S.WEEKLY_CASE_FORECAST_SQL),
    "similar_country_curves": (jobs.similar_country_curves, S.SIMILAR_COUNTRY_CURVES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    data_dir = dataset(folder)
    assert_same_as_sql(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITHIN_ROUNDING))
def test_job_matches_sql_within_rounding(spark, name, folder):
    job, sql = WITHIN_ROUNDING[name]
    data_dir = dataset(folder)
    df, expected = job(spark, data_dir), duck(data_dir).sql(sql)
    assert df.columns == expected.columns
    rows = sorted(tuple(r) for r in df.collect())
    assert rows
    for got, wanted in zip(rows, sorted(expected.fetchall()), strict=True):
        for a, b in zip(got, wanted, strict=True):
            assert a == (pytest.approx(b, rel=1e-9, abs=1e-9) if isinstance(b, float) else b)
