"""Runnable jobs over a dataset folder, one per published result.

Each job takes a Spark session and the folder holding the stored tables
(``observations``, ``batches``, ``locations``, ``report_settings`` as Parquet),
runs with the default parameters below and returns the result as a DataFrame.
Jobs whose result is a maintained table (loaded rows, clean panel, audit,
quarantine, metrics, check results, reports) write it below the session's shared
folder (see ``job_output_dir``) and return the table as read back from storage,
which also cuts the lineage for whoever reads it next.

Default parameters: every non-null entity; the reference day is today in UTC,
resolved once per job; a future-date tolerance of 180 days.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.dates import days_ahead, resolve_as_of
from daypanel.functions.parsing import parse_day, parse_number
from daypanel.operators import audits, cleaning, comparisons, metrics, populations, profile, quality, report, trends
from daypanel.plans import daily, drop_statistics, incremental, per_setting, vintage
from daypanel.streaming import panel as sp
from daypanel.sinks.writers import read_dataset, write_bucketed, write_csv, write_dataset, write_report
from daypanel.sources.csv_contents import load_csv_contents, rejected_files
from daypanel.sources.observations import NUMERIC_COLUMNS, load_observations as load_raw
from daypanel.sources.observations import typed_observations
from daypanel.sources.tables import job_output_dir, read_table

DEFAULT_TOLERANCE_DAYS = 180
HOME_COUNTRY = "Quelmar Isles"


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A folder of this run's own, so that results of earlier runs can still be read."""
    return f"{job_output_dir(spark, data_dir, job)}/run-{uuid.uuid4().hex}"


def _stored(df: DataFrame, spark: SparkSession, data_dir: str, job: str, name: str | None = None) -> DataFrame:
    path = _run_dir(spark, data_dir, job)
    if name:
        path = f"{path}/{name}"
    write_dataset(df, path)
    return read_dataset(spark, path)


def _clean(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return cleaning.clean_observations(_observations(spark, data_dir), None, as_of)


def _staged_panel(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The clean panel written once for a job with several consumers, bucketed by
    country so that its windows and per-country aggregations need no shuffle."""
    path = f"{job_output_dir(spark, data_dir, job)}/clean-panel-{uuid.uuid4().hex}"
    return write_bucketed(_clean(spark, data_dir, resolve_as_of()), path, "country", sort_by=("country", "date"))


# ---------------------------------------------------------------- loading and cleaning


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated raw rows with missing tokens nulled and the day parsed; stored as loaded."""
    return _stored(load_raw(_observations(spark, data_dir)), spark, data_dir, "load_observations")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean country-by-day panel, stored, ordered by country and date."""
    clean = _stored(_clean(spark, data_dir, resolve_as_of()), spark, data_dir, "clean_observations")
    return cleaning.sort_panel(clean)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning step and rows left; stored with the run's parameters."""
    as_of = resolve_as_of()
    audit = cleaning.cleaning_audit(_observations(spark, data_dir), None, as_of)
    stored = _stored(
        audit.withColumn("as_of", F.lit(as_of)).withColumn("entities", F.lit("all")),
        spark,
        data_dir,
        "cleaning_audit",
    )
    return stored.select("future_removed", "duplicates_removed", "missing_removed", "final_rows")


def observation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of every raw row cleaning removes, with the reason; stored."""
    rejects = cleaning.observation_rejects(_observations(spark, data_dir), None, resolve_as_of())
    return _stored(rejects, spark, data_dir, "observation_rejects")


def filter_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the registered entities (canonical names of ``locations``)."""
    typed = typed_observations(_observations(spark, data_dir))
    registered = read_table(spark, data_dir, "locations").select("country")
    return cleaning.filter_entities(typed, registered)


def filter_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows dated on or before today."""
    return cleaning.filter_not_future(typed_observations(_observations(spark, data_dir)), resolve_as_of())


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows holding both cases and vaccinations."""
    return cleaning.drop_incomplete_rows(typed_observations(_observations(spark, data_dir)))


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last typed row in file order for each (country, day) key, null keys included."""
    return cleaning.dedupe_keep_last(typed_observations(_observations(spark, data_dir)))


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel ordered by country, then date."""
    return cleaning.sort_panel(_clean(spark, data_dir, resolve_as_of()))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's date text beside its parsed day."""
    return _observations(spark, data_dir).select(
        "seq", F.col("date").alias("date_text"), parse_day("date").alias("day")
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric text field of every raw row parsed to a double."""
    return _observations(spark, data_dir).select("seq", *[parse_number(c).alias(c) for c in NUMERIC_COLUMNS])


def days_ahead_of_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed days from today to each raw row's day; positive means the future."""
    as_of = resolve_as_of()
    day = parse_day("date")
    return _observations(spark, data_dir).select("seq", day.alias("day"), days_ahead(day, as_of).alias("days_ahead"))


# ---------------------------------------------------------------- metrics


def incidence_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row mean incidence per 100,000 per country; stored."""
    inc = metrics.incidence_7d(_clean(spark, data_dir, resolve_as_of()))
    return _stored(inc, spark, data_dir, "incidence_7d")


def growth_factor_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week growth factor per country; stored."""
    growth = metrics.growth_factor_7d(_clean(spark, data_dir, resolve_as_of()))
    return _stored(growth, spark, data_dir, "growth_factor_7d")


def growth_factor_7d_cross_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth factor whose lag may reach the preceding country's last week."""
    return metrics.growth_factor_7d_cross_entity(_clean(spark, data_dir, resolve_as_of()))


def daily_incidence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cases per 100,000 for each clean row."""
    return metrics.daily_incidence_rate(_clean(spark, data_dir, resolve_as_of()))


def rolling_mean_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-row mean of clipped cases on each clean row."""
    return metrics.rolling_mean_cases(_clean(spark, data_dir, resolve_as_of()))


def rolling_sum_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-row sum of clipped cases on each clean row."""
    return metrics.weekly_cases(_clean(spark, data_dir, resolve_as_of()))


def lag_weekly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's weekly sum beside the one seven rows earlier."""
    return metrics.lag_weekly_sum(_clean(spark, data_dir, resolve_as_of()))


def align_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """This week's and the previous week's sums side by side, where both exist."""
    return metrics.align_weeks(_clean(spark, data_dir, resolve_as_of()))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive clean rows of each country."""
    return metrics.reporting_gaps(_clean(spark, data_dir, resolve_as_of()))


def latest_metrics_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's latest clean day, incidence and growth.

    The clean panel feeds all three inputs, so it is written once and read back.
    """
    clean = _staged_panel(spark, data_dir, "latest_metrics_per_entity")
    return metrics.latest_metrics(clean, metrics.incidence_7d(clean), metrics.growth_factor_7d(clean))


def out_of_range_incidence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence rows outside [0, 2000]."""
    return quality.filter_out_of_range(metrics.incidence_7d(_clean(spark, data_dir, resolve_as_of())))


# ---------------------------------------------------------------- comparisons


def continent_incidence_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence per continent and day, weighted by population."""
    return comparisons.continent_incidence_7d(_clean(spark, data_dir, resolve_as_of()), read_table(spark, data_dir, "locations"))


def home_country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country's incidence and growth beside the home country's on the same day."""
    clean = _staged_panel(spark, data_dir, "home_country_comparison")
    return comparisons.home_country_comparison(metrics.incidence_7d(clean), metrics.growth_factor_7d(clean), HOME_COUNTRY)


def incidence_by_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean incidence for each band of vaccination coverage."""
    return comparisons.incidence_by_vaccination_coverage(_clean(spark, data_dir, resolve_as_of()))


def weekly_incidence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-week incidence beside the seven-row incidence at the end of the week."""
    return comparisons.weekly_incidence_rollup(_clean(spark, data_dir, resolve_as_of()))


def similar_country_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five countries with the most similar incidence curve, for each country."""
    weeks = comparisons.weekly_incidence_rollup(_clean(spark, data_dir, resolve_as_of()))
    return comparisons.similar_country_curves(_stored(weeks, spark, data_dir, "similar_country_curves", "weeks"))


def case_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases by country, continent and month, with subtotals and the overall total."""
    days = trends.case_days(_observations(spark, data_dir), None, resolve_as_of())
    return comparisons.case_totals_by_level(days, read_table(spark, data_dir, "locations"))


def cases_by_population_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's population figures with the time that they held, and the cases of that time."""
    return populations.cases_by_population_period(cleaning.latest_days(_observations(spark, data_dir), None, resolve_as_of()))


# ---------------------------------------------------------------- trends


def recovered_incidence_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence that keeps days without a vaccination figure, using one of the last 14 days."""
    return trends.recovered_incidence_7d(_observations(spark, data_dir), None, resolve_as_of())


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's unbroken stretches of growing weekly cases."""
    return trends.epidemic_waves(metrics.growth_factor_7d(_clean(spark, data_dir, resolve_as_of())))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated reproduction number of each country and day, beside the published one."""
    return trends.reproduction_number(_observations(spark, data_dir), None, resolve_as_of())


def weekday_case_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose cases are far from the country's usual number on that weekday."""
    return trends.weekday_case_outliers(_observations(spark, data_dir), None, resolve_as_of())


def weekly_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cases of the week after every full one, beside what was reported."""
    return trends.weekly_case_forecast(_observations(spark, data_dir), None, resolve_as_of())


# ---------------------------------------------------------------- report


def report_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet of the clean panel."""
    return report.report_observations(_clean(spark, data_dir, resolve_as_of()))


def report_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet of rounded incidence."""
    return report.report_incidence(metrics.incidence_7d(_clean(spark, data_dir, resolve_as_of())))


def report_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet of growth."""
    return report.report_growth(metrics.growth_factor_7d(_clean(spark, data_dir, resolve_as_of())))


def write_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three report sheets under the job's output folder.

    The clean panel is written once and read back, so the three sheets share it.
    """
    clean = _staged_panel(spark, data_dir, "write_report")
    return write_report(
        report.report_observations(clean),
        report.report_incidence(metrics.incidence_7d(clean)),
        report.report_growth(metrics.growth_factor_7d(clean)),
        job_output_dir(spark, data_dir, "write_report") + "/report",
    )


# ---------------------------------------------------------------- checks


def check_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future-date check on raw rows of every country, tolerance 180 days."""
    return quality.check_future_dates(_observations(spark, data_dir), None, resolve_as_of(), DEFAULT_TOLERANCE_DAYS)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key check on raw rows of every country."""
    return quality.check_keys(_observations(spark, data_dir), None)


def check_incidence_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range check on unrounded incidence."""
    return quality.check_range(metrics.incidence_7d(_clean(spark, data_dir, resolve_as_of())))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three verdicts as one table; stored."""
    as_of = resolve_as_of()
    # Written once, so the raw table is read once for all three.
    days = _stored(cleaning.summarise_days(_observations(spark, data_dir)), spark, data_dir, "quality_report", "day_summary")
    in_range = quality.check_range(metrics.incidence_7d(cleaning.clean_days(days, None, as_of)))
    verdicts = quality.quality_report(*quality.raw_verdicts(days, None, as_of, DEFAULT_TOLERANCE_DAYS), in_range)
    return _stored(verdicts, spark, data_dir, "quality_report")


# ---------------------------------------------------------------- profiles and counts


def profile_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-field profile of the raw table."""
    return profile.profile_table(_observations(spark, data_dir))


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw table saved as CSV with a header; returns the profile as written."""
    prof = profile.profile_table(_observations(spark, data_dir))
    path = write_csv(prof, job_output_dir(spark, data_dir, "profile_export") + "/profile.csv")
    return read_dataset(spark, path, "csv", prof.schema)


def profile_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile statistics for each landed drop."""
    return profile.profile_per_batch(_observations(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and column listing of the raw table as landed."""
    return profile.table_shape(_observations(spark, data_dir))


def column_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest parsed measures and days of the raw table."""
    return profile.column_extent(_observations(spark, data_dir))


def null_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every raw column."""
    return profile.null_fraction(_observations(spark, data_dir))


def count_future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows dated after today, and rows without a valid day."""
    return profile.count_future_rows(_observations(spark, data_dir), resolve_as_of())


def count_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows lacking country, day or population."""
    return profile.count_incomplete_rows(_observations(spark, data_dir))


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus raw rows per (country, day) key."""
    return profile.count_duplicate_keys(_observations(spark, data_dir))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based profile of the raw table."""
    return profile.approx_profile(_observations(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (country, day) keys of the raw table."""
    return profile.approx_distinct_keys(_observations(spark, data_dir))


def approx_incidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of incidence per country."""
    return profile.approx_quantiles_by_entity(metrics.incidence_7d(_clean(spark, data_dir, resolve_as_of())))


# ---------------------------------------------------------------- drops and audits


def batch_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest drop against the rows that landed."""
    return audits.batch_manifest_reconciliation(read_table(spark, data_dir, "batches"), _observations(spark, data_dir))


def late_rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, undated and future-dated rows per landed drop (late = over 7 days)."""
    return audits.late_rows_per_batch(_observations(spark, data_dir), read_table(spark, data_dir, "batches"))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that landed more than once."""
    return audits.exact_duplicate_rows(_observations(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days published more than once, and whether cases were revised."""
    return audits.revision_history(_observations(spark, data_dir))


def population_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with varying or non-positive population."""
    return audits.population_changes(_observations(spark, data_dir))


def unknown_report_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-setting names that match no registered entity."""
    return audits.unknown_report_entities(
        read_table(spark, data_dir, "report_settings"),
        read_table(spark, data_dir, "locations"),
        _observations(spark, data_dir),
    )


def latest_panel_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by their share of unusable days."""
    return audits.latest_panel_quality_by_country(_observations(spark, data_dir), None, resolve_as_of())


def observed_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed names that misspell a registered one by case or padding."""
    return audits.observed_name_repairs(_observations(spark, data_dir), read_table(spark, data_dir, "locations"))


def running_total_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose running total doesn't follow from the new cases."""
    return audits.running_total_breaks(_observations(spark, data_dir), None, resolve_as_of())


def reporting_completeness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the final case counts is known so many days after the day."""
    return audits.reporting_completeness_by_delay(_observations(spark, data_dir), read_table(spark, data_dir, "batches"))


def drop_statistics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated statistics of all rows published in each month, from the stored sketches of the drops."""
    store = job_output_dir(spark, data_dir, "drop_statistics")
    sketches = drop_statistics.update_drop_statistics(_observations(spark, data_dir), store)
    months = read_table(spark, data_dir, "batches").select("batch_id", F.trunc("published_on", "MM").alias("published_month"))
    return drop_statistics.merged_statistics(sketches.join(months, "batch_id", "left"), "published_month")


# ---------------------------------------------------------------- composed runs


def _csv_records(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """All records of the table ``csv_files``, parsed once and stored; rejected files are recorded beside them."""
    files = read_table(spark, data_dir, "csv_files")
    _stored(rejected_files(files), spark, data_dir, job, "rejected_files")
    return load_csv_contents(files, f"{_run_dir(spark, data_dir, job)}/records")


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of CSV files in which only the order of files and lines says which row is last; stored."""
    records = _csv_records(spark, data_dir, "clean_csv_files")
    clean = cleaning.clean_observations(records, None, resolve_as_of())
    return cleaning.sort_panel(_stored(clean, spark, data_dir, "clean_csv_files", "clean_panel"))


def daily_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run over the publisher's CSV files; returns its check verdicts."""
    out_dir = _run_dir(spark, data_dir, "daily_run_from_csv")
    return daily.daily_materialization(_csv_records(spark, data_dir, "daily_run_from_csv"), out_dir)


def daily_materialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run with default parameters; returns its check verdicts."""
    out_dir = _run_dir(spark, data_dir, "daily_materialization")
    return daily.daily_materialization(_observations(spark, data_dir), out_dir)


def report_per_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports for every stored configuration, each below its own output folder."""
    root = job_output_dir(spark, data_dir, "report_per_setting")
    return per_setting.report_per_setting(
        _observations(spark, data_dir),
        read_table(spark, data_dir, "report_settings"),
        out_root=f"{root}/reports",
        staging_dir=f"{root}/staging",
    )


def checks_per_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three checks for every stored configuration."""
    settings = read_table(spark, data_dir, "report_settings")
    return per_setting.checks_per_setting(_observations(spark, data_dir), settings)


def incremental_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed drop in landing order to a stored panel, resuming where it stopped."""
    as_of = resolve_as_of()
    store = job_output_dir(spark, data_dir, "incremental_batch_load")
    batches = read_table(spark, data_dir, "batches")
    return incremental.incremental_batch_load(_observations(spark, data_dir), batches, store, None, as_of)


def upsert_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the drop with the highest id into the stored panel of all earlier drops."""
    as_of = resolve_as_of()
    raw = _observations(spark, data_dir)
    latest = raw.agg(F.max("batch_id").alias("b")).first()["b"]
    if latest is None:
        return cleaning.clean_observations(raw, None, as_of)
    store = job_output_dir(spark, data_dir, "upsert_clean_panel")
    return incremental.upsert_clean_panel(raw, int(latest), store, None, as_of)


# ---------------------------------------------------------------- streaming


def _observation_files(data_dir: str) -> str:
    # A glob over the stored table's file, so the file stream source can watch it.
    return f"{data_dir.rstrip('/')}/observations.parque[t]"


def _streamed_days(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The day summary that a streaming job maintains over the observations."""
    store, checkpoint = sp.paths(job_output_dir(spark, data_dir, job))
    sp.start_day_summaries(sp.observation_stream(spark, _observation_files(data_dir)), store, checkpoint).awaitTermination()
    return incremental.stored_days(spark, store)


def streaming_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel maintained by a streaming job over the observations, read back."""
    return cleaning.clean_days(_streamed_days(spark, data_dir, "streaming_clean_panel"), None, resolve_as_of())


def _streaming_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    root = job_output_dir(spark, data_dir, f"streaming_{metric}")
    store, checkpoint = sp.paths(root)
    refresh = sp.metric_refresher(spark, metric, store, f"{root}/{metric}")
    sp.start_day_summaries(sp.observation_stream(spark, _observation_files(data_dir)), store, checkpoint, after=refresh).awaitTermination()
    # Windows only look back, so later days don't change the rows up to today.
    return sp.stored_metric(spark, metric, f"{root}/{metric}", resolve_as_of())


def streaming_incidence_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence kept current by a streaming job, recomputed from the earliest changed day of each country on."""
    return _streaming_metric(spark, data_dir, "incidence_7d")


def streaming_growth_factor_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth kept current by a streaming job, recomputed from the earliest changed day of each country on."""
    return _streaming_metric(spark, data_dir, "growth_factor_7d")


def streaming_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning audit of all rows that a streaming job has read."""
    return cleaning.audit_days(_streamed_days(spark, data_dir, "streaming_cleaning_audit"), None, resolve_as_of())


def streaming_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key check of all rows that a streaming job has read."""
    days = _streamed_days(spark, data_dir, "streaming_key_check")
    return quality.raw_verdicts(days, None, resolve_as_of(), DEFAULT_TOLERANCE_DAYS)[1]


def streaming_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-field profile of all rows that a streaming job has read."""
    store, checkpoint = sp.paths(job_output_dir(spark, data_dir, "streaming_profile"))
    sp.start_profile(sp.observation_stream(spark, _observation_files(data_dir)), store, checkpoint).awaitTermination()
    return sp.stored_profile(spark, store)


def vintage_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence per landed drop for the countries it touched, beside the latest value."""
    return vintage.vintage_incidence(_observations(spark, data_dir), read_table(spark, data_dir, "batches"), resolve_as_of())
