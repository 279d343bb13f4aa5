"""Reports and checks for every stored report configuration, computed together.

A configuration selects entities and a reference day. Cleaning keeps the last row
per (country, day), so the clean panel for day D is the panel over all days cut at
D; and incidence or growth on a day depends only on rows up to that day. The
shared panel and metrics are therefore computed once, and each configuration is a
join of them against its exploded entity list with ``date <= as_of``: one
distributed job for all configurations instead of one pipeline run per row.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.functions.dates import resolve_as_of
from daypanel.operators import metrics, quality, report
from daypanel.operators.cleaning import CLEAN_COLUMNS, dedupe_keep_last, drop_incomplete_rows, summarise_days
from daypanel.sinks.writers import put_in_place, read_dataset, write_bucketed, write_dataset
from daypanel.sources.observations import typed_observations
from daypanel.sources.tables import filesystem

DATASETS = ("observations", "incidence_7d", "growth_factor_7d")
DAY_SLICES = 16


def selections(settings: DataFrame, today: dt.date) -> DataFrame:
    """(report_id, country, as_of) for each distinct non-null selected name of each setting."""
    return (
        settings.select(
            "report_id",
            F.explode("countries").alias("country"),
            F.coalesce("as_of", F.lit(today)).alias("as_of"),
        )
        .where(F.col("country").isNotNull())
        .distinct()
    )


def shared_panel(raw: DataFrame, picks: DataFrame) -> DataFrame:
    """The clean panel over all days of every entity that some setting selects.

    Raw rows of unselected entities are dropped by a semi-join before the
    deduplication shuffle.
    """
    selected = raw.join(picks.select("country").distinct(), "country", "left_semi")
    latest = dedupe_keep_last(typed_observations(selected).where(F.col("date").isNotNull()))
    return drop_incomplete_rows(latest).select(*CLEAN_COLUMNS)


def _shared(raw: DataFrame, picks: DataFrame, clean: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    clean = clean if clean is not None else shared_panel(raw, picks)
    return clean, metrics.incidence_7d(clean), metrics.growth_factor_7d(clean)


def _chosen(df: DataFrame, picks: DataFrame, day_col: str) -> DataFrame:
    """The rows of ``df`` once for each setting that selects their country.

    A country that many settings name would expand in one task, so its days are dealt into slices.
    """
    slices = F.explode(F.sequence(F.lit(0), F.lit(DAY_SLICES - 1)))
    sliced = df.withColumn("_slice", F.pmod(F.hash(day_col), F.lit(DAY_SLICES)))
    return sliced.join(picks.withColumn("_slice", slices), ["country", "_slice"]).drop("_slice")


def _per_report(df: DataFrame, picks: DataFrame, day_col: str) -> DataFrame:
    """The rows of ``df`` that each setting selects, up to its reference day."""
    return _chosen(df, picks, day_col).where(F.col(day_col) <= F.col("as_of")).drop("as_of")


def report_tables(
    raw: DataFrame, settings: DataFrame, today: dt.date | None = None, clean: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The three report sheets of every setting, each with a leading ``report_id``.

    ``clean`` may pass an already materialised ``shared_panel`` to build from.
    """
    today = resolve_as_of(today)
    picks = selections(settings, today)
    clean, incidence, growth = _shared(raw, picks, clean)
    keys = ("report_id",)
    return {
        "observations": report.report_observations(_per_report(clean, picks, "date"), keys=keys),
        "incidence_7d": report.report_incidence(_per_report(incidence, picks, "date"), keys=keys),
        "growth_factor_7d": report.report_growth(_per_report(growth, picks, "week_end"), keys=keys),
    }


def report_per_setting(
    raw: DataFrame,
    settings: DataFrame,
    out_root: str,
    staging_dir: str,
    today: dt.date | None = None,
    parallel_moves: int = 8,
) -> DataFrame:
    """Write each setting's three report datasets under ``<out_root>/<output_dir>``.

    All settings are computed in one pass and staged once per dataset, partitioned by
    ``report_id``. A setting's staged folders are its report, so they are renamed into
    place without another Spark job. A setting that selects nothing gets empty datasets.
    Of settings that share an output folder the one with the highest id stays.
    Returns (report_id, dataset, rows).
    """
    spark = raw.sparkSession
    today = resolve_as_of(today)
    staging = posixpath.join(staging_dir.rstrip("/"), f"run-{uuid.uuid4().hex}")
    # The shared panel feeds all three sheets: write it once, bucketed by country so
    # the metric windows need no shuffle, and build from the copy.
    panel = write_bucketed(
        shared_panel(raw, selections(settings, today)), posixpath.join(staging, "panel"), "country", ("country", "date")
    )
    counts = []
    for name, df in report_tables(raw, settings, today, clean=panel).items():
        path = posixpath.join(staging, name)
        df.write.partitionBy("report_id").parquet(path)
        spark.createDataFrame([], df.drop("report_id").schema).write.parquet(posixpath.join(staging, "empty", name))
        staged = spark.read.schema(df.schema).parquet(path)
        counts.append(staged.groupBy("report_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(name)))
    grid = settings.select("report_id", F.explode(F.array(*[F.lit(d) for d in DATASETS])).alias("dataset"))
    result = grid.join(reduce(DataFrame.unionByName, counts), ["report_id", "dataset"], "left").select(
        "report_id", "dataset", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    # The counts are stored before the files that they are taken from move.
    result = read_dataset(spark, write_dataset(result, posixpath.join(staging, "counts")))

    # One row per setting (a configuration table, not data).
    targets = settings.groupBy("output_dir").agg(F.max("report_id").alias("report_id")).collect()

    def publish(target) -> None:
        report_dir = posixpath.join(staging, "reports", str(target["report_id"]))
        fs, folder = filesystem(spark, report_dir)
        fs.mkdirs(folder)
        for name in DATASETS:
            _, rows = filesystem(spark, posixpath.join(staging, name, f"report_id={target['report_id']}"))
            _, place = filesystem(spark, posixpath.join(report_dir, name))
            if fs.exists(rows):
                if not fs.rename(rows, place):
                    raise OSError(f"can't rename {rows} to {place}")
            else:
                _, empty = filesystem(spark, posixpath.join(staging, "empty", name))
                conf = spark.sparkContext._jsc.hadoopConfiguration()
                spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, empty, fs, place, False, conf)
        put_in_place(spark, report_dir, posixpath.join(out_root.rstrip("/"), target["output_dir"].strip("/")))

    with ThreadPoolExecutor(max_workers=parallel_moves) as pool:
        list(pool.map(publish, targets))
    return result


def checks_per_setting(raw: DataFrame, settings: DataFrame, today: dt.date | None = None) -> DataFrame:
    """The three data-quality verdicts of every setting, as quality_report gives them.

    Raw rows of countries that some setting selects first collapse to counts per
    country and day with a map-side partial aggregation; only those counts are joined
    to the settings' selections.
    """
    today = resolve_as_of(today)
    picks = selections(settings, today)
    conf = settings.select(
        "report_id",
        F.coalesce("as_of", F.lit(today)).alias("as_of"),
        F.coalesce("tolerance_days", F.lit(0)).cast("int").alias("tolerance_days"),
    )
    days = summarise_days(raw.join(picks.select("country").distinct(), "country", "left_semi"))
    counts = _chosen(days, picks, "date").groupBy("report_id").agg(*quality.day_counts(F.col("as_of")))
    s = conf.join(counts, "report_id", "left").fillna(0)
    future = quality.future_dates_verdict(s, F.col("as_of"), F.col("tolerance_days"), ("report_id",))
    keys = quality.keys_verdict(s, ("report_id",))
    zero = F.lit(0).cast("bigint")
    _, incidence, _ = _shared(raw, picks)
    inc = _per_report(incidence, picks, "date").groupBy("report_id").agg(
        F.count_if(quality.out_of_range("incidence_7d")).alias("out_of_range_rows"),
        F.count(F.lit(1)).alias("evaluated_rows"),
    )
    r = conf.select("report_id").join(inc, "report_id", "left")
    out_rows = F.coalesce("out_of_range_rows", zero)
    rng = r.select(
        "report_id",
        (out_rows == 0).alias("passed"),
        F.lit(None).cast("string").alias("error"),
        out_rows.alias("out_of_range_rows"),
        F.coalesce("evaluated_rows", zero).alias("evaluated_rows"),
    )
    return (
        quality.verdict_row(future, "future_dates", "raw", ("report_id",))
        .unionByName(quality.verdict_row(keys, "keys", "raw", ("report_id",)))
        .unionByName(quality.verdict_row(rng, "incidence_range", "incidence_7d", ("report_id",)))
    )
