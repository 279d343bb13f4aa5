"""Maintaining cleaning results continuously from observations read as a stream.

Each micro-batch is reduced to a summary of the days that it has rows for, and the summary is stored in a folder of its own (see
``drop_folders``). Panel, audit and key check are what all summaries say together, so rows may arrive in any order and years late. Spark's
checkpoint keeps which files were read. A micro-batch that is repeated after a failure finds its folder and changes nothing.
A store and its checkpoint belong together: with a new checkpoint, start a new store.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions.parsing import is_missing_token, parse_day, parse_number
from daypanel.operators import metrics
from daypanel.operators.cleaning import CLEAN_COLUMNS, Entities, clean_days, drop_incomplete_rows, filter_entities, summarise_days
from daypanel.operators.profile import PROFILE_COLUMNS
from daypanel.plans.drop_folders import add_parts, read_parts
from daypanel.plans.incremental import SUMMARY_SCHEMA, stored_days
from daypanel.sources.observations import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

Callback = Callable[[int], None]


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed observation files (Parquet) under ``source`` read as a stream."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def store_batches(stream: DataFrame, store_root: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame], once: bool, after: Callback | None = None):
    """Store the summary of each micro-batch in its folder, then call ``after`` with its id. ``once`` stops when all landed files are read."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_parts(summarise(batch).withColumn("part", F.lit(batch_id).cast("bigint")), store_root, [batch_id])
        if after is not None:
            after(batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    return (writer.trigger(availableNow=True) if once else writer).start()


def start_day_summaries(stream: DataFrame, store_root: str, checkpoint: str, once: bool = True, after: Callback | None = None):
    """Start maintaining the store from which panel, audit and key check are read (see ``stored_days``)."""
    return store_batches(stream, store_root, checkpoint, summarise_days, once, after)


def stored_clean_panel(spark: SparkSession, store_root: str, as_of: dt.date, entities: Entities = None) -> DataFrame:
    """The clean panel of the maintained store, up to ``as_of``."""
    return clean_days(stored_days(spark, store_root), entities, as_of)


# ---------------------------------------------------------------- metrics kept current

_METRICS = {
    "incidence_7d": (metrics.incidence_7d, "date", ("incidence_7d",)),
    "growth_factor_7d": (metrics.growth_factor_7d, "week_end", ("weekly_cases", "growth_factor_7d")),
}


def metric_refresher(spark: SparkSession, metric: str, store_root: str, metric_root: str, entities: Entities = None) -> Callback:
    """A callback for ``start_day_summaries`` that keeps ``metric`` current in ``metric_root``.

    A row changes the metric on its own day and on later ones of its country, never before. So for each country in a
    micro-batch, every day from the earliest changed one on gets a new row, without a value where the metric has none any more.
    """
    compute, day, values = _METRICS[metric]

    def refresh(batch_id: int) -> None:
        batch = read_parts(spark, store_root, SUMMARY_SCHEMA).where((F.col("part") == batch_id) & F.col("date").isNotNull())
        changed = batch.groupBy(F.col("country").alias("changed_country")).agg(F.min("date").alias("since"))
        # Rows without a country match nothing here, and have no metric.
        days = stored_days(spark, store_root, batch_id).join(changed, F.col("country") == F.col("changed_country")).where("date IS NOT NULL")
        panel = filter_entities(drop_incomplete_rows(days), entities).select(*CLEAN_COLUMNS)
        current = compute(panel).withColumnRenamed(day, "date")
        rows = days.where("date >= since").select("country", "date").join(current, ["country", "date"], "left")
        add_parts(rows.withColumn("part", F.lit(batch_id).cast("bigint")), metric_root, [batch_id])

    return refresh


def stored_metric(spark: SparkSession, metric: str, metric_root: str, as_of: dt.date) -> DataFrame:
    """The current rows of a metric up to ``as_of``: of each day what the last micro-batch that changed it says."""
    _, day, values = _METRICS[metric]
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("date", T.DateType()), *[T.StructField(v, T.DoubleType()) for v in values]])
    latest = read_parts(spark, metric_root, schema).where(F.col("date") <= as_of).groupBy("country", "date").agg(*[F.max_by(v, "part").alias(v) for v in values])
    return latest.where(F.col(values[0]).isNotNull()).select(F.col("date").alias(day), "country", *values)


# ---------------------------------------------------------------- running profile

_PROFILE_TYPES = {"n_rows": "long", "min_new_cases": "double", "max_new_cases": "double", "na_new_cases": "long", "na_people_vaccinated": "long", "min_date": "date", "max_date": "date"}
PROFILE_SCHEMA = T.StructType([T.StructField(name, {"long": T.LongType(), "double": T.DoubleType(), "date": T.DateType()}[kind]) for name, kind in _PROFILE_TYPES.items()])


def profile_counts(rows: DataFrame) -> DataFrame:
    """What the profile needs to know of some rows, as one row. Counts add up, and extremes combine."""
    cases, day = parse_number("new_cases"), parse_day("date")
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(cases).alias("min_new_cases"),
        F.max(cases).alias("max_new_cases"),
        F.count_if(is_missing_token("new_cases")).alias("na_new_cases"),
        F.count_if(is_missing_token("people_vaccinated")).alias("na_people_vaccinated"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
    )


def start_profile(stream: DataFrame, store_root: str, checkpoint: str, once: bool = True):
    """Start the running profile: a row of counts for each micro-batch."""
    return store_batches(stream, store_root, checkpoint, profile_counts, once)


def stored_profile(spark: SparkSession, store_root: str) -> DataFrame:
    """The ten-field profile of all rows read so far."""
    combine = {"min": F.min, "max": F.max}
    counts = read_parts(spark, store_root, PROFILE_SCHEMA).agg(*[combine.get(c[:3], F.sum)(c).alias(c) for c in PROFILE_SCHEMA.fieldNames()])
    types = ", ".join(f"{f.name}:{'date' if f.name == 'date' else f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA.fields)
    rows = F.coalesce("n_rows", F.lit(0))
    return counts.select(
        rows.alias("n_rows"),
        F.lit(len(OBSERVATION_COLUMNS)).cast("int").alias("n_columns"),
        F.lit(", ".join(OBSERVATION_COLUMNS)).alias("columns"),
        F.lit(types).alias("dtypes"),
        "min_new_cases",
        "max_new_cases",
        *[F.try_divide(F.col(f"na_{c}").cast("double"), rows.cast("double")).alias(f"pct_na_{c}") for c in ("new_cases", "people_vaccinated")],
        "min_date",
        "max_date",
    ).select(*PROFILE_COLUMNS)


def paths(root: str) -> tuple[str, str]:
    """(store, checkpoint) folders of one streaming job below ``root``."""
    root = root.rstrip("/")
    return posixpath.join(root, "store"), posixpath.join(root, "checkpoint")
