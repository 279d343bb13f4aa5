"""Data-quality checks, each as one aggregate query returning a one-row verdict.

A check whose input lacks a column it needs fails with an explanation instead of
raising. Checks never stop other work: callers decide what a failure means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions.dates import format_date
from daypanel.functions.parsing import parse_day, parse_number
from daypanel.operators.cleaning import Entities, filter_entities

FUTURE_SCHEMA = T.StructType(
    [
        T.StructField("passed", T.BooleanType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("max_date", T.DateType(), True),
        T.StructField("as_of", T.DateType(), True),
        T.StructField("delta_days", T.IntegerType(), True),
        T.StructField("future_rows", T.LongType(), True),
        T.StructField("tolerance_days", T.IntegerType(), True),
    ]
)
KEYS_SCHEMA = T.StructType(
    [
        T.StructField("passed", T.BooleanType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("null_key_rows", T.LongType(), True),
        T.StructField("duplicate_rows", T.LongType(), True),
        T.StructField("nonpositive_population", T.LongType(), True),
        T.StructField("evaluated_rows", T.LongType(), True),
    ]
)
RANGE_SCHEMA = T.StructType(
    [
        T.StructField("passed", T.BooleanType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("out_of_range_rows", T.LongType(), True),
        T.StructField("evaluated_rows", T.LongType(), True),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("passed", T.BooleanType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("details", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


def _failure(spark: SparkSession, schema: T.StructType, error: str, **values) -> DataFrame:
    row = {f.name: None for f in schema.fields}
    row.update(passed=False, error=error, **values)
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def _missing(df: DataFrame, cols) -> list[str]:
    return [c for c in cols if c not in df.columns]


def check_future_dates(
    raw: DataFrame, entities: Entities, as_of: dt.date, tolerance_days: int = 0
) -> DataFrame:
    """Passes when the latest day of the selected rows is at most ``tolerance_days`` after ``as_of``.

    Entities are filtered only when the table has a country column. ``future_rows``
    counts days after ``as_of`` regardless of the tolerance. With no valid day the
    check fails with an explanation.
    """
    if "date" not in raw.columns:
        return _failure(
            raw.sparkSession, FUTURE_SCHEMA, "no 'date' column", as_of=as_of, future_rows=0,
            tolerance_days=int(tolerance_days),
        )
    rows = filter_entities(raw, entities) if "country" in raw.columns else raw
    day = parse_day("date")
    agg = rows.agg(F.max(day).alias("max_date"), F.count_if(day > F.lit(as_of)).alias("future_rows"))
    return future_dates_verdict(agg, F.lit(as_of), F.lit(int(tolerance_days)))


def check_keys(raw: DataFrame, entities: Entities) -> DataFrame:
    """Passes when no selected row lacks a day or population, no (country, day) repeats
    and no population is zero or negative. No selected rows pass with zero counts."""
    missing = _missing(raw, ["country", "date", "population"])
    if missing:
        return _failure(raw.sparkSession, KEYS_SCHEMA, f"missing columns: {', '.join(missing)}")
    day, pop = parse_day("date"), parse_number("population")
    agg = filter_entities(raw, entities).agg(
        F.count_if(day.isNull() | pop.isNull()).alias("null_key_rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col("country"), day))).alias("duplicate_rows"),
        F.count_if(pop <= F.lit(0.0)).alias("nonpositive_population"),
        F.count(F.lit(1)).alias("evaluated_rows"),
    )
    return keys_verdict(agg)


def day_counts(as_of: Column) -> list[Column]:
    """What the two raw checks count, as aggregates over rows of ``cleaning.summarise_days``."""

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    rows = F.col("rows")
    return [
        F.max("date").alias("max_date"),
        total(F.when(F.col("date") > as_of, rows)).alias("future_rows"),
        total(F.when(F.col("date").isNull(), rows).otherwise(F.col("null_population_rows"))).alias("null_key_rows"),
        total(rows - 1).alias("duplicate_rows"),
        total(F.col("nonpositive_population_rows")).alias("nonpositive_population"),
        total(rows).alias("evaluated_rows"),
    ]


def future_dates_verdict(counts: DataFrame, as_of: Column, tolerance_days: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """The verdict of ``check_future_dates`` from its counts."""
    delta = F.datediff("max_date", as_of)
    return counts.select(
        *keys,
        F.coalesce(delta <= tolerance_days, F.lit(False)).alias("passed"),
        F.when(F.col("max_date").isNull(), F.lit("no valid date among the selected rows")).alias("error"),
        "max_date",
        as_of.alias("as_of"),
        delta.alias("delta_days"),
        "future_rows",
        tolerance_days.alias("tolerance_days"),
    )


def keys_verdict(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The verdict of ``check_keys`` from its counts."""
    passed = (
        (F.col("null_key_rows") == 0) & (F.col("duplicate_rows") == 0) & (F.col("nonpositive_population") == 0)
    )
    return counts.select(
        *keys,
        passed.alias("passed"),
        F.lit(None).cast("string").alias("error"),
        "null_key_rows",
        "duplicate_rows",
        "nonpositive_population",
        "evaluated_rows",
    )


def raw_verdicts(days: DataFrame, entities: Entities, as_of: dt.date, tolerance_days: int) -> tuple[DataFrame, DataFrame]:
    """``check_future_dates`` and ``check_keys`` from the summary of ``cleaning.summarise_days``."""
    counts = filter_entities(days, entities).agg(*day_counts(F.lit(as_of)))
    return future_dates_verdict(counts, F.lit(as_of), F.lit(int(tolerance_days))), keys_verdict(counts)


def out_of_range(c: Column | str, lo: float = 0.0, hi: float = 2000.0) -> Column:
    """True when the value lies strictly below ``lo`` or above ``hi``; null and NaN never match."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((c < F.lit(lo)) | ((c > F.lit(hi)) & ~F.isnan(c)), F.lit(False))


def filter_out_of_range(df: DataFrame, col: str = "incidence_7d", lo: float = 0.0, hi: float = 2000.0) -> DataFrame:
    """Rows whose value lies outside the inclusive range [lo, hi]."""
    return df.where(out_of_range(col, lo, hi))


def check_range(df: DataFrame, col: str = "incidence_7d", lo: float = 0.0, hi: float = 2000.0) -> DataFrame:
    """Passes when no value lies outside [lo, hi]; an empty input passes."""
    if col not in df.columns:
        return _failure(df.sparkSession, RANGE_SCHEMA, f"no '{col}' column")
    agg = df.agg(F.count_if(out_of_range(col, lo, hi)).alias("out_of_range_rows"), F.count(F.lit(1)).alias("evaluated_rows"))
    return agg.select(
        (F.col("out_of_range_rows") == 0).alias("passed"),
        F.lit(None).cast("string").alias("error"),
        "out_of_range_rows",
        "evaluated_rows",
    )


def _as_text(c: Column, dtype: T.DataType) -> Column:
    return format_date(c) if isinstance(dtype, T.DateType) else c.cast("string")


def verdict_row(result: DataFrame, check: str, dataset: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """A check result as (check, dataset, passed, error, details), after any ``keys``.

    ``details`` maps each other non-null field to its value as text, dates as
    YYYY-MM-DD, in the check's field order.
    """
    fields = [f for f in result.schema.fields if f.name not in ("passed", "error", *keys)]
    entries = F.array(
        *[
            F.struct(F.lit(f.name).alias("key"), _as_text(F.col(f.name), f.dataType).alias("value"))
            for f in fields
        ]
    )
    details = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    return result.select(
        *keys,
        F.lit(check).alias("check"),
        F.lit(dataset).alias("dataset"),
        F.col("passed"),
        F.col("error"),
        details.alias("details"),
    )


def quality_report(future: DataFrame, keys: DataFrame, incidence_range: DataFrame) -> DataFrame:
    """The three verdicts as one table: future dates and keys on raw, range on incidence."""
    return (
        verdict_row(future, "future_dates", "raw")
        .unionByName(verdict_row(keys, "keys", "raw"))
        .unionByName(verdict_row(incidence_range, "incidence_range", "incidence_7d"))
    )
