"""Table profiles and whole-table counts, each a single aggregation.

Every statistic here is an aggregate with a partial (map-side) step, so a profile
over any volume moves only one partial row per task to the final aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions.parsing import is_missing_token, parse_day, parse_number

PROFILE_COLUMNS = (
    "n_rows",
    "n_columns",
    "columns",
    "dtypes",
    "min_new_cases",
    "max_new_cases",
    "pct_na_new_cases",
    "pct_na_people_vaccinated",
    "min_date",
    "max_date",
)


def _listing(df: DataFrame, parsed_date: bool) -> tuple[str, str]:
    names = ", ".join(df.columns)
    types = ", ".join(
        f"{name}:{'date' if parsed_date and name == 'date' else dtype}" for name, dtype in df.dtypes
    )
    return names, types


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count, column names and 'name:type' listing, types as Spark names."""
    names, types = _listing(df, parsed_date=False)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(names).alias("columns"),
        F.lit(types).alias("dtypes"),
    )


def _missing_share(df: DataFrame, name: str):
    if name not in df.columns:
        return F.lit(None).cast("double")
    field = df.schema[name]
    missing = is_missing_token(name) if isinstance(field.dataType, T.StringType) else F.col(name).isNull()
    return F.avg(missing.cast("double"))


def _parsed_number(df: DataFrame, name: str):
    if name not in df.columns:
        return F.lit(None).cast("double")
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_number(name)
    return F.col(name).cast("double")


def _parsed_day(df: DataFrame, name: str = "date"):
    if name not in df.columns:
        return F.lit(None).cast("date")
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_day(name)
    return F.col(name).cast("date")


def profile_aggregates(df: DataFrame) -> list:
    """The eight computed profile statistics (all but the two listings)."""
    cases = _parsed_number(df, "new_cases")
    day = _parsed_day(df)
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.min(cases).alias("min_new_cases"),
        F.max(cases).alias("max_new_cases"),
        _missing_share(df, "new_cases").alias("pct_na_new_cases"),
        _missing_share(df, "people_vaccinated").alias("pct_na_people_vaccinated"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
    ]


def profile_table(df: DataFrame) -> DataFrame:
    """Ten-field profile of a raw table, as one row.

    Missing shares count nulls and missing-value tokens (junk text is not missing);
    the minimum and maximum use parsed values. The type listing shows ``date`` as
    a date because the profile is taken after the day is parsed. An absent column
    gives null statistics.
    """
    names, types = _listing(df, parsed_date="date" in df.columns)
    return df.agg(*profile_aggregates(df)).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(names).alias("columns"),
        F.lit(types).alias("dtypes"),
        "min_new_cases",
        "max_new_cases",
        "pct_na_new_cases",
        "pct_na_people_vaccinated",
        "min_date",
        "max_date",
    )


def profile_per_batch(raw: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """The computed profile statistics for each landed drop separately."""
    return raw.groupBy(batch_col).agg(*profile_aggregates(raw))


def column_extent(raw: DataFrame, measures=("new_cases", "people_vaccinated", "population")) -> DataFrame:
    """Least and greatest parsed value of each measure and of the day; nulls ignored."""
    aggs = []
    for m in measures:
        v = _parsed_number(raw, m)
        aggs += [F.min(v).alias(f"min_{m}"), F.max(v).alias(f"max_{m}")]
    day = _parsed_day(raw)
    aggs += [F.min(day).alias("min_date"), F.max(day).alias("max_date")]
    return raw.agg(*aggs)


def null_fraction(df: DataFrame) -> DataFrame:
    """Share of missing values per column, one row per column in table order.

    Text fields count nulls and missing-value tokens; other types count nulls.
    One aggregation computes every share, then ``stack`` turns it into rows.
    """
    wide = df.agg(*[_missing_share(df, c).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', c{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, null_fraction)")


def count_future_rows(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows dated after ``as_of`` and rows without a valid day."""
    day = parse_day("date")
    return raw.agg(
        F.count_if(day > F.lit(as_of)).alias("future_rows"),
        F.count_if(day.isNull()).alias("undated_rows"),
    )


def count_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Rows lacking a country, a valid day or a parsed population, each counted once."""
    incomplete = F.col("country").isNull() | parse_day("date").isNull() | parse_number("population").isNull()
    return raw.agg(F.count_if(incomplete).alias("incomplete_rows"))


def count_where(df: DataFrame, **predicates) -> DataFrame:
    """One row counting, for each named predicate, the rows where it holds (0 on no rows)."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def count_duplicate_keys(raw: DataFrame, keys=None) -> DataFrame:
    """Surplus rows per key over the whole table; nulls equal each other.

    ``keys`` are column expressions, by default the exact country text and the
    parsed day. The key count comes from a grouping (partial aggregation collapses
    repeats on the map side) rather than from collecting keys anywhere.
    """
    keys = keys or [F.col("country"), parse_day("date").alias("day")]
    keys = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return keys.agg(
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )


def approx_profile(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Cheap profile of a very large table: exact row count, HyperLogLog++ distinct
    countries (about 1% standard error) and Greenwald-Khanna case quantiles."""
    cases = parse_number("new_cases")
    finite = F.when(F.abs(cases) < F.lit(float("inf")), cases)
    q = F.percentile_approx(finite, [0.5, 0.9, 0.99], accuracy)
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("country", rsd=0.01).alias("approx_distinct_countries"),
        q.alias("_q"),
    ).select(
        "n_rows",
        "approx_distinct_countries",
        F.col("_q")[0].alias("p50_new_cases"),
        F.col("_q")[1].alias("p90_new_cases"),
        F.col("_q")[2].alias("p99_new_cases"),
    )


def approx_distinct_keys(raw: DataFrame) -> DataFrame:
    """Exact row count, estimated distinct (country, day) keys and estimated surplus rows."""
    key = F.struct(F.col("country"), parse_day("date"))
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct(key, rsd=0.01).alias("approx_distinct_keys"),
    ).withColumn("approx_duplicate_rows", F.col("raw_rows") - F.col("approx_distinct_keys"))


def approx_quantiles_by_entity(
    df: DataFrame, value: str = "incidence_7d", entity: str = "country", accuracy: int = 10_000
) -> DataFrame:
    """Per entity: exact row count and approximate median and 90th percentile."""
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return df.groupBy(entity).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        entity,
        "n_rows",
        F.col("_q")[0].alias("p50_incidence"),
        F.col("_q")[1].alias("p90_incidence"),
    )
