"""Statistics of each landed drop, kept as sketches that can be merged later.

A drop is read once. Its distinct countries and country-days are kept as HyperLogLog sketches and its case counts as a KLL sketch, a few
kilobytes for a drop of any size. The sketches of any set of drops merge to the statistics of all their rows together, so
questions about months, publishers or the whole history never read the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions.numeric import finite_or_null
from daypanel.functions.parsing import parse_day, parse_number
from daypanel.plans.drop_folders import add_parts, finished_parts, read_parts

#: Distinct counts are kept in 2 ** 12 registers, which gives a standard error of 1.6 %.
REGISTERS = 12
#: With this size, the rank of a quantile is off by 0.7 % at most, in 99 of 100 cases.
QUANTILE_SIZE = 400
QUANTILES = {"p50_new_cases": 0.5, "p90_new_cases": 0.9, "p99_new_cases": 0.99}

SKETCH_SCHEMA = T.StructType(
    [
        T.StructField("n_rows", T.LongType()),
        *[T.StructField(c, T.BinaryType()) for c in ("countries", "country_days", "cases")],
    ]
)


def sketch_drops(raw: DataFrame) -> DataFrame:
    """``batch_id``, ``n_rows`` and the sketches of each drop. Tasks sketch their rows first, so a large drop isn't shuffled."""
    day = parse_day("date")
    key = F.when(F.col("country").isNotNull() & day.isNotNull(), F.xxhash64("country", day))
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("country", REGISTERS).alias("countries"),
        F.hll_sketch_agg(key, REGISTERS).alias("country_days"),
        F.kll_sketch_agg_double(finite_or_null(parse_number("new_cases")), QUANTILE_SIZE).alias("cases"),
    )


def update_drop_statistics(raw: DataFrame, store_root: str) -> DataFrame:
    """Add the drops that aren't in the store yet, and return the sketches of all drops.

    Stored drops are not read again, so a drop should be complete when it is added.
    """
    done = finished_parts(raw.sparkSession, store_root)
    new = raw.where(F.col("batch_id").isNotNull() & ~F.col("batch_id").isin(done))
    add_parts(sketch_drops(new).withColumnRenamed("batch_id", "part"), store_root)
    return read_parts(raw.sparkSession, store_root, SKETCH_SCHEMA).withColumnRenamed("part", "batch_id")


def merged_statistics(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """Statistics of all rows of the drops in each group, or of all drops together.

    ``distinct_countries`` and ``distinct_country_days`` are estimates, as are the quantiles of finite case counts, which are null where there are none.
    """
    merged = sketches.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_drops"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("countries").alias("countries"),
        F.hll_union_agg("country_days").alias("country_days"),
        F.kll_merge_agg_double("cases", QUANTILE_SIZE).alias("cases"),
    )
    has_cases = F.kll_sketch_get_n_double("cases") > 0
    return merged.select(
        *[c for c in merged.columns if c not in ("countries", "country_days", "cases")],
        F.hll_sketch_estimate("countries").alias("distinct_countries"),
        F.hll_sketch_estimate("country_days").alias("distinct_country_days"),
        *[F.when(has_cases, F.kll_sketch_get_quantile_double("cases", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
    )
