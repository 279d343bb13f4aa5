"""Formatting of the three report sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.functions.numeric import finite_or_null, round_half_even, to_nullable_long

OBSERVATION_SHEET = ("country", "date", "new_cases", "people_vaccinated", "population")
INCIDENCE_SHEET = ("date", "country", "incidence_7d")
GROWTH_SHEET = ("week_end", "country", "weekly_cases", "growth_factor_7d")


def select_present(df: DataFrame, cols) -> DataFrame:
    """The listed columns that exist, in the order given."""
    return df.select(*[c for c in cols if c in df.columns])


def report_observations(clean: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The clean panel's five columns, unrounded, ordered by country then date.

    ``keys`` name leading columns to keep (and order by first), such as a report id.
    """
    return select_present(clean, (*keys, *OBSERVATION_SHEET)).orderBy(*keys, "country", "date")


def report_incidence(incidence: DataFrame, digits: int = 3, keys: tuple[str, ...] = ()) -> DataFrame:
    """Incidence rounded to ``digits`` decimals, ties to even; infinities kept."""
    df = incidence
    if "incidence_7d" in df.columns:
        df = df.withColumn("incidence_7d", round_half_even(F.col("incidence_7d").cast("double"), digits))
    return select_present(df, (*keys, *INCIDENCE_SHEET)).orderBy(*keys, "country", "date")


def report_growth(growth: DataFrame, digits: int = 3, keys: tuple[str, ...] = ()) -> DataFrame:
    """Whole weekly cases and a rounded factor; infinities become null, every row is kept."""
    df = growth
    if "weekly_cases" in df.columns:
        df = df.withColumn("weekly_cases", to_nullable_long(F.col("weekly_cases").cast("double")))
    if "growth_factor_7d" in df.columns:
        df = df.withColumn(
            "growth_factor_7d", round_half_even(finite_or_null(F.col("growth_factor_7d").cast("double")), digits)
        )
    return select_present(df, (*keys, *GROWTH_SHEET)).orderBy(*keys, "country", "week_end")
