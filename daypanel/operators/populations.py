"""Population figures as periods of validity, and the period that each day falls into.

Publishers revise a country's population now and then, and leave it out or write zero on other days. A figure is taken to hold until
another one replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import clip_lower, finite_or_null, rate_per
from daypanel.operators.metrics import PER_CAPITA
from daypanel.operators.windows import entity_window


def population_periods(days: DataFrame) -> DataFrame:
    """``country``, ``valid_from``, ``valid_until`` (the last day included) and ``population``, from one row for each country and day.

    Only positive, finite figures count. The periods of a country follow one another without gaps from its first day to its last: the
    first figure also holds for the days before it. A country without any figure has no period.
    """
    whole, w = Window.partitionBy("country"), entity_window()
    spanned = days.select("country", "date", "population", F.min("date").over(whole).alias("first_day"), F.max("date").over(whole).alias("last_day"))
    figures = spanned.where(finite_or_null("population") > 0).withColumn("before", F.lag("population").over(w))
    starts = figures.where(~F.col("population").eqNullSafe(F.col("before")))
    return starts.select(
        "country",
        F.when(F.col("before").isNull(), F.col("first_day")).otherwise(F.col("date")).alias("valid_from"),
        F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.col("last_day")).alias("valid_until"),
        "population",
    )


def with_period(days: DataFrame, periods: DataFrame) -> DataFrame:
    """``days`` without their own population, each with the one period that it falls into.

    A period stands in every month that it touches. So days meet periods of their own country and month only, however many a country has.
    """
    months = F.sequence(F.trunc("valid_from", "MM"), F.trunc("valid_until", "MM"), F.expr("interval 1 month"))
    listed = periods.select("country", F.explode(months).alias("month"), "valid_from", "valid_until", "population")
    return (
        days.drop("population")
        .withColumn("month", F.trunc("date", "MM"))
        .join(listed, ["country", "month"])
        .where(F.col("date").between(F.col("valid_from"), F.col("valid_until")))
        .drop("month")
    )


def cases_by_population_period(days: DataFrame) -> DataFrame:
    """Each population period with the days that report cases, their cases, and the daily cases per 100,000 inhabitants.

    Negative counts are corrections and count as zero. Periods without a reported day have 0 days and cases, and no rate.
    """
    periods = population_periods(days)
    reported = with_period(days.where(finite_or_null("new_cases").isNotNull()), periods)
    key = ["country", "valid_from"]
    cases = reported.groupBy(*key).agg(F.count(F.lit(1)).alias("case_days"), F.sum(clip_lower("new_cases")).alias("cases"))
    counted = periods.join(cases, key, "left").fillna(0, ["case_days", "cases"])
    return counted.select(
        "country", "valid_from", "valid_until", "population", "case_days", "cases",
        F.when(F.col("case_days") > 0, rate_per(F.col("cases") / F.col("case_days"), "population", PER_CAPITA)).alias("daily_rate"),
    )
