"""How an epidemic moves in each country: waves, reproduction, outliers, forecasts.

All start from published rows of the raw table and need one shuffle by country after deduplication. Windows over
calendar distances use ranges of days, so missing days never shift them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import clip_lower, finite_or_null, rate_per
from daypanel.functions.parsing import parse_number
from daypanel.operators.cleaning import Entities, latest_days
from daypanel.operators.metrics import PER_CAPITA, WINDOW_ROWS
from daypanel.operators.windows import entity_window, lag_rows, last_known, rolling_mean, rolling_sum

#: Shares of infections that a case passes on after 1 to 7 days.
SERIAL_INTERVAL = (0.1, 0.15, 0.2, 0.2, 0.15, 0.1, 0.1)
#: How much of the recent weekly growth a forecast carries on.
DAMPING = 0.8
#: Above this, exponentials leave the range of doubles.
_LARGEST_LOG = 709.0


def case_days(raw: DataFrame, entities: Entities, as_of: dt.date, extra: tuple[str, ...] = ()) -> DataFrame:
    """The last published row of each selected country and day that has a finite number of cases."""
    return latest_days(raw, entities, as_of, extra).where(finite_or_null("new_cases").isNotNull())


def recovered_incidence_7d(raw: DataFrame, entities: Entities = None, as_of: dt.date | None = None, max_age_days: int = 14) -> DataFrame:
    """Seven-row incidence that also counts days on which only the vaccination figure is missing.

    Such a day takes the country's last known figure if that is at most ``max_age_days`` old; ``vaccinated_on`` says from which day
    it comes. Vaccinations are published less often than cases, and cleaning drops every day without them. ``incidence_7d`` is null
    where its seven rows don't all have a rate.
    """
    w = entity_window()
    known = last_known(F.struct("people_vaccinated", F.col("date").alias("on")), F.col("people_vaccinated").isNotNull(), w)
    days = latest_days(raw, entities, as_of).withColumn("known", known)
    usable = days.where(F.col("new_cases").isNotNull() & (F.datediff("date", "known.on") <= max_age_days))
    return usable.select(
        "country",
        "date",
        "new_cases",
        F.col("known.people_vaccinated").alias("people_vaccinated"),
        F.col("known.on").alias("vaccinated_on"),
        "population",
        rolling_mean(rate_per(clip_lower("new_cases"), "population", PER_CAPITA), w, WINDOW_ROWS).alias("incidence_7d"),
    )


def epidemic_waves(growth: DataFrame) -> DataFrame:
    """Each country's unbroken stretches of growing weekly cases, from the rows of ``growth_factor_7d``.

    Only a row whose factor is 1 or less ends a wave; days without a row don't. ``ongoing`` marks a wave that
    reaches the country's last row.
    """
    w = Window.partitionBy("country").orderBy("week_end")
    grows = F.col("growth_factor_7d") > 1
    # Growing rows with as many others before them belong together.
    placed = growth.select(
        "country",
        "week_end",
        "weekly_cases",
        grows.alias("grows"),
        F.count_if(~grows).over(w).alias("wave"),
        F.max("week_end").over(Window.partitionBy("country")).alias("last_row"),
    )
    peak = F.max(F.struct("weekly_cases", (-F.unix_date("week_end")).alias("earlier")))
    return (
        placed.where("grows")
        .groupBy("country", "wave")
        .agg(
            F.min("week_end").alias("wave_start"),
            F.max("week_end").alias("wave_end"),
            F.count(F.lit(1)).alias("growth_rows"),
            peak.alias("peak"),
            F.max("last_row").alias("last_row"),
        )
        .select(
            "country",
            "wave_start",
            "wave_end",
            "growth_rows",
            F.col("peak.weekly_cases").alias("peak_weekly_cases"),
            F.date_from_unix_date(-F.col("peak.earlier")).alias("peak_week_end"),
            (F.col("wave_end") == F.col("last_row")).alias("ongoing"),
        )
    )


def reproduction_number(
    raw: DataFrame, entities: Entities = None, as_of: dt.date | None = None, weights: Sequence[float] = SERIAL_INTERVAL
) -> DataFrame:
    """How many people a case infects, estimated from case counts, beside the published rate.

    A day's infection pressure is the cases of the days before it, weighted by how likely they pass the infection on after so
    many days. The estimate is a week's cases over the week's pressure. It needs every calendar day that it looks at, and is absent
    where one is missing or the pressure is zero. Negative case counts are read as zero.
    """
    w = entity_window()
    span = WINDOW_ROWS + len(weights) - 1
    days = case_days(raw, entities, as_of, ("reproduction_rate",)).select(
        "country",
        "date",
        clip_lower("new_cases").alias("cases"),
        parse_number("reproduction_rate").alias("published_rate"),
        lag_rows("date", w, span).alias("first_date"),
    )
    pressure: Column = F.lit(0.0)
    for k, weight in enumerate(weights, 1):
        pressure = pressure + F.lit(float(weight)) * lag_rows("cases", w, k)
    return (
        days.withColumn("pressure", pressure)
        .select(
            "country",
            "date",
            "published_rate",
            "first_date",
            rolling_sum("cases", w, WINDOW_ROWS).alias("cases"),
            rolling_sum("pressure", w, WINDOW_ROWS).alias("pressure"),
        )
        .where((F.datediff("date", "first_date") == span) & (F.col("pressure") > 0))
        .select("country", "date", (F.col("cases") / F.col("pressure")).alias("reproduction_number"), "published_rate")
    )


def _median(ordered: str) -> Column:
    """The median of a sorted array without nulls; of an even number of values the mean of the middle two."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _with_sorted(df: DataFrame, name: str, values: Column) -> DataFrame:
    """``df`` with the sorted array ``name``. Unnesting it keeps Spark from sorting it again for each use in later steps."""
    return df.select("*", F.explode_outer(F.array(F.sort_array(values))).alias(name))


def weekday_case_outliers(raw: DataFrame, entities: Entities = None, as_of: dt.date | None = None, threshold: float = 10) -> DataFrame:
    """Days whose cases are far from what the country reports on that weekday around that time.

    A day is compared with the same weekday of the four weeks before and after. ``expected_cases`` is their median, and ``spread`` the
    median of how far they lie from it. Days that differ by more than ``threshold`` times the spread, or times 1 if that is
    more, are returned. Days with fewer than four neighbours aren't judged, and outliers count as neighbours, too.
    """
    # Within a weekday, days up to 28 apart are 7, 14, 21 and 28 apart, and so at most four rows away.
    around = Window.partitionBy("country", F.weekday("date")).orderBy("date")
    rows = [k for k in range(-4, 5) if k]
    near = F.array(*[F.when(F.abs(F.datediff(f"date{k}", "date")) <= 28, F.col(f"cases{k}")) for k in rows])
    beside = [F.lead(c, k).over(around).alias(f"{name}{k}") for k in rows for c, name in (("date", "date"), ("new_cases", "cases"))]
    judged = (
        case_days(raw, entities, as_of)
        .select("country", "date", "new_cases", *beside)
        .select("country", "date", "new_cases", F.array_compact(near).alias("beside"))
    )
    judged = _with_sorted(judged, "near", F.col("beside")).where(F.size("near") >= 4).withColumn("expected_cases", _median("near"))
    judged = _with_sorted(judged, "apart", F.transform("near", lambda x: F.abs(x - F.col("expected_cases")))).withColumn("spread", _median("apart"))
    far = F.abs(F.col("new_cases") - F.col("expected_cases")) > F.lit(float(threshold)) * F.greatest("spread", F.lit(1.0))
    return judged.where(far).select("country", "date", "new_cases", "expected_cases", "spread")


def weekly_case_forecast(raw: DataFrame, entities: Entities = None, as_of: dt.date | None = None) -> DataFrame:
    """Each country's cases in the week after every full one, forecast from the weeks before and beside what was reported.

    On a logarithmic scale, the forecast carries on a damped mean of the last three weeks' growth. Growth is known where two full weeks
    follow each other; without any, the forecast is last week's number. A week is full if all its days are published.
    """
    weeks = (
        case_days(raw, entities, as_of)
        .groupBy("country", F.trunc("date", "week").alias("week"))
        .agg(F.count(F.lit(1)).alias("days"), F.sum(clip_lower("new_cases")).alias("cases"))
        .where(F.col("days") == 7)
        .withColumn("level", F.log1p("cases"))
    )
    w = Window.partitionBy("country").orderBy(F.unix_date("week"))
    growth = F.sum("level").over(w.rangeBetween(0, 0)) - F.sum("level").over(w.rangeBetween(-7, -7))
    recent = F.coalesce(F.avg("growth").over(w.rangeBetween(-14, 0)), F.lit(0.0))
    ahead = F.least(F.col("level") + F.lit(DAMPING) * recent, F.lit(_LARGEST_LOG))
    return weeks.withColumn("growth", growth).select(
        "country",
        F.date_add("week", 7).alias("week_start"),
        F.col("cases").alias("previous_cases"),
        F.greatest(F.expm1(ahead), F.lit(0.0)).alias("forecast_cases"),
        F.sum("cases").over(w.rangeBetween(7, 7)).alias("actual_cases"),
    )
