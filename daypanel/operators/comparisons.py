"""Incidence set beside other measures: continents, a home country, vaccination, calendar weeks.

All of them start from the clean panel and its unrounded metrics. Inputs named ``clean`` feed
several steps, so callers pass a written copy.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import clip_lower, rate_per, safe_ratio
from daypanel.operators.cleaning import Entities, filter_entities
from daypanel.operators.metrics import PER_CAPITA, WINDOW_ROWS
from daypanel.operators.windows import entity_window, lag_rows, rolling_mean


def _usable(c: str) -> Column:
    return (F.col(c) >= 0) & (F.col(c) < F.lit(float("inf")))


def _incidence_on_panel(clean: DataFrame) -> DataFrame:
    """Every clean row with its daily rate and its seven-row incidence (null where undefined)."""
    rate = rate_per(clip_lower("new_cases"), "population", PER_CAPITA)
    return clean.withColumn("rate", rate).withColumn("incidence_7d", rolling_mean("rate"))


def continent_incidence_7d(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Incidence per continent and day, each country weighing as much as its population.

    Countries that aren't registered, have no continent or report a negative or infinite population
    are left out. A country counts only on days for which it has a value.
    """
    continents = (
        locations.groupBy("country").agg(F.min_by("continent", "location_id").alias("continent")).where("continent IS NOT NULL")
    )
    rows = _incidence_on_panel(clean).where(F.col("incidence_7d").isNotNull() & _usable("population"))
    mean = safe_ratio(F.sum(F.col("incidence_7d") * F.col("population")), F.sum("population"))
    # Rounding may carry a mean of equal values past them, so it is kept between its extremes.
    bounded = F.greatest(F.min("incidence_7d"), F.least(F.max("incidence_7d"), mean))
    return rows.join(continents, "country").groupBy("continent", "date").agg(
        F.count(F.lit(1)).alias("countries"), F.sum("population").alias("population"), bounded.alias("incidence_7d")
    )


def home_country_comparison(incidence: DataFrame, growth: DataFrame, home: str, entities: Entities = None) -> DataFrame:
    """Each country's incidence and growth beside those of ``home`` on the same day.

    Only days on which both have an incidence appear. The home country's rows are at most one a day,
    so joining them by day stays small on that side.
    """
    growth = growth.select("country", F.col("week_end").alias("date"), "growth_factor_7d")
    both = incidence.select("country", "date", "incidence_7d").join(growth, ["country", "date"], "left")
    at_home = both.where(F.col("country") == home).select(
        "date",
        F.col("incidence_7d").alias("home_incidence_7d"),
        F.col("growth_factor_7d").alias("home_growth_factor_7d"),
    )
    return (
        filter_entities(both.where(F.col("country") != home), entities)
        .join(at_home, "date")
        .select(
            "country",
            "date",
            "incidence_7d",
            "home_incidence_7d",
            safe_ratio("incidence_7d", "home_incidence_7d").alias("incidence_ratio"),
            "growth_factor_7d",
            "home_growth_factor_7d",
        )
    )


def incidence_by_vaccination_coverage(clean: DataFrame) -> DataFrame:
    """Mean incidence of the country-days in each band of ten per cent of people vaccinated.

    Everything from 100 per cent up is one band. Negative or infinite counts and populations are left out.
    """
    rows = _incidence_on_panel(clean).where(
        F.col("incidence_7d").isNotNull() & _usable("population") & _usable("people_vaccinated")
    )
    coverage = F.least(safe_ratio(F.col("people_vaccinated") * 100, "population"), F.lit(100.0))
    band = (F.floor(coverage / 10) * 10).cast("int")
    # One row per band and country first: counting distinct countries then needs no second copy of the rows.
    per_country = rows.groupBy(band.alias("coverage_from"), "country").agg(
        F.count(F.lit(1)).alias("days"), F.sum("incidence_7d").alias("total")
    )
    return per_country.groupBy("coverage_from").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("days").alias("country_days"),
        (F.sum("total") / F.sum("days")).alias("mean_incidence_7d"),
    )


def weekly_incidence_rollup(clean: DataFrame) -> DataFrame:
    """Incidence of each calendar week (Monday to Sunday) beside the seven-row value at its end.

    ``window_days`` tells how many calendar days the seven rows span. It exceeds 7 where days are
    missing, and there the two incidences part.
    """
    first_day = lag_rows("date", entity_window(), WINDOW_ROWS - 1)
    rows = _incidence_on_panel(clean).withColumn(
        "window_days", F.when(F.col("incidence_7d").isNotNull(), F.datediff("date", first_day) + 1)
    )
    weeks = rows.groupBy("country", F.trunc("date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("clean_days"),
        F.avg("rate").alias("mean_rate"),
        F.max_by("incidence_7d", "date").alias("incidence_7d"),
        F.max_by("window_days", "date").alias("window_days"),
    )
    # A full week's mean and the seven-row mean cover the same rates; taking one for both keeps them equal to the last bit.
    full = F.when(F.col("clean_days") == WINDOW_ROWS, F.col("incidence_7d"))
    return weeks.select(
        "country", "week_start", "clean_days", F.coalesce(full, "mean_rate").alias("calendar_incidence"), "incidence_7d", "window_days"
    )


def case_totals_by_level(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Cases by country, continent and month, with subtotals and the overall total, from one row per country and day.

    ``level`` says which columns a row is grouped by; the others are null. Countries that aren't registered or have no continent form one
    group at the continent levels. Days are summed by country and month first, so all levels start from that small table.
    """
    continents = locations.groupBy("country").agg(F.min_by("continent", "location_id").alias("continent"))
    months = days.groupBy("country", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("country_days"), F.sum("new_cases").alias("new_cases")
    )
    levels = {
        "country_month": ["continent", "country", "month"],
        "country": ["continent", "country"],
        "continent_month": ["continent", "month"],
        "continent": ["continent"],
        "month": ["month"],
        "total": [],
    }
    unused = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in ("continent", "country", "month")])
    level = F.coalesce(*[F.when(unused == ",".join(used), name) for name, used in levels.items()])
    totals = (
        months.join(continents, "country", "left")
        .groupingSets([[F.col(c) for c in used] for used in levels.values()], "continent", "country", "month")
        .agg(level.alias("level"), F.sum("country_days").alias("country_days"), F.sum("new_cases").alias("new_cases"))
    )
    return totals.where("country_days > 0").select("level", "continent", "country", "month", "country_days", "new_cases")


#: About how many countries form a block. Two blocks are compared at once, in one task.
BUCKET_COUNTRIES = 8192
#: Similarities that a task holds at once.
_TILE = 1 << 22


def similar_country_curves(weeks: DataFrame, n: int = 5) -> DataFrame:
    """For each country the ``n`` others whose weekly incidence has the most similar shape, from ``weekly_incidence_rollup``.

    ``similarity`` is the cosine of the angle between two curves, with missing weeks as zero, so the size of an epidemic doesn't matter. All
    countries are compared: they are dealt into blocks, each two blocks meet in one task, and one matrix product gives their similarities.
    A task's memory is bounded by the size of two blocks. Only the best ``n`` of each country and block are kept and merged.
    """
    values = weeks.where(F.col("calendar_incidence") > 0)
    point = F.struct(F.datediff("week_start", F.lit("1970-01-01")).alias("week"), F.col("calendar_incidence").alias("value"))
    curves = values.groupBy("country").agg(F.collect_list(point).alias("points"))
    blocks = math.ceil(max(values.agg(F.count_distinct("country")).first()[0], 1) / BUCKET_COUNTRIES)
    block = F.pmod(F.xxhash64("country"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    met = (
        curves.select("country", "points.week", "points.value", block.alias("block"))
        .select("*", F.explode(F.transform(others, lambda b: F.struct(F.least("block", b).alias("low"), F.greatest("block", b).alias("high")))).alias("pair"))
    )

    def compare(rows: pa.Table) -> pa.Table:
        return _most_similar(rows, n)

    pairs = met.groupBy("pair").applyInArrow(compare, "country string, similar_country string, similarity double")
    # Rounded, so that curves of the same shape tie.
    best = Window.partitionBy("country").orderBy(F.desc(F.round("similarity", 12)), "similar_country")
    return pairs.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= n)


def _unit_curves(rows: pa.Table) -> np.ndarray:
    """The curves as rows of length 1, with a column for each week that any of them has."""
    week, value = (rows[c].combine_chunks() for c in ("week", "value"))
    row = np.repeat(np.arange(len(rows)), np.diff(week.offsets.to_numpy()))
    known, column = np.unique(week.flatten().to_numpy(), return_inverse=True)
    curves = np.zeros((len(rows), len(known)))
    curves[row, column] = value.flatten().to_numpy()
    # The largest value first, so that no square leaves the range of doubles.
    curves /= curves.max(1, keepdims=True)
    return curves / np.sqrt((curves**2).sum(1, keepdims=True))


def _most_similar(rows: pa.Table, n: int) -> pa.Table:
    """Each country's ``n`` most similar ones of the other block, or of its own if there is only one."""
    rows = rows.sort_by("country")
    names, curves, block = rows["country"].combine_chunks(), _unit_curves(rows), rows["block"].to_numpy()
    sides = [np.flatnonzero(block == b) for b in np.unique(block)]
    low, high, same = sides[0], sides[-1], len(sides) == 1
    if same and rows["pair"][0]["low"] != rows["pair"][0]["high"]:
        return pa.table({"country": names[:0], "similar_country": names[:0], "similarity": pa.array([], pa.float64())})
    found = []

    def keep_best(of: np.ndarray, among: np.ndarray, similarity: np.ndarray) -> None:
        rounded = np.where(similarity > 0, np.round(similarity, 12), -1)
        for _ in range(min(n, len(among))):
            # The first of equal ones, and so the first by name.
            at = rounded.argmax(1)
            row = np.flatnonzero(rounded[np.arange(len(of)), at] >= 0)
            found.append((of[row], among[at[row]], similarity[row, at[row]]))
            rounded[np.arange(len(of)), at] = -1

    step = max(1, _TILE // len(high))
    for first in range(0, len(low), step):
        part = low[first : first + step]
        similarity = curves[part] @ curves[high].T
        if same:
            similarity[np.arange(len(part)), first + np.arange(len(part))] = -1
        else:
            keep_best(high, part, similarity.T)
        keep_best(part, high, similarity)
    country, similar, similarity = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((similar, -np.round(similarity, 12), country))
    first = np.searchsorted(country[order], country[order])
    order = order[np.arange(len(order)) - first < n]
    country, similar, similarity = country[order], similar[order], similarity[order]
    return pa.table({"country": names.take(pa.array(country)), "similar_country": names.take(pa.array(similar)), "similarity": pa.array(similarity)})
