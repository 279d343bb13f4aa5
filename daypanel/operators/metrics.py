"""Per-capita incidence and week-over-week growth on the clean panel.

Both metrics follow the panel's row order per entity: the 7-row windows count rows,
and the "previous week" is the 7-row sum of the row seven positions earlier. All
expressions are built-in window functions sharing one exchange on the entity and
one sort on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import clip_lower, finite_or_null, rate_per
from daypanel.operators.ordered import previous_in_order
from daypanel.operators.windows import entity_window, lag_rows, rolling_mean, rolling_sum
from daypanel.sources.tables import shared_dir

PER_CAPITA = 100_000
WINDOW_ROWS = 7


def daily_incidence_rate(clean: DataFrame, per: float = PER_CAPITA) -> DataFrame:
    """Cases per ``per`` inhabitants for each clean row, negative counts clipped to 0.

    Null when the population is null or zero or the result is not finite.
    """
    return clean.select(
        "country", "date", rate_per(clip_lower("new_cases"), "population", per).alias("daily_rate")
    )


def incidence_7d(clean: DataFrame, n: int = WINDOW_ROWS, per: float = PER_CAPITA) -> DataFrame:
    """Mean of the daily rate over each row and its n-1 predecessors in the same entity.

    Rows whose window lacks a rate (too few rows, or a bad population inside it)
    are absent from the result.
    """
    rate = rate_per(clip_lower("new_cases"), "population", per)
    return (
        clean.select("country", "date", rate.alias("_rate"))
        .select("date", "country", rolling_mean("_rate", entity_window(), n).alias("incidence_7d"))
        .where(F.col("incidence_7d").isNotNull())
    )


def incidence_7d_by(panel: DataFrame, partition: tuple[str, ...], n: int = WINDOW_ROWS, per: float = PER_CAPITA) -> DataFrame:
    """``incidence_7d`` over windows partitioned by ``partition`` (for example a vintage
    and a country) instead of the entity alone; the partition columns are kept."""
    w = Window.partitionBy(*partition).orderBy("date")
    rate = rate_per(clip_lower("new_cases"), "population", per)
    return (
        panel.select(*partition, "date", rate.alias("_rate"))
        .select(*partition, "date", rolling_mean("_rate", w, n).alias("incidence_7d"))
        .where(F.col("incidence_7d").isNotNull())
    )


def _clipped_cases():
    return finite_or_null(clip_lower("new_cases"))


def rolling_mean_cases(clean: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """Trailing n-row mean of clipped cases on every clean row (null unless full)."""
    return clean.select(
        "country", "date", rolling_mean(_clipped_cases(), entity_window(), n).alias("mean_cases_7")
    )


def weekly_cases(clean: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """Trailing n-row sum of clipped cases on every clean row (null unless full)."""
    return clean.select(
        "country", "date", rolling_sum(_clipped_cases(), entity_window(), n).alias("weekly_cases")
    )


def lag_weekly_sum(clean: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """Each clean row's weekly sum beside the weekly sum n rows earlier in its entity."""
    w = entity_window()
    weekly = rolling_sum(_clipped_cases(), w, n)
    return clean.select("country", "date", weekly.alias("weekly_cases")).withColumn(
        "lagged_weekly_cases", lag_rows("weekly_cases", w, n)
    )


def align_weeks(clean: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """Rows where both this week's sum and the sum n rows earlier exist (zero included)."""
    return (
        lag_weekly_sum(clean, n)
        .where(F.col("weekly_cases").isNotNull() & F.col("lagged_weekly_cases").isNotNull())
        .select(
            F.col("date").alias("week_end"),
            "country",
            "weekly_cases",
            F.col("lagged_weekly_cases").alias("previous_weekly_cases"),
        )
    )


def _growth(aligned: DataFrame) -> DataFrame:
    return aligned.where(F.col("previous_weekly_cases") != 0).select(
        "week_end",
        "country",
        "weekly_cases",
        (F.col("weekly_cases") / F.col("previous_weekly_cases")).alias("growth_factor_7d"),
    )


def growth_factor_7d(clean: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """This week's sum over last week's, per entity; rows with no or a zero previous week are absent."""
    return _growth(align_weeks(clean, n))


def growth_factor_7d_cross_entity(clean: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """Growth where the lag runs over all entities in one sequence, entity by entity.

    In one sequence ordered by entity then day, the row n positions before an
    entity's n-th row is the last row of the preceding entity. That row's weekly
    sum serves as the n-th row's previous week; every other row matches
    ``growth_factor_7d``. The preceding entity is found with a distributed lag over
    the one-row-per-entity summary, never with an unpartitioned window.
    """
    shared_dir(clean.sparkSession)  # makes sure a checkpoint folder is set
    w = entity_window()
    # Checkpointed (reliably, in the checkpoint folder): both the per-entity tails
    # and the final rows read it, so the panel is computed once.
    weekly = (
        clean.select(
            "country",
            "date",
            rolling_sum(_clipped_cases(), w, n).alias("weekly_cases"),
            F.row_number().over(w).alias("_pos"),
        )
        .withColumn("_lagged", lag_rows("weekly_cases", w, n))
        .checkpoint(eager=True)
    )

    tails = weekly.groupBy("country").agg(F.max_by("weekly_cases", "date").alias("last_weekly"))
    carried = previous_in_order(tails, "country", ["last_weekly"]).select(
        "country", F.col("prev_last_weekly").alias("_carried")
    )
    prev = F.when(F.col("_pos") == n, F.col("_carried")).otherwise(F.col("_lagged"))
    aligned = (
        weekly.join(carried, "country", "left")
        .select(
            F.col("date").alias("week_end"),
            "country",
            "weekly_cases",
            prev.alias("previous_weekly_cases"),
        )
        .where(F.col("weekly_cases").isNotNull() & F.col("previous_weekly_cases").isNotNull())
    )
    return _growth(aligned)


def reporting_gaps(clean: DataFrame) -> DataFrame:
    """Consecutive clean rows of an entity more than one day apart, with the missing days."""
    w = entity_window()
    nxt = F.lead("date").over(w)
    return (
        clean.select("country", F.col("date").alias("gap_start"), nxt.alias("gap_end"))
        .where(F.col("gap_end").isNotNull())
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") - 1)
        .where(F.col("missing_days") > 0)
    )


def latest_metrics(clean: DataFrame, incidence: DataFrame, growth: DataFrame) -> DataFrame:
    """Each entity's latest clean day, latest incidence and latest growth row (unrounded).

    Each input reduces to one row per entity with ``max_by`` before the joins, so
    the joins only see entity-sized tables.
    """
    last = clean.groupBy("country").agg(F.max("date").alias("last_date"))
    inc = incidence.groupBy("country").agg(
        F.max("date").alias("incidence_date"), F.max_by("incidence_7d", "date").alias("incidence_7d")
    )
    gro = growth.groupBy("country").agg(
        F.max("week_end").alias("growth_week_end"),
        F.max_by("weekly_cases", "week_end").alias("weekly_cases"),
        F.max_by("growth_factor_7d", "week_end").alias("growth_factor_7d"),
    )
    return last.join(inc, "country", "left").join(gro, "country", "left").select(
        "country",
        "last_date",
        "incidence_date",
        "incidence_7d",
        "growth_week_end",
        "weekly_cases",
        "growth_factor_7d",
    )
