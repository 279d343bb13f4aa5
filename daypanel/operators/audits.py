"""Audits of landed drops and of the raw table: manifests, lateness, repeats, revisions.

Each audit first reduces raw rows with a keyed aggregation (map-side partial step
included) and only then joins the small per-drop or per-key result to the
manifest, so no join ever carries raw rows of a hot key or drop.
"""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import clip_lower, finite_or_null, safe_ratio
from daypanel.functions.parsing import parse_day, parse_number
from daypanel.operators.cleaning import Entities, filter_entities, latest_days
from daypanel.operators.frequent import frequent_days
from daypanel.operators.windows import entity_window, lag_rows
from daypanel.sources.observations import OBSERVATION_COLUMNS, typed_observations


def batch_manifest_reconciliation(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Each manifest drop beside what landed: distinct rows, worst copy count, match flag."""
    per_seq = raw.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("n"))
    landed = per_seq.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.max("n").alias("copies")
    )
    return (
        batches.select("batch_id", "status", "declared_rows")
        .join(landed, "batch_id", "left")
        .select(
            "batch_id",
            "status",
            "declared_rows",
            F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
            F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
            (F.coalesce("landed_rows", F.lit(0)) == F.col("declared_rows")).alias("matches"),
        )
    )


def late_rows_per_batch(raw: DataFrame, batches: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landed drop: rows, undated rows, rows dated more than ``late_days`` before
    publication and rows dated after it. Drops missing from the manifest count
    only rows and undated rows."""
    per_day = raw.groupBy("batch_id", parse_day("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_day.join(batches.select("batch_id", "published_on"), "batch_id", "left")
    late = F.col("day") < F.date_sub("published_on", late_days)
    future = F.col("day") > F.col("published_on")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return joined.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("landed_rows"),
        total(F.col("day").isNull()).alias("bad_date_rows"),
        total(late).alias("late_rows"),
        total(future).alias("future_rows"),
    )


def _content_digest(columns: list[str]) -> Column:
    """SHA-256 of the given text columns. The lengths come first, so that no two different rows give the same text, nor null and empty."""
    lengths = [F.coalesce(F.octet_length(c).cast("string"), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *columns), 256))


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows landed more than once, identical in every column (nulls equal), with their count.

    Rows are compared, and shuffled, by their ids and a digest of everything else, never at full width.
    """
    ids = [c for c in ("seq", "batch_id") if c in raw.columns]
    content = [c for c in OBSERVATION_COLUMNS if c in raw.columns and c not in ids]
    return (
        raw.groupBy(*ids, _content_digest(content).alias("digest"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("seq", "batch_id", "copies")
    )


#: About how many raw rows a task of ``revision_history`` holds.
ROWS_PER_TASK = 250_000


def revision_history(raw: DataFrame) -> DataFrame:
    """Country-days published more than once: versions, distinct seqs and case values,
    the last version and whether the case count changed.

    Most days are published once, so summaries before the shuffle would be as large as the rows. Rows are dealt
    by country and day instead, over more tasks the more there are, and each task's memory stays the same.
    """
    tasks = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), raw.count() // ROWS_PER_TASK + 1)
    versions = (
        raw.select(
            "country",
            parse_day("date").alias("date"),
            "seq",
            "batch_id",
            parse_number("new_cases").alias("new_cases"),
        )
        .where(F.col("date").isNotNull())
        .repartition(tasks, "country", "date")
        .groupBy("country", "date", "seq")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("batch_id").alias("batch_id"),
            F.max("new_cases").alias("new_cases"),
        )
    )
    return (
        versions.groupBy("country", "date")
        .agg(
            F.sum("copies").cast("bigint").alias("versions"),
            F.count(F.lit(1)).alias("distinct_seq"),
            F.count_distinct("new_cases").alias("distinct_new_cases"),
            F.max("seq").alias("last_seq"),
            F.max_by("batch_id", "seq").alias("last_batch_id"),
        )
        .where(F.col("versions") > 1)
        .withColumn("changed", F.col("distinct_new_cases") > 1)
    )


def population_changes(raw: DataFrame) -> DataFrame:
    """Countries whose parsed population takes several values or is ever zero or negative."""
    pop = parse_number("population")
    values = (
        raw.select("country", pop.alias("population"))
        .where(F.col("country").isNotNull() & F.col("population").isNotNull())
        .groupBy("country", "population")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        values.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("population").alias("min_population"),
            F.max("population").alias("max_population"),
            F.coalesce(F.sum(F.when(F.col("population") <= 0, F.col("n"))), F.lit(0)).cast("bigint").alias(
                "nonpositive_rows"
            ),
        )
        .where((F.col("distinct_values") > 1) | (F.col("nonpositive_rows") > 0))
    )


def unknown_report_entities(settings: DataFrame, locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Selected names of each report setting that match no registered entity exactly,
    flagged when some raw row carries exactly that name."""
    names = (
        settings.select("report_id", F.explode("countries").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    registered = locations.select(F.col("country").alias("name"))
    unknown = names.join(registered, "name", "left_anti")
    seen = raw.select(F.col("country").alias("name")).where(F.col("name").isNotNull()).distinct().withColumn(
        "_seen", F.lit(True)
    )
    return unknown.join(seen, "name", "left").select(
        "report_id", "name", F.coalesce("_seen", F.lit(False)).alias("seen_in_observations")
    )


def latest_panel_quality_by_country(raw: DataFrame, entities: Entities = None, as_of: dt.date | None = None) -> DataFrame:
    """Countries ranked by the share of days whose last published row can't be used fully.

    A day is unreliable if it lacks cases or vaccinations, or if its population isn't positive. Rank 1 has the
    greatest share; equal shares have equal ranks.
    """
    incomplete = F.col("new_cases").isNull() | F.col("people_vaccinated").isNull()
    nonpositive = F.coalesce(F.col("population") <= 0, F.lit(False))
    countries = (
        latest_days(raw, entities, as_of)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(incomplete).alias("incomplete_days"),
            F.count_if(nonpositive).alias("nonpositive_population_days"),
            F.count_if(incomplete | nonpositive).alias("unreliable_days"),
        )
        .withColumn("unreliable_share", F.col("unreliable_days") / F.col("days"))
    )
    # Shares are fractions of numbers of days, so the calendar bounds how many there are, however many countries.
    above = Window.orderBy(F.desc("unreliable_share")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        countries.groupBy("unreliable_share")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("unreliable_share", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"))
    )
    return countries.join(ranks, "unreliable_share").select(*countries.columns, "rank")


def _loose_name(name: str) -> Column:
    """A name without outer spaces, with A-Z in lower case and every other character as it is."""
    return F.translate(F.trim(F.col(name)), string.ascii_uppercase, string.ascii_lowercase)


def observed_name_repairs(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Observed names that aren't registered, beside the one registered name that differs in case or padding only.

    The repair is null if no registered name fits, or several do.
    """
    registered = locations.select("country").where("country IS NOT NULL").distinct()
    repairs = registered.groupBy(_loose_name("country").alias("loose")).agg(
        F.min("country").alias("country"), F.count(F.lit(1)).alias("names")
    )
    observed = raw.where("country IS NOT NULL").groupBy(F.col("country").alias("observed_name")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    unknown = observed.join(registered, F.col("observed_name") == F.col("country"), "left_anti")
    return (
        unknown.withColumn("loose", _loose_name("observed_name"))
        .join(repairs.where("names = 1"), "loose", "left")
        .select("observed_name", "raw_rows", "country")
    )


def running_total_breaks(raw: DataFrame, entities: Entities = None, as_of: dt.date | None = None) -> DataFrame:
    """Days on which a country's running total of cases doesn't rise by that day's new cases.

    Each day is compared with the calendar day before it; days after a gap, and those without finite
    numbers to compare, are skipped. Negative new cases are corrections and count as they are.
    """
    w = entity_window()
    days = latest_days(raw, entities, as_of, extra=("total_cases",)).select(
        "country", "date", parse_number("total_cases").alias("total_cases"), "new_cases"
    )
    compared = days.select(
        "*", lag_rows("date", w, 1).alias("previous_date"), lag_rows("total_cases", w, 1).alias("previous_total_cases")
    ).where(F.datediff("date", "previous_date") == 1)
    for c in ("total_cases", "previous_total_cases", "new_cases"):
        compared = compared.where(F.abs(c) < F.lit(float("inf")))
    unexplained = F.col("total_cases") - F.col("previous_total_cases") - F.col("new_cases")
    return compared.select(
        "country", "date", "previous_total_cases", "total_cases", "new_cases", unexplained.alias("unexplained_cases")
    ).where("unexplained_cases != 0")


def reporting_completeness_by_delay(raw: DataFrame, batches: DataFrame, entities: Entities = None) -> DataFrame:
    """What share of the final case counts is known how many days after the day itself.

    A day's figure at some delay is its last row, in file order, among those published by then; its last row of all is final. Each
    delay covers the days that were at least as long ago at the latest publication. Rows published before their own day are left out.

    Every country-day becomes a few steps: where its known figure changes, and where the covered delays end. Summed up by delay, they
    give all totals, so no day is repeated for each delay that it is covered by.

    Most days have one report for each delay, so reports are dealt by country and day as they are: picking the last ones before
    would only add a second shuffle of the same size. Only days with very many rows are reduced to their last reports first.
    """
    published = batches.select("batch_id", "published_on")
    latest = batches.agg(F.max("published_on").alias("latest"))
    typed = typed_observations(raw, extra=("batch_id",))
    rows = (
        filter_entities(typed, entities)
        .where(finite_or_null("new_cases").isNotNull())
        .join(published, "batch_id")
        .where(F.datediff("published_on", "date") >= 0)
        .select("country", "date", "published_on", "seq", clip_lower("new_cases").alias("cases"))
    )

    def last_reports(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("country", "date", "published_on").agg(F.max(F.struct("seq", "cases")).alias("last"))
        return last.select("country", "date", "published_on", "last.*")

    frequent = frequent_days(typed)
    if frequent is not None:
        rows = rows.where(~frequent).unionByName(last_reports(rows.where(frequent)))
    reports = last_reports(rows.repartition("country", "date")).withColumn("delay", F.datediff("published_on", "date"))
    w = Window.partitionBy("country", "date").orderBy("published_on")
    known = F.max(F.struct("seq", "cases")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    figures = reports.select("country", "date", "published_on", "delay", known["cases"].alias("cases")).select(
        "*", F.lag("cases").over(w).alias("before"), F.lead("delay").over(w).isNull().alias("final")
    )
    steps = figures.join(F.broadcast(latest)).withColumn("end", F.datediff("latest", "date") + 1)

    def step(at: Column, days: int | Column, known_days: int | Column, cases: Column, final_cases: Column, reported: bool) -> Column:
        values = {"delay_days": at, "days": F.lit(days), "known_days": F.lit(known_days), "known_cases": cases, "final_cases": final_cases}
        fields = [(v.cast("double") if k.endswith("cases") else v.cast("bigint")).alias(k) for k, v in values.items()]
        return F.struct(*fields, F.lit(reported).alias("reported"))

    zero, cases = F.lit(0.0), F.col("cases")
    first = F.when(F.col("before").isNull(), 1).otherwise(0)
    change = F.array(step(F.col("delay"), 0, first, cases - F.coalesce("before", zero), zero, True))
    whole = F.array(step(F.lit(0), 1, 0, zero, cases, False), step(F.col("end"), -1, -1, -cases, -cases, False))
    names = ("days", "known_days", "known_cases", "final_cases")
    by_delay = (
        steps.select(F.explode(F.when(F.col("final"), F.concat(change, whole)).otherwise(change)).alias("s"))
        .groupBy(F.col("s.delay_days").cast("int").alias("delay_days"))
        .agg(*[F.sum(f"s.{c}").alias(c) for c in names], F.bool_or("s.reported").alias("reported"))
    )
    # From here on there is a row for each delay at most, as many as the calendar has days.
    in_order = Window.orderBy("delay_days")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    most = F.max(F.when(F.col("reported"), F.col("delay_days"))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    totals = by_delay.select(
        "delay_days", *[F.sum(c).over(so_far).alias(c) for c in names], F.lead("delay_days").over(in_order).alias("next"), most.alias("most")
    ).where(F.col("delay_days") <= F.col("most"))
    # Totals hold until the next step.
    until = F.least(F.col("next") - 1, F.col("most"))
    every_delay = totals.select(F.explode(F.sequence("delay_days", until)).alias("delay_days"), *names)
    return every_delay.withColumn("completeness", safe_ratio("known_cases", "final_cases"))
