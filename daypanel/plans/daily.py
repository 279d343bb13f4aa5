"""The scheduled whole run: load, check, clean, measure, export, record verdicts."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.functions.dates import resolve_as_of
from daypanel.functions.parsing import coerce_date
from daypanel.operators import cleaning, metrics, quality, report
from daypanel.operators.cleaning import Entities
from daypanel.sinks.writers import read_dataset, write_bucketed, write_dataset, write_report
from daypanel.sources.observations import load_observations

CONFIGURED_TOLERANCE_DAYS = 180


def _entities_text(entities: Entities) -> str:
    if entities is None:
        return "all"
    if isinstance(entities, DataFrame):
        return "table"
    return ", ".join(sorted({e for e in entities if e is not None}))


def daily_materialization(
    raw: DataFrame,
    out_dir: str,
    entities: Entities = None,
    as_of: dt.date | str | None = None,
    tolerance_days: int = CONFIGURED_TOLERANCE_DAYS,
    date_format: str | None = None,
) -> DataFrame:
    """Run the whole pipeline once and return the run's three check verdicts.

    ``as_of`` is resolved once, so cleaning and checks share the same day. ``date_format`` is the
    pattern of the raw dates if they aren't ISO, such as ``dd/MM/yyyy``. Tables
    written below ``out_dir``: ``tables/day_summary``, ``tables/cleaning_audit``, ``tables/clean_panel``,
    ``tables/incidence_7d``, ``tables/growth_factor_7d``, ``tables/quality_report``
    and the report datasets under ``report/``. The clean panel is written once,
    bucketed by country, and read back, so its three consumers share it and the
    window metrics need no shuffle. A failed check is recorded; it never stops the
    report, which is written first.
    """
    as_of = resolve_as_of(as_of)
    tables = posixpath.join(out_dir.rstrip("/"), "tables")
    # Validates the required columns before any work starts. The summary is the only step that reads the raw table.
    days = cleaning.summarise_days(load_observations(raw, coerce_date("date", date_format)))
    spark = days.sparkSession
    days = read_dataset(spark, write_dataset(days, posixpath.join(tables, "day_summary")))

    future, keys = quality.raw_verdicts(days, entities, as_of, tolerance_days)

    audit = cleaning.audit_days(days, entities, as_of).select(
        "*", F.lit(as_of).alias("as_of"), F.lit(_entities_text(entities)).alias("entities")
    )
    write_dataset(audit, posixpath.join(tables, "cleaning_audit"))

    # Bucketed by country: both window metrics read it without another shuffle.
    clean = write_bucketed(
        cleaning.clean_days(days, entities, as_of), posixpath.join(tables, "clean_panel"), "country", sort_by=("country", "date")
    )
    incidence = read_dataset(
        spark, write_dataset(metrics.incidence_7d(clean), posixpath.join(tables, "incidence_7d"))
    )
    growth = read_dataset(
        spark, write_dataset(metrics.growth_factor_7d(clean), posixpath.join(tables, "growth_factor_7d"))
    )
    incidence_range = quality.check_range(incidence)

    write_report(
        report.report_observations(clean),
        report.report_incidence(incidence),
        report.report_growth(growth),
        posixpath.join(out_dir.rstrip("/"), "report"),
    )

    verdicts = quality.quality_report(future, keys, incidence_range)
    return read_dataset(spark, write_dataset(verdicts, posixpath.join(tables, "quality_report")))
