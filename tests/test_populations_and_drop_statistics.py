"""Population periods and mergeable statistics of drops, on made-up rows and against exact figures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daypanel import jobs
from daypanel.functions.parsing import parse_day, parse_number
from daypanel.operators import cleaning, populations
from daypanel.plans import drop_statistics
from daypanel.plans.drop_folders import finished_parts
from daypanel.sources import read_table
from tests.conftest import dataset
from tests.helpers import START, raw_rows, series

AS_OF = dt.date(2021, 12, 31)


def later(days: int) -> dt.date:
    return START + dt.timedelta(days=days)


def test_each_day_falls_into_one_period(spark):
    figures = [None, "100", "100", "0", "200", "-5", "inf", "100", *["100"] * 60]
    rows = series("A", [10] * len(figures), population=figures) + series("B", [5] * 3, population=None, seq_from=500)
    days = cleaning.latest_days(raw_rows(spark, rows), None, AS_OF)
    periods = populations.population_periods(days)
    assert [tuple(r) for r in periods.orderBy("valid_from").collect()] == [
        ("A", later(0), later(3), 100.0),
        ("A", later(4), later(6), 200.0),
        ("A", later(7), later(67), 100.0),
    ]
    placed = populations.with_period(days, periods)
    assert sorted(r["date"] for r in placed.collect()) == [later(i) for i in range(68)]


def test_periods_without_reported_cases_have_no_rate(spark):
    rows = series("A", [None, None, 10, -3], population=["100", "100", "200", "200"])
    found = populations.cases_by_population_period(cleaning.latest_days(raw_rows(spark, rows), None, AS_OF))
    assert [tuple(r)[3:] for r in found.orderBy("valid_from").collect()] == [(100.0, 0, 0.0, None), (200.0, 2, 10.0, 2500.0)]


def test_merged_sketches_are_close_to_exact_statistics(spark, tmp_path):
    """Two thirds of the drops are stored first; the rest is added without reading those again."""
    raw = read_table(spark, dataset("sf0.01"), "observations")
    store = str(tmp_path / "store")
    drop_statistics.update_drop_statistics(raw.where("batch_id % 3 != 0"), store)
    stored = finished_parts(spark, store)
    changed = raw.where(~F.col("batch_id").isin(stored)).unionByName(raw.where(F.col("batch_id").isin(stored)).limit(5))
    sketches = drop_statistics.update_drop_statistics(changed, store)
    cases = parse_number("new_cases")
    finite = F.when(F.abs(cases) < float("inf"), cases)
    for part in ("batch_id % 2 = 0", "batch_id < 20", "true"):
        found = drop_statistics.merged_statistics(sketches.where(part)).first()
        rows = raw.where(part)
        shares = [F.avg((finite <= found[q]).cast("double")).alias(q) for q in drop_statistics.QUANTILES]
        below = [F.avg((finite < found[q]).cast("double")).alias(f"below_{q}") for q in drop_statistics.QUANTILES]
        exact = rows.agg(
            F.count("*").alias("n"), F.count_distinct("batch_id").alias("drops"), F.count_distinct("country").alias("countries"),
            F.count_distinct("country", parse_day("date")).alias("days"), *shares, *below,
        ).first()
        assert (found["n_rows"], found["n_drops"]) == (exact["n"], exact["drops"])
        assert found["distinct_countries"] == pytest.approx(exact["countries"], rel=0.06)
        assert found["distinct_country_days"] == pytest.approx(exact["days"], rel=0.06)
        for name, q in drop_statistics.QUANTILES.items():
            assert exact[f"below_{name}"] - 0.02 <= q <= exact[name] + 0.02


def test_drops_without_countries_or_cases_have_empty_statistics(spark, tmp_path):
    rows = [dict(batch_id=1), dict(batch_id=1, country="A", date="junk", new_cases="inf"), dict(batch_id=2, country="A", date="2021-03-01", new_cases="4")]
    sketches = drop_statistics.update_drop_statistics(raw_rows(spark, rows), str(tmp_path / "store"))
    found = {r["batch_id"]: tuple(r)[1:] for r in drop_statistics.merged_statistics(sketches, "batch_id").collect()}
    assert found == {1: (1, 2, 1, 0, None, None, None), 2: (1, 1, 1, 1, 4.0, 4.0, 4.0)}
    none = drop_statistics.update_drop_statistics(raw_rows(spark, []), str(tmp_path / "empty"))
    assert drop_statistics.merged_statistics(none, "batch_id").count() == 0


def test_months_cover_all_rows(spark):
    raw = read_table(spark, dataset("odd"), "observations")
    assert jobs.drop_statistics_by_month(spark, dataset("odd")).agg(F.sum("n_rows")).first()[0] == raw.count()
