"""Counts, profiles, audits and comparisons on made-up rows whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from daypanel.functions.dates import days_ahead
from daypanel.operators import audits, cleaning, comparisons, metrics, profile
from tests.helpers import day, raw_rows, series

AS_OF = dt.date(2021, 12, 31)


@pytest.fixture(scope="module")
def raw(spark):
    def row(seq, batch, country, date, cases, vaccinated="1", population="100"):
        return dict(seq=seq, batch_id=batch, country=country, date=date, new_cases=cases,
                    people_vaccinated=vaccinated, population=population)

    return raw_rows(spark, [
        row(1, 1, "Peru", "2021-03-01", "5"),
        row(2, 1, "Peru", "2021-03-02", "NA"),
        row(3, 2, "Peru", "2021-03-01", "7", population="0"),
        row(4, 2, "peru ", "2022-03-01", "-2"),
        row(5, 2, None, "31/12/2021", "oops", vaccinated=None, population=None),
    ])


def _only(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == 1
    return rows[0]


def test_counts_and_profiles(raw):
    assert _only(profile.table_shape(raw))[:2] == (5, 18)
    assert _only(profile.column_extent(raw)) == (-2.0, 7.0, 1.0, 1.0, 0.0, 100.0, day("2021-03-01"), day("2022-03-01"))
    assert _only(profile.count_future_rows(raw, AS_OF)) == (1, 1)
    assert _only(profile.count_incomplete_rows(raw)) == (1,)
    per_batch = {r.batch_id: tuple(r)[1:] for r in profile.profile_per_batch(raw).collect()}
    assert per_batch[1] == (2, 5.0, 5.0, 0.5, 0.0, day("2021-03-01"), day("2021-03-02"))
    assert per_batch[2] == (3, -2.0, 7.0, 0.0, pytest.approx(1 / 3), day("2021-03-01"), day("2022-03-01"))


def test_revisions_populations_and_names(spark, raw):
    assert _only(audits.revision_history(raw)) == ("Peru", day("2021-03-01"), 2, 2, 2, 3, 2, True)
    assert _only(audits.population_changes(raw)) == ("Peru", 2, 0.0, 100.0, 1)
    locations = spark.createDataFrame([(1, "Peru")], "location_id long, country string")
    settings = spark.createDataFrame([(1, ["Peru", "peru ", "Nowhere", None])], "report_id long, countries array<string>")
    unknown = {tuple(r) for r in audits.unknown_report_entities(settings, locations, raw).collect()}
    assert unknown == {(1, "peru ", True), (1, "Nowhere", False)}
    assert _only(audits.observed_name_repairs(raw, locations)) == ("peru ", 1, "Peru")


def test_unreliable_countries(raw):
    got = [tuple(r) for r in audits.latest_panel_quality_by_country(raw, None, dt.date(2022, 12, 31)).orderBy("rank").collect()]
    assert got == [("Peru", 2, 1, 1, 2, 1.0, 1), ("peru ", 1, 0, 0, 0, 0.0, 2)]


def test_running_totals(spark):
    totals = {"2021-03-01": "10", "2021-03-02": "15", "2021-03-03": "19", "2021-03-05": "90"}
    rows = [dict(country="A", date=d, total_cases=t, new_cases="5") for d, t in totals.items()]
    assert _only(audits.running_total_breaks(raw_rows(spark, rows), None, AS_OF)) == ("A", day("2021-03-03"), 15.0, 19.0, 5.0, -1.0)


def test_days_ahead_and_daily_rate(spark, raw):
    dates = spark.createDataFrame([(day("2022-01-02"),), (day("2021-12-30"),), (None,)], "d date")
    assert [r[0] for r in dates.select(days_ahead("d", AS_OF)).collect()] == [2, -1, None]
    clean = spark.createDataFrame(
        [("A", day("2021-03-01"), 5.0, 1.0, 200.0), ("A", day("2021-03-02"), -5.0, 1.0, 200.0), ("A", day("2021-03-03"), 5.0, 1.0, 0.0)],
        "country string, date date, new_cases double, people_vaccinated double, population double",
    )
    assert [r.daily_rate for r in metrics.daily_incidence_rate(clean).orderBy("date").collect()] == [2500.0, 0.0, None]


def test_latest_metrics_and_comparisons(spark):
    # A has ten cases on each of 15 days from Monday on; B twice as many per head, on seven of them.
    rows = series("A", [10] * 15) + series("B", [60] * 7, population="300000", vaccinated="150000", seq_from=100)
    clean = cleaning.clean_observations(raw_rows(spark, rows), None, AS_OF)
    incidence, growth = metrics.incidence_7d(clean), metrics.growth_factor_7d(clean)
    latest = {r.country: tuple(r)[1:] for r in metrics.latest_metrics(clean, incidence, growth).collect()}
    assert latest["A"] == (day("2021-03-15"), day("2021-03-15"), 10.0, day("2021-03-15"), 70.0, 1.0)
    assert latest["B"] == (day("2021-03-07"), day("2021-03-07"), 20.0, None, None, None)

    places = spark.createDataFrame([(1, "A", "X"), (2, "B", "X")], "location_id long, country string, continent string")
    by_day = {r.date: tuple(r)[2:] for r in comparisons.continent_incidence_7d(clean, places).collect()}
    assert by_day[day("2021-03-07")] == (2, 400000.0, 17.5) and by_day[day("2021-03-08")] == (1, 100000.0, 10.0)

    assert _only(comparisons.home_country_comparison(incidence, growth, "A")) == ("B", day("2021-03-07"), 20.0, 10.0, 2.0, None, None)
    bands = {tuple(r) for r in comparisons.incidence_by_vaccination_coverage(clean).collect()}
    assert bands == {(0, 1, 9, 10.0), (50, 1, 1, 20.0)}
    weeks = [tuple(r)[1:] for r in comparisons.weekly_incidence_rollup(clean).where("country = 'A'").orderBy("week_start").collect()]
    assert weeks == [
        (day("2021-03-01"), 7, 10.0, 10.0, 7), (day("2021-03-08"), 7, 10.0, 10.0, 7), (day("2021-03-15"), 1, 10.0, 10.0, 7)
    ]
