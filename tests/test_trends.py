"""Waves, reproduction, outliers, forecasts and totals on made-up rows whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from daypanel.functions.parsing import coerce_date, parse_day
from daypanel.operators import audits, cleaning, comparisons, metrics, trends
from daypanel.plans.daily import daily_materialization
from pyspark.sql import functions as F
from tests.helpers import START, day, raw_rows, series

AS_OF = dt.date(2021, 12, 31)


def by_date(df):
    return {r["date"]: r for r in df.collect()}


def later(days: int) -> dt.date:
    return START + dt.timedelta(days=days)


def test_missing_vaccinations_take_the_last_known_figure(spark):
    rows = series("A", [7] * 30)
    for i, r in enumerate(rows):
        r["people_vaccinated"] = "50" if i == 3 else "90" if i == 20 else None
    rows[3]["new_cases"] = None
    # Another country's figure is never used.
    raw = raw_rows(spark, rows + series("B", [1] * 2, vaccinated=None, seq_from=100))
    found = by_date(trends.recovered_incidence_7d(raw, None, AS_OF, max_age_days=14))
    # The figure of day 3 lasts to day 17. That day itself has no cases.
    assert sorted(found) == [later(i) for i in [*range(4, 18), *range(20, 30)]]
    assert found[later(17)]["people_vaccinated"] == 50 and found[later(17)]["vaccinated_on"] == later(3)
    assert found[later(20)]["vaccinated_on"] == later(20)
    assert found[later(9)]["incidence_7d"] is None and found[later(10)]["incidence_7d"] == pytest.approx(7)
    clean = cleaning.clean_observations(raw, None, AS_OF)
    same_day = trends.recovered_incidence_7d(raw, None, AS_OF, max_age_days=0)
    assert sorted(same_day.select("country", "date").collect()) == sorted(clean.select("country", "date").collect())


def test_waves_end_only_with_a_row_that_does_not_grow(spark):
    factors = [1.2, 3.0, 1.0, 0.5, 1.1, 2.0]
    weeks = [10.0, 30.0, 30.0, 15.0, 16.0, 16.0]
    rows = [(later(i if i < 5 else 40), "A", w, f) for i, (w, f) in enumerate(zip(weeks, factors))]
    growth = spark.createDataFrame([*rows, (later(0), "B", 5.0, 1.0)], "week_end date, country string, weekly_cases double, growth_factor_7d double")
    assert [tuple(r) for r in trends.epidemic_waves(growth).orderBy("wave_start").collect()] == [
        ("A", later(0), later(1), 2, 30.0, later(1), False),
        ("A", later(4), later(40), 2, 16.0, later(4), True),
    ]


def test_reproduction_number(spark):
    doubling = [2**i for i in range(20)]
    rows = series("Even", [5] * 20) + series("Twice", doubling, seq_from=100) + series("None", [0] * 20, seq_from=200)
    # A day is missing in the middle, so no two weeks are whole.
    rows += [r for i, r in enumerate(series("Gap", [5] * 20, seq_from=300)) if i != 10]
    rows[19]["reproduction_rate"] = "1.25"
    found = trends.reproduction_number(raw_rows(spark, rows), None, AS_OF).collect()
    assert {(r["country"], r["date"]) for r in found} == {(c, later(i)) for c in ("Even", "Twice") for i in range(13, 20)}
    infected = sum(w / 2**k for k, w in enumerate(trends.SERIAL_INTERVAL, 1))
    for r in found:
        assert r["reproduction_number"] == pytest.approx(1 if r["country"] == "Even" else 1 / infected)
        assert r["published_rate"] == (1.25 if (r["country"], r["date"]) == ("Even", later(19)) else None)


def test_outliers_are_judged_by_their_weekday(spark):
    sundays = [700 if i % 7 == 6 else 0 for i in range(70)]
    odd = [100 + i % 3 for i in range(70)]
    odd[30], odd[41] = 900, -50
    rows = series("Weekly", sundays) + series("Odd", odd, seq_from=100) + series("Short", [1, 999] * 7, seq_from=200)
    found = by_date(trends.weekday_case_outliers(raw_rows(spark, rows), None, AS_OF))
    assert {d: (r["country"], r["new_cases"]) for d, r in found.items()} == {later(30): ("Odd", 900.0), later(41): ("Odd", -50.0)}
    near = sorted(odd[30 + k] for k in (-28, -21, -14, -7, 7, 14, 21, 28))
    expected = (near[3] + near[4]) / 2
    apart = sorted(abs(x - expected) for x in near)
    assert tuple(found[later(30)])[3:] == (expected, (apart[3] + apart[4]) / 2)


def test_forecasts_carry_growth_on_and_never_look_ahead(spark):
    weekly = [10, 20, 40, 80, 160]
    raw = raw_rows(spark, series("A", [c for c in weekly for _ in range(7)]))
    found = {r["week_start"]: r for r in trends.weekly_case_forecast(raw, None, AS_OF).collect()}
    assert [tuple(r)[2:5:2] for _, r in sorted(found.items())] == [(70.0, 140.0), (140.0, 280.0), (280.0, 560.0), (560.0, 1120.0), (1120.0, None)]
    assert found[later(7)]["forecast_cases"] == pytest.approx(70)
    level = [math.log1p(7 * c) for c in weekly]
    assert found[later(35)]["forecast_cases"] == pytest.approx(math.expm1(level[4] + trends.DAMPING * (level[4] - level[1]) / 3))
    earlier = trends.weekly_case_forecast(raw, None, later(20)).collect()
    assert [r["forecast_cases"] for r in earlier] == [found[r["week_start"]]["forecast_cases"] for r in earlier]


def test_totals_agree_at_every_level(spark):
    raw = raw_rows(spark, series("A", [3] * 40) + series("B", [-1] * 3, seq_from=100) + series("C", [5], seq_from=200))
    places = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "A", "Y")], "location_id long, country string, continent string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in comparisons.case_totals_by_level(trends.case_days(raw, None, AS_OF), places).collect()}
    assert found[("total", None, None, None)] == (44, 122.0)
    assert found[("continent", "X", None, None)] == (43, 117.0) and found[("continent", None, None, None)] == (1, 5.0)
    assert found[("country_month", "X", "A", day("2021-04-01"))] == (9, 27.0)
    for level in ("country_month", "country", "continent_month", "continent", "month", "total"):
        assert [sum(v[i] for k, v in found.items() if k[0] == level) for i in (0, 1)] == [44, 122.0]


def test_similar_curves_equal_a_full_comparison(spark, monkeypatch):
    """With few countries all are compared; with a small bucket size, close curves still meet."""
    r = random.Random(2)
    shapes = [[r.random() for _ in range(30)] for _ in range(8)]
    curves = {f"c{i:03d}": [max(0.0, (1 + i) * (x + r.gauss(0, 0.02))) for x in shapes[i % 8]] for i in range(64)}
    rows = [(c, START + dt.timedelta(days=7 * k), v) for c, curve in curves.items() for k, v in enumerate(curve)] + [("zero", START, 0.0)]
    weeks = spark.createDataFrame(rows, "country string, week_start date, calendar_incidence double")

    def similarity(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    expected = {c: sorted(((-similarity(a, b), d) for d, b in curves.items() if d != c))[:5] for c, a in curves.items()}
    for bucket, least in ((512, 1.0), (8, 0.95)):
        monkeypatch.setattr(comparisons, "BUCKET_COUNTRIES", bucket)
        found = comparisons.similar_country_curves(weeks).collect()
        assert all(x["similarity"] == pytest.approx(similarity(curves[x["country"]], curves[x["similar_country"]])) for x in found)
        hits = {(x["country"], x["similar_country"]) for x in found} & {(c, d) for c, best in expected.items() for _, d in best}
        assert len(hits) >= least * 5 * len(curves)


def test_similar_curves_of_many_blocks_are_all_found(spark, monkeypatch):
    # Made-up curves that all point in much the same direction, and copies that tie.
    r = random.Random(5)
    curves = {f"C{i:03}": [1 + r.random() for _ in range(6)] for i in range(90)}
    curves |= {f"copy {i}": [2 * v for v in curves["C000"]] for i in range(8)}
    rows = [(c, START + dt.timedelta(days=7 * k), v) for c, curve in curves.items() for k, v in enumerate(curve)]
    weeks = spark.createDataFrame(rows, "country string, week_start date, calendar_incidence double")

    def similarity(a, b):
        return round(sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b), 12)

    expected = {(c, d) for c, a in curves.items() for _, d in sorted((-similarity(a, b), d) for d, b in curves.items() if d != c)[:5]}
    monkeypatch.setattr(comparisons, "BUCKET_COUNTRIES", 10)
    assert {(x["country"], x["similar_country"]) for x in comparisons.similar_country_curves(weeks).collect()} == expected


def test_completeness_by_delay(spark):
    def report(seq, batch, date, cases, country="A"):
        return dict(seq=seq, batch_id=batch, country=country, date=date, new_cases=cases)

    batches = spark.createDataFrame([(1, day("2021-03-02")), (2, day("2021-03-04"))], "batch_id long, published_on date")
    raw = raw_rows(spark, [
        report(1, 1, "2021-03-01", "6"), report(5, 2, "2021-03-01", "10"), report(2, 1, "2021-03-02", "4"),
        report(3, 2, "2021-03-02", "2"), report(3, 2, "2021-03-02", "2"), report(4, 2, "2021-03-04", "-3"),
        report(9, 1, "2021-03-03", "50"), report(8, 7, "2021-03-01", "99"),
    ])
    found = [tuple(r) for r in audits.reporting_completeness_by_delay(raw, batches).orderBy("delay_days").collect()]
    # A row published before its day and one of an unknown drop don't count.
    assert found == [
        (0, 3, 2, 4.0, 12.0, 4 / 12), (1, 2, 2, 10.0, 12.0, 10 / 12), (2, 2, 2, 8.0, 12.0, 8 / 12), (3, 1, 1, 10.0, 10.0, 1.0),
    ]


def test_dates_of_other_layouts(spark, tmp_path):
    rows = series("A", [10] * 10)
    for r in rows:
        r["date"] = day(r["date"]).strftime("%d/%m/%Y")
    raw = raw_rows(spark, rows)
    assert cleaning.clean_observations(raw, None, AS_OF).count() == 0
    clean = cleaning.clean_observations(raw, None, AS_OF, day=coerce_date("date", "dd/MM/yyyy"))
    assert sorted(r["date"] for r in clean.collect()) == [later(i) for i in range(10)]
    mixed = raw.union(raw_rows(spark, [dict(r, batch_id=2, date="2021-05-01") for r in rows[:1]]))
    by_drop = F.when(F.col("batch_id") == 1, coerce_date("date", "dd/MM/yyyy")).otherwise(parse_day("date"))
    assert cleaning.clean_observations(mixed, None, AS_OF, day=by_drop).count() == 11
    daily_materialization(raw, str(tmp_path), as_of=AS_OF, date_format="dd/MM/yyyy")
    assert spark.read.parquet(str(tmp_path / "tables" / "incidence_7d")).count() == 4


def test_no_rows_give_no_rows(spark):
    raw = raw_rows(spark, [])
    batches = spark.createDataFrame([], "batch_id long, published_on date")
    places = spark.createDataFrame([], "location_id long, country string, continent string")
    clean = cleaning.clean_observations(raw, None, AS_OF)
    for df in (
        trends.recovered_incidence_7d(raw, None, AS_OF), trends.epidemic_waves(metrics.growth_factor_7d(clean)),
        trends.reproduction_number(raw, None, AS_OF), trends.weekday_case_outliers(raw, None, AS_OF),
        trends.weekly_case_forecast(raw, None, AS_OF), comparisons.case_totals_by_level(trends.case_days(raw, None, AS_OF), places),
        comparisons.similar_country_curves(comparisons.weekly_incidence_rollup(clean)), audits.reporting_completeness_by_delay(raw, batches),
    ):
        assert df.count() == 0
