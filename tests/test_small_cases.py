"""Known answers on small hand-built panels: metrics, cleaning, checks, report formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daypanel.operators import cleaning, metrics, profile, quality, report
from daypanel.sources.observations import MissingColumnsError
from tests.helpers import day, raw_rows, series

PAIR = ["Ecuador", "Peru"]
LATE = dt.date(2021, 12, 31)


@pytest.fixture(scope="module")
def two_weeks(spark):
    # Made-up case counts for two countries over two weeks.
    rows = series("Ecuador", [10] * 7 + [20] * 7) + series(
        "Peru", [5] * 7 + [15] * 7, population="200000", seq_from=100
    )
    return raw_rows(spark, rows)


def test_incidence_two_countries(two_weeks):
    inc = metrics.incidence_7d(cleaning.clean_observations(two_weeks, PAIR, LATE))
    got = {(r.country, r.date): r.incidence_7d for r in inc.collect()}
    assert len(got) == 16
    assert got[("Ecuador", day("2021-03-07"))] == pytest.approx(10.0)
    assert got[("Ecuador", day("2021-03-14"))] == pytest.approx(20.0)
    assert got[("Peru", day("2021-03-07"))] == pytest.approx(2.5)
    assert got[("Peru", day("2021-03-14"))] == pytest.approx(7.5)


def test_growth_per_country_and_across_countries(two_weeks):
    clean = cleaning.clean_observations(two_weeks, PAIR, LATE)
    per = {tuple(r) for r in metrics.growth_factor_7d(clean).collect()}
    assert per == {(day("2021-03-14"), "Ecuador", 140.0, 2.0), (day("2021-03-14"), "Peru", 105.0, 3.0)}
    cross = {tuple(r) for r in metrics.growth_factor_7d_cross_entity(clean).collect()}
    assert cross == per | {(day("2021-03-07"), "Peru", 35.0, 0.25)}


def test_checks_pass_on_clean_pair(two_weeks):
    clean = cleaning.clean_observations(two_weeks, PAIR, LATE)
    assert quality.check_future_dates(two_weeks, PAIR, LATE).first().passed
    assert quality.check_keys(two_weeks, PAIR).first().passed
    assert quality.check_range(metrics.incidence_7d(clean)).first().passed


# Made-up rows covering each cleaning outcome.
CLEANING_ROWS = [
    dict(seq=1, country="Ecuador", date="2021-03-01", new_cases="5", people_vaccinated="100", population="1000"),
    dict(seq=2, country="Ecuador", date="2021-03-01", new_cases="7", people_vaccinated="100", population="1000"),
    dict(seq=3, country="Ecuador", date="2021-03-02", new_cases="4", people_vaccinated="100", population="1000"),
    dict(seq=4, country="Ecuador", date="2021-03-02", new_cases=None, people_vaccinated="100", population="1000"),
    dict(seq=5, country="Ecuador", date="bad", new_cases="1", people_vaccinated="100", population="1000"),
    dict(seq=6, country="Ecuador", date="2021-03-11", new_cases="1", people_vaccinated="100", population="1000"),
    dict(seq=7, country="Peru", date="2021-03-10", new_cases="-3", people_vaccinated="50", population=None),
    dict(seq=8, country="Peru", date="2021-03-03", new_cases="oops", people_vaccinated="50", population="2000"),
    dict(seq=9, country="Peru", date="2021-03-04", new_cases="2", people_vaccinated=None, population="0"),
    dict(seq=10, country="Chile", date="2021-03-01", new_cases="9", people_vaccinated="10", population="3000"),
    dict(seq=11, country="Ecuador", date=None, new_cases="1", people_vaccinated="100", population="1000"),
]
MARCH_10 = dt.date(2021, 3, 10)


@pytest.fixture(scope="module")
def cleaning_case(spark):
    return raw_rows(spark, CLEANING_ROWS)


def test_cleaning_keeps_last_and_drops_incomplete(cleaning_case):
    clean = cleaning.sort_panel(cleaning.clean_observations(cleaning_case, PAIR, MARCH_10)).collect()
    assert [tuple(r) for r in clean] == [
        ("Ecuador", day("2021-03-01"), 7.0, 100.0, 1000.0),
        ("Peru", day("2021-03-10"), -3.0, 50.0, None),
    ]


def test_cleaning_audit_counts(cleaning_case):
    audit = cleaning.cleaning_audit(cleaning_case, PAIR, MARCH_10).first()
    assert tuple(audit) == (3, 2, 3, 2)


def test_rejects_follow_the_audit(cleaning_case):
    rejects = cleaning.observation_rejects(cleaning_case, PAIR, MARCH_10)
    reasons = {r.seq: r.reason for r in rejects.collect()}
    assert reasons == {
        1: "duplicate",
        3: "duplicate",
        4: "missing_value",
        5: "bad_or_future_date",
        6: "bad_or_future_date",
        8: "missing_value",
        9: "missing_value",
        10: "not_selected",
        11: "bad_or_future_date",
    }


def test_rejects_count_each_exact_copy(spark):
    row = dict(seq=5, country="Peru", date="2021-03-01", new_cases="1", people_vaccinated="1", population="10")
    raw = raw_rows(spark, [row, row, row])
    rejects = cleaning.observation_rejects(raw, None, MARCH_10).collect()
    assert [r.reason for r in rejects] == ["duplicate", "duplicate"]
    assert cleaning.clean_observations(raw, None, MARCH_10).count() == 1


def test_future_date_check_and_tolerance(cleaning_case):
    strict = quality.check_future_dates(cleaning_case, PAIR, MARCH_10, 0).first()
    assert (strict.passed, strict.max_date, strict.delta_days, strict.future_rows) == (
        False, day("2021-03-11"), 1, 1,
    )
    assert quality.check_future_dates(cleaning_case, PAIR, MARCH_10, 1).first().passed


def test_key_check_counts(cleaning_case):
    keys = quality.check_keys(cleaning_case, PAIR).first()
    assert (keys.passed, keys.evaluated_rows, keys.null_key_rows, keys.duplicate_rows, keys.nonpositive_population) == (
        False, 10, 3, 3, 1,
    )


def test_profile_counts_tokens_not_junk(cleaning_case):
    p = profile.profile_table(cleaning_case).first()
    assert p.n_rows == 11 and p.n_columns == 18
    assert (p.min_new_cases, p.max_new_cases) == (-3.0, 9.0)
    assert p.pct_na_new_cases == pytest.approx(1 / 11)
    assert p.pct_na_people_vaccinated == pytest.approx(1 / 11)
    assert (p.min_date, p.max_date) == (day("2021-03-01"), day("2021-03-11"))
    assert "date:date" in p.dtypes and "seq:bigint" in p.dtypes


def _one(spark, cases, **kw):
    raw = raw_rows(spark, series("Ecuador", cases, **kw))
    clean = cleaning.clean_observations(raw, ["Ecuador"], LATE)
    inc = {r.date: r.incidence_7d for r in metrics.incidence_7d(clean).collect()}
    gro = {r.week_end: r.growth_factor_7d for r in metrics.growth_factor_7d(clean).collect()}
    return inc, gro


def test_window_edges(spark):
    assert _one(spark, [7] * 6) == ({}, {})
    inc, gro = _one(spark, [7] * 7, step=3)
    assert inc == {day("2021-03-19"): pytest.approx(7.0)} and gro == {}
    inc, _ = _one(spark, [7] * 6 + [-70])
    assert inc == {day("2021-03-07"): pytest.approx(6.0)}
    inc, gro = _one(spark, [0] * 7 + [7] * 7)
    assert len(inc) == 8 and gro == {}
    inc, gro = _one(spark, [7] * 7 + [0] * 7)
    assert len(inc) == 8 and gro == {day("2021-03-14"): 0.0}


@pytest.mark.parametrize("bad", ["0", None])
def test_bad_population_blanks_windows(spark, bad):
    pops = ["100000"] * 14
    pops[6] = bad
    inc, gro = _one(spark, [7] * 14, population=pops)
    assert inc == {day("2021-03-14"): pytest.approx(7.0)}
    assert gro == {day("2021-03-14"): 1.0}


def test_negative_population_breaks_the_lower_bound(spark):
    inc, _ = _one(spark, [7] * 7, population="-100000")
    assert inc == {day("2021-03-07"): pytest.approx(-7.0)}
    raw = raw_rows(spark, series("Ecuador", [7] * 7, population="-100000"))
    incidence = metrics.incidence_7d(cleaning.clean_observations(raw, ["Ecuador"], LATE))
    assert not quality.check_range(incidence).first().passed


def test_check_edges(spark):
    no_date = raw_rows(spark, CLEANING_ROWS).drop("date")
    assert not quality.check_future_dates(no_date, PAIR, MARCH_10).first().passed
    assert quality.check_future_dates(no_date, PAIR, MARCH_10).first().error
    assert not quality.check_keys(no_date, PAIR).first().passed
    with pytest.raises(MissingColumnsError, match="date"):
        cleaning.clean_observations(no_date, PAIR, MARCH_10)

    no_country = raw_rows(spark, CLEANING_ROWS).drop("country")
    assert quality.check_future_dates(no_country, PAIR, MARCH_10).first().max_date == day("2021-03-11")
    assert not quality.check_keys(no_country, PAIR).first().passed

    raw = raw_rows(spark, CLEANING_ROWS)
    nobody = ["Atlantis"]
    assert not quality.check_future_dates(raw, nobody, MARCH_10).first().passed
    keys = quality.check_keys(raw, nobody).first()
    assert keys.passed and keys.evaluated_rows == 0
    empty = metrics.incidence_7d(cleaning.clean_observations(raw, nobody, MARCH_10))
    rng = quality.check_range(empty).first()
    assert rng.passed and rng.evaluated_rows == 0


def test_range_check_bounds_and_missing(spark):
    values = [-0.001, 0.0, 2000.0, 2000.001, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "incidence_7d double")
    r = quality.check_range(df).first()
    assert (r.passed, r.out_of_range_rows, r.evaluated_rows) == (False, 2, 6)
    assert quality.filter_out_of_range(df).count() == 2
    assert not quality.check_range(df.withColumnRenamed("incidence_7d", "x")).first().passed


def test_report_rounding(spark):
    inc = spark.createDataFrame(
        [(day("2021-03-01"), "A", v) for v in (0.5015, 0.0625, 1.23456)], "date date, country string, incidence_7d double"
    )
    assert sorted(r.incidence_7d for r in report.report_incidence(inc).collect()) == [0.062, 0.501, 1.235]
    inf = float("inf")
    growth = spark.createDataFrame(
        [
            (day("2021-03-01"), "A", 2.5, 0.0625),
            (day("2021-03-02"), "A", 3.5, inf),
            (day("2021-03-03"), "A", inf, -inf),
            (day("2021-03-04"), "A", None, None),
        ],
        "week_end date, country string, weekly_cases double, growth_factor_7d double",
    )
    got = [(r.weekly_cases, r.growth_factor_7d) for r in report.report_growth(growth).collect()]
    assert got == [(2, 0.062), (4, None), (None, None), (None, None)]
    assert dict(report.report_growth(growth).dtypes)["weekly_cases"] == "bigint"


def test_quality_report_details(spark, cleaning_case):
    clean = cleaning.clean_observations(cleaning_case, PAIR, MARCH_10)
    rows = quality.quality_report(
        quality.check_future_dates(cleaning_case, PAIR, MARCH_10, 0),
        quality.check_keys(cleaning_case, PAIR),
        quality.check_range(metrics.incidence_7d(clean)),
    ).collect()
    by = {r.check: r for r in rows}
    assert [r.check for r in rows] == ["future_dates", "keys", "incidence_range"]
    assert by["future_dates"].dataset == "raw" and by["incidence_range"].dataset == "incidence_7d"
    assert by["future_dates"].details == {
        "max_date": "2021-03-11", "as_of": "2021-03-10", "delta_days": "1", "future_rows": "1", "tolerance_days": "0",
    }
    assert by["keys"].details["duplicate_rows"] == "3"
    assert by["incidence_range"].passed is True


def test_days_and_numbers_parse_strictly(spark):
    from daypanel.functions.parsing import parse_day, parse_number

    texts = [" 2021-03-04 ", "2021-03-04 00:00:00", "2021-03-04T18:30:00.5", "2021-02-30", "31/12/2021",
             "2021-03-04 junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.d for r in df.select(parse_day("t").alias("d")).collect()] == [
        day("2021-03-04"), day("2021-03-04"), day("2021-03-04"), None, None, None, None,
    ]
    nums = [" 12 ", "12.0", "-25", "inf", "-Infinity", "NaN", "nan", "oops", "1d", "", None, "1e3"]
    df = spark.createDataFrame([(t,) for t in nums], "t string")
    assert [r.x for r in df.select(parse_number("t").alias("x")).collect()] == [
        12.0, 12.0, -25.0, float("inf"), float("-inf"), None, None, None, None, None, None, 1000.0,
    ]


def test_load_nulls_tokens_only(spark):
    raw = raw_rows(spark, [dict(country="NA", date="2021-03-04 junk", new_cases=" 3 ", note="n/a")])
    from daypanel.sources.observations import load_observations

    r = load_observations(raw).first()
    assert (r.country, r.date, r.new_cases, r.note) == (None, None, " 3 ", None)
    with pytest.raises(MissingColumnsError, match="new_cases, people_vaccinated"):
        load_observations(raw.drop("new_cases", "people_vaccinated"))


def test_sort_panel_orders_by_code_point(spark):
    rows = series("b", [1] * 2) + series("B", [1] * 2, seq_from=10) + series("a", [1] * 2, seq_from=20)
    clean = cleaning.sort_panel(cleaning.clean_observations(raw_rows(spark, rows), None, LATE))
    assert [(r.country, r.date.day) for r in clean.collect()] == [
        ("B", 1), ("B", 2), ("a", 1), ("a", 2), ("b", 1), ("b", 2),
    ]


def test_entity_table_selects_like_a_list(spark, two_weeks):
    names = spark.createDataFrame([("Peru",), (None,)], "country string")
    by_table = cleaning.clean_observations(two_weeks, names, LATE)
    by_list = cleaning.clean_observations(two_weeks, ["Peru", None], LATE)
    assert sorted(by_table.collect()) == sorted(by_list.collect())
    assert cleaning.clean_observations(two_weeks, [], LATE).count() == 0
    audit = cleaning.cleaning_audit(two_weeks, names, LATE).first()
    assert audit.final_rows == 14


def test_reporting_gaps(spark):
    raw = raw_rows(spark, series("Ecuador", [1] * 3, step=3))
    gaps = metrics.reporting_gaps(cleaning.clean_observations(raw, None, LATE)).collect()
    assert [(g.gap_start.day, g.gap_end.day, g.missing_days) for g in gaps] == [(1, 4, 2), (4, 7, 2)]


def test_null_fraction_counts_tokens(spark):
    raw = raw_rows(spark, [dict(new_cases="NA"), dict(new_cases="oops"), dict(new_cases=" 1 "), dict()])
    frac = {r.column_name: r.null_fraction for r in profile.null_fraction(raw).collect()}
    assert frac["new_cases"] == pytest.approx(0.5)
    assert frac["seq"] == 0.0
    assert list(frac)[:2] == ["seq", "batch_id"]


def test_order_column_can_have_another_name(spark, cleaning_case):
    renamed = cleaning_case.withColumnRenamed("seq", "file_order")
    got = cleaning.clean_observations(renamed, PAIR, MARCH_10, order_col="file_order")
    assert sorted(got.collect()) == sorted(cleaning.clean_observations(cleaning_case, PAIR, MARCH_10).collect())


def test_column_helpers_and_counts(spark, cleaning_case):
    from daypanel.operators.columns import rename_columns, select_required, select_present

    picked = select_required(cleaning_case, ["country", "seq"])
    assert picked.columns == ["country", "seq"]
    with pytest.raises(MissingColumnsError, match="nope, gone"):
        select_required(cleaning_case, ["country", "nope", "gone"])
    assert select_present(cleaning_case, ["gone", "date", "seq"]).columns == ["date", "seq"]
    renamed = rename_columns(cleaning_case, {"date": "week_end", "absent": "x"})
    assert "week_end" in renamed.columns and "date" not in renamed.columns
    counts = profile.count_where(
        cleaning_case, peru=F.col("country") == "Peru", undated=F.col("date").isNull()
    ).first()
    assert (counts.peru, counts.undated) == (3, 1)


def test_apply_settings(spark):
    from daypanel.session import apply_settings, scale_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_settings(spark, {"spark.sql.shuffle.partitions": scale_settings(1, cores=4)["spark.sql.shuffle.partitions"]})
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_coerce_date_with_a_format(spark):
    from daypanel.functions.parsing import coerce_date

    df = spark.createDataFrame([(" 31/12/2021 ",), ("30/02/2021",), ("2021-12-31",), (None,)], "t string")
    got = [r.d for r in df.select(coerce_date("t", "dd/MM/yyyy").alias("d")).collect()]
    assert got == [day("2021-12-31"), None, None, None]
    iso = [r.d for r in df.select(coerce_date("t").alias("d")).collect()]
    assert iso == [None, None, day("2021-12-31"), None]
