"""Per-setting runs, the daily run, writers, CSV drops by header, sketches and audits."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from daypanel.operators import audits, cleaning, metrics, profile, quality, report
from daypanel.plans import daily, per_setting
from daypanel.sinks.writers import read_dataset, write_csv, write_report
from daypanel.sources.csv_drops import scan_csv, scan_csv_drops
from daypanel.sources.observations import MissingColumnsError, load_observations
from daypanel.sources.tables import read_table
from tests.conftest import dataset
from tests.helpers import raw_rows, series

AS_OF = dt.date(2021, 12, 31)


@pytest.fixture(scope="module")
def odd(spark):
    return read_table(spark, dataset("odd"), "observations")


@pytest.fixture(scope="module")
def settings(spark):
    # Made-up configurations: repeated, null, unknown and differently cased names, a null day.
    return spark.createDataFrame(
        [
            (1, "a", ["Quelmar Isles", "Anhesfa", "Anhesfa", None], dt.date(2024, 7, 1), 0, "out/a"),
            (2, "b", ["Nowhere", None], None, None, "out/b"),
            (3, "c", ["Keltoran", "Gargonfel", "vartorro"], dt.date(2022, 1, 1), 180, "out/c"),
        ],
        "report_id bigint, report_name string, countries array<string>, as_of date, tolerance_days int, "
        "output_dir string",
    )


def test_checks_per_setting_match_single_runs(spark, odd, settings):
    today = dt.date(2027, 1, 1)
    got = {(r.report_id, r.check): r for r in per_setting.checks_per_setting(odd, settings, today).collect()}
    for s in settings.collect():
        names = [n for n in s.countries if n is not None]
        as_of = s.as_of or today
        tol = s.tolerance_days or 0
        clean = cleaning.clean_observations(odd, names, as_of)
        single = quality.quality_report(
            quality.check_future_dates(odd, names, as_of, tol),
            quality.check_keys(odd, names),
            quality.check_range(metrics.incidence_7d(clean)),
        ).collect()
        for row in single:
            mine = got[(s.report_id, row.check)]
            assert (mine.dataset, mine.passed, mine.error, mine.details) == (
                row.dataset, row.passed, row.error, row.details,
            ), (s.report_id, row.check)
    assert not got[(2, "future_dates")].passed and got[(2, "keys")].passed


def test_report_per_setting_writes_each_setting(spark, odd, settings):
    today = dt.date(2027, 1, 1)
    root = tempfile.mkdtemp(prefix="reports-")
    counts = per_setting.report_per_setting(
        odd, settings, os.path.join(root, "out"), os.path.join(root, "staging"), today
    )
    got = {(r.report_id, r.dataset): r.rows for r in counts.collect()}
    assert len(got) == 9
    for s in settings.collect():
        names = [n for n in s.countries if n is not None]
        clean = cleaning.clean_observations(odd, names, s.as_of or today)
        expected = {
            "observations": report.report_observations(clean),
            "incidence_7d": report.report_incidence(metrics.incidence_7d(clean)),
            "growth_factor_7d": report.report_growth(metrics.growth_factor_7d(clean)),
        }
        for name, exp in expected.items():
            written = read_dataset(spark, os.path.join(root, "out", s.output_dir, name))
            assert written.columns == exp.columns
            assert sorted(map(tuple, written.collect())) == sorted(map(tuple, exp.collect()))
            assert got[(s.report_id, name)] == exp.count()


def test_daily_run_writes_everything_and_records_failures(spark, odd):
    out = tempfile.mkdtemp(prefix="daily-")
    as_of = dt.date(2026, 1, 1)
    verdicts = {r.check: r for r in daily.daily_materialization(odd, out, None, as_of).collect()}
    assert set(verdicts) == {"future_dates", "keys", "incidence_range"}
    assert verdicts["keys"].passed is False
    clean = cleaning.clean_observations(odd, None, as_of)
    stored = read_dataset(spark, os.path.join(out, "tables", "clean_panel"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, clean.collect()))
    assert read_dataset(spark, os.path.join(out, "report", "growth_factor_7d")).count() == metrics.growth_factor_7d(clean).count()
    audit = read_dataset(spark, os.path.join(out, "tables", "cleaning_audit")).first()
    assert audit.final_rows == clean.count() and audit.as_of == as_of


def test_write_report_replaces_and_round_trips(spark):
    raw = raw_rows(spark, series("Ecuador", list(range(20))))
    clean = cleaning.clean_observations(raw, None, AS_OF)
    sheets = (
        report.report_observations(clean),
        report.report_incidence(metrics.incidence_7d(clean)),
        report.report_growth(metrics.growth_factor_7d(clean)),
    )
    out = tempfile.mkdtemp(prefix="report-")
    write_report(*sheets, out)
    result = {r.dataset: r for r in write_report(*sheets, out).collect()}
    for name, sheet in zip(("observations", "incidence_7d", "growth_factor_7d"), sheets):
        back = read_dataset(spark, result[name].path)
        assert back.dtypes == sheet.dtypes
        assert result[name].rows == sheet.count() == back.count()
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sheet.collect()))


def test_a_failing_report_leaves_the_earlier_one(spark):
    clean = cleaning.clean_observations(raw_rows(spark, series("Ecuador", list(range(20)))), None, AS_OF)
    incidence, growth = metrics.incidence_7d(clean), metrics.growth_factor_7d(clean)
    out = tempfile.mkdtemp(prefix="report-")
    write_report(clean, incidence, growth, out)
    failing = growth.withColumn("week_end", F.raise_error(F.lit("made-up failure")).cast("date"))
    with pytest.raises(Exception, match="made-up failure"):
        write_report(clean.limit(0), incidence.limit(0), failing, out)
    assert sorted(os.listdir(out)) == ["growth_factor_7d", "incidence_7d", "observations"]
    assert read_dataset(spark, os.path.join(out, "observations")).count() == clean.count()
    write_report(clean.limit(0), incidence, growth, out)
    assert read_dataset(spark, os.path.join(out, "observations")).count() == 0


def test_profile_export_round_trip(spark):
    # Made-up rows; the profile's listings contain commas, so the CSV must quote them.
    raw = raw_rows(spark, [dict(country="A", date="2021-03-01", new_cases="1"), dict(new_cases="x")])
    prof = profile.profile_table(raw)
    path = os.path.join(tempfile.mkdtemp(prefix="profile-"), "nested", "profile.csv")
    write_csv(prof, path)
    write_csv(prof, path)
    with open(path, newline="") as fh:
        header, row = csv.reader(fh)
    assert header == prof.columns and row[2] == prof.first()["columns"]
    assert [f for f in os.listdir(os.path.dirname(path)) if not f.startswith(".")] == ["profile.csv"]
    back = read_dataset(spark, path, "csv", prof.schema)
    assert back.collect() == prof.collect()


def _write_csv_file(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_drops_resolve_columns_by_header(spark):
    root = tempfile.mkdtemp(prefix="drops-")
    # Made-up drops: one in table order, one reordered with an extra column and a quoted line break.
    _write_csv_file(
        os.path.join(root, "a.csv"),
        [
            "seq,batch_id,country,date,new_cases,people_vaccinated,population,note",
            '1,7,Peru,2021-03-01,NA,1,2000,"a ""quoted"", value"',
            "2,7,Peru,2021-03-02 junk, 4 ,,2000,plain",
        ],
    )
    _write_csv_file(
        os.path.join(root, "b.csv"),
        [
            "code,population,date,country,seq,people_vaccinated,new_cases,batch_id,note",
            'ECU,1000,2021-03-01,Ecuador,3,1,5,8,"two\nlines"',
        ],
    )
    got = {r.seq: r for r in scan_csv_drops(spark, root).collect()}
    assert got[1].new_cases is None and got[1].note == 'a "quoted", value' and got[1].population == "2000"
    assert got[2].date is None and got[2].new_cases == " 4 " and got[2].people_vaccinated is None
    assert (got[3].country, got[3].population, got[3].new_cases, got[3].batch_id) == ("Ecuador", "1000", "5", 8)
    assert got[3].note == "two\nlines" and got[3].iso_code is None
    _write_csv_file(os.path.join(root, "c.csv"), ["seq,batch_id,country", "9,9,Chile"])
    with pytest.raises(MissingColumnsError, match="date, new_cases, people_vaccinated, population"):
        scan_csv_drops(spark, root)


def test_csv_drops_match_the_loaded_table(spark, odd):
    root = os.path.join(tempfile.mkdtemp(prefix="odd-drops-"), "landing")
    (
        odd.withColumn("drop", F.col("batch_id"))
        .write.partitionBy("drop")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(root)
    )
    loaded = load_observations(odd)
    scanned = scan_csv_drops(spark, root)
    assert scanned.dtypes == loaded.dtypes
    assert scanned.exceptAll(loaded).count() == 0 and loaded.exceptAll(scanned).count() == 0


def test_sketches_stay_within_their_bounds(spark, odd):
    approx = profile.approx_profile(odd).first()
    exact_countries = odd.where(F.col("country").isNotNull()).select("country").distinct().count()
    assert abs(approx.approx_distinct_countries - exact_countries) <= 0.05 * exact_countries
    from daypanel.functions.parsing import parse_number

    v = sorted(
        r.x for r in odd.select(parse_number("new_cases").alias("x")).collect()
        if r.x is not None and abs(r.x) != float("inf")
    )
    n = len(v)
    for q, got in ((0.5, approx.p50_new_cases), (0.9, approx.p90_new_cases), (0.99, approx.p99_new_cases)):
        positions = [i + 1 for i, x in enumerate(v) if x == got]
        target = -(-int(q * n * 1000) // 1000)
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
    keys = profile.approx_distinct_keys(odd).first()
    exact = profile.count_duplicate_keys(odd).first()
    assert abs(keys.approx_distinct_keys - exact.distinct_keys) <= 0.05 * exact.distinct_keys
    assert keys.raw_rows == odd.count()


def test_drop_audits_on_made_up_drops(spark):
    # Made-up drops: a repeated row, an undated row, a late row and a drop missing from the manifest.
    rows = [
        dict(seq=1, batch_id=1, date="2021-03-01"),
        dict(seq=1, batch_id=1, date="2021-03-01"),
        dict(seq=2, batch_id=1, date="bad"),
        dict(seq=3, batch_id=2, date="2021-01-01"),
        dict(seq=4, batch_id=9, date="2021-03-01"),
    ]
    raw = raw_rows(spark, rows)
    batches = spark.createDataFrame(
        [(1, "f1", dt.date(2021, 3, 2), "complete", 2), (2, "f2", dt.date(2021, 3, 2), "truncated", 5),
         (3, "f3", dt.date(2021, 3, 3), "failed", 4)],
        "batch_id bigint, file_name string, published_on date, status string, declared_rows bigint",
    )
    rec = {r.batch_id: tuple(r)[1:] for r in audits.batch_manifest_reconciliation(batches, raw).collect()}
    assert rec == {1: ("complete", 2, 2, 2, True), 2: ("truncated", 5, 1, 1, False), 3: ("failed", 4, 0, 0, False)}
    late = {r.batch_id: tuple(r)[1:] for r in audits.late_rows_per_batch(raw, batches).collect()}
    assert late == {1: (3, 1, 0, 0), 2: (1, 0, 1, 0), 9: (1, 0, 0, 0)}
    dups = [tuple(r) for r in audits.exact_duplicate_rows(raw).collect()]
    assert dups == [(1, 1, 2)]


def test_generic_csv_scan_keeps_file_order(spark):
    root = tempfile.mkdtemp(prefix="plain-csv-")
    # Made-up file without an order column: the last of two repeated keys must win.
    _write_csv_file(
        os.path.join(root, "x.csv"),
        [
            "code,country,date,new_cases,people_vaccinated,population",
            "PER,Peru,2021-03-01,3,1,2000",
            "PER,Peru,2021-03-01,4,1,2000",
            "ECU,Ecuador,2021-03-01,NA,1,1000",
        ],
    )
    df = scan_csv(spark, root)
    assert df.where(F.col("new_cases").isNull()).count() == 1
    clean = cleaning.clean_observations(df, None, AS_OF).collect()
    assert [(r.country, r.new_cases) for r in clean] == [("Peru", 4.0)]


def test_command_line(spark, capsys):
    from daypanel.cli import main

    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["daily", "--data-dir", dataset("odd"), "--out-dir", os.path.join(out, "daily"),
                 "--as-of", "2026-01-01"], spark) == 0
    printed = capsys.readouterr().out
    assert "future_dates:" in printed and "keys: failed" in printed
    profile_path = os.path.join(out, "profile.csv")
    assert main(["profile", "--input", os.path.join(dataset("odd"), "observations.parquet"),
                 "--format", "parquet", "--output", profile_path], spark) == 0
    back = read_dataset(spark, profile_path, "csv", profile.profile_table(read_table(spark, dataset("odd"), "observations")).schema)
    assert back.first().n_rows == read_table(spark, dataset("odd"), "observations").count()


def test_daily_command_reads_landed_csv_files(spark, capsys):
    from daypanel.cli import main

    # Made-up file without an order column: the second row of a day replaces the first.
    root = tempfile.mkdtemp(prefix="landed-")
    _write_csv_file(os.path.join(root, "in", "a.csv"), [
        "country,date,new_cases,people_vaccinated,population", "Peru,2021-03-01,9,1,100", "Peru,2021-03-01,4,1,100"])
    out = os.path.join(root, "out")
    assert main(["daily", "--csv", os.path.join(root, "in"), "--out-dir", out, "--as-of", "2022-01-01"], spark) == 0
    assert "keys: failed" in capsys.readouterr().out
    sheet = read_dataset(spark, os.path.join(out, "report", "observations")).collect()
    assert [(r.country, r.new_cases) for r in sheet] == [("Peru", 4.0)]


def test_settings_that_select_nothing(spark, odd):
    # Made-up settings: an unknown name and an empty list.
    settings = spark.createDataFrame(
        [(1, "a", ["Nowhere"], None, None, "x/a"), (2, "b", [], dt.date(2024, 1, 1), 3, "x/b")],
        "report_id bigint, report_name string, countries array<string>, as_of date, tolerance_days int, "
        "output_dir string",
    )
    root = tempfile.mkdtemp(prefix="nothing-")
    counts = per_setting.report_per_setting(odd, settings, os.path.join(root, "out"), os.path.join(root, "stage"))
    assert {r.rows for r in counts.collect()} == {0} and counts.count() == 6
    assert read_dataset(spark, os.path.join(root, "out", "x", "b", "incidence_7d")).count() == 0
    verdicts = {(r.report_id, r.check): r.passed for r in per_setting.checks_per_setting(odd, settings).collect()}
    assert verdicts == {
        (1, "future_dates"): False, (1, "keys"): True, (1, "incidence_range"): True,
        (2, "future_dates"): False, (2, "keys"): True, (2, "incidence_range"): True,
    }


def test_generic_csv_scan_can_infer_types(spark):
    root = tempfile.mkdtemp(prefix="infer-csv-")
    # Made-up measurements; NA must become null before and after inference.
    _write_csv_file(os.path.join(root, "a.csv"), ["seq,country,value", "1,A,2.5", "2,B,NA", "3,A,4"])
    df = scan_csv(spark, root, infer=True)
    # A column holding a missing token is inferred as text; the token then becomes null.
    assert dict(df.dtypes)["seq"] in ("int", "bigint") and dict(df.dtypes)["value"] == "string"
    assert sorted((r.country, r.value) for r in df.collect()) == [("A", "2.5"), ("A", "4"), ("B", None)]
