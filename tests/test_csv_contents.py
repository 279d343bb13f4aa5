"""CSV files kept as table rows: parsing, order, rejection and the runs over them."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from daypanel import jobs
from daypanel.functions.parsing import MISSING_TOKENS
from daypanel.operators.cleaning import clean_observations
from daypanel.sources.csv_contents import load_csv_contents, rejected_files
from tests.conftest import dataset

REQUIRED = ["country", "date", "new_cases", "people_vaccinated", "population"]
RECORD = ("A", "2021-01-01", "1", "2", "3")


def _load(files):
    return load_csv_contents(files, os.path.join(tempfile.mkdtemp(prefix="contents-"), "landed"))


def _files(spark, *contents):
    rows = [(i + 1, f"file-{i + 1}.csv", dt.datetime(2021, 1, 1) - dt.timedelta(days=i), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, file_name string, landed_at timestamp, content string")


def _parsed(files):
    """The records that Python's csv module finds, in file order."""
    out = []
    for _, _, content in sorted(files):
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        if set(REQUIRED) <= set(records[0]):
            for r in records[1:]:
                out.append(tuple(None if r[records[0].index(c)] in MISSING_TOKENS else r[records[0].index(c)] for c in REQUIRED))
    return out


def test_quotes_line_ends_and_column_order(spark):
    # Made-up files for the test.
    files = _files(
        spark,
        'country,date,new_cases,people_vaccinated,population,note\r\n"A, ""B""",2021-01-01,1,2,3,"two\r\nlines, ""quoted"""\r\n"","2021-01-02","NA","""","",""',
        "population,note,country,date,people_vaccinated,new_cases\n9,,C,2021-01-03,8,7\n",
        "country,date,new_cases,people_vaccinated,population",
        '"",date,country\n1,2,3\n',
    )
    got = [tuple(r)[1:] for r in _load(files).orderBy("seq").collect()]
    assert got == [
        ("C", "2021-01-03", "7", "8", "9"),
        ('A, "B"', "2021-01-01", "1", "2", "3"),
        (None, "2021-01-02", None, '"', None),
    ]
    rejected = rejected_files(files).collect()
    assert [(r.file_id, r.missing_columns) for r in rejected] == [(4, ["new_cases", "people_vaccinated", "population"])]


def test_line_ends_and_commas_in_quotes_with_columns_beyond_the_required_ones(spark):
    # Made-up files for the test: one header is wider than the other, blank lines stand between records, and one name has a stray quote.
    files = _files(
        spark,
        'a,b,population,people_vaccinated,new_cases,date,country\n"x\n\ny,","""",5,4,3,2021-01-01,"B\n,C"\n\n,,,,,,\n',
        'country,date,new_cases,people_vaccinated,population\r\n\r\n"D","2021-01-02","1","2","3"\r\nE"F,2021-01-03,1,2,',
    )
    got = [tuple(r)[1:] for r in _load(files).orderBy("seq").collect()]
    assert got == [
        ("D", "2021-01-02", "1", "2", "3"),
        ('E"F', "2021-01-03", "1", "2", None),
        ("B\n,C", "2021-01-01", "3", "4", "5"),
        (None,) * 5,
    ]


def test_no_file_with_the_required_columns(spark):
    assert _load(_files(spark, "country,date\nA,2021-01-01\n")).collect() == []


def _orders_and_contents():
    """60 column orders, and a made-up file for each."""
    orders = list(itertools.permutations(REQUIRED))[:60]
    record = dict(zip(REQUIRED, RECORD))
    return orders, [",".join(order) + "\n" + ",".join(record[c] for c in order) + "\n" for order in orders]


def _with_tasks(spark, name, run):
    """What ``run`` returns, and the number of tasks that Spark planned for it."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        result = run()
    finally:
        spark.sparkContext.setJobGroup("other", "other tests")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup(name) for i in tracker.getJobInfo(job).stageIds]
    return result, sum(s.numTasks for s in stages if s)


def test_the_work_does_not_grow_with_the_number_of_column_orders(spark):
    orders, contents = _orders_and_contents()
    files = _files(spark, *contents)
    records, tasks = _with_tasks(spark, "column orders", lambda: [tuple(r)[1:] for r in _load(files).collect()])
    assert records == [RECORD] * len(orders)
    assert 0 < tasks < len(orders)


def test_the_daily_run_does_the_same_work_for_any_column_orders(spark, tmp_path):
    orders, contents = _orders_and_contents()
    verdicts, tasks = {}, {}
    for name, files in (("one order", contents[:1] * len(orders)), ("many orders", contents)):
        _files(spark, *files).write.parquet(str(tmp_path / name / "csv_files.parquet"))
        rows, tasks[name] = _with_tasks(spark, name, lambda: jobs.daily_run_from_csv(spark, str(tmp_path / name)).collect())
        verdicts[name] = {r["check"]: r for r in rows}
    assert verdicts["many orders"] == verdicts["one order"]
    assert verdicts["many orders"]["keys"].details["evaluated_rows"] == str(len(orders))
    assert 0 < tasks["many orders"] < tasks["one order"] + len(orders) // 2


def test_the_last_record_of_a_key_wins(spark):
    head = "country,date,new_cases,people_vaccinated,population\n"
    early, late = head + "A,2021-01-01,1,1,1\nA,2021-01-01,2,1,1\n", head + "A,2021-01-02,3,1,1\nA,2021-01-01,4,1,1\n"
    for contents, expected in (((late, early), [2.0, 3.0]), ((early, late), [2.0, 3.0])):
        # The file given last landed first.
        clean = clean_observations(_load(_files(spark, *contents)), None, dt.date(2022, 1, 1))
        got = [r.new_cases for r in clean.orderBy("date").collect()]
        assert got == ([4.0, 3.0] if contents[0] is late else expected)


def test_parses_the_stored_files_like_the_csv_module(spark):
    data_dir = dataset("sf0.01")
    stored = duckdb.sql(f"SELECT landed_at, file_id, content FROM '{data_dir}/csv_files.parquet'").fetchall()
    records = _load(spark.read.parquet(f"{data_dir}/csv_files.parquet"))
    assert [tuple(r)[1:] for r in records.orderBy("seq").collect()] == _parsed(stored)


def test_daily_run_reports_the_clean_panel_of_the_files(spark):
    data_dir = dataset("odd")
    verdicts = {r["check"]: r for r in jobs.daily_run_from_csv(spark, data_dir).collect()}
    assert set(verdicts) == {"future_dates", "keys", "incidence_range"}
    records = _load(spark.read.parquet(f"{data_dir}/csv_files.parquet"))
    selected = records.where(F.col("country").isNotNull()).count()
    assert verdicts["keys"].details["evaluated_rows"] == str(selected)
    assert jobs.clean_csv_files(spark, data_dir).count() > 0
