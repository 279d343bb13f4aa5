"""File order of CSV drops, and stores that outlive a day and a dataset. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from daypanel import jobs
from daypanel.operators import cleaning
from daypanel.plans import incremental
from daypanel.plans.drop_folders import add_parts, finished_parts
from daypanel.sources.csv_drops import scan_csv, scan_csv_drops
from tests.helpers import raw_rows, series

AS_OF = dt.date(2021, 12, 31)


def _files(**texts: str) -> str:
    root = tempfile.mkdtemp(prefix="csv-")
    for name, text in texts.items():
        with open(os.path.join(root, f"{name} +1.csv"), "w") as f:
            f.write(text)
    return root


HEAD = "country,date,new_cases,people_vaccinated,population\n"


@pytest.mark.parametrize(
    ("files", "cases"),
    [
        ({"a": HEAD + "X,2021-01-01,1,1,10\nX,2021-01-01,2,1,10\n"}, 2.0),
        ({"a": HEAD + "X,2021-01-01,1,1,10\n", "b": HEAD + "X,2021-01-01,3,1,10\n"}, 3.0),
        ({"a": "seq," + HEAD + "10,X,2021-01-01,4,1,10\n9,X,2021-01-01,5,1,10\n"}, 4.0),
        ({"a": HEAD + "X,2021-01-01,6,1,10\n", "b": "seq," + HEAD + "10,X,2021-01-01,7,1,10\n"}, 6.0),
    ],
)
def test_last_line_wins_with_and_without_seq(spark, files, cases):
    root = _files(**files)
    for raw in (scan_csv_drops(spark, root), scan_csv(spark, root)):
        assert [r["new_cases"] for r in cleaning.clean_observations(raw, None, AS_OF).collect()] == [cases]


def test_cleaning_fails_without_an_order(spark):
    raw = raw_rows(spark, [dict(seq=None, country="X", date="2021-01-01", new_cases="1", people_vaccinated="1")])
    with pytest.raises(Exception, match="file order"):
        cleaning.clean_observations(raw, None, AS_OF).collect()


def _batches(spark):
    return spark.createDataFrame([(1, "complete", dt.datetime(2021, 1, 1))], "batch_id long, status string, landed_at timestamp")


def test_one_store_serves_an_earlier_and_a_later_day(spark):
    raw = raw_rows(spark, series("X", [1, 2, 3, 4, 5]))
    store = tempfile.mkdtemp(prefix="store-")
    for day, rows in ((dt.date(2021, 3, 2), 2), (dt.date(2021, 3, 4), 4)):
        panel = incremental.incremental_batch_load(raw, _batches(spark), store, None, day)
        assert panel.count() == rows == cleaning.clean_observations(raw, None, day).count()
    assert finished_parts(spark, store) == {1}


def test_datasets_with_the_same_last_name_keep_apart(spark):
    panels = {}
    for month, country in (("jan", "X"), ("feb", "Y")):
        root = os.path.join(tempfile.mkdtemp(prefix=month), "panel")
        raw_rows(spark, series(country, [1, 2, 3])).write.parquet(f"{root}/observations.parquet")
        _batches(spark).write.parquet(f"{root}/batches.parquet")
        panels[country] = [jobs.incremental_batch_load(spark, root), jobs.upsert_clean_panel(spark, root), jobs.clean_observations(spark, root)]
    for country, results in panels.items():
        assert [{r["country"] for r in p.collect()} for p in results] == [{country}] * 3


def test_an_earlier_result_can_be_read_after_another_run(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="again"), "panel")
    raw_rows(spark, series("X", [1, 2, 3])).write.parquet(f"{root}/observations.parquet")
    first = jobs.clean_observations(spark, root)
    jobs.clean_observations(spark, root)
    assert first.count() == 3


def test_pieces_of_a_large_file_stay_in_order(spark):
    """A file that several tasks read gives the order of its lines, also beside small files that share a task."""
    lines = [f"X{i % 50},2021-01-01,{i},1,10" for i in range(3000)]
    root = _files(a="\n".join([HEAD.strip(), "X0,2021-01-01,-1,1,10"]), b="\n".join([HEAD.strip(), *lines]), c="\n".join([HEAD.strip(), "X1,2021-01-01,7,1,10"]))
    piece = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(piece)
    spark.conf.set(piece, "4096")
    try:
        raw = scan_csv_drops(spark, root, multi_line=False)
        assert spark.read.text(root).rdd.getNumPartitions() > 10
        assert [int(r["new_cases"]) for r in raw.orderBy("seq").collect()] == [-1, *range(3000), 7]
    finally:
        spark.conf.set(piece, before)


def test_a_stop_while_naming_parts_loses_nothing(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="parts-"), "store")
    rows = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "part long, value long")
    # The process stops after the first folder got its name.
    from daypanel.plans import drop_folders

    real = drop_folders.filesystem

    def stopping(spark, path):
        if path.endswith("/part=2"):
            raise KeyboardInterrupt
        return real(spark, path)

    monkeypatch.setattr(drop_folders, "filesystem", stopping)
    with pytest.raises(KeyboardInterrupt):
        add_parts(rows, root, [1, 2, 3])
    monkeypatch.undo()
    assert finished_parts(spark, root) == {1}
    add_parts(rows.withColumn("value", rows["value"] + 1), root, [1, 2, 3, 4])
    assert finished_parts(spark, root) == {1, 2, 3, 4}
    read = drop_folders.read_parts(spark, root, rows.schema)
    assert sorted((r["part"], r["value"]) for r in read.collect()) == [(1, 10), (2, 21), (3, 31)]
