"""Shared fixtures: one local Spark session, dataset folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = ("observations", "batches", "locations", "report_settings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    """Folder of one dataset (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="daypanel-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("daypanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


_DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "MAP(VARCHAR, VARCHAR)": "map<string,string>",
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0.0:
            return 0.0
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x) if isinstance(x, dict) else (x if x is not None else 0)) for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def assert_same_as_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Same column names, types and multiset of rows (exact values)."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    duck_types = [_DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    spark_types = [t for _, t in df.dtypes]
    assert spark_types == duck_types
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    got = rows_of(df)
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:5]
