"""Reading landed CSV drops whose header decides which field is which.

Spark's CSV reader applies one column order to every file it reads, taken from
the schema or from the first file's header. Publishers add, drop and reorder
columns between drops, so positional reading would silently shift values into the
wrong columns. Here each file's header line is read first (a short read per file,
many at a time), files are grouped by identical headers, each group is read with its
own column order, and the groups are aligned by column name before the load rules apply.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.sources.observations import (
    OBSERVATION_COLUMNS,
    REQUIRED_COLUMNS,
    MissingColumnsError,
    load_observations,
)

_LONG_COLUMNS = ("seq", "batch_id")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def list_csv_files(spark: SparkSession, root: str, suffix: str = ".csv") -> list[str]:
    """Every ``*.csv`` file below ``root`` (recursively), skipping hidden and marker files."""
    fs, hpath, _ = _filesystem(spark, root)
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        p = status.getPath()
        name = p.getName()
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            found.append(p.toString())
    return sorted(found)


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names from the first line of a CSV file."""
    fs, hpath, jvm = _filesystem(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return ()
    line = line.lstrip("﻿")
    return tuple(next(csv.reader([line])))


#: Headers that are read at once. Each read only waits for the storage.
HEADER_READS = 64

#: Positions in a file that the order key can tell apart, one for each byte.
FILE_POSITIONS = 2**40


def with_file_order(df: DataFrame, files: list[str], name: str) -> DataFrame:
    """``df`` with the column ``name``, which rises by file in the order of ``files``, then by line.

    ``df`` has to come straight from a scan. A line's position is where its piece of the file begins, plus the lines that its task
    has read before. A task reads no more bytes than such a piece has, so the next piece begins beyond all its lines.
    The keys exceed ``FILE_POSITIONS``, and so all usual numbers that a publisher gives.
    """
    plain = [(i + 1, re.sub(r"^(\w+):/+", r"\1:/", f)) for i, f in enumerate(files)]
    ranks = df.sparkSession.createDataFrame(plain, "__rank long, __path string")
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    position = F.col("_metadata.file_block_start") + line_in_task()
    numbered = df.select("*", position.alias("__position"), F.regexp_replace(decoded, r"^(\w+):/+", "$1:/").alias("__file"))
    joined = numbered.join(ranks, F.col("__file") == F.col("__path"), "left")
    return joined.withColumn(name, F.col("__rank") * FILE_POSITIONS + F.col("__position")).drop("__rank", "__path", "__position", "__file")


def line_in_task() -> Column:
    """How many rows the task has read before this one, for rows that come straight from a scan."""
    return F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))


def read_csv_by_header(spark: SparkSession, files: list[str], multi_line: bool = True) -> list[tuple[tuple[str, ...], DataFrame]]:
    """Read files grouped by header; every column as text, named by that group's header.

    Files without ``seq`` get it from their order (see ``with_file_order``).
    """
    frames = []
    for header, members in _groups(spark, files).items():
        schema = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("enforceSchema", True)
            .csv(members)
        )
        if "seq" not in header:
            df = with_file_order(df, files, "seq")
        frames.append((header, df))
    return frames


def scan_csv_drops(spark: SparkSession, root: str, multi_line: bool = True) -> DataFrame:
    """Landed observation drops under ``root`` read by column name, then loaded.

    Equivalent to ``load_observations`` over the same rows: missing-value tokens
    become null, the date is parsed and ``seq``/``batch_id`` become bigint. Extra
    columns are ignored and absent optional columns are null; a file missing a
    required column fails the scan with the names of every absent one.
    Rows of files without ``seq`` are numbered in the order of files and lines, after all rows that have one.
    ``multi_line`` honours quoted line breaks inside fields; turning it off lets
    Spark split large files across tasks when fields never contain line breaks.
    """
    files = list_csv_files(spark, root)
    frames = read_csv_by_header(spark, files, multi_line)
    missing = sorted({c for header, _ in frames for c in REQUIRED_COLUMNS if c not in header})
    if missing:
        raise MissingColumnsError(f"landed drops are missing required columns: {', '.join(missing)}")
    aligned = None
    for header, df in frames:
        cols = []
        for name in OBSERVATION_COLUMNS:
            value = F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")
            if name in _LONG_COLUMNS:
                value = value.try_cast("bigint")
            cols.append(value.alias(name))
        part = df.select(*cols)
        aligned = part if aligned is None else aligned.unionByName(part)
    if aligned is None:
        schema = T.StructType(
            [T.StructField(c, T.LongType() if c in _LONG_COLUMNS else T.StringType(), True) for c in OBSERVATION_COLUMNS]
        )
        aligned = spark.createDataFrame([], schema)
    return load_observations(aligned)


def scan_csv(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    multi_line: bool = False,
    order_col: str | None = "seq",
) -> DataFrame:
    """Any CSV files under ``path`` with headers, read by column name.

    Columns are the union of all headers in first-seen order; a file lacking a
    column gives nulls there. Text fields equal to a missing-value token become
    null. With ``infer`` the numeric and date types are inferred per header
    group. ``order_col`` is a whole number. A file without it gets one that follows the order
    of files and lines (see ``with_file_order``), so keep-last deduplication can follow file order.
    """
    from daypanel.functions.parsing import null_missing_tokens

    frames = []
    files = list_csv_files(spark, path)
    for header, members in _groups(spark, files).items():
        ordered = order_col is None or order_col in header
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
        if infer:
            df = reader.option("inferSchema", True).csv(members)
        else:
            df = reader.schema(T.StructType([T.StructField(n, T.StringType(), True) for n in header])).csv(members)
        if not ordered:
            df = with_file_order(df, files, order_col)
        elif order_col:
            df = df.withColumn(order_col, F.col(f"`{order_col}`").try_cast("bigint"))
        frames.append(df)
    if not frames:
        raise FileNotFoundError(f"no CSV files under {path}")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(
        *[
            null_missing_tokens(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in out.schema.fields
        ]
    )


def _groups(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPool(HEADER_READS) as pool:
        headers = pool.map(lambda f: read_header(spark, f), files)
    for f, header in zip(files, headers):
        if header:
            groups[header].append(f)
    return groups
