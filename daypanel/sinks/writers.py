"""Dataset writers.

A single dataset replaces the previous content of its destination (Spark's overwrite
save mode). A report of several datasets is written whole beside its destination and
then takes its place, so a reader never sees a mix of old and new rows. The job commit
protocol makes each write survive lost executors: failed tasks are retried and only
committed task output becomes visible.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daypanel.sources.tables import filesystem

REPORT_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` in ``fmt`` (parquet or csv), replacing what was there."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(path)
    return path


def write_bucketed(df: DataFrame, path: str, column: str, sort_by: tuple[str, ...] = (), buckets: int | None = None) -> DataFrame:
    """Write ``df`` at ``path`` bucketed by ``column`` and return it as a bucketed table.

    Later window or join steps keyed on ``column`` read it already partitioned, so
    they need no shuffle. The rows are first hash-partitioned with the same hash
    Spark uses for bucket ids, so each bucket is one file. The table is registered
    in the session catalog under a name derived from ``path``; its files live at
    ``path``.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "daypanel_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    writer = df.repartition(buckets, column).write.mode("overwrite").bucketBy(buckets, column)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.option("path", path).saveAsTable(name)
    return spark.table(name)


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read back a dataset written by ``write_dataset``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
        if schema is not None:
            reader = reader.schema(schema)
    return reader.load(path)


def put_in_place(spark: SparkSession, draft: str, path: str) -> None:
    """Move the finished datasets in the folder ``draft`` to the folder ``path``.

    Earlier datasets of the same names first move to ``<path>/_replaced-<id>``, for their owner to remove;
    other files at ``path`` stay. All old datasets leave before the first new one arrives, so even after a stop
    in between, ``path`` never mixes the two.
    """
    fs, source = filesystem(spark, draft)
    names = [status.getPath().getName() for status in fs.listStatus(source)]
    replaced = posixpath.join(path, f"_replaced-{uuid.uuid4().hex}")
    fs.mkdirs(filesystem(spark, path)[1])
    for before, after in ((path, replaced), (draft, path)):
        for name in names:
            dataset = filesystem(spark, posixpath.join(before, name))[1]
            if fs.exists(dataset):
                fs.mkdirs(filesystem(spark, after)[1])
                _rename(fs, dataset, filesystem(spark, posixpath.join(after, name))[1])


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"can't rename {source} to {target}")


def write_report(
    clean_sheet: DataFrame,
    incidence_sheet: DataFrame,
    growth_sheet: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the three report sheets as the datasets 'observations', 'incidence_7d' and
    'growth_factor_7d' in the folder ``out_dir``.

    The earlier report stays in place until all three are written (see ``put_in_place``).
    Returns one row per dataset with its path and the row count read back from
    the written files.
    """
    spark = clean_sheet.sparkSession
    out_dir = out_dir.rstrip("/")
    draft = f"{out_dir}.draft-{uuid.uuid4().hex}"
    rows = []
    for name, sheet in (
        ("observations", clean_sheet),
        ("incidence_7d", incidence_sheet),
        ("growth_factor_7d", growth_sheet),
    ):
        path = write_dataset(sheet, posixpath.join(draft, name), fmt)
        rows.append((name, posixpath.join(out_dir, name), read_dataset(spark, path, fmt, sheet.schema).count()))
    put_in_place(spark, draft, out_dir)
    fs, emptied = filesystem(spark, draft)
    fs.delete(emptied, False)
    return spark.createDataFrame(rows, REPORT_RESULT_SCHEMA)


def write_csv(df: DataFrame, path: str) -> str:
    """Write a small result as the CSV file ``path`` with a header, replacing an earlier file.

    Fields holding commas or quotes are quoted with quotes doubled; dates are
    written as YYYY-MM-DD. Parent folders are created. Meant for results of bounded
    size such as a profile: one task produces the file.
    """
    spark = df.sparkSession
    draft = f"{path}.draft-{uuid.uuid4().hex}"
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(draft)
    )
    fs, folder = filesystem(spark, draft)
    written = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(written[0]), fs.makeQualified(filesystem(spark, path)[1]), options)
    fs.delete(folder, True)
    return path
