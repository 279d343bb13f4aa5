"""Locating and reading the stored tables of a dataset folder."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a dataset folder, stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps filters and column selections of later steps at the scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    return spark.read.parquet(posixpath.join(data_dir.rstrip("/"), f"{name}.parquet"))


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Intermediate tables that cut lineage and job outputs without an explicit
    destination go below it. When the setting is absent in a local session, the SQL
    warehouse folder is used instead, and it becomes the checkpoint folder too. On a
    cluster the setting is needed: its executors may not share the warehouse's default.
    """
    # The setting itself names the shared folder; Spark checkpoints of one
    # application go to a unique subfolder below it, which must not hold job
    # outputs that later runs resume from.
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_shared")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Default destination of a job's written tables: ``<shared>/daypanel/<version>/<dataset>/<job>``.

    A hash of the dataset folder's qualified path keeps outputs of different datasets apart, and
    the library version keeps a resumed job from picking up stores or streaming
    checkpoints written by a version with another state layout.
    """
    from daypanel import __version__

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir.rstrip("/") or "/")
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    dataset = f"{path.getName() or 'data'}-{hashlib.sha256(qualified.encode()).hexdigest()[:16]}"
    return posixpath.join(shared_dir(spark), "daypanel", f"v{__version__}", dataset, job)
