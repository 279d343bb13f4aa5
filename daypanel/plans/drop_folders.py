"""Tables kept as one plain Parquet folder for each landed drop or micro-batch.

``<root>/part=<id>`` holds what one drop or micro-batch says, and readers combine all of them. A folder is written under another name first
and gets its own when it is complete. So it is at the same time the data and the record that its drop was applied: a stop leaves no half
of it, and applying the drop again changes nothing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.sources.tables import filesystem


def finished_parts(spark: SparkSession, root: str) -> set[int]:
    """The ids of the drops or micro-batches that have their folder."""
    fs, folder = filesystem(spark, root)
    if not fs.exists(folder):
        return set()
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(name.removeprefix("part=")) for name in names if name.startswith("part=")}


def add_parts(df: DataFrame, root: str, parts: Iterable[int] = ()) -> None:
    """Write the rows of each value of the column ``part`` as a folder, unless there is one already.

    All are written in one pass and then named one after the other, those of ``parts`` in the order given. Those without rows get an empty folder.
    """
    spark = df.sparkSession
    draft = posixpath.join(root, f"_draft-{uuid.uuid4().hex}")
    # One file for each part, or several for a large one.
    df.hint("rebalance", "part").write.partitionBy("part").parquet(draft)
    written = finished_parts(spark, draft)
    asked = list(parts)
    done = finished_parts(spark, root)
    fs, draft_folder = filesystem(spark, draft)
    for part in [*asked, *sorted(written - set(asked))]:
        folder = filesystem(spark, posixpath.join(root, f"part={part}"))[1]
        if part in done:
            continue
        if part not in written:
            fs.mkdirs(folder)
        elif not fs.rename(filesystem(spark, posixpath.join(draft, f"part={part}"))[1], folder):
            raise OSError(f"can't name the finished part {folder}")
    fs.delete(draft_folder, True)


def read_parts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished folders, with the id of their folder in ``part``."""
    columns = T.StructType([*[f for f in schema.fields if f.name != "part"], T.StructField("part", T.LongType())])
    if not finished_parts(spark, root):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(root)
