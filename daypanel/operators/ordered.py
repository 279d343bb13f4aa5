"""Looking back across a global order without funnelling it through one task.

A lag over one global sequence (no partitioning) makes Spark move every row to a
single partition. Instead the rows are range-partitioned on the order column and
the range id is stored with each row (a reliable checkpoint in the cluster's
checkpoint folder, so a recomputed task can never see different range bounds).
Rows are lagged within their range, and the first row of each range takes the last
row of the nearest non-empty range before it. That carry table has one row per
range, so it is bounded by the range count, not by the data: it is built from the
per-range tails and broadcast on that proven bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.sources.tables import shared_dir


def previous_in_order(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    prefix: str = "prev_",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for ``order_col`` and each value column, from the preceding row.

    The preceding row is the one immediately before in ascending ``order_col`` over
    the whole DataFrame; ``order_col`` must be unique. The first row gets nulls.
    Runs two small jobs when called: the range checkpoint and the tail collection.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is set
    carried = [order_col, *value_cols]
    parts = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, order_col).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    )
    record = F.struct(*[F.col(c) for c in carried])

    within = Window.partitionBy("_range").orderBy(order_col)
    local = ranged.withColumn("_prev", F.lag(record).over(within))

    # One row per non-empty range: bounded by ``parts``.
    tails = sorted(
        ranged.groupBy("_range").agg(F.max_by(record, F.col(order_col)).alias("_tail")).collect(),
        key=lambda r: r["_range"],
    )
    record_type = ranged.select(record.alias("r")).schema["r"].dataType
    carry_rows, last = [], None
    for row in tails:
        carry_rows.append((row["_range"], last))
        last = row["_tail"]
    carry_schema = T.StructType([T.StructField("_range", T.IntegerType()), T.StructField("_carry", record_type)])
    carry = spark.createDataFrame(carry_rows, carry_schema)

    joined = local.join(F.broadcast(carry), "_range", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev[c].alias(prefix + c) for c in carried],
    )
