"""Keeping the clean panel current drop by drop, and merging a single drop.

Each drop is reduced to a summary of its days, which is stored in a folder of its own (see ``drop_folders``). The panel is what all stored
summaries say together: of each day the row with the highest ``seq``. So drops can be applied in any order, a restarted run goes on with
those that have no folder yet, and a drop that landed twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.operators.cleaning import DAY_COUNTS, DAY_VALUES, Entities, clean_days, combine_days, summarise_days
from daypanel.plans.drop_folders import add_parts, finished_parts, read_parts

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("seq", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in DAY_VALUES],
        *[T.StructField(c, T.LongType()) for c in DAY_COUNTS],
    ]
)


def landing_order(batches: DataFrame) -> list[int]:
    """Drop ids to apply, by first landing time then id; failed drops are skipped.

    The manifest has one row per drop, so this list is as long as the number of
    drops, never the number of rows.
    """
    rows = (
        batches.where(F.col("status") != F.lit("failed"))
        .select("batch_id", "landed_at")
        .orderBy("landed_at", "batch_id")
        .collect()
    )
    return [int(r["batch_id"]) for r in rows]


def stored_days(spark: SparkSession, store_root: str, last_part: int | None = None) -> DataFrame:
    """The summary of all days in a store, or of those in parts up to ``last_part``."""
    parts = read_parts(spark, store_root, SUMMARY_SCHEMA)
    return combine_days(parts if last_part is None else parts.where(F.col("part") <= last_part))


def _apply(rows: DataFrame, store_root: str, drops: list[int]) -> None:
    """Store the summaries of ``rows`` by drop; those without rows count as applied, too, if ``drops`` names them."""
    add_parts(summarise_days(rows, ("batch_id",)).withColumnRenamed("batch_id", "part"), store_root, drops)


def incremental_batch_load(
    raw: DataFrame,
    batches: DataFrame,
    store_root: str,
    entities: Entities = None,
    as_of: dt.date | None = None,
    max_drops: int | None = None,
) -> DataFrame:
    """Apply every landed drop that isn't in the store yet, in landing order, and return the clean panel.

    Pending drops are read in one pass and become part of the panel one at a time. ``max_drops`` bounds how many
    drops this call applies; a later call goes on from there.
    """
    if as_of is None:
        raise ValueError("as_of must be resolved before loading")
    spark = raw.sparkSession
    done = finished_parts(spark, store_root)
    pending = [b for b in landing_order(batches) if b not in done][:max_drops]
    if pending:
        drops = spark.createDataFrame([(b,) for b in pending], "batch_id bigint")
        _apply(raw.join(drops, "batch_id", "left_semi"), store_root, pending)
    return clean_days(stored_days(spark, store_root), entities, as_of)


def upsert_clean_panel(
    raw: DataFrame,
    batch_id: int,
    store_root: str,
    entities: Entities = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Merge drop ``batch_id`` into the stored panel of all drops with lower ids, and return the panel up to it.

    Every drop up to this one that isn't stored yet is merged, also one that landed after drops with higher ids. Days take
    the new rows if these have a higher ``seq``; a day whose new row is incomplete leaves the panel, and all others stay.
    ``as_of`` cuts what is returned, not what is stored.
    """
    if as_of is None:
        raise ValueError("as_of must be resolved before merging")
    spark = raw.sparkSession
    done = sorted(b for b in finished_parts(spark, store_root) if b <= batch_id)
    new = raw.where((F.col("batch_id") <= batch_id) & ~F.col("batch_id").isin(done))
    _apply(new, store_root, [batch_id])
    return clean_days(stored_days(spark, store_root, last_part=batch_id), entities, as_of)
