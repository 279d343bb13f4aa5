"""Prepare a documents table for training, stage by stage.

Each stage takes the documents that the one before kept. Its result is written, and the next stage
reads it, so a run that loses executors repeats one stage at most.

All columns of the documents stay as they are, whatever their names. Rows are told apart by id and text, so a row without an id or
one that shares its id is judged by its own text. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from daypanel.llm.common import row_key, stored
from daypanel.llm.queries import TARGET_SHARES, is_contaminated, labelled_domains
from daypanel.sources.tables import read_table

SHARDS = 40


def _without(docs: DataFrame, rejected: DataFrame, key, name: str) -> DataFrame:
    """``docs`` without the rows whose key is in the column ``name`` of ``rejected``."""
    return docs.join(rejected.select(F.col(name).alias("__rejected")).distinct(), key == F.col("__rejected"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject, null and empty texts among it. Repeated rows stay or go together."""
    key = row_key(F.col("doc_id"), F.col("text"), F.col("lang"), F.col("source"))
    judged = quality_rules.judge_quality(docs.withColumn("__key", key), keep=("__key",))
    return _without(docs, judged.where("not kept"), key, "__key")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the smallest id, and of repeated rows one. Rows without words all stay."""
    classes = stored(near_duplicates.near_duplicates(docs), "classes")
    key = row_key(F.col("doc_id"), F.coalesce("text", F.lit("")))
    first = _without(docs, classes.where("key != class_key"), key, "key")
    repeated = stored(classes.where("key = class_key AND n_copies > 1").groupBy("key").count().where("count > 1").select("key"), "repeated")
    if repeated.isEmpty():
        return first
    # Few rows repeat another in id and text, and only those are shuffled.
    again = first.withColumn("__key", key).join(repeated.select(F.col("key").alias("__repeated")), F.col("__key") == F.col("__repeated"), "left_semi")
    return _without(first, repeated, key, "key").unionByName(again.dropDuplicates(["__key"]).drop("__key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages are a notable part. Texts without words stay."""
    key = row_key(F.col("doc_id"), F.col("text"))
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where(is_contaminated()), key, "key")


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use each document as often as the target shares of good, poor and toxic text ask for; repeated rows equally often."""
    labels = labelled_domains(read_table(spark, data_dir, "labels"))
    return mixing.apply_mix(docs, mixing.mix_domains(docs, labels, TARGET_SHARES))


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard in the column ``shard``, which follows from its id."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
