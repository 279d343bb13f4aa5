"""Spread documents over shards with jump consistent hashing.

A key's shard follows from the key and the number of shards alone; there is no table of
shards to keep. When a shard is appended, each key either stays or moves to the new shard,
so only one key in ``shards + 1`` moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.llm.common import text_or_empty

#: Jumps that nearly every key ends within: a key jumps about ln(shards) times.
USUAL_JUMPS = 48
#: Slices of the hash range in which the rows of a shard are numbered side by side.
SLICES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards - 1`` of a key.

    From shard ``b`` the key jumps to ``floor((b + 1) / r)``, where ``r`` is drawn evenly from
    (0, 1] by a hash of the key and of the jump's number. The last shard before a jump reaches
    ``shards`` is the result. The draws don't depend on ``shards``, which keeps keys in place
    when it grows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
        to = F.floor((state["next"] + 1) / draw)
        ended = state["next"] >= shards
        return F.struct(
            F.when(ended, state["shard"]).otherwise(state["next"]).alias("shard"),
            F.when(ended, state["next"]).otherwise(F.least(to, F.lit(shards))).cast("long").alias("next"),
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, jump)
    if shards > USUAL_JUMPS:
        rest = F.sequence(F.lit(USUAL_JUMPS + 1), F.lit(shards))
        state = F.aggregate(F.array(state), start, lambda _, s: F.when(s["next"] >= shards, s).otherwise(F.aggregate(rest, s, jump)))
    return state["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``shard``, replacing one of that name. Nothing is shuffled.

    Equal keys share a shard; rows with a null key share one, too.
    """
    return docs.withColumn("shard", jump_shard(F.col(key), shards))


def shard_manifest(docs: DataFrame, shards: int) -> DataFrame:
    """Where every document goes: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 16 of overhead, and ``grown_shard`` the shard once there is
    one more. ``slot`` numbers the rows of a shard from 0 without gaps, in the order of a hash of
    the id. A null text counts as empty. Repeated ids share a shard and have slots of their own;
    which of two rows that are equal in every column comes first doesn't matter. An empty table
    gives no rows, and other columns of ``docs`` are ignored.

    The slots don't need a shard's rows in one task: each shard is cut into slices of the hash range.
    Rows are numbered within their slice, and start where the slices before it end.
    """
    text = text_or_empty(F.col("text"))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.xxhash64("doc_id", F.lit("slot")).alias("order"),
    ).withColumn("slice", F.pmod("order", F.lit(SLICES)).cast("int"))
    # The slices of all shards: a table of shards x SLICES rows at most.
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        docs.select(jump_shard(F.col("doc_id"), shards).alias("shard"), F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLICES)).cast("int").alias("slice"))
        .groupBy("shard", "slice")
        .agg(F.count("*").alias("n"))
        .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    )
    within = Window.partitionBy("shard", "slice").orderBy("order", "doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(ends, ["shard", "slice"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )
