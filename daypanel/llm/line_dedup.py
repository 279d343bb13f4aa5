"""Drop lines that many documents repeat, keeping each in one document.

Lines are compared by a hash of their key. The table that decides holds hashes, ids and line
numbers instead of text, and the result for a document is a bitmap of the lines to keep,
stored as the lengths of its runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.llm.common import lower_ascii, row_key, text_or_empty

#: Parts in which the documents of one line are first counted, so that a common line isn't one task's work.
PARTS = 64


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(text_or_empty(text), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends and the case of A-Z don't count."""
    return lower_ascii(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))


def repeated_lines(docs: DataFrame, min_length: int, min_docs: int) -> DataFrame:
    """``key``, ``doc_id`` and ``line`` of each line to drop (lines are counted from 0).

    A hash's occurrences are first reduced to a row for each of ``PARTS`` sets of documents. Those
    rows are range-partitioned by hash and sorted with the largest document first. The first row
    of a hash then names the document that keeps the line, and the others only add to the number
    of documents. Occurrences of a very common line meet that one row in a join, which adaptive
    execution splits.
    """
    lines = docs.select(
        row_key(F.col("doc_id"), F.col("text")).alias("key"),
        "doc_id",
        F.posexplode_outer(F.transform(text_lines(F.col("text")), _long_hash(min_length))).alias("line", "hash"),
    ).where("hash is not null")
    owner = F.coalesce("doc_id", F.lit(-(2**63)))
    parts = (
        lines.select(F.col("hash"), owner.alias("owner"))
        .distinct()
        .groupBy("hash", F.pmod(F.xxhash64("owner"), F.lit(PARTS)).alias("part"))
        .agg(F.max("owner").alias("owner"), F.count("*").alias("n"))
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stream = Window.partitionBy("hash").orderBy(F.desc("owner"))
    common = (
        parts.repartitionByRange(partitions, "hash")
        .withColumn("place", F.row_number().over(stream))
        .withColumn("docs", F.sum("n").over(stream.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .where((F.col("place") == 1) & (F.col("docs") >= min_docs))
        .select("hash", F.col("owner").alias("keeper"))
    )
    return lines.join(common, "hash").where(owner != F.col("keeper")).select("key", "line")


def _long_hash(min_length: int):
    def hashed(line: Column) -> Column:
        # A key is no longer than its line, so most short lines need no trimming.
        key = line_key(line)
        return F.when(F.length(line) >= min_length, F.when(F.length(key) >= min_length, F.xxhash64(key, F.crc32(key))))

    return hashed


def keep_bitmaps(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """``key`` and ``keep_runs`` of the documents that lose lines.

    ``keep_runs`` is the bitmap of the lines to keep in run-length form: how many lines to keep, then to
    drop, then to keep and so on; lines after the last run stay. ``key`` is ``row_key(doc_id, text)``.

    A line is dropped if its key has at least ``min_length`` code points and stands in at least
    ``min_docs`` documents, unless the document is the one with the largest id among them; there
    every occurrence stays. A null text is one empty line. Rows that share an id count as one
    document, and rows without an id together as one that is smaller than all others.
    """
    dropped = repeated_lines(docs, min_length, min_docs).groupBy("key").agg(F.array_sort(F.collect_set("line")).alias("dropped"))
    # A run of dropped lines begins where the line before isn't dropped, and ends before the next gap.
    begins = F.filter("dropped", lambda x, i: (i == 0) | (F.get("dropped", i - 1) != x - 1))
    ends = F.filter("dropped", lambda x, i: (i == F.size("dropped") - 1) | (F.get("dropped", i + 1) != x + 1))
    runs = dropped.select("key", begins.alias("begins"), ends.alias("ends"))
    return runs.select(
        "key",
        F.flatten(
            F.transform(
                "begins",
                lambda b, i: F.array(
                    b - F.when(i == 0, F.lit(0)).otherwise(F.get("ends", i - 1) + 1),
                    F.get("ends", i) - b + 1,
                ),
            )
        ).alias("keep_runs"),
    )


def kept_lines(lines: Column, keep_runs: Column) -> Column:
    """The lines that a bitmap keeps; null stands for a bitmap that keeps all."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    walked = F.aggregate(
        F.transform(keep_runs, lambda n, i: F.struct(n.alias("n"), (i % 2 == 0).alias("keep"))),
        start,
        lambda s, run: F.struct(
            (s["at"] + run["n"]).alias("at"),
            F.when(run["keep"], F.concat(s["kept"], F.slice(lines, s["at"] + 1, run["n"]))).otherwise(s["kept"]).alias("kept"),
        ),
    )
    rest = F.slice(lines, walked["at"] + 1, F.greatest(F.size(lines) - walked["at"], F.lit(0)))
    return F.when(keep_runs.isNull(), lines).otherwise(F.concat(walked["kept"], rest))


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept`` (the remaining text) of every row of ``docs``.

    See ``keep_bitmaps`` for the rule and for null texts and ids.
    """
    bitmaps = keep_bitmaps(docs, min_length, min_docs).withColumnRenamed("key", "bitmap_key")
    rows = docs.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("key"))
    joined = rows.join(bitmaps.hint("shuffle_hash"), F.col("key") == F.col("bitmap_key"), "left")
    lines = joined.select("doc_id", "keep_runs", text_lines(F.col("text")).alias("lines"))
    dropped = F.aggregate(F.filter("keep_runs", lambda n, i: i % 2 == 1), F.lit(0), lambda a, n: a + n)
    return lines.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept_lines(F.col("lines"), F.col("keep_runs")), "\n").alias("kept"),
    )
