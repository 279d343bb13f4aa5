"""Find benchmark passages in training documents with a positional inverted index.

The index lists, for a term, the documents and positions that hold it. Only the rarest terms of
the benchmark's windows are looked up. Each of their places, less the term's offset in the window,
is a possible start of it. Where the lists of a window's rarest terms agree on a start, its words are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.llm.common import row_key, stored, words


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``item_id``, ``window`` (a hash) and ``words`` of every run of ``length`` words; a shorter item is one window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1)))
    runs = items.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("all", s, length))).alias("words"))
    return runs.select("item_id", F.xxhash64("words").alias("window"), "words").distinct()


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index of the given ``terms``: ``term``, ``key`` and ``position``, from 0.

    Whether the terms are sent to the documents or both are shuffled by term is left to the optimizer,
    which measures the table of terms; skewed terms are then split.
    """
    tokens = docs.select(
        row_key(F.col("doc_id"), F.col("text")).alias("key"),
        F.posexplode_outer(words(F.col("text"))).alias("position", "term"),
    ).where("term is not null")
    return tokens.join(terms, "term")


def rarest_terms(windows: DataFrame, frequency: DataFrame, anchors: int) -> DataFrame:
    """``window``, ``term`` and ``offset`` of the ``anchors`` rarest words of each window.

    A word that a window repeats is used at its first place.
    """
    places = (
        windows.select("window", "words")
        .distinct()
        .select("window", F.posexplode("words").alias("offset", "term"))
        .groupBy("window", "term")
        .agg(F.min("offset").alias("offset"))
    )
    by_rarity = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "term")
    return (
        places.join(frequency, "term", "left")
        .withColumn("place", F.row_number().over(by_rarity))
        .withColumn("terms", F.count("*").over(Window.partitionBy("window")))
        .where(F.col("place") <= anchors)
        .select("window", "term", "offset", F.least("terms", F.lit(anchors)).alias("terms"))
    )


def near_places(docs: DataFrame, windows: DataFrame, anchors: int, slack: int) -> DataFrame:
    """Where all rarest terms of a window stand about as in the window: ``key``, ``window`` and ``starts``.

    The lists are intersected by start, give or take ``slack`` words. Two starts that close share a
    stretch of ``2 * slack`` words, or else one of the stretches that begin halfway between.
    """
    # Both tables of terms are written down: the optimizer then knows how small they are.
    vocabulary = stored(windows.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    frequency = postings(docs, vocabulary).groupBy("term").agg(F.count("*").alias("n"))
    chosen = stored(rarest_terms(windows, frequency, anchors), "rarest-terms")
    start = F.col("position") - F.col("offset")
    stretches = [F.struct(F.lit(i).alias("set"), F.floor((start + i * slack) / (2 * slack)).alias("number")) for i in (0, 1)]
    return (
        postings(docs, chosen)
        .select("key", "window", "offset", "terms", start.alias("start"), F.explode(F.array(*stretches)).alias("stretch"))
        .groupBy("key", "window", "stretch")
        .agg(F.collect_set("offset").alias("offsets"), F.collect_set("start").alias("starts"), F.max("terms").alias("terms"))
        .where(F.size("offsets") == F.col("terms"))
        .select("key", "window", "starts")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13, anchors: int = 2, slack: int = 4) -> DataFrame:
    """Benchmark passages in every document: ``doc_id``, ``key``, ``n_words``, ``n_hit``, ``items`` and ``near_items``.

    A passage is ``length`` consecutive words of an item, or all words of a shorter item. ``items`` has
    the ids of items with a passage in the document, sorted as strings, and ``n_hit`` counts the words
    that any passage covers. ``near_items`` are further items of which a passage's rarest terms stand
    within ``slack`` words of their places.

    A null or empty text has no words, and items without words are left out; an item without an id
    counts for ``n_hit`` only. ``key`` is a hash of id and text. Repeated rows give a row each, and repeated items count once. With an
    empty benchmark every row has zeros and empty lists.
    """
    windows = benchmark_windows(benchmark, length)
    known = windows.groupBy("window").agg(F.first("words").alias("words"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    found = (
        near_places(docs, windows, anchors, slack)
        .join(known, "window")
        .groupBy("key")
        .agg(F.collect_set(F.struct("starts", "words", "items")).alias("found"))
    )
    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), "text").join(found, "key", "left")
    split = rows.select("doc_id", "key", "found", words(F.col("text")).alias("words"))

    def exact(place: Column) -> Column:
        at = F.filter(place["starts"], lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, F.size(place["words"])) == place["words"]))
        return F.struct(at.alias("starts"), F.size(place["words"]).alias("length"), place["items"].alias("items"))

    checked = split.select("doc_id", "key", F.size("words").cast("long").alias("n_words"), F.transform("found", exact).alias("found"))
    hits = F.filter("found", lambda p: F.size(p["starts"]) > 0)
    covered = F.flatten(F.transform(hits, lambda p: F.flatten(F.transform(p["starts"], lambda s: F.sequence(s, s + p["length"] - 1)))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda p: p["items"]))))
    near = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda p: p["items"]))))
    none = F.array().cast("array<string>")
    return checked.select(
        "doc_id",
        "key",
        "n_words",
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(items, none).alias("items"),
        F.coalesce(F.array_except(near, items), none).alias("near_items"),
    )
