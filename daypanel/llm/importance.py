"""Sample documents that read like a labelled target, by importance resampling.

Two generative models of hashed word n-grams are fitted: one to the target documents, one to the
whole corpus. A document's log weight is how much likelier the target model makes it. Adding Gumbel
noise and taking the largest sums draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.common import stored
from daypanel.llm.tokens import WORD_BYTES, Block, blocks, lowered, range_hashes, run_hashes, word_bounds

#: Buckets of the hashed n-grams; a model is one number for each.
BUCKETS = 1 << 17
#: N-grams of this many words and fewer. Single words told held-out documents apart better than pairs did,
#: whose counts are too small for models of this size.
ORDER = 1


def ngram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of a block, and the number of the text that it is from."""
    data = lowered(block.data)
    starts, ends = word_bounds(data, WORD_BYTES)
    words, document = range_hashes(data, starts, ends), block.document(starts)
    found, owners = [], []
    for n in range(1, ORDER + 1):
        runs = run_hashes(words, n)
        inside = document[: len(runs)] == document[n - 1 : n - 1 + len(runs)]
        found.append((runs[inside] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(document[: len(runs)][inside])
    return np.concatenate(found), np.concatenate(owners)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``bucket``, ``raw`` and ``target``: how often its n-grams occur in all rows, and in those that ``is_target`` marks.

    Each task adds up its documents first and returns a row for each bucket at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch, block in blocks(batches):
            buckets, owners = ngram_buckets(block)
            chosen = np.asarray(batch.column("is_target").to_pylist(), dtype=bool)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[chosen[owners]], minlength=BUCKETS)
        held = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": held, "raw": raw[held], "target": target[held]})

    parts = docs.select("text", "is_target").mapInArrow(count, "bucket bigint, raw bigint, target bigint")
    return parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame, prior: float = 2.0, errors: float = 2.0) -> np.ndarray:
    """Log of target over raw probability of each bucket. ``BUCKETS`` rows at most reach the driver.

    ``prior`` occurrences are added to both sides, and what ``errors`` standard errors explain is taken
    off. Otherwise the many rare words that the target lacks by chance would outweigh the few that matter.
    """
    rows = counts.toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[rows["bucket"]], target[rows["bucket"]] = rows["raw"], rows["target"]
    if not target.sum():
        return np.zeros(BUCKETS, np.float32)
    expected = raw * (target.sum() / raw.sum())
    ratio = np.log((target + prior) / (expected + prior))
    error = 1 / np.sqrt(np.minimum(target, expected) + prior)
    return (np.sign(ratio) * np.maximum(0, np.abs(ratio) - errors * error)).astype(np.float32)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_ngrams`` and ``log_weight`` of every row."""
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            buckets, owners = ngram_buckets(block)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.bincount(owners, minlength=len(block)).astype(np.int64)),
                    pa.array(np.bincount(owners, model.value[buckets].astype(np.float64), len(block))),
                ],
                names=["doc_id", "n_ngrams", "log_weight"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_ngrams bigint, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest value of a column; null if there are none.

    Values are counted in bins, and the bin that holds it is divided again. A step returns a row for each bin.
    """
    values = rows.select(F.col(column).alias("v")).where("v is not null")
    low, high, n = values.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if not n:
        return None
    k = max(1, min(k, n))
    while low < high:
        step = (high - low) / 2000
        place = F.least(F.floor((F.col("v") - low) / step), F.lit(1999))
        bins = values.where(F.col("v").between(low, high)).groupBy(place.alias("bin"))
        counted = bins.agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        for b in sorted(counted, key=lambda b: -b["bin"]):
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]
    return low


def gumbel(*columns: Column) -> Column:
    """Standard Gumbel noise that depends on the columns only."""
    even = (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 0.5) / F.lit(float(2**53))
    return -F.log(-F.log(even))


def sample_like_target(
    docs: DataFrame, targets: DataFrame, share: float, max_targets: int = 20_000, seed: int = 1
) -> DataFrame:
    """Draw a ``share`` of ``docs`` in proportion to their likeness to the documents whose ids are in ``targets``.

    Returns ``doc_id``, ``n_ngrams``, ``log_weight`` and ``score`` (with noise) of the documents drawn. The target model is fitted
    to ``max_targets`` documents at most, chosen by a hash of their ids; the raw model and the
    weights cover every document in full.

    A null or empty text has weight 0. Rows that tie at the cut are all drawn. Without any target every
    weight is 0 and the draw is even. An empty table gives no rows.
    """
    chosen = targets.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_targets)
    known = F.broadcast(chosen.withColumnRenamed("doc_id", "target_id"))
    marked = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("target_id"), "left")
    ratios = log_ratios(ngram_counts(marked.withColumn("is_target", F.col("target_id").isNotNull())))
    scored = stored(log_weights(docs, ratios).withColumn("score", F.col("log_weight") + gumbel(F.col("doc_id"), F.lit(seed))), "scores")
    cut = kth_largest(scored, "score", round(share * scored.count()))
    return scored.where(F.col("score") >= (cut if cut is not None else 0.0))
