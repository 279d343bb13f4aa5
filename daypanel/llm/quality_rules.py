"""Reject documents whose text statistics are outliers among those of their language and source.

What is usual is estimated robustly: the minimum covariance determinant looks for the half of
the documents that lie closest together, and takes mean and covariance from them alone, so that junk
doesn't widen the bounds that are to catch it. A document is rejected by its Mahalanobis distance
from that mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.common import stored
from daypanel.llm.tokens import VISIBLE_BYTES, blocks, mix, range_hashes, run_hashes, word_bounds

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

#: The statistics that are compared, with the least standard deviation that each is given.
#: Many sources have no symbols or repeats at all, and a first one is no outlier yet.
VECTOR = {
    "word_length": ("ln((word_chars + 5) / (n_words + 1))", 0.12),
    "symbols": ("sqrt(n_symbols / (n_words + 20))", 0.08),
    "capitals": ("sqrt(n_capitals / (word_chars + 100))", 0.06),
    "repeats": ("n_repeat_words / (n_words + 20)", 0.05),
    "equal_lines": ("n_dup_lines / (n_lines + 5)", 0.08),
}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def _table(values: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=np.int64)
    out[list(values)] = 1
    return out


_SYMBOL = _table(SYMBOLS)
_CAPITAL = _table(bytes(range(ord("A"), ord("Z") + 1)))
#: Bytes that begin a character of a word.
_CHARACTER = VISIBLE_BYTES.astype(np.int64) * ~((np.arange(256) >= 0x80) & (np.arange(256) < 0xC0))


def _later_equals(documents: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its document has an equal one anywhere, and whether it has one earlier."""
    keys = mix(hashes + mix(documents.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    anywhere, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return anywhere, earlier


def count_text(block) -> dict[str, np.ndarray]:
    """The counts of every text of a block."""
    data, n = block.data, len(block)
    if not n:
        return {c: np.zeros(0, np.int64) for c in _COUNTS}

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values[data])])
        return sums[block.ends] - sums[block.starts]

    starts, ends = word_bounds(data, VISIBLE_BYTES)
    document = block.document(starts)
    runs = run_hashes(range_hashes(data, starts, ends), REPEAT_WINDOW)
    whole = np.flatnonzero(document[: len(runs)] == document[REPEAT_WINDOW - 1 :]) if len(runs) else np.zeros(0, np.int64)
    repeated = whole[_later_equals(document[whole], runs[whole])[0]]
    cover = np.bincount(repeated, minlength=len(starts) + 1) - np.bincount(repeated + REPEAT_WINDOW, minlength=len(starts) + 1)[: len(starts) + 1]
    covered = np.cumsum(cover)[: len(starts)] > 0

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    line_document = block.document(line_starts)
    seen = np.concatenate([[0], np.cumsum(VISIBLE_BYTES[data])])
    filled = seen[line_ends] > seen[line_starts]
    hashes = range_hashes(data, line_starts, line_ends)[filled]
    equal = line_document[filled][_later_equals(line_document[filled], hashes)[1]]
    return {
        "n_words": np.bincount(document, minlength=n),
        "word_chars": total(_CHARACTER),
        "n_symbols": total(_SYMBOL),
        "n_dup_lines": np.bincount(equal, minlength=n),
        "n_repeat_words": np.bincount(document[covered], minlength=n),
        "n_capitals": total(_CAPITAL),
        "n_lines": np.bincount(line_document[filled], minlength=n),
    }


def text_counts(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The counts of every document, beside the columns in ``keep``."""
    rows = docs.select(*keep, F.col("text").alias("__text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches, "__text"):
            counts = count_text(block)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], *[pa.array(counts[c].astype(np.int64)) for c in _COUNTS]],
                names=[*keep, *_COUNTS],
            )

    schema = ", ".join([*[f"`{c}` {t}" for c, t in docs.select(*keep).dtypes], *[f"{c} bigint" for c in _COUNTS]])
    return rows.mapInArrow(count, schema)


def chi_square(share: float, dimensions: int) -> float:
    """The value below which a share of the chi-square distribution lies, by Wilson and Hilferty."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


def _distance(names: list[str]) -> Column:
    off = [F.col(n) - F.col("mean")[i] for i, n in enumerate(names)]
    terms = [off[i] * off[j] * F.col("precision")[i * len(names) + j] for i in range(len(names)) for j in range(len(names))]
    return sum(terms[1:], terms[0])


def _with_precision(moments: DataFrame, floors: list[float]) -> DataFrame:
    """Mean and inverse covariance of each group from the means of values and products."""
    d = len(floors)

    @F.pandas_udf("array<double>")
    def inverse(mean: pd.Series, products: pd.Series) -> pd.Series:
        found = []
        for m, p in zip(mean, products):
            m = np.asarray(m)
            covariance = np.asarray(p).reshape(d, d) - np.outer(m, m)
            found.append(np.linalg.inv(covariance + np.diag(np.square(floors))).ravel())
        return pd.Series(found)

    return moments.withColumn("precision", inverse("mean", "products")).drop("products")


def robust_bounds(vectors: DataFrame, group: list[str], floors: dict[str, float], share: float = 0.5, steps: int = 3) -> DataFrame:
    """Minimum covariance determinant of each group: ``mean``, ``precision`` and ``scale``.

    It starts from the medians. Each step takes the ``share`` of a group's rows with the least
    distances, and computes mean and covariance from these, which never raises the determinant.
    Steps are sums by group with partial sums in each task, so a group may hold any part of the rows.
    ``scale`` is the median distance over the one that normal vectors would have.
    """
    names = list(floors)
    least = list(floors.values())
    start = np.diag([1 / f**2 for f in least]).ravel().tolist()
    bounds = vectors.groupBy(*group).agg(
        F.array(*[F.percentile_approx(n, 0.5, 1000) for n in names]).alias("mean"),
        F.array(*map(F.lit, start)).alias("precision"),
    )

    def measured(bounds: DataFrame) -> DataFrame:
        same = [F.col(f"v.{g}").eqNullSafe(F.col(f"b.{g}")) for g in group]
        joined = vectors.alias("v").join(bounds.alias("b"), same)
        return joined.select(*[f"v.{c}" for c in vectors.columns], "mean", "precision", _distance(names).alias("distance"))

    for _ in range(steps):
        near = measured(stored(bounds, "bounds"))
        limits = near.groupBy(*group).agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        same = [F.col(f"n.{g}").eqNullSafe(F.col(f"l.{g}")) for g in group]
        inner = near.alias("n").join(limits.alias("l"), same).where("distance <= limit").select("n.*")
        moments = inner.groupBy(*group).agg(
            F.array(*[F.avg(n) for n in names]).alias("mean"),
            F.array(*[F.avg(F.col(a) * F.col(b)) for a in names for b in names]).alias("products"),
        )
        bounds = _with_precision(moments, least)
    bounds = stored(bounds, "bounds")
    medians = measured(bounds).groupBy(*group).agg(F.percentile_approx("distance", 0.5, 1000).alias("median"))
    scales = medians.select(*group, F.greatest(F.col("median") / chi_square(0.5, len(names)), F.lit(1.0)).alias("scale"))
    same = [F.col(f"b.{g}").eqNullSafe(F.col(f"s.{g}")) for g in group]
    return stored(bounds.alias("b").join(scales.alias("s"), same).select("b.*", "scale"), "bounds")


def judge_quality(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), tail: float = 1e-6, least_rows: int = 100) -> DataFrame:
    """Judge every document by fixed rules and by its distance from its language and source.

    Returns a row for each row of ``docs``, with the columns in ``keep``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``distance``, ``base_failed`` (fewer than 20 words,
    or over 30 % of them in runs of eight words that occur twice) and ``kept``. Documents that
    ``base_failed`` holds for aren't kept, nor are those at a distance that normal vectors pass
    with a probability of ``tail`` only.

    A null or empty text has no words and fails. Null languages and sources form groups of their own.
    Sources with fewer than ``least_rows`` documents in a language are taken together. An empty table
    gives no rows.
    """
    rows = docs.select(*keep, F.col("lang").alias("__lang"), F.col("source").alias("__source"), "text")
    counts = stored(text_counts(rows, (*keep, "__lang", "__source")), "text-counts")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    sizes = counts.groupBy("__lang", "__source").count().where(F.col("count") >= least_rows)
    same = F.col("c.__lang").eqNullSafe(F.col("z.__lang")) & F.col("c.__source").eqNullSafe(F.col("z.__source"))
    vectors = counts.alias("c").join(sizes.alias("z"), same, "left").select(
        *[f"c.{c}" for c in counts.columns if c != "__source"],
        F.when(F.col("count").isNotNull(), F.struct(F.col("c.__source").alias("name"))).alias("__source"),
        *[F.expr(v).alias(f"__{n}") for n, (v, _) in VECTOR.items()],
        failed.alias("base_failed"),
    )
    floors = {f"__{n}": least for n, (_, least) in VECTOR.items()}
    group = ["__lang", "__source"]
    bounds = robust_bounds(vectors.where("not base_failed").select(*group, *floors), group, floors)
    same = [F.col(f"v.{g}").eqNullSafe(F.col(f"b.{g}")) for g in group]
    judged = vectors.alias("v").join(bounds.alias("b"), same, "left").withColumn("distance", _distance(list(floors)) / F.col("scale"))
    return judged.select(
        *keep,
        *_COUNTS[:5],
        "distance",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square(1 - tail, len(floors)))).alias("kept"),
    )
