"""Find the nearest vectors of many query vectors, tile by tile, exactly.

Queries and candidates are dealt into blocks, and each pair of blocks meets in one task. There all vectors are rounded to
bytes, and one matrix product gives the distances between the rounded ones. How far each vector lies from its rounded
form bounds the error, so most pairs can't be among the nearest. The others are computed again from the original
numbers, and each query's best pairs of all tiles are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most bytes of original vectors in a block of candidates or of queries. Larger blocks are sent to fewer others.
BLOCK_BYTES = 32 << 20
#: Distances that are held at once.
TILE = 1 << 21


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite and one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of their ids, each id once: of several vectors the first in the order of their components counts."""
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.r_[True, np.diff(ids[order]) != 0][: len(order)]]
    return ids[order], vectors[order]


def _without_spare_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Positions of the first ``most`` rows of each distinct vector. All copies are equally near, and earlier ones go first."""
    _, group = np.unique(np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel(), return_inverse=True)
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    return np.sort(order[rank < most])


class _Rounded:
    """Vectors as signed bytes times a scale each, and how far each lies from its original."""

    def __init__(self, vectors: np.ndarray):
        wide = vectors.astype(np.float64)
        scale = np.abs(wide).max(1) / 127
        self.codes = np.rint(wide / scale[:, None]).astype(np.int8)
        self.scale = scale
        near = self.codes * scale[:, None]
        self.error = np.sqrt(((wide - near) ** 2).sum(1))
        self.square = (near**2).sum(1)

    def distances(self, other: _Rounded) -> np.ndarray:
        # Products of bytes are summed as floats that hold such whole numbers exactly.
        kind = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        product = self.codes.astype(kind) @ other.codes.astype(kind).T
        squares = self.square[:, None] + other.square - 2 * self.scale[:, None] * other.scale * product
        return np.sqrt(np.maximum(squares, 0))


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, candidate and distance of each query's ``k`` nearest candidates with another id."""
    query_ids, queries = _distinct(query_ids, queries)
    ids, vectors = _distinct(ids, vectors)
    # One more than asked for, since a query's own row may be among them.
    kept = _without_spare_copies(vectors, k + 1)
    ids, vectors = ids[kept], vectors[kept]
    candidates, found = _Rounded(vectors), []
    step = max(1, TILE // len(ids))
    for low in range(0, len(query_ids), step):
        part = _Rounded(queries[low : low + step])
        near = part.distances(candidates)
        near[query_ids[low : low + step, None] == ids] = np.inf
        # Rounding in the distances themselves is far below this margin.
        slack = part.error[:, None] + candidates.error + 1e-6 * (np.sqrt(part.square)[:, None] + np.sqrt(candidates.square))
        worst = near + slack
        bound = np.partition(worst, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(worst), np.inf)
        row, column = np.nonzero((near - slack <= bound[:, None]) & np.isfinite(near))
        for at in range(0, len(row), TILE // 64):
            r, c = row[at : at + TILE // 64] + low, column[at : at + TILE // 64]
            apart = queries[r].astype(np.float64) - vectors[c]
            found.append((r, c, np.sqrt((apart**2).sum(1))))
    r, c, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((ids[c], distance, r))
    r, c, distance = r[order], c[order], distance[order]
    first = np.flatnonzero(np.r_[True, np.diff(r) != 0][: len(r)])
    best = np.arange(len(r)) - np.repeat(first, np.diff(np.r_[first, len(r)])) < k
    return query_ids[r[best]], ids[c[best]], distance[best].astype(np.float64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and the column named by ``vector``. ``score`` is the Euclidean distance of the original
    vectors in double precision; ties go to the smaller id. A query's own id isn't a candidate for it, and a query with
    fewer candidates has fewer rows.

    Rows without an id, null or zero vectors and those with a null or infinite component take no part. Vectors are compared
    with others of their length only. If rows share an id, the one with the smallest vector counts, so repeated rows
    change nothing. An empty table on either side gives no rows. Other columns are ignored.
    """

    def used(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))

    rows, asked = used(vectors), used(queries)
    # Few candidates are cut further, so that all cores have work.
    blocks, groups = max(_blocks(rows), 4 * rows.sparkSession.sparkContext.defaultParallelism), _blocks(asked)
    # Candidates go to every block of queries and queries to every block of candidates, so each pair meets once.
    block, group = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups))
    left = rows.withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: block * groups + g)))
    right = asked.withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b * groups + group)))

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return found_schema.empty_table()
        found = nearest_in_tile(queries["id"].to_numpy(), _matrix(queries["vector"]), candidates["id"].to_numpy(), _matrix(candidates["vector"]), k)
        return pa.Table.from_arrays([pa.array(x) for x in found], schema=found_schema)

    found_schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    found = left.groupBy("tile", "size").cogroup(right.groupBy("tile", "size")).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    # Each tile gives a query k pairs at most.
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _blocks(rows: DataFrame) -> int:
    """Into how many blocks the vectors go by their size."""
    return (rows.agg(F.sum("size")).first()[0] or 0) * 4 // BLOCK_BYTES + 1
