"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to, for all nodes in ``a`` and ``b``.

    Each round points every node's larger neighbours, then its smaller ones, to the smallest of them all,
    until nothing changes; the number of rounds grows with the logarithm of the longest path. Smallest
    neighbours are aggregates with partial results in each task, and a node with very many links meets
    its own in a join that adaptive execution splits.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(small.union(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that links ``a[i]`` - ``b[i]`` connect it to."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, least[a], low)
        np.minimum.at(new, least[b], low)
        new = new[new]
        if np.array_equal(new, least):
            return least
        least = new
