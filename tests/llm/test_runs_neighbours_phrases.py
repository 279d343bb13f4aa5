"""Periodic runs, nearest vectors and collocations against plain loops. All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daypanel.llm import collocations, nearest
from daypanel.llm.periodic_runs import LEAST_PERIODS, LEAST_WORDS, find_periodic_runs

SCHEMA = "text string, doc_id long, lang string, runs string, phrase string, tile string, part string"


def lasting(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        i = 0
        while i + period < len(words):
            if words[i] != words[i + period]:
                i += 1
                continue
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            run = words[i : j + period]
            if len(run) >= max(LEAST_WORDS, LEAST_PERIODS * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((i, len(run), period))
            i = j
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating(r: random.Random) -> str:
    """Stretches of repeated words of many periods between other words, with odd white space."""
    words = []
    for _ in range(r.randint(1, 5)):
        vocabulary = r.choice([2, 3, 50, 1000])
        group = [f"w{r.randrange(vocabulary)}" for _ in range(r.randint(1, r.choice([5, 12, 30, 90])))]
        words += (group * 7)[: r.randint(len(group), 6 * len(group))]
        words += [f"w{r.randrange(vocabulary)}" for _ in range(r.randint(0, 40))]
    return "".join(w + r.choice([" ", " ", "\n", " \t ", "\r\n"]) for w in words)


def test_periodic_runs_equal_a_plain_search(spark):
    r = random.Random(4)
    texts = [repeating(r) for _ in range(150)] + [None, "", " \n ", "é " * 30, "a b " * 5000, "x y z " * 12]
    rows = [(t, i if i else None, None, "a", "b", "c", "d") for i, t in enumerate(texts)]
    found = find_periodic_runs(spark.createDataFrame([*rows, rows[3]], SCHEMA)).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"] or 0] or "")
        runs = lasting(words) if len(words) < 5000 else [(0, 10000, 2)]
        assert [tuple(x) for x in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["n_words"] == len(words)


VECTORS = "embedding array<float>, vec_id long, id string, tile string, score string, size string"


def nearest_by_hand(rows, queries, k):
    usable = {}
    for vector, i, *_ in rows:
        if i is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            usable[i] = min(usable.get(i, vector), vector)
    expected = []
    for q in sorted(set(queries) & set(usable)):
        others = [(math.dist(v, usable[q]), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        expected += [(q, rank + 1, i, d) for rank, (d, i) in enumerate(sorted(others)[:k])]
    return expected


@pytest.mark.parametrize("k", [1, 10])
def test_nearest_vectors_equal_a_full_comparison(spark, k):
    r = np.random.default_rng(3)
    vectors = [[float(x) for x in np.float32(r.normal(size=6))] for _ in range(300)]
    vectors += [vectors[0]] * 60 + [[1.0, 0.0, 0.0, 0.0, 0.0, 0.0]] * 5 + [[2.0, 1.0], [1.0, 1.0], [3.0, 1.0]]
    vectors += [None, [], [0.0] * 6, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [1.0] * 5]
    rows = [(v, i, "a", "b", "c", "d") for i, v in enumerate(vectors)]
    # A repeated row, an id with two vectors, and a row without an id.
    rows += [rows[5], (vectors[9], 7, "a", "b", "c", "d"), (vectors[1], None, None, None, None, None)]
    table = spark.createDataFrame(rows, VECTORS)
    found = nearest.nearest_vectors(table, table.where("vec_id % 5 = 0"), k).orderBy("query_id", "rank").collect()
    expected = nearest_by_hand(rows, range(0, 400, 5), k)
    assert [tuple(f)[:3] for f in found] == [x[:3] for x in expected]
    assert np.allclose([f["score"] for f in found], [x[3] for x in expected], rtol=1e-12)


def test_nearest_vectors_of_nothing(spark):
    empty, some = spark.createDataFrame([], VECTORS), spark.createDataFrame([([1.0], 1, "a", "b", "c", "d")], VECTORS)
    assert nearest.nearest_vectors(some, empty).count() == nearest.nearest_vectors(empty, some).count() == nearest.nearest_vectors(some, some).count() == 0


def collocations_by_hand(rows, least, longest, top):
    counts, total = Counter(), Counter()
    for text, _, lang, *_ in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and frequent[(p[0], *p[i:j])] == a}
    expected = []
    for lang in total:
        ranked = []
        for p, a in frequent.items():
            if p[0] == lang and p not in inner:
                cuts = [(counts[p[:k]], counts[(lang, *p[k:])]) for k in range(2, len(p))]
                score, k = min((1000 * a * total[lang] // (x * y), k) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(p[1:]).encode(), *cuts[k]))
        expected += [(lang, i + 1, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top])]
    return sorted(expected)


@pytest.mark.parametrize(("least", "top"), [(5, 1000), (12, 7)])
def test_collocations_equal_plain_counts(spark, least, top):
    r = random.Random(11)
    phrases = ["New York City", "ice  cream", "a b a b a", "straße é", "new\tYork"]
    texts = ["".join(r.choice(phrases + [f"w{r.randrange(9)}"] * 4) + r.choice("    .,\n!") for _ in range(r.randint(0, 60))) for _ in range(120)]
    rows = [(t, i, [None, "en", "fr", ""][i % 4], "a", "b", "c", "d") for i, t in enumerate([*texts, None, "", " .. "])]
    rows += [rows[1]] * 3
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), F.col("lang"), least, 4, top).collect()
    assert sorted(map(tuple, found)) == collocations_by_hand(rows, least, 4, top)
    assert len(found) > 20


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA), F.col("lang")).count() == 0


def test_summaries_keep_every_frequent_key():
    """Merged in any order, with far fewer counters than keys, none that occurs often enough is lost."""
    r = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(20), 100), r.integers(100, 2**31, 50_000), np.repeat(np.arange(20, 60), 90)]).astype(np.uint32)
    r.shuffle(keys)
    summary = collocations.Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 300):
        summary.add(*np.unique(part, return_counts=True))
    possible = summary.possible(100)
    assert set(range(20)) <= set(possible.tolist())
    assert len(possible) <= summary.capacity
