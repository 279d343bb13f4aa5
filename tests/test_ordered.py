"""The distributed lag across a global order against a plain sorted list."""

from __future__ import annotations

import random

import pytest

from daypanel.operators.ordered import previous_in_order


@pytest.mark.parametrize("n, ranges", [(1, 4), (5, 16), (200, 7), (57, 3)])
def test_previous_row_matches_a_sorted_list(spark, n, ranges):
    rng = random.Random(n * 31 + ranges)
    # Made-up names with mixed case and spaces, so code-point order matters.
    names = rng.sample([f"{c}{i}" for c in ("a", "B", "b ", "Z") for i in range(100)], n)
    rows = [(name, rng.choice([None, float(rng.randint(0, 9))])) for name in names]
    df = spark.createDataFrame(rows, "country string, value double")
    got = {r.country: (r.prev_country, r.prev_value) for r in previous_in_order(df, "country", ["value"], num_ranges=ranges).collect()}
    ordered = sorted(rows, key=lambda r: r[0].encode("utf-8"))
    expected = {name: (None, None) for name, _ in ordered[:1]}
    for (prev_name, prev_value), (name, _) in zip(ordered, ordered[1:]):
        expected[name] = (prev_name, prev_value)
    assert got == expected
