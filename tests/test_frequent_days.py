"""Country-days with very many rows take another way to the same results."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from daypanel.operators import audits, cleaning, frequent
from tests.helpers import START, raw_rows

DAYS = [(START + dt.timedelta(days=i)).isoformat() for i in range(6)]


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up rows: one country-day has most of them, some come twice, and countries and dates are missing."""
    r = random.Random(11)
    rows = []
    for seq in range(1, 400):
        row = dict(seq=seq, batch_id=r.randint(1, 9), country=r.choice(["A", "B", "", None]), date=r.choice([*DAYS, "x", None]))
        if r.random() < 0.6:
            row |= dict(country="A", date=DAYS[2])
        row |= dict(new_cases=r.choice(["3", "-1", "8", "inf", None]), people_vaccinated=r.choice(["1", None]))
        rows += [row] * r.choice([1, 1, 1, 3])
    return raw_rows(spark, rows)


@pytest.fixture(scope="module")
def batches(spark):
    return spark.createDataFrame([(i, START + dt.timedelta(days=3 * i)) for i in range(1, 9)], "batch_id long, published_on date")


def test_frequent_days_are_found(raw, monkeypatch):
    assert frequent.frequent_days(raw) is None
    monkeypatch.setattr(frequent, "ROWS_OF_A_DAY", 200)
    found = raw.where(frequent.frequent_days(raw)).select("country", "date").distinct().collect()
    assert [tuple(r) for r in found] == [("A", DAYS[2])]
    assert frequent.frequent_days(raw.limit(0)) is None


@pytest.mark.parametrize("rows_of_a_day", [200, 0])
def test_completeness_is_the_same(raw, batches, monkeypatch, rows_of_a_day):
    usual = audits.reporting_completeness_by_delay(raw, batches).collect()
    monkeypatch.setattr(frequent, "ROWS_OF_A_DAY", rows_of_a_day)
    assert len(usual) > 10 and sorted(audits.reporting_completeness_by_delay(raw, batches).collect()) == sorted(usual)


@pytest.mark.parametrize("entities", [None, ["A"]])
@pytest.mark.parametrize("rows_of_a_day", [10**9, 200, 0])
def test_rejects_are_all_rows_but_the_clean_ones(raw, monkeypatch, rows_of_a_day, entities):
    monkeypatch.setattr(frequent, "ROWS_OF_A_DAY", rows_of_a_day)
    as_of = START + dt.timedelta(days=4)
    rows = sorted(raw.select("seq", "batch_id", "country", "date", "new_cases", "people_vaccinated").collect(), key=lambda r: r["seq"])
    last = {(r["country"], r["date"]): i for i, r in enumerate(rows)}
    expected = []
    for i, r in enumerate(rows):
        if r["date"] not in DAYS[:5]:
            reason = "bad_or_future_date"
        elif last[r["country"], r["date"]] != i:
            reason = "duplicate"
        elif r["new_cases"] is None or r["people_vaccinated"] is None:
            reason = "missing_value"
        elif r["country"] is None or entities and r["country"] not in entities:
            reason = "not_selected"
        else:
            continue
        expected.append((r["seq"], r["batch_id"], r["country"], r["date"], reason))
    found = [tuple(r) for r in cleaning.observation_rejects(raw, entities, as_of).collect()]
    assert {r[-1] for r in found} == {"bad_or_future_date", "duplicate", "missing_value", "not_selected"}
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("rows_of_a_day", [10**9, 0])
def test_rejects_among_rows_without_seq(spark, monkeypatch, rows_of_a_day):
    monkeypatch.setattr(frequent, "ROWS_OF_A_DAY", rows_of_a_day)
    row = dict(seq=None, country="A", date=DAYS[0], new_cases="1", people_vaccinated="1")
    raw = raw_rows(spark, [row, row, dict(row, country="B", new_cases=None), dict(row, country="C", seq=1), dict(row, country="C", new_cases=None)])

    def rejects(entities):
        return sorted((r["country"], r["reason"]) for r in cleaning.observation_rejects(raw, entities, START).collect())

    assert rejects(None) == [("A", "duplicate"), ("C", "duplicate")]
    assert rejects(["C"]) == [("A", "duplicate"), ("A", "not_selected"), ("B", "not_selected"), ("C", "duplicate")]
