"""Cleaning and metrics against a plain-Python statement of their definitions, on generated tables."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daypanel.operators import cleaning, metrics
from tests.helpers import raw_rows
from tests.test_parsing_properties import expected_day, expected_number

AS_OF = dt.date(2021, 4, 1)
START = dt.date(2021, 3, 1)


def brute_clean(rows, as_of):
    winners = {}
    for r in rows:
        day = expected_day(r["date"])
        if day is None or day > as_of:
            continue
        key = (r["country"], day)
        if key not in winners or r["seq"] > winners[key]["seq"]:
            winners[key] = dict(r, day=day)
    clean = []
    for (country, day), r in winners.items():
        cases, vacc = expected_number(r["new_cases"]), expected_number(r["people_vaccinated"])
        if cases is None or vacc is None or country is None:
            continue
        clean.append((country, day, cases, vacc, expected_number(r["population"])))
    return sorted(clean, key=lambda c: (c[0].encode(), c[1]))


def finite(x):
    return x if x is not None and math.isfinite(x) else None


def brute_metrics(clean):
    incidence, weekly_rows = [], []
    by_country = {}
    for c in clean:
        by_country.setdefault(c[0], []).append(c)
    for country, rows in by_country.items():
        rates, clipped = [], []
        for _, day, cases, _, pop in rows:
            c = max(cases, 0.0)
            rates.append(finite(c / pop * 100000) if pop not in (None, 0.0) else None)
            clipped.append(finite(c))
        for i, (_, day, *_rest) in enumerate(rows):
            window = rates[i - 6 : i + 1] if i >= 6 else []
            if len(window) == 7 and all(v is not None for v in window):
                incidence.append((day, country, sum(window) / 7))
            cw = clipped[i - 6 : i + 1] if i >= 6 else []
            weekly = sum(cw) if len(cw) == 7 and all(v is not None for v in cw) else None
            weekly_rows.append((country, day, weekly))
    return incidence, weekly_rows


def growth(weekly_rows, across):
    out = []
    for i, (country, day, weekly) in enumerate(weekly_rows):
        j = i - 7
        if j < 0 or weekly is None:
            continue
        if not across and weekly_rows[j][0] != country:
            continue
        prev = weekly_rows[j][2]
        if prev is None or prev == 0:
            continue
        out.append((day, country, weekly, weekly / prev))
    return sorted(out, key=str)


row = st.fixed_dictionaries(
    {
        "country": st.sampled_from(["A", "B", "b", None]),
        "day": st.integers(0, 30),
        "new_cases": st.sampled_from(["1", "12", "-3", "0", " 7 ", "NA", "inf", "x", None]),
        "people_vaccinated": st.sampled_from(["1", "", None]),
        "population": st.sampled_from(["1000", "250", "0", "-40", None, "inf"]),
        "bad_date": st.sampled_from([False, False, False, True]),
        "copies": st.integers(1, 2),
    }
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(drawn=st.lists(row, min_size=1, max_size=120))
def test_clean_and_metrics_match_brute_force(spark, drawn):
    rows = []
    for i, d in enumerate(drawn):
        text = "2021-02-30" if d["bad_date"] else (START + dt.timedelta(days=d["day"])).isoformat()
        r = dict(seq=i + 1, country=d["country"], date=text, new_cases=d["new_cases"],
                 people_vaccinated=d["people_vaccinated"], population=d["population"])
        rows += [r] * d["copies"]
    raw = raw_rows(spark, rows)
    expected_clean = brute_clean(rows, AS_OF)
    clean = cleaning.clean_observations(raw, None, AS_OF)
    assert [tuple(r) for r in cleaning.sort_panel(clean).collect()] == expected_clean

    incidence, weekly_rows = brute_metrics(expected_clean)
    got_inc = sorted((r.date, r.country, r.incidence_7d) for r in metrics.incidence_7d(clean).collect())
    assert len(got_inc) == len(incidence)
    for g, e in zip(got_inc, sorted(incidence)):
        assert g[:2] == e[:2] and math.isclose(g[2], e[2], rel_tol=1e-12, abs_tol=1e-12)
    assert sorted(map(tuple, metrics.growth_factor_7d(clean).collect()), key=str) == growth(weekly_rows, False)
    assert sorted(map(tuple, metrics.growth_factor_7d_cross_entity(clean).collect()), key=str) == growth(
        weekly_rows, True
    )
