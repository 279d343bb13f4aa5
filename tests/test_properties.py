"""Properties that hold for any input: partitioning never changes results, keys stay unique,
window counts follow the row counts, countries do not affect each other."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daypanel.operators import cleaning, metrics
from daypanel.sources.observations import typed_observations
from tests.helpers import raw_rows

AS_OF = dt.date(2021, 12, 31)
START = dt.date(2021, 3, 1)

rows_strategy = st.lists(
    st.fixed_dictionaries(
        {
            "country": st.sampled_from(["A", "B", "b", "B ", None]),
            "day": st.integers(0, 40),
            "new_cases": st.sampled_from(["1", "-2", "0", "NA", "oops", " 7 ", "inf", None, "12.5"]),
            "people_vaccinated": st.sampled_from(["1", None, ""]),
            "population": st.sampled_from(["100", "0", "-5", None, "1e5"]),
            "copies": st.integers(1, 2),
        }
    ),
    min_size=1,
    max_size=60,
)


def _build(spark, drawn):
    rows = []
    for i, d in enumerate(drawn):
        row = dict(
            seq=i + 1,
            country=d["country"],
            date=(START + dt.timedelta(days=d["day"])).isoformat() if d["day"] < 38 else "not-a-date",
            new_cases=d["new_cases"],
            people_vaccinated=d["people_vaccinated"],
            population=d["population"],
        )
        rows += [row] * d["copies"]
    return raw_rows(spark, rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(drawn=rows_strategy)
def test_cleaning_and_metrics_properties(spark, drawn):
    raw = _build(spark, drawn)
    clean = cleaning.clean_observations(raw, None, AS_OF)
    spread = cleaning.clean_observations(raw.repartition(7), None, AS_OF)
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, spread.collect()))

    keys = clean.groupBy("country", "date").count()
    assert keys.where(F.col("count") > 1).count() == 0

    audit = cleaning.cleaning_audit(raw, None, AS_OF).first()
    assert audit.final_rows == clean.count()
    after_step_3 = clean.count() + _null_country_winners(raw)
    assert raw.count() == audit.future_removed + audit.duplicates_removed + audit.missing_removed + after_step_3
    assert cleaning.observation_rejects(raw, None, AS_OF).count() + clean.count() == raw.count()

    inc = metrics.incidence_7d(clean)
    growth = metrics.growth_factor_7d(clean)
    cross = metrics.growth_factor_7d_cross_entity(clean)
    assert growth.exceptAll(cross).count() == 0
    per_country = {r.country: r["count"] for r in clean.groupBy("country").count().collect()}
    rated = {r.country: r["count"] for r in inc.groupBy("country").count().collect()}
    for country, k in per_country.items():
        assert rated.get(country, 0) <= max(k - 6, 0)

    only_a = metrics.growth_factor_7d(clean.where(F.col("country") == "A"))
    assert sorted(map(tuple, only_a.collect())) == sorted(
        map(tuple, growth.where(F.col("country") == "A").collect())
    )


def _null_country_winners(raw):
    typed = typed_observations(raw)
    winners = cleaning.dedupe_keep_last(cleaning.filter_not_future(typed, AS_OF))
    return cleaning.drop_incomplete_rows(winners).where(F.col("country").isNull()).count()
