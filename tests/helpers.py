"""Builders for small raw observation tables used across the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daypanel.sources.observations import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

START = dt.date(2021, 3, 1)


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw observation table built from made-up rows; unspecified fields are null, batch_id defaults to 1."""
    out = []
    for i, r in enumerate(rows):
        full = {c: None for c in OBSERVATION_COLUMNS}
        full.update(seq=i + 1, batch_id=1)
        full.update(r)
        out.append(tuple(full[c] for c in OBSERVATION_COLUMNS))
    return spark.createDataFrame(out, OBSERVATION_SCHEMA)


def series(country: str, cases: list, population="100000", start: dt.date = START, step: int = 1,
           vaccinated="1", seq_from: int = 1) -> list[dict]:
    """Consecutive (or every ``step`` days) made-up rows of one country with the given case texts."""
    rows = []
    for i, c in enumerate(cases):
        pop = population[i] if isinstance(population, list) else population
        rows.append(
            dict(
                seq=seq_from + i,
                country=country,
                date=(start + dt.timedelta(days=i * step)).isoformat(),
                new_cases=None if c is None else str(c),
                people_vaccinated=vaccinated,
                population=pop,
            )
        )
    return rows


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
