"""The raw observation table: its columns, validation and typed views.

Raw observations land as text. ``load_observations`` keeps every row and column,
nulls the missing-value tokens and parses the date. ``typed_observations`` is the
narrow typed view that cleaning, checks and metrics start from.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions.parsing import null_missing_tokens, parse_day, parse_number

# The landed observation columns, in table order.
OBSERVATION_COLUMNS = (
    "seq",
    "batch_id",
    "iso_code",
    "continent",
    "country",
    "date",
    "new_cases",
    "new_deaths",
    "total_cases",
    "total_deaths",
    "people_vaccinated",
    "people_fully_vaccinated",
    "new_tests",
    "hosp_patients",
    "reproduction_rate",
    "stringency_index",
    "population",
    "note",
)

# Columns every downstream step needs.
REQUIRED_COLUMNS = ("country", "date", "new_cases", "people_vaccinated", "population")

# Text fields that hold numbers.
NUMERIC_COLUMNS = (
    "new_cases",
    "new_deaths",
    "total_cases",
    "total_deaths",
    "people_vaccinated",
    "people_fully_vaccinated",
    "new_tests",
    "hosp_patients",
    "reproduction_rate",
    "stringency_index",
    "population",
)

# Explicit schema of a landed drop, used when reading text files.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name in ("seq", "batch_id") else T.StringType(), True)
        for name in OBSERVATION_COLUMNS
    ]
)


class MissingColumnsError(ValueError):
    """A table lacks columns that a step requires."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "observations") -> None:
    """Fail with the names of every absent column, checked against the schema only."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


def load_observations(raw: DataFrame, day: Column | None = None) -> DataFrame:
    """Validate and load raw observations without dropping or reordering anything.

    Every text field equal to a missing-value token becomes null (other text is
    kept as is) and ``date`` becomes the parsed calendar day, read by ``day`` where dates aren't
    ISO. Non-text columns and the column order are unchanged.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    cols = []
    for field in raw.schema.fields:
        name = field.name
        if name == "date":
            cols.append((parse_day(F.col(name)) if day is None else day).alias(name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(null_missing_tokens(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def typed_observations(raw: DataFrame, extra: Iterable[str] = (), order_col: str = "seq", day: Column | None = None) -> DataFrame:
    """One typed row per raw row: seq, country, parsed day and parsed measures.

    ``country`` stays the exact landed text (case and spaces matter). ``extra``
    names further raw columns to carry along unchanged, such as ``batch_id``.
    ``order_col`` names the raw column holding file order; it is exposed as ``seq``.
    ``day`` reads the day of a row where dates aren't ISO, such as ``coerce_date("date", "dd/MM/yyyy")``.
    """
    require_columns(raw, (*REQUIRED_COLUMNS, order_col))
    return raw.select(
        F.col(order_col).alias("seq"),
        F.col("country"),
        (parse_day("date") if day is None else day).alias("date"),
        parse_number("new_cases").alias("new_cases"),
        parse_number("people_vaccinated").alias("people_vaccinated"),
        parse_number("population").alias("population"),
        *[F.col(c) for c in extra],
    )
