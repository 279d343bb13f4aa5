"""Parsing of raw text fields as they land from the publisher.

All fields of a landed drop arrive as text. These expressions turn that text into
typed values without ever raising: anything that does not parse becomes null. They
are plain Catalyst expressions (regex match plus cast), so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value", matched exactly (case-sensitive, untrimmed).
# These are the default missing-value markers of common CSV readers.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters stripped from both ends before a value is parsed.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO calendar day, alone or followed by a time of day after a space or a 'T'.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(c: Column) -> Column:
    return F.trim(c, F.lit(WHITESPACE))


def is_missing_token(c: Column | str) -> Column:
    """True when the field is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_missing_tokens(c: Column | str) -> Column:
    """The field itself, or null when it is a missing-value token. Other text is unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_number(c: Column | str) -> Column:
    """Text to double: trimmed decimal numbers and signed inf/infinity; everything else null.

    NaN spellings, missing tokens and junk such as 'oops' or '--' give null, so the
    result is never NaN.
    """
    t = _stripped(_col(c))
    lowered = F.lower(t)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(lowered.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )


def parse_day(c: Column | str) -> Column:
    """Text to a calendar day.

    After trimming, 'YYYY-MM-DD' alone or followed by ' HH:MM:SS' or 'THH:MM:SS'
    (optional fraction) gives that day if it exists on the calendar; anything else,
    such as '2021-02-30', '31/12/2021' or '2021-03-04 junk', gives null.
    """
    t = _stripped(_col(c))
    return F.when(t.rlike(DAY_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def coerce_date(c: Column | str, fmt: str | None = None) -> Column:
    """Text to a calendar day: ISO days by default (see ``parse_day``), or the given
    Spark datetime pattern for other layouts such as 'dd/MM/yyyy'; bad values give null."""
    if fmt is None:
        return parse_day(c)
    return F.try_to_date(_stripped(_col(c)), fmt)
