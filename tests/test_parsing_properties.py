"""Number and day parsing against a plain-Python statement of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daypanel.functions.parsing import parse_day, parse_number

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DAY = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?")
SPACE = " \t\n\r\f\v"


def expected_number(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if DECIMAL.fullmatch(t):
        return float(t)
    if t.lower() in ("inf", "+inf", "infinity", "+infinity"):
        return float("inf")
    if t.lower() in ("-inf", "-infinity"):
        return float("-inf")
    return None


def expected_day(text):
    if text is None:
        return None
    m = DAY.fullmatch(text.strip(SPACE))
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


pad = st.sampled_from(["", " ", "  ", "\t"])
digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
numbers = st.builds(
    lambda a, s, i, dot, f, e, b: f"{a}{s}{i}{dot}{f}{e}{b}",
    pad,
    st.sampled_from(["", "+", "-"]),
    digits,
    st.sampled_from(["", "."]),
    st.sampled_from(["", "0", "25", "5"]),
    st.sampled_from(["", "e3", "E-2", "e+1", "e"]),
    pad,
)
specials = st.sampled_from(
    ["inf", "-Infinity", "+INF", "nan", "NaN", "NA", "", "oops", "--", "n.d.", "1d", "1,000", "12.0", " 7 ", "1.2.3", None]
)
days = st.builds(
    lambda a, y, m, d, suffix, b: f"{a}{y:04d}-{m:02d}-{d:02d}{suffix}{b}",
    pad,
    st.integers(1, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["", " 00:00:00", "T18:30:00", "T18:30:00.25", " junk", "T", " 1:2:3"]),
    pad,
)
odd_days = st.sampled_from(["31/12/2021", "not-a-date", "TBD", "?", "2021-3-4", "2021-03-04x", None])


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(numbers, specials), min_size=1, max_size=40))
def test_numbers_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_number("t").alias("x")).collect()]
    assert got == [expected_number(t) for t in texts]


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(days, odd_days), min_size=1, max_size=40))
def test_days_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day("t").alias("d")).collect()]
    assert got == [expected_day(t) for t in texts]
