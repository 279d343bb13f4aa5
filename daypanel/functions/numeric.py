"""Numeric guards used by the metrics and the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_lower(c: Column | str, lo: float = 0.0) -> Column:
    """Raise values below ``lo`` to ``lo``; null stays null (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)


def finite_or_null(c: Column | str) -> Column:
    """The value when finite; null for +/-infinity and NaN."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b, null when b is zero or either side is null. Never raises under ANSI mode."""
    return F.try_divide(_col(a), _col(b))


def rate_per(count: Column | str, population: Column | str, per: float = 100_000) -> Column:
    """Per-capita rate: divide first, then scale; null unless the result is finite."""
    return finite_or_null(F.try_divide(_col(count), _col(population)) * F.lit(float(per)))


def round_half_even(c: Column | str, digits: int = 3) -> Column:
    """Round to ``digits`` decimals with ties to even, as r(x * 10^d) / 10^d in doubles.

    ``rint`` rounds the scaled double to the nearest whole number with halves to
    even, which is what ``round``/``bround`` on decimals do not reproduce for values
    such as 0.5015 (scaled 501.49999... in binary).
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def to_nullable_long(c: Column | str) -> Column:
    """Nearest whole number (halves to even) as a long; null for null or non-finite input."""
    return F.rint(finite_or_null(c)).try_cast("long")
