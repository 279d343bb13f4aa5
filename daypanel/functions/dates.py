"""Date helpers: the run's reference day, signed day differences and ISO text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_as_of(as_of: dt.date | str | None = None) -> dt.date:
    """The reference day of a run: the given day, or today in UTC.

    Resolve it once per run and pass the result on, so that every step of the
    run compares against the same day even across midnight.
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of).strip())


def days_ahead(c: Column | str, as_of: dt.date) -> Column:
    """Signed whole days from ``as_of`` to the day in ``c``; positive is the future."""
    c = F.col(c) if isinstance(c, str) else c
    return F.datediff(c, F.lit(as_of))


def format_date(c: Column | str) -> Column:
    """A date as 'YYYY-MM-DD' text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd")
