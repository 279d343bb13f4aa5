"""Country-days with so many rows that one task shouldn't get them all.

A country-day usually has a few rows, one for each drop that published it. Jobs that need all of them together
therefore deal the rows by country and day, without summing them up first. A fault at the publisher can give one
country-day a large share of the table, though. Jobs ask here for such days and treat them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A country-day with more rows than this is treated apart, if it is among the ``MOST_DAYS`` with the most rows.
ROWS_OF_A_DAY = 100_000
#: Any other country-day has less than this part of the rows: 1 / MOST_DAYS.
MOST_DAYS = 100
#: How many values the estimate keeps track of. Each one with more than 0.03 % of the rows is found.
_TRACKED = 10_000


def frequent_days(df: DataFrame, day: str = "date") -> Column | None:
    """A condition that holds for the rows of country-days with very many rows, or None if there are none.

    Runs a job over the two columns when called. Days are told apart by a hash, so the condition may, very rarely, also hold for
    a day with few rows. Jobs must get the same result for a day either way.
    """
    key = F.xxhash64("country", day)
    top = df.select(key.alias("key")).agg(F.expr(f"approx_top_k(key, {MOST_DAYS}, {_TRACKED})").alias("top")).first()["top"]
    keys = [t["item"] for t in top or [] if t["count"] > ROWS_OF_A_DAY]
    return key.isin(keys) if keys else None
