"""Row-based windows over an entity's days.

Windows count rows, not days: a "7-day" window is the row and the 6 rows before it
in the same entity, however far apart their dates are. A result is null unless all
of its rows are present and hold a value.

Windows partition by entity. On a deduplicated panel an entity has at most one row
per calendar day, so a partition's size is bounded by the length of the calendar,
not by the volume of raw data, and the number of tasks grows with the number of
entities. Expressions that share partitioning and ordering share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def entity_window(entity: str = "country", order: str = "date") -> WindowSpec:
    """Rows of one entity in day order."""
    return Window.partitionBy(entity).orderBy(order)


def _trailing(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def rolling_sum(c: Column | str, w: WindowSpec | None = None, n: int = 7) -> Column:
    """Sum of the row and its n-1 predecessors; null unless all n hold a value."""
    c = F.col(c) if isinstance(c, str) else c
    frame = _trailing(w or entity_window(), n)
    return F.when(F.count(c).over(frame) == n, F.sum(c).over(frame))


def rolling_mean(c: Column | str, w: WindowSpec | None = None, n: int = 7) -> Column:
    """Mean of the row and its n-1 predecessors; null unless all n hold a value."""
    c = F.col(c) if isinstance(c, str) else c
    frame = _trailing(w or entity_window(), n)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def lag_rows(c: Column | str, w: WindowSpec | None = None, n: int = 7) -> Column:
    """The value n rows earlier in the same entity; null when there is no such row."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lag(c, n).over(w or entity_window())


def last_known(c: Column | str, known: Column, w: WindowSpec | None = None) -> Column:
    """The value of the row itself or of the latest earlier one where ``known`` holds; null when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    frame = (w or entity_window()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.when(known, c), ignorenulls=True).over(frame)
