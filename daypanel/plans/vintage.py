"""Incidence as each landed drop would have seen it, to measure revisions.

Drop k (in landing order, failed drops skipped) defines vintage k: the panel built
from every row of drops 1..k. Published are the values that differ from the vintage
before; a drop that sends a history again unchanged adds no rows. The latest row of a
day up to a drop is what that drop's vintage shows, so every vintage can be rebuilt.

No panel is ever built per vintage:

1. raw rows reduce to one winner per (key, drop) with a map-side partial step;
2. each country's winners are applied in landing order to one panel of its days. A day
   that changes can only change the windows of the rows that follow it closely, so only
   these are computed again. The work grows with the published changes, not with the
   number of drops times the length of the history.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.functions.numeric import clip_lower, rate_per
from daypanel.operators.metrics import PER_CAPITA, WINDOW_ROWS
from daypanel.sources.observations import typed_observations


def landed_drops(batches: DataFrame) -> DataFrame:
    """The drops that didn't fail. They are in order of ``landed_at``, then ``batch_id``."""
    return batches.where(F.col("status") != F.lit("failed")).select("batch_id", "published_on", "landed_at")


def vintage_incidence(raw: DataFrame, batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Each change of a day's incidence: the drop that brought it, the new value (null if the
    day no longer has one), the latest vintage's value and the revision between them."""
    drops = landed_drops(batches)
    typed = typed_observations(raw, extra=["batch_id"]).where(
        (F.col("date") <= F.lit(as_of)) & F.col("country").isNotNull() & F.col("seq").isNotNull()
    )
    complete = F.col("new_cases").isNotNull() & F.col("people_vaccinated").isNotNull()
    rate = rate_per(clip_lower("new_cases"), "population", PER_CAPITA)
    per_drop = (
        typed.select("country", "date", "batch_id", "seq", complete.alias("complete"), rate.alias("rate"))
        .join(drops.select("batch_id", "landed_at").distinct(), "batch_id")
        .groupBy("country", "date", "landed_at", "batch_id")
        .agg(F.max("seq").alias("seq"), F.max_by("complete", "seq").alias("complete"), F.max_by("rate", "seq").alias("rate"))
    )
    landed_type = per_drop.schema["landed_at"].dataType.simpleString()
    changes = per_drop.groupBy("country").applyInArrow(
        _incidence_changes,
        f"country string, date date, drop_landed {landed_type}, drop bigint, incidence_7d double, final_incidence_7d double",
    )
    of_drop = (F.col("drop") == F.col("batch_id")) & F.col("drop_landed").eqNullSafe(F.col("landed_at"))
    return changes.join(drops, of_drop).select(
        "batch_id",
        "published_on",
        "country",
        "date",
        "incidence_7d",
        "final_incidence_7d",
        (F.col("incidence_7d") - F.col("final_incidence_7d")).alias("revision"),
    )


def _incidence_changes(rows: pa.Table) -> pa.Table:
    """The changes of one country's incidence, from its winner of each day and drop."""
    order = [("landed_at", "ascending"), ("batch_id", "ascending")]
    rows = rows.take(pc.sort_indices(rows, sort_keys=order, null_placement="at_start"))
    drop = np.stack([rows["landed_at"].cast(pa.int64()).fill_null(-1).to_numpy(), rows["batch_id"].to_numpy()])
    starts = np.flatnonzero(np.r_[True, (np.diff(drop) != 0).any(0)]).tolist()
    days, seqs, complete = rows["date"].cast(pa.int32()).to_pylist(), rows["seq"].to_pylist(), rows["complete"].to_pylist()
    # A row without a rate stays in the panel, and leaves its windows without a value.
    rates = rows["rate"].fill_null(np.nan).to_pylist()

    panel: list[int] = []  # the days with a complete row, in order
    rate_of, seq_of, shown = {}, {}, {}
    found = []
    for first, end in zip(starts, [*starts[1:], len(days)]):
        changed = set()
        for i in range(first, end):
            day = days[i]
            if seqs[i] < seq_of.get(day, seqs[i]):
                continue
            seq_of[day] = seqs[i]
            if complete[i]:
                if day not in rate_of:
                    insort(panel, day)
                elif rate_of[day] == rates[i]:
                    continue
                rate_of[day] = rates[i]
            elif rate_of.pop(day, None) is not None:
                del panel[bisect_left(panel, day)]
            else:
                continue
            changed.add(day)
        touched = set(changed)
        for day in changed:
            at = bisect_left(panel, day)
            touched.update(panel[at : at + WINDOW_ROWS])
        for day in touched:
            after, value = bisect_left(panel, day) + 1, None
            if day in rate_of and after >= WINDOW_ROWS:
                total = 0.0
                for d in panel[after - WINDOW_ROWS : after]:
                    total += rate_of[d]
                value = total / WINDOW_ROWS if total == total else None
            if value != shown.get(day):
                shown[day] = value
                found.append((first, day, value))

    at, day, value = zip(*found) if found else ((), (), ())
    drops = rows.select(["country", "landed_at", "batch_id"]).take(pa.array(at, pa.int64()))
    return pa.table(
        {
            "country": drops["country"],
            "date": pa.array(day, pa.int32()).cast(pa.date32()),
            "drop_landed": drops["landed_at"],
            "drop": drops["batch_id"],
            "incidence_7d": pa.array(value, pa.float64()),
            "final_incidence_7d": pa.array([shown[d] for d in day], pa.float64()),
        }
    )
