"""Turning raw observations into the clean entity-by-day panel.

Cleaning runs four steps in a fixed order, because the order changes the result:

1. drop rows whose parsed day is missing or after the reference day;
2. keep, over all entities, the last row of each (country, day) key in file order
   (highest ``seq``), so a later incomplete row replaces an earlier complete one;
3. drop kept rows missing cases or vaccinations;
4. keep the selected entities.

Deduplication is a hash aggregation keyed on (country, day) with ``max_by`` per
column: the partial aggregation before the shuffle collapses the copies of a key on
the map side, so a key that repeats in every drop never lands whole in one task.
The entity selection of step 4 only touches a grouping key, so it commutes with the
deduplication and runs first, at the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.functions.parsing import parse_day, parse_number
from daypanel.operators.frequent import frequent_days
from daypanel.sources.observations import typed_observations

PANEL_KEY = ("country", "date")
CLEAN_COLUMNS = ("country", "date", "new_cases", "people_vaccinated", "population")
COMPLETE_COLUMNS = ("new_cases", "people_vaccinated")

Entities = Iterable[str] | DataFrame | None


def entity_condition(entities: Entities, col: str = "country") -> Column | None:
    """Membership test for a list of names; None when ``entities`` is a DataFrame."""
    if entities is None:
        return F.col(col).isNotNull()
    if isinstance(entities, DataFrame):
        return None
    names = sorted({e for e in entities if e is not None})
    if not names:
        return F.lit(False)
    return F.col(col).isin(names)


def filter_entities(df: DataFrame, entities: Entities, col: str = "country") -> DataFrame:
    """Rows whose entity exactly equals a selected name (case and spaces matter).

    ``entities`` is a list of names, a one-column DataFrame of names (applied as a
    semi-join, which adaptive execution broadcasts only when it proves small), or
    None for every non-null entity. Null entities never match; an empty list
    selects nothing.
    """
    cond = entity_condition(entities, col)
    if cond is not None:
        return df.where(cond)
    names = entities.select(F.col(entities.columns[0]).alias("_entity"))
    return df.join(names, df[col] == names["_entity"], "left_semi")


def with_selected(df: DataFrame, entities: Entities, col: str = "country", flag: str = "_selected") -> DataFrame:
    """``df`` plus a boolean ``flag`` telling whether the row's entity is selected.

    Used where unselected rows still count (audits), so rows are flagged rather
    than filtered; a table of names is joined on its distinct non-null names.
    """
    cond = entity_condition(entities, col)
    if cond is not None:
        return df.withColumn(flag, F.coalesce(cond, F.lit(False)))
    names = (
        entities.select(F.col(entities.columns[0]).alias("_entity")).where(F.col("_entity").isNotNull()).distinct()
    )
    joined = df.join(names, df[col] == names["_entity"], "left")
    return joined.withColumn(flag, F.col("_entity").isNotNull()).drop("_entity")


def filter_not_future(df: DataFrame, as_of: dt.date, col: str = "date") -> DataFrame:
    """Rows dated on or before ``as_of``; rows without a day are dropped too."""
    return df.where(F.col(col) <= F.lit(as_of))


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = COMPLETE_COLUMNS) -> DataFrame:
    """Rows holding a value in every column of ``subset`` (all columns when empty).

    Only null counts as missing: infinities are values and stay.
    """
    cols = list(subset) if subset else list(df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _file_order(order_col: str) -> Column:
    missing = F.raise_error(F.lit(f"rows without {order_col} can't be put in file order"))
    return F.coalesce(F.col(order_col), missing)


def dedupe_keep_last(df: DataFrame, keys: Sequence[str] = PANEL_KEY, order_col: str = "seq") -> DataFrame:
    """One row per key: the row with the highest ``order_col``.

    Null key values group together. Each column is taken with ``max_by`` on the
    order column, which keeps fixed-width columns in a hash aggregation with a
    partial (map-side) step. ``order_col`` must be unique within a key except for
    identical copies. A null there fails the job: no row of its key could be called the last.
    """
    df = df.withColumn(order_col, _file_order(order_col))
    values = [c for c in df.columns if c not in keys]
    aggs = [
        (F.max(order_col) if c == order_col else F.max_by(c, order_col)).alias(c) for c in values
    ]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def latest_days(raw: DataFrame, entities: Entities, as_of: dt.date, extra: tuple[str, ...] = ()) -> DataFrame:
    """The last published row of each selected country and day, incomplete ones included."""
    typed = filter_entities(typed_observations(raw, extra=extra), entities)
    return dedupe_keep_last(filter_not_future(typed, as_of))


def clean_observations(
    raw: DataFrame,
    entities: Entities = None,
    as_of: dt.date | None = None,
    order_col: str = "seq",
    day: Column | None = None,
) -> DataFrame:
    """The clean panel: one row per surviving (country, date), columns ``CLEAN_COLUMNS``.

    ``order_col`` is the raw column giving file order (higher is later). Rows are
    not sorted; use ``sort_panel`` at output. ``as_of`` must be resolved by the
    caller (see ``resolve_as_of``) so every step of a run shares it. ``day`` reads the days
    of drops whose dates aren't ISO (see ``typed_observations``); it may differ from drop to drop.
    """
    if as_of is None:
        raise ValueError("as_of must be resolved before cleaning")
    # Selecting entities commutes with keep-last (the entity is part of the key), so it
    # runs first: unselected rows never reach the parsing or the shuffle.
    typed = filter_entities(typed_observations(raw, order_col=order_col, day=day), entities)
    dated = filter_not_future(typed, as_of)
    latest = dedupe_keep_last(dated, PANEL_KEY, "seq")
    return drop_incomplete_rows(latest, COMPLETE_COLUMNS).select(*CLEAN_COLUMNS)


def sort_panel(df: DataFrame, entity: str = "country", order: str = "date") -> DataFrame:
    """Ascending by entity (code-point order), then by day. Sort only at output."""
    return df.orderBy(F.col(entity).asc_nulls_first(), F.col(order).asc_nulls_first())


DAY_VALUES = (*COMPLETE_COLUMNS, "population")
DAY_COUNTS = ("rows", "null_population_rows", "nonpositive_population_rows")


def summarise_days(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (country, day) with its last row's values and what audits and checks count.

    Everything that the daily run needs of the raw table follows from this summary, so the table is
    read once. Days after a reference day are rows of their own and can be cut later. With ``by``, each
    value of these raw columns, such as a drop, has rows of its own; ``combine_days`` puts them together.
    """
    return (
        typed_observations(raw, extra=by)
        .withColumn("seq", _file_order("seq"))
        .groupBy(*by, *PANEL_KEY)
        .agg(
            F.max("seq").alias("seq"),
            *[F.max_by(c, "seq").alias(c) for c in DAY_VALUES],
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("population").isNull()).alias("null_population_rows"),
            F.count_if(F.col("population") <= 0).alias("nonpositive_population_rows"),
        )
    )


def combine_days(summaries: DataFrame) -> DataFrame:
    """The summary of all rows together, from summaries of parts of them in any order."""
    return summaries.groupBy(*PANEL_KEY).agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in DAY_VALUES], *[F.sum(c).alias(c) for c in DAY_COUNTS]
    )


def clean_days(days: DataFrame, entities: Entities, as_of: dt.date) -> DataFrame:
    """``clean_observations`` from the summary of ``summarise_days``."""
    return filter_entities(drop_incomplete_rows(filter_not_future(days, as_of)), entities).select(*CLEAN_COLUMNS)


def audit_days(days: DataFrame, entities: Entities, as_of: dt.date) -> DataFrame:
    """``cleaning_audit`` from the summary of ``summarise_days``."""
    valid = F.coalesce(F.col("date") <= F.lit(as_of), F.lit(False))
    complete = F.col("new_cases").isNotNull() & F.col("people_vaccinated").isNotNull()
    return with_selected(days, entities, flag="selected").agg(
        F.coalesce(F.sum(F.when(~valid, F.col("rows"))), F.lit(0)).cast("bigint").alias("future_removed"),
        F.coalesce(F.sum(F.when(valid, F.col("rows") - 1)), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.count_if(valid & ~complete).alias("missing_removed"),
        F.count_if(valid & complete & F.col("selected")).alias("final_rows"),
    )


def cleaning_audit(raw: DataFrame, entities: Entities = None, as_of: dt.date | None = None) -> DataFrame:
    """Rows removed by each cleaning step, and rows left, as one row.

    The three removal counts cover every entity; only ``final_rows`` follows the
    selection. Computed from one keyed aggregation with a map-side partial step,
    followed by a global sum over keys.
    """
    if as_of is None:
        raise ValueError("as_of must be resolved before cleaning")
    return audit_days(summarise_days(raw), entities, as_of)


def observation_rejects(raw: DataFrame, entities: Entities = None, as_of: dt.date | None = None) -> DataFrame:
    """Every raw row that cleaning removes, with the first step that removes it.

    Reasons: 'bad_or_future_date', 'duplicate', 'missing_value', 'not_selected'.
    Each exact copy of a row is its own reject. Every raw row gets a row id at the
    scan (before any shuffle, so it is stable if a task reruns); the last row of a
    key is the one with the highest (seq, row id). Row ids are unique, so it is the
    same row however often it is looked for (a tie-breaking pick among identical
    copies could differ between attempts).

    Most keys have one row, so looking for the last rows beforehand would shuffle as
    much as the rows themselves. Rows are dealt by key once instead, and a window finds
    each key's last row. The few keys with very many rows don't meet in one task: an
    aggregation with a map-side partial step finds their last rows, which are
    broadcast, as ``frequent_days`` bounds their number.
    """
    if as_of is None:
        raise ValueError("as_of must be resolved before cleaning")
    rows = raw.select(
        F.col("seq"),
        F.col("batch_id"),
        F.col("country"),
        F.col("date").alias("date_text"),
        parse_day("date").alias("day"),
        (parse_number("new_cases").isNotNull() & parse_number("people_vaccinated").isNotNull()).alias("complete"),
        F.monotonically_increasing_id().alias("_row"),
    )
    key = ("country", "day")
    frequent = frequent_days(rows, "day")
    usual = rows if frequent is None else rows.where(~frequent)
    later = F.lead("_row").over(Window.partitionBy(*key).orderBy("seq", "_row"))
    found = usual.withColumn("_is_last", later.isNull())
    if frequent is not None:
        many = rows.where(frequent)
        last = many.groupBy(*key).agg(F.max(F.struct("seq", "_row")).alias("last"))
        same_key = many["country"].eqNullSafe(last["country"]) & many["day"].eqNullSafe(last["day"])
        is_last = many["_row"] == last["last"]["_row"]
        found = found.unionByName(many.join(F.broadcast(last), same_key).select(many["*"], is_last.alias("_is_last")))
    reason = (
        F.when(F.col("day").isNull() | (F.col("day") > F.lit(as_of)), F.lit("bad_or_future_date"))
        .when(~F.col("_is_last"), F.lit("duplicate"))
        # A row without seq has no place in file order, so its values aren't judged.
        .when(~F.col("complete") & F.col("seq").isNotNull(), F.lit("missing_value"))
        .when(~F.col("_selected"), F.lit("not_selected"))
    )
    labelled = with_selected(found, entities).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return labelled.select("seq", "batch_id", "country", F.col("date_text").alias("date"), "reason")
