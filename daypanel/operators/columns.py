"""Projections that check or rename columns by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from daypanel.sources.observations import require_columns


def select_required(df: DataFrame, cols: Sequence[str], what: str = "table") -> DataFrame:
    """The columns in the given order; fails naming every absent one."""
    require_columns(df, cols, what)
    return df.select(*cols)


def select_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The listed columns that exist, in the order given."""
    return df.select(*[c for c in cols if c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
