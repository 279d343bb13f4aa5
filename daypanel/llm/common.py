"""Steps that several text operators share: words, row keys and staged tables."""

from __future__ import annotations

import posixpath
import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.sources.tables import shared_dir

#: What parts words after lower-casing A-Z: runs of ASCII characters that are no letters or digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that every other character keeps its bytes."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none.

    Splitting between the words takes a tenth of the time of extracting them. Only the ends can give
    empty pieces.
    """
    return F.array_remove(F.split(lower_ascii(text_or_empty(text)), BETWEEN_WORDS), "")


# Where the operators unnest an array that is costly to compute, they use the outer form of explode and drop the
# nulls. For the inner form Spark adds a filter on the array's size below it, and so computes the array twice.


def row_key(*columns: Column) -> Column:
    """A key that depends on the row's content only, so that a recomputed task gives it again.

    Rows that share it are equal in these columns, and every operator here treats such
    rows alike. Nulls take part, so rows without an id keep apart.
    """
    return F.xxhash64(*[x for c in columns for x in (c, c.isNull())])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared working folder and read it back.

    This cuts the lineage: later steps read the files, whatever executors were lost.
    """
    folder = posixpath.join(shared_dir(df.sparkSession), "daypanel-llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
