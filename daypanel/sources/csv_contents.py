"""Loading CSV files that are kept whole, one file per table row.

Publishers order their columns as they like, so there can be almost as many different headers as files. All files are therefore
read in one pass: each is cut into records, Spark's CSV parser splits these into fields, and the file's own header says which
field is which. The files carry no order column: of two records of one key the later one counts, so every record gets its place
in the order of landing, file and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.functions.parsing import null_missing_tokens
from daypanel.sources.observations import REQUIRED_COLUMNS

# One record: fields in quotes, which may hold line ends, other fields and commas.
RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+[^,\r\n]*+|[^,\r\n]++|,)++'


def _with_header(files: DataFrame) -> DataFrame:
    """``files`` with the names in their header and the required ones that it lacks."""
    first_line = F.substring_index("content", "\n", 1)
    header = F.split(F.translate(first_line, '\r"\ufeff', ""), ",")
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return files.withColumn("header", header).withColumn("missing_columns", F.array_except(required, "header"))


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that lack required columns, with the names of all that are missing."""
    return _with_header(files).where(F.size("missing_columns") > 0).select("file_id", "file_name", "missing_columns")


def load_csv_contents(files: DataFrame, records_dir: str) -> DataFrame:
    """All records of the files that have the required columns, as text, with their order in ``seq``.

    ``files`` holds ``file_id``, ``landed_at`` and ``content``. ``seq`` rises by ``landed_at``, then ``file_id``, then line. The records
    are stored in the new folder ``records_dir``, so that they keep their numbers. Missing-value tokens become null; other columns are ignored.
    """
    good = _with_header(files).where(F.size("missing_columns") == 0)
    width = good.agg(F.max(F.size("header"))).first()[0] or len(REQUIRED_COLUMNS)
    # Each task gets files that follow one another, so numbering the records by task and line keeps the order.
    landed = good.select("landed_at", "file_id", "header", "content").orderBy("landed_at", "file_id")
    records = F.regexp_extract_all("content", F.lit(RECORD_PATTERN), F.lit(0))
    lines = landed.select("header", F.posexplode(records).alias("line", "record")).where(F.col("line") > 0)
    # Files with fewer columns than others get empty ones at the end, since the parser takes short records for malformed.
    padded = F.concat("record", F.repeat(F.lit(","), F.lit(width) - F.size("header")))
    schema = ", ".join(f"`{i}` string" for i in range(width))
    parsed = lines.select("header", F.from_csv(padded, schema, {"escape": '"'}).alias("parsed"))
    fields = F.array(*[F.col(f"parsed.`{i}`") for i in range(width)])
    values = [null_missing_tokens(F.get(fields, F.array_position("header", c) - 1)).alias(c) for c in REQUIRED_COLUMNS]
    parsed.select(F.monotonically_increasing_id().alias("seq"), *values).write.parquet(records_dir)
    return files.sparkSession.read.parquet(records_dir)
