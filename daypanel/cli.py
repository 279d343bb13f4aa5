"""Command line for spark-submit: profile an input, or run the daily job.

    spark-submit --py-files daypanel.zip daypanel/cli.py profile --input /landing/drops --output /reports/profile
    python -m daypanel.cli daily --data-dir /data/panel --out-dir /reports/today --entities Ecuador Peru
    python -m daypanel.cli daily --csv /landing/drops --out-dir /reports/today
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from daypanel.functions.dates import resolve_as_of
from daypanel.operators.profile import profile_table
from daypanel.plans.daily import CONFIGURED_TOLERANCE_DAYS, daily_materialization
from daypanel.sinks.writers import write_csv
from daypanel.sources.csv_drops import scan_csv
from daypanel.sources.tables import read_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daypanel")
    commands = parser.add_subparsers(dest="command", required=True)

    prof = commands.add_parser("profile", help="profile a raw table and save the profile as CSV")
    prof.add_argument("--input", required=True, help="folder of CSV files, or a Parquet table")
    prof.add_argument("--format", choices=("csv", "parquet"), default="csv")
    prof.add_argument("--output", required=True, help="destination of the CSV profile")

    daily = commands.add_parser("daily", help="load, check, clean, measure and export the report")
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="folder holding observations.parquet")
    source.add_argument("--csv", help="folder of the publisher's CSV files; of two rows of one key the later counts")
    daily.add_argument("--out-dir", required=True)
    daily.add_argument("--entities", nargs="*", default=None, help="names to select (default: every entity)")
    daily.add_argument("--as-of", default=None, help="reference day YYYY-MM-DD (default: today in UTC)")
    daily.add_argument("--tolerance-days", type=int, default=CONFIGURED_TOLERANCE_DAYS)
    daily.add_argument("--date-format", default=None, help="pattern of the dates, such as dd/MM/yyyy (default: ISO days)")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"daypanel-{args.command}").getOrCreate()
    if args.command == "profile":
        raw = scan_csv(spark, args.input, order_col=None) if args.format == "csv" else spark.read.parquet(args.input)
        write_csv(profile_table(raw), args.output)
        print(f"profile written to {args.output}")
        return 0
    verdicts = daily_materialization(
        scan_csv(spark, args.csv, multi_line=True) if args.csv else read_table(spark, args.data_dir, "observations"),
        args.out_dir,
        args.entities,
        resolve_as_of(args.as_of),
        args.tolerance_days,
        args.date_format,
    )
    for row in verdicts.orderBy("check").collect():
        print(f"{row['check']}: {'passed' if row['passed'] else 'failed'} {dict(row['details'] or {})}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
