"""Writing results: named report datasets, bucketed staging tables and single-file CSV exports."""

from daypanel.sinks.writers import read_dataset, write_bucketed, write_csv, write_dataset, write_report

__all__ = ["read_dataset", "write_bucketed", "write_csv", "write_dataset", "write_report"]
