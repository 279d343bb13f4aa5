"""daypanel: entity-by-day panel analytics on Spark.

Loads raw daily observations (one row per entity and day, as published), cleans
them into a keyed panel, computes rolling per-capita incidence and week-over-week
growth, runs data-quality checks, profiles raw drops and writes report datasets.
Every step is a plain function from DataFrame to DataFrame (or Column to Column)
built from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.5.0"
