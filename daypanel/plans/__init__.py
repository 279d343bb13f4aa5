"""Composed jobs: the daily run, per-setting runs and incremental maintenance of the panel."""
