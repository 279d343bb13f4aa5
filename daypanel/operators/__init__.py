"""DataFrame operators: cleaning, windows, metrics, checks, profiles and audits."""
