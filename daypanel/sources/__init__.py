"""Reading landed data: Parquet tables, landed CSV drops, and the observation schema."""

from daypanel.sources.observations import (
    OBSERVATION_COLUMNS,
    REQUIRED_COLUMNS,
    MissingColumnsError,
    load_observations,
    require_columns,
    typed_observations,
)
from daypanel.sources.tables import read_table, shared_dir

__all__ = [
    "OBSERVATION_COLUMNS",
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "load_observations",
    "read_table",
    "require_columns",
    "shared_dir",
    "typed_observations",
]
