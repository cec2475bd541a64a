"""Source tables: where they are read from and which columns the mart needs."""

from martforge.sources.contracts import (
    REQUIRED_COLUMNS,
    STAGED_SUBSETS,
    SourceContractError,
    column_violations,
    require_source_columns,
    validate_source_columns,
)
from martforge.sources.tables import SOURCE_TABLES, read_sources, read_table, table_path

__all__ = [
    "REQUIRED_COLUMNS",
    "SOURCE_TABLES",
    "STAGED_SUBSETS",
    "SourceContractError",
    "column_violations",
    "read_sources",
    "read_table",
    "require_source_columns",
    "table_path",
    "validate_source_columns",
]
