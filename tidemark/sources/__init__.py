"""Sources and sinks: raw exports, CSV, warehouse layers, knowledge-base files."""

from tidemark.sources.raw import (
    ALL_SCHEMAS,
    RAW_SCHEMAS,
    RAW_TABLES,
    SchemaMismatch,
    read_csv,
    read_raw,
    validate_schema,
)
from tidemark.sources.warehouse import MARTS, RAW, STAGING, Warehouse

__all__ = [
    "ALL_SCHEMAS",
    "MARTS",
    "RAW",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "STAGING",
    "SchemaMismatch",
    "Warehouse",
    "read_csv",
    "read_raw",
    "validate_schema",
]
