"""Readers and writers."""

from churnwise.sources.ledger import (
    CATALOG_SCHEMA,
    CLEAN_COLUMNS,
    FIXES_SCHEMA,
    RAW_SCHEMA,
    STD_COLUMNS,
    SchemaMismatchError,
    load_fixes,
    load_plan_catalog,
    load_transactions,
    read_fixes,
    read_ledger,
    read_plan_catalog,
    table_path,
)

__all__ = [
    "CATALOG_SCHEMA",
    "CLEAN_COLUMNS",
    "FIXES_SCHEMA",
    "RAW_SCHEMA",
    "STD_COLUMNS",
    "SchemaMismatchError",
    "load_fixes",
    "load_plan_catalog",
    "load_transactions",
    "read_fixes",
    "read_ledger",
    "read_plan_catalog",
    "table_path",
]
