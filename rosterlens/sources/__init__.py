"""Inputs and outputs: declared schemas, table scans, stored report history and its sinks."""

from rosterlens.sources.tables import (
    SchemaMismatch,
    StaffingTables,
    load_staffing_tables,
    nested_input_scan,
    scan_table,
)

__all__ = ["SchemaMismatch", "StaffingTables", "load_staffing_tables", "nested_input_scan", "scan_table"]
