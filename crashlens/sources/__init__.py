"""Table sources and sinks: typed loading, CSV scans, report and extract writers."""

from crashlens.sources.tables import CrashTables, apply_types, load_tables, table_row_counts
from crashlens.sources.csv import export_table, scan_csv, write_report

__all__ = ["CrashTables", "apply_types", "load_tables", "table_row_counts",
           "export_table", "scan_csv", "write_report"]
