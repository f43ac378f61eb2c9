"""Readers and writers."""

from tallyflow.sources.tables import read_csv, read_csv_records, read_folder, read_numbered_lines, read_table, read_text_lines
from tallyflow.sources.sinks import (
    read_quarantined,
    write_csv_report,
    write_lines,
    write_quarantined,
    write_single_csv,
    write_table,
)

__all__ = [
    "read_csv",
    "read_csv_records",
    "read_folder",
    "read_numbered_lines",
    "read_quarantined",
    "read_table",
    "read_text_lines",
    "write_csv_report",
    "write_lines",
    "write_quarantined",
    "write_single_csv",
    "write_table",
]
