"""Sources and sinks: raw tables under header contracts, CSV scans, text exports."""

from leadflow.sources.tables import CONTRACTS, TableContract, conform, read_table
from leadflow.sources.csv import scan_raw_csv
from leadflow.sources.export import export_safe_table, write_text_csv

__all__ = [
    "CONTRACTS", "TableContract", "conform", "read_table", "scan_raw_csv",
    "write_text_csv",
]
