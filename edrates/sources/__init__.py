"""Readers and writers: declared-schema Parquet and CSV extracts, workbook releases, sinks."""

from edrates.sources.extracts import read_csv_extract, read_extract, table_path
from edrates.sources.sinks import write_table

__all__ = ["read_csv_extract", "read_extract", "table_path", "write_table"]
