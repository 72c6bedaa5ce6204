"""Reading the raw utility tables and writing result tables."""

from wattcast.sources.tables import SCHEMAS, read_catalog_tables, read_table, read_tables
from wattcast.sources.sinks import (
    read_csv_table,
    read_parquet_table,
    write_single_csv,
    write_parquet_table,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_tables",
    "read_catalog_tables",
    "read_csv_table",
    "read_parquet_table",
    "write_single_csv",
    "write_parquet_table",
]
