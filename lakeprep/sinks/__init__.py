"""Writers: Parquet and CSV folders, serving-table loads and merges."""

from lakeprep.sinks.files import csv_write, parquet_append, parquet_overwrite, single_file_write
from lakeprep.sinks.tables import (
    conform,
    create_serving_table,
    create_table,
    table_load_append,
    table_load_replace,
    table_upsert,
)

__all__ = [
    "conform",
    "create_serving_table",
    "create_table",
    "csv_write",
    "parquet_append",
    "parquet_overwrite",
    "table_upsert",
]
