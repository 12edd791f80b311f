"""Readers: CSV and Parquet folders, catalog tables, landing listings."""

from lakeprep.sources.catalog import describe_columns, infer_and_register, infer_schema, table_scan
from lakeprep.sources.files import (
    csv_scan,
    glob_to_regex,
    has_files,
    landing_manifest,
    list_files,
    parquet_scan,
    scan_manifest,
)

__all__ = [
    "csv_scan",
    "describe_columns",
    "glob_to_regex",
    "has_files",
    "infer_and_register",
    "infer_schema",
    "landing_manifest",
    "list_files",
    "parquet_scan",
    "scan_manifest",
    "table_scan",
]
