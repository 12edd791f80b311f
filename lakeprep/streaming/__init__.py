"""Structured Streaming jobs over landing folders."""

from lakeprep.streaming.files import csv_file_stream
from lakeprep.streaming.ingest import incremental_ingest
from lakeprep.streaming.totals import hourly_fares, hourly_fares_watermarked, incremental_gold

__all__ = ["csv_file_stream", "hourly_fares", "hourly_fares_watermarked", "incremental_gold", "incremental_ingest"]
