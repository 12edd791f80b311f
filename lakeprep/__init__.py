"""lakeprep: turn raw trip CSV drops into query-ready tables with Spark.

The library is organised by role:

- ``lakeprep.functions``: column expressions (lenient number parsing, whitespace
  stripping, null-token tests, strict timestamp reading).
- ``lakeprep.sources``: CSV, Parquet and catalog readers, landing-folder listings.
- ``lakeprep.sinks``: Parquet writers and serving-table loads.
- ``lakeprep.operators``: DataFrame transforms (mapping, nested field pruning,
  empty-field profiling, grouped totals, data-quality reports).
- ``lakeprep.plans``: the staging, gold and refresh jobs, and reports over the trip
  and dispatch tables.
- ``lakeprep.streaming``: file-by-file incremental ingest and running totals.

Everything is expressed with the DataFrame / SQL / Structured Streaming APIs, so
Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
