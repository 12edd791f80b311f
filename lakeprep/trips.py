"""The trip file layout: column names, their target types and the serving table.

Trip column names appear here and are imported everywhere else.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 columns of a green-taxi trip file, in file order, with the type each one
# takes on the typed path (the catalog's inferred types).
TRIP_COLUMN_TYPES: list[tuple[str, str]] = [
    ("vendorid", "bigint"),
    ("lpep_pickup_datetime", "string"),
    ("lpep_dropoff_datetime", "string"),
    ("store_and_fwd_flag", "string"),
    ("ratecodeid", "bigint"),
    ("pulocationid", "bigint"),
    ("dolocationid", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "string"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_COLUMN_TYPES]
TARGET_TYPES: dict[str, str] = dict(TRIP_COLUMN_TYPES)

# Column the plain staging job leaves out (an older file layout lacks it).
DROPPED_ON_PLAIN_PATH = "congestion_surcharge"

# Column added by readers: the name of the file a line came from.
SOURCE_FILE = "source_file"

# Gold and serving keys, the summed measure and its output name.
GOLD_KEYS: list[str] = ["pulocationid", "trip_type", "payment_type"]
FARE = "fare_amount"
TOTAL_FARE = "total_fare_amount"

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"

# The charges that add up to a line's total.
CHARGES: list[str] = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "congestion_surcharge",
]
TOTAL_CHARGE = "total_amount"

# Identity mapping (source, source type, target, target type) used by typed staging.
TRIP_MAPPING: list[tuple[str, str, str, str]] = [
    (name, dtype, name, dtype) for name, dtype in TRIP_COLUMN_TYPES
]

# Every trip column as text: what a header-based CSV read without inference yields.
TRIP_STRING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRIP_COLUMNS]
)

# The serving table: text keys and a double total.
SERVING_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in GOLD_KEYS]
    + [T.StructField(TOTAL_FARE, T.DoubleType(), True)]
)


def string_mapping(columns: list[tuple[str, str]] = TRIP_COLUMN_TYPES):
    """Mapping from all-text source columns to their typed targets."""
    return [(name, "string", name, dtype) for name, dtype in columns]
