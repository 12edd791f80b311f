"""File readers and landing-folder listings.

CSV conventions (both for reading and for the writers in ``lakeprep.sinks``):
a header line, ``"`` quoting with ``""`` inside quoted cells, and no trimming of
cells. An unquoted empty cell is NULL; a quoted empty cell ``""`` is the empty
string, so the two survive a round trip through a landing file.
"""

from __future__ import annotations

import csv
import re
import sys
import urllib.parse
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.trips import SOURCE_FILE

# Null marker for the CSV reader. An unquoted empty cell reads as this marker and
# therefore as NULL, while a quoted "" stays ''. No landing cell is ever "\0".
_UNQUOTED_EMPTY = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": _UNQUOTED_EMPTY,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def glob_to_regex(glob: str) -> str:
    """A Java regex for a file-name glob (``*``, ``?``, ``[...]``), anchored and
    case-sensitive, for filtering listings held in a DataFrame."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append("\\[")
            else:
                body = glob[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
        i += 1
    return "^" + "".join(out) + "$"


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    delimiter: str = ",",
    glob: str | None = None,
    schema: T.StructType | str | None = None,
    with_source_file: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read a folder (or a list of files) of header CSV files, every column as text.

    Column names come from the header. Files whose header differs from the first
    file's (other names or another order) raise instead of being silently
    misaligned. With ``with_source_file`` a ``source_file`` column holds the name
    of the file each line came from. ``glob`` restricts the files read (e.g.
    ``"*.csv"``, case-sensitive). Files are split across tasks unless
    ``multi_line`` is needed for quoted line breaks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("sep", delimiter)
    reader = reader.option("enforceSchema", "false").option("inferSchema", "false")
    if multi_line:
        reader = reader.option("multiLine", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if with_source_file:
        df = df.select("*", F.col("_metadata.file_name").alias(SOURCE_FILE))
    return df


DELIMITERS = ",;\t|"
HEADER_READERS = 16  # files opened at the same time


def _header_cells(header: str) -> tuple[str, tuple[str, ...]]:
    """The delimiter of a header line (the candidate that cuts it into most cells) and
    its column names in lower case."""
    cuts = {d: next(csv.reader([header], delimiter=d), []) for d in DELIMITERS}
    delimiter = max(DELIMITERS, key=lambda d: len(cuts[d]))
    return delimiter, tuple(name.strip().lower() for name in cuts[delimiter])


def first_lines(spark: SparkSession, files: list[str]) -> list[str | None]:
    """The first line of each text file (None for an empty file), read as Spark's text reader
    reads it but without the lines after it.

    Several files are read at a time, as a remote store takes a while to open one."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    new_path, new_split, new_reader = hadoop.fs.Path, hadoop.mapred.FileSplit, hadoop.mapred.LineRecordReader
    no_hosts = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.java.lang.String, 0)
    conf = spark._jsparkSession.sessionState().newHadoopConf()

    def first_line(file: str) -> str | None:
        reader = new_reader(conf, new_split(new_path(file), 0, sys.maxsize, no_hosts))
        try:
            start, line = reader.createKey(), reader.createValue()
            return line.toString() if reader.next(start, line) else None
        finally:
            reader.close()

    with ThreadPoolExecutor(HEADER_READERS) as pool:
        return list(pool.map(first_line, files))


def csv_layouts(spark: SparkSession, path: str, glob: str | None = None) -> dict[tuple[str, tuple[str, ...]], list[str]]:
    """The layouts, (delimiter, column names in lower case), of a folder's header CSV
    files, each with the paths of its files. Files without any line have none.

    Only the beginning of each file is read."""
    reader = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    files = sorted(reader.text(path).inputFiles())
    headers = first_lines(spark, [urllib.parse.unquote(f) for f in files])
    layouts: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for header, file in sorted((h, f) for h, f in zip(headers, files, strict=True) if h is not None):
        layouts.setdefault(_header_cells(header), []).append(file)
    return layouts


def literal_path(path: str) -> str:
    """A file's path for readers, which take some characters as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def mixed_csv_scan(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read a folder of header CSV files that differ in delimiter, column order and the
    case of column names, every column as text.

    A cell belongs to the column that its own file's header names. Names come out in lower
    case; a column that a file lacks is NULL on its lines. One reader per layout, so the
    plan grows with the number of layouts, not of files. A header that names a column twice
    raises."""
    frames = []
    for (delimiter, names), files in csv_layouts(spark, path, glob).items():
        if len(set(names)) < len(names):
            raise ValueError(f"the header of {files[0]} names a column twice")
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        reader = spark.read.options(**CSV_READ_OPTIONS).option("sep", delimiter).schema(schema)
        frames.append(reader.csv([literal_path(urllib.parse.unquote(f)) for f in files]))
    if not frames:
        raise ValueError(f"no file with a header line in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a Parquet folder with the schema in its footers (or the one given)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


LISTING_SCHEMA = "file_path string, file_name string, size_bytes bigint, modified_at timestamp"


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The files directly in ``path`` matching ``glob``: path, name, size and
    modification time. File contents are not read. A missing folder or no match
    gives an empty frame."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        listing = reader.load(path)
    except AnalysisException:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return listing.select(
        F.col("path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def landing_manifest(
    arrivals: DataFrame,
    lines: DataFrame,
    glob: str = "*.csv",
    file_col: str = SOURCE_FILE,
) -> DataFrame:
    """Landed files that match ``glob`` and hold data, with size and line count.

    ``arrivals`` is an object listing (``file_name``, ``size_bytes``, optionally
    ``landed_at``; a path may arrive several times, the latest arrival's size is
    reported). ``lines`` holds one row per data line with the file's name in
    ``file_col``. Both sides are reduced to one row per file before the join, so
    the join input is as small as the number of files.
    """
    pattern = glob_to_regex(glob)
    matched = arrivals.where(F.col("file_name").rlike(pattern))
    if "landed_at" in arrivals.columns:
        sizes = matched.groupBy("file_name").agg(
            F.max_by("size_bytes", "landed_at").alias("size_bytes")
        )
    else:
        sizes = matched.groupBy("file_name").agg(F.max("size_bytes").alias("size_bytes"))
    counts = (
        lines.where(F.col(file_col).rlike(pattern))
        .groupBy(F.col(file_col).alias("file_name"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return sizes.join(counts, "file_name", "inner").select("file_name", "size_bytes", "line_count")


def scan_manifest(spark: SparkSession, path: str, glob: str = "*.csv", delimiter: str = ",") -> DataFrame:
    """``landing_manifest`` computed from a real folder: a listing plus a
    header-aware count of data lines per file (one scan)."""
    listing = list_files(spark, path, glob)
    if listing.isEmpty():
        return spark.createDataFrame([], "file_name string, size_bytes bigint, line_count bigint")
    lines = csv_scan(spark, path, delimiter=delimiter, glob=glob).select(SOURCE_FILE)
    return landing_manifest(listing, lines, glob)


def has_files(spark: SparkSession, path: str, glob: str) -> bool:
    """Whether any file in ``path`` matches ``glob`` (a listing, no data read)."""
    return not list_files(spark, path, glob).isEmpty()
