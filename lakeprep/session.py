"""Session helpers: the shared work folder and small table readers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that stage intermediate files (load checks, stream checkpoints, staging
    folders of the demonstration jobs) put them here, so every executor sees them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared work folder."""
    return f"{work_root(spark)}/lakeprep/{label}-{uuid.uuid4().hex[:12]}"


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created with ``work_path`` in the same call,
    once nothing reads it any more. Never pass a path that came from a user or
    from the data. Best effort: the work it followed has already succeeded, so
    a session without filesystem access (e.g. a remote client) just leaves the
    folder for the work folder's own retention."""
    try:
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    except Exception:
        return


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``prefix_1a2b3c4d``."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"
