"""Shared storage for intermediate tables.

Jobs that write tables (clean ingests, quarantine tables, model files, streaming state)
put them under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by every executor, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir`` or the SparkContext checkpoint folder. When the
    session names neither, a folder inside the session's warehouse (the cluster's shared
    table storage) becomes the checkpoint folder, so ``DataFrame.checkpoint`` and the
    written tables land in the same shared place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_scorelab_work")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root, unique to this call."""
    return f"{work_root(spark)}/scorelab/{name}-{uuid.uuid4().hex[:12]}"


def fresh_uri(spark: SparkSession, name: str) -> str:
    """Like :func:`fresh_dir`, with scheme and host, for libraries that take a bare path for a
    local one. Where the work root names no scheme, it is that of a small table written there."""
    folder = fresh_dir(spark, name)
    if "://" in folder:
        return folder
    probe = fresh_dir(spark, "probe")
    spark.range(1).coalesce(1).write.parquet(probe)
    store = urlsplit(spark.read.parquet(probe).inputFiles()[0])
    return f"{store.scheme}://{store.netloc}{folder.removeprefix(f'{store.scheme}:')}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table named ``table`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read the Parquet table ``table`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))
