"""Stored tables: partition-replacing writes, dated reads and lineage cuts.

Tables live under a warehouse root taken from the session
(``spark.visitscore.warehouse.dir``, else ``spark.sql.warehouse.dir``), so the same
code runs against shared storage on a cluster and a scratch folder in tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def warehouse_dir(spark: SparkSession) -> str:
    root = spark.conf.get("spark.visitscore.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored Parquet table (or any Parquet path), read lazily."""
    return spark.read.parquet(path)


def overwrite_table(df: DataFrame, dest: str) -> None:
    """Create or replace a whole table."""
    df.write.mode("overwrite").parquet(dest)


def overwrite_partitions(df: DataFrame, dest: str, partition_col: str) -> None:
    """Replace only the partitions of ``partition_col`` present in ``df``.

    Dynamic partition overwrite leaves every other partition untouched, so a
    rerun or restart of one date changes no other date.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(dest))


def read_partition(spark: SparkSession, path: str, partition_col: str,
                   value: dt.date | str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of one partition of a table written by :func:`overwrite_partitions`."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if isinstance(value, dt.date):
        cond = F.col(partition_col) == F.lit(value)
    else:
        cond = F.col(partition_col) == F.lit(value)
    return df.where(cond)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as the session names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` so later iterations reuse it cheaply.

    With a shared checkpoint folder the rows are written there (they survive
    executor loss); without one they are persisted to memory and disk and
    recomputed from lineage if lost.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def dated_folder(root: str, day: dt.date) -> str:
    """Folder of one day's export under ``root``: ``root/YYYY-MM-DD``."""
    return os.path.join(root, day.isoformat()) if "://" not in root else f"{root}/{day.isoformat()}"
