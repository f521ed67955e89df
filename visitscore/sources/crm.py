"""CRM list of known customers to leave out of audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXCLUDED_SCHEMA = T.StructType([
    T.StructField("crm_id", T.LongType()),
    T.StructField("clientId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("excluded_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def read_excluded_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXCLUDED_SCHEMA).parquet(path)


def excluded_ids(excluded: DataFrame) -> DataFrame:
    """Distinct CRM visitor ids with surrounding blanks removed; NULLs dropped."""
    return (excluded.select(F.trim(F.col("clientId")).alias("clientId"))
            .where(F.col("clientId").isNotNull()).distinct())


def exclude_users(rows: DataFrame, excluded: DataFrame, id_col: str = "clientId") -> DataFrame:
    """Rows whose visitor id is not on the CRM list (anti join, exact ids)."""
    ids = excluded_ids(excluded).withColumnRenamed("clientId", id_col)
    return rows.join(ids, id_col, "left_anti")
