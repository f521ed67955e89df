"""Reader for the nested session export: one row per visit, one shard per day.

The export may be stored either as one Parquet dataset with a ``date`` column
or as ``date=YYYYMMDD`` partition directories. The schema is always given
explicitly, so ``date`` stays text (directories would otherwise be inferred as
integers) and the shard filter prunes whole partitions before any row is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import FeatureWindow

_PRODUCT = T.StructType([
    T.StructField("productSKU", T.StringType()),
    T.StructField("v2ProductName", T.StringType()),
    T.StructField("v2ProductCategory", T.StringType()),
    T.StructField("productPrice", T.LongType()),
    T.StructField("productQuantity", T.LongType()),
])

_HIT = T.StructType([
    T.StructField("hitNumber", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("isInteraction", T.BooleanType()),
    T.StructField("page", T.StructType([
        T.StructField("pagePath", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("pageTitle", T.StringType()),
    ])),
    T.StructField("eventInfo", T.StructType([
        T.StructField("eventCategory", T.StringType()),
        T.StructField("eventAction", T.StringType()),
        T.StructField("eventLabel", T.StringType()),
    ])),
    T.StructField("transaction", T.StructType([
        T.StructField("transactionId", T.StringType()),
        T.StructField("transactionRevenue", T.LongType()),
    ])),
    T.StructField("product", T.ArrayType(_PRODUCT)),
])

SESSION_SCHEMA = T.StructType([
    T.StructField("clientId", T.StringType()),
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("visitId", T.LongType()),
    T.StructField("visitNumber", T.LongType()),
    T.StructField("visitStartTime", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("channelGrouping", T.StringType()),
    T.StructField("totals", T.StructType([
        T.StructField(name, T.LongType()) for name in (
            "newVisits", "bounces", "sessionQualityDim", "timeOnSite",
            "pageviews", "hits", "transactions", "transactionRevenue")
    ])),
    T.StructField("trafficSource", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("isTrueDirect", T.BooleanType()),
    ])),
    T.StructField("device", T.StructType([
        T.StructField("browser", T.StringType()),
        T.StructField("operatingSystem", T.StringType()),
        T.StructField("isMobile", T.BooleanType()),
        T.StructField("deviceCategory", T.StringType()),
    ])),
    T.StructField("geoNetwork", T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ])),
    T.StructField("hits", T.ArrayType(_HIT)),
])


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All shards of the session export at ``path``, with the declared schema."""
    return spark.read.schema(SESSION_SCHEMA).parquet(path)


def shards_between(sessions: DataFrame, first_shard: str, last_shard: str) -> DataFrame:
    """Rows whose shard text lies in ``[first_shard, last_shard]``.

    The comparison is on the ``YYYYMMDD`` text, which orders like the dates,
    and is pushed into the scan as a partition or row-group filter.
    """
    return sessions.where(F.col("date").between(first_shard, last_shard))


def scan_window(sessions: DataFrame, window: FeatureWindow) -> DataFrame:
    """Raw rows of the shards one feature window reads, both ends inclusive."""
    return shards_between(sessions, window.first_shard, window.last_shard)


def valid_clients(rows: DataFrame, id_col: str = "clientId") -> DataFrame:
    """Drop the placeholder id ``'null'``; SQL NULL ids fail the test too."""
    return rows.where(F.col(id_col) != F.lit("null"))


def scan_summary(rows: DataFrame) -> DataFrame:
    """Identity columns of scanned rows with the number of hit elements.

    ``hits.hitNumber`` has one element per hit, so its size counts the hits
    while the scan reads a single leaf of the nested array.
    """
    return rows.select(
        "clientId", "visitId", "visitNumber", "visitStartTime", "date",
        F.coalesce(F.size(F.col("hits.hitNumber")), F.lit(0)).cast("long")
        .alias("hit_count"),
    ).select(
        "clientId", "visitId", "visitNumber", "visitStartTime", "date",
        F.when(F.col("hit_count") < 0, F.lit(0).cast("long"))
        .otherwise(F.col("hit_count")).alias("hit_count"),
    )
