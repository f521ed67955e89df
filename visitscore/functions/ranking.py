"""Exact positions and running totals within groups, computed in parallel.

A window partitioned by a low-cardinality key (a label class, a column name)
puts each group into one task. Here the rows of a group are spread over ordered
buckets instead; the totals of all buckets form a small table whose prefix sums
give every bucket its starting offset, and positions inside a bucket are added
to that offset. A row's bucket must be the same each time it is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize


def totals_in_buckets(df: DataFrame, group_cols: list[str], bucket: str,
                      order_cols: list[Column | str], sum_cols: list[str] = (),
                      position: str = "position") -> DataFrame:
    """Add a 1-based ``position`` within each group and running sums of ``sum_cols``.

    ``bucket`` names an integer column that depends only on the row and never
    decreases along ``order_cols`` within a group. NULL groups count as groups.
    """
    keys = [bucket, *group_cols]
    totals = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_k_{c}") for c in keys],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols])
    order = Window.partitionBy(*keys).orderBy(*order_cols)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    out = df.join(offsets, same).withColumns(
        {position: F.col("_off_n") + F.row_number().over(order)}
        | {f"cum_{c}": F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(so_far), F.lit(0))
           for c in sum_cols})
    return out.drop("_off_n", *[f"_k_{c}" for c in keys], *[f"_off_{c}" for c in sum_cols])


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                   sum_cols: list[str] = (), position: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """:func:`totals_in_buckets` for any order, with ranges of sorted rows as buckets.

    ``order_cols`` must order the rows of a group totally (add a unique key to
    break ties). Spark samples the range limits anew on every run, so the rows are
    stored with the range they fell into before anything is counted. Without a number of
    ``partitions``, Spark joins neighbouring ranges that are small.
    """
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    number = [partitions] if partitions else []
    ranged = materialize(
        df.repartitionByRange(*number, *[F.col(c) for c in group_cols], *orders)
        .withColumn("_range", F.spark_partition_id()), "ranges")
    return totals_in_buckets(ranged, group_cols, "_range", orders, sum_cols, position).drop("_range")
