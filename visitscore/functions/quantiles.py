"""Exact order statistics of many columns without sorting a column in one task.

Values are first counted per distinct ``(column, value)``. A bounded sketch
(``percentile_approx``) splits each column's value range into buckets; bucket
totals give every bucket's starting rank (a small table), and only the few
buckets that hold a wanted rank are ranked value by value. The result is
exact, and no task ever sees a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value)`` for every non-NULL value of ``columns`` as double.

    Floating NaN counts as missing, like NULL.
    """
    if not columns:
        raise ValueError("no columns")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in columns])
    return (df.select(F.inline(cells))
            .where(F.col("value").isNotNull() & ~F.isnan(F.col("value"))))


def _value_counts(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))


def order_statistics(values: DataFrame, ranks: DataFrame, buckets: int = 512) -> DataFrame:
    """Values at 0-based ``rank`` positions of each column's ascending values.

    ``values``: ``(column_name, value)``; ``ranks``: ``(column_name, rank)``,
    a small table. Returns ``(column_name, rank, value)``.
    """
    counts = _value_counts(values)
    probs = [i / buckets for i in range(1, buckets)]
    edges = (values.groupBy("column_name")
             .agg(F.percentile_approx("value", probs, 10000).alias("edges")))
    bucketed = (counts.join(F.broadcast(edges), "column_name")
                .withColumn("bucket", F.size(F.filter("edges", lambda e: e < F.col("value"))))
                .drop("edges"))
    totals = bucketed.groupBy("column_name", "bucket").agg(F.sum("c").alias("n_bucket"))
    w = Window.partitionBy("column_name").orderBy("bucket")
    offsets = totals.withColumn(
        "start", F.sum("n_bucket").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.withColumn("start", F.coalesce(F.col("start"), F.lit(0)))
    wanted = (ranks.join(offsets, "column_name")
              .where((F.col("rank") >= F.col("start"))
                     & (F.col("rank") < F.col("start") + F.col("n_bucket")))
              .select("column_name", "bucket", "start", "rank"))
    needed = wanted.select("column_name", "bucket").distinct()
    wv = Window.partitionBy("column_name", "bucket").orderBy("value")
    ranked = (bucketed.join(F.broadcast(needed), ["column_name", "bucket"])
              .withColumn("upto", F.sum("c").over(wv.rowsBetween(Window.unboundedPreceding, 0))))
    return (ranked.join(F.broadcast(wanted), ["column_name", "bucket"])
            .where((F.col("rank") - F.col("start") < F.col("upto"))
                   & (F.col("rank") - F.col("start") >= F.col("upto") - F.col("c")))
            .select("column_name", "rank", "value"))


def exact_quantiles(values: DataFrame, probs: list[float], method: str = "linear",
                    buckets: int = 512) -> DataFrame:
    """Per column and ``p``: the exact quantile of the non-NULL values.

    ``linear``: interpolate between order statistics at ``p * (n - 1)``.
    ``lower``: the smallest value with at least ``p * n`` values at or below it.
    Returns ``(column_name, p, value)``; a column without values gives no rows.
    """
    n = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    plist = F.array(*[F.lit(float(p)) for p in probs])
    targets = n.select("column_name", "n", F.explode(plist).alias("p"))
    if method == "linear":
        pos = F.col("p") * (F.col("n") - 1)
        targets = targets.select("column_name", "p", F.floor(pos).cast("long").alias("lo"),
                                 F.ceil(pos).cast("long").alias("hi"),
                                 (pos - F.floor(pos)).alias("frac"))
    elif method == "lower":
        k = F.greatest(F.ceil(F.col("p") * F.col("n")) - 1, F.lit(0)).cast("long")
        targets = targets.select("column_name", "p", k.alias("lo"), k.alias("hi"),
                                 F.lit(0.0).alias("frac"))
    else:
        raise ValueError(f"unknown method {method!r}")
    ranks = (targets.select("column_name", F.col("lo").alias("rank"))
             .unionByName(targets.select("column_name", F.col("hi").alias("rank")))
             .distinct())
    stats = order_statistics(values, ranks, buckets)
    lo = stats.select("column_name", F.col("rank").alias("lo"), F.col("value").alias("v_lo"))
    hi = stats.select("column_name", F.col("rank").alias("hi"), F.col("value").alias("v_hi"))
    out = targets.join(lo, ["column_name", "lo"]).join(hi, ["column_name", "hi"])
    value = F.when(F.col("frac") == 0, F.col("v_lo")).otherwise(
        F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
    return out.select("column_name", "p", value.alias("value"))


def quantile_table(values: DataFrame, probs: dict[str, float], method: str = "linear") -> DataFrame:
    """Wide form of :func:`exact_quantiles`: one row per column, one column per name."""
    q = exact_quantiles(values, list(probs.values()), method)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name)
            for name, p in probs.items()]
    return q.groupBy("column_name").agg(*aggs)
