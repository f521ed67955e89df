"""Positions and running totals must be exact on tables of many partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitscore.functions.ranking import running_totals

ROWS = 400_000


def made_up_rows(spark):
    return spark.range(ROWS, numPartitions=6).select(
        F.col("id").cast("string").alias("clientId"), (F.col("id") % 10 == 0).cast("int").alias("has_converted"),
        F.round(F.rand(3), 3).alias("score"), F.repeat(F.lit("x"), 20).alias("extra"))


def test_positions_and_sums(spark):
    df = made_up_rows(spark).withColumn("one", F.lit(1))
    out = running_totals(df, ["has_converted"], ["score", "clientId"], ["one"], partitions=6)
    for r in out.groupBy("has_converted").agg(
            F.count("*").alias("n"), F.countDistinct("position").alias("distinct"), F.min("position").alias("low"),
            F.max("position").alias("high"), F.sum(F.abs(F.col("cum_one") - F.col("position"))).alias("off")).collect():
        assert (r.n, r.low, r.off) == (r.distinct, 1, 0) and r.high == r.n
    top = out.where("has_converted = 0 and position in (1000, 200000, 359999)").orderBy("position").collect()
    scores = np.sort(df.where("has_converted = 0").select("score").toPandas()["score"].to_numpy())
    assert [r.score for r in top] == [scores[999], scores[199999], scores[359998]]
