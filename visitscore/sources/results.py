"""Daily propensity scores as the scoring job stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULTS_SCHEMA = T.StructType([
    T.StructField("clientId", T.StringType()),
    T.StructField("predicted_has_converted", T.LongType()),
    T.StructField("predicted_has_converted_probs", T.ArrayType(T.StructType([
        T.StructField("label", T.LongType()),
        T.StructField("prob", T.DoubleType()),
    ]))),
    T.StructField("prediction_date", T.DateType()),
])


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESULTS_SCHEMA).parquet(path)


def results_between(results: DataFrame, first_day, last_day) -> DataFrame:
    return results.where(F.col("prediction_date").between(F.lit(first_day), F.lit(last_day)))


def positive_probability(results: DataFrame, label_col: str = "predicted_has_converted",
                         positive: int = 1) -> DataFrame:
    """One row per stored class-``positive`` probability element (NULL prob kept)."""
    probs = f"{label_col}_probs"
    return (results
            .select("clientId", "prediction_date", label_col,
                    F.inline(F.filter(probs, lambda p: p["label"] == positive)))
            .select("clientId", "prediction_date", label_col, "prob"))


def visitor_scores(results: DataFrame, label_col: str = "predicted_has_converted") -> DataFrame:
    """Per visitor, the largest non-NULL class-1 probability over the given rows."""
    return (positive_probability(results, label_col)
            .where(F.col("prob").isNotNull())
            .groupBy("clientId").agg(F.max("prob").alias("score")))
