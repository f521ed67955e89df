"""Scores to audiences: propensity bands, exclusions and the daily export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AUDIENCE_THRESHOLD, BAND_LABELS, BAND_THRESHOLDS
from ..sources.results import positive_probability


def validate_bands(thresholds, labels) -> None:
    if len(labels) != len(thresholds) + 1:
        raise ValueError("need exactly one more band label than thresholds")
    if any(b <= a for a, b in zip(thresholds, thresholds[1:])):
        raise ValueError("band thresholds must be strictly increasing")


def propensity_bands(results_of_day: DataFrame, thresholds=BAND_THRESHOLDS, labels=BAND_LABELS,
                     label_col: str = "predicted_has_converted",
                     keys: tuple[str, ...] = ("clientId",)) -> DataFrame:
    """Per visitor with a class-1 element: band of the rounded largest probability.

    The probability is rounded to 3 places half away from zero from its
    shortest decimal form; bands are left-closed. NULL or negative
    probabilities get no band.
    """
    validate_bands(thresholds, labels)
    p = (positive_probability(results_of_day, label_col)
         .groupBy(*keys).agg(F.round(F.max("prob"), 3).alias("p")))
    band = F.when(F.col("p").isNull() | (F.col("p") < 0), F.lit(None).cast("string"))
    for upper, label in zip(thresholds, labels):
        band = band.when(F.col("p") < F.lit(upper), F.lit(label))
    band = band.otherwise(F.lit(labels[-1]))
    return p.select(*keys, band.alias(label_col))


def band_outcomes(results: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """Per scoring day and band: visitors, those who bought in the next ``days`` days, and lift.

    Lift compares a band's conversion rate with that of all visitors scored that day.
    Visitors without a band form one of their own, NULL.
    """
    bought = F.exists("hits.transaction.transactionId", lambda t: t.isNotNull())
    # A visitor's list has at most one entry per calendar day.
    purchases = (sessions.where(bought).select("clientId", F.to_date("date", "yyyyMMdd").alias("day"))
                 .groupBy("clientId").agg(F.collect_set("day").alias("days")))
    scored_on = F.col("prediction_date")
    converted = F.coalesce(F.exists("days", lambda d: (d > scored_on) & (d <= F.date_add(scored_on, days))),
                           F.lit(False))
    bands = propensity_bands(results, label_col="predicted_has_converted", keys=("clientId", "prediction_date"))
    counts = (bands.join(purchases, "clientId", "left")
              .groupBy("prediction_date", F.col("predicted_has_converted").alias("band"))
              .agg(F.count(F.lit(1)).alias("visitors"), F.count_if(converted).alias("converters")))
    day = Window.partitionBy("prediction_date")  # one row per band
    rate = F.col("converters") / F.col("visitors")
    overall = F.sum("converters").over(day) / F.sum("visitors").over(day)
    return counts.select("prediction_date", "band", "visitors", "converters", rate.alias("conversion_rate"),
                         F.when(overall > 0, rate / overall).alias("lift"))


def audience_labels(results_of_day: DataFrame, threshold: float = AUDIENCE_THRESHOLD,
                    label_col: str = "predicted_has_converted") -> DataFrame:
    """Per visitor with a non-NULL class-1 probability: 1 when its largest is above threshold."""
    p = (positive_probability(results_of_day, label_col).where(F.col("prob").isNotNull())
         .groupBy("clientId").agg(F.max("prob").alias("p")))
    return p.select("clientId", F.when(F.col("p") > threshold, F.lit(1)).otherwise(F.lit(0))
                    .alias(label_col))


def export_csv(audience: DataFrame, root: str, day: dt.date) -> str:
    """Write the audience with a header line into ``root/<day>``, replacing only that folder."""
    dest = f"{root.rstrip('/')}/{day.isoformat()}"
    audience.write.mode("overwrite").option("header", True).csv(dest)
    return dest
