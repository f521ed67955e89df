"""Visit-level rollups of pre-conversion interaction hits.

Behaviour ends at the visitor's first payment-page hit. Within the visit that
holds it, only earlier hits count; later visits are dropped. The visit table has
done the first part; sessions drop the later visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import join_per_key
from .visits import VISIT_ATTRIBUTES

SESSION_COLUMNS = [
    "clientId", "visitId", "count_hit", "session_time_span", "session_time_span_page",
    "single_page", "bounce", "youtube", "totals_newVisits", "sessionQualityDim",
    *VISIT_ATTRIBUTES,
]


def session_summary(visits: DataFrame, hot: list | None = None) -> DataFrame:
    """One row per visit with pre-conversion interaction hits.

    ``visits`` is the :func:`~visitscore.operators.visits.visit_table`. ``hot`` optionally
    lists heavy visitor ids for :func:`~visitscore.operators.skew.join_per_key`.
    """
    merged = visits.where("kept").withColumns({
        "count_hit": F.col("n_numbered"), "sessionQualityDim": F.col("quality"),
        "totals_newVisits": F.coalesce("newVisits", F.lit(0).cast("long"))})
    # Whole elapsed seconds, truncated; the instants are microseconds.
    span = F.expr("(t_max - t_min) div 1000000")
    multi_page = F.coalesce(F.col("p_min") < F.col("p_max"), F.lit(False))
    sessions = merged.withColumn("session_time_span", span).withColumns({
        "session_time_span_page": F.when(multi_page, F.col("session_time_span")).otherwise(F.lit(0).cast("long")),
        "single_page": F.when(multi_page, F.lit(0)).otherwise(F.lit(1)),
        "bounce": F.when(F.col("session_time_span") == 0, F.lit(1)).otherwise(F.lit(0))})
    first_payment = (visits.where("visit_pay_hit is not null")
                     .groupBy("clientId").agg(F.min("visitId").alias("cut_visit")))
    return (join_per_key(sessions, first_payment, "clientId", hot=hot, how="left")
            .where(F.col("cut_visit").isNull() | (F.col("visitId") <= F.col("cut_visit")))
            .select(*SESSION_COLUMNS))


def session_sequences(pre_hits: DataFrame) -> DataFrame:
    """Per visit, hit fields as arrays in hitNumber order, NULL elements kept.

    One visit's hits are bounded, so collecting them per visit is safe; the
    sort key breaks every tie so the order is deterministic.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        "hitNumber", "hit_time", "pagePath", "eventCategory", "eventAction", "hit_type")))
    return (pre_hits.groupBy("clientId", "visitId").agg(ordered.alias("h"))
            .select("clientId", "visitId",
                    F.col("h.pagePath").alias("page_paths"),
                    F.col("h.hit_time").alias("hit_times"),
                    F.col("h.eventCategory").alias("event_categories"),
                    F.col("h.eventAction").alias("event_actions"),
                    F.col("h.hit_type").alias("hit_types")))
