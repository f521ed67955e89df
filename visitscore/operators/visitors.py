"""Visitor-level features: label, activity, rollups, visit statistics and touches.

Every aggregate here is keyed by visitor id and is decomposable, so Spark
combines it map-side before the shuffle and a heavy visitor costs one partial
row per task. Lookups of per-visitor values by visit rows go through
:func:`~visitscore.operators.skew.join_per_key`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import half_up_ratio
from .hits import hit_count, hit_structs
from .skew import join_per_key
from .visits import EventRules, any_hit, product_categories, scan_measures, time_of_day_x100

# --------------------------------------------------------------------------
# Whole-window aggregates of scan rows (no cutoff, no lookback trim)


def visitor_scan_stats(rows: DataFrame, target_shard: str, rules: EventRules = EventRules()) -> DataFrame:
    """One pass over raw scan rows giving the aggregates of :func:`visitor_stats`."""
    return visitor_stats(rows.select("clientId", F.col("date").alias("d_max"), *scan_measures(rules)),
                         target_shard)


def visitor_stats(measured: DataFrame, target_shard: str, flags: Iterable[str] = ()) -> DataFrame:
    """Whole-window aggregates per visitor, from measured rows or the visit table.

    Columns: ``has_hit`` (any hit element); ``has_converted`` (any converting hit);
    ``num_interactions`` (hits with a known interaction flag); ``active`` (any row
    dated on or after ``target_shard``); and the named 0/1 ``flags``.
    """
    return measured.groupBy("clientId").agg(
        F.max("has_hit").alias("has_hit"), F.max("has_converted").alias("has_converted"),
        F.sum("num_interactions").alias("num_interactions"),
        F.max(F.col("d_max") >= F.lit(target_shard)).alias("active"),
        *[F.max(f"flag_{name}").alias(name) for name in flags])


def conversion_label(stats: DataFrame) -> DataFrame:
    """Visitors with at least one hit, labelled 1 when any hit has a transaction id."""
    return stats.where(F.col("has_hit")).select("clientId", "has_converted")


def interaction_count(stats: DataFrame) -> DataFrame:
    """Hits with a true or false interaction flag, over the whole scan window."""
    return stats.where(F.col("num_interactions") > 0).select("clientId", "num_interactions")


def active_clients(rows: DataFrame, first_shard: str, last_shard: str) -> DataFrame:
    """Distinct visitor ids seen in the target window's shards."""
    return (rows.where(F.col("date").between(first_shard, last_shard))
            .select("clientId").distinct())


def played_video(hit: Column) -> Column:
    return (F.lower(hit["eventCategory"]) == "youtube") & (hit["eventAction"] == "play")


def custom_event_flags(rows: DataFrame, flags: dict[str, Column] | None = None,
                       label_of: dict[str, list[str]] | None = None) -> DataFrame:
    """Per visitor with hits, 0/1 flags for user-defined hit predicates.

    ``flags`` maps a name to a predicate over a hit struct ``h`` with the
    fields of :data:`~visitscore.operators.hits.HIT_LEAVES`; ``label_of`` maps
    a label name to the flags it ORs. The defaults mark video plays, payment
    pages and purchases.
    """
    if flags is None:
        flags = {
            "played_video": played_video,
            "reached_payment": lambda h: F.lower(h["pagePath"]).contains("/buy/processpayu"),
            "purchased": lambda h: h["transactionId"].isNotNull(),
        }
        label_of = {"converted_any": ["purchased", "reached_payment"]}
    label_of = label_of or {}
    hits = hit_structs("eventCategory", "eventAction", "pagePath", "transactionId")
    aggs = [F.max(any_hit(hits, pred)).alias(name) for name, pred in flags.items()]
    out = (rows.where(hit_count() > 0).groupBy("clientId").agg(*aggs))
    for label, parts in label_of.items():
        out = out.withColumn(label, F.greatest(*[F.col(p) for p in parts]))
    return out


def _contains(tag: str):
    return lambda c: c.contains(tag)


PRODUCT_TAGS = {"fresh_food": "Fresh Food", "breakfast": "Breakfast", "pet_supplies": "Pet Supplies"}


def keyword_flags(rows: DataFrame, tags: dict[str, str] | None = None) -> DataFrame:
    """Per visitor, 0/1 flags for product category tags seen in any hit's products."""
    if tags is None:
        tags = PRODUCT_TAGS
    aggs = [F.max(any_hit(product_categories(), _contains(tag))).alias(name) for name, tag in tags.items()]
    return rows.groupBy("clientId").agg(*aggs)


# --------------------------------------------------------------------------
# Rollups of retained sessions


def lookback_bounds(sessions: DataFrame, lookback_seconds: int) -> DataFrame:
    """Last pre-conversion visit and the lookback threshold before it."""
    return (sessions.groupBy("clientId").agg(F.max("visitId").alias("last_visitId"))
            .withColumn("visitId_threshold", F.col("last_visitId") - F.lit(lookback_seconds)))


LATEST_FIELDS = [
    "channelGrouping", "totals_newVisits", "device_browser", "device_operatingSystem",
    "device_isMobile", "device_deviceCategory", "geoNetwork_region", "geoNetwork_latitude",
    "geoNetwork_longitude", "sessionQualityDim", "trafficSource_isTrueDirect",
]


def retained_rollup(sessions: DataFrame, bounds: DataFrame,
                    hot: list | None = None) -> DataFrame:
    """Sessions after the visitor's threshold, rolled up with the latest visit's values."""
    kept = (join_per_key(sessions, bounds, "clientId", hot=hot)
            .where(F.col("visitId") > F.col("visitId_threshold")))
    n = F.count(F.lit(1))
    return kept.groupBy("clientId").agg(
        n.alias("count_session"),
        F.sum("count_hit").alias("count_hit"),
        F.sum("session_time_span").alias("historic_session"),
        F.sum("session_time_span_page").alias("historic_session_page"),
        F.max_by("session_time_span", "visitId").alias("current_session"),
        (F.sum("session_time_span") / n).alias("avg_session_time"),
        (F.sum("session_time_span_page") / n).alias("avg_session_time_page"),
        (F.sum("single_page") / n).alias("single_page_rate"),
        (F.sum("bounce") / n).alias("session_bounce_rate"),
        F.max("youtube").alias("youtube"),
        F.max("last_visitId").alias("last_visitId"),
        F.max("visitId_threshold").alias("visitId_threshold"),
        F.max_by(F.struct(*LATEST_FIELDS), "visitId").alias("latest"),
    )


USER_ROLLUP_COLUMNS = [
    "clientId", "count_session", "count_hit", "historic_session", "historic_session_page",
    "current_session", "avg_session_time", "avg_session_time_page", "single_page_rate",
    "session_bounce_rate", "youtube", "last_visitId", "visitId_threshold",
]


def user_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.select(*USER_ROLLUP_COLUMNS)


def latest_attribute_columns() -> list[Column]:
    """Columns of the latest retained visit, read from a rollup's ``latest`` struct."""
    latest = F.col("latest")
    return [
        *[latest[f].alias(f) for f in (
            "channelGrouping", "totals_newVisits", "device_browser", "device_operatingSystem",
            "device_isMobile", "device_deviceCategory", "geoNetwork_region")],
        F.expr("try_cast(latest.geoNetwork_latitude AS double)").alias("geoNetwork_latitude"),
        F.expr("try_cast(latest.geoNetwork_longitude AS double)").alias("geoNetwork_longitude"),
        latest["sessionQualityDim"].alias("sessionQualityDim"),
    ]


def user_latest_attributes(rollup: DataFrame) -> DataFrame:
    """Values of the latest retained visit, NULL kept; coordinates read as numbers."""
    direct = F.col("latest.trafficSource_isTrueDirect")
    return rollup.select(
        "clientId", *latest_attribute_columns(),
        F.when(direct.isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("true_direct_flag"))


def user_sequences(sessions: DataFrame, bounds: DataFrame,
                   hot: list | None = None) -> DataFrame:
    """Per visitor, arrays over retained visits in visitId order.

    The arrays hold one element per retained visit, so a visitor's row grows
    with that visitor's visits; the partial lists are still combined map-side.
    """
    kept = (join_per_key(sessions, bounds, "clientId", hot=hot)
            .where(F.col("visitId") > F.col("visitId_threshold")))
    ordered = F.array_sort(F.collect_list(
        F.struct("visitId", "session_time_span", "trafficSource_keyword")))
    return (kept.groupBy("clientId").agg(ordered.alias("v"))
            .select("clientId", F.col("v.visitId").alias("visit_ids"),
                    F.col("v.session_time_span").alias("session_spans"),
                    F.col("v.trafficSource_keyword").alias("keywords")))


# --------------------------------------------------------------------------
# Visit statistics over raw rows between the threshold and the last visit


def _time_of_day(vst: Column) -> Column:
    return (time_of_day_x100(vst) / F.lit(100.0)).cast("double")


VISIT_STATS_COLUMNS = [
    "clientId", "earliest_visit_number", "latest_visit_number", "earliest_visit_id",
    "latest_visit_id", "days_since_first_visit", "visits_per_day", "time_earliest_visit",
    "time_latest_visit", "avg_visit_time", "bounce_rate",
]


def visit_stats(visits: DataFrame, bounds: DataFrame, hot: list | None = None,
                sums: Iterable[str] = ()) -> DataFrame:
    """Visit frequency, time of day and bounce rate over visits in range.

    ``visits`` is the :func:`~visitscore.operators.visits.visit_table`; ``bounds`` holds ``visitId_threshold``
    and ``last_visitId`` per visitor. The range is inclusive at both ends.
    Also returns ``d_max``, the earliest and latest ``touch`` structs, and the
    named ``sums`` as ``sum_<name>``, 0 where nothing was to add.
    """
    inrange = (join_per_key(visits, bounds.select("clientId", "visitId_threshold", "last_visitId"),
                            "clientId", hot=hot)
               .where(F.col("visitId").between(F.col("visitId_threshold"), F.col("last_visitId"))))
    agg = inrange.groupBy("clientId").agg(
        F.min("vn_min").alias("earliest_visit_number"),
        F.max("vn_max").alias("latest_visit_number"),
        F.min("visitId").alias("earliest_visit_id"),
        F.max("visitId").alias("latest_visit_id"),
        F.min("d_min").alias("d_min"), F.max("d_max").alias("d_max"),
        F.sum("n").alias("n"),
        F.min("vst_min").alias("vst_min"), F.max("vst_max").alias("vst_max"),
        F.sum("tod_sum").alias("tod_sum"), F.sum("tod_n").alias("tod_n"),
        F.sum("bounces").alias("bounces"),
        F.count(F.lit(1)).alias("n_visits"),
        F.min_by("touch", "visitId").alias("earliest_touch"),
        F.max_by("touch", "visitId").alias("latest_touch"),
        *[F.coalesce(F.sum(f"sum_{name}"), F.lit(0).cast("long")).alias(f"sum_{name}") for name in sums],
    )
    days = F.datediff(F.to_date("d_max", "yyyyMMdd"), F.to_date("d_min", "yyyyMMdd")).cast("long")
    avg_tod = F.when(F.col("tod_n") > 0, F.floor(
        (F.col("tod_sum") * 2 + F.col("tod_n") * 100) / (F.col("tod_n") * 200)).cast("double"))
    return agg.select(
        "clientId", "earliest_visit_number", "latest_visit_number", "earliest_visit_id",
        "latest_visit_id", days.alias("days_since_first_visit"),
        (F.col("n") / (days + 1)).cast("double").alias("visits_per_day"),
        _time_of_day(F.col("vst_min")).alias("time_earliest_visit"),
        _time_of_day(F.col("vst_max")).alias("time_latest_visit"),
        avg_tod.alias("avg_visit_time"),
        half_up_ratio(F.col("bounces"), F.col("n_visits"), 2).alias("bounce_rate"),
        "d_max", "earliest_touch", "latest_touch", *[f"sum_{name}" for name in sums],
    )


def visit_number_dates(visits: DataFrame) -> DataFrame:
    """Latest shard date per ``(clientId, visitNumber)``."""
    return (visits.select("clientId", F.inline("numbers"))
            .groupBy("clientId", "visitNumber").agg(F.max("date").alias("d_max")))


def days_since_last_visit(number_dates: DataFrame, vstats: DataFrame,
                          hot: list | None = None) -> DataFrame:
    """Days from the previous visit's date to the latest visit's date, plus 1; 0 if none."""
    latest = vstats.select("clientId", "latest_visit_number", F.col("d_max").alias("d_latest"))
    previous = (join_per_key(number_dates, latest, "clientId", hot=hot)
                .where(F.col("visitNumber") < F.col("latest_visit_number"))
                .groupBy("clientId").agg(F.max("d_max").alias("d_prev")))
    gap = (F.datediff(F.to_date("d_latest", "yyyyMMdd"), F.to_date("d_prev", "yyyyMMdd")) + 1)
    return (latest.join(previous, "clientId", "left")
            .select("clientId", F.coalesce(gap.cast("long"), F.lit(0).cast("long"))
                    .alias("days_since_last_visit")))


def touch_columns() -> list[Column]:
    """Source, medium, keyword and direct flag (NULL read as false) of both touches."""
    cols = []
    for end in ("earliest", "latest"):
        t = F.col(f"{end}_touch")
        cols += [t["source"].alias(f"{end}_source"), t["medium"].alias(f"{end}_medium"),
                 t["keyword"].alias(f"{end}_keyword"),
                 F.coalesce(t["isTrueDirect"], F.lit(False)).alias(f"{end}_isTrueDirect")]
    return cols


def first_last_touch(vstats: DataFrame) -> DataFrame:
    """:func:`touch_columns` of each visitor."""
    return vstats.select("clientId", *touch_columns())
