"""Hit-level views of session rows.

Hits are read as leaf arrays (``hits.page.pagePath`` and so on) zipped back
into an array of small structs. Spark prunes a nested array to exactly the
leaves referenced this way, whereas exploding ``hits`` itself reads every
field of every hit, product lists included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import PAYMENT_PAGE
from .skew import join_per_key

# Hit fields used by the jobs, with their nested source paths.
HIT_LEAVES = {
    "hitNumber": "hits.hitNumber",
    "time": "hits.time",
    "type": "hits.type",
    "isInteraction": "hits.isInteraction",
    "pagePath": "hits.page.pagePath",
    "eventCategory": "hits.eventInfo.eventCategory",
    "eventAction": "hits.eventInfo.eventAction",
    "transactionId": "hits.transaction.transactionId",
}


def hit_structs(*fields: str) -> Column:
    """Array of structs holding only ``fields`` of each hit (NULL when no hits).

    A NULL hit becomes a struct of NULLs.
    """
    return F.arrays_zip(*[F.col(HIT_LEAVES[f]).alias(f) for f in fields])


def hit_time(visit_start_s: Column, offset_ms: Column) -> Column:
    """Absolute hit instant: visit start (s) plus hit offset (ms), microsecond exact."""
    return F.timestamp_micros(visit_start_s * F.lit(1_000_000) + offset_ms * F.lit(1000))


def is_payment_page(page: Column, pattern: str = PAYMENT_PAGE) -> Column:
    """Case-sensitive substring match on the page path."""
    return page.contains(pattern)


def hit_count() -> Column:
    """Number of hits in a row."""
    return F.greatest(F.coalesce(F.size(F.col(HIT_LEAVES["hitNumber"])), F.lit(0)), F.lit(0))


def row_payment_hit(payment_page: Callable[[Column], Column] = is_payment_page) -> Column:
    """Smallest non-NULL hitNumber of the row's payment-page hits, else NULL."""
    hits = hit_structs("hitNumber", "pagePath")
    pay = F.filter(hits, lambda h: payment_page(h["pagePath"])
                   & h["hitNumber"].isNotNull())
    return F.array_min(F.transform(pay, lambda h: h["hitNumber"]))


def flatten_hits(rows: DataFrame) -> DataFrame:
    """One row per hit with its visit's id columns and an absolute hit time."""
    hits = hit_structs("hitNumber", "time", "type", "isInteraction", "pagePath",
                       "eventCategory", "eventAction", "transactionId")
    return (rows
            .select("clientId", "visitId", "date", "channelGrouping", "visitStartTime",
                    F.transform("hits", lambda hit: hit.isNotNull()).alias("_exists"),
                    hits.alias("_hits"))
            .select("clientId", "visitId", "date", "channelGrouping", "visitStartTime",
                    F.inline(F.filter("_hits", lambda hit, i: F.get("_exists", i))))
            .select("clientId", "visitId", "date", "channelGrouping", "hitNumber",
                    hit_time(F.col("visitStartTime"), F.col("time")).alias("hit_time"),
                    F.col("type").alias("hit_type"), "isInteraction", "pagePath",
                    "eventCategory", "eventAction", "transactionId"))


def first_conversion(rows: DataFrame,
                     payment_page: Callable[[Column], Column] = is_payment_page) -> DataFrame:
    """Per visitor, the smallest ``(visitId, hitNumber)`` among payment-page hits.

    Each row contributes its own smallest payment hit, so the shuffle carries
    one small struct per row and the aggregate combines map-side.
    """
    first = (rows
             .select("clientId", "visitId", row_payment_hit(payment_page).alias("pay_hit"))
             .where(F.col("pay_hit").isNotNull())
             .groupBy("clientId")
             .agg(F.min(F.struct(F.col("visitId"), F.col("pay_hit"))).alias("cut")))
    return first.select("clientId", F.col("cut.visitId").alias("visitId"),
                        F.col("cut.pay_hit").alias("hitNumber"))


def pre_conversion_hits(rows: DataFrame, cutoffs: DataFrame,
                        hot: list | None = None) -> DataFrame:
    """Interaction hits strictly before the visitor's first payment-page hit.

    ``cutoffs`` is :func:`first_conversion`; visitors without one keep every
    interaction hit. The cutoff is attached per row before exploding, so only
    kept hits become rows.
    """
    cut = cutoffs.select("clientId", F.col("visitId").alias("cut_visit"),
                         F.col("hitNumber").alias("cut_hit"))
    joined = join_per_key(rows, cut, "clientId", hot=hot, how="left")
    hits = hit_structs("hitNumber", "time", "type", "isInteraction", "pagePath",
                       "eventCategory", "eventAction")
    visit = F.col("visitId")

    def keep(h):
        before = ((visit < F.col("cut_visit"))
                  | ((visit == F.col("cut_visit")) & (h["hitNumber"] < F.col("cut_hit"))))
        return h["isInteraction"].eqNullSafe(True) & (
            F.col("cut_visit").isNull() | F.coalesce(before, F.lit(False)))

    return (joined
            .select("clientId", "visitId", "date", "visitStartTime",
                    F.inline(F.filter(hits, keep)))
            .select("clientId", "visitId", "date", "visitStartTime", "hitNumber",
                    hit_time(F.col("visitStartTime"), F.col("time")).alias("hit_time"),
                    "pagePath", "eventCategory", "eventAction",
                    F.col("type").alias("hit_type")))
