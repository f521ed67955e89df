"""The visit table: everything that visitor features need, from one pass over the hits.

Raw rows carry all hits of a visit and are by far the largest input. They are
measured once and merged into one small row per visitor and visit.
Every measure can be merged again, so labels, sessions, lookbacks and touches are
all derived from this table and never return to the hits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .hits import hit_count, hit_structs, is_payment_page, row_payment_hit

# Visit fields rolled up as "smallest non-NULL value over the visit's rows".
VISIT_ATTRIBUTES = {
    "channelGrouping": "channelGrouping",
    "trafficSource_source": "trafficSource.source",
    "trafficSource_medium": "trafficSource.medium",
    "trafficSource_keyword": "trafficSource.keyword",
    "trafficSource_isTrueDirect": "trafficSource.isTrueDirect",
    "device_browser": "device.browser",
    "device_operatingSystem": "device.operatingSystem",
    "device_isMobile": "device.isMobile",
    "device_deviceCategory": "device.deviceCategory",
    "geoNetwork_region": "geoNetwork.region",
    "geoNetwork_latitude": "geoNetwork.latitude",
    "geoNetwork_longitude": "geoNetwork.longitude",
}

KEYS = ["clientId", "visitId", "visitNumber"]


@dataclass(frozen=True)
class EventRules:
    """What a shop counts as payment page and conversion, and which extra variables it wants.

    ``payment_page`` tests a page path; behaviour from the first such hit on is left
    out of the features. ``label`` gives true or 1 for a converting hit and false, 0
    or NULL for any other. ``flags`` are 0/1 variables by hit predicate and
    ``product_tags`` by text in a product category, both over the whole scan window.
    ``visit_sums`` are totals over the visits in the lookback. Rules see hits as
    structs of ``fields`` (see :data:`~visitscore.operators.hits.HIT_LEAVES`); only
    those are read.
    """

    payment_page: Callable[[Column], Column] = is_payment_page
    label: Callable[[Column], Column] = lambda hit: hit["transactionId"].isNotNull()
    fields: tuple[str, ...] = ("transactionId",)
    flags: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    product_tags: dict[str, str] = field(default_factory=dict)
    visit_sums: dict[str, Column] = field(default_factory=dict)

    @property
    def added_columns(self) -> list[str]:
        return [*self.flags, *self.product_tags, *self.visit_sums]


def any_hit(hits: Column, predicate: Callable[[Column], Column]) -> Column:
    """1 if ``predicate`` holds for some element of ``hits`` (NULL counts as false), else 0."""
    return F.coalesce(F.exists(hits, lambda h: F.coalesce(predicate(h), F.lit(False))),
                      F.lit(False)).cast("int")


def product_categories() -> Column:
    """Categories of all products in a row's hits; products are an array per hit."""
    products = F.filter(F.col("hits.product"), lambda hit: hit.isNotNull())
    return F.flatten(F.transform(products, lambda hit: hit["v2ProductCategory"]))


def _label(rules: EventRules) -> Column:
    """Largest label of a row's hits; anything but 0 and 1 stops the job."""
    values = F.transform(hit_structs(*rules.fields),
                         lambda hit: F.coalesce(rules.label(hit).cast("double"), F.lit(0.0)))
    wrong = F.exists(values, lambda v: ~v.isin(0.0, 1.0))
    return (F.when(wrong, F.raise_error(F.lit("the label rule must give 0 or 1")).cast("int"))
            .otherwise(F.coalesce(F.array_max(values), F.lit(0.0)).cast("int")))


def scan_measures(rules: EventRules = EventRules()) -> list[Column]:
    """Per row: any hits, the label, and the number of hits with a known interaction flag."""
    known = F.filter(F.col("hits.isInteraction"), lambda flag: flag.isNotNull())
    return [(hit_count() > 0).alias("has_hit"), _label(rules).alias("has_converted"),
            F.greatest(F.coalesce(F.size(known), F.lit(0)), F.lit(0)).cast("long").alias("num_interactions")]


def time_of_day_x100(start: Column) -> Column:
    """UTC hour + minute/60 of an epoch-seconds instant, times 100, rounded half up.

    hour*100 + minute*100/60 = (300*hour + 5*minute) / 3, rounded in integers.
    """
    second = F.pmod(start, F.lit(86400))
    thirds = F.floor(second / 3600) * 300 + F.floor(F.pmod(second, F.lit(3600)) / 60) * 5
    return F.floor((thirds * 2 + 3) / 6).cast("long")


def _touch() -> Column:
    """Orders rows by date, start time, then source, medium, keyword (NULL first) and direct flag."""
    direct = F.col("trafficSource.isTrueDirect")
    return F.struct(
        F.col("date"), F.col("visitStartTime"), F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"), F.col("trafficSource.keyword").alias("keyword"),
        F.coalesce(direct.cast("int"), F.lit(2)).alias("direct_rank"), direct.alias("isTrueDirect"))


def _before(hits: Column, payment: Column) -> Column:
    return F.filter(hits, lambda h: payment.isNull() | F.coalesce(h["hitNumber"] < payment, F.lit(False)))


def measured_rows(rows: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """Raw rows without their hits, but for the few fields of interaction hits before a payment.

    Each row is measured by itself, so windows that overlap can share the result.
    """
    hits = F.filter(hit_structs("hitNumber", "time", "isInteraction", "pagePath", "eventCategory"),
                    lambda h: h["isInteraction"].eqNullSafe(True))
    slim = F.transform(_before(hits, F.col("row_payment")), lambda h: F.struct(
        h["hitNumber"].alias("hitNumber"), h["time"].alias("time"), h["pagePath"].alias("pagePath"),
        F.coalesce(h["eventCategory"] == "youtube", F.lit(False)).alias("youtube")))
    events = hit_structs(*rules.fields)
    return (rows.withColumn("row_payment", row_payment_hit(rules.payment_page))
            .select(*KEYS, "date", "visitStartTime", "row_payment", _touch().alias("touch"),
                    F.col("totals.bounces").alias("bounces"), F.col("totals.newVisits").alias("newVisits"),
                    F.col("totals.sessionQualityDim").alias("quality"),
                    *[F.col(path).alias(name) for name, path in VISIT_ATTRIBUTES.items()],
                    *scan_measures(rules), slim.alias("hits"),
                    *[any_hit(events, rule).alias(f"flag_{name}") for name, rule in rules.flags.items()],
                    *[any_hit(product_categories(), lambda c, tag=tag: c.contains(tag)).alias(f"flag_{name}")
                      for name, tag in rules.product_tags.items()],
                    *[value.cast("long").alias(f"sum_{name}") for name, value in rules.visit_sums.items()]))


def cutting_payments(rows: DataFrame) -> DataFrame:
    """First payments of the visits in which another row may have later hits.

    ``rows`` have a ``row_payment`` and ``hits``. A payment in a row's own hits has cut that
    row already, so only visits exported in several parts are left, and those are few.
    """
    numbers = F.col("hits.hitNumber")
    last = (F.when(F.col("row_payment").isNotNull(), F.col("row_payment") - 1)
            .when(F.exists(numbers, lambda n: n.isNull()), F.lit(2 ** 63 - 1)).otherwise(F.array_max(numbers)))
    return (rows.select("clientId", "visitId", "row_payment", last.alias("last_hit"))
            .where("row_payment is not null or last_hit is not null")
            .groupBy("clientId", "visitId")
            .agg(F.min("row_payment").alias("visit_pay_hit"), F.max("last_hit").alias("last_hit"))
            .where("last_hit >= visit_pay_hit").drop("last_hit"))


def visit_table(rows: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """One row per ``(clientId, visitId)`` of the raw rows, hits merged away.

    A visit that runs past midnight has several rows, and its payment may be in any of
    them, so such payments are found first. This is the second and last read of the rows.
    Measures of hits before the payment are NULL where no such hit is left. ``numbers``
    has the visit's numbers with their dates, ``touch`` its first row by date, start time,
    then source, medium and keyword (NULL first) and direct flag (false, true, NULL).
    """
    payments = cutting_payments(rows.withColumn("row_payment", row_payment_hit(rules.payment_page)))
    return merged_visits(measured_rows(rows, rules), payments, rules)


def merged_visits(measured: DataFrame, payments: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """The visit table of :func:`measured_rows`, with the :func:`cutting_payments` among them.

    Those are stored, so that Spark knows how few they are and leaves the rows where they
    are. Each row's hits are summed up before it moves to the other rows of its visit.
    """
    joined = (measured.join(materialize(payments, "payments"), ["clientId", "visitId"], "left")
              .withColumn("hits", F.when(F.col("visit_pay_hit").isNull(), F.col("hits"))
                          .otherwise(_before(F.col("hits"), F.col("visit_pay_hit")))))
    kept = F.coalesce(F.size("hits") > 0, F.lit(False))
    times = F.transform(F.filter("hits", lambda h: h["time"].isNotNull()),
                        lambda h: F.col("visitStartTime") * 1_000_000 + h["time"] * 1000)
    flags = [f"flag_{name}" for name in [*rules.flags, *rules.product_tags]]
    sums = [f"sum_{name}" for name in rules.visit_sums]
    summed = joined.select(
        *KEYS, "date", "visitStartTime", "row_payment", "has_hit", "has_converted", "num_interactions", "bounces",
        "touch", kept.alias("kept"),
        F.when(kept, F.size(F.filter("hits", lambda h: h["hitNumber"].isNotNull()))).alias("n_numbered"),
        F.array_min(times).alias("t_min"), F.array_max(times).alias("t_max"),
        F.array_min("hits.pagePath").alias("p_min"), F.array_max("hits.pagePath").alias("p_max"),
        F.when(kept, F.array_max("hits.youtube").cast("int")).alias("youtube"),
        *[F.when(kept, F.col(name)).alias(name) for name in ("newVisits", "quality", *VISIT_ATTRIBUTES)],
        *flags, *sums)
    return summed.repartition("clientId", "visitId").groupBy("clientId", "visitId").agg(
        F.count("visitNumber").alias("n"), F.min("visitNumber").alias("vn_min"), F.max("visitNumber").alias("vn_max"),
        F.collect_set(F.struct("visitNumber", "date")).alias("numbers"), F.min("row_payment").alias("visit_pay_hit"),
        F.max("has_hit").alias("has_hit"), F.max("has_converted").alias("has_converted"),
        F.sum("num_interactions").alias("num_interactions"),
        F.min("date").alias("d_min"), F.max("date").alias("d_max"),
        F.min("visitStartTime").alias("vst_min"), F.max("visitStartTime").alias("vst_max"),
        F.sum(time_of_day_x100(F.col("visitStartTime"))).alias("tod_sum"), F.count("visitStartTime").alias("tod_n"),
        F.count("bounces").alias("bounces"), F.min("touch").alias("touch"),
        F.max("kept").alias("kept"), F.sum("n_numbered").alias("n_numbered"),
        F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max"),
        F.min("p_min").alias("p_min"), F.max("p_max").alias("p_max"),
        F.max("youtube").alias("youtube"), F.min("newVisits").alias("newVisits"), F.max("quality").alias("quality"),
        *[F.min(name).alias(name) for name in VISIT_ATTRIBUTES],
        *[F.max(name).alias(name) for name in flags], *[F.sum(name).alias(name) for name in sums])
