"""Feature snapshot: nested daily sessions -> one row per active visitor.

Raw rows are read twice: once for payments, once for the visit table, which is
stored. Label, sessions, lookback, rollups, visit statistics and touches all come
from that small table. Lookups of per-visitor values by visit rows split off the
heaviest visitors (a bounded broadcast) from the shuffle join, so a crawler id does
not land in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FeatureWindow
from ..operators import sessions as sess
from ..operators import visitors as vis
from ..operators.skew import SkewPolicy, hot_keys
from ..operators.visits import EventRules, cutting_payments, measured_rows, merged_visits, visit_table
from ..sources.sessions import scan_window, shards_between, valid_clients
from ..sources.tables import materialize, overwrite_partitions, read_partition

FEATURE_COLUMNS = [
    "clientId", "channelGrouping", "device_browser", "device_operatingSystem",
    "device_deviceCategory", "geoNetwork_region", "earliest_source", "latest_source",
    "earliest_medium", "latest_medium", "earliest_keyword", "latest_keyword",
    "count_session", "count_hit", "totals_newVisits", "historic_session",
    "historic_session_page", "current_session", "sessionQualityDim", "last_visitId",
    "latest_visit_id", "visitId_threshold", "earliest_visit_id", "earliest_visit_number",
    "latest_visit_number", "days_since_last_visit", "days_since_first_visit",
    "num_interactions", "geoNetwork_latitude", "geoNetwork_longitude", "avg_session_time",
    "avg_session_time_page", "single_page_rate", "time_earliest_visit", "time_latest_visit",
    "avg_visit_time", "visits_per_day", "bounce_rate", "device_isMobile",
    "earliest_isTrueDirect", "latest_isTrueDirect", "youtube", "has_converted", "target_date",
]


def shared_measures(sessions: DataFrame, windows: list[FeatureWindow]) -> DataFrame:
    """The rows that several windows read, measured once and stored in the order of their dates.

    A window then reads only the files of its own days, and no hits but the few that count.
    """
    rows = valid_clients(shards_between(sessions, min(w.first_shard for w in windows), max(w.last_shard for w in windows)))
    partitions = 4 * sessions.sparkSession.sparkContext.defaultParallelism
    return materialize(measured_rows(rows).repartitionByRange(partitions, "date", "clientId"), "measured-rows")


def features_of_measures(measured: DataFrame, window: FeatureWindow) -> DataFrame:
    """The snapshot of ``window`` from :func:`shared_measures`.

    A snapshot has visitors of the target window only. If that is much shorter than the
    lookback, the visits of all others are left out from the start.
    """
    own = scan_window(measured, window)
    if window.window_days < window.lookback_days // 2:
        active = own.where(F.col("date") >= window.target_shard).select("clientId").distinct()
        own = own.join(active, "clientId", "left_semi")
    parts = FeatureParts(own, window)
    parts.visits = materialize(merged_visits(own, cutting_payments(own)), "visits")
    return parts.features()


class FeatureParts:
    """The intermediate tables of one feature snapshot, built on first use.

    Each attribute is a DataFrame; the individual feature jobs read the part
    they need, and :meth:`features` joins them into the snapshot.
    """

    def __init__(self, sessions: DataFrame, window: FeatureWindow,
                 policy: SkewPolicy | None = None, rules: EventRules = EventRules()):
        self.window = window
        self.rules = rules
        self.policy = policy or SkewPolicy.from_session(sessions.sparkSession)
        self.scan = scan_window(sessions, window)
        self.rows = valid_clients(self.scan)

    @cached_property
    def stats(self) -> DataFrame:
        return vis.visitor_scan_stats(self.rows, self.window.target_shard, self.rules)

    @cached_property
    def visits(self) -> DataFrame:
        """The stored visit table; all parts below read it instead of the raw rows."""
        return materialize(visit_table(self.rows, self.rules), "visits")

    @cached_property
    def hot(self) -> list:
        """Visitors with so many visits that lookups treat them apart."""
        return hot_keys(self.visits, "clientId", self.policy)

    @cached_property
    def hot_in_rows(self) -> list:
        """Like ``hot``, counted in raw rows, for jobs that join those."""
        return hot_keys(self.rows, "clientId", self.policy)

    @cached_property
    def sessions(self) -> DataFrame:
        return sess.session_summary(self.visits, hot=self.hot)

    @cached_property
    def bounds(self) -> DataFrame:
        return vis.lookback_bounds(self.sessions, self.window.lookback_seconds)

    @cached_property
    def rollup(self) -> DataFrame:
        """Stored, like the visit statistics: several parts below join it in one task otherwise."""
        return materialize(vis.retained_rollup(self.sessions, self.bounds, hot=self.hot), "visitor-rollup")

    @cached_property
    def visit_stats(self) -> DataFrame:
        sums = self.rules.visit_sums
        return materialize(vis.visit_stats(
            self.visits, self.rollup.select("clientId", "visitId_threshold", "last_visitId"),
            hot=self.hot, sums=sums), "visit-stats")

    @cached_property
    def days_since_last_visit(self) -> DataFrame:
        return vis.days_since_last_visit(vis.visit_number_dates(self.visits), self.visit_stats, hot=self.hot)

    def features(self) -> DataFrame:
        """The snapshot: 44 columns, then those that the event rules add."""
        flags = [*self.rules.flags, *self.rules.product_tags]
        active = (vis.visitor_stats(self.visits, self.window.target_shard, flags)
                  .where(F.col("active") & F.col("has_hit")).drop("active", "has_hit"))
        user = self.rollup.select(*vis.USER_ROLLUP_COLUMNS, *vis.latest_attribute_columns())
        vstats = self.visit_stats.select("*", *vis.touch_columns()).drop("d_max", "earliest_touch", "latest_touch")
        joined = (active
                  .join(user, "clientId")
                  .join(vstats, "clientId", "left")
                  .join(self.days_since_last_visit, "clientId", "left"))
        return joined.select(*[
            F.when(F.col(c) > 0, F.col(c)).alias(c) if c == "num_interactions"
            else F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
            if c == "days_since_last_visit"
            else F.lit(self.window.target_date).cast("date").alias(c) if c == "target_date"
            else F.col(c)
            for c in FEATURE_COLUMNS], *flags,
            *[F.coalesce(f"sum_{name}", F.lit(0).cast("long")).alias(name) for name in self.rules.visit_sums])


def build_features(sessions: DataFrame, window: FeatureWindow, policy: SkewPolicy | None = None,
                   rules: EventRules = EventRules()) -> DataFrame:
    """The feature snapshot for ``window`` (not written)."""
    return FeatureParts(sessions, window, policy, rules).features()


def build_feature_table(sessions: DataFrame, window: FeatureWindow, dest: str,
                        today: dt.date | None = None,
                        policy: SkewPolicy | None = None,
                        rules: EventRules = EventRules()) -> DataFrame:
    """Build the snapshot and store it under ``dest`` partitioned by target_date.

    A window starting after ``today`` is refused and one ending after it is
    shortened. Only partition ``target_date = T`` is replaced, so reruns of a
    date leave the other dates alone. Returns the stored rows of ``T``.
    """
    today = today or dt.date.today()
    window = window.clamped(today)
    rows = build_features(sessions, window, policy, rules)
    overwrite_partitions(rows, dest, "target_date")
    return (read_partition(sessions.sparkSession, dest, "target_date", window.target_date)
            .select(rows.columns))
