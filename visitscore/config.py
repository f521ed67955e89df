"""Job parameters: feature windows, model inputs and serving thresholds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

SECONDS_PER_DAY = 86400


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class FeatureWindow:
    """Time scopes of one feature snapshot.

    ``target_date`` starts the target window of ``window_days`` days; the scan
    also covers ``lookback_days`` before it. Both ends are inclusive, so the
    daily shards read are ``target - lookback`` to ``target + window``.
    """

    target_date: dt.date
    lookback_days: int = 30
    window_days: int = 30

    def __post_init__(self):
        object.__setattr__(self, "target_date", _as_date(self.target_date))
        if self.lookback_days < 0 or self.window_days < 0:
            raise ValueError("lookback_days and window_days must be non-negative")

    @property
    def scan_start(self) -> dt.date:
        return self.target_date - dt.timedelta(days=self.lookback_days)

    @property
    def scan_end(self) -> dt.date:
        return self.target_date + dt.timedelta(days=self.window_days)

    @staticmethod
    def shard(day: dt.date) -> str:
        return day.strftime("%Y%m%d")

    @property
    def first_shard(self) -> str:
        return self.shard(self.scan_start)

    @property
    def last_shard(self) -> str:
        return self.shard(self.scan_end)

    @property
    def target_shard(self) -> str:
        return self.shard(self.target_date)

    @property
    def lookback_seconds(self) -> int:
        return self.lookback_days * SECONDS_PER_DAY

    def clamped(self, today: dt.date) -> "FeatureWindow":
        """Refuse a window starting after ``today``; shorten one ending after it."""
        today = _as_date(today)
        if self.scan_start > today:
            raise ValueError(
                f"window starts on {self.scan_start}, after today ({today})")
        if self.scan_end <= today:
            return self
        return FeatureWindow(self.target_date, self.lookback_days,
                             max(0, (today - self.target_date).days))


# Model inputs of the production propensity model, grouped by transform.
STANDARD_SCALED = [
    "count_session", "count_hit", "totals_newVisits", "bounce_rate",
    "num_interactions", "historic_session", "historic_session_page",
    "avg_session_time", "avg_session_time_page", "visits_per_day",
]
MIN_MAX_SCALED = [
    "sessionQualityDim", "time_earliest_visit", "time_latest_visit", "avg_visit_time",
]
CATEGORICAL_INPUTS = [
    "earliest_source", "earliest_medium", "channelGrouping",
    "device_operatingSystem", "latest_source",
]
RAW_INPUTS = ["earliest_visit_number", "latest_visit_number"]
MODEL_INPUTS = STANDARD_SCALED + MIN_MAX_SCALED + CATEGORICAL_INPUTS + RAW_INPUTS
NUMERIC_MODEL_INPUTS = STANDARD_SCALED + MIN_MAX_SCALED + RAW_INPUTS

LABEL = "has_converted"
ID = "clientId"

# Payment page that ends pre-conversion behaviour (case-sensitive substring).
PAYMENT_PAGE = "/buy/processPayU"

# Serving defaults.
SCORING_THRESHOLD = 0.5
AUDIENCE_THRESHOLD = 0.21
BAND_THRESHOLDS = (0.3, 0.7)
BAND_LABELS = ("low", "medium", "high")
