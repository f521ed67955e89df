"""From the raw feature snapshot to one model-ready numeric vector per visitor.

All choices (dropped columns, means, classes, bins, levels) are made once on a
training snapshot and kept, so later snapshots get vectors with the same places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ID, LABEL
from ..operators import prep
from ..operators.profile import roles, vif
from .jobs import KMEANS_BINS, training_snapshot

BOOKKEEPING = ("target_date", "youtube", "last_visitId", "latest_visit_id", "visitId_threshold", "earliest_visit_id")
REDUNDANT = ("device_browser", "device_deviceCategory", "device_isMobile", "latest_medium", "earliest_isTrueDirect",
             "latest_isTrueDirect", "geoNetwork_latitude", "geoNetwork_longitude", "days_since_last_visit")
MAX_VIF = 10


@dataclass(frozen=True)
class FittedDesign:
    """The steps fitted on a training snapshot, and the features that they lead to."""

    imputer: prep.MeanImputer
    combiner: prep.ClassCombiner
    bins: prep.KMeansBins
    numeric: list[str]
    indicators: dict[str, tuple[str, str]]  # feature name -> column and level

    @property
    def feature_names(self) -> list[str]:
        return [*self.numeric, *self.indicators]

    def transform(self, df: DataFrame) -> DataFrame:
        """``clientId``, label, ``feature_names`` and ``features`` of each row.

        Unseen classes count as 'Other'. A missing number is NaN where the training
        rows had none missing and so gave no mean.
        """
        clean = self.bins.transform(self.combiner.transform(self.imputer.transform(prep.nullify_sentinels(df))))
        numbers = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in self.numeric]
        flags = [(F.col(c) == level).cast("double") for c, level in self.indicators.values()]
        return clean.select(ID, LABEL, F.array(*[F.lit(n) for n in self.feature_names]).cast("array<string>")
                            .alias("feature_names"), F.array(*numbers, *flags).cast("array<double>").alias("features"))


def fit_design(df: DataFrame) -> FittedDesign:
    """Fit every cleaning step on the result of the one before; the label takes part in none."""
    rows = prep.nullify_sentinels(df).drop(LABEL, *BOOKKEEPING)
    rows = prep.drop_flagged(rows, prep.sparse_columns_report(rows))
    imputer, _ = prep.fit_mean_imputer(rows)
    rows = imputer.transform(rows)
    rows = prep.drop_flagged(rows, prep.high_cardinality_report(rows))
    combiner, _ = prep.fit_class_combiner(rows)
    rows = combiner.transform(rows).drop(*REDUNDANT)
    bins = prep.fit_kmeans_bins(rows, {c: k for c, k in KMEANS_BINS.items() if c in rows.columns})
    rows = bins.transform(rows)
    # A column of zeros has no factor (NaN) and stays.
    rows = rows.drop(*[r.column_name for r in vif(rows).collect() if r.vif > MAX_VIF])
    numeric, categorical = roles(rows)
    levels, _ = prep.fit_one_hot(rows, categorical)
    indicators = dict(sorted(zip(levels.names(), levels.kept())))
    kept = {c: v for c, v in combiner.keep.items() if c in categorical}
    return FittedDesign(imputer, prep.ClassCombiner(kept, combiner.other),
                        bins, sorted(numeric), indicators)


def design_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    """The training snapshot as vectors, by the steps fitted on it."""
    snapshot = training_snapshot(spark, base)
    return fit_design(snapshot).transform(snapshot)
