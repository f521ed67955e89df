"""Runnable jobs: each takes a session and the folder of input tables.

These are the entry points a scheduler calls. They fix the standard
parameters of the production workflow -- the training snapshot dated
2026-02-01 with a 30-day lookback and a 90-day target window, the backtest
snapshot that follows it, the evaluation fortnight of stored scores and the
serving day -- and return a DataFrame. Jobs that store results write under
the session's warehouse folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (AUDIENCE_THRESHOLD, MIN_MAX_SCALED, SCORING_THRESHOLD, STANDARD_SCALED,
                      FeatureWindow)
from ..operators import evaluation as ev
from ..operators import hits as hit_ops
from ..operators import prep
from ..operators import profile as prof
from ..operators import sessions as sess
from ..operators import scoring
from ..operators import visitors as vis
from ..operators.persons import person_map
from ..operators.visits import EventRules
from ..sources.catalog import Catalog
from ..sources.crm import exclude_users
from ..sources.results import positive_probability, results_between
from ..sources.sessions import scan_summary, scan_window
from ..sources.tables import table_path
from .features import FeatureParts, build_feature_table as _build_feature_table

# Standard windows of the workflow.
TRAINING_WINDOW = FeatureWindow(dt.date(2026, 2, 1), lookback_days=30, window_days=90)
RETRAINING_WINDOW = FeatureWindow(dt.date(2026, 3, 3), lookback_days=30, window_days=90)
BACKTEST_WINDOW = FeatureWindow(dt.date(2026, 5, 3), lookback_days=30, window_days=60)
SERVING_DAY = dt.date(2026, 6, 1)
SERVING_WINDOW = FeatureWindow(dt.date(2026, 5, 31), lookback_days=30, window_days=1)
EVALUATION_SCORES = (dt.date(2026, 5, 3), dt.date(2026, 5, 16))
EVALUATION_OUTCOMES = ("20260503", "20260702")
BAND_DAYS = (dt.date(2026, 5, 3), dt.date(2026, 6, 4))  # each has 30 days of sessions after it
TODAY = dt.date(2026, 7, 4)


def _parts(spark: SparkSession, base: str, window: FeatureWindow = TRAINING_WINDOW) -> FeatureParts:
    return FeatureParts(Catalog(spark, base).sessions(), window)


# ---------------------------------------------------------------- scans and hits

def scan_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of the training window's shards with their hit counts."""
    return scan_summary(scan_window(Catalog(spark, base).sessions(), TRAINING_WINDOW))


def flatten_hits_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per hit of the training window's valid rows."""
    return hit_ops.flatten_hits(_parts(spark, base).rows)


def first_conversion_job(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's first payment-page hit in the training window."""
    return hit_ops.first_conversion(_parts(spark, base).rows)


def pre_conversion_hits_job(spark: SparkSession, base: str) -> DataFrame:
    """Interaction hits before each visitor's first payment-page hit."""
    p = _parts(spark, base)
    return hit_ops.pre_conversion_hits(p.rows, hit_ops.first_conversion(p.rows), hot=p.hot_in_rows)


# ---------------------------------------------------------------- visitor features

def conversion_label_job(spark: SparkSession, base: str) -> DataFrame:
    return vis.conversion_label(_parts(spark, base).stats)


def interaction_count_job(spark: SparkSession, base: str) -> DataFrame:
    return vis.interaction_count(_parts(spark, base).stats)


def active_clients_job(spark: SparkSession, base: str) -> DataFrame:
    p = _parts(spark, base)
    return vis.active_clients(p.rows, TRAINING_WINDOW.target_shard, TRAINING_WINDOW.last_shard)


def custom_event_flags_job(spark: SparkSession, base: str) -> DataFrame:
    return vis.custom_event_flags(_parts(spark, base).rows)


def keyword_flags_job(spark: SparkSession, base: str) -> DataFrame:
    return vis.keyword_flags(_parts(spark, base).rows)


def session_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).sessions


def session_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    p = _parts(spark, base)
    pre = hit_ops.pre_conversion_hits(p.rows, hit_ops.first_conversion(p.rows), hot=p.hot_in_rows)
    return sess.session_sequences(pre)


def lookback_bounds_job(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).bounds


def user_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    return vis.user_rollup(_parts(spark, base).rollup)


def user_latest_attributes_job(spark: SparkSession, base: str) -> DataFrame:
    return vis.user_latest_attributes(_parts(spark, base).rollup)


def user_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    p = _parts(spark, base)
    return vis.user_sequences(p.sessions, p.bounds, hot=p.hot)


def visit_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).visit_stats.select(*vis.VISIT_STATS_COLUMNS)


def days_since_last_visit_job(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).days_since_last_visit


def first_last_touch_job(spark: SparkSession, base: str) -> DataFrame:
    return vis.first_last_touch(_parts(spark, base).visit_stats)


def feature_snapshot(spark: SparkSession, base: str,
                     window: FeatureWindow = TRAINING_WINDOW) -> DataFrame:
    """The feature rows of ``window`` (lazy, not stored)."""
    return _parts(spark, base, window).features()


def build_feature_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the training snapshot and store it in the feature table by target date."""
    sessions = Catalog(spark, base).sessions()
    return _build_feature_table(sessions, TRAINING_WINDOW, table_path(spark, "feature_table"),
                                today=TODAY)


def shop_events() -> EventRules:
    """Any page under /buy/ counts as payment and as conversion; adds product and revenue variables."""
    def in_checkout(page: Column) -> Column:
        return F.lower(page).contains("/buy/")

    return EventRules(
        payment_page=in_checkout,
        label=lambda hit: hit["transactionId"].isNotNull() | in_checkout(hit["pagePath"]),
        fields=("eventCategory", "eventAction", "pagePath", "transactionId"),
        flags={"played_video": vis.played_video}, product_tags=vis.PRODUCT_TAGS,
        visit_sums={"time_on_site": F.col("totals.timeOnSite"),
                    "bounces": F.when(F.col("totals.bounces").isNotNull(), 1),
                    "transactionRevenue": F.col("totals.transactionRevenue")})


def custom_feature_table_job(spark: SparkSession, base: str) -> DataFrame:
    """The training snapshot under the shop's own event rules, stored by target date."""
    return _build_feature_table(Catalog(spark, base).sessions(), TRAINING_WINDOW,
                                table_path(spark, "custom_feature_table"), today=TODAY, rules=shop_events())


def person_map_job(spark: SparkSession, base: str) -> DataFrame:
    """Browser ids with their persons and the CRM's exclusions."""
    cat = Catalog(spark, base)
    return person_map(cat.sessions(), cat.excluded_users())


# ---------------------------------------------------------------- snapshots

_SNAPSHOTS: dict = {}


def training_snapshot(spark: SparkSession, base: str,
                      window: FeatureWindow = TRAINING_WINDOW) -> DataFrame:
    """The feature snapshot of ``window``, built once per session and reused.

    The rows are materialized (written to the shared checkpoint folder when
    the session names one), so the many analysis jobs that read the snapshot
    do not rebuild it from the raw sessions.
    """
    from ..sources.tables import materialize

    key = (spark.sparkContext.applicationId, base, window)
    if key not in _SNAPSHOTS:
        _SNAPSHOTS[key] = materialize(feature_snapshot(spark, base, window), "feature-snapshot")
    return _SNAPSHOTS[key]


# ---------------------------------------------------------------- profiling

def _f(spark: SparkSession, base: str) -> DataFrame:
    return training_snapshot(spark, base)


def column_info_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.column_info(_f(spark, base))


def missing_report_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.missing_report(_f(spark, base))


def zero_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.zero_counts(_f(spark, base))


def duplicate_value_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.duplicate_value_counts(_f(spark, base))


def cardinality_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.cardinality(_f(spark, base))


def value_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.value_counts(_f(spark, base))


def describe_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.describe(_f(spark, base))


def distribution_moments_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.distribution_moments(_f(spark, base))


def histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.histogram_report(_f(spark, base))


def class_conditional_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.class_conditional_histogram(_f(spark, base))


def class_conditional_mean_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.class_conditional_mean(_f(spark, base))


def class_balance_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.class_balance(_f(spark, base))


def label_distribution_by_group_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.label_distribution_by_group(_f(spark, base),
                                            ["channelGrouping", "device_deviceCategory"])


def feature_predictability_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.feature_predictability(_f(spark, base))


def cardinality_breakdown_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.cardinality_breakdown(_f(spark, base))


def top_k_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.top_k(_f(spark, base))


def label_correlation_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.label_correlation(_f(spark, base))


def correlation_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.correlation_matrix(_f(spark, base))


def vif_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.vif(_f(spark, base))


def duplicate_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.duplicate_rows(_f(spark, base))


def approx_cardinality_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.approx_cardinality(Catalog(spark, base).sessions())


def approx_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return prof.approx_quantiles(_f(spark, base))


def profile_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Profile the snapshot after saving it and reading it back for later analysis."""
    from ..sources.tables import overwrite_table, read_table

    dest = table_path(spark, "profiled_snapshot")
    overwrite_table(_f(spark, base), dest)
    return prof.profile_table(read_table(spark, dest))


# ---------------------------------------------------------------- stored scores

def _scored(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return ev.scored_outcomes(cat.results(), cat.sessions(), EVALUATION_SCORES,
                              EVALUATION_OUTCOMES)


def _counts(spark: SparkSession, base: str) -> DataFrame:
    return ev.confusion_counts(_scored(spark, base), threshold=SCORING_THRESHOLD)


def apply_threshold_job(spark: SparkSession, base: str) -> DataFrame:
    return (ev.apply_thresholds(_scored(spark, base), {"pred_030": 0.3, "pred_058": 0.58})
            .select("clientId", "label", "score", "pred_030", "pred_058"))


def binary_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.binary_metrics(_counts(spark, base))


def mcc_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.mcc(_counts(spark, base))


def confusion_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.confusion_matrix(_counts(spark, base))


def classification_report_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.classification_report(_counts(spark, base))


def roc_curve_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_curve(_scored(spark, base))


def roc_auc_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, base))


def positive_probability_job(spark: SparkSession, base: str) -> DataFrame:
    return positive_probability(Catalog(spark, base).results())


def _results_of(spark: SparkSession, base: str, day: dt.date) -> DataFrame:
    return Catalog(spark, base).results().where(F.col("prediction_date") == F.lit(day))


def propensity_bands_job(spark: SparkSession, base: str) -> DataFrame:
    """Band the serving day's scores and store them in the staging table for that day."""
    from ..sources.tables import overwrite_partitions, read_partition

    bands = scoring.propensity_bands(_results_of(spark, base, SERVING_DAY))
    dest = table_path(spark, "propensity_bands")
    overwrite_partitions(bands.withColumn("prediction_date", F.lit(SERVING_DAY)), dest,
                         "prediction_date")
    return (read_partition(spark, dest, "prediction_date", SERVING_DAY)
            .select("clientId", "predicted_has_converted"))


def band_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    """What visitors of each band did in the 30 days after every scoring day."""
    cat = Catalog(spark, base)
    return scoring.band_outcomes(results_between(cat.results(), *BAND_DAYS), cat.sessions())


def exclude_users_job(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    bands = scoring.propensity_bands(_results_of(spark, base, SERVING_DAY))
    return exclude_users(bands, cat.excluded_users())


def export_audience_job(spark: SparkSession, base: str) -> DataFrame:
    """Export the serving day's 0/1 audience to a CSV folder named for the day."""
    from ..sources.tables import warehouse_dir

    audience = scoring.audience_labels(_results_of(spark, base, SERVING_DAY), AUDIENCE_THRESHOLD)
    dest = scoring.export_csv(audience, f"{warehouse_dir(spark)}/audience_export", SERVING_DAY)
    return (spark.read.schema("clientId string, predicted_has_converted int")
            .option("header", True).csv(dest))


# ---------------------------------------------------------------- cleaning and encoding

def drop_sparse_columns_job(spark: SparkSession, base: str) -> DataFrame:
    return prep.sparse_columns_report(_f(spark, base))


def impute_mean_job(spark: SparkSession, base: str) -> DataFrame:
    return prep.fit_mean_imputer(_f(spark, base))[1]


def drop_high_cardinality_job(spark: SparkSession, base: str) -> DataFrame:
    return prep.high_cardinality_report(_f(spark, base))


def combine_classes_job(spark: SparkSession, base: str) -> DataFrame:
    return prep.fit_class_combiner(_f(spark, base))[1]


KMEANS_BINS = {"count_session": 2, "count_hit": 2, "totals_newVisits": 3,
               "num_interactions": 3, "avg_visit_time": 3}


def kmeans_bins_job(spark: SparkSession, base: str) -> DataFrame:
    f = _f(spark, base)
    return prep.kmeans_report(f, prep.fit_kmeans_bins(f, KMEANS_BINS))


def quantile_labels_job(spark: SparkSession, base: str) -> DataFrame:
    f = _f(spark, base)
    return f.select("clientId", "count_hit", prep.quantile_labels(f, "count_hit").alias("label"))


def quantile_bucketize_job(spark: SparkSession, base: str) -> DataFrame:
    f = _f(spark, base)
    _, bucket = prep.quantile_buckets(f, "days_since_last_visit")
    return f.select("clientId", "days_since_last_visit", bucket.alias("bucket"))


def drop_high_vif_job(spark: SparkSession, base: str) -> DataFrame:
    v = prof.vif(_f(spark, base))
    return v.select("column_name", "vif", (F.col("vif") > 10).alias("dropped"))


def one_hot_job(spark: SparkSession, base: str) -> DataFrame:
    return prep.level_report(_f(spark, base))


def hash_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Categorical values hashed into a 256-wide sparse vector per visitor."""
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    f = _f(spark, base)
    _, cat = prof.roles(f)
    hashed = FeatureHasher(inputCols=cat, outputCol="hashed", numFeatures=256,
                           categoricalCols=cat).transform(f)
    arr = vector_to_array("hashed")
    return hashed.select("clientId", F.size(F.filter(arr, lambda x: x != 0)).alias("n_nonzero"),
                         arr.alias("features"))


def encode_label_job(spark: SparkSession, base: str) -> DataFrame:
    return prep.encode_label(_f(spark, base))


def standard_scale_job(spark: SparkSession, base: str) -> DataFrame:
    f = _f(spark, base)
    scaler = prep.fit_standard_scaler(f, STANDARD_SCALED)
    return scaler.transform(f.select("clientId", *STANDARD_SCALED))


def min_max_scale_job(spark: SparkSession, base: str) -> DataFrame:
    f = _f(spark, base)
    scaler = prep.fit_min_max_scaler(f, MIN_MAX_SCALED)
    return scaler.transform(f.select("clientId", *MIN_MAX_SCALED))


def nullify_sentinels_job(spark: SparkSession, base: str) -> DataFrame:
    return prep.nullify_sentinels(_f(spark, base))
