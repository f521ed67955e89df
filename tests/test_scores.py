"""Evaluation and serving jobs over stored scores against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from visitscore.operators import scoring
from visitscore.plans import jobs
from visitscore.plans import scores_sql as ss

PAIRS = [
    (jobs.apply_threshold_job, ss.APPLY_THRESHOLD_SQL),
    (jobs.binary_metrics_job, ss.BINARY_METRICS_SQL),
    (jobs.mcc_job, ss.MCC_SQL),
    (jobs.confusion_matrix_job, ss.CONFUSION_MATRIX_SQL),
    (jobs.classification_report_job, ss.CLASSIFICATION_REPORT_SQL),
    (jobs.roc_curve_job, ss.ROC_CURVE_SQL),
    (jobs.roc_auc_job, ss.ROC_AUC_SQL),
    (jobs.positive_probability_job, ss.POSITIVE_PROBABILITY_SQL),
    (jobs.propensity_bands_job, ss.PROPENSITY_BANDS_SQL),
    (jobs.exclude_users_job, ss.EXCLUDE_USERS_SQL),
    (jobs.export_audience_job, ss.EXPORT_AUDIENCE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_band_edges(spark):
    # Made-up scores on the band boundaries.
    rows = [("a", 0.2994), ("b", 0.2996), ("c", 0.7), ("d", 0.2995), ("e", 0.29949), ("f", None),
            ("g", -0.1)]
    df = spark.createDataFrame(
        [(cid, 1 if (p or 0) > 0.5 else 0, [(1, p), (0, None if p is None else 1 - p)], None)
         for cid, p in rows],
        "clientId string, predicted_has_converted long, "
        "predicted_has_converted_probs array<struct<label:long,prob:double>>, prediction_date date")
    got = {r.clientId: r.predicted_has_converted for r in scoring.propensity_bands(df).collect()}
    assert got == {"a": "low", "b": "medium", "c": "high", "d": "medium", "e": "low",
                   "f": None, "g": None}


def test_band_settings_are_checked():
    with pytest.raises(ValueError):
        scoring.validate_bands((0.7, 0.3), ("a", "b", "c"))
    with pytest.raises(ValueError):
        scoring.validate_bands((0.3, 0.7), ("a", "b"))
