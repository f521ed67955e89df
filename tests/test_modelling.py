"""Model jobs: optimality, persistence, warm starts and feature selection laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from visitscore.operators import training as tr
from visitscore.plans import jobs, modelling


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


def test_production_model_saves_and_reloads(spark, base):
    name, model = modelling.train_propensity_model(spark, base)
    assert name == "propensity_20260102_20260502_v1"
    f = jobs.training_snapshot(spark, base)
    probs = modelling.probabilities(model, f)
    again = modelling.probabilities(modelling.load_model(spark, name), f)
    joined = probs.join(again.withColumnRenamed("probability", "p2"), ["clientId", "has_converted"])
    assert joined.where(F.abs(F.col("probability") - F.col("p2")) > 1e-12).count() == 0
    weighted, _ = tr.with_class_weights(probs)
    loss = tr.weighted_logloss(weighted)
    assert loss < math.log(2)
    assert probs.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_warm_start_does_not_lose(spark, base):
    _, stored = modelling.train_propensity_model(spark, base)
    f2 = jobs.training_snapshot(spark, base, jobs.RETRAINING_WINDOW)
    before = tr.weighted_logloss(tr.with_class_weights(modelling.probabilities(stored, f2))[0])
    warm = modelling.warm_start(stored, f2)
    after = tr.weighted_logloss(tr.with_class_weights(modelling.probabilities(warm, f2))[0])
    assert after <= before + 1e-12
    assert warm.stages[0].getOrDefault("design") == stored.stages[0].getOrDefault("design")


def test_fit_logistic_is_optimal(spark, base):
    prep = modelling.analysis_rows(spark, base)
    model = tr.fit_logistic_model(prep, C=1.0, penalty="l2")
    rows = prep.rows.select(vector_to_array("features").alias("x"), "label", "weight").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.label for r in rows])
    w = np.array([r.weight for r in rows])
    beta = model.coefficients.toArray()
    z = x @ beta + model.intercept
    p = 1 / (1 + np.exp(-z))
    grad = beta + 1.0 * (x.T @ (w * (p - y)))
    grad_b = float(np.sum(w * (p - y)))
    assert np.max(np.abs(grad)) < 1e-3 * max(1.0, np.max(np.abs(x.T @ (w * y))))
    assert abs(grad_b) < 1e-3 * w.sum()


def test_fit_logistic_needs_few_passes(spark, base):
    prep = modelling.analysis_rows(spark, base)
    spark.sparkContext.setJobGroup("one-fit", "count the jobs of a fit")
    tr.fit_logistic_model(prep)
    spark.sparkContext.setJobGroup("other", "")
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("one-fit")) < 60


def test_select_k_best_matches_numpy(spark, base):
    prep = modelling.analysis_rows(spark, base, weights=None)
    got = {r.feature: r for r in modelling.select_k_best_job(spark, base).collect()}
    rows = prep.rows.select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.label for r in rows])
    for j, name in enumerate(prep.names):
        a, b = x[y == 0, j], x[y == 1, j]
        m = x[:, j].mean()
        ssb = len(a) * (a.mean() - m) ** 2 + len(b) * (b.mean() - m) ** 2
        ssw = ((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()
        if ssw > 1e-12:
            f = ssb / (ssw / (len(x) - 2))
            assert abs(got[name].f_score - f) <= 1e-6 * max(1.0, f)
    assert sum(r.selected for r in got.values()) == 10


def test_tree_importances_sum_to_one(spark, base):
    rows = modelling.select_by_trees_job(spark, base).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in rows)


def test_union_contains_intersection(spark, base):
    inter = {r.feature for r in modelling.features_intersect_job(spark, base).collect()}
    union = {r.feature for r in modelling.features_union_job(spark, base).collect()}
    assert inter <= union


def test_class_weights_balance(spark, base):
    rows = modelling.class_weights_job(spark, base).collect()
    n = sum(r.n_class for r in rows)
    for r in rows:
        assert abs(r.weight * r.n_class - n / 2) < 1e-9


def test_saved_versions_stay_readable(spark, sf001):
    """A reader of one version is not disturbed by later saves, and gets the newest one next time."""
    import datetime as dt

    from visitscore.config import FeatureWindow
    from visitscore.plans import jobs

    f = jobs.training_snapshot(spark, sf001)
    model, _ = modelling.fit_propensity(f)
    window = FeatureWindow(dt.date(2020, 1, 1), 1, 1)
    modelling.register_model(spark, model, window, suffix="a", current=False)
    name = modelling.model_name(window, "a")
    first = modelling.load_model(spark, name)
    expected = {r.clientId: r.probability for r in modelling.probabilities(first, f).collect()}
    modelling.register_model(spark, model, window, suffix="a", current=False)
    assert {r.clientId: r.probability for r in modelling.probabilities(first, f).collect()} == expected
    rows = modelling.read_index(spark).where(F.col("model_name") == name).collect()
    assert len(rows) == 1 and not rows[0].is_current
