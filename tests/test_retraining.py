"""Retraining: sparse weights for very many sources, the monthly schedule, models of several folders."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql import functions as F

from visitscore.operators import training as tr
from visitscore.operators.blocks import sparse_rows
from visitscore.operators.refit import refit
from visitscore.plans import modelling

SOURCES = 150_000


def test_retraining_and_scoring_with_very_many_sources(spark):
    """Made-up visitors, each from a source of their own."""
    visitors = spark.range(0, SOURCES, 1, 8).select(
        F.col("id").cast("string").alias("clientId"), (F.sin("id") > 0.5).cast("int").alias("has_converted"),
        F.sin("id").alias("count_hit"), F.concat(F.lit("source"), F.col("id")).alias("earliest_source"))
    spec = tr.DesignSpec(["count_hit"], [], ["earliest_source"], [], drop_first=False, null_level=True)
    design = tr.fit_design(visitors, spec)
    assert len(design.feature_names()) == SOURCES + 2
    stored = PipelineModel([design, tr.LogisticScorer(weights=str([0.0] * (SOURCES + 3)))])
    warm = modelling.warm_start(stored, visitors, max_iter=2)
    scored = modelling.probabilities(warm, visitors)
    assert tr.weighted_logloss(tr.with_class_weights(scored)[0]) < 0.9 * math.log(2)


def test_refit_reaches_the_optimum(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 4)) * [1, 10, 0.1, 1]
    y = (rng.random(600) < 1 / (1 + np.exp(-x @ [1, 0.1, 5, 0] + 1))).astype(float)
    rows = spark.createDataFrame([(Vectors.dense(v), float(t), float(1 + t)) for v, t in zip(x, y)], ["features", "label", "weight"])
    found = refit(sparse_rows(rows), np.zeros(5))
    a = np.column_stack([x, np.ones(600)])
    gradient = a.T @ ((1 + y) * (1 / (1 + np.exp(-a @ found)) - y))
    assert np.abs(gradient).max() < 0.5 and np.abs(found[:4] - [1, 0.1, 5, 0]).max() < 1.5


def test_scorer_treats_sparse_and_dense_vectors_alike(spark):
    rows = spark.createDataFrame([(1, Vectors.dense([0.0, 2.0, 0.0])), (2, SparseVector(3, {1: 2.0})),
                               (3, SparseVector(3, {}))], ["id", "features"])
    scored = tr.score_with(PipelineModel([tr.LogisticScorer(weights="[5.0, 0.5, -7.0, -2.0]")]), rows, ["id"])
    got = {r.id: r.probability for r in scored.collect()}
    assert got == pytest.approx({1: 1 / (1 + math.e), 2: 1 / (1 + math.e), 3: 1 / (1 + math.e ** 2)})


def test_a_stopped_schedule_goes_on_where_it_was(spark, sf001, tmp_path, monkeypatch):
    days = (dt.date(2026, 3, 1), dt.date(2026, 4, 1), dt.date(2026, 5, 1))
    run, calls = modelling.monthly_run, []

    def stops(spark, base, day, current, first):
        calls.append(day)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return run(spark, base, day, current, first)

    monkeypatch.setattr(modelling, "monthly_run", stops)
    schedule = str(tmp_path / "schedule")
    with pytest.raises(RuntimeError, match="stopped"):
        modelling.monthly_retraining(spark, sf001, schedule, days)
    rows = {r.run_date: r for r in modelling.monthly_retraining(spark, sf001, schedule, days).collect()}
    assert calls == [days[0], days[1], days[1], days[2]]
    assert [rows[d].training for d in days] == ["new", "warm", "warm"]
    first = rows[days[0]]
    assert first.auc == first.first_auc and 0 < first.n_train_positive < first.n_train
    again = {r.run_date: r for r in modelling.monthly_retraining(spark, sf001, schedule, days).collect()}
    assert again == rows and len(calls) == 4
    state = {r.run_date: r for r in modelling.finished_runs(spark, schedule).collect()}
    assert len({state[d].first_path for d in days}) == 1 and len({state[d].current_path for d in days}) == 3
    current = modelling.read_index(spark).where("is_current").collect()
    assert [r.path for r in current] == [state[days[2]].current_path]


def test_months_without_both_classes_train_nothing(spark, monkeypatch):
    def snapshot(spark, base, window):
        bought = 0 if window.target_date.month < 3 else None
        return spark.range(6).select(F.col("id").cast("string").alias("clientId"),
                                     F.lit(bought).cast("int").alias("has_converted"))

    monkeypatch.setattr(modelling.jobs, "training_snapshot", snapshot)
    day = dt.date(2026, 3, 1)
    assert modelling.monthly_run(spark, "", day, None, None) == (day, "none", 6, 0, 6, 0, *[None] * 6)


def test_each_folder_keeps_its_own_model(spark, sf001, odd):
    def weights(base):
        return modelling.train_propensity_model(spark, base)[1].stages[1].coefficients().tolist()

    first, other = weights(sf001), weights(odd)
    assert first != other and weights(sf001) == first
