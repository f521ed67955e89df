"""Training, selection, tuning, serving and backtesting jobs.

Models are :class:`~pyspark.ml.PipelineModel` objects (fitted design plus
logistic weights) saved under the warehouse's ``models`` folder with names
built from the training window and a suffix; a small index table records
every saved model and which one is current.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import uuid
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import AUDIENCE_THRESHOLD, LABEL, SCORING_THRESHOLD, FeatureWindow
from ..operators import evaluation as ev
from ..operators import sampling as smp
from ..operators import selection as sel
from ..operators import training as tr
from ..operators.blocks import sparse_rows, spread
from ..operators.forest import tree_importances
from ..operators.margins import fit_support_vectors
from ..operators.paths import Path, fit_paths, holdout_counts
from ..operators.refit import refit
from ..sources.tables import (materialize, overwrite_partitions, read_partition, table_path, warehouse_dir)
from . import jobs

PRODUCTION = tr.DesignSpec(drop_first=False, null_level=True)
ANALYSIS = tr.DesignSpec(drop_first=True, null_level=False)


# ------------------------------------------------------------------ model registry

def model_name(window: FeatureWindow, suffix: str = "v1") -> str:
    return f"propensity_{window.first_shard}_{window.last_shard}_{suffix}"


INDEX_SCHEMA = ("model_name string, train_start date, train_end date, is_current boolean, "
                "saved_at timestamp, path string")


def read_versions(spark: SparkSession) -> DataFrame:
    """One row per save, oldest versions included; ``is_current`` as it was saved."""
    try:
        return spark.read.schema(INDEX_SCHEMA).parquet(table_path(spark, "model_index"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INDEX_SCHEMA)


def read_index(spark: SparkSession) -> DataFrame:
    """The newest version of every model; the one saved last as current is current."""
    newest = Window.partitionBy("model_name").orderBy(F.col("saved_at").desc(), "path")
    versions = read_versions(spark)
    serving = versions.where("is_current").agg(F.max("saved_at").alias("_serving"))
    return (versions.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
            .join(F.broadcast(serving), how="left")
            .withColumn("is_current", F.col("is_current") & (F.col("saved_at") == F.col("_serving")))
            .drop("_n", "_serving"))


def register_model(spark: SparkSession, model: PipelineModel, window: FeatureWindow,
                   suffix: str = "v1", current: bool = True) -> str:
    """Save a new version under a path of its own, add it to the model index, and return the path.

    Readers find a version only once it is complete, and versions that they are
    reading stay as they are.
    """
    name = model_name(window, suffix)
    path = f"{warehouse_dir(spark)}/models/{name}/{uuid.uuid4().hex}"
    model.save(path)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(name, window.scan_start, window.scan_end, current, now, path)], INDEX_SCHEMA)
     .coalesce(1).write.mode("append").parquet(table_path(spark, "model_index")))
    return path


def load_model(spark: SparkSession, name: str) -> PipelineModel:
    """The newest version of a model."""
    found = read_index(spark).where(F.col("model_name") == name).first()
    if found is None:
        raise ValueError(f"no model named {name}")
    return PipelineModel.load(found.path)


def current_model_name(spark: SparkSession) -> str | None:
    rows = read_index(spark).where("is_current").collect()
    return rows[0].model_name if rows else None


# ------------------------------------------------------------------ production model

def fit_propensity(train: DataFrame, spec: tr.DesignSpec = PRODUCTION, max_iter: int = 50):
    """Balanced, unpenalised logistic model on one snapshot; returns (pipeline, prepared)."""
    prep = tr.prepare(train, spec)
    est = tr.logistic(C=None, max_iter=max_iter, tol=1e-9, total_weight=prep.total_weight)
    est.setStandardization(True)
    lr = est.fit(prep.rows)
    return PipelineModel(stages=[prep.design, tr.scorer_from(lr)]), prep


def probabilities(model: PipelineModel, df: DataFrame, keep=("clientId", LABEL)) -> DataFrame:
    return tr.score_with(model, df, list(keep))


_TRAINED: dict = {}


def train_propensity_model(spark: SparkSession, base: str) -> tuple[str, PipelineModel]:
    """Train on the training snapshot, save, index, and reload the saved model.

    Models of different input folders share a name but not a version, and each call gets
    the version that was trained on its own folder.
    """
    key = (spark.sparkContext.applicationId, warehouse_dir(spark), base)
    if key not in _TRAINED:
        model, _ = fit_propensity(jobs.training_snapshot(spark, base))
        _TRAINED[key] = register_model(spark, model, jobs.TRAINING_WINDOW)
    return model_name(jobs.TRAINING_WINDOW), PipelineModel.load(_TRAINED[key])


def train_propensity_model_job(spark: SparkSession, base: str) -> DataFrame:
    _, model = train_propensity_model(spark, base)
    return probabilities(model, jobs.training_snapshot(spark, base))


def warm_start(model: PipelineModel, newer: DataFrame, max_iter: int = 50) -> PipelineModel:
    """Refit only the weights on ``newer`` rows, from the stored weights, transforms frozen."""
    design, scorer = model.stages
    prep = tr.prepare(newer, tr.DesignSpec(), design=design)
    rows = spread(sparse_rows(prep.rows))
    weights = refit(rows, scorer.coefficients(), max_iter)
    rows.unpersist()
    return PipelineModel(stages=[design, tr.LogisticScorer(weights=json.dumps(weights.tolist()))])


def warm_start_retrain(spark: SparkSession, base: str, new_model: bool = False):
    _, stored = train_propensity_model(spark, base)
    f2 = jobs.training_snapshot(spark, base, jobs.RETRAINING_WINDOW)
    model = fit_propensity(f2)[0] if new_model else warm_start(stored, f2)
    register_model(spark, model, jobs.RETRAINING_WINDOW)
    return model, f2


def warm_start_retrain_job(spark: SparkSession, base: str) -> DataFrame:
    model, f2 = warm_start_retrain(spark, base)
    return probabilities(model, f2)


def save_load_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Index of the models saved for serving, after one training and one retraining."""
    warm_start_retrain(spark, base)
    served = read_versions(spark).where("is_current").select("model_name").distinct()
    return read_index(spark).join(served, "model_name", "left_semi").drop("path")


# ------------------------------------------------------------------ monthly schedule

RUN_DATES = tuple(dt.date(2026, month, 1) for month in (3, 4, 5, 6))
RUN_SCHEMA = ("run_date date, training string, n_train bigint, n_train_positive bigint, n_scored bigint, "
              "n_scored_positive bigint, precision double, recall double, auc double, first_auc double, "
              "current_path string, first_path string")


def finished_runs(spark: SparkSession, schedule: str) -> DataFrame:
    """The runs that a schedule has completed, with the models that each one left."""
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(f"{schedule}/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUN_SCHEMA)


def _class_counts(features: DataFrame) -> tuple[int, int]:
    """Rows, and converters among them."""
    return tuple(features.agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).first())


def _quality(model_path: str | None, features: DataFrame) -> tuple[float | None, float | None, float | None]:
    """Precision and recall above one half, and the area under the ROC curve."""
    if model_path is None:
        return None, None, None
    scored = materialize(probabilities(PipelineModel.load(model_path), features), "monthly-scores")
    m = ev.metric_columns()
    counts = ev.confusion_counts(scored, LABEL, score="probability", threshold=SCORING_THRESHOLD)
    return (*counts.select(m["precision"], m["recall"]).first(), ev.roc_auc(scored, LABEL, "probability").first()[0])


def monthly_run(spark: SparkSession, base: str, day: dt.date, current: str | None, first: str | None) -> tuple:
    """Train on the month before ``day``, then measure the current model on the month after it.

    The model at ``current`` is trained further; without one a new model is trained. A month
    without converters, or with nothing else, trains nothing.
    """
    window = FeatureWindow(day - dt.timedelta(days=31), lookback_days=30, window_days=30)
    with ThreadPool(2) as pool:
        train, scored = pool.map(lambda w: jobs.training_snapshot(spark, base, w), [
            window, FeatureWindow(day, lookback_days=30, window_days=29)])
    rows, positive = _class_counts(train)
    training = "none" if positive in (0, rows) else "warm" if current else "new"
    if training != "none":
        model = warm_start(PipelineModel.load(current), train) if current else fit_propensity(train)[0]
        current = register_model(spark, model, window, suffix="monthly")
        first = first or current
    precision, recall, auc = _quality(current, scored)
    first_auc = auc if first == current else _quality(first, scored)[2]
    return (day, training, rows, positive, *_class_counts(scored), precision, recall, auc, first_auc, current, first)


def monthly_retraining(spark: SparkSession, base: str, schedule: str,
                       days: tuple[dt.date, ...] = RUN_DATES) -> DataFrame:
    """Run the monthly schedule up to the last of ``days`` and return all of its runs.

    ``schedule`` is a folder with the state of one schedule: every finished run stores its
    figures and the models that it leaves to the next. A call goes on after the last
    finished run, so a schedule that was stopped halfway ends like one that was not.
    """
    done = {r.run_date: r for r in finished_runs(spark, schedule).collect()}
    current = first = None
    for day in sorted(days):
        if day not in done:
            run = monthly_run(spark, base, day, current, first)
            row = spark.createDataFrame([run], RUN_SCHEMA)
            row.coalesce(1).write.mode("overwrite").parquet(f"{schedule}/run-{day}")
            current, first = run[-2:]
        else:
            current, first = done[day].current_path, done[day].first_path
    return finished_runs(spark, schedule).drop("current_path", "first_path")


def monthly_retraining_job(spark: SparkSession, base: str) -> DataFrame:
    """Four monthly runs, in a schedule of this application and input folder."""
    own = hashlib.sha256(f"{spark.sparkContext.applicationId} {base}".encode()).hexdigest()[:16]
    return monthly_retraining(spark, base, table_path(spark, f"monthly_retraining/{own}"))


# ------------------------------------------------------------------ scoring and serving

def prediction_rows(model: PipelineModel, features: DataFrame, day: dt.date,
                    threshold: float = SCORING_THRESHOLD, label: str = LABEL) -> DataFrame:
    """Stored score format: predicted label, (label, prob) pairs per class, prediction date."""
    p = F.col("probability")
    return (probabilities(model, features, keep=("clientId",))
            .select("clientId",
                    F.when(p > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).alias(f"predicted_{label}"),
                    F.array(F.struct(F.lit(1).alias("label"), p.alias("prob")),
                            F.struct(F.lit(0).alias("label"), (F.lit(1.0) - p).alias("prob")))
                    .alias(f"predicted_{label}_probs"),
                    F.lit(day).cast("date").alias("prediction_date")))


def score_snapshot(spark: SparkSession, base: str, window: FeatureWindow,
                   results_table: str = "propensity_results_scored") -> DataFrame:
    _, model = train_propensity_model(spark, base)
    feats = jobs.training_snapshot(spark, base, window)
    rows = prediction_rows(model, feats, window.target_date)
    dest = table_path(spark, results_table)
    overwrite_partitions(rows, dest, "prediction_date")
    return read_partition(spark, dest, "prediction_date", window.target_date).select(
        "clientId", "predicted_has_converted", "predicted_has_converted_probs", "prediction_date")


def score_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    return score_snapshot(spark, base, jobs.BACKTEST_WINDOW)


def backtest_job(spark: SparkSession, base: str) -> DataFrame:
    """Score the 60 days after training, store predictions with labels, report metrics."""
    _, model = train_propensity_model(spark, base)
    feats = jobs.training_snapshot(spark, base, jobs.BACKTEST_WINDOW)
    scored = probabilities(model, feats).withColumn(
        "predicted_has_converted", ev.above(F.col("probability"), SCORING_THRESHOLD))
    dest = table_path(spark, "backtest_predictions")
    scored.write.mode("overwrite").parquet(dest)
    stored = spark.read.parquet(dest)
    counts = ev.confusion_counts(stored, label=LABEL, pred=F.col("predicted_has_converted"))
    auc = ev.roc_auc(stored, label=LABEL, score="probability")
    m = ev.metric_columns()
    return (counts.crossJoin(auc)
            .select(F.col("n").alias("n_rows"), (F.col("tp") + F.col("fn")).alias("n_positive"),
                    "tp", "fp", "fn", "tn", *[m[k].alias(k) for k in (
                        "accuracy", "precision", "recall", "f1", "mcc")], "auc"))


def daily_audience(spark: SparkSession, base: str, day: dt.date = jobs.SERVING_DAY,
                   window: FeatureWindow = jobs.SERVING_WINDOW,
                   threshold: float = AUDIENCE_THRESHOLD) -> DataFrame:
    """Features for yesterday to today, scored, CRM exclusions dropped, stored, exported."""
    from ..operators.scoring import export_csv
    from ..plans.features import build_feature_table
    from ..sources.catalog import Catalog
    from ..sources.crm import exclude_users

    cat = Catalog(spark, base)
    feats = build_feature_table(cat.sessions(), window, table_path(spark, "prediction_features"),
                                today=jobs.TODAY)
    _, model = train_propensity_model(spark, base)
    rows = prediction_rows(model, exclude_users(feats, cat.excluded_users()), day, threshold)
    dest = table_path(spark, "daily_results")
    overwrite_partitions(rows, dest, "prediction_date")
    stored = read_partition(spark, dest, "prediction_date", day)
    export_csv(stored.select("clientId", "predicted_has_converted"),
               f"{warehouse_dir(spark)}/daily_audience_export", day)
    return stored.select("clientId", "predicted_has_converted", "prediction_date")


def daily_audience_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_audience(spark, base)


# ------------------------------------------------------------------ analysis fits

_PREPARED: dict = {}


def analysis_rows(spark: SparkSession, base: str, weights="balanced") -> tr.Prepared:
    """The analysis design X fitted over the training snapshot, with weights."""
    key = (spark.sparkContext.applicationId, base, str(weights))
    if key not in _PREPARED:
        _PREPARED[key] = tr.prepare(jobs.training_snapshot(spark, base), ANALYSIS,
                                    weights=weights)
    return _PREPARED[key]


def fit_logistic_job(spark: SparkSession, base: str) -> DataFrame:
    prep = analysis_rows(spark, base)
    model = tr.fit_logistic_model(prep, C=1.0, penalty="l2")
    return tr.coefficient_table(spark, prep.names, model)


_ELIMINATED: dict = {}


def eliminated_features(spark: SparkSession, base: str, keep: int = 15) -> list[int]:
    """Positions of the features that backward elimination removes, in order of removal."""
    key = (spark.sparkContext.applicationId, base, keep)
    if key not in _ELIMINATED:
        names = analysis_rows(spark, base, weights=None).names
        _ELIMINATED[key] = sel.backward_elimination(tuning_rows(spark, base), names, keep)
    return _ELIMINATED[key]


def rfe_job(spark: SparkSession, base: str, keep: int = 15) -> DataFrame:
    """Drop the smallest absolute weight of an L2 logistic fit until ``keep`` remain."""
    names = analysis_rows(spark, base, weights=None).names
    removed = eliminated_features(spark, base, keep)
    rank = {j: place for place, j in enumerate(reversed(removed), start=2)}
    return spark.createDataFrame([(name, j not in rank, rank.get(j, 1)) for j, name in enumerate(names)],
                                 "feature string, kept boolean, rank int")


LOGIT_SCHEMA = ("feature string, coef double, std_err double, z double, p_value double, "
                "ci_low double, ci_high double")


def reported_logit(spark: SparkSession, base: str, columns: list[int]) -> list[tuple]:
    """Statistics of the logit fit on ``columns``; none, and a warning that says why, if undefined."""
    names = analysis_rows(spark, base, weights=None).names
    try:
        return sel.logit_summary(tuning_rows(spark, base), names, columns)
    except ValueError as reason:
        logging.getLogger(__name__).warning("no logit summary: %s", reason)
        return []


def logit_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Significance of the features that backward elimination keeps."""
    removed = set(eliminated_features(spark, base))
    kept = [j for j in range(len(analysis_rows(spark, base, weights=None).names)) if j not in removed]
    return spark.createDataFrame(reported_logit(spark, base, kept), LOGIT_SCHEMA)


def significant_features_job(spark: SparkSession, base: str, level: float = 0.05) -> DataFrame:
    """The features with a p-value below ``level``, fitted again without the others."""
    names = analysis_rows(spark, base, weights=None).names
    significant = {r.feature for r in logit_summary_job(spark, base).where(F.col("p_value") < level).collect()}
    refit = reported_logit(spark, base, [j for j, name in enumerate(names) if name in significant])
    return spark.createDataFrame(refit, LOGIT_SCHEMA).select("feature", "coef", "p_value")


def anova_f(rows: DataFrame, names: list[str]) -> DataFrame:
    """One-way ANOVA F (two label groups) and its upper-tail p-value per feature."""
    long = rows.select("label", F.posexplode(vector_to_array("features")).alias("j", "x"))
    g = long.groupBy("j", "label").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"),
                                       F.var_pop("x").alias("v"))
    per = g.groupBy("j").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mean"),
        F.sum(F.col("n") * F.col("v")).alias("ss_within"),
        F.collect_list(F.struct("n", "m")).alias("groups"))
    ss_between = F.aggregate("groups", F.lit(0.0),
                             lambda acc, s: acc + s["n"] * (s["m"] - F.col("mean")) ** 2)
    dfw = F.col("n") - 2
    f = F.when(F.col("ss_within") > 1e-12 * F.greatest(ss_between, F.lit(1.0)),
               ss_between / (F.col("ss_within") / dfw))
    x = dfw / (dfw + f)
    p = F.expr("try_reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
               "_x, _a, 0.5d)")
    names_df = rows.sparkSession.createDataFrame(list(enumerate(names)), "j int, feature string")
    out = (per.select("j", f.alias("f_score"), x.alias("_x"), (dfw / 2).cast("double").alias("_a"))
           .withColumn("p_value", F.when(F.col("f_score").isNotNull(), p.cast("double")))
           .join(F.broadcast(names_df), "j")
           .select("feature", "f_score", "p_value"))
    return out


def select_k_best_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    from pyspark.sql import Window

    prep = analysis_rows(spark, base, weights=None)
    scores = anova_f(prep.rows, prep.names)
    w = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("feature"))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("selected", F.col("rank") <= k))


def log_p_importance_job(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import Window

    kb = select_k_best_job(spark, base).where(F.col("p_value").isNotNull())
    imp = F.when(F.col("p_value") > 0, -F.log(F.col("p_value")))
    top = kb.agg(F.max(imp).alias("m")).collect()[0]["m"] or 0.0
    scored = kb.select("feature", F.coalesce(imp, F.lit(top + 10.0)).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def select_by_trees_job(spark: SparkSession, base: str, trees: int = 50, seed: int = 0) -> DataFrame:
    prep = analysis_rows(spark, base, weights=None)
    per_tree = tree_importances(prep.rows, len(prep.names), len(prep.design.numbers()), trees, seed)
    imp = per_tree.mean(axis=0)
    if imp.sum() > 0:
        scale = imp.sum()
        imp, per_tree = imp / scale, per_tree / scale
    std = per_tree.std(axis=0)
    mean = float(imp.mean())
    rows = [(n, float(i), float(s), bool(i >= mean)) for n, i, s in zip(prep.names, imp, std)]
    return spark.createDataFrame(rows, "feature string, importance double, importance_std double, "
                                       "selected boolean")


def select_by_weights_job(spark: SparkSession, base: str) -> DataFrame:
    prep = analysis_rows(spark, base)
    model = tr.fit_logistic_model(prep, C=1.0, penalty="l2")
    w = np.abs(model.coefficients.toArray())
    mean = float(w.mean())
    rows = [(n, float(v), bool(v >= mean)) for n, v in zip(prep.names, w)]
    return spark.createDataFrame(rows, "feature string, abs_weight double, selected boolean")


def _selected_sets(spark: SparkSession, base: str) -> list[DataFrame]:
    return [select_k_best_job(spark, base).where("selected").select("feature"),
            select_by_trees_job(spark, base).where("selected").select("feature"),
            select_by_weights_job(spark, base).where("selected").select("feature")]


def _positions(df: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    return df.withColumn("position", F.row_number().over(Window.orderBy("feature")).cast("int"))


def features_intersect_job(spark: SparkSession, base: str) -> DataFrame:
    a, b, c = _selected_sets(spark, base)
    return _positions(a.intersect(b).intersect(c))


def features_union_job(spark: SparkSession, base: str) -> DataFrame:
    a, b, c = _selected_sets(spark, base)
    return _positions(a.union(b).union(c).distinct())


# ------------------------------------------------------------------ model comparison

_CLASSIFIER_SCORES: dict = {}


def classifier_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Test-set probabilities of all compared classifiers, stacked in one stored table."""
    key = (spark.sparkContext.applicationId, base)
    if key in _CLASSIFIER_SCORES:
        return _CLASSIFIER_SCORES[key]
    f = smp.train_test_split(jobs.training_snapshot(spark, base), 0.2, seed=0)
    train, test = f.where("split = 'train'"), f.where("split = 'test'")
    balanced = tr.prepare(train, ANALYSIS)
    plain = tr.prepare(train, ANALYSIS, weights=None, design=balanced.design)
    test_rows = tr.prepare(test, ANALYSIS, weights=None, design=balanced.design).rows
    models = {
        "logistic_balanced": tr.scorer_from(tr.fit_logistic_model(balanced)),
        "logistic_plain": tr.scorer_from(tr.fit_logistic_model(plain)),
        "random_forest": RandomForestClassifier(numTrees=50, seed=0, featuresCol="features",
                                                labelCol="label").fit(plain.rows),
    }
    stacked = reduce(DataFrame.unionByName, [
        model.transform(test_rows).select(
            F.lit(name).alias("model_name"), "clientId", F.col("label").cast("int").alias(LABEL),
            vector_to_array("probability")[1].alias("probability"))
        for name, model in models.items()])
    _CLASSIFIER_SCORES[key] = materialize(stacked, "classifier-scores")
    return _CLASSIFIER_SCORES[key]


def compare_classifiers_job(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of each classifier, from the stacked scores."""
    scores = classifier_scores_job(spark, base)
    m = ev.metric_columns()
    tables = []
    for name in ("logistic_balanced", "logistic_plain", "random_forest"):
        own = scores.where(F.col("model_name") == name)
        tables.append(ev.confusion_counts(own, LABEL, score="probability", threshold=0.5)
                      .crossJoin(ev.roc_auc(own, LABEL, "probability"))
                      .select(F.lit(name).alias("model_name"),
                              *[m[k].alias(k) for k in ("f1", "precision", "recall", "accuracy")], "auc"))
    return reduce(DataFrame.unionByName, tables)


def cross_validate(spark: SparkSession, base: str, k: int = 5, resample=None) -> DataFrame:
    """Balanced logistic AUC per stratified fold; transforms fitted on training folds only.

    ``resample``, when given, maps the training folds' rows to resampled rows
    (for example oversampling then undersampling); held-out folds are untouched.
    """
    f = materialize(smp.stratified_folds(jobs.training_snapshot(spark, base), k, seed=0), "folds")
    sizes_all = {r.fold: r for r in f.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("pos")).collect()}
    total = sum(r.n for r in sizes_all.values())

    def held_out(fold: int) -> DataFrame:
        train, test = f.where(F.col("fold") != fold), f.where(F.col("fold") == fold)
        if resample is not None:
            train = resample(train)
        prep = tr.prepare(train, ANALYSIS)
        model = tr.scorer_from(tr.fit_logistic_model(prep))
        test_rows = tr.design_frame(prep.design, test.withColumn(
            "label", F.col(LABEL).cast("double")), keep=["fold", "label"])
        return materialize(model.transform(test_rows).select(
            "fold", "label", vector_to_array("probability")[1].alias("score")), "held-out-scores")

    with ThreadPool(k) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(held_out, range(1, k + 1), chunksize=1))
    auc = {r.fold: r.auc for r in ev.roc_auc(scored, "label", "score", ["fold"]).collect()}
    rows = [(fold, int(total - held.n), int(held.n), int(held.pos), auc.get(fold)) for fold, held in sorted(sizes_all.items())]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, "
                                       "test_positives bigint, auc double")


def cross_validate_job(spark: SparkSession, base: str) -> DataFrame:
    return cross_validate(spark, base)


# ------------------------------------------------------------------ grid search

GRID_C = (0.1, 1.0, 10.0, 100.0)
GRID_X = tuple(round(0.05 + 0.1 * i, 2) for i in range(10))
GRID_PENALTIES = ("l1", "l2")


GRID_FOLDS = 5
TUNING_METRICS = ("f1", "recall", "precision")

_TUNING_ROWS: dict = {}


def tuning_rows(spark: SparkSession, base: str) -> DataFrame:
    """The analysis design as sparse rows with stratified folds, kept for repeated passes."""
    key = (spark.sparkContext.applicationId, base)
    if key not in _TUNING_ROWS:
        folds = smp.stratified_folds(jobs.training_snapshot(spark, base), GRID_FOLDS, seed=0).select("clientId", "fold")
        rows = analysis_rows(spark, base, weights=None).rows.join(folds, "clientId")
        _TUNING_ROWS[key] = spread(materialize(sparse_rows(rows), "tuning-rows"))
    return _TUNING_ROWS[key]


@dataclass(frozen=True)
class Candidate:
    """One configuration with its mean scores of class 1 over the held-out folds."""

    penalty: str
    C: float
    class0_weight: float
    scores: dict[str, float]


def _fold_scores(counts: np.ndarray) -> dict[str, float]:
    """Mean F1, recall and precision from one row of ``tp, fp, fn`` per fold; 0 where undefined."""
    tp, fp, fn = counts.T
    parts = {"f1": (2 * tp, 2 * tp + fp + fn), "recall": (tp, tp + fn), "precision": (tp, tp + fp)}
    return {name: float(np.mean(np.divide(top, bottom, out=np.zeros_like(top), where=bottom > 0)))
            for name, (top, bottom) in parts.items()}


def grid_scores(spark: SparkSession, base: str, feature_sets: list[list[str]]) -> list[list[Candidate]]:
    """Every grid candidate of every feature set, scored by cross-validation.

    All fits share each pass over the rows (see :mod:`visitscore.operators.paths`).
    """
    rows, names = tuning_rows(spark, base), analysis_rows(spark, base, weights=None).names
    paths = [Path(penalty, GRID_C, x, 1.0 - x, fold, _columns(names, features))
             for features in feature_sets for penalty in GRID_PENALTIES for x in GRID_X
             for fold in range(1, GRID_FOLDS + 1)]
    counts = holdout_counts(rows, paths, fit_paths(rows, paths, len(names)))
    # Axes: feature set, penalty, class weight, fold, strength, count.
    table = np.array(counts).reshape(len(feature_sets), len(GRID_PENALTIES), len(GRID_X), GRID_FOLDS, len(GRID_C), 3)
    return [[Candidate(penalty, C, x, _fold_scores(own[i, j, :, k]))
             for i, penalty in enumerate(GRID_PENALTIES) for j, x in enumerate(GRID_X) for k, C in enumerate(GRID_C)]
            for own in table]


def _columns(names: list[str], features: list[str]) -> tuple[int, ...]:
    """Design positions of ``features``, and of the intercept."""
    wanted = set(features)
    return (*(j for j, name in enumerate(names) if name in wanted), len(names))


def refit_on_all(spark: SparkSession, base: str, chosen: list[tuple[Candidate, list[str]]]) -> list[PipelineModel]:
    """Each configuration fitted on all rows with its own features, design included."""
    prep = analysis_rows(spark, base, weights=None)
    columns = [_columns(prep.names, features) for _, features in chosen]
    fitted = fit_paths(tuning_rows(spark, base), [
        Path(c.penalty, (c.C,), c.class0_weight, 1.0 - c.class0_weight, columns=own)
        for (c, _), own in zip(chosen, columns)], len(prep.names))
    return [PipelineModel(stages=[
        prep.design, VectorSlicer(inputCol="features", outputCol="sliced", indices=list(own[:-1])),
        SQLTransformer(statement="SELECT * EXCEPT (features), sliced AS features FROM __THIS__"),
        tr.LogisticScorer(weights=json.dumps(weights[0][list(own)].tolist()))])
        for own, weights in zip(columns, fitted)]


def ranked(candidates: list[Candidate], metric: str) -> list[Candidate]:
    return sorted(candidates, key=lambda c: (-c.scores[metric], c.penalty, c.C, c.class0_weight))


def grid_search_job(spark: SparkSession, base: str) -> DataFrame:
    """All grid candidates ranked by F1; the best is fitted again on all rows and saved."""
    names = analysis_rows(spark, base, weights=None).names
    order = ranked(grid_scores(spark, base, [names])[0], "f1")
    model, = refit_on_all(spark, base, [(order[0], names)])
    register_model(spark, model, jobs.TRAINING_WINDOW, suffix="grid_search_best", current=False)
    return spark.createDataFrame(
        [(c.penalty, c.C, c.class0_weight, c.scores["f1"], place, place == 1)
         for place, c in enumerate(order, start=1)],
        "penalty string, C double, class0_weight double, mean_f1 double, rank int, is_best boolean")


_BEST: dict = {}


def best_configuration(spark: SparkSession, base: str) -> list[tuple[str, str, list[str], Candidate | None]]:
    """The winner for each feature set and metric; none for a set without features."""
    key = (spark.sparkContext.applicationId, base)
    if key not in _BEST:
        chosen = [{r.feature for r in found.collect()} for found in _selected_sets(spark, base)]
        names = analysis_rows(spark, base, weights=None).names
        sets = {"all": names, "intersect": sorted(set.intersection(*chosen)), "union": sorted(set.union(*chosen))}
        scored = {name: features for name, features in sets.items() if features}
        results = dict(zip(scored, grid_scores(spark, base, list(scored.values()))))
        _BEST[key] = [(name, metric, features, ranked(results[name], metric)[0] if features else None)
                      for name, features in sets.items() for metric in TUNING_METRICS]
    return _BEST[key]


def best_configuration_job(spark: SparkSession, base: str) -> DataFrame:
    rows = [(name, metric, len(features), *((c.penalty, c.C, c.class0_weight, c.scores[metric]) if c else [None] * 4))
            for name, metric, features, c in best_configuration(spark, base)]
    return spark.createDataFrame(rows, "feature_set string, metric string, n_features int, penalty string, "
                                       "C double, class0_weight double, score double")


def save_tuning_results_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the winners with one timestamp and their refitted models, then reload them."""
    best = best_configuration(spark, base)
    root = table_path(spark, "tuning_results")
    fitted = [row for row in best if row[3]]
    models = refit_on_all(spark, base, [(candidate, features) for _, _, features, candidate in fitted])
    for (name, metric, _, _), model in zip(fitted, models):
        model.write().overwrite().save(f"{root}_models/{name}_{metric}")
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    (best_configuration_job(spark, base).drop("n_features").withColumn("saved_at", now)
     .write.mode("overwrite").parquet(root))
    return spark.read.parquet(root)


def ablation_models_job(spark: SparkSession, base: str) -> DataFrame:
    """Production-style models without suspect inputs, compared on the backtest snapshot."""
    f = jobs.training_snapshot(spark, base)
    b = jobs.training_snapshot(spark, base, jobs.BACKTEST_WINDOW)
    variants = {"full": PRODUCTION, "no_num_interactions": PRODUCTION.without("num_interactions"),
                "no_sessionQualityDim": PRODUCTION.without("sessionQualityDim")}
    tables = []
    for name, spec in variants.items():
        model, _ = fit_propensity(f, spec)
        register_model(spark, model, jobs.TRAINING_WINDOW, suffix=f"ablation_{name}", current=False)
        scored = probabilities(model, b)
        counts = ev.confusion_counts(scored, label=LABEL, score="probability", threshold=0.5)
        m = ev.metric_columns()
        tables.append(counts.crossJoin(ev.roc_auc(scored, LABEL, "probability"))
                      .select(F.lit(name).alias("model_name"),
                              F.lit(len(spec.inputs)).alias("n_features"), "auc",
                              *[m[k].alias(k) for k in ("f1", "precision", "recall")]))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


# ------------------------------------------------------------------ splits and weights

def train_test_split_job(spark: SparkSession, base: str) -> DataFrame:
    return smp.train_test_split(jobs.training_snapshot(spark, base), 0.2, 0).select(
        "clientId", "has_converted", "split")


def stratified_split_job(spark: SparkSession, base: str) -> DataFrame:
    return smp.stratified_split(jobs.training_snapshot(spark, base), 0.2, 40).select(
        "clientId", "has_converted", "split")


def undersample_job(spark: SparkSession, base: str) -> DataFrame:
    return smp.undersample(jobs.training_snapshot(spark, base), 0.5, 0).select(
        "clientId", "has_converted")


def class_weights_job(spark: SparkSession, base: str) -> DataFrame:
    f = jobs.training_snapshot(spark, base)
    weighted, _ = tr.with_class_weights(f)
    return (weighted.where(F.col(LABEL).isNotNull()).groupBy(F.col(LABEL).cast("int").alias(LABEL))
            .agg(F.count(F.lit(1)).alias("n_class"), F.max("weight").alias("weight")))


# ------------------------------------------------------------------ oversampling

SMOTE_COLUMNS = [
    "count_session", "count_hit", "totals_newVisits", "bounce_rate", "num_interactions",
    "historic_session", "historic_session_page", "avg_session_time", "avg_session_time_page",
    "visits_per_day", "sessionQualityDim", "time_earliest_visit", "time_latest_visit",
    "avg_visit_time", "earliest_visit_number", "latest_visit_number",
]


def _imputed(df: DataFrame, means_from: DataFrame | None = None) -> DataFrame:
    from ..operators.prep import MeanImputer

    src = means_from if means_from is not None else df
    row = src.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in SMOTE_COLUMNS]).collect()[0]
    imputer = MeanImputer({c: float(row[c] if row[c] is not None else 0.0) for c in SMOTE_COLUMNS})
    return imputer.transform(df)


def smote_job(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.oversample import smote

    f = _imputed(jobs.training_snapshot(spark, base))
    return smote(f, SMOTE_COLUMNS, ratio=0.5, k=5, seed=0)


RESAMPLING_PAIRS = [(o, u) for o in (0.3, 0.4, 0.5) for u in (0.7, 0.6, 0.5)]


def resampling_search_job(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    """Cross-validated AUC of a linear SVM after SMOTE then undersampling of training folds.

    Per fold, one exact neighbour search serves all oversampling ratios, and
    the probes of the fold are fitted concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.feature import VectorAssembler

    from ..operators.oversample import MinorityNeighbours
    f = materialize(smp.stratified_folds(_imputed(jobs.training_snapshot(spark, base)), folds,
                                         seed=0), "resampling-folds")
    assemble = VectorAssembler(inputCols=SMOTE_COLUMNS, outputCol="features")
    valid = [(o, u) for o, u in RESAMPLING_PAIRS if u >= o]
    scores: dict = {}
    for fold in range(1, folds + 1):
        train = f.where(F.col("fold") != fold)
        test = assemble.transform(f.where(F.col("fold") == fold)).select(
            F.col(LABEL).cast("double").alias("label"), "features").cache()
        neighbours = MinorityNeighbours(train, SMOTE_COLUMNS)
        over = {o: materialize(neighbours.oversampled(o, seed=fold), "smote")
                for o in sorted({o for o, _ in valid})}

        def probe(pair, over=over, test=test, fold=fold):
            o, u = pair
            sample = smp.undersample(over[o], ratio=u, seed=fold)
            rows = materialize(assemble.transform(sample).select(
                F.col(LABEL).cast("double").alias("label"), "features"), "probe-rows")
            *weights, _ = fit_support_vectors(sparse_rows(rows), len(SMOTE_COLUMNS)).tolist()
            terms = F.zip_with(vector_to_array("features"), F.array(*map(F.lit, weights)), lambda x, w: x * w)
            scored = test.select("label", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("score"))
            return pair, ev.roc_auc(scored, "label", "score").collect()[0]["auc"]

        with ThreadPoolExecutor(max_workers=len(valid)) as pool:
            for pair, auc in pool.map(probe, valid):
                scores.setdefault(pair, []).append(auc)
    out = []
    for o, u in RESAMPLING_PAIRS:
        if u < o:
            out.append((o, u, "invalid", None))
        else:
            vals = [v for v in scores.get((o, u), []) if v is not None]
            out.append((o, u, "ok", float(np.mean(vals)) if vals else None))
    return spark.createDataFrame(out, "o double, u double, status string, mean_auc double")
