"""Design matrices and logistic models as persistable MLlib pipelines.

A :class:`FittedDesign` stage carries the transforms fitted on training rows
(means, deviations, ranges, category vocabularies) as plain parameters, so a
saved :class:`~pyspark.ml.PipelineModel` reloads with its transforms frozen.
Applying it is a projection of column expressions followed by a
``VectorAssembler``; fitting is MLlib's distributed logistic regression.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (CATEGORICAL_INPUTS, LABEL, MIN_MAX_SCALED, RAW_INPUTS, STANDARD_SCALED)
from .blocks import sparse_rows, spread
from .paths import Path, Point, evaluate, newton_fit
from .prep import indicator_vector, joined_vector

NEWTON_COLUMNS = 2000


@dataclass
class DesignSpec:
    """Which inputs get which transform, and how categories are encoded.

    ``drop_first``: omit the first sorted level of each category (analysis
    design). ``null_level``: give NULL its own indicator (production model).
    """

    standard: list[str] = field(default_factory=lambda: list(STANDARD_SCALED))
    minmax: list[str] = field(default_factory=lambda: list(MIN_MAX_SCALED))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_INPUTS))
    raw: list[str] = field(default_factory=lambda: list(RAW_INPUTS))
    drop_first: bool = True
    null_level: bool = False

    def without(self, *names: str) -> "DesignSpec":
        def keep(cols):
            return [c for c in cols if c not in names]

        return DesignSpec(keep(self.standard), keep(self.minmax), keep(self.categorical),
                          keep(self.raw), self.drop_first, self.null_level)

    @property
    def inputs(self) -> list[str]:
        return self.standard + self.minmax + self.categorical + self.raw


NULL_LEVEL = "(null)"


class FittedDesign(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Feature columns from fitted constants; the constants are one JSON parameter."""

    design = Param(Params._dummy(), "design", "fitted transform constants (JSON)",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, design: str = "{}"):
        super().__init__()
        self._setDefault(design="{}")
        self._set(design=design)

    def constants(self) -> dict:
        return json.loads(self.getOrDefault(self.design))

    def feature_names(self) -> list[str]:
        d = self.constants()
        return [*self.numbers(), *(f"{c}_{v}" for c, values in self._kept().items()
                                    for v in [*values, *([NULL_LEVEL] if d["null_level"] else [])])]

    def _kept(self) -> dict[str, list[str]]:
        d = self.constants()
        return {c: d["levels"][c][1:] if d["drop_first"] else d["levels"][c] for c in d["categorical"]}

    def numbers(self) -> dict[str, Column]:
        d = self.constants()
        out = {}
        for c in d["standard"]:
            m, s = d["mean"][c], d["std"][c]
            x = F.coalesce(F.col(c).cast("double"), F.lit(m))
            out[c] = F.lit(0.0) if not s else (x - F.lit(m)) / F.lit(s)
        for c in d["minmax"]:
            m, lo, hi = d["mean"][c], d["lo"][c], d["hi"][c]
            x = F.coalesce(F.col(c).cast("double"), F.lit(m))
            scaled = F.lit(0.0) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
            out[c] = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
        for c in d["raw"]:
            out[c] = F.coalesce(F.col(c).cast("double"), F.lit(d["mean"][c]))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numbers, null_levels = self.numbers(), self.constants()["null_level"]
        places = len(self.feature_names()) - len(numbers)
        coded = indicator_vector(dataset, self._kept(), "_indicators", null_levels)
        return joined_vector(coded, list(numbers.values()), "_indicators", "features", places
                             ).drop("_indicators")


def fit_design(train: DataFrame, spec: DesignSpec) -> FittedDesign:
    """Fit means (imputation), deviations of imputed values, ranges and vocabularies."""
    numeric = spec.standard + spec.minmax + spec.raw
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"nn__{c}"), F.avg(x).alias(f"m__{c}"),
                 F.var_samp(x).alias(f"v__{c}"), F.min(x).alias(f"lo__{c}"),
                 F.max(x).alias(f"hi__{c}")]
    row = train.agg(*aggs).collect()[0]
    n = row["__n"]
    mean, std, lo, hi = {}, {}, {}, {}
    for c in numeric:
        m = row[f"m__{c}"]
        mean[c] = float(m) if m is not None else 0.0
        nn = row[f"nn__{c}"]
        var = row[f"v__{c}"] or 0.0
        # Sample deviation of the mean-imputed column: the filled values add no spread.
        std[c] = math.sqrt(var * (nn - 1) / (n - 1)) if n > 1 and nn > 1 else 0.0
        lo[c] = row[f"lo__{c}"] if row[f"lo__{c}"] is not None else 0.0
        hi[c] = row[f"hi__{c}"] if row[f"hi__{c}"] is not None else 0.0
    levels: dict[str, list[str]] = {c: [] for c in spec.categorical}
    if spec.categorical:
        cells = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v"))
                          for c in spec.categorical])
        vocab = train.select(F.inline(cells)).where(F.col("v").isNotNull()).distinct()
        for r in vocab.toLocalIterator():
            levels[r.k].append(r.v)
        for c in levels:
            levels[c].sort()
    constants = dict(standard=spec.standard, minmax=spec.minmax, raw=spec.raw,
                     categorical=spec.categorical, drop_first=spec.drop_first,
                     null_level=spec.null_level, mean=mean, std=std, lo=lo, hi=hi, levels=levels)
    return FittedDesign(design=json.dumps(constants))


def design_frame(design: FittedDesign, df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``keep`` columns plus ``features`` (a vector of the design columns)."""
    return design.transform(df).select(*keep, "features")


def with_class_weights(df: DataFrame, label: str = LABEL, weight: str = "weight",
                       weights: dict[int, float] | None = None) -> tuple[DataFrame, dict[int, float]]:
    """Add a weight column: balanced ``n / (2 * n_class)`` unless ``weights`` are given."""
    if weights is None:
        counts = {r[label]: r["count"] for r in
                  df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
        n = sum(counts.values())
        weights = {int(c): n / (2 * m) for c, m in counts.items()}
    w = F.lit(None).cast("double")
    for c, v in weights.items():
        w = F.when(F.col(label) == c, F.lit(float(v))).otherwise(w)
    return df.withColumn(weight, w), weights


def reg_param(C: float | None, total_weight: float) -> float:
    """MLlib's regParam for the objective ``penalty + C * sum(w * logloss)``."""
    return 0.0 if not C else 1.0 / (C * total_weight)


def logistic(C: float | None = 1.0, penalty: str = "l2", weighted: bool = True,
             max_iter: int = 10_000, tol: float = 1e-9, total_weight: float = 1.0,
             intercept: bool = True) -> LogisticRegression:
    est = LogisticRegression(
        featuresCol="features", labelCol="label",
        regParam=reg_param(C, total_weight), elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False, maxIter=max_iter, tol=tol, fitIntercept=intercept,
        family="binomial")
    return est.setWeightCol("weight") if weighted else est


@dataclass
class Prepared:
    """A design fitted on training rows and the vectors of those rows."""

    design: FittedDesign
    rows: DataFrame
    total_weight: float
    weights: dict[int, float]

    @property
    def names(self) -> list[str]:
        return self.design.feature_names()


def prepare(train: DataFrame, spec: DesignSpec, label: str = LABEL,
            weights: dict[int, float] | None | str = "balanced", keep: list[str] = ("clientId",),
            design: FittedDesign | None = None) -> Prepared:
    """Fit the design on ``train`` and build ``(keep, label, weight, features)`` rows."""
    from ..sources.tables import materialize

    design = design or fit_design(train, spec)
    base = train.where(F.col(label).isNotNull())
    if weights == "balanced":
        base, w = with_class_weights(base, label)
    elif weights is None:
        base, w = base.withColumn("weight", F.lit(1.0)), {0: 1.0, 1: 1.0}
    else:
        base, w = with_class_weights(base, label, weights=weights)
    rows = design_frame(design, base.withColumn("label", F.col(label).cast("double")),
                        keep=[*keep, "label", "weight"])
    rows = materialize(rows, "design-rows")
    total = rows.agg(F.sum("weight")).collect()[0][0] or 0.0
    return Prepared(design, rows, float(total), w)


@dataclass(frozen=True)
class LogisticFit:
    """Weights of a fitted logistic model, named like those of MLlib's."""

    coefficients: DenseVector
    intercept: float


def fit_logistic_model(prep: Prepared, C: float = 1.0, penalty: str = "l2"):
    """The penalised fit on the prepared rows, with their class weights and a free intercept.

    Newton's method needs about ten passes over the rows for an L2 penalty, where MLlib's
    estimator takes thousands on strongly dependent columns. Its curvature matrix has a row
    and a column per feature, so designs with more than :data:`NEWTON_COLUMNS` are left to
    MLlib, and so are L1 penalties and rows of a single class.
    """
    width = len(prep.names)
    if penalty != "l2" or width > NEWTON_COLUMNS or set(prep.weights) != {0, 1}:
        return logistic(C, penalty, total_weight=prep.total_weight).fit(prep.rows)
    path = Path("l2", (C,), prep.weights[0], prep.weights[1])
    zero, every = np.zeros(width + 1), np.arange(width + 1)
    start = Point(zero, every)
    rows = spread(sparse_rows(prep.rows))
    evaluate(rows, [path], [C], [start], [Point(zero, every, negative=zero, positive=zero)])
    weights = newton_fit(rows, path, start).weights
    rows.unpersist()
    return LogisticFit(DenseVector(weights[:-1]), float(weights[-1]))


def coefficient_table(spark, names: list[str], model) -> DataFrame:
    coefs = [float(v) for v in model.coefficients.toArray()]
    rows = list(zip(names, coefs)) + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coef double")


def positive_probability(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability of each row under a fitted model (features column needed)."""
    scored = model.transform(rows)
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))


def pipeline_model(design: FittedDesign, model) -> PipelineModel:
    """Fitted design and classifier as one persistable model."""
    return PipelineModel(stages=[design, model])


def score_with(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(df).select(*keep, vector_to_array("probability")[1].alias("probability"))


def weighted_logloss(scored: DataFrame, label: str = LABEL, weight: str = "weight",
                     prob: str = "probability") -> float:
    eps = 1e-15
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p))
    r = scored.agg(F.sum(F.col(weight) * loss), F.sum(weight)).collect()[0]
    return float(r[0] / r[1]) if r[1] else float("nan")


def spec_dict(spec: DesignSpec) -> dict:
    return asdict(spec)


class LogisticScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Class probabilities from stored logistic weights (any fitting method).

    Adds ``probability`` as a vector ``[1 - p, p]`` like MLlib classifiers, so
    models refitted outside MLlib's estimator (warm starts) persist and score
    the same way.
    """

    weights = Param(Params._dummy(), "weights", "coefficients, then the intercept (JSON)",
                    typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, weights: str = "[]"):
        super().__init__()
        self._setDefault(weights="[]")
        self._set(weights=weights)

    def coefficients(self) -> np.ndarray:
        return np.array(json.loads(self.getOrDefault(self.weights)), dtype=float)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *_, intercept = w = self.coefficients()
        # One constant for all weights; a sparse vector looks up its own places only.
        weights = F.from_json(F.lit(json.dumps(w[:-1].tolist())), "array<double>")
        vector = F.unwrap_udt("features")
        terms = F.when(vector["indices"].isNull(), F.zip_with(vector["values"], weights, lambda x, b: x * b)).otherwise(
            F.zip_with(vector["values"], vector["indices"], lambda x, i: x * weights[i]))
        z = F.aggregate(terms, F.lit(float(intercept)), lambda total, term: total + term)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        return dataset.withColumn("probability", array_to_vector(F.array(F.lit(1.0) - p, p)))


def scorer_from(model) -> LogisticScorer:
    """Freeze an MLlib logistic model's weights into a :class:`LogisticScorer`."""
    w = [float(v) for v in model.coefficients.toArray()] + [float(model.intercept)]
    return LogisticScorer(weights=json.dumps(w))
