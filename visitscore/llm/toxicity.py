"""Toxicity severity by cumulative-link ordinal regression.

A document's words and word beginnings give it one score. Ordered thresholds cut the scale into
severity grades, so all grades share the word weights:
``P(grade > k) = sigmoid(score - threshold_k)``. The expected grade is the sum of
these probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .text import texts_of, words

SAMPLE_ROWS = 10_000  # labelled documents to fit on
GRADES = 3
MIN_DOCUMENTS = 8  # a term in fewer sampled documents has no weight
MIN_DEVIATION = 3.0  # standard deviations between a term's toxic share and the usual one


def terms(text: str | None) -> set[bytes]:
    """The different words of a text and their first 4, 5 and 6 bytes, so that inflected forms meet."""
    found = set(words(text))
    return found.union([w[:4] for w in found], [w[:5] for w in found], [w[:6] for w in found])


@dataclass(frozen=True)
class SeverityModel:
    """Weight of every known term, and the thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def above(self, texts: list[str | None]) -> np.ndarray:
        """Probability, by text and threshold, that the grade lies above it."""
        known = self.weights.keys()
        scores = np.array([sum(map(self.weights.__getitem__, sorted(known & terms(t)))) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def grade_toxic_texts(bags: list[set[bytes]], toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grades 0 to ``grades`` of texts, given as sets of terms, from yes-or-no labels.

    Texts that are not toxic have grade 0. The others rise with the number of
    different marker terms: those at least eight times as frequent in toxic texts.
    """
    bad, all_ = Counter(), Counter()
    for tokens, flag in zip(bags, toxic):
        all_.update(tokens)
        if flag:
            bad.update(tokens)
    n_bad, n_good = toxic.sum() + 1, len(toxic) - toxic.sum() + 1
    markers = {w for w, n in bad.items() if n >= MIN_DOCUMENTS
               and n / n_bad >= 8 * (all_[w] - n + 1) / n_good}
    hits = np.array([len(markers & tokens) for tokens in bags], int)
    return np.where(toxic > 0, np.clip((hits + 3) // 4, 1, grades), 0)


def fit_severity(bags: list[set[bytes]], grade: np.ndarray, grades: int = GRADES,
                 penalty: float = 2e-4, tolerance: float = 1e-4) -> SeverityModel:
    """Maximise the penalised likelihood of the grades by gradient steps until it settles.

    ``bags`` holds the terms of each text; terms that tell nothing may be missing.

    A grade without examples merges into its neighbour: its two thresholds meet.
    Without rows nothing is toxic.
    """
    if not len(bags):
        return SeverityModel({}, np.full(grades, 30.0))
    count, bad = Counter(), Counter()
    for bag, g in zip(bags, grade):
        count.update(bag)
        if g:
            bad.update(bag)
    usual = (grade > 0).mean()
    telling = lambda w, n: abs(bad[w] - n * usual) >= MIN_DEVIATION * np.sqrt(n * usual * (1 - usual))
    vocabulary = {w: i for i, w in enumerate(sorted(
        w for w, n in count.items() if n >= MIN_DOCUMENTS and 0 < usual < 1 and telling(w, n)))}
    cells = [(r, vocabulary[w]) for r, bag in enumerate(bags) for w in sorted(bag & vocabulary.keys())]
    row, column = np.array(cells, np.int64).reshape(-1, 2).T
    n, width = len(bags), len(vocabulary)
    share = np.array([(np.sum(grade > k) + 0.5) / (n + 1) for k in range(grades)])
    # The first threshold, then the gaps to the next ones, kept positive as exponentials.
    first = np.log((1 - share) / share)
    parameters = np.concatenate([np.zeros(width), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    best, since, step = np.inf, 0, 0
    while since < 20:
        step += 1
        weights, gaps = parameters[:width], np.exp(parameters[width + 1:])
        thresholds = np.concatenate([[-np.inf], parameters[width] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, weights[column], n)
        over, under = sigmoid(score - thresholds[grade]), sigmoid(score - thresholds[grade + 1])
        over[grade == 0], under[grade == grades] = 1, 0
        chance = np.maximum(over - under, 1e-12)
        loss = -np.log(chance).mean() + penalty * (weights @ weights) / 2
        since = 0 if loss < best - tolerance else since + 1
        best = min(best, loss)
        d_over, d_under = over * (1 - over) / chance / n, under * (1 - under) / chance / n
        by_threshold = (np.bincount(grade, d_over, grades + 2) - np.bincount(grade + 1, d_under, grades + 2))[1:grades + 1]
        by_row = d_under - d_over
        gradient = np.concatenate([
            np.bincount(column, by_row[row], width) + penalty * weights, [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters = parameters - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    names = list(vocabulary)
    return SeverityModel({names[i]: float(w) for i, w in enumerate(weights)}, thresholds[1:-1])


def score_toxicity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade, and ``toxic``, whether a grade above 0 is likelier.

    Whole texts are scored; a missing text counts as empty. Columns named like the
    new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic boolean")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            above = shared.value.above(texts_of(texts))
            yield pd.DataFrame({"severity": above.sum(axis=1), "toxic": above[:, 0] >= 0.5})

    return (docs.withColumn("_grade", grade(F.col(text)))
            .withColumns({"severity": F.col("_grade.severity"), "toxic": F.col("_grade.toxic")})
            .drop("_grade"))


def telling_terms(sample: DataFrame) -> tuple[list[set[bytes]], np.ndarray]:
    """For each row of ``sample`` (``text``, ``flag``) its terms that tell toxic texts from others.

    Most terms are rare or equally common in both, and are counted and dropped on the
    cluster.
    """
    split = F.pandas_udf(lambda texts: pd.Series([sorted(terms(t)) for t in texts_of(texts)]), "array<binary>")
    usual = sample.agg(F.avg("flag")).first()[0] or 0.0
    spread = F.sqrt(F.col("n") * usual * (1 - usual))
    counted = (sample.select("flag", F.explode(split("text")).alias("term")).groupBy("term")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("flag").alias("bad")).where(
                   (F.col("n") >= MIN_DOCUMENTS) & (F.abs(F.col("bad") - F.col("n") * usual) >= MIN_DEVIATION * spread)))
    known = sample.sparkSession.sparkContext.broadcast({bytes(r.term) for r in counted.select("term").collect()})
    keep = F.pandas_udf(lambda texts: pd.Series([sorted(known.value & terms(t)) for t in texts_of(texts)]), "array<binary>")
    rows = sample.orderBy("doc_id").select("flag", keep("text").alias("terms")).toPandas()
    return [set(map(bytes, t)) for t in rows["terms"]], rows["flag"].to_numpy(int)


def document_toxicity(spark: SparkSession, sf_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Expected severity of every document, from a model of at most ``sample_rows`` labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = (spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic is not null")
              .orderBy(F.xxhash64("doc_id", F.lit(5)), "toxic").limit(sample_rows).select("doc_id", "toxic"))
    sample = materialize(docs.join(F.broadcast(labels.withColumnRenamed("toxic", "flag")), "doc_id"), "labelled")
    bags, toxic = telling_terms(sample)
    return score_toxicity(docs, fit_severity(bags, grade_toxic_texts(bags, toxic)))
