"""Document quality by co-training two views.

One classifier sees the words of a document, the other its metadata and layout.
Both start from a bounded sample of labelled rows. In each round either view scores all
other documents and labels those it is surest about, and the other view learns from them.
These documents stay on the executors: a pass returns the distribution of the scores, or
the sums that a step of the fit needs. A last logistic model, fitted on labelled rows that
neither view has seen, calibrates the two scores and combines them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blocks import partial_sums
from ..sources.tables import materialize
from .linear import fit_logistic, logit
from .text import texts_of, word_hashes, words

SAMPLE_ROWS = 10_000  # labelled rows to fit on
WORD_BINS = 256
NAME_BINS = 32
ROUNDS = 3
CONFIDENT_SHARE = 0.05  # of the other rows, labelled by each view; each round adds as many
TAUGHT_WEIGHT = 0.2  # of all rows that a view labels, against all labelled ones
SCORE_BINS = 6000
BLOCK_ROWS = 1024  # documents whose views a task holds at a time


def content_view(texts: list[str | None]) -> np.ndarray:
    """Hashed word frequencies, repetition, word length and kinds of characters."""
    out = np.zeros((len(texts), WORD_BINS + 6), np.float32)
    for row, text in zip(out, texts):
        tokens = words(text)
        if not tokens:
            row[-1] = 1
            continue
        hashes, n = word_hashes(tokens), len(tokens)
        bins = np.bincount(hashes & np.uint64(WORD_BINS - 1), minlength=WORD_BINS)
        row[:WORD_BINS] = np.sqrt(bins / n)
        raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
        size = raw.sum()
        row[WORD_BINS:] = (len(np.unique(hashes)) / n, (hashes[1:] == hashes[:-1]).mean() if n > 1 else 0,
                           size / n / 10, raw[0x30:0x3A].sum() / size,
                           (raw[0x21:0x30].sum() + raw[0x3A:0x41].sum() + raw[0x5B:0x61].sum()
                            + raw[0x7B:0x7F].sum()) / size, 0)
    return out


def metadata_view(texts: list[str | None], source: pd.Series, lang: pd.Series) -> np.ndarray:
    """Hashed source and language, length, and the layout in lines."""
    out = np.zeros((len(texts), 2 * NAME_BINS + 4), np.float32)
    for i, names in enumerate((source, lang)):
        codes = pd.util.hash_array(names.fillna("").astype(str).to_numpy(object)) % NAME_BINS
        out[np.arange(len(texts)), i * NAME_BINS + codes.astype(int)] = 1
    for row, text in zip(out, texts):
        text = text or ""
        lines = text.count("\n") + 1
        row[-4:] = (np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(len(text) / lines) / 10,
                    text.count(". ") / (text.count(" ") + 1) * 10)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, and of the model that combines their scores."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def probability(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        scores = np.column_stack([logit(content, self.content), logit(metadata, self.metadata)])
        return 1 / (1 + np.exp(-logit(scores, self.combined)))


VIEWS = (("content", WORD_BINS + 6), ("metadata", 2 * NAME_BINS + 4))


def _packed(view: np.ndarray) -> list[bytes]:
    """Rows in half precision, which shares and logarithms do not exceed."""
    return [row.tobytes() for row in view.astype(np.float16)]


def _views(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(batch[name]), np.float16).reshape(-1, width).astype(np.float32)
            for name, width in VIEWS]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield _views(batch.iloc[start:start + BLOCK_ROWS])


def _bins(scores: np.ndarray) -> np.ndarray:
    """Scores lie between -30 and 30."""
    return np.minimum((scores + 30) * (SCORE_BINS / 60), SCORE_BINS - 1).astype(int)


def confident_bins(rest: DataFrame, weights: list[np.ndarray], share: float, good: float):
    """For each view the last bin of surely bad and the first of surely good documents, and how many there are.

    Both together hold ``share`` of all documents, of which ``good`` are good. A bin is
    taken whole.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
        total = np.zeros((2, SCORE_BINS))
        for views in _blocks(batches):
            for own, view, w in zip(total, views, weights):
                own += np.bincount(_bins(logit(view, w)), minlength=SCORE_BINS)
        yield [*total]

    out = []
    for counts in partial_sums(rest, sums, [SCORE_BINS] * 2):
        below, total = counts.cumsum(), counts.sum()
        worst = int(np.searchsorted(below, max(1.0, share * (1 - good) * total)))
        best = int(np.searchsorted(below, total - max(1.0, share * good * total), side="right"))
        sure = below[min(worst, SCORE_BINS - 1)] + total - (below[best - 1] if best else 0.0)
        out.append((worst, best, sure if total and worst < best else 0.0))
    return out


def teach(rest: DataFrame, weights: list[np.ndarray], sure: list[tuple], labelled: list[np.ndarray],
          labels: np.ndarray, steps: int = 12) -> list[np.ndarray]:
    """Both views fitted on the labelled rows and on those that the other view is sure about."""
    teachers = list(weights)
    scale = [TAUGHT_WEIGHT * len(labels) / count if count else 0.0 for _, _, count in reversed(sure)]
    penalty = [np.append(np.ones(width), 0.01) for _, width in VIEWS]

    def add(total: list, view: np.ndarray, y: np.ndarray, w: np.ndarray, weight: float) -> None:
        x = np.column_stack([view, np.ones(len(view))]).astype(float)
        z = x @ w
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        total[0] += weight * (np.logaddexp(0, z) - y * z).sum()
        total[1] += weight * x.T @ (p - y)
        total[2] += weight * (x.T * (p * (1 - p))) @ x

    def empty() -> list[list]:
        return [[np.zeros(1), np.zeros(width + 1), np.zeros((width + 1, width + 1))] for _, width in VIEWS]

    def evaluate(trial: list[np.ndarray]) -> list[list]:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
            total = empty()
            for views in _blocks(batches):
                for learner in (0, 1):
                    worst, best, count = sure[1 - learner]
                    bins = _bins(logit(views[1 - learner], teachers[1 - learner]))
                    chosen = ((bins <= worst) | (bins >= best)) & (count > 0)
                    add(total[learner], views[learner][chosen], (bins >= best)[chosen], trial[learner], scale[learner])
            yield [part.ravel() for own in total for part in own]

        flat = partial_sums(rest, sums, [part.size for own in empty() for part in own])
        total = [[flat[0], flat[1], flat[2].reshape(len(flat[1]), -1)], [flat[3], flat[4], flat[5].reshape(len(flat[4]), -1)]]
        for own, view, w, ridge in zip(total, labelled, trial, penalty):
            add(own, view, labels, w, 1.0)
            own[0] += ridge @ w ** 2 / 2
            own[1] += ridge * w
            own[2] += np.diag(ridge)
        return total

    trial, loss = list(weights), [np.inf, np.inf]
    for _ in range(steps):
        settled = True
        for v, (after, gradient, curvature) in enumerate(evaluate(trial)):
            if after[0] > loss[v]:  # Too long a step.
                trial[v], settled = (weights[v] + trial[v]) / 2, False
                continue
            settled &= bool(loss[v] - after[0] <= 1e-4 * after[0])
            weights[v], loss[v] = trial[v], after[0]
            trial[v] = weights[v] - np.linalg.solve(curvature, gradient)
        if settled:
            break
    return weights


def co_train(rest: DataFrame, labelled: list[np.ndarray], good: np.ndarray, rounds: int = ROUNDS,
             confident_share: float = CONFIDENT_SHARE) -> QualityModel:
    """Fit on labelled rows (both views of each, and whether it is good) and on all of ``rest``.

    Without labelled rows, every document scores one half.
    """
    held = np.arange(len(good)) % 4 == 0
    train = [view[~held] for view in labelled]
    weights = [fit_logistic(view, good[~held]) for view in train]
    for number in range(1, rounds + 1 if (~held).any() else 1):
        sure = confident_bins(rest, weights, number * confident_share, good[~held].mean())
        if not any(count for _, _, count in sure):
            break
        weights = teach(rest, weights, sure, train, good[~held])
    scores = np.column_stack([logit(view[held], w) for view, w in zip(labelled, weights)])
    return QualityModel(*weights, fit_logistic(scores, good[held]))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                  score: str = "quality_score") -> DataFrame:
    """Add the probability that a document is of good quality.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad, NULL unknown). At most ``sample_rows``
    labelled documents are used as such; all others, with or without a label, may be
    labelled by one view and teach the other. Every row gets a score from its whole text;
    a missing text counts as empty. Equal rows score alike. Without labelled rows all
    score one half. A column named like the new one is replaced.
    """
    @F.pandas_udf("content binary, metadata binary")
    def features(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        found = {"content": [], "metadata": []}
        for start in range(0, len(text), BLOCK_ROWS):
            own = slice(start, start + BLOCK_ROWS)
            texts = texts_of(text.iloc[own])
            found["content"] += _packed(content_view(texts))
            found["metadata"] += _packed(metadata_view(texts, source.iloc[own], lang.iloc[own]))
        return pd.DataFrame(found)

    known = labels.select("doc_id", F.col("quality").cast("double").alias("_good")).where("_good IS NOT NULL")
    chosen = materialize(known.orderBy(F.xxhash64("doc_id", F.lit(5)), "_good").limit(sample_rows)
                         .groupBy("doc_id").agg(F.max("_good").alias("_good")), "quality-labels")

    def seen(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_f", features("text", "source", "lang")).select("_f.*", *rows.columns[4:])

    plain = docs.select("doc_id", "text", "source", "lang")
    # An id that many rows share cannot add more rows than the sample may have.
    sample = (seen(plain.join(F.broadcast(chosen), "doc_id")).orderBy("content", "metadata", "_good")
              .limit(sample_rows).toArrow().to_pandas())
    rest = materialize(seen(plain.join(F.broadcast(chosen), "doc_id", "left_anti")), "quality-views")
    order = np.random.default_rng(5).permutation(len(sample))
    model = docs.sparkSession.sparkContext.broadcast(co_train(
        rest, [view[order] for view in _views(sample)], sample["_good"].to_numpy(float)[order]))

    @F.pandas_udf("double")
    def probability(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, source, lang in batches:
            scores = [np.zeros(0)]
            for start in range(0, len(text), BLOCK_ROWS):
                own = slice(start, start + BLOCK_ROWS)
                texts = texts_of(text.iloc[own])
                scores.append(model.value.probability(
                    content_view(texts), metadata_view(texts, source.iloc[own], lang.iloc[own])))
            yield pd.Series(np.concatenate(scores))

    return docs.withColumn(score, probability("text", "source", "lang"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))
