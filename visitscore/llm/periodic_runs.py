"""Stretches of text that repeat the same words over and over.

A run of period ``q`` is a maximal stretch in which every word equals the one ``q`` words
before. Runs are found by seeds and extension. Any run that counts, long enough for its
period, repeats some k-gram at distance ``q``; ``k`` depends only on the power of two
below ``q``. So for each power of two the k-grams are indexed, every place is paired with
the next one that holds the same k-gram, and the pairs at a fitting distance are extended
in both directions. Since ``k`` is no less than ``q``, the next place inside a run is
exactly one period away, which keeps the pairs as few as the words. For each distance a
mark shows how far it has been covered, so that no run is extended twice.

A task works on many documents at once: words carry their document's number, so equal
words of different documents differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import texts_of

LEAST_WORDS, LEAST_PERIODS = 6, 4
BATCH_CHARACTERS = 4 << 20  # of texts that are searched together; a longer text goes alone


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each different pair of numbers."""
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1]


def _repeated(names: np.ndarray) -> np.ndarray:
    return np.bincount(names)[names] > 1


def seeds(words: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which the words repeat, for all distances below each power of two.

    A place is dropped as soon as a short k-gram that starts there occurs only once.
    """
    half, size = words, 1  # names of the grams of ``size`` words, by place; -1: occurs once
    while size * least_periods <= len(words):
        periods = np.arange(size, 2 * size)
        # The k that every run of these periods repeats one period later.
        wanted = int((np.maximum(least_words, least_periods * periods) - periods).min())
        names, length = half, size
        doubled = None
        while length < wanted:
            step = min(length, wanted - length)
            alive = np.flatnonzero(names[:len(names) - step] >= 0)
            alive = alive[names[alive + step] >= 0]
            longer = np.full(len(names), -1)
            if len(alive):
                found = _names(names[alive], names[alive + step])
                longer[alive] = np.where(_repeated(found), found, -1)
            names, length = longer, length + step
            if length == 2 * size:
                doubled = names
        places = np.flatnonzero(names >= 0)
        order = places[np.argsort(names[places], kind="stable")]
        lag = np.diff(order)
        fits = (names[order[1:]] == names[order[:-1]]) & (lag >= size) & (lag < 2 * size)
        yield order[:-1][fits], lag[fits]
        if doubled is None or not (doubled >= 0).any():
            return
        half, size = doubled, 2 * size


def _equal_ahead(words: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many words in a row, from ``place`` in direction ``step``, equal those ``lag`` later."""
    total, width = 0, 16
    while True:
        if step > 0:
            a, b = words[place + total:place + total + width], words[place + lag + total:place + lag + total + width]
            a = a[:len(b)]
        else:
            end = place - total + 1
            start = max(0, end - width)
            a, b = words[start:end][::-1], words[start + lag:end + lag][::-1]
        other = np.flatnonzero(a != b)
        if len(other) or len(a) < width:
            return total + (int(other[0]) if len(other) else len(a))
        total, width = total + width, 2 * width


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and period of every run, by start, then period.

    A run has at least ``least_words`` words and ``least_periods`` (3 or more) times its
    smallest period.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods may repeat no k-gram that is as long as the period")
    runs = []
    for places, lags in seeds(words, least_words, least_periods):
        covered: dict[int, int] = {}
        for i in np.lexsort((places, lags)):
            place, lag = int(places[i]), int(lags[i])
            if place < covered.get(lag, 0):
                continue
            start = place - _equal_ahead(words, place, lag, -1) + 1
            end = place + _equal_ahead(words, place, lag, 1)
            covered[lag] = end
            if end + lag - start >= max(least_words, least_periods * lag):
                runs.append((start, end + lag - start, lag))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _batches(texts: list[str | None]) -> Iterator[list[str | None]]:
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text or "") > BATCH_CHARACTERS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text or "")
    if batch:
        yield batch


def collapse(texts: list[str | None], least_words: int, least_periods: int) -> pd.DataFrame:
    """Runs of each text, and the text with one period of each run left."""
    out = []
    for batch in _batches(texts):
        # Splits at blanks, tabs and line breaks only.
        tokens = [(text or "").encode().split() for text in batch]
        sizes = np.array([len(t) for t in tokens])
        starts = np.cumsum(sizes) - sizes
        flat = np.array([w for t in tokens for w in t], object)
        document = np.repeat(np.arange(len(batch)), sizes)
        words = _names(document, pd.factorize(flat)[0].astype(np.int64)) if len(flat) else np.zeros(0, np.int64)
        runs = find_runs(words, least_words, least_periods)
        owner = document[runs[:, 0]]
        bounds = np.searchsorted(owner, np.arange(len(batch) + 1))
        for tokens_of, start, first, last in zip(tokens, starts, bounds[:-1], bounds[1:]):
            own = runs[first:last] - [start, 0, 0]
            if len(own):
                change = np.zeros(len(tokens_of) + 1, int)
                np.add.at(change, own[:, 0] + own[:, 2], 1)
                np.add.at(change, own[:, 0] + own[:, 1], -1)
                tokens_of = [w for w, gone in zip(tokens_of, np.cumsum(change)) if not gone]
            out.append((*own.T, b" ".join(tokens_of).decode()))
    return pd.DataFrame(out, columns=["start", "length", "period", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS, output: str = "repeats") -> DataFrame:
    """Add a struct with the ``runs`` of each text and the ``collapsed`` text.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and ``period`` in
    words, by start, then period. ``collapsed`` holds the words, joined by single blanks,
    without those that repeat an earlier period of a run. Words are separated by blanks,
    tabs and line breaks. A missing or empty text has no runs and collapses to an empty
    one. Each row is searched for itself, so repeated rows get equal results. A column
    named like the new one is replaced.
    """
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            yield collapse(texts_of(column), least_words, least_periods)

    found = F.col("_found")
    return (docs.withColumn("_found", search(text))
            .withColumn(output, F.struct(
                F.arrays_zip(found["start"].alias("start"), found["length"].alias("length"),
                             found["period"].alias("period")).alias("runs"),
                found["collapsed"].alias("collapsed")))
            .drop("_found"))
