"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts: how often each byte followed the last three,
two, one or no bytes. A text is charged, byte by byte, the bits that an arithmetic coder
with that tree would spend on it. A byte unknown in the longest context costs an escape,
and the next shorter context decides, without the bytes that the longer one knew. The
counts are frozen after training, so the bits of a byte depend on its last three bytes
alone: a task computes them once for each different window of four bytes and adds them
up over whole texts. The language that needs the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import texts_of

ORDER = 3  # bytes of context
DOCUMENTS_PER_LANGUAGE = 2_000  # expected number of documents that a tree learns from
MODEL_WINDOWS = 1 << 21  # windows of all languages together, the most frequent ones
BATCH_BYTES = 4 << 20
UNKNOWN = "und"


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it as one number, and the number of bytes of each text.

    The bytes before a text count as 0.
    """
    raw = [(text or "").encode() for text in texts]
    data = np.frombuffer((b"\0" * ORDER).join([b"", *raw]), np.uint8).astype(np.uint32)
    packed = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        packed |= data[ORDER - back:len(data) - back] << np.uint32(8 * back)
    sizes = np.array([len(r) for r in raw])
    # Drop the padding that starts every text but the first.
    own = np.ones(len(packed), bool)
    gaps = np.cumsum(sizes + ORDER)[:-1] - ORDER
    own[(gaps[:, None] + np.arange(ORDER)).ravel()] = False
    return packed[own], sizes


@dataclass(frozen=True)
class Level:
    """Contexts of one length: what followed them, and what a longer context excludes."""

    symbols: np.ndarray  # context and next byte, sorted
    counts: np.ndarray
    contexts: np.ndarray  # sorted
    total: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray  # count, one level down, of the bytes known here


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys, and whether they are there."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return place, sorted_keys[place] == wanted


class ContextTree:
    """Frozen counts of one language, from windows of four bytes and how often they occur."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels: list[Level] = []
        for order in range(ORDER + 1):
            short = keys & np.uint32((1 << (8 * (order + 1))) - 1)
            symbols, inverse = np.unique(short, return_inverse=True)
            sums = np.bincount(inverse, counts, len(symbols))
            contexts, own = np.unique(symbols >> np.uint32(8), return_inverse=True)
            excluded = np.zeros(len(contexts))
            if order:
                below = self.levels[-1]
                place, _ = _find(below.symbols, symbols & np.uint32((1 << (8 * order)) - 1))
                excluded = np.bincount(own, below.counts[place], len(contexts))
            self.levels.append(Level(symbols, sums, contexts, np.bincount(own, sums, len(contexts)),
                                     np.bincount(own, minlength=len(contexts)).astype(float), excluded))

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each window after the bytes before it."""
        out, left = np.zeros(len(keys)), np.arange(len(keys))
        fewer, gone = np.zeros(len(keys)), np.zeros(len(keys))  # excluded counts and bytes
        for order in range(ORDER, -1, -1):
            level = self.levels[order]
            short = keys[left] & np.uint32((1 << (8 * (order + 1))) - 1)
            context, seen = _find(level.contexts, short >> np.uint32(8))
            place, known = _find(level.symbols, short)
            if not len(level.contexts):
                continue
            total = np.where(seen, level.total[context] - fewer[left], 0.0)
            kinds = np.where(seen, level.distinct[context] - gone[left], 0.0)
            # Where the longer context knew every byte of this one, the escape is certain.
            size = np.where(total > 0, total + kinds, 1.0)
            share = np.where(known, level.counts[place], np.where(total > 0, kinds, 1.0)) / size
            out[left] -= np.log2(share)
            fewer[left] = np.where(seen, level.excluded[context], 0.0)
            gone[left] = np.where(seen, level.distinct[context], gone[left])
            left = left[~known]
        out[left] += np.log2(np.maximum(256.0 - gone[left], 1.0))
        return out


def code_lengths(trees: list[ContextTree], texts: list[str | None]) -> np.ndarray:
    """Bits of each text under each tree."""
    out, start = np.zeros((len(texts), len(trees))), 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end] or "") <= BATCH_BYTES):
            size += len(texts[end] or "")
            end += 1
        packed, sizes = windows(texts[start:end])
        different, inverse = np.unique(packed, return_inverse=True)
        text = np.repeat(np.arange(end - start), sizes)
        for j, tree in enumerate(trees):
            out[start:end, j] = np.bincount(text, tree.bits(different)[inverse], end - start)
        start = end
    return out


def window_counts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """How often each window occurs in each language, added up inside tasks first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, own in batch.groupby("language"):
                found, times = np.unique(windows(texts_of(own["text"]))[0], return_counts=True)
                yield pd.DataFrame({"language": name, "window": found.astype(np.int64), "times": times})

    rows = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).where("text is not null")
    return (rows.mapInPandas(count, "language string, window long, times long")
            .groupBy("language", "window").agg(F.sum("times").alias("times")))


def learn_trees(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                documents: int = DOCUMENTS_PER_LANGUAGE, model_windows: int = MODEL_WINDOWS) -> dict[str, ContextTree]:
    """A tree for each language that occurs in ``docs``.

    About ``documents`` whole texts of each language are counted, drawn by the hash of key
    and text. The trees keep the ``model_windows`` most frequent windows in all.
    """
    labelled = docs.where(F.col(language).isNotNull() & (F.length(text) > 0))
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not sizes:
        return {}
    spark = docs.sparkSession
    share = spark.createDataFrame([(name, documents / n) for name, n in sizes.items()], f"{language} string, _share double")
    draw = F.pmod(F.xxhash64(F.lit(13), key, text), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.join(F.broadcast(share), language).where(draw < F.col("_share"))
    counts = (window_counts(sample, text, language).orderBy(F.desc("times"), "language", "window")
              .limit(model_windows).toArrow().to_pandas())
    return {name: ContextTree(own["window"].to_numpy(np.uint32), own["times"].to_numpy(float))
            for name, own in counts.groupby("language")}


def identify_language(docs: DataFrame, training: DataFrame, text: str = "text", output: str = "language",
                      **learning) -> DataFrame:
    """Add a struct of the ``predicted`` language and its ``score`` from 0 to 1.

    The trees learn from ``training`` (see :func:`learn_trees`). The score is the
    probability of the language if all were equally frequent. A text that is missing or
    has no letters is ``und`` with score 0, and so is every text if ``training`` names no
    language. Ties go to the first language by name; equal texts get equal results. A
    column named like the new one is replaced.
    """
    trees = learn_trees(training, text, **learning)
    unknown = F.struct(F.lit(UNKNOWN).alias("predicted"), F.lit(0.0).alias("score"))
    if not trees:
        return docs.withColumn(output, unknown)
    names = sorted(trees)
    shared = docs.sparkSession.sparkContext.broadcast([trees[name] for name in names])

    @F.pandas_udf("predicted string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            bits = code_lengths(shared.value, texts_of(column))
            best = bits.argmin(axis=1)
            more = bits - bits.min(axis=1, keepdims=True)
            yield pd.DataFrame({"predicted": [names[b] for b in best], "score": 1 / np.exp2(-more).sum(axis=1)})

    has_letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(output, F.when(has_letters, predict(text)).otherwise(unknown))


def is_held_out(key: Column, parts: int = 5) -> Column:
    """One row in ``parts``, by the checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; one in five takes no part in training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"))
    return identify_language(docs, docs.where(~held_out), output="found").select(
        "doc_id", held_out.alias("held_out"), F.col("found.predicted").alias("lang_pred"), F.col("found.score").alias("score"))
