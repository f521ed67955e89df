"""Cross-entropy difference of two word n-gram models.

A target model counts the words and word pairs of chosen documents, a background
model those of all documents. Both share one vocabulary, every word of the corpus,
and one formula. A document that the target model predicts better than the
background model does looks like the target.

The counts grow with the corpus, so no task holds them all. Blocks of documents ask
for the n-grams they contain: each block sends its different n-grams once, with its
own counts, to the parts of the hash range; a part adds up the counts of all blocks
and answers each block. Rows are dealt to blocks by key and text together, and equal rows
travel as one with their number, so neither a missing nor a repeated key fills a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import texts_of, word_hashes, words

BLOCK_DOCUMENTS = 1000
PAIR_SHARE = 0.6  # weight of word pairs against single words
SHARED_SHARE = 0.2  # of the single-word estimate, from the shared vocabulary
_EVERY_WORD = np.uint64(0)  # stands for the empty n-gram, which counts all words


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text, and of each word with the one before it."""
    single = word_hashes(words(text))
    before = np.concatenate([[np.uint64(1)], single[:-1]]).astype(np.uint64) if len(single) else single
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) ^ (before >> np.uint64(31))) + single * np.uint64(3)
    return single, pairs * np.uint64(0xD6E8FEB86659FD93)


def _block_counts(texts: list[str | None], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams of several texts, in order, and their counts over all copies."""
    found = [np.concatenate(ngrams(t)) for t in texts]
    sizes = np.array([len(f) for f in found], np.int64)
    total = int(sizes @ copies) // 2
    ids, counts = np.unique(np.concatenate([np.array([], np.uint64), *found]), return_counts=True)
    for own, more in zip(found, copies - 1):
        if more and len(own):
            different, times = np.unique(own, return_counts=True)
            counts[np.searchsorted(ids, different)] += times * more
    return np.concatenate([[_EVERY_WORD], ids]).astype(np.uint64), np.concatenate([[total], counts]).astype(np.int64)


def _join_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for equal rows of a batch, with their number."""
    for batch in batches:
        alike = batch.groupby(["id", "text"], dropna=False, sort=False)["copies"]
        yield batch.assign(copies=alike.transform("sum"))[alike.cumcount() == 0]


def _pack(values: np.ndarray) -> bytes:
    """Integers with equal bytes side by side, which shuffles compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]


def _probability(pair, before, word, total, shared):
    """Interpolated chance of a word after the one before it."""
    single = (1 - SHARED_SHARE) * word / np.maximum(total, 1) + SHARED_SHARE * shared
    seen = before > 0
    return np.where(seen, PAIR_SHARE * pair / np.maximum(before, 1) + (1 - PAIR_SHARE) * single, single)


def cross_entropies(text: str | None, in_target: bool, ids: np.ndarray, background: np.ndarray,
                    target: np.ndarray) -> tuple[int, float | None, float | None]:
    """Words, and mean loss per word under the target and the background model.

    The text's own counts are left out of both models, so that no document is judged
    by a model that has read it. ``ids`` is sorted and holds all n-grams of the text.
    """
    single, pairs = ngrams(text)
    if not len(single):
        return 0, None, None
    places = np.searchsorted(ids, np.concatenate([single, pairs]))
    different, inverse, own = np.unique(places, return_inverse=True, return_counts=True)
    own, n = own[inverse], len(single)
    losses = []
    shared = None
    for counts, mine in ((background, True), (target, in_target)):
        rest = counts[places] - own * mine
        total = counts[0] - n * mine
        if shared is None:  # every word has a chance, seen elsewhere or not
            shared = (rest[:n] + 1) / (2 * (total + 1))
        before = np.concatenate([[0], rest[:n - 1]])
        losses.append(-np.log(_probability(rest[n:], before, rest[:n], total, shared)).mean())
    return n, float(losses[1]), float(losses[0])


def score_language(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cross-entropy of each document under both models: one row per row of ``docs``.

    ``target`` lists the keys of the target documents. Returns the key, ``n_words``,
    ``target_loss``, ``background_loss`` and ``loss_difference``; the lower the
    difference, the more the document resembles the target. Documents without words
    have NULL losses. Repeated rows count as often as they occur; rows with a NULL key
    belong to the background only. Without target documents the target model knows
    just the shared vocabulary.
    """
    blocks = docs.count() // BLOCK_DOCUMENTS + 1
    parts = blocks // 2 + 1
    kind = docs.schema[key].dataType.simpleString()
    own_rows = docs.select(F.pmod(F.xxhash64(key, text), F.lit(blocks)).alias("block"), F.col(key).alias("id"),
                           F.col(text).alias("text"), F.lit(1).cast("long").alias("copies"))
    wanted_ids = target.select(F.col(key).cast(kind).alias("id")).where("id is not null").distinct()
    marks = (own_rows.select("block", "id").where("id is not null").distinct().join(wanted_ids, "id", "left_semi")
             .select("block", "id", F.lit(None).cast("string").alias("text"), F.lit(0).cast("long").alias("copies")))
    rows = own_rows.mapInPandas(_join_copies, own_rows.schema).unionByName(marks)

    def split(group: pd.DataFrame) -> tuple[pd.DataFrame, list[str | None], np.ndarray]:
        """Rows, texts and whether they are in the target; rows with no copies only name target keys."""
        marks = group["copies"].to_numpy() == 0
        own = next(_join_copies([group[~marks]]))
        return own, texts_of(own["text"]), own["id"].isin(group["id"][marks]).to_numpy() & own["id"].notna().to_numpy()

    def part_limits(ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(ids, np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        own, texts, wanted = split(group)
        copies = own["copies"].to_numpy()
        ids, counts = _block_counts(texts, copies)
        chosen, chosen_counts = _block_counts([t for t, w in zip(texts, wanted) if w], copies[wanted])
        of_target = np.zeros(len(ids), np.int64)
        of_target[np.searchsorted(ids, chosen)] = chosen_counts
        limits = part_limits(ids)
        cut = lambda values: np.split(values, limits)
        return pd.DataFrame([
            (group["block"].iloc[0], p, _pack(np.diff(i, prepend=np.uint64(0))), _pack(b), _pack(t))
            for p, (i, b, t) in enumerate(zip(cut(ids), cut(counts), cut(of_target))) if len(i)],
            columns=["block", "part", "ids", "background", "target"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(_unpack(d), dtype=np.uint64) for d in group["ids"]]
        ids, places = np.unique(np.concatenate(asked), return_inverse=True)
        ends = np.cumsum([len(a) for a in asked])[:-1]
        out = {"block": group["block"], "part": group["part"]}
        for column in ("background", "target"):
            sums = np.zeros(len(ids), np.int64)
            np.add.at(sums, places, np.concatenate([_unpack(d) for d in group[column]]).astype(np.int64))
            out[column] = [_pack(c) for c in np.split(sums[places], ends)]
        return pd.DataFrame(out)

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own, texts, wanted = split(group)
        ids, _ = _block_counts(texts, own["copies"].to_numpy())
        answers = answers.sort_values("part")
        background, of_target = (np.concatenate([_unpack(d) for d in answers[c]]).astype(np.int64)
                                 for c in ("background", "target"))
        scores = [cross_entropies(t, bool(w), ids, background, of_target) for t, w in zip(texts, wanted)]
        out = pd.DataFrame(scores, columns=["n_words", "target_loss", "background_loss"])
        return out.assign(id=own["id"].to_numpy(), copies=own["copies"].to_numpy())[
            ["id", "copies", "n_words", "target_loss", "background_loss"]]

    answers = (rows.groupBy("block")
               .applyInPandas(ask, "block long, part int, ids binary, background binary, target binary")
               .groupBy("part").applyInPandas(answer, "block long, part int, background binary, target binary"))
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, f"id {kind}, copies long, n_words long, target_loss double, background_loss double")
    each = scored.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select(F.col("id").alias(key), "n_words", "target_loss", "background_loss",
                         (F.col("target_loss") - F.col("background_loss")).alias("loss_difference"))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-entropy difference of every document, with the documents labelled good as target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")
    return score_language(docs, good)
