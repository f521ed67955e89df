"""Near-duplicate documents: a similarity join on word shingles through MinHash bands.

Every distinct shingle set gets a signature, cut into one label per band. Sets meet
when the first hashes of a label agree. How many must agree follows from the
similarity threshold and the wanted recall, before any data is read. Sets that meet
are compared exactly, each pair in the first band where it meets. Crowded bands are
compared in tiles of bounded size, and only link counts and spanning links leave a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .text import texts_of, word_hashes, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 12, 6
RECALL = 0.995
TILE_SETS = 256  # a tile compares at most two blocks of about this many sets


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Longest label prefix at which a pair of this similarity meets often enough."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity**length)**TREES >= recall:
            return length
    return 1


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of all runs of five words; fewer words, but not none, are one shingle."""
    hashed = word_hashes(words(text.lower() if text else None))
    if not len(hashed):
        return hashed
    width = min(SHINGLE_WORDS, len(hashed))
    mixed = np.zeros(len(hashed) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashed[i:len(hashed) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


_FACTORS = np.random.default_rng(11).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(own: np.ndarray) -> bytes:
    """16 bits of the smallest hash under each hash function."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(own), 4096):
        least = np.minimum(least, (own[start:start + 4096, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(16)).astype("<u2").tobytes()


def _sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts_of(texts):
        own = shingles(text)
        rows.append((xxhash.xxh3_128_digest(own.tobytes()), signature(own)) if len(own) else (None, None))
    return pd.DataFrame(rows, columns=["set_id", "signature"])


def _node(tree: Column, length: int) -> Column:
    return F.xxhash64(tree, F.substring("signature", tree * (2 * DEPTH) + 1, F.lit(2 * length)))


def _runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows of each key, from batches sorted by it."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cuts = np.flatnonzero(rows[key].to_numpy()[1:] != rows[key].to_numpy()[:-1]) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield rows.iloc[start:end]
        rest = rows.iloc[cuts[-1]:] if len(cuts) else rows
    if rest is not None:
        yield rest


def _meeting_pairs(tile: pd.DataFrame, length: int) -> np.ndarray:
    """Matrix of the pairs that this tile compares: they meet in no earlier tree."""
    labels = np.stack([np.frombuffer(s, "<u2") for s in tile["signature"]]).reshape(len(tile), TREES, DEPTH)
    tree, block = int(tile["tree"].iloc[0]), tile["block"].to_numpy()
    meet = np.triu(np.ones((len(tile), len(tile)), bool), 1)
    if tile["low"].iloc[0] != tile["high"].iloc[0]:
        meet &= block[:, None] != block
    for earlier in range(tree):
        own = np.ascontiguousarray(labels[:, earlier, :length]).view(f"V{2 * length}")[:, 0]
        codes = np.unique(own, return_inverse=True)[1]
        meet &= codes[:, None] != codes
    return meet


def _links(sets: list[np.ndarray], meet: np.ndarray, similarity: float) -> np.ndarray:
    """Symmetric matrix of the compared pairs that are similar enough."""
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    linked = np.zeros_like(meet)
    present = np.zeros(flat.max() + 1, np.int32)
    for i in np.flatnonzero(meet.any(axis=1)):
        own = flat[starts[i]:starts[i] + sizes[i]]
        present[own] = 1
        common = np.add.reduceat(present[flat], starts)
        present[own] = 0
        linked[i] = meet[i] & (common >= similarity * (sizes + sizes[i] - common) - 1e-9)
    return linked | linked.T


def _groups(linked: np.ndarray) -> np.ndarray:
    """Smallest position that each position reaches over links."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        reached = np.zeros(len(linked), bool)
        reached[first] = root[first] < 0
        fresh = reached.copy()
        while fresh.any():
            fresh = linked[fresh].any(axis=0) & ~reached
            reached |= fresh
        root[reached] = first
    return root


def _same_component(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``) but the roots.

    Rounds of two steps turn each component into a star around its smallest node:
    larger neighbours, then smaller ones, are tied to the smallest neighbour.
    """
    def tie(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("n"), F.least("a", "m").alias("m"))
        return pairs.join(least, F.col("a") == F.col("n"))

    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = tie(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        smaller = tie(down)
        edges = materialize(
            smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smaller.select("a", F.col("m").alias("b"))).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def link_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                         text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``class_id`` and ``n_links`` to every document.

    Two documents are linked when the Jaccard similarity of their sets of five-word
    shingles reaches ``similarity``; case and punctuation do not count. ``n_links``
    counts the other rows a row is linked to, copies included. ``class_id`` is the
    smallest key among all rows that links connect. Texts without words have no
    links and are their own class. Rows with a NULL key take part, but name no class
    unless all keys in it are NULL. Columns named like the new ones are replaced.
    """
    length = prefix_length(similarity, recall)
    docs = docs.drop("class_id", "n_links")
    sketch = F.pandas_udf(_sketch, "set_id binary, signature binary")
    text_id = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    sketched = materialize(
        docs.select(F.col(key).alias("key"), text_id.alias("text_id"), sketch(text).alias("s"))
        .where("s.set_id is not null").select("key", "text_id", "s.*"), "sketches")
    sets = materialize(sketched.groupBy("set_id").agg(
        F.min("key").alias("key"), F.min("text_id").alias("text_id"), F.min("signature").alias("signature"),
        F.count(F.lit(1)).alias("copies")), "sets")

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    nodes = sets.select("set_id", "signature", tree.alias("tree")).select(
        "set_id", "tree", _node(F.col("tree"), length).alias("node"))
    shared = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / TILE_SETS).cast("int")
    tiles = (nodes.join(shared, "node")
             .withColumn("block", F.pmod(F.xxhash64("set_id", "node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .withColumn("tile", F.xxhash64("node", "low", "high"))
             .join(sets.drop("key"), "set_id").drop("node", "size", "other"))

    def with_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _runs(batches, "tile"):
            if len(tile) > 1:
                meet = _meeting_pairs(tile, length)
                if meet.any():
                    yield tile[(meet | meet.T).any(axis=1)]

    compared = materialize(tiles.repartition("tile").sortWithinPartitions("tile")
                           .mapInPandas(with_pairs, tiles.schema), "tiles")
    texts = (docs.select(text_id.alias("text_id"), F.col(text).alias("text"))
             .join(compared.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _runs(batches, "tile"):
            linked = _links([shingles(t) for t in tile["text"]], _meeting_pairs(tile, length), similarity)
            ids, has_link = tile["set_id"].to_numpy(), linked.any(axis=1)
            if has_link.any():
                yield pd.DataFrame({"set_id": ids, "root": ids[_groups(linked)],
                                    "links": linked @ tile["copies"].to_numpy()})[has_link]

    links = materialize(compared.join(texts, "text_id").repartition("tile").sortWithinPartitions("tile")
                        .mapInPandas(compare, "set_id binary, root binary, links long"), "links")
    roots = _same_component(links.where("set_id <> root").select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    grouped = (sets.join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
               .join(roots, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "key", F.coalesce("root", "set_id").alias("root"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    classes = grouped.groupBy("root").agg(F.min("key").alias("class_id"))
    by_text = (sketched.select("text_id", "set_id").distinct()
               .join(grouped.join(classes, "root"), "set_id")
               .select(F.col("text_id").alias("_text_id"), "class_id", "n_links"))
    return (docs.withColumn("_own_text", text_id)
            .join(by_text, F.col("_own_text") == F.col("_text_id"), "left")
            .withColumns({"class_id": F.when(F.col("_text_id").isNull(), F.col(key)).otherwise(F.col("class_id")),
                          "n_links": F.coalesce("n_links", F.lit(0))})
            .drop("_own_text", "_text_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of near-duplicate links of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return link_near_duplicates(docs).select("doc_id", "class_id", "n_links")
