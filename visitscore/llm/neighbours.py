"""Approximate nearest neighbours by inner product with adaptive dimension scans.

Vectors get one more component that makes all of them equally long, so the largest
inner product becomes the smallest distance. A random rotation spreads distance
evenly over the components, and cells around centroids group the vectors. A query
scans the vectors of its nearest cells in blocks of columns. After each block a
hypothesis test compares the distance so far with the best distances known, and
vectors that are too far already are abandoned. Queries that probe the same cell scan
it together, and neighbouring cells share a task, so that a query carries its best
distances from cell to cell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000  # vectors that centroids and the number of probed cells are fitted on
CELL_ROWS = 500  # wanted vectors in a cell, up to MAX_CELLS cells
MAX_CELLS = 4096
BLOCK_BYTES = 32 << 20  # vectors that a task holds at a time
BLOCK_QUERIES = 1024
BATCH_QUERIES, BATCH_VECTORS = 128, 2048  # compared at a time
COLUMN_BLOCK = 16
TEST_FACTOR = 2.1  # how many standard errors a partial distance may lie beyond the limit
TARGET_RECALL = 0.98


@dataclass(frozen=True)
class CellIndex:
    """Rotation, common length, centroids and number of cells that a query visits."""

    rotation: np.ndarray
    length: float
    centroids: np.ndarray
    probes: int

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, rest]) @ self.rotation

    def queries(self, rows: np.ndarray) -> np.ndarray:
        """Queries, scaled to the common length, which leaves the order of neighbours as it is."""
        rows = rows * (self.length / np.linalg.norm(rows, axis=1, keepdims=True))
        return np.column_stack([rows, np.zeros(len(rows))]) @ self.rotation

    def nearest_cells(self, rows: np.ndarray, count: int) -> np.ndarray:
        distance = (self.centroids**2).sum(axis=1) - 2 * rows @ self.centroids.T
        return np.argsort(distance, axis=1, kind="stable")[:, :count]


def fit_index(sample: np.ndarray, length: float, rows: int, neighbours: int = NEIGHBOURS,
              recall: float = TARGET_RECALL, seed: int = 7) -> CellIndex:
    """Index for ``rows`` vectors, fitted on a sample of them.

    The number of probed cells is the smallest at which sampled queries find ``recall``
    of their true neighbours in the sample.
    """
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = CellIndex(rotation, length, np.zeros((1, len(rotation))), 1)
    points = index.vectors(sample)
    # Copies of a vector would take several centroids for themselves.
    different = np.unique(points.round(6), axis=0)
    cells = int(min(MAX_CELLS, max(1, rows // CELL_ROWS), len(different)))
    index = CellIndex(rotation, length, different[rng.choice(len(different), cells, replace=False)], cells)
    for _ in range(10):  # Lloyd steps; any centroids give right results
        own = index.nearest_cells(different, 1)[:, 0]
        sums = np.zeros_like(index.centroids)
        np.add.at(sums, own, different)
        count = np.bincount(own, minlength=cells)[:, None]
        index = CellIndex(rotation, length, np.where(count > 0, sums / np.maximum(count, 1), index.centroids), cells)
    asked = rng.choice(len(sample), min(len(sample), 400), replace=False)
    queries = index.queries(sample[asked])
    order = np.argsort(index.nearest_cells(queries, cells), axis=1)
    true = np.argsort(-(sample[asked] @ sample.T), axis=1, kind="stable")[:, :neighbours + 1]
    own = index.nearest_cells(points, 1)[:, 0]
    visit = np.sort(np.take_along_axis(order, own[true], axis=1).ravel())
    return CellIndex(rotation, length, index.centroids, int(visit[int(np.ceil(recall * len(visit))) - 1]) + 1)


def scan(queries: np.ndarray, vectors: np.ndarray, limits: np.ndarray,
         rounding: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the queries and vectors whose squared distance may be within the query's limit.

    A vector that no query needs any more is not read further.
    """
    width, left = vectors.shape[1], np.arange(len(vectors))
    so_far = np.zeros((len(queries), len(vectors)))
    near = np.ones(so_far.shape, bool)
    for start in range(0, width, COLUMN_BLOCK):
        end = min(start + COLUMN_BLOCK, width)
        asked, other = queries[:, start:end], vectors[left, start:end]
        so_far += (asked**2).sum(axis=1)[:, None] + (other**2).sum(axis=1) - 2 * asked @ other.T
        # With rotated vectors the first ``end`` components hold about end / width of a distance.
        slack = 1.0 if end == width else (1 + TEST_FACTOR / np.sqrt(end))**2
        near &= so_far <= (limits * (slack * end / width) + rounding)[:, None]
        needed = near.any(axis=0)
        if not needed.all():
            left, so_far, near = left[needed], so_far[:, needed], near[:, needed]
    row, column = np.nonzero(near)
    return row, left[column]


def sampled_limits(queries: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Squared distances within which each query has at least ``count`` of the vectors."""
    some = vectors[::max(1, len(vectors) // (10 * count))]
    if len(some) < count:
        return np.full(len(queries), np.inf)
    distance = (queries**2).sum(axis=1)[:, None] + (some**2).sum(axis=1) - 2 * queries @ some.T
    return np.partition(distance, count - 1, axis=1)[:, count - 1]


def inner_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products added component by component, so that equal vectors score equally.

    ``query`` is one vector, or one for each of ``vectors``.
    """
    total = np.zeros(len(vectors))
    for q, column in zip(np.asarray(query).T, vectors.T):
        total += q * column
    return total


def search_cells(index: CellIndex, query_ids: np.ndarray, queries: np.ndarray, probed: np.ndarray,
                 ids: np.ndarray, vectors: np.ndarray, cell: np.ndarray, neighbours: int) -> pd.DataFrame:
    """The best ``neighbours`` of each query among vectors in the cells that it probes.

    ``probed`` holds the cells of each query, ``cell`` the cell of each vector.
    """
    turned, rotated = index.queries(queries), index.vectors(vectors)
    scale, rounding = index.length / np.linalg.norm(queries, axis=1), 1e-11 * index.length**2
    limits = np.full(len(queries), np.inf)
    row, place, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    for c in np.unique(cell):
        asking, members = np.flatnonzero((probed == c).any(axis=1)), np.flatnonzero(cell == c)
        new = asking[np.isinf(limits[asking])]
        if len(new):  # One more than wanted, since the query's own row may be among them.
            limits[new] = sampled_limits(turned[new], rotated[members], neighbours + 1)
        for start in range(0, len(members), BATCH_VECTORS):
            part = members[start:start + BATCH_VECTORS]
            if not len(asking):
                break
            r, p = scan(turned[asking], rotated[part], limits[asking], rounding)
            r, p = asking[r], part[p]
            other = ids[p] != query_ids[r]
            r, p = r[other], p[other]
            row, place = np.concatenate([row, r]), np.concatenate([place, p])
            score = np.concatenate([score, inner_products(queries[r], vectors[p])])
            order = np.lexsort((ids[place], -score, row))
            row, place, score = row[order], place[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            last = rank == neighbours - 1
            limits[row[last]] = np.minimum(
                limits[row[last]], 2 * index.length**2 - 2 * scale[row[last]] * score[last] + rounding)
            row, place, score = (x[rank < neighbours] for x in (row, place, score))
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[place], "score": score})


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS,
                       sample_rows: int = SAMPLE_ROWS, recall: float = TARGET_RECALL,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row its nearest other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product in double precision; ties go to the smaller key.
    Vectors that are NULL, zero or hold NULL or non-finite components take no part,
    nor do rows with a NULL key. Rows with the query's own key are not its
    neighbours; rows that repeat both key and vector count once. All vectors must have
    one length. Small cells are packed into parts that fit a task; parts with many
    vectors or queries are split into blocks, each compared by a task of its own.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           is_query.alias("asks"))
            .where(F.col("id").isNotNull() & usable(F.col("v"))))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    count, length = rows.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("id"), "v").limit(sample_rows).select("v").toPandas()["v"]
    index = fit_index(np.stack(sample.to_list()), length, count, neighbours, recall)
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("array<int>")
    def cells(v: pd.Series, asks: pd.Series) -> pd.Series:
        matrix = np.stack(v.to_list()) if len(v) else np.zeros((0, len(index.rotation) - 1))
        if len(v) and asks.iloc[0]:
            return pd.Series(list(shared.value.nearest_cells(shared.value.queries(matrix), index.probes)))
        return pd.Series(list(shared.value.nearest_cells(shared.value.vectors(matrix), 1))) if len(v) else v

    placed = materialize(
        rows.select("id", "v", F.lit(False).alias("asks")).withColumn("cells", cells("v", "asks"))
        .select("id", "v", F.col("cells")[0].alias("cell")), "cells")
    asked = materialize(
        rows.where("asks").select("id", "v", F.lit(True).alias("asks")).distinct()
        .withColumn("cells", cells("v", "asks")).select("id", "v", "cells"), "queries")
    # One count per cell, so at most MAX_CELLS rows.
    sizes = np.zeros(len(index.centroids), int)
    for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[r.cell] = r.n
    room = max(1, BLOCK_BYTES // (8 * len(index.rotation)))
    part = np.unique((np.cumsum(sizes) - sizes) // room, return_inverse=True)[1]
    v_blocks = np.maximum(1, -(-np.bincount(part, sizes).astype(int) // room))
    parts_of = F.pandas_udf(lambda cells: pd.Series([np.unique(part[c]) for c in cells]), "array<int>")
    visits = asked.withColumn("part", F.explode(parts_of("cells")))
    blocks = materialize(
        visits.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("q_blocks"))
        .join(spark.createDataFrame(list(enumerate(v_blocks.tolist())), "part int, v_blocks int"), "part"), "blocks")

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    keys = ["part", "v_block", "q_block"]
    layout = spark.createDataFrame(list(enumerate(part.tolist())), "cell int, part int")
    stored = (placed.join(F.broadcast(layout), "cell").join(F.broadcast(blocks), "part")
              .withColumn("v_block", block("v_blocks")).withColumn("q_block", every("q_blocks"))
              .select(*keys, "id", "v", "cell"))
    asking = (visits.join(F.broadcast(blocks), "part").withColumn("q_block", block("q_blocks"))
              .withColumn("v_block", every("v_blocks")).select(*keys, "id", "v", "cells"))

    def search(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        others = others.assign(same=[v.tobytes() for v in others["v"]]).drop_duplicates(["id", "same"])
        # Of equal vectors, which tie, only those with the smallest keys can be among the nearest.
        others = others.sort_values("id", kind="stable")
        others = others[others.groupby("same").cumcount() <= neighbours]
        ids, cell, original = others["id"].to_numpy(), others["cell"].to_numpy(), np.stack(others["v"].to_list())
        return pd.concat([
            search_cells(shared.value, batch["id"].to_numpy(), np.stack(batch["v"].to_list()),
                         np.stack(batch["cells"].to_list()), ids, original, cell, neighbours)
            for _, batch in queries.groupby(np.arange(len(queries)) // BATCH_QUERIES)])

    found = (asking.groupBy(*keys).cogroup(stored.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double").distinct())
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
