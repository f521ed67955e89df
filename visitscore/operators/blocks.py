"""Sums over sparse design rows, computed block by block inside tasks.

Design vectors can have as many places as there are traffic sources. A block of rows
touches few of them, so each block becomes a small dense matrix over the columns that
occur in it. Sums over all blocks of a partition are added up on the executors, and the
driver receives one set of totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
GROUPED = 32  # partitions whose sums one task adds up


@dataclass(frozen=True)
class Block:
    """Some design rows: ``values`` holds their columns ``columns``, in rising order."""

    columns: np.ndarray
    values: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    weight: np.ndarray

    def among(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the (sorted) ``wanted`` columns stand in this block and in ``wanted``."""
        _, own, place = np.intersect1d(self.columns, wanted, assume_unique=True, return_indices=True)
        return own, place


def _block(part: pa.RecordBatch, intercept: bool) -> Block:
    size = part["size"][0].as_py()
    sizes = pc.list_value_length(part["indices"]).to_numpy(zero_copy_only=False)
    flat = part["indices"].flatten().to_numpy()
    occurs = np.zeros(size, dtype=bool)
    occurs[flat] = True
    columns = np.flatnonzero(occurs)
    values = np.zeros((len(part), len(columns) + intercept))
    values[np.repeat(np.arange(len(part)), sizes), (np.cumsum(occurs) - 1)[flat]] = part["values"].flatten().to_numpy()
    if intercept:
        columns = np.append(columns, size)
        values[:, -1] = 1.0
    return Block(columns, values, *(part[c].to_numpy(zero_copy_only=False) for c in ("label", "fold", "weight")))


def block_sums(rows: DataFrame, sums: Callable[[Iterator[Block]], Iterator[list[np.ndarray]]],
               lengths: list[int], intercept: bool) -> list[np.ndarray]:
    """:func:`partial_sums` over the blocks of :func:`sparse_rows`.

    The intercept, if wanted, is one more last column of each block. Blocks are cut from
    Arrow's flat arrays, so no row becomes an object of its own.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (_block(batch.slice(start, BLOCK_ROWS), intercept)
                 for batch in batches for start in range(0, len(batch), BLOCK_ROWS))
        for arrays in sums(parts):
            yield pa.RecordBatch.from_pydict({"sums": [np.concatenate(arrays).tobytes()]})

    return _totals(rows.mapInArrow(packed, "sums binary"), lengths)


def sparse_rows(rows: DataFrame) -> DataFrame:
    """``features`` as ``size``, ``indices`` and ``values``, with ``label``, ``fold`` and ``weight``.

    Folds count from 1. A missing ``fold`` or ``weight`` column counts as 1.
    """
    vector = F.unwrap_udt("features")
    places = F.coalesce(vector["size"], F.size(vector["values"]))
    indices = F.coalesce(vector["indices"], F.sequence(F.lit(0), places - 1))
    optional = [F.col(c) if c in rows.columns else F.lit(other).alias(c) for c, other in (("fold", 1), ("weight", 1.0))]
    return rows.select(places.alias("size"), indices.alias("indices"), vector["values"].alias("values"),
                       F.col("label").cast("double").alias("label"), *optional)


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt evenly to all cores and kept, for fits that pass over them many times.

    Stored rows are few bytes each, so Spark would read them in fewer tasks than there are cores.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).persist()


def partial_sums(rows: DataFrame, sums: Callable[[Iterator[pd.DataFrame]], Iterator[list[np.ndarray]]],
                 lengths: list[int]) -> list[np.ndarray]:
    """Totals of the arrays that ``sums`` yields for each partition, added on the executors.

    ``lengths`` are the sizes of those arrays. Without rows every total is 0.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for arrays in sums(batches):
            yield pd.DataFrame({"sums": [np.concatenate(arrays).tobytes()]})

    return _totals(rows.mapInPandas(packed, "sums binary"), lengths)


def _totals(packed: DataFrame, lengths: list[int]) -> list[np.ndarray]:
    """Add up in groups, then the groups, so that the driver receives a single array."""
    parts = packed.rdd.mapPartitionsWithIndex(lambda i, rows: ((i // GROUPED, np.frombuffer(r.sums)) for r in rows))
    groups = -(-parts.getNumPartitions() // GROUPED)
    if groups > 1:
        parts = parts.reduceByKey(np.add, groups).map(lambda group: (0, group[1]))
    total = parts.reduceByKey(np.add, 1).values().collect() if groups else []
    return np.split(np.array(total[0]) if total else np.zeros(sum(lengths)), np.cumsum(lengths)[:-1])
