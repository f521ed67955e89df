"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order at a rate equal to its target,
so a document finishes at (words its source has sent so far) / (its source's
target). A source whose target is larger than itself starts over, up to
``MAX_PASSES`` times. Sorting all documents by finish time and cutting the queue
where the total budget is spent gives the mix. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import totals_in_buckets
from ..sources.tables import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = 1.0, max_passes: int = MAX_PASSES) -> DataFrame:
    """Target of every source, from ``(source, source_size)``, one row per source.

    The sources, sorted with NULL last, take ``weights`` in turn and divide ``share``
    of the total size. No target exceeds ``max_passes`` times its source: with the
    sources sorted by the level at which they are full, the level the others reach is
    the largest one that the remaining budget gives at any source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(max_passes)
    by_level = Window.orderBy(F.col("_full") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("_full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    return (sizes.withColumn("weight", weight).withColumn("_full", full)
            .withColumn("_budget", F.sum("source_size").over(everything) * share)
            .withColumn("_level", (F.col("_budget") - filled) / open_weight)
            .withColumn("target", F.least("_full", F.col("weight") * F.max("_level").over(everything)))
            .select("source", "source_size", "weight", "target"))


def mix_sources(docs: DataFrame, size: str = "size", key: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``docs`` needs ``source``, ``key`` and the integer column ``size``. Every row is
    returned, also with 0 copies. A NULL source is a source like others. Rows without
    words have nothing to send: they take no part and get 0 copies, as do all rows
    of a source without words. Equal rows are queued one after the other. The same
    rows and seed always give the same mix. Columns named like the new ones are
    replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draw = F.xxhash64(F.col(key), F.lit(seed))
    dealt = (docs.withColumn("_draw", draw)
             .withColumn("_bucket", F.floor((F.shiftrightunsigned(draw, 11) / float(2**53)) * buckets)))
    # The unsigned draw orders the rows as the buckets do.
    order = [F.shiftrightunsigned("_draw", 1), F.col(key), F.col(size)]
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, max_passes), "targets")
    sent = (totals_in_buckets(dealt, ["source"], "_bucket", order, [size], "_position")
            .join(targets.select(F.col("source").alias("_source"), "source_size", "target"),
                  F.col("source").eqNullSafe(F.col("_source"))))

    def place(turn: int) -> Column:
        """Where the row stands in the queue on its source's given turn."""
        time = (F.col(f"cum_{size}") + turn * F.col("source_size")) / F.col("target")
        return F.struct(time.alias("time"), F.col("source").alias("source"),
                        F.col("_draw").alias("draw"), F.col(key).alias("key"))

    moving = (F.col(size) > 0) & (F.col("target") > 0)
    queue = (sent.where(moving)
             .select(F.col(size).alias("size"),
                     F.explode(F.array(*[place(t) for t in range(max_passes)])).alias("place"))
             .withColumn("_slice", F.least(F.floor(F.col("place.time") * buckets),
                                           F.lit(2 * buckets)).cast("long")))
    budget = targets.agg((F.sum("source_size") * share).alias("budget"))
    end = _end_of_queue(queue, budget)
    copies = sum((F.when(moving & (place(t) <= F.col("_end")), 1).otherwise(0)
                  for t in range(max_passes)), F.lit(0))
    return (sent.join(F.broadcast(end), how="left")
            .withColumn("copies", F.coalesce(copies, F.lit(0)))
            .drop("_end", "_source", "_bucket", "_draw", "_position", f"cum_{size}"))


def _end_of_queue(queue: DataFrame, budget: DataFrame) -> DataFrame:
    """One row, ``_end``: the last place that the budget still pays for.

    Slices of time hold about equally many words. Their totals show in which one the
    budget runs out, and only that slice is sorted row by row.
    """
    by_slice = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = (queue.groupBy("_slice").agg(F.sum("size").alias("_n"), F.max("place").alias("_last"))
              .withColumn("_through", F.sum("_n").over(by_slice)))
    slices = materialize(slices.join(F.broadcast(budget)), "slices")
    paid = slices.where(F.col("_through") <= F.col("budget")).select(F.col("_last").alias("_end"))
    cut = (slices.where(F.col("_through") > F.col("budget"))
           .agg(F.min(F.struct("_slice", (F.col("budget") - F.col("_through") + F.col("_n")).alias("left")))
                .alias("cut")).select(F.col("cut._slice").alias("_cut"), "cut.left"))
    by_place = Window.partitionBy("_slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    partly = (queue.join(F.broadcast(cut), F.col("_slice") == F.col("_cut"))
              .withColumn("_spent", F.sum("size").over(by_place))
              .where(F.col("_spent") <= F.col("left")).select(F.col("place").alias("_end")))
    return paid.unionByName(partly).agg(F.max("_end").alias("_end"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 5 : 2 : 1 over the sources takes from each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(materialize(docs, "sizes"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
