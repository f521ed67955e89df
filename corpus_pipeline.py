"""From raw documents to sharded training data, in stages that each store their result.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written
as Parquet and read again for the next stage. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitscore.llm.decontamination import find_contamination
from visitscore.llm.mixing import mix_sources, word_count
from visitscore.llm.near_duplicates import link_near_duplicates
from visitscore.llm.quality import score_quality
from visitscore.llm.sharding import assign_shards, even_topology
from visitscore.sources.tables import checkpoint_dir, materialize, warehouse_dir

SHARDS = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier thinks more likely bad than good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels, score="_quality").where("_quality >= 0.5").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each class of near-duplicate documents.

    It is the one with the smallest id; a stored row number decides between rows that
    repeat an id or have none. Texts without words resemble nothing, so of them only
    rows with the same id and text are copies.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    numbered = materialize(docs.withColumn("_place", place), "numbered")
    has_words = F.coalesce(F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False))
    linked = link_near_duplicates(numbered.where(has_words), key="_place")
    return (linked.where("class_id.row = _place.row").select(docs.columns)
            .unionByName(numbered.where(~has_words).dropDuplicates(["doc_id", "text"]).select(docs.columns)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).where(F.size("items") == 0).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    mixed = mix_sources(docs.withColumn("_size", word_count(F.col("text"))), size="_size")
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(docs.columns))


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot in the shard."""
    return assign_shards(docs, even_topology(SHARDS))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing each stage's result."""
    folder = f"{checkpoint_dir(spark) or warehouse_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
