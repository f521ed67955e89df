"""Shard assignment through a weighted hash tree of regions, racks and shards.

A document descends the tree from the root. At every node each child draws a
number from the hash of the document key and the child's name, scaled by the
child's weight, and the lowest draw wins. A child's draw depends on nothing but
its own name and weight, so changing a weight only moves documents into or out
of that subtree. A new shard that opens its own region therefore takes documents
from everywhere and moves none between the old shards.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import totals_in_buckets


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where shard ``number`` stands and its share of the rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_topology(shards: int, regions: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards dealt over ``regions`` regions of ``racks`` racks each."""
    return [Shard(f"region{n % regions}", f"rack{n // regions % racks}", n)
            for n in range(shards)]


def add_shard(topology: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The topology with one more shard in a region of its own."""
    number = max((s.number for s in topology), default=-1) + 1
    return [*topology, Shard(f"region-of-{number}", "rack0", number, weight)]


def _children(topology: list[Shard]) -> dict[str, dict[str, float]]:
    """Weight of every child by node; a child weighs as much as its shards together."""
    nodes: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for s in topology:
        if s.weight > 0:
            path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"]
            for parent, child in zip(path, path[1:]):
                nodes[parent][child] += s.weight
    if not nodes:
        raise ValueError("the topology needs a shard with a positive weight")
    return nodes


def shard_of(key: Column, topology: list[Shard]) -> Column:
    """Shard number of a document key. NULL keys all share the shard that NULL hashes to."""
    tree = F.create_map(*[part for node, children in _children(topology).items() for part in (
        F.lit(node),
        F.array(*[F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight"))
                  for c, w in children.items()]))])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(2**53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _level in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(tree, node), draw))["name"]
    return F.element_at(F.split(node, "/"), -1).cast("int")


def assign_shards(docs: DataFrame, topology: list[Shard], key: str = "doc_id",
                  shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's shard and its slot, a gapless number from 0 within the shard.

    Every row gets a shard, repeated and NULL keys included; rows with the same key
    share a shard and take separate slots. Columns named like the new ones are
    replaced. An empty table gives no rows. Slots are counted in hash ranges of the
    key, so no task sees a whole shard.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (docs.withColumn(shard, shard_of(F.col(key), topology))
              .withColumn("_bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets))))
    numbered = totals_in_buckets(placed, [shard], "_bucket", [key], position="_position")
    return (numbered.withColumn(slot, (F.col("_position") - 1).cast("long"))
            .drop("_position", "_bucket"))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """All documents with size, checksum, shard and slot, and their shard after growth by one."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    topology = even_topology(shards)
    return assign_shards(docs, topology).withColumn(
        "grown_shard", shard_of(F.col("doc_id"), add_shard(topology)))
