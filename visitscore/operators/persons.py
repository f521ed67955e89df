"""Persons behind browser ids, found through shared login accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

NO_ACCOUNT = ("", "null", "(not set)")


def _to_smallest(pairs: DataFrame, only_smaller: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node among them and itself.

    ``pairs`` holds ``(a, b)`` with ``a > b``. With ``only_smaller`` a node ties itself
    and its smaller neighbours; without, it ties its larger ones.
    """
    if only_smaller:
        near = pairs.unionByName(pairs.select("a", F.col("a").alias("b")))
    else:
        near = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    if not only_smaller:
        least = least.withColumn("least", F.least("a", "least"))
        near = near.where("b > a")
    return (near.join(least, "a").where("b > least")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def connected(pairs: DataFrame) -> DataFrame:
    """``(a, b)`` for every node but the smallest of its component, which is ``b``.

    ``pairs`` has text columns ``a > b``. Ties to larger and to smaller neighbours are
    redrawn in turn until nothing changes, which takes few passes even for long chains.
    Every pass is stored, so a lost executor costs one pass at most.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(pairs.distinct(), "persons")
    before = None
    while before != (now := state(edges)):
        before = now
        edges = materialize(_to_smallest(_to_smallest(edges, False), True), "persons")
    return edges


def person_map(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per browser id its person, the person's other browser ids, and whether the CRM excludes it.

    Browser ids that share an account, also through others, are one person, named by
    the smallest id. Blanks around account ids do not count, and placeholder accounts
    link nobody. A person is excluded when any of their browser or account ids is on
    the CRM list.
    """
    account = F.trim("userId")
    seen = materialize(
        rows.where("clientId is not null and clientId != 'null'")
        .select("clientId", F.when(~account.isin(*NO_ACCOUNT), account).alias("userId")).distinct(), "accounts")
    accounts = seen.where("userId is not null")
    first = accounts.groupBy("userId").agg(F.min("clientId").alias("b"))
    pairs = accounts.join(first, "userId").where("clientId > b").select(F.col("clientId").alias("a"), "b")
    persons = connected(pairs).select(F.col("a").alias("clientId"), F.col("b").alias("person_id"))

    def listed(column: str) -> DataFrame:
        return (excluded.select(F.trim(column).alias(column)).where(F.col(column).isNotNull()).distinct()
                .withColumn(f"{column}_listed", F.lit(True)))

    marked = (seen.join(listed("clientId"), "clientId", "left").join(listed("userId"), "userId", "left")
              .groupBy("clientId").agg(F.max(F.coalesce("clientId_listed", "userId_listed", F.lit(False)))
                                       .alias("listed"))
              .join(persons, "clientId", "left")
              .withColumn("person_id", F.coalesce("person_id", "clientId")))
    whole = marked.groupBy("person_id").agg(F.array_sort(F.collect_list("clientId")).alias("ids"),
                                            F.max("listed").alias("excluded"))
    return whole.select(F.explode("ids").alias("clientId"), "person_id", "ids", "excluded").select(
        "clientId", "person_id", F.array_remove("ids", F.col("clientId")).alias("associated_clientIds"), "excluded")
