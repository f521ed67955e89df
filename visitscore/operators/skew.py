"""Skew-resilient lookups of per-visitor values.

Visitor-keyed data is heavily skewed: one crawler id can own a large share of
all visits. A plain shuffle join of visit rows to a per-visitor table sends
all of that id's rows to one task. ``join_per_key`` splits the keys instead:
the heaviest keys (a bounded list, so the broadcast has a proven size) are
joined map-side against a broadcast of their per-key rows, and every other
key goes through the ordinary shuffle join. Which keys count as hot changes
only the plan, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SkewPolicy:
    """When a key is hot, and how many hot keys may be broadcast.

    ``hot_key_rows``: a key with more rows than this is split off.
    ``max_hot_keys``: at most this many keys (the heaviest) are broadcast;
    the bound keeps the broadcast small whatever the data size.
    """

    hot_key_rows: int = 1_000_000
    max_hot_keys: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> "SkewPolicy":
        conf = spark.conf
        return cls(
            hot_key_rows=int(conf.get("spark.visitscore.skew.hotKeyRows", str(cls.hot_key_rows))),
            max_hot_keys=int(conf.get("spark.visitscore.skew.maxHotKeys", str(cls.max_hot_keys))),
        )


def hot_keys(rows: DataFrame, key: str, policy: SkewPolicy) -> list:
    """The heaviest keys of ``rows`` above the policy threshold, at most ``max_hot_keys``.

    Counting rows per key reads only the key column and combines map-side.
    The result is a bounded list (a vocabulary, not rows), so it is collected
    and used as a literal set; an empty list means no key needs splitting.
    """
    counts = (rows.where(F.col(key).isNotNull()).groupBy(key).count()
              .where(F.col("count") > F.lit(policy.hot_key_rows))
              .orderBy(F.col("count").desc(), F.col(key))
              .limit(policy.max_hot_keys))
    return [r[0] for r in counts.select(key).collect()]


def join_per_key(facts: DataFrame, per_key: DataFrame, key: str,
                 hot: list | None = None, how: str = "inner") -> DataFrame:
    """Attach the columns of ``per_key`` (at most one row per key) to ``facts``.

    ``hot`` lists keys to route through a broadcast of their per-key rows; it
    is bounded, as returned by :func:`hot_keys`. ``how`` is ``inner`` or
    ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if not hot:
        return facts.join(per_key, key, how)
    is_hot = F.col(key).isin(hot)
    hot_facts = facts.where(is_hot)
    cold_facts = facts.where(~is_hot | F.col(key).isNull())
    hot_rows = per_key.where(is_hot)
    cold_rows = per_key.where(~is_hot)
    return (hot_facts.join(F.broadcast(hot_rows), key, how)
            .unionByName(cold_facts.join(cold_rows, key, how)))
