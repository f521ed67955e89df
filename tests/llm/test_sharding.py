from collections import Counter

from pyspark.sql import functions as F

from visitscore.llm.sharding import Shard, add_shard, assign_shards, even_topology, shard_of


def test_weights_slots_and_odd_rows(spark):
    topology = [Shard("a", "r0", 0, 3.0), Shard("a", "r1", 1, 1.0), Shard("b", "r0", 2, 4.0),
                Shard("b", "r0", 3, 0.0)]
    keys = [(i, "old") for i in range(8000)] + [(None, "x"), (None, "x"), (7, "old"), (7, None)]
    docs = spark.createDataFrame(keys, "doc_id long, shard string")
    rows = assign_shards(docs, topology).collect()
    assert len(rows) == len(keys)
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == {0, 1, 2}
    for shard, weight in ((0, 3), (1, 1), (2, 4)):
        assert abs(counts[shard] - 1000 * weight) < 200
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(counts[shard]))
    assert len({r["shard"] for r in rows if r["doc_id"] == 7}) == 1
    assert assign_shards(docs.limit(0), topology).count() == 0


def test_growth_moves_rows_only_into_the_new_shard(spark):
    old = even_topology(40)
    ids = spark.range(20000)
    moved = (ids.select(shard_of(F.col("id"), old).alias("old"),
                        shard_of(F.col("id"), add_shard(old)).alias("new"))
             .where("old <> new").groupBy("new").count().collect())
    assert [r["new"] for r in moved] == [40]
    assert 300 < moved[0]["count"] < 700


def test_reweighting_moves_rows_only_between_the_changed_subtree_and_others(spark):
    old = even_topology(8, regions=2, racks=2)
    new = [Shard(s.region, s.rack, s.number, 2.0 if s.number == 0 else 1.0) for s in old]
    changed = {s.number for s in old if s.region == old[0].region}
    moves = (spark.range(5000).select(shard_of(F.col("id"), old).alias("old"),
                                      shard_of(F.col("id"), new).alias("new"))
             .where("old <> new").distinct().collect())
    assert moves and all(r["new"] in changed for r in moves)
