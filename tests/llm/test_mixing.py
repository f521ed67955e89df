import random

import pytest
from pyspark.sql import functions as F

from visitscore.llm.mixing import mix_sources, source_targets, word_count


def fill(sizes, weights, share=1.0, passes=3):
    """Targets by resharing what full sources leave over until none is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if passes * sizes[s] < weight[s] * level}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = passes * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = {f"s{i}é": rng.choice([0, 3, 50, 1000, 9000]) for i in range(9)} | {None: 40, "Z": 7}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
                              (5.0, 2.0, 1.0)).collect()
        want = fill(sizes, (5.0, 2.0, 1.0))
        assert {r["source"]: r["target"] for r in rows} == pytest.approx(want)


def test_mix_follows_the_queue(spark):
    rng = random.Random(5)
    docs = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, 1, 5, 20, 60]), "kept")
            for i in range(3000)] + [(None, "a", 5, "x")] * 2 + [(1, "b", 9, "x")] * 3
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long, target string")
    rows = mix_sources(frame).collect()
    again = mix_sources(frame.repartition(5)).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(key, rows)) == sorted(map(key, again))
    assert len(rows) == len(docs)
    assert {r["copies"] for r in rows} <= {0, 1, 2, 3}
    budget = sum(d[2] for d in docs)
    total = sum(r["copies"] * r["size"] for r in rows)
    assert budget - 240 < total <= budget
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 60
    assert all(r["copies"] == 0 for r in rows if r["size"] == 0)
    assert mix_sources(frame.limit(0)).count() == 0
    assert {r["copies"] for r in mix_sources(frame.where("size = 0")).collect()} == {0}


def test_word_count(spark):
    texts = ["a b", " a b\n\nc\t", "", None, "x" * 100000, " "]
    counts = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
              .select(word_count(F.col("t"))).collect()]
    assert counts == [2, 2, 0, 0, 1, 1]
