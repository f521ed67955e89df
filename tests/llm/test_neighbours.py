import numpy as np
from pyspark.sql import functions as F

from visitscore.llm import neighbours
from visitscore.llm.neighbours import inner_products, nearest_neighbours


def exact(rows, query, own, count):
    ids = np.array([i for i, _ in rows])
    score = inner_products(own, np.array([v for _, v in rows]))
    score[ids == query] = -np.inf
    order = np.lexsort((ids, -score))[:count]
    return [(int(ids[i]), score[i]) for i in order if score[i] > -np.inf]


def test_recall_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 150 * 25 * 8)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + 0.4 * rng.normal(size=24)).tolist()) for i in range(2400)]
    rows[300:1100] = [(i, rows[300][1]) for i in range(300, 1100)]  # one vector a third of the time
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] + [1.0] * 23),
           (5004, [float("inf")] * 24), (5005, []), (None, [1.0] * 24)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, score int")
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    vectors = dict(rows)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, got in found.items():
        want = exact(rows, query, vectors[query], 20)
        assert [g[0] for g in sorted(got)] == list(range(1, 21))
        hits += len({g[1] for g in got} & {w[0] for w in want})
        if 300 <= query < 1100:
            assert [g[1:] for g in sorted(got)] == want
    assert hits / (20 * len(found)) > 0.93


def test_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0]), (2, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in nearest_neighbours(frame, F.col("vec_id") == 0).collect())
    assert got == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest_neighbours(frame, F.col("vec_id") == 9).count() == 0
