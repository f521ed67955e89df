"""Cleaning, encoding and sampling against brute-force pandas/NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from visitscore.operators import prep
from visitscore.plans import jobs


@pytest.fixture(scope="module")
def snap(spark, sf001):
    return jobs.training_snapshot(spark, sf001)


@pytest.fixture(scope="module")
def pdf(snap):
    return snap.toPandas()


def test_sparse_and_imputed(snap, pdf):
    rep = {r.column_name: r for r in prep.sparse_columns_report(snap).collect()}
    for c, r in rep.items():
        pct = 100.0 * pdf[c].isna().mean()
        assert abs(r.missing_pct - pct) < 1e-9 and r.dropped == (pct > 30)
    imputer, report = prep.fit_mean_imputer(snap)
    for r in report.collect():
        x = pdf[r.column_name]
        assert r.filled == int(x.isna().sum()) and abs(r.fill_value - x.mean()) < 1e-9
    filled = imputer.transform(snap).select(*imputer.fill).toPandas()
    assert not filled.isna().any().any()


def test_combine_classes_top_three(snap, pdf):
    combiner, report = prep.fit_class_combiner(snap)
    for c, kept in combiner.keep.items():
        vals = pdf[c].dropna().map(lambda v: ("true" if v else "false") if isinstance(v, (bool, np.bool_)) else str(v))
        counts = vals.value_counts()
        expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        assert sorted(kept) == sorted(k for k, _ in expected)
    rows = report.collect()
    assert all(r.combined == "Other" for r in rows if r.value is None)


def test_one_hot_vocabulary(snap, pdf):
    model, report = prep.fit_one_hot(snap)
    for c, levels in model.levels.items():
        vals = pdf[c].dropna().map(lambda v: ("true" if v else "false") if isinstance(v, (bool, np.bool_)) else str(v))
        assert levels == sorted(vals.unique())
    first = [r for r in report.collect() if r.dropped_first]
    assert len(first) == len([c for c in model.levels if model.levels[c]])


def _lloyd(x: np.ndarray, k: int) -> np.ndarray:
    lo, hi = x.min(), x.max()
    w = (hi - lo) / k
    c = lo + (np.arange(k) + 0.5) * w
    for _ in range(300):
        idx = np.argmin(np.abs(x[:, None] - c[None, :]), axis=1)
        new = np.array([x[idx == j].mean() if (idx == j).any() else c[j] for j in range(k)])
        if np.array_equal(new, c):
            break
        c = new
    return np.sort(c)


def test_kmeans_bins_match_numpy(snap, pdf):
    model = prep.fit_kmeans_bins(snap, jobs.KMEANS_BINS)
    for c, k in jobs.KMEANS_BINS.items():
        x = pdf[c].dropna().astype(float).to_numpy()
        assert np.allclose(model.centres[c], _lloyd(x, k), rtol=1e-9, atol=1e-9)


def test_quantile_bins(snap, pdf):
    edges, _ = prep.quantile_buckets(snap, "days_since_last_visit")
    x = np.sort(pdf["days_since_last_visit"].dropna().astype(float).to_numpy())
    n = len(x)
    for p in (0.25, 0.5, 0.75):
        v = x[max(math.ceil(p * n) - 1, 0)]
        assert v in edges
    labels = snap.select("count_hit", prep.quantile_labels(snap).alias("l")).toPandas()
    q75, q90 = np.quantile(pdf["count_hit"].astype(float), [0.75, 0.9])
    for v, lab in labels.itertuples(index=False):
        assert lab == ("zero" if v <= q75 else "low" if v <= q90 else "high")


def test_scalers(snap, pdf):
    cols = ["count_session", "bounce_rate"]
    z = prep.fit_standard_scaler(snap, cols).transform(snap.select("clientId", *cols)).toPandas()
    for c in cols:
        x = pdf[c].astype(float)
        s = x.std(ddof=1)
        expected = (x - x.mean()) / s if s > 0 else x * 0
        got = z.set_index("clientId")[c].reindex(pdf.clientId).to_numpy()
        assert np.allclose(got, expected.to_numpy(), equal_nan=True)
    mm = prep.fit_min_max_scaler(snap, ["avg_visit_time"])
    later = snap.sparkSession.createDataFrame([(-5.0,), (1e9,)], "avg_visit_time double")
    assert [r[0] for r in mm.transform(later).collect()] == [0.0, 1.0]


def test_one_vector_per_row_with_many_levels(spark):
    df = (spark.range(150_000).selectExpr("string(id) as clientId", "concat('s', id) as source", "id % 2 = 0 as odd",
                                          "id as hits").unionByName(spark.createDataFrame(
                                              [("x", None, None, 7)], "clientId string, source string, odd boolean, hits long")))
    model, report = prep.fit_one_hot(df, ["source", "odd"])
    assert report.count() == 150_002 and len(model.kept()) == 150_000
    rows = {r.clientId: r.features for r in
            model.transform(df, ["hits"]).where("clientId in ('0', '1', '4', 'x')").select("clientId", "features").collect()}
    place = {name: i + 1 for i, name in enumerate(model.names())}
    nonzero = {k: dict(zip(v.indices.tolist(), v.values.tolist())) for k, v in rows.items()}
    assert nonzero == {"0": {place["odd_true"]: 1.0}, "1": {0: 1.0, place["source_s1"]: 1.0},
                       "4": {0: 4.0, place["source_s4"]: 1.0, place["odd_true"]: 1.0}, "x": {0: 7.0}}


def test_label_codes_follow_the_sorted_values(spark):
    df = spark.createDataFrame([("a", 7), ("b", -1), ("c", None), ("d", 7)], "clientId string, has_converted int")
    assert sorted(map(tuple, prep.encode_label(df).collect())) == [("a", 1), ("b", 0), ("d", 1)]
