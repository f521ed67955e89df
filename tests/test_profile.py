"""Profiling reports against brute-force pandas/NumPy versions on a real snapshot."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from visitscore.operators import profile as prof
from visitscore.plans import jobs


@pytest.fixture(scope="module")
def snap(spark, sf001):
    return jobs.training_snapshot(spark, sf001)


@pytest.fixture(scope="module")
def pdf(snap):
    return snap.toPandas()


def _num_cols(snap):
    return prof.roles(snap)[0]


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_column_info_and_missing(snap, pdf):
    info = {r.column_name: r for r in prof.column_info(snap).collect()}
    assert len(info) == 44
    for c in pdf.columns:
        assert info[c].non_null == int(pdf[c].notna().sum())
        assert info[c].n_rows == len(pdf)
    miss = prof.missing_report(snap).orderBy("rank").collect()
    expected = sorted(((int(pdf[c].isna().sum()), c) for c in pdf.columns),
                      key=lambda t: (-t[0], t[1]))
    assert [(r.missing, r.column_name) for r in miss] == expected


def test_describe_matches_numpy(snap, pdf):
    out = {r.column_name: r for r in prof.describe(snap).collect()}
    for c in _num_cols(snap):
        x = pdf[c].dropna().astype(float).to_numpy()
        r = out[c]
        assert r["count"] == len(x)
        if len(x):
            assert _close(r.mean, x.mean())
            q = np.quantile(x, [0.25, 0.5, 0.75])  # linear interpolation
            assert _close(r.q25, q[0]) and _close(r.q50, q[1]) and _close(r.q75, q[2])
            assert _close(r.min, x.min()) and _close(r.max, x.max())
        if len(x) > 1:
            assert _close(r.std, x.std(ddof=1), 1e-7)


def test_moments_match_numpy(snap, pdf):
    out = {r.column_name: r for r in prof.distribution_moments(snap).collect()}
    for c in _num_cols(snap):
        x = pdf[c].dropna().astype(float).to_numpy()
        if not len(x):
            continue
        r = out[c]
        d = x - x.mean()
        m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
        assert _close(r.median, float(np.median(x)))
        assert _close(r.std, math.sqrt(m2), 1e-7)
        if m2 > 0:
            assert _close(r.skewness, m3 / m2 ** 1.5, 1e-6)
            assert _close(r.kurtosis, m4 / m2 ** 2 - 3, 1e-6)
        else:
            assert r.skewness is None


def test_histogram_counts(snap, pdf):
    rows = prof.histogram_report(snap).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column_name, []).append(r)
    for c, bins in by_col.items():
        x = pdf[c].dropna().astype(float).to_numpy()
        assert sum(b["count"] for b in bins) == len(x)
        if x.min() == x.max():
            assert len(bins) == 1 and bins[0].density is None
        else:
            assert len(bins) == 10
            counts, _ = np.histogram(x, bins=10, range=(x.min(), x.max()))
            assert sorted(b["count"] for b in bins) == sorted(int(v) for v in counts) or \
                sum(abs(b["count"] - int(counts[b.bin - 1])) for b in bins) <= 2


def test_label_correlation_and_matrix(snap, pdf):
    out = {r.column_name: r for r in prof.label_correlation(snap).collect()}
    y = pdf["has_converted"].astype(float)
    for c, r in out.items():
        both = pdf[[c, "has_converted"]].dropna().astype(float)
        if len(both) < 2 or both[c].std() == 0 or both["has_converted"].std() == 0:
            assert r.r is None
        else:
            assert _close(r.r, float(np.corrcoef(both[c], both["has_converted"])[0, 1]), 1e-7)
    mat = prof.correlation_matrix(snap).collect()
    n = len(_num_cols(snap))
    assert len(mat) == n * n
    sym = {(r.x, r.y): r.r for r in mat}
    for (a, b), v in sym.items():
        assert _close(v, sym[(b, a)]) if v is not None else sym[(b, a)] is None
        both = pdf[[a, b]].dropna().astype(float) if a != b else pdf[[a]].dropna().astype(float)
        xa = both[a].to_numpy()
        xb = both[b].to_numpy() if a != b else xa
        if len(xa) < 2 or xa.std() == 0 or xb.std() == 0:
            assert v is None
        else:
            assert _close(v, float(np.corrcoef(xa, xb)[0, 1]), 1e-7)
    del y


def test_vif_matches_least_squares(snap, pdf):
    out = {r.column_name: r.vif for r in prof.vif(snap).collect()}
    cols = list(out)
    x = pdf[cols].dropna().astype(float).to_numpy()
    for i, c in enumerate(cols):
        others = np.delete(x, i, axis=1)
        beta, *_ = np.linalg.lstsq(others, x[:, i], rcond=None)
        rss = float(((x[:, i] - others @ beta) ** 2).sum())
        tss = float((x[:, i] ** 2).sum())
        if rss <= 1e-9 * tss:
            assert out[c] == math.inf or out[c] > 1e6
        else:
            assert _close(out[c], tss / rss, 1e-5)


def test_value_tables(snap, pdf):
    num, cat = prof.roles(snap)
    card = {r.column_name: r for r in prof.cardinality(snap).collect()}
    for c in num + cat:
        vals = pdf[c].dropna()
        if c in cat and pdf[c].dtype == bool or (len(vals) and isinstance(vals.iloc[0], (bool, np.bool_))):
            vals = vals.map(lambda v: "true" if v else "false")
        assert card[c].distinct == vals.nunique()
        if c in cat and vals.nunique() < 50:
            assert list(card[c]["values"]) == sorted(vals.astype(str).unique())
    dup = {r.column_name: r.duplicates for r in prof.duplicate_value_counts(snap).collect()}
    for c in pdf.columns:
        assert dup[c] == len(pdf) - pdf[c].nunique(dropna=False)


def test_duplicate_rows(snap, pdf):
    cols = [c for c in pdf.columns if c not in ("clientId", "target_date")]
    got = prof.duplicate_rows(snap).count()
    assert got == int(pdf[cols].astype(str).duplicated().sum())


def test_cardinality_breakdown_ranks(snap, pdf):
    rows = prof.cardinality_breakdown(snap).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column_name, []).append(r)
    for c, rs in by_col.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        keys = [(-r.rate, r.value) for r in rs]
        assert keys == sorted(keys)
        assert all(r.positives > 0 for r in rs)


def test_class_balance(snap, pdf):
    r = prof.class_balance(snap).collect()[0]
    assert r.n_rows == len(pdf) and r.positives == int((pdf.has_converted == 1).sum())


def test_approx_quantiles_rank_error(snap, pdf):
    for r in prof.approx_quantiles(snap).collect():
        x = np.sort(pdf[r.column_name].dropna().astype(float).to_numpy())
        n = len(x)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below = int((x < v).sum())
            at_most = int((x <= v).sum())
            assert below <= p * n + 0.01 * n + 1e-9
            assert at_most >= p * n - 0.01 * n - 1e-9


def test_exact_quantiles_on_odd_values(spark):
    from visitscore.functions.quantiles import exact_quantiles, long_values

    rng = np.random.default_rng(7)
    # Made-up values with heavy ties, a constant column and NULLs.
    data = pd.DataFrame({
        "a": rng.integers(0, 5, 400).astype(float),
        "b": np.r_[rng.normal(size=399), [np.nan]],
        "c": np.full(400, 3.0),
    })
    df = spark.createDataFrame(data)
    got = exact_quantiles(long_values(df, ["a", "b", "c"]), [0.0, 0.1, 0.25, 0.5, 0.9, 1.0],
                          buckets=8).collect()
    for r in got:
        x = data[r.column_name].dropna().to_numpy()
        assert _close(r.value, float(np.quantile(x, r.p)), 1e-9)


def test_null_groups_and_empty_columns_are_reported(spark):
    rows = [("1", "a", None, 1), ("2", None, None, 0), ("3", None, None, 1), ("4", "a", None, None)]
    df = spark.createDataFrame(rows, "clientId string, channel string, nothing string, has_converted int")
    groups = {(r.value, r.has_converted): (r["count"], r.share)
              for r in prof.label_distribution_by_group(df, ["channel"]).collect()}
    assert groups == {("a", 1): (1, 0.5), ("a", None): (1, 0.5), (None, 0): (1, 0.5), (None, 1): (1, 0.5)}
    distinct = {r.column_name: r.distinct for r in prof.cardinality(df).collect()}
    assert distinct == {"clientId": 4, "channel": 1, "nothing": 0, "has_converted": 2}
