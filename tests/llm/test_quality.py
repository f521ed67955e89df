import random

import numpy as np

from visitscore.llm.linear import fit_logistic, logit
from visitscore.llm.quality import score_quality


def made_up_documents(n, seed=1):
    """Good documents vary their words; bad ones repeat them and come mostly from one source."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        good = rng.random() < 0.7
        word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
        text = " ".join(word() for _ in range(40)) if good else " ".join([word()] * 20 + [word()] * 20)
        rows.append((i, text, "spam" if not good and rng.random() < 0.8 else "web", "en", int(good), "extra"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_documents(1200)
    odd = [(9001, None, None, None, None, None), (9002, "", "web", "en", None, "x"), (9003, "word " * 50000, "web", None, None, "x"),
           (5, rows[5][1], rows[5][2], "en", 1, "again")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, lang string, good int, quality_score string")
    labels = docs.where("doc_id < 500").selectExpr("doc_id", "good as quality").distinct()
    scored = {}
    result = score_quality(docs, labels, sample_rows=400).collect()
    assert len(result) == len(rows) + len(odd)
    for r in result:
        assert 0 <= r["quality_score"] <= 1
        assert scored.setdefault(r["doc_id"], r["quality_score"]) == r["quality_score"]
    right = [(scored[r[0]] >= 0.5) == bool(r[4]) for r in rows[500:]]
    assert np.mean(right) > 0.95


def test_documents_outside_the_sample_teach_the_views(spark):
    """Some bad documents have a word that no labelled one has; their source gives them away."""
    rows = [(i, "fine words that differ %d %d" % (i, i * 7) if i % 2 else "bad bad bad", "web" if i % 2 else "spam", "en")
            for i in range(4000)]
    rows += [(i, "new new new", "spam", "en") for i in range(4000, 4100)]
    rows += [(9999, "new new new", "web", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "doc_id % 2 AS quality")
    alone = score_quality(docs.where("doc_id < 300 OR doc_id = 9999"), labels)
    taught = score_quality(docs, labels)
    before, after = (t.where("doc_id = 9999").first().quality_score for t in (alone, taught))
    assert after < before


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame(made_up_documents(20), "doc_id long, text string, source string, lang string, good int, x string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["quality_score"] for r in score_quality(docs, labels).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_logistic_fit_is_a_minimum():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = (rng.random(300) < 1 / (1 + np.exp(-logit(x, np.array([1, -2, 0, 0.5, 0.3]))))).astype(float)
    w = fit_logistic(x, y)
    gradient = np.column_stack([x, np.ones(300)]).T @ (1 / (1 + np.exp(-logit(x, w))) - y) + w * [1, 1, 1, 1, 0.01]
    assert np.abs(gradient).max() < 0.05
