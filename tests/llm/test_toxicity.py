import random

import numpy as np

from visitscore.llm.toxicity import fit_severity, grade_toxic_texts, score_toxicity, telling_terms, terms


def made_up_texts(n, seed):
    """Neutral words, with more or fewer invented insults that have varying endings."""
    rng = random.Random(seed)
    texts, hits = [], []
    for _ in range(n):
        bad = rng.choice([0, 0, 0, 1, 3, 6])
        tokens = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(40)]
        tokens += [rng.choice(["zorgul", "quixxo", "vrumpi", "wuzzen"]) + rng.choice(["", "a", "um"]) for _ in range(bad)]
        rng.shuffle(tokens)
        texts.append(" ".join(tokens))
        hits.append(bad)
    return texts, np.array(hits)


def test_severity_orders_held_out_texts(spark):
    texts, hits = made_up_texts(1500, 1)
    toxic = (hits > 0).astype(int)
    bags = [terms(t) for t in texts]
    grade = grade_toxic_texts(bags, toxic)
    assert set(grade) == {0, 1, 2, 3} and (grade[hits == 0] == 0).all()
    model = fit_severity(bags, grade)
    sample = spark.createDataFrame([(i, t, int(f)) for i, (t, f) in enumerate(zip(texts, toxic))], "doc_id int, text string, flag int")
    reduced, flags = telling_terms(sample)
    assert (flags == toxic).all() and fit_severity(reduced, grade).weights == model.weights
    assert (np.diff(model.thresholds) > 0).all()
    new, new_hits = made_up_texts(400, 2)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*new, None, "", "zorgul " * 60000])],
                                 "doc_id int, text string, severity string")
    rows = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert len(rows) == 403 and not rows[400]["toxic"] and not rows[401]["toxic"] and rows[402]["toxic"]
    assert np.mean([rows[i]["toxic"] == (h > 0) for i, h in enumerate(new_hits)]) > 0.97
    by_hits = [np.mean([rows[i]["severity"] for i, h in enumerate(new_hits) if h == n]) for n in (0, 1, 3, 6)]
    assert by_hits == sorted(by_hits)


def test_without_examples(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    for texts, grade in (([], np.array([], int)), ([{b"a", b"b"}] * 20, np.zeros(20, int))):
        assert not any(r["toxic"] for r in score_toxicity(docs, fit_severity(texts, grade)).collect())
    assert score_toxicity(docs.limit(0), fit_severity([], np.array([], int))).count() == 0
