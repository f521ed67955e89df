import math
import random
import uuid
from collections import Counter

import pytest

from visitscore.llm import language_model
from visitscore.llm.language_model import PAIR_SHARE, SHARED_SHARE, score_language


def brute(docs, target):
    """The two losses with plain dictionaries, leaving each document's own counts out."""
    tokens = [(t or "").split() for _, t in docs]
    chosen = [i is not None and i in target for i, _ in docs]

    def counts(rows):
        count = Counter()
        for row in rows:
            count.update(row)
            count.update(zip([None, *row], row))
            count[()] += len(row)
        return count

    whole, part = counts(tokens), counts([t for t, c in zip(tokens, chosen) if c])
    result = []
    for row, own_target in zip(tokens, chosen):
        own, losses = counts([row]), []
        rest = lambda c, mine, gram: c[gram] - mine * own[gram]
        shared = {w: (rest(whole, 1, w) + 1) / (2 * (rest(whole, 1, ()) + 1)) for w in row}
        for count, mine in ((part, own_target), (whole, 1)):
            loss = 0
            for before, word in zip([None, *row], row):
                p = (1 - SHARED_SHARE) * rest(count, mine, word) / max(rest(count, mine, ()), 1) + SHARED_SHARE * shared[word]
                seen = rest(count, mine, before) if before is not None else 0
                if seen > 0:
                    p = PAIR_SHARE * rest(count, mine, (before, word)) / seen + (1 - PAIR_SHARE) * p
                loss -= math.log(p)
            losses.append(loss / len(row) if row else None)
        result.append((len(row), *losses))
    return result


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_DOCUMENTS", 9)
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choices(words, k=rng.choice([1, 2, 30])))
    docs = [(i, text(["a", "b", "c", "dé", "e"] if i % 3 else ["a", "x", "y", "z"])) for i in range(60)]
    docs += [(100, None), (101, ""), (None, "a b"), (5, "a x"), (102, "new " * 40000)]
    target = {i for i in range(60) if i % 3 == 0} | {100, 5000}
    frame = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, n_words string")
    keys = spark.createDataFrame([(i,) for i in target] + [(None,), (0,)], "doc_id long")
    got = sorted((str(r["doc_id"]), r["n_words"], r["target_loss"] or 0, r["background_loss"] or 0)
                 for r in score_language(frame, keys).collect())
    want = sorted((str(i), n, t or 0, b or 0) for (i, _), (n, t, b) in zip(docs, brute(docs, target)))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        assert g[2:] == pytest.approx(w[2:])
    assert score_language(frame, keys.limit(0)).count() == len(docs)
    assert score_language(frame.limit(0), keys).count() == 0


def test_no_key_fills_a_block(spark, monkeypatch, tmp_path):
    inner = language_model._block_counts

    def noted(texts, copies):
        (tmp_path / uuid.uuid4().hex).write_text(str(len(texts)))
        return inner(texts, copies)

    monkeypatch.setattr(language_model, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(language_model, "_block_counts", noted)
    rows = [(None if i % 2 else 7, f"w{i} x y") for i in range(400)] + [(8, "same text")] * 400
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert score_language(docs, docs.where("doc_id = 7").select("doc_id")).count() == len(rows)
    assert max(int(file.read_text()) for file in tmp_path.iterdir()) < 40
