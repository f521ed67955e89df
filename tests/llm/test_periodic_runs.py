"""Periodic runs against a search by hand. All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from visitscore.llm.periodic_runs import collapse_runs, find_runs


def runs_by_hand(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(all(words[start + k] == words[start + k + p] for k in range(length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(300))
def test_runs_match_a_search_by_hand(seed):
    rng = np.random.default_rng(seed)
    words = rng.integers(0, rng.integers(1, 4), rng.integers(0, 90))
    if seed % 2 and len(words) > 4:
        start = rng.integers(0, len(words) // 2)
        words[start:] = np.resize(rng.integers(0, 3, rng.integers(1, 14)), len(words) - start)
    assert [tuple(r) for r in find_runs(words.astype(np.int64))] == runs_by_hand(words.tolist())


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: " \n ", 4: "a\tb c\nd", 5: "no " * 6 + "end", 6: "no " * 5 + "end",
             7: "x y " * 5 + "x", 8: "é ü " * 200_000, 9: "no " * 6 + "end"}
    docs = spark.createDataFrame([(k, t, "kept") for k, t in texts.items()], "doc_id int, text string, repeats string")
    got = {r.doc_id: r for r in collapse_runs(docs, output="found").collect()}
    assert {k: [tuple(x) for x in r.found.runs] for k, r in got.items()} == {
        1: [], 2: [], 3: [], 4: [], 5: [(0, 6, 1)], 6: [], 7: [(0, 11, 2)], 8: [(0, 400_000, 2)], 9: [(0, 6, 1)]}
    assert [got[k].found.collapsed for k in range(1, 10)] == [
        "", "", "", "a b c d", "no end", "no no no no no end", "x y", "é ü", "no end"]
    assert got[1].repeats == "kept"
    assert collapse_runs(docs.limit(0)).count() == 0
    replaced = collapse_runs(docs).select("repeats.collapsed").collect()
    assert len(replaced) == 9


def test_periods_are_not_cut_by_other_documents(spark):
    docs = spark.createDataFrame([(i, "again again again") for i in range(50)], "doc_id int, text string").coalesce(1)
    assert collapse_runs(docs).where("size(repeats.runs) > 0").count() == 0


def test_two_periods_are_too_few():
    with pytest.raises(ValueError, match="three periods"):
        find_runs(np.zeros(9, np.int64), least_periods=2)
