"""Language identification: coder laws, counts by hand, held-out texts. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from visitscore.llm.language_id import (BATCH_BYTES, ContextTree, code_lengths, identify_language, learn_trees,
                                        windows)

WORDS = {"en": "the of and house river bright walking seven", "de": "der und Haus Fluss heller gehend sieben Straße",
         "fr": "le et maison rivière clair marchant sept forêt"}


def sentences(language, count, seed):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS[language].split(), 12)) + "." for _ in range(count)]


def tree(texts):
    found, times = np.unique(windows(texts)[0], return_counts=True)
    return ContextTree(found, times.astype(float))


def bits_by_hand(texts, context, byte):
    """Method C with exclusions, straight from the definition."""
    counts = {n: Counter() for n in range(4)}
    for text in texts:
        raw = b"\0\0\0" + text.encode()
        for i in range(3, len(raw)):
            for n in range(4):
                counts[n][raw[i - n:i], raw[i]] += 1
    bits, excluded = 0.0, set()
    for n in (3, 2, 1, 0):
        known = {b: c for (before, b), c in counts[n].items() if before == context[3 - n:]}
        open_bytes = {b: c for b, c in known.items() if b not in excluded}
        if open_bytes:
            size = sum(open_bytes.values()) + len(open_bytes)
            if byte in open_bytes:
                return bits - np.log2(open_bytes[byte] / size)
            bits -= np.log2(len(open_bytes) / size)
        excluded |= set(known)
    return bits + np.log2(256 - len(excluded))


def test_code_lengths_follow_the_definition():
    texts = sentences("de", 5, 1)
    model, rng = tree(texts), np.random.default_rng(2)
    raw = [t.encode() for t in texts + sentences("fr", 3, 3)]
    for _ in range(60):
        text = raw[rng.integers(len(raw))]
        i = rng.integers(3, len(text))
        byte = int(rng.integers(256)) if rng.random() < 0.3 else text[i]
        key = np.array([int.from_bytes(text[i - 3:i] + bytes([byte]), "big")], np.uint32)
        assert model.bits(key)[0] == pytest.approx(bits_by_hand(texts, text[i - 3:i], byte))


def test_probabilities_of_all_bytes_add_up_to_one():
    model = tree(sentences("en", 20, 4))
    for context in (b"the", b"\0\0\0", b"zzz", b"e o", b"\xff\0a"):
        keys = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint32)
        assert np.exp2(-model.bits(keys)).sum() == pytest.approx(1.0)


def test_windows_of_joined_texts_start_afresh():
    found, sizes = windows(["ab", None, "", "ß"])
    assert sizes.tolist() == [2, 0, 0, 2]
    assert [k.item().to_bytes(4, "big") for k in found] == [b"\0\0\0a", b"\0\0ab", b"\0\0\0\xc3", b"\0\0\xc3\x9f"]


def test_long_texts_count_in_full():
    models = [tree(sentences("en", 9, 5)), tree(sentences("de", 9, 5))]
    text = "the house " * (BATCH_BYTES // 8)
    whole, half = code_lengths(models, [text, None, text[:len(text) // 2]])[[0, 2]]
    assert np.allclose(whole, 2 * half, rtol=1e-3)


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, t, name, "kept") for name in WORDS for i, t in enumerate(sentences(name, 60, len(name)))]
    columns = "doc_id int, text string, lang string, _share string"
    training = spark.createDataFrame([*rows, (None, None, "en", ""), (7, "", "de", ""), (8, "the", None, "")], columns)
    new = [(i, t, name, "kept") for name in WORDS for i, t in enumerate(sentences(name, 20, 99))]
    odd = [(-1, None, "en", ""), (-2, "", "en", ""), (-3, "12 + 7!", "en", ""), (None, "the river", None, "")]
    got = identify_language(spark.createDataFrame(new + odd, columns), training.drop("_share")).collect()
    assert len(got) == len(new) + len(odd)
    for r in got:
        if r._share == "kept":
            assert r.language.predicted == r.lang and 0.9 < r.language.score <= 1
        elif r.doc_id is None:
            assert r.language.predicted == "en"
        else:
            assert (r.language.predicted, r.language.score) == ("und", 0.0)


def test_without_labels_everything_is_unknown(spark):
    docs = spark.createDataFrame([(1, "the river", None)], "doc_id int, text string, lang string")
    assert learn_trees(docs) == {}
    assert identify_language(docs, docs).first().language.predicted == "und"
    assert identify_language(docs.limit(0), docs.limit(0)).count() == 0
