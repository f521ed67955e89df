import random
import re

from visitscore.llm.decontamination import build_searches, find_contamination, search_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window=10):
    tokens, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(tokens) - n + 1):
                if tokens[j:j + n] == own[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(tokens), sorted(hit), sorted(found)


def made_up_texts(seed):
    """Texts over few words, so that windows repeat, overlap and nearly match."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "é", "x1", "Ü", "c"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, [9, 4, 2, 1, 1, 1], k=n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 30]))) for i in range(12)] + [(99, ""), (98, None), (3, "a a a")]
    docs = [text(rng.choice([0, 2, 12, 80])) for _ in range(25)]
    return docs + [docs[5] + " " + items[4][1], items[0][1], None, "", "...", docs[3]], items


def test_search_equals_brute_force():
    for seed in range(30):
        docs, items = made_up_texts(seed)
        for window in (1, 4, 10):
            searches = build_searches(items, window)
            for text in docs:
                assert search_text(text, searches) == brute(text, items, window)


def test_operator_in_one_pass_and_in_parts(spark):
    docs, items = made_up_texts(1)
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: brute(t, items) for i, t in enumerate(docs)}
    for size in (1 << 20, 60):
        rows = find_contamination(frame, benchmark, part_bytes=size).collect()
        assert {r["doc_id"]: (r["n_words"], r["hit_words"], r["items"]) for r in rows} == want
    assert find_contamination(frame.limit(0), benchmark).count() == 0
    assert all(r["items"] == [] for r in find_contamination(frame, benchmark.limit(0)).collect())
