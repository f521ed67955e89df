import random
import re

from visitscore.llm import near_duplicates
from visitscore.llm.near_duplicates import link_near_duplicates, prefix_length


def made_up_texts():
    """Families of edited copies, chains that drift apart, and unrelated texts."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.choice([3, 30, 120]))) for _ in range(150)]
    for family in range(12):
        tokens = [word() for _ in range(100)]
        for _ in range(12):
            if family % 2:
                tokens = list(tokens)
            copy = tokens if family % 2 else list(tokens)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(100)] = word()
            texts.append(" ".join(copy))
    texts += [texts[160]] * 40 + [texts[161].upper() + "!"] + ["", None, "...", "", "word " * 30000, "a b", "A  b"]
    rng.shuffle(texts)
    return texts


def brute(texts):
    def shingles(text):
        own = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [shingles(t) for t in texts]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)}
             for i, a in enumerate(sets)}
    classes = {}
    for i in links:
        if i not in classes:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in classes:
                    classes[j] = i
                    todo += links[j]
    return {i: (classes[i], len(links[i])) for i in links}


def test_links_and_classes_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    want = brute(texts)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    for tile in (256, 4):
        monkeypatch.setattr(near_duplicates, "TILE_SETS", tile)
        got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in link_near_duplicates(docs.repartition(5)).collect()}
        assert got.keys() == want.keys()
        # The bands may miss a rare pair right at the threshold.
        assert sum(got[i] != want[i] for i in want) <= 0.01 * len(want)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two three"), (4, "one two three"), (4, "one two three"), (None, "x")],
                                 "doc_id long, text string")
    got = sorted(map(str, (tuple(r)[2:] for r in link_near_duplicates(docs).collect())))
    assert got == ["(4, 2)", "(4, 2)", "(4, 2)", "(None, 0)"]
    assert link_near_duplicates(docs.limit(0)).count() == 0


def test_prefixes_shorten_with_the_threshold():
    assert [prefix_length(s) for s in (0.95, 0.8, 0.5, 0.1)] == [6, 4, 1, 1]
