"""All names, numbers and addresses here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from visitscore.llm.pii import STRICT, find_personal_data, fit_scorer, redact

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def certain(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def brute(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if certain(k, m[0])]
            for k, p in PLAIN.items()}


def texts():
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "_q%@mail-1.example.com.", "1.2.3.4", "256.1.1.1", "0001.0.0.0255", "1.2.3.4.5.6.7.8.9",
             "4111111111111111", "4111 1111-1111 1111", "4111111111111112", "+1 (269) 555-3296", "+49-30 1234567",
             "+1((", "é", "🎉", " ", " ", "\n", "-", "@", ".", "7", "word", "$"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    return made + ["", None, "a" * 60000, "1" * 60000, "4111111111111111 " * 300, "+1 (269) 555-3296 4111111111111111",
                   "a@b.c_d@e.f", "." * 9]


def test_certain_spans_equal_plain_search_and_stay(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts())],
                                 "doc_id long, text string, personal string").repartition(4)
    rows = find_personal_data(docs, fit_scorer(docs)).collect()
    assert len(rows) == len(texts())
    added = 0
    for r in rows:
        want = brute(r["text"])
        assert {k: [tuple(s) for s in r["certain"][k]] for k in STRICT} == want
        for k in STRICT:
            spans = [tuple(s) for s in r["personal"][k]]
            assert set(want[k]) <= set(spans) and len(set(spans)) == len(spans)
            added += len(spans) - len(want[k])
    assert added > 0


def test_rare_kinds_and_loose_forms_are_found(spark):
    """One document in 5,000 has an address that is spelled out; a few have phone numbers without a plus."""
    rows = [(i, {0: "mail john.doe (at) example.org now", 1: "call 555-201-3344 today"}.get(i % 5000, (
        "order 555 201 3344 7 of 1.2.3.4", "a@b.cd", "id 4111111111111112", "nothing")[i % 4])) for i in range(10_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = find_personal_data(docs, fit_scorer(docs)).where("doc_id IN (0, 1, 5000, 5001)")
    got = {r.doc_id: r for r in found.select("doc_id", redact(F.col("text"), F.col("personal")).alias("clean")).collect()}
    assert got[0].clean == got[5000].clean == "mail [private] now"
    assert got[1].clean == got[5001].clean == "call [private] today"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "no data"), (None, None)], "doc_id long, text string")
    assert find_personal_data(docs, fit_scorer(docs)).count() == 2
    assert find_personal_data(docs.limit(0), fit_scorer(docs.limit(0))).count() == 0


def test_redaction(spark):
    docs = spark.createDataFrame([("1.2.3.4 é a@b.cd, x",), ("clean",), ("",)], "text string")
    found = find_personal_data(docs.withColumn("doc_id", F.lit(1)), fit_scorer(docs.withColumn("doc_id", F.lit(1))))
    assert [r[0] for r in found.select(redact(F.col("text"), F.col("personal"))).collect()] == [
        "[private] é [private], x", "clean", ""]
