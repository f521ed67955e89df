"""Persons behind browser ids, and outcomes of propensity bands, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from visitscore.operators.persons import person_map
from visitscore.operators.scoring import band_outcomes

CRM = "clientId string, userId string"


def test_accounts_link_browsers_in_chains(spark):
    chain = [(f"c{n:02}", f"u{m}") for n in range(12) for m in (n, n + 1)]
    rows = spark.createDataFrame(
        [*chain, ("c03", None), ("x", " a "), ("y", "a"), ("y", "a"), ("z", "(not set)"), ("w", "(not set)"),
         ("null", "a"), (None, "a"), ("v", "")], CRM)
    excluded = spark.createDataFrame([(None, " u12"), ("w ", None), ("q", "(not set)")], CRM)
    found = {r.clientId: r for r in person_map(rows, excluded).collect()}
    browsers = [f"c{n:02}" for n in range(12)]
    assert set(found) == {*browsers, "x", "y", "z", "w", "v"}
    for c in browsers:
        assert (found[c].person_id, found[c].excluded) == ("c00", True)
        assert found[c].associated_clientIds == [b for b in browsers if b != c]
    assert tuple(found["y"]) == ("y", "x", ["x"], False)
    assert (found["z"].excluded, found["w"].excluded, found["v"].associated_clientIds) == (False, True, [])


def test_bands_meet_later_purchases(spark):
    day = dt.date(2024, 1, 10)
    scores = spark.createDataFrame(
        [(c, 0, [(1, p)], day) for c, p in (("a", 0.9), ("b", 0.8), ("c", 0.1), ("d", 0.2), ("e", None))],
        "clientId string, predicted_has_converted long, "
        "predicted_has_converted_probs array<struct<label:long,prob:double>>, prediction_date date")
    hits = "hits array<struct<transaction:struct<transactionId:string>>>"
    sessions = spark.createDataFrame(
        [("a", "20240111", [(("t1",),)]), ("a", "20240112", [(("t2",),)]), ("b", "20240110", [(("t3",),)]),
         ("c", "20240209", [((None,),), (("t4",),)]), ("d", "20240210", [(("t5",),)]), ("e", "20240111", None)],
        f"clientId string, date string, {hits}")
    rows = {r.band: tuple(r)[2:] for r in band_outcomes(scores, sessions).collect()}
    assert rows == {"high": (2, 1, 0.5, 1.25), "low": (2, 1, 0.5, 1.25), None: (1, 0, 0.0, 0.0)}
