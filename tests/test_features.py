"""Feature jobs on small made-up visits with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from visitscore.config import FeatureWindow
from visitscore.operators import hits as hit_views
from visitscore.operators import visitors
from visitscore.operators.visits import EventRules, cutting_payments, visit_table
from visitscore.plans.features import FEATURE_COLUMNS, FeatureParts, build_features
from visitscore.sources.sessions import SESSION_SCHEMA

def _ts(s: str) -> int:
    return int(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc).timestamp())


def _hit(n, secs, page, tid=None, inter=True, cat=None):
    return {"hitNumber": n, "time": secs * 1000, "type": "PAGE", "isInteraction": inter,
            "page": {"pagePath": page, "hostname": None, "pageTitle": None},
            "eventInfo": {"eventCategory": cat, "eventAction": None, "eventLabel": None},
            "transaction": {"transactionId": tid, "transactionRevenue": None}, "product": []}


def _visit(cid, start, source, hits, bounces=None, number=1):
    t = _ts(start)
    return {"clientId": cid, "fullVisitorId": "1", "userId": None, "visitId": t,
            "visitNumber": number, "visitStartTime": t, "date": start[:10].replace("-", ""),
            "channelGrouping": "Direct",
            "totals": {"newVisits": None, "bounces": bounces, "sessionQualityDim": None,
                       "timeOnSite": None, "pageviews": None, "hits": None, "transactions": None,
                       "transactionRevenue": None},
            "trafficSource": {"source": source, "medium": None, "keyword": None,
                              "isTrueDirect": None},
            "device": {"browser": None, "operatingSystem": None, "isMobile": None,
                       "deviceCategory": None},
            "geoNetwork": {"region": None, "latitude": None, "longitude": None},
            "hits": hits}


def test_worked_example(spark):
    """One made-up visitor with three visits around a purchase."""
    rows = [
        _visit("v1", "2024-01-05T10:00:00", "search", [_hit(1, 0, "/home"), _hit(2, 60, "/item")],
               number=1),
        _visit("v1", "2024-01-11T14:30:00", "email",
               [_hit(1, 0, "/item"), _hit(2, 30, "/cart"), _hit(3, 90, "/buy/processPayU", "t1")],
               number=2),
        _visit("v1", "2024-01-13T09:00:00", "direct", [_hit(1, 0, "/home")], bounces=1, number=3),
        _visit("null", "2024-01-12T09:00:00", "direct", [_hit(1, 0, "/home")]),
    ]
    sessions = spark.createDataFrame([Row(**r) for r in rows], SESSION_SCHEMA)
    out = build_features(sessions, FeatureWindow(dt.date(2024, 1, 11), 7, 10)).collect()
    assert len(out) == 1
    r = out[0].asDict()
    expected = dict(has_converted=1, count_session=2, count_hit=4, historic_session=90,
                    historic_session_page=90, current_session=30, avg_session_time=45.0,
                    single_page_rate=0.0, days_since_first_visit=6, time_earliest_visit=10.0,
                    time_latest_visit=14.5, avg_visit_time=12.0, bounce_rate=0.0,
                    days_since_last_visit=7, num_interactions=6, earliest_source="search",
                    latest_source="email")
    for k, v in expected.items():
        assert r[k] == v, k
    assert abs(r["visits_per_day"] - 2 / 7) < 1e-12
    assert list(out[0].asDict()) == FEATURE_COLUMNS


def test_cutoff_page_first_gives_no_row(spark):
    rows = [_visit("v2", "2024-01-12T10:00:00", "s", [_hit(1, 0, "/buy/processPayU", "t")])]
    sessions = spark.createDataFrame([Row(**r) for r in rows], SESSION_SCHEMA)
    assert build_features(sessions, FeatureWindow(dt.date(2024, 1, 11), 7, 10)).count() == 0


def test_payment_cuts_other_parts_of_its_visit(spark):
    """Only a made-up visit in two parts needs its payment looked up; each visit becomes one row."""
    split = _visit("v1", "2024-01-12T23:50:00", "s", [_hit(1, 0, "/a"), _hit(3, 9, "/buy/processPayU")])
    rows = [split, {**split, "date": "20240113", "visitNumber": 2, "hits": [_hit(2, 5, "/b"), _hit(4, 700, "/z")]},
            _visit("v2", "2024-01-12T10:00:00", "s", [_hit(1, 0, "/a"), _hit(2, 9, "/buy/processPayU"), _hit(3, 10, "/z")]),
            _visit("v3", "2024-01-12T10:00:00", "s", [_hit(1, 0, "/a")])]
    sessions = spark.createDataFrame([Row(**r) for r in rows], SESSION_SCHEMA)
    payments = cutting_payments(sessions.withColumn("row_payment", hit_views.row_payment_hit()))
    assert [(r.clientId, r.visit_pay_hit) for r in payments.collect()] == [("v1", 3)]
    visits = {r.clientId: r for r in visit_table(sessions).collect()}
    assert {c: (r.n_numbered, r.p_max, r.visit_pay_hit, len(r.numbers)) for c, r in visits.items()} == {
        "v1": (2, "/b", 3, 2), "v2": (1, "/a", 2, 1), "v3": (1, "/a", None, 1)}


def test_future_window_refused():
    w = FeatureWindow(dt.date(2026, 7, 10), 3, 5)
    with pytest.raises(ValueError):
        w.clamped(dt.date(2026, 7, 1))
    assert w.clamped(dt.date(2026, 7, 12)).scan_end == dt.date(2026, 7, 12)


def test_feature_table_rerun_replaces_only_its_date(spark, sf0001, tmp_path):
    from visitscore.plans.features import build_feature_table
    from visitscore.sources.catalog import Catalog

    sessions = Catalog(spark, sf0001).sessions()
    dest = str(tmp_path / "features")
    a = FeatureWindow(dt.date(2026, 2, 1), 30, 90)
    b = FeatureWindow(dt.date(2026, 3, 3), 30, 90)
    first = build_feature_table(sessions, a, dest, today=dt.date(2026, 7, 4)).count()
    build_feature_table(sessions, b, dest, today=dt.date(2026, 7, 4))
    again = build_feature_table(sessions, a, dest, today=dt.date(2026, 7, 4)).count()
    stored = spark.read.parquet(dest).groupBy("target_date").count().collect()
    assert first == again and len(stored) == 2


def _parts(spark):
    """Two made-up visitors: one buys on the second visit, one only looks around."""
    rows = [
        _visit("buyer", "2024-01-05T10:00:00", "search", [_hit(1, 0, "/home"), _hit(2, 60, "/item", inter=False)]),
        _visit("buyer", "2024-01-11T14:30:00", "email",
               [_hit(1, 0, "/item"), None, _hit(3, 90, "/buy/processPayU", "t1"), _hit(4, 95, "/thanks")], number=2),
        _visit("looker", "2024-01-12T23:00:00", "direct", [_hit(1, 0, "/home", inter=None)], bounces=1),
        _visit("outside", "2023-12-01T09:00:00", "direct", [_hit(1, 0, "/home")]),
        _visit("null", "2024-01-12T09:00:00", "direct", [_hit(1, 0, "/home")]),
    ]
    sessions = spark.createDataFrame([Row(**r) for r in rows], SESSION_SCHEMA)
    return FeatureParts(sessions, FeatureWindow(dt.date(2024, 1, 11), 7, 10))


def test_last_step_joins_stored_tables_only(spark):
    """Each join of large tables in one task takes memory of its own."""
    plan = _parts(spark).features()._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("Join ") <= 5


def test_scan_hits_and_conversions(spark):
    parts = _parts(spark)
    assert sorted(r.clientId for r in parts.rows.collect()) == ["buyer", "buyer", "looker"]
    flat = hit_views.flatten_hits(parts.rows)
    assert sorted((r.clientId, r.hitNumber, r.pagePath) for r in flat.collect()) == [
        ("buyer", 1, "/home"), ("buyer", 1, "/item"), ("buyer", 2, "/item"), ("buyer", 3, "/buy/processPayU"),
        ("buyer", 4, "/thanks"), ("looker", 1, "/home")]
    assert flat.where("hitNumber = 3").first().hit_time == dt.datetime(2024, 1, 11, 14, 31, 30)
    assert [tuple(r) for r in hit_views.first_conversion(parts.rows).collect()] == [
        ("buyer", _ts("2024-01-11T14:30:00"), 3)]
    stats = {r.clientId: (r.has_converted, r.num_interactions, r.active) for r in parts.stats.collect()}
    assert stats == {"buyer": (1, 5, True), "looker": (0, 0, True)}


def test_sessions_before_conversion(spark):
    visits = {(r.clientId, r.visitId): r for r in _parts(spark).sessions.collect()}
    assert set(visits) == {("buyer", _ts("2024-01-05T10:00:00")), ("buyer", _ts("2024-01-11T14:30:00"))}


def test_flags_read_products_and_events(spark):
    product = lambda *names: [{"productSKU": "s", "v2ProductName": "n", "v2ProductCategory": c,
                               "productPrice": 1, "productQuantity": 1} for c in names]
    hit = _hit(1, 0, "/item", cat="YouTube")
    hit["eventInfo"]["eventAction"] = "play"
    hit["product"] = product("Fresh Food/Fruit", None)
    bare = _hit(2, 5, "/item")
    bare["product"] = None
    last = _hit(3, 9, "/item") | {"product": product("Drinks", "Pet Supplies/Dog")}
    rows = spark.createDataFrame([Row(**_visit("a", "2024-01-05T10:00:00", "s", [hit, bare, None, last])),
                                  Row(**_visit("b", "2024-01-05T10:00:00", "s", [bare])),
                                  Row(**_visit("c", "2024-01-05T10:00:00", "s", None))], SESSION_SCHEMA)
    flags = {r.clientId: tuple(r)[1:] for r in visitors.keyword_flags(rows).collect()}
    assert flags == {"a": (1, 0, 1), "b": (0, 0, 0), "c": (0, 0, 0)}
    events = {r.clientId: tuple(r)[1:] for r in visitors.custom_event_flags(rows).collect()}
    assert events == {"a": (1, 0, 0, 0), "b": (0, 0, 0, 0)}


def test_event_rules_change_page_label_and_columns(spark):
    """One made-up visitor who only reaches the basket, under a shop's own rules."""
    rows = [_visit("v", "2024-01-10T10:00:00", "s", [_hit(1, 0, "/home"), _hit(2, 40, "/item", cat="YouTube")]),
            _visit("v", "2024-01-12T10:00:00", "s", [_hit(1, 0, "/home"), _hit(2, 30, "/Basket")], bounces=1, number=2)]
    rows[0]["totals"]["timeOnSite"] = 40
    sessions = spark.createDataFrame([Row(**r) for r in rows], SESSION_SCHEMA)
    window = FeatureWindow(dt.date(2024, 1, 11), 7, 10)
    basket = lambda page: F.lower(page).contains("basket")
    rules = EventRules(payment_page=basket, label=lambda hit: basket(hit["pagePath"]),
                       fields=("pagePath", "eventCategory"),
                       flags={"video": lambda hit: F.lower(hit["eventCategory"]) == "youtube"},
                       visit_sums={"time_on_site": F.col("totals.timeOnSite"), "hits": F.col("totals.hits")})
    plain = build_features(sessions, window).first()
    own = build_features(sessions, window, rules=rules).first()
    assert own.__fields__ == [*FEATURE_COLUMNS, "video", "time_on_site", "hits"]
    assert (plain.has_converted, plain.count_hit) == (0, 4)
    assert (own.has_converted, own.count_hit, own.video, own.time_on_site, own.hits) == (1, 3, 1, 40, 0)
    with pytest.raises(Exception, match="must give 0 or 1"):
        build_features(sessions, window, rules=EventRules(label=lambda hit: F.lit(2))).collect()
