"""Scoring of landed shards on small made-up visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from visitscore.config import FeatureWindow
from visitscore.plans import features
from visitscore.sources.sessions import SESSION_SCHEMA, read_sessions
from visitscore.streaming.shards import days_to_score, start_shard_scoring

FIRST = dt.date(2024, 3, 10)


def land(spark, folder, day, clients):
    """Write one day's shard with a two-hit visit per client."""
    start = int(dt.datetime(2024, 3, day, 9, tzinfo=dt.timezone.utc).timestamp())
    hits = [{"hitNumber": n, "time": n * 1000, "type": "PAGE", "isInteraction": True, "page": {"pagePath": "/home"}}
            for n in (1, 2)]
    rows = [{"clientId": c, "visitId": start, "visitNumber": day, "visitStartTime": start,
             "date": f"202403{day:02}", "hits": hits} for c in clients]
    spark.createDataFrame(rows, SESSION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def catch_up(spark, folder, results, checkpoint):
    """Store the number of retained sessions instead of a model's score."""
    start_shard_scoring(
        spark, folder, lambda features, day: features.select("clientId", "count_session", F.lit(day).alias("prediction_date")),
        results, checkpoint, FIRST, lookback_days=3).awaitTermination()
    return sorted(tuple(r) for r in spark.read.parquet(results).collect())


def test_late_shards_and_restarts_end_in_the_same_table(spark, tmp_path):
    folder, results, checkpoint = (str(tmp_path / n) for n in ("sessions", "results", "checkpoint"))
    land(spark, folder, 10, ["a", "b"])
    land(spark, folder, 12, ["a"])
    early = catch_up(spark, folder, results, checkpoint)
    assert {(c, d.day) for c, _, d in early} == {("a", 10), ("b", 10), ("a", 12)}
    land(spark, folder, 11, ["a", "c"])  # late: also counts on the 12th
    late = catch_up(spark, folder, results, checkpoint)
    assert {(c, d.day) for c, _, d in late} == {("a", 10), ("b", 10), ("a", 11), ("b", 11), ("c", 11), ("a", 12), ("c", 12)}
    assert late != early
    assert catch_up(spark, folder, results, checkpoint) == late
    assert catch_up(spark, folder, str(tmp_path / "at_once"), str(tmp_path / "other")) == late


def test_days_that_a_shard_concerns():
    present = {"20240309", "20240310", "20240313", "20240314", "20240315"}
    assert [d.day for d in days_to_score({"20240310"}, present, FIRST, 3)] == [10, 13, 14]
    assert days_to_score(set(), present, FIRST, 3) == []


def test_days_that_land_together_share_one_reading_of_the_hits(spark, tmp_path, monkeypatch):
    folder, results, checkpoint = (str(tmp_path / n) for n in ("sessions", "results", "checkpoint"))
    for day, clients in ((9, ["a", "b"]), (10, ["a"]), (11, ["b", "c"]), (12, ["a"])):
        land(spark, folder, day, clients)
    readings, measure = [], features.measured_rows
    monkeypatch.setattr(features, "measured_rows", lambda *args: readings.append(1) or measure(*args))
    catch_up(spark, folder, results, checkpoint)
    assert readings == [1]


def test_shared_rows_give_the_features_of_a_window_of_its_own(spark, tmp_path):
    folder = str(tmp_path / "sessions")
    for day, clients in ((8, ["a", "b"]), (9, ["b", "b"]), (10, ["a", "c"]), (11, ["b", "c"])):
        land(spark, folder, day, clients)
    sessions = read_sessions(spark, folder)
    windows = [FeatureWindow(dt.date(2024, 3, 10), 3, 1), FeatureWindow(dt.date(2024, 3, 9), 1, 1)]
    shared = features.shared_measures(sessions, windows)
    for window in windows:
        own = features.build_features(sessions, window).orderBy("clientId").collect()
        assert own and features.features_of_measures(shared, window).orderBy("clientId").collect() == own
