"""Daily scoring driven by newly landed session shards.

A file-source stream watches the session export and tells which shard dates
arrived. A shard counts in the features of its own day and of the days whose
lookback reaches it, so all of these are scored again from the full export. Each
day's scores replace that day's folder of the results table. The order in which
shards arrive, late shards and repeated batches therefore lead to the same table.
The stream's checkpoint records which files were handled, so that a stopped run
goes on where it was.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..config import AUDIENCE_THRESHOLD, FeatureWindow
from ..plans.features import features_of_measures, shared_measures
from ..plans.jobs import BACKTEST_WINDOW
from ..plans.modelling import prediction_rows, train_propensity_model
from ..sources.catalog import Catalog
from ..sources.sessions import SESSION_SCHEMA, read_sessions
from ..sources.tables import table_path

DAYS_AT_ONCE = 4  # days whose jobs run side by side
SCORES_SCHEMA = ("clientId string, predicted_has_converted int, "
                 "predicted_has_converted_probs array<struct<label:int,prob:double>>, prediction_date date")


def serving_window(day: dt.date, lookback_days: int = 30) -> FeatureWindow:
    """Yesterday and today, with the lookback before them."""
    return FeatureWindow(day - dt.timedelta(days=1), lookback_days, 1)


def days_to_score(arrived: set[str], present: set[str], first_day: dt.date, lookback_days: int = 30) -> list[dt.date]:
    """Days from ``first_day`` on that have a shard and whose features read an arrived one."""
    days = sorted(dt.datetime.strptime(shard, "%Y%m%d").date() for shard in present)
    windows = {day: serving_window(day, lookback_days) for day in days if day >= first_day}
    return [day for day, w in windows.items() if any(w.first_shard <= s <= w.last_shard for s in arrived)]


def start_shard_scoring(spark: SparkSession, sessions_path: str, score: Callable[[DataFrame, dt.date], DataFrame],
                        results: str, checkpoint: str, first_day: dt.date, lookback_days: int = 30) -> StreamingQuery:
    """Score every day that the shards landed since the last run concern, then stop.

    ``score`` turns a day's features into the rows to store. Rows without a shard date
    concern no day. Call ``awaitTermination`` on the returned query.
    """
    stream = spark.readStream.schema(SESSION_SCHEMA).parquet(sessions_path).select("date")

    def shard_dates(rows: DataFrame) -> set[str]:
        """One value per calendar day."""
        return {r.date for r in rows.select("date").where("date is not null").distinct().collect()}

    def handle(batch: DataFrame, _epoch: int) -> None:
        sessions = read_sessions(spark, sessions_path)

        days = days_to_score(shard_dates(batch), shard_dates(sessions), first_day, lookback_days)
        if not days:
            return
        measured = shared_measures(sessions, [serving_window(day, lookback_days) for day in days])

        def store(day: dt.date) -> None:
            rows = score(features_of_measures(measured, serving_window(day, lookback_days)), day)
            rows.drop("prediction_date").write.mode("overwrite").parquet(f"{results}/prediction_date={day}")

        with ThreadPool(DAYS_AT_ONCE) as pool:
            pool.map(store, days, chunksize=1)

    return (stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def streaming_scoring_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every serving day, brought up to date with the shards that have landed.

    Each input folder has its own results table and checkpoint in the warehouse.
    """
    _, model = train_propensity_model(spark, base)
    folder = table_path(spark, f"streamed_scores/{hashlib.sha256(base.encode()).hexdigest()[:16]}")
    # Streams take folders or patterns, and the export may be a single file.
    start_shard_scoring(
        spark, Catalog(spark, base).path("{ga_sessions}"),
        lambda features, day: prediction_rows(model, features, day, AUDIENCE_THRESHOLD),
        f"{folder}/scores", f"{folder}/checkpoint", BACKTEST_WINDOW.target_date).awaitTermination()
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{folder}/scores")
