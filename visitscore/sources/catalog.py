"""Input tables of the jobs, found by name under one base folder.

Each table is ``<base>/<name>.parquet`` (a file or a folder of files, with or
without ``date=`` partitions). Readers use declared schemas where the jobs
depend on exact types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .crm import read_excluded_users
from .results import read_results
from .sessions import read_sessions


@dataclass(frozen=True)
class Catalog:
    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def sessions(self) -> DataFrame:
        return read_sessions(self.spark, self.path("ga_sessions"))

    def results(self) -> DataFrame:
        return read_results(self.spark, self.path("propensity_results"))

    def excluded_users(self) -> DataFrame:
        return read_excluded_users(self.spark, self.path("excluded_users"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
