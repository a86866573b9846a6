"""Inputs shared by the jobs: raw tables, the prepared feature rows and the served snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import prepare_features
from ..operators.snapshot import latest_snapshot, snapshot_columns
from ..session import use_utc
from ..sources.tables import read_table

# Snapshot clock and look-back used by the serving jobs.
SNAPSHOT_END = "2026-07-01 00:00:00"
LOOKBACK_DAYS = 3650


def raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "loan_applications")


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned application rows with derived features; exact repeats stay repeated."""
    return prepare_features(raw_applications(spark, data_dir))


def snapshot_with_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshot(prepared_rows(spark, data_dir), SNAPSHOT_END, LOOKBACK_DAYS)


def online_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest prepared row per applicant within the look-back range, view columns only."""
    return snapshot_with_ingestion(spark, data_dir).select(*snapshot_columns())
