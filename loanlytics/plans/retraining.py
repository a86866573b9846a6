"""Retraining as jobs that go live: on drift, month by month, and with the effect on every decision."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import drift, lineage
from ..operators.rules import rule_scores
from ..operators.training import CANDIDATES, CandidateSpec, score
from ..schema import MODEL_FEATURES, MODEL_NAME, MONITORED_COLUMNS
from ..session import run_folder, use_utc, utc
from ..sources.tables import parquet_sink, read_table
from .common import online_snapshot, prepared_rows
from .models import retrain_cycle, train_candidates
from .store import valid_requests

# The months judged, and where the first one's baseline ends.
MONTHS = [dt.datetime(2026, month, 1) for month in range(1, 8)]
RETRAIN_SHARE = 0.5

VERDICT_SCHEMA = ("month timestamp, baseline_end timestamp, drifted_columns bigint, drifted_share double, "
                  "retrained boolean, model_version bigint")


def _monthly_counts(prepared: DataFrame, folder: str) -> DataFrame:
    """How often each value occurs per month, written once; all comparisons read this table only."""
    spark, path = prepared.sparkSession, posixpath.join(folder, "counts")
    if not lineage.exists(spark, posixpath.join(path, "_SUCCESS")):
        months = prepared.withColumn("month", F.date_trunc("month", "submitted_at"))
        parquet_sink(drift.side_counts(months, MONITORED_COLUMNS, ["month"]), path)
    return spark.read.parquet(path)


def _drifted_columns(counts: DataFrame, baseline_end: dt.datetime, month: dt.datetime) -> int | None:
    """Columns of a month that drifted from all rows before ``baseline_end``; None for an empty month."""
    current = counts.where(F.col("month") == utc(month)).drop("month")
    if not current.head(1):
        return None
    before = counts.where(F.col("month") < utc(baseline_end)).groupBy("column", "value").agg(F.sum("n").alias("n"))
    report = drift.column_drift(drift.materialize(drift.merge_counts(before, current)))
    return report.where("drifted").count()


def _train_once(spark: SparkSession, rows: DataFrame, folder: str, registry: str,
                candidates: tuple[CandidateSpec, ...]) -> int:
    """Train and promote the next version; a training that was stopped after it had registered isn't repeated.

    The version to come is written down first, so the next start can tell whether the registry has it.
    """
    planned = posixpath.join(folder, "planned")
    if not lineage.exists(spark, posixpath.join(planned, "_SUCCESS")):
        parquet_sink(spark.createDataFrame([(lineage.next_version(spark, registry),)], "version bigint"), planned)
    version = spark.read.parquet(planned).first()["version"]
    if lineage.next_version(spark, registry) <= version:
        return train_candidates(spark, rows, run_folder(spark, "training", folder), registry, candidates).version
    if lineage.resolve_version(spark, registry) != version:
        lineage.set_alias(spark, registry, version)
    return version


def drift_triggered_retraining(spark: SparkSession, data_dir: str, work_dir: str | None = None, root: str | None = None,
                               candidates: tuple[CandidateSpec, ...] = CANDIDATES,
                               months: list[dt.datetime] = MONTHS) -> DataFrame:
    """Compare each month with what the serving model was trained on; retrain when half the columns drift.

    Each month's verdict, with the baseline and the version it leaves, is written when the month is done.
    A run on the same ``root`` goes on after the last such month. ``months`` ends with the end of the last
    month to judge.
    """
    use_utc(spark)
    root = root or run_folder(spark, "drift_triggered_retraining", work_dir)
    registry = lineage.start_registry(spark, data_dir, posixpath.join(root, "registry"))
    prepared = prepared_rows(spark, data_dir)
    counts = _monthly_counts(prepared, root)
    baseline_end, verdicts = months[0], []
    for month, end in zip(months, months[1:]):
        folder = posixpath.join(root, "months", f"{month:%Y-%m}")
        done = posixpath.join(folder, "verdict")
        if not lineage.exists(spark, posixpath.join(done, "_SUCCESS")):
            drifted = _drifted_columns(counts, baseline_end, month)
            if drifted is None:
                continue
            share = drifted / len(MONITORED_COLUMNS)
            if share >= RETRAIN_SHARE:
                version = _train_once(spark, prepared.where(F.col("submitted_at") < utc(end)), folder, registry, candidates)
            else:
                version = lineage.resolve_version(spark, registry)
            verdict = spark.range(1).select(
                utc(month).alias("month"), utc(baseline_end).alias("baseline_end"), F.lit(drifted).cast("bigint").alias("drifted_columns"),
                F.lit(share).alias("drifted_share"), F.lit(share >= RETRAIN_SHARE).alias("retrained"),
                F.lit(version).cast("bigint").alias("model_version"))
            parquet_sink(verdict, done)
        verdicts.append(done)
        if spark.read.parquet(done).first()["retrained"]:
            baseline_end = end
    return spark.read.schema(VERDICT_SCHEMA).parquet(*verdicts) if verdicts else spark.createDataFrame([], VERDICT_SCHEMA)


def version_probabilities(spark: SparkSession, data_dir: str, registry: str, rows: DataFrame, version: int) -> DataFrame:
    """applicant_id and probability under a registered version: its saved pipeline, or else its rules."""
    path = lineage.model_path(registry, MODEL_NAME, version)
    if lineage.exists(spark, path):
        return score(PipelineModel.load(path), rows, ["applicant_id"]).select("applicant_id", "probability")
    named = rows.select("applicant_id", *MODEL_FEATURES, F.lit(version).cast("bigint").alias("version"))
    return rule_scores(named, read_table(spark, data_dir, "model_rules"), versions=[version], out="probability").select(
        "applicant_id", "probability")


def retrain_and_go_live(spark: SparkSession, data_dir: str, work_dir: str | None = None, registry: str | None = None,
                        candidates: tuple[CandidateSpec, ...] = CANDIDATES) -> DataFrame:
    """Run a retraining cycle on the registry that scoring reads; show how each requested decision changes.

    ``registry`` defaults to a new one that starts from the registry tables in ``data_dir``. Both versions
    score the same stored snapshot. If the cycle fails, the old champion stays and so does the error.
    """
    use_utc(spark)
    folder = run_folder(spark, "retrain_and_go_live", work_dir)
    registry = lineage.start_registry(spark, data_dir, registry or posixpath.join(folder, "registry"))
    stored = posixpath.join(folder, "snapshot")
    asked = valid_requests(spark, data_dir).select("applicant_id").distinct()
    parquet_sink(online_snapshot(spark, data_dir), stored)
    applicants = spark.read.parquet(stored).join(asked, "applicant_id", "left_semi")
    scored = []
    for side in ("old", "new"):
        if side == "new":
            retrain_cycle(spark, data_dir, work_dir, registry, candidates)
        version = lineage.resolve_version(spark, registry)
        if version is None:
            raise LookupError(f"no champion alias for {MODEL_NAME} in {registry}")
        found = version_probabilities(spark, data_dir, registry, applicants, version)
        scored.append(found.select("applicant_id", F.lit(version).cast("bigint").alias(f"{side}_version"),
                                   F.col("probability").alias(f"{side}_probability")))
    both = scored[0].join(scored[1], "applicant_id").withColumn(
        "decision_changed", (F.col("old_probability") > 0.5) != (F.col("new_probability") > 0.5))
    path = posixpath.join(folder, "decisions")
    parquet_sink(both, path)
    return spark.read.parquet(path)
