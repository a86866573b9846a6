"""Jobs over the run, version and alias tables: selection, registration, aliases, lineage."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lineage
from ..schema import CHAMPION, EXPERIMENT, MODEL_NAME
from ..session import run_folder, use_utc
from ..sources.tables import read_table
from .decisions import decision_quality_by_version
from .requests import distinct_decisions


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return lineage.best_candidate(read_table(spark, data_dir, "training_runs"))


BEST_CANDIDATE_SQL = """
SELECT run_id, model_type, roc_auc, started_at FROM training_runs
WHERE model_type IS NOT NULL AND roc_auc IS NOT NULL
ORDER BY roc_auc DESC, started_at, run_id LIMIT 1
"""


def register_model_version(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Register the best logged run as the next version, appended to a copy of the registry."""
    use_utc(spark)
    root = lineage.copy_registry(spark, data_dir,
                                 posixpath.join(run_folder(spark, "register_model_version", work_dir), "registry"))
    best = lineage.best_candidate(lineage.read_registry(spark, root, "training_runs")).first()
    if best is None:
        raise ValueError("no logged training run with an AUC to register")
    row = lineage.register_version(spark, root, best["run_id"], "train.py", MODEL_NAME)
    return row.select("model_name", "version", "run_id", "source_run_id", "promoted_by", "created_at")


def resolve_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return lineage.resolve_aliases(read_table(spark, data_dir, "model_aliases"),
                                   read_table(spark, data_dir, "model_versions"))


RESOLVE_ALIAS_SQL = """
SELECT a.model_name, a.alias, a.version, a.set_at, v.run_id FROM (
    SELECT model_name, alias, arg_max(version, set_at) AS version, max(set_at) AS set_at
    FROM model_aliases GROUP BY model_name, alias) a
LEFT JOIN (SELECT DISTINCT model_name, version, run_id FROM model_versions) v
  ON v.model_name = a.model_name AND v.version = a.version
"""


def champion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return lineage.champion_timeline(read_table(spark, data_dir, "model_aliases"), MODEL_NAME, CHAMPION)


CHAMPION_PERIODS_SQL = """
periods AS (
    SELECT set_at AS valid_from, lead(set_at) OVER (ORDER BY set_at, version) AS valid_to, version
    FROM model_aliases WHERE model_name = 'loan_approval_model' AND alias = 'champion')
"""

CHAMPION_TIMELINE_SQL = f"WITH {CHAMPION_PERIODS_SQL} SELECT valid_from, valid_to, version FROM periods"


def decisions_by_champion_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decisions per champion period, how many the period's champion served."""
    periods = champion_timeline(spark, data_dir)
    decisions = distinct_decisions(spark, data_dir, ["decided_at", "model_version", "approved"])
    placed = lineage.assign_periods(decisions, "decided_at", periods)
    return placed.groupBy("valid_from", "version").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("model_version") == F.col("version").cast("string")).alias("served_by_champion"),
        F.avg(F.col("approved").cast("double")).alias("approval_rate"),
    )


DECISIONS_BY_CHAMPION_PERIOD_SQL = f"""
WITH {CHAMPION_PERIODS_SQL}, d AS (SELECT DISTINCT * FROM decision_log)
SELECT p.valid_from, p.version, count(*) AS decisions,
       count(*) FILTER (WHERE d.model_version = CAST(p.version AS VARCHAR)) AS served_by_champion,
       avg(CAST(d.approved AS DOUBLE)) AS approval_rate
FROM d JOIN periods p ON d.decided_at >= p.valid_from AND (p.valid_to IS NULL OR d.decided_at < p.valid_to)
GROUP BY p.valid_from, p.version
"""


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return lineage.version_lineage(read_table(spark, data_dir, "model_versions"),
                                   read_table(spark, data_dir, "training_runs"))


VERSION_LINEAGE_SQL = """
WITH v AS (
    SELECT *, lead(created_at) OVER (PARTITION BY model_name ORDER BY version) AS next_created
    FROM model_versions),
a AS (SELECT run_id AS audit_run_id, started_at, bias_flagged FROM training_runs WHERE run_name = 'bias_audit'),
m AS (
    SELECT v.model_name, v.version, v.run_id, v.promoted_by, a.audit_run_id, a.bias_flagged,
           row_number() OVER (PARTITION BY v.model_name, v.version ORDER BY a.started_at, a.audit_run_id) AS rn
    FROM v LEFT JOIN a ON a.started_at >= v.created_at AND (v.next_created IS NULL OR a.started_at < v.next_created))
SELECT m.model_name, m.version, m.run_id, m.promoted_by, r.model_type, r.roc_auc, m.audit_run_id, m.bias_flagged
FROM m LEFT JOIN training_runs r ON r.run_id = m.run_id WHERE m.rn = 1
"""


def log_evaluation_run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append one evaluation run per served model version to a copy of the run table."""
    root = lineage.copy_registry(spark, data_dir,
                                 posixpath.join(run_folder(spark, "log_evaluation_run", work_dir), "registry"))
    quality = decision_quality_by_version(spark, data_dir)
    runs = quality.select(
        "model_version",
        lineage.new_run_id().alias("run_id"),
        F.lit(EXPERIMENT).alias("experiment"),
        F.lit("decision_evaluation").alias("run_name"),
        F.current_timestamp().alias("started_at"),
        "accuracy", "f1_score", "roc_auc",
        F.to_json(F.struct(F.col("model_version"))).alias("params"),
    )
    # the new ids are drawn once and written; the output is read back from what was appended
    staged = posixpath.join(root, "_staged_evaluation_runs")
    runs.write.parquet(staged)
    appended = spark.read.parquet(staged)
    lineage.append(appended, root, "training_runs")
    return appended.select("model_version", "run_id", "run_name", "accuracy", "f1_score", "roc_auc")
