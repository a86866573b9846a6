"""Jobs over served decisions: quality against later outcomes, fairness audits, mitigation."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normalize_group
from ..operators.fairness import (
    apply_parity_thresholds,
    bias_flag_expr,
    fit_parity_thresholds,
    group_metrics as per_group,
    parity_gaps,
)
from ..operators.lineage import append_audit_run, copy_registry
from ..operators.metrics import approx_roc_auc, classification_metrics, roc_auc
from ..session import run_folder, utc
from ..sources.tables import csv_sink
from .requests import distinct_decisions


def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decisions with a decision, a probability and an observed outcome."""
    cols = ["decided_at", "gender", "model_version", "approval_probability", "approved", "outcome"]
    d = distinct_decisions(spark, data_dir, cols)
    d = d.where(F.col("approved").isNotNull() & F.col("approval_probability").isNotNull()
                & F.col("outcome").isNotNull())
    return d.withColumns({
        "label": F.col("outcome"),
        "prediction": F.col("approved").cast("int"),
        "score": F.col("approval_probability"),
    })


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows with a known gender, grouped by normalized gender."""
    rows = evaluation_rows(spark, data_dir).where(F.col("gender").isNotNull())
    return rows.withColumn("gender", normalize_group("gender"))


EVAL_CTE_SQL = """
eval AS (
    SELECT DISTINCT decision_id, decided_at, applicant_id, gender, model_version,
           approval_probability AS score, CAST(approved AS INTEGER) AS prediction, outcome AS label
    FROM decision_log
    WHERE approved IS NOT NULL AND approval_probability IS NOT NULL AND outcome IS NOT NULL),
audit AS (
    SELECT * REPLACE (lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS gender)
    FROM eval WHERE gender IS NOT NULL)
"""


def eval_sql(body: str) -> str:
    return f"WITH {EVAL_CTE_SQL}\n{body}"


# -- quality ---------------------------------------------------------------------------------------


def decision_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    m = classification_metrics(evaluation_rows(spark, data_dir), "label", "prediction")
    return m.select("rows", "accuracy")


DECISION_ACCURACY_SQL = eval_sql(
    "SELECT count(*) AS rows, avg(CAST(prediction = label AS DOUBLE)) AS accuracy FROM eval")


def decision_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    m = classification_metrics(evaluation_rows(spark, data_dir), "label", "prediction")
    return m.select("tp", "fp", "fn", "f1_score")


F1_PARTS_SQL = ("count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, "
                "count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp, "
                "count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn")

DECISION_F1_SQL = eval_sql(
    f"SELECT tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END "
    f"AS f1_score FROM (SELECT {F1_PARTS_SQL} FROM eval)")


def decision_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(evaluation_rows(spark, data_dir), "label", "score")


def auc_sql(source: str, groups: str = "") -> str:
    """Exact AUC by pair counting over distinct scores, per ``groups`` (a comma list or empty)."""
    g = f"{groups}, " if groups else ""
    part = f"PARTITION BY {groups} " if groups else ""
    by = f"GROUP BY {groups}" if groups else ""
    return (
        f"SELECT {g}sum(pos) AS positives, sum(neg) AS negatives, "
        "CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN "
        "sum(pos * (below + neg / 2.0)) / (sum(pos) * CAST(sum(neg) AS DOUBLE)) END AS roc_auc FROM ("
        f"SELECT {g}score, pos, neg, coalesce(sum(neg) OVER ({part}ORDER BY score "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM ("
        f"SELECT {g}score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg "
        f"FROM {source} GROUP BY {g}score)) {by}"
    )


DECISION_ROC_AUC_SQL = eval_sql(
    "SELECT CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, roc_auc FROM ("
    + auc_sql("eval") + ")")


def approx_decision_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_roc_auc(evaluation_rows(spark, data_dir), "label", "score", bins=10000)


def decision_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = evaluation_rows(spark, data_dir)
    m = classification_metrics(rows, "label", "prediction", ["model_version"])
    auc = roc_auc(rows, "label", "score", ["model_version"])
    return m.join(auc, "model_version").select("model_version", "rows", "accuracy", "f1_score", "roc_auc")


DECISION_QUALITY_BY_VERSION_SQL = eval_sql(
    "SELECT m.model_version, rows, accuracy, "
    "CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score, a.roc_auc "
    f"FROM (SELECT model_version, count(*) AS rows, avg(CAST(prediction = label AS DOUBLE)) AS accuracy, "
    f"{F1_PARTS_SQL} FROM eval GROUP BY model_version) m JOIN ("
    + auc_sql("eval", "model_version") + ") a USING (model_version)"
)


def monthly_decision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = evaluation_rows(spark, data_dir).withColumn("month", F.date_trunc("month", "decided_at"))
    m = classification_metrics(rows, "label", "prediction", ["month"])
    auc = roc_auc(rows, "label", "score", ["month"])
    return m.join(auc, "month").select(
        "month", "rows", "accuracy", F.col("selection_rate").alias("approval_rate"), "roc_auc")


MONTHLY_DECISION_QUALITY_SQL = eval_sql(
    ", monthly AS (SELECT *, date_trunc('month', decided_at) AS month FROM eval) "
    "SELECT m.month, rows, accuracy, approval_rate, a.roc_auc FROM ("
    "SELECT month, count(*) AS rows, avg(CAST(prediction = label AS DOUBLE)) AS accuracy, "
    "avg(CAST(prediction AS DOUBLE)) AS approval_rate FROM monthly GROUP BY month) m JOIN ("
    + auc_sql("monthly", "month") + ") a USING (month)"
)


# -- fairness --------------------------------------------------------------------------------------


def group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_group(audit_rows(spark, data_dir), "gender", "label", "prediction")


GROUP_RATES_SQL = (
    "SELECT gender, count(*) AS rows, avg(CAST(prediction = label AS DOUBLE)) AS accuracy, "
    "avg(CAST(prediction AS DOUBLE)) AS selection_rate, "
    "CAST(count(*) FILTER (WHERE prediction = 1 AND label = 1) AS DOUBLE) "
    "/ NULLIF(count(*) FILTER (WHERE label = 1), 0) AS tpr, "
    "CAST(count(*) FILTER (WHERE prediction = 1 AND label = 0) AS DOUBLE) "
    "/ NULLIF(count(*) FILTER (WHERE label = 0), 0) AS fpr FROM {source} GROUP BY gender"
)

GROUP_METRICS_SQL = eval_sql(GROUP_RATES_SQL.format(source="audit"))

GAPS_SQL = (
    "SELECT count(*) AS groups, max(selection_rate) - min(selection_rate) AS demographic_parity_difference, "
    "coalesce(max(tpr) - min(tpr), 0) AS tpr_gap, coalesce(max(fpr) - min(fpr), 0) AS fpr_gap, "
    "greatest(coalesce(max(tpr) - min(tpr), 0), coalesce(max(fpr) - min(fpr), 0)) AS equalized_odds_difference "
    "FROM ({rates})"
)


def _gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return parity_gaps(group_metrics(spark, data_dir))


def demographic_parity_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gaps(spark, data_dir).select("groups", "demographic_parity_difference")


DEMOGRAPHIC_PARITY_DIFFERENCE_SQL = eval_sql(
    "SELECT groups, demographic_parity_difference FROM ("
    + GAPS_SQL.format(rates=GROUP_RATES_SQL.format(source="audit")) + ")")


def equalized_odds_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gaps(spark, data_dir).select("tpr_gap", "fpr_gap", "equalized_odds_difference")


EQUALIZED_ODDS_DIFFERENCE_SQL = eval_sql(
    "SELECT tpr_gap, fpr_gap, equalized_odds_difference FROM ("
    + GAPS_SQL.format(rates=GROUP_RATES_SQL.format(source="audit")) + ")")


def bias_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = _gaps(spark, data_dir)
    return gaps.select("demographic_parity_difference", "equalized_odds_difference",
                       bias_flag_expr().alias("bias_flagged"))


BIAS_FLAG_SQL = eval_sql(
    "SELECT demographic_parity_difference, equalized_odds_difference, "
    "demographic_parity_difference > 10e-2 OR equalized_odds_difference > 10e-2 AS bias_flagged FROM ("
    + GAPS_SQL.format(rates=GROUP_RATES_SQL.format(source="audit")) + ")")


def bias_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = audit_rows(spark, data_dir)
    m = per_group(rows, "gender", "label", "prediction", extra=["model_version"])
    gaps = parity_gaps(m, ["model_version"])
    sizes = rows.groupBy("model_version").agg(F.count(F.lit(1)).alias("rows"))
    return gaps.join(sizes, "model_version").select(
        "model_version", "rows", "demographic_parity_difference", "equalized_odds_difference",
        bias_flag_expr().alias("bias_flagged"))


def fit_parity_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_parity_thresholds(audit_rows(spark, data_dir), "gender", "label", "score")


def apply_parity_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = audit_rows(spark, data_dir)
    rules = fit_parity_thresholds(rows, "gender", "label", "score")
    out = apply_parity_thresholds(rows, rules, "gender", "score", "decision_id")
    return out.select("decision_id", "gender", "mitigated")


# Audit rows decided before this instant fit the mitigation; later rows test it.
AUDIT_SPLIT_AT = "2026-04-01 00:00:00"


def mitigation_report(fit_rows: DataFrame, test_rows: DataFrame, key: str) -> DataFrame:
    """Per (phase, gender) over test rows: before uses the prediction, after the mitigated one."""
    rules = fit_parity_thresholds(fit_rows, "gender", "label", "score")
    mitigated = apply_parity_thresholds(test_rows, rules, "gender", "score", key)
    before = test_rows.select("gender", "label", F.col("prediction").cast("int").alias("p"),
                              F.lit("before").alias("phase"))
    after = mitigated.select("gender", "label", F.col("mitigated").cast("int").alias("p"),
                             F.lit("after").alias("phase"))
    both = before.unionByName(after)
    # a few rows that the gaps, the flag and the report all read
    m = per_group(both, "gender", "label", "p", extra=["phase"]).checkpoint()
    gaps = parity_gaps(m, ["phase"])
    flag = gaps.where(F.col("phase") == "before").select(bias_flag_expr().alias("bias_flagged"))
    report = m.join(gaps.select("phase", "demographic_parity_difference", "equalized_odds_difference"), "phase")
    return report.crossJoin(F.broadcast(flag)).select(
        "phase", "gender", "rows", "accuracy", "selection_rate",
        "demographic_parity_difference", "equalized_odds_difference", "bias_flagged")


def write_audit_outputs(spark: SparkSession, report: DataFrame, folder: str, runs_root: str) -> None:
    """Group reports as headered CSV, and one audit run appended to the run table."""
    for phase in ("before", "after"):
        csv_sink(report.where(F.col("phase") == phase).drop("phase"),
                 posixpath.join(folder, f"group_report_{phase}"))
    append_audit_run(spark, report, runs_root)


def bias_audit_decisions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Audit served decisions before and after parity mitigation fitted on earlier decisions.

    The report is written once as a table; the CSV group reports and the logged audit run are
    read from it, so the mitigation is computed once.
    """
    # the de-duplicated audit rows feed the fit and the test halves: compute them once
    rows = audit_rows(spark, data_dir).persist()
    split_at = utc(AUDIT_SPLIT_AT)
    report = mitigation_report(rows.where(F.col("decided_at") < split_at),
                               rows.where(F.col("decided_at") >= split_at), "decision_id")
    folder = run_folder(spark, "bias_audit_decisions", work_dir)
    report.write.parquet(posixpath.join(folder, "report"))
    rows.unpersist()
    report = spark.read.parquet(posixpath.join(folder, "report"))
    registry = copy_registry(spark, data_dir, posixpath.join(folder, "registry"))
    write_audit_outputs(spark, report, folder, registry)
    return report


BIAS_BY_VERSION_SQL = eval_sql(
    "SELECT model_version, rows, demographic_parity_difference, equalized_odds_difference, "
    "demographic_parity_difference > 10e-2 OR equalized_odds_difference > 10e-2 AS bias_flagged FROM ("
    "SELECT model_version, max(selection_rate) - min(selection_rate) AS demographic_parity_difference, "
    "greatest(coalesce(max(tpr) - min(tpr), 0), coalesce(max(fpr) - min(fpr), 0)) AS equalized_odds_difference "
    "FROM (" + GROUP_RATES_SQL.replace("SELECT gender,", "SELECT model_version, gender,").replace(
        "GROUP BY gender", "GROUP BY model_version, gender").format(source="audit")
    + ") GROUP BY model_version) JOIN (SELECT model_version, count(*) AS rows FROM audit GROUP BY model_version) "
    "USING (model_version)")
