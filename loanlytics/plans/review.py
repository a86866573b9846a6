"""Reviews of registered models: why applicants were rejected, and how versions age on later outcomes."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import bucketize, ratio
from ..operators.joins import point_in_time_join
from ..operators.metrics import roc_auc
from ..operators.ordered import running_sums
from ..operators.rules import log_odds_if, scores_by_version
from ..schema import LABEL, MODEL_FEATURES, MODEL_NAME
from ..session import run_folder, use_utc
from ..sources.tables import parquet_sink, read_table
from .applications import prepared_sql
from .common import SNAPSHOT_END, online_snapshot, prepared_rows
from .decisions import auc_sql
from .served import rule_scores_sql
from .serving import champion_version
from .store import TTL_DAYS, pit_sql, snapshot_body

# What applicants state themselves; the other model features are derived from these.
STATED_FEATURES = [f for f in MODEL_FEATURES if f not in ("income_to_loan_ratio", "credit_score_bucket")]
# Sums of the same rule values in another order differ by less than this.
SAME_ODDS = 1e-9


def typical_values(rows: DataFrame, cols: list[str]) -> dict[str, float]:
    """Per column, the exact lower median: the value at place ceil(n / 2) of n."""
    long = rows.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column", "value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_sums(counts, ["column"], ["value"], ["n"])
    half = rows.count() / 2
    return {r.column: r.value for r in placed.where(F.col("cum_n") >= half).groupBy("column").agg(F.min("value").alias("value")).collect()}


def _stand_ins(feature: str, typical: float) -> dict[str, Column]:
    """A feature's typical value, and what the derived features become with it."""
    value = F.lit(typical)
    found = {feature: value}
    if feature == "annual_income":
        found["income_to_loan_ratio"] = ratio(value, "loan_amount", 3)
    elif feature == "loan_amount":
        found["income_to_loan_ratio"] = ratio("annual_income", value, 3)
    elif feature == "credit_score":
        found["credit_score_bucket"] = bucketize(value)
    return found


REASON_SCHEMA = "applicant_id bigint, reason_rank bigint, feature string, gain double, would_approve boolean"


def rejection_reasons(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """What counted against each applicant whom the champion rejects, strongest first.

    A feature counts as far as the log-odds of approval rise when it alone takes the value typical of
    approved applicants. ``would_approve`` tells whether that would change the decision.
    """
    use_utc(spark)
    version, rules = champion_version(spark, data_dir), read_table(spark, data_dir, "model_rules")
    snapshot = online_snapshot(spark, data_dir).select("applicant_id", *MODEL_FEATURES)
    path = posixpath.join(run_folder(spark, "rejection_reasons", work_dir), "scored")
    parquet_sink(log_odds_if(snapshot, rules, version, [{}], snapshot.columns), path)
    scored = spark.read.parquet(path)
    approved = F.col("log_odds")[0] > 0
    typical = typical_values(scored.where(approved), STATED_FEATURES)
    if not typical:  # nobody is approved, so nothing is typical of it
        return spark.createDataFrame([], REASON_SCHEMA)
    stand_ins = {f: _stand_ins(f, typical[f]) for f in STATED_FEATURES}
    rejected = scored.where(~approved).drop("log_odds").withColumns(
        {f"{name}_by_{f}": value for f, values in stand_ins.items() for name, value in values.items()})
    cases = [{}, *({name: f"{name}_by_{f}" for name in values} for f, values in stand_ins.items())]
    odds = log_odds_if(rejected, rules, version, cases, ["applicant_id"])
    gains = F.array(*[F.struct((F.col("log_odds")[0] - F.col("log_odds")[i]).alias("loss"), F.lit(f).alias("feature"),
                               (F.col("log_odds")[i] > 0).alias("would_approve")) for i, f in enumerate(STATED_FEATURES, 1)])
    # an applicant's few reasons are ranked within its row
    reasons = F.array_sort(F.filter(gains, lambda g: g["loss"] < -SAME_ODDS))
    return odds.select("applicant_id", F.posexplode(reasons).alias("place", "r")).select(
        "applicant_id", (F.col("place") + 1).cast("bigint").alias("reason_rank"), "r.feature",
        (-F.col("r.loss")).alias("gain"), "r.would_approve")


def _cases_sql() -> str:
    """Snapshot rows as they are (case 0) and with each stated feature at its typical value."""
    bins = ("CASE WHEN t.credit_score <= 580 THEN 'poor' WHEN t.credit_score <= 670 THEN 'fair' "
            "WHEN t.credit_score <= 740 THEN 'good' ELSE 'excellent' END")
    derived = {"annual_income": {"income_to_loan_ratio": "round_even(t.annual_income / b.loan_amount, 3)"},
               "loan_amount": {"income_to_loan_ratio": "round_even(b.annual_income / t.loan_amount, 3)"},
               "credit_score": {"credit_score_bucket": bins}}
    parts = []
    for i, feature in enumerate(["", *STATED_FEATURES]):
        columns = {c: f"b.{c}" for c in MODEL_FEATURES} | ({feature: f"t.{feature}"} if feature else {}) | derived.get(feature, {})
        parts.append(f"SELECT [applicant_id, {i}] AS k, version, {', '.join(f'{v} AS {c}' for c, v in columns.items())} FROM base b, typical t")
    return " UNION ALL ".join(parts)


_LOG_ODDS = "ln(score / (1 - score))"
REJECTION_REASONS_SQL = prepared_sql(f""", snap AS ({snapshot_body(SNAPSHOT_END)}),
base AS (SELECT snap.*, version FROM snap, (SELECT arg_max(version, set_at) AS version FROM model_aliases
         WHERE model_name = '{MODEL_NAME}' AND alias = 'champion')),
first AS ({rule_scores_sql("SELECT * FROM base", "applicant_id")}),
typical AS (SELECT {", ".join(f"quantile_disc({f}, 5e-1) AS {f}" for f in STATED_FEATURES)}
            FROM base JOIN first USING (applicant_id) WHERE score > 5e-1),
odds AS (SELECT k[1] AS applicant_id, k[2] AS place, {_LOG_ODDS} AS s FROM ({rule_scores_sql(_cases_sql(), "k")})),
gains AS (SELECT o.applicant_id, [{", ".join(f"'{f}'" for f in STATED_FEATURES)}][o.place] AS feature, o.s - b.s AS gain, o.s > 0 AS would_approve
          FROM odds o JOIN odds b ON b.applicant_id = o.applicant_id AND b.place = 0 WHERE o.place > 0 AND b.s <= 0 AND o.s - b.s > 1e-9)
SELECT applicant_id, row_number() OVER (PARTITION BY applicant_id ORDER BY round(gain, 9) DESC, feature) AS reason_rank,
       feature, gain, would_approve FROM gains""")


def version_aging(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every version with rules, month by month, on the outcomes since it was created.

    Outcomes have the features known when they were decided. All versions score them in one pass.
    """
    use_utc(spark)
    rules = read_table(spark, data_dir, "model_rules")
    known = rules.where(F.col("model_name") == MODEL_NAME).select("version").distinct()
    created = read_table(spark, data_dir, "model_versions").where(F.col("model_name") == MODEL_NAME).join(
        known, "version", "left_semi").groupBy("version").agg(F.min("created_at").alias("created_at"))
    versions = sorted(r.version for r in created.collect())
    outcomes = read_table(spark, data_dir, "loan_outcomes").distinct()
    rows = point_in_time_join(outcomes, "decided_at", prepared_rows(spark, data_dir), ttl_days=TTL_DAYS).where(
        F.col("feature_timestamp").isNotNull())
    path = posixpath.join(run_folder(spark, "version_aging", work_dir), "scored")
    parquet_sink(scores_by_version(rows, rules, versions, ["decided_at", LABEL]), path)
    each = spark.read.parquet(path).select("decided_at", LABEL, F.posexplode("scores").alias("at", "score"))
    # a row per version
    ages = created.withColumn("at", F.array_position(F.lit(versions), F.col("version")).cast("int") - 1)
    each = each.join(F.broadcast(ages), "at").where(F.col("decided_at") >= F.col("created_at")).select(
        "version", F.date_trunc("month", "decided_at").alias("month"), LABEL, "score")
    approves = (F.col("score") > 0.5).cast("int")
    quality = each.groupBy("version", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(approves).alias("approval_rate"),
        F.avg((approves == F.col(LABEL)).cast("int")).alias("accuracy"))
    auc = roc_auc(each, LABEL, "score", ["version", "month"]).select("version", "month", "roc_auc")
    return quality.join(auc, ["version", "month"])


_OUTCOMES_SQL = pit_sql("SELECT DISTINCT applicant_id, decided_at, approved FROM loan_outcomes", "decided_at", "_eid, decided_at, approved")
VERSION_AGING_SQL = f"""
WITH outcomes AS MATERIALIZED (SELECT * FROM ({_OUTCOMES_SQL}) WHERE feature_timestamp IS NOT NULL),
versions AS (SELECT DISTINCT version, created_at FROM model_versions WHERE model_name = '{MODEL_NAME}'),
scores AS ({rule_scores_sql("SELECT o.*, version FROM outcomes o JOIN versions ON decided_at >= created_at", "_eid")}),
scored AS (SELECT version, date_trunc('month', decided_at) AS month, approved AS label, score FROM scores JOIN outcomes USING (_eid)),
auc AS ({auc_sql("scored", "version, month")})
SELECT version, month, count(*) AS rows, avg(CAST(score > 5e-1 AS INT)) AS approval_rate,
       avg(CAST((score > 5e-1) = (label = 1) AS INT)) AS accuracy, any_value(roc_auc) AS roc_auc
FROM scored JOIN auc USING (version, month) GROUP BY version, month"""
