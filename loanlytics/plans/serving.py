"""Answers by the registered champion's rules: parity-corrected decisions and backtests of promotions.

Parity rules are fitted on the train rows and published as a table. Scoring reads that table, so that
mitigation reaches what applicants are told. Each applicant is scored once, however often requested.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import normalize_group, round_half_even
from ..operators.fairness import apply_parity_thresholds, fit_parity_thresholds, group_metrics, parity_gaps
from ..operators.lineage import champion_timeline, exists, latest_version
from ..operators.metrics import roc_auc
from ..operators.rules import rule_scores, scores_by_version
from ..schema import LABEL, MODEL_FEATURES, MODEL_NAME, SENSITIVE
from ..session import run_folder, served_folder, use_utc
from ..sources.tables import POINTER, parquet_sink, publish_version, read_current, read_table
from .applications import GENDER_SQL
from .common import online_snapshot
from .decisions import auc_sql
from .registry import CHAMPION_PERIODS_SQL
from .sampling import split_rows, split_sql
from .served import rule_scores_sql
from .store import valid_requests

# A score this little above a threshold doesn't exceed it: thresholds are halfway between scores.
THRESHOLD_MARGIN = 1e-9


def champion_version(spark: SparkSession, data_dir: str) -> int:
    """The version that the champion alias of the registry tables in ``data_dir`` points to."""
    version = latest_version(read_table(spark, data_dir, "model_aliases"))
    if version is None:
        raise LookupError(f"no champion alias for {MODEL_NAME} in {data_dir}")
    return version


def champion_scores(spark: SparkSession, data_dir: str, rows: DataFrame, version: int) -> DataFrame:
    """``rows`` with ``score``, their unrounded probability under the rules of ``version``."""
    named = rows.withColumn("version", F.lit(version).cast("bigint"))
    return rule_scores(named, read_table(spark, data_dir, "model_rules"), versions=[version]).drop("version")


def _parity_rules_folder(spark: SparkSession, data_dir: str, work_dir: str | None) -> str:
    return served_folder(spark, "parity_rules", data_dir, work_dir)


def parity_thresholds_on_champion_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fit per-gender thresholds on the champion's scores of the train split; publish them for scoring."""
    use_utc(spark)
    version = champion_version(spark, data_dir)
    rows = split_rows(spark, data_dir).where(F.col("split") == "train").select(*MODEL_FEATURES, SENSITIVE, LABEL)
    scored = champion_scores(spark, data_dir, rows, version).select(
        normalize_group(SENSITIVE).alias(SENSITIVE), F.col(LABEL).alias("label"), round_half_even("score", 4).alias("score"))
    path = posixpath.join(run_folder(spark, "parity_thresholds", work_dir), "scored")
    parquet_sink(scored, path)
    rules = fit_parity_thresholds(spark.read.parquet(path), SENSITIVE, "label", "score")
    root = _parity_rules_folder(spark, data_dir, work_dir)
    publish_version(rules.withColumn("version", F.lit(version).cast("bigint")), root)
    return read_current(spark, root).drop("version")


def saved_parity_rules(spark: SparkSession, data_dir: str, version: int, work_dir: str | None = None) -> DataFrame:
    """The published parity rules; they are fitted anew where they belong to another champion, or are missing."""
    root = _parity_rules_folder(spark, data_dir, work_dir)
    if exists(spark, posixpath.join(root, POINTER)):
        rules = read_current(spark, root)
        if rules.where(F.col("version") == version).head(1):
            return rules.drop("version")
    return parity_thresholds_on_champion_scores(spark, data_dir, work_dir)


def fair_batch_score(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Answer all valid requests for known applicants, by the champion alone and by the parity rules.

    The rules' random draw belongs to the applicant, so repeated requests get the same answer.
    """
    use_utc(spark)
    version = champion_version(spark, data_dir)
    rules = saved_parity_rules(spark, data_dir, version, work_dir)
    requests = valid_requests(spark, data_dir).select("request_id", "applicant_id")
    asked = online_snapshot(spark, data_dir).join(requests.select("applicant_id").distinct(), "applicant_id", "left_semi")
    scored = champion_scores(spark, data_dir, asked.select("applicant_id", SENSITIVE, *MODEL_FEATURES), version).select(
        "applicant_id", normalize_group(SENSITIVE).alias(SENSITIVE), round_half_even("score", 4).alias("approval_probability"),
        (F.col("score") > 0.5).alias("approved"))
    fair = apply_parity_thresholds(scored, rules, SENSITIVE, "approval_probability", "applicant_id",
                                   out="fair_approved", margin=THRESHOLD_MARGIN)
    answers = requests.join(fair, "applicant_id").select(
        "request_id", "applicant_id", SENSITIVE, "approval_probability", "approved", "fair_approved")
    path = posixpath.join(run_folder(spark, "fair_batch_score", work_dir), "responses")
    parquet_sink(answers, path)
    return spark.read.parquet(path)


# -- backtests of promotions -----------------------------------------------------------------------


def champion_changes(aliases: DataFrame, rules: DataFrame) -> DataFrame:
    """valid_from, from_version and to_version of each champion change between versions with rules."""
    known = rules.where(F.col("model_name") == MODEL_NAME).select("version").distinct()
    # one row per alias move
    before = F.lag("version").over(Window.orderBy("valid_from", "version"))
    changes = champion_timeline(aliases).select("valid_from", before.alias("from_version"), F.col("version").alias("to_version"))
    for side in ("from_version", "to_version"):
        changes = changes.join(known.withColumnRenamed("version", side), side, "left_semi")
    return changes.where("from_version <> to_version").select("valid_from", "from_version", "to_version")


def compare_versions(scored: DataFrame, versions: list[int], pairs: list[tuple[int, int]], label: str,
                     group: str) -> tuple[DataFrame, DataFrame]:
    """What changes between versions, from rows with an array of ``scores`` in the order of ``versions``.

    Returns per version its rows, roc_auc and parity_gap, and per pair of versions newly_approved and
    newly_rejected.
    """
    at = {v: i for i, v in enumerate(versions)}
    single = scored.select(label, group, F.posexplode("scores").alias("at", "score")).select(
        label, group, "score", F.element_at(F.lit(versions), F.col("at") + 1).cast("bigint").alias("version"),
        (F.col("score") > 0.5).cast("int").alias("prediction"))
    gaps = parity_gaps(group_metrics(single, group, label, "prediction", ["version"]), ["version"])
    quality = roc_auc(single, label, "score", ["version"]).join(gaps, "version").select(
        "version", (F.col("positives") + F.col("negatives")).alias("rows"), "roc_auc",
        F.col("demographic_parity_difference").alias("parity_gap"))
    each = F.explode(F.array(*[
        F.struct(F.lit(a).cast("bigint").alias("from_version"), F.lit(b).cast("bigint").alias("to_version"),
                 (F.col("scores")[at[a]] > 0.5).alias("old"), (F.col("scores")[at[b]] > 0.5).alias("new")) for a, b in pairs]))
    moved = scored.select(each.alias("p")).groupBy("p.from_version", "p.to_version").agg(
        F.count_if(~F.col("p.old") & F.col("p.new")).alias("newly_approved"),
        F.count_if(F.col("p.old") & ~F.col("p.new")).alias("newly_rejected"))
    return quality, moved


BACKTEST_SCHEMA = ("valid_from timestamp, from_version bigint, to_version bigint, rows bigint, roc_auc_from double, "
                   "roc_auc_to double, newly_approved bigint, newly_rejected bigint, parity_gap_from double, parity_gap_to double")


def promotion_backtest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per champion change, the new version against the replaced one on the test applicants.

    All versions score each test row in one pass, whatever the number of changes.
    """
    use_utc(spark)
    rules = read_table(spark, data_dir, "model_rules")
    changes = champion_changes(read_table(spark, data_dir, "model_aliases"), rules)
    # a pair per champion change at most
    pairs = [tuple(r) for r in changes.select("from_version", "to_version").distinct().collect()]
    if not pairs:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    versions = sorted({v for pair in pairs for v in pair})
    test = split_rows(spark, data_dir).where(F.col("split") == "test").withColumn(SENSITIVE, normalize_group(SENSITIVE))
    path = posixpath.join(run_folder(spark, "promotion_backtest", work_dir), "scored")
    parquet_sink(scores_by_version(test, rules, versions, keep=[SENSITIVE, LABEL]), path)
    quality, moved = compare_versions(spark.read.parquet(path), versions, pairs, LABEL, SENSITIVE)

    def side(name: str) -> DataFrame:
        return quality.select(F.col("version").alias(f"{name}_version"), F.col("rows").alias(f"rows_{name}"),
                              F.col("roc_auc").alias(f"roc_auc_{name}"), F.col("parity_gap").alias(f"parity_gap_{name}"))

    return (changes.join(side("from"), "from_version").join(side("to"), "to_version")
            .join(moved, ["from_version", "to_version"])
            .select("valid_from", "from_version", "to_version", F.col("rows_to").alias("rows"), "roc_auc_from", "roc_auc_to",
                    "newly_approved", "newly_rejected", "parity_gap_from", "parity_gap_to"))


_SCORED_BY_ALL_SQL = rule_scores_sql("""
    SELECT * FROM split_rows, (SELECT DISTINCT version FROM model_rules WHERE model_name = 'loan_approval_model')
    WHERE split = 'test'""", "applicant_id")

PROMOTION_BACKTEST_SQL = split_sql(f""", {CHAMPION_PERIODS_SQL},
scored AS (
    SELECT s.*, t.approved AS label, {GENDER_SQL} AS gender
    FROM ({_SCORED_BY_ALL_SQL}) s JOIN split_rows t USING (applicant_id)),
auc AS ({auc_sql("scored", "version")}),
gaps AS (
    SELECT version, max(rate) - min(rate) AS gap FROM (
        SELECT version, gender, avg(CAST(score > 5e-1 AS DOUBLE)) AS rate FROM scored GROUP BY version, gender)
    GROUP BY version),
moved AS (
    SELECT a.version AS from_version, b.version AS to_version, count(*) AS rows,
           count(*) FILTER (WHERE a.score <= 5e-1 AND b.score > 5e-1) AS newly_approved,
           count(*) FILTER (WHERE a.score > 5e-1 AND b.score <= 5e-1) AS newly_rejected
    FROM scored a JOIN scored b USING (applicant_id) WHERE a.version <> b.version GROUP BY a.version, b.version),
changes AS (SELECT valid_from, lag(version) OVER (ORDER BY valid_from, version) AS from_version, version AS to_version FROM periods)
SELECT c.valid_from, from_version, to_version, m.rows, x.roc_auc AS roc_auc_from, y.roc_auc AS roc_auc_to,
       newly_approved, newly_rejected, g.gap AS parity_gap_from, h.gap AS parity_gap_to
FROM changes c JOIN moved m USING (from_version, to_version)
JOIN auc x ON x.version = from_version JOIN auc y ON y.version = to_version
JOIN gaps g ON g.version = from_version JOIN gaps h ON h.version = to_version
""")
