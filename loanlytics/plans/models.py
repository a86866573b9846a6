"""Training, registration, scoring and the retraining cycle.

Training rows are split once and written as a table, so both candidates and the audit read the
same rows and a lost executor recomputes from that table rather than from the raw history. Serving
jobs resolve the champion alias once per run and load that version's saved pipeline.
"""

from __future__ import annotations

import posixpath
import threading
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normalize_group, round_half_even
from ..functions.requests import parse_requests
from ..operators import lineage
from ..operators.joins import lookup_features
from ..operators.sampling import stratified_split
from ..operators.snapshot import latest_snapshot
from ..operators.training import (
    CANDIDATES,
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    CandidateSpec,
    evaluate,
    fit,
    score,
)
from ..schema import CHAMPION, LABEL, MODEL_FEATURES, MODEL_NAME, VIEW_FIELDS
from ..session import run_folder, served_folder, use_utc
from ..sources.tables import parquet_sink, read_table
from .applications import write_feature_table
from .common import LOOKBACK_DAYS, SNAPSHOT_END, online_snapshot, prepared_rows
from .decisions import mitigation_report, write_audit_outputs
from .sampling import SPLIT_SEED, TEST_SHARE, split_rows_from
from .store import point_in_time_training_set


def training_table(prepared: DataFrame, folder: str) -> DataFrame:
    """Split training rows, written once; laid out by key so refits see the same row order."""
    spark = prepared.sparkSession
    path = posixpath.join(folder, "training_set")
    rows = split_rows_from(prepared)
    rows.repartition("applicant_id").sortWithinPartitions("applicant_id").write.parquet(path)
    return spark.read.parquet(path)


@dataclass
class FittedCandidate:
    """A fitted candidate with its test metrics and the run it is logged as."""

    model_type: str
    model: PipelineModel
    metrics: dict
    run_id: str


def fit_and_log(spark: SparkSession, table: DataFrame, registry: str,
                candidates: tuple[CandidateSpec, ...] = CANDIDATES) -> tuple[list[FittedCandidate], int]:
    """Fit each candidate on the train rows and log a run with its test metrics; also the train rows' number."""
    train = table.where(F.col("split") == "train")
    test = table.where(F.col("split") == "test")
    n_train = train.count()
    fitted = []
    for spec in candidates:
        model = fit(spec, train)
        # metrics and AUC both read the scored test rows: score them once
        scored = score(model, test, [LABEL]).persist()
        metrics = evaluate(scored).first().asDict()
        scored.unpersist()
        run_id = lineage.log_training_run(spark, registry, spec.model_type, metrics, spec.params, MODEL_FEATURES, n_train)
        fitted.append(FittedCandidate(spec.model_type, model, metrics, run_id))
    return fitted, n_train


def best_of(fitted: list[FittedCandidate]) -> FittedCandidate:
    """The highest AUC; the first candidate wins a tie."""
    return max(fitted, key=lambda c: c.metrics["roc_auc"] or 0.0)


def candidate_report(spark: SparkSession, fitted: list[FittedCandidate], n_train: int) -> DataFrame:
    best = best_of(fitted)
    return spark.createDataFrame(
        [(c.model_type, n_train, *(c.metrics[m] for m in ("accuracy", "f1_score", "roc_auc")), c is best) for c in fitted],
        "model_type string, training_rows bigint, accuracy double, f1_score double, roc_auc double, "
        "selected boolean")


@dataclass
class TrainingOutcome:
    candidates: DataFrame
    version: int
    selected: str
    roc_auc: float
    training_rows: int
    table: DataFrame


def train_candidates(spark: SparkSession, prepared: DataFrame, folder: str, registry: str,
                     candidates: tuple[CandidateSpec, ...] = CANDIDATES, promote: bool = True,
                     model_name: str = MODEL_NAME) -> TrainingOutcome:
    """Fit each candidate on the train split, log a run each, register the best by test AUC.

    With ``promote``, the champion alias moves to the new version.
    """
    table = training_table(prepared, folder)
    fitted, n_train = fit_and_log(spark, table, registry, candidates)
    best = best_of(fitted)
    registered = lineage.register_version(spark, registry, best.run_id, "train.py", model_name, model=best.model)
    version = int(registered.first()["version"])
    if promote:
        lineage.set_alias(spark, registry, version, CHAMPION, model_name)
    return TrainingOutcome(candidate_report(spark, fitted, n_train), version, best.model_type,
                           best.metrics["roc_auc"], n_train, table)


# jobs of one application that share a session start the registry once, not in a race
_BOOTSTRAP = threading.Lock()


def train_and_register(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       registry: str | None = None) -> DataFrame:
    """Train both candidates, log runs, register the best as the next version, make it champion.

    ``registry`` defaults to the one that scoring jobs read, so the new champion serves from then on.
    """
    use_utc(spark)
    folder = run_folder(spark, "train_and_register", work_dir)
    registry = registry or served_folder(spark, "registry", data_dir, work_dir)
    with _BOOTSTRAP:
        lineage.start_registry(spark, data_dir, registry)
        return train_candidates(spark, prepared_rows(spark, data_dir), folder, registry).candidates


def point_in_time_table(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Split outcomes with the features known at decision time, written once.

    Repeats of an outcome count once, so its applicant, time and label identify it and the draws are
    the same on every run.
    """
    rows = point_in_time_training_set(spark, data_dir).dropDuplicates(["applicant_id", "decided_at", LABEL])
    rows = rows.dropna(subset=MODEL_FEATURES).withColumn(
        "outcome_key", F.concat_ws(":", "applicant_id", F.unix_micros("decided_at"), LABEL))
    path = posixpath.join(folder, "training_set")
    split = stratified_split(rows, "outcome_key", LABEL, TEST_SHARE, SPLIT_SEED)
    split.repartition("outcome_key").sortWithinPartitions("outcome_key").write.parquet(path)
    return spark.read.parquet(path)


def train_on_point_in_time_set(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               registry: str | None = None,
                               candidates: tuple[CandidateSpec, ...] = CANDIDATES) -> DataFrame:
    """Fit the candidates on labelled outcomes with the features known when each was decided.

    Unlike the newest row of each applicant, these features can't have been changed by the outcome.
    Each candidate is logged as a run of ``registry`` and its model saved with the run; nothing is
    promoted. ``registry`` defaults to the one that scoring jobs read.
    """
    use_utc(spark)
    folder = run_folder(spark, "train_on_point_in_time_set", work_dir)
    with _BOOTSTRAP:
        registry = registry or lineage.start_registry(spark, data_dir, served_folder(spark, "registry", data_dir, work_dir))
    fitted, n_train = fit_and_log(spark, point_in_time_table(spark, data_dir, folder), registry, candidates)
    for candidate in fitted:
        candidate.model.save(lineage.run_model_path(registry, candidate.run_id))
    return candidate_report(spark, fitted, n_train)


def fit_candidate(spark: SparkSession, data_dir: str, spec: CandidateSpec, work_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    folder = run_folder(spark, f"fit_{spec.model_type}", work_dir)
    table = training_table(prepared_rows(spark, data_dir), folder)
    model = fit(spec, table.where(F.col("split") == "train"))
    # metrics and AUC read the scored test rows several times: score them once
    path = posixpath.join(folder, "scored")
    parquet_sink(score(model, table.where(F.col("split") == "test"), ["applicant_id", LABEL]), path)
    return evaluate(spark.read.parquet(path))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_candidate(spark, data_dir, RANDOM_FOREST)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_candidate(spark, data_dir, GRADIENT_BOOSTING)


# -- serving ---------------------------------------------------------------------------------------


def load_champion(spark: SparkSession, registry: str, model_name: str = MODEL_NAME) -> tuple[int, PipelineModel]:
    """Resolve the champion alias once and load that version's pipeline."""
    version = lineage.resolve_version(spark, registry, CHAMPION, model_name)
    if version is None:
        raise LookupError(f"no {CHAMPION} alias for {model_name} in {registry}")
    return version, PipelineModel.load(lineage.model_path(registry, model_name, version))


def serving_registry(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> str:
    """The registry that serves models for the tables in ``data_dir``.

    It starts from the registry tables given with the data. Where the champion has no saved model yet,
    the training job runs once. An existing registry is never replaced.
    """
    root = served_folder(spark, "registry", data_dir, work_dir)
    lineage.start_registry(spark, data_dir, root)
    if not lineage.has_champion(spark, root):
        train_and_register(spark, data_dir, work_dir, root)
    return root


def score_requests(requests: DataFrame, snapshot: DataFrame, model: PipelineModel, version: int) -> DataFrame:
    """One response per distinct request: status, decision, rounded probability, model version."""
    parsed = (parse_requests(requests).select("request_id", "applicant_id", "status")
              .dropDuplicates(["request_id"]))
    looked = lookup_features(parsed, snapshot, ["applicant_id"], VIEW_FIELDS)
    scored = score(model, looked, ["request_id", "applicant_id", "status", "found"])
    status = (F.when(F.col("status") == "invalid", F.lit("invalid"))
              .when(~F.col("found"), F.lit("not_found")).otherwise(F.lit("ok")))
    ok = status == "ok"
    return scored.select(
        "request_id", "applicant_id", status.alias("status"),
        F.when(ok, F.col("probability") > 0.5).alias("approved"),
        F.when(ok, round_half_even("probability", 4)).alias("approval_probability"),
        F.lit(str(version)).alias("model_version"),
    )


def batch_score(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score every request with the champion resolved once for the run; write the responses."""
    use_utc(spark)
    registry = serving_registry(spark, data_dir, work_dir)
    version, model = load_champion(spark, registry)
    responses = score_requests(read_table(spark, data_dir, "score_requests"),
                               online_snapshot(spark, data_dir), model, version)
    path = posixpath.join(run_folder(spark, "batch_score", work_dir), "responses")
    parquet_sink(responses, path)
    return spark.read.parquet(path)


def predict_holdout(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The test split scored by the champion: probability and predicted class per applicant."""
    use_utc(spark)
    registry = serving_registry(spark, data_dir, work_dir)
    _, model = load_champion(spark, registry)
    table = split_rows_from(prepared_rows(spark, data_dir))
    scored = score(model, table.where(F.col("split") == "test"), ["applicant_id", LABEL])
    return scored.select("applicant_id", "approved", "probability", "prediction")


def audit_model(spark: SparkSession, model: PipelineModel, table: DataFrame, folder: str,
                registry: str) -> DataFrame:
    """Audit a model's test-split decisions by gender before and after parity mitigation.

    Thresholds are fitted on the train split's scores; the report is written as a table, the
    group reports as CSV, and one audit run is logged.
    """
    rows = table.where(F.col("gender").isNotNull()).withColumn("gender", normalize_group("gender"))
    # the fit and the test halves both come from one scoring pass
    scored = score(model, rows, ["applicant_id", "gender", "split", LABEL]).select(
        "applicant_id", "gender", "split", F.col(LABEL).alias("label"),
        F.col("probability").alias("score"), "prediction").persist()
    report = mitigation_report(scored.where(F.col("split") == "train"),
                               scored.where(F.col("split") == "test"), "applicant_id")
    path = posixpath.join(folder, "audit_report")
    report.write.parquet(path)
    scored.unpersist()
    report = spark.read.parquet(path)
    write_audit_outputs(spark, report, folder, registry)
    return report


def champion_bias_audit(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    registry = serving_registry(spark, data_dir, work_dir)
    _, model = load_champion(spark, registry)
    folder = run_folder(spark, "champion_bias_audit", work_dir)
    table = training_table(prepared_rows(spark, data_dir), folder)
    return audit_model(spark, model, table, folder, registry)


def retrain_cycle(spark: SparkSession, data_dir: str, work_dir: str | None = None, registry: str | None = None,
                  candidates: tuple[CandidateSpec, ...] = CANDIDATES) -> DataFrame:
    """Prepare, snapshot, train and register, audit, then promote; the first failure stops it.

    ``registry`` defaults to a copy of the given registry tables; name a lasting one to raise its
    versions cycle by cycle.
    Promotion comes last, so a failed cycle leaves the champion alias where it was.
    """
    use_utc(spark)
    folder = run_folder(spark, "retrain_cycle", work_dir)
    features_path = posixpath.join(folder, "features")
    write_feature_table(prepared_rows(spark, data_dir), features_path)
    prepared = spark.read.parquet(features_path)
    snapshot_path = posixpath.join(folder, "online_snapshot")
    parquet_sink(latest_snapshot(prepared, SNAPSHOT_END, LOOKBACK_DAYS), snapshot_path)
    registry = registry or lineage.copy_registry(spark, data_dir, posixpath.join(folder, "registry"))
    outcome = train_candidates(spark, prepared, folder, registry, candidates, promote=False)
    model = PipelineModel.load(lineage.model_path(registry, MODEL_NAME, outcome.version))
    report = audit_model(spark, model, outcome.table, folder, registry)
    flagged = bool(report.agg(F.max(F.col("bias_flagged").cast("int"))).first()[0])
    lineage.set_alias(spark, registry, outcome.version, CHAMPION, MODEL_NAME)
    champion = lineage.resolve_version(spark, registry, CHAMPION, MODEL_NAME)
    return spark.createDataFrame(
        [(outcome.version, champion, outcome.selected, outcome.roc_auc, flagged, outcome.training_rows)],
        "new_version bigint, champion_version bigint, selected_model string, roc_auc double, "
        "bias_flagged boolean, training_rows bigint")

