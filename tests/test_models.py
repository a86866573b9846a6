"""Model invariants: registration and promotion, reload and refit stability, serving parity."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanlytics.operators import lineage, training
from loanlytics.operators.training import CandidateSpec, fit, score
from loanlytics.plans.common import online_snapshot, prepared_rows
from loanlytics.plans.models import score_requests, train_candidates
from loanlytics.schema import BUCKET_LABELS, CHAMPION, LABEL, MODEL_FEATURES, MODEL_NAME
from loanlytics.sources.tables import read_table

SMALL = (
    CandidateSpec("random_forest", {"n_estimators": 10, "max_depth": 4, "random_state": 42}),
    CandidateSpec("gradient_boosting", {"n_estimators": 10, "max_depth": 3, "learning_rate": 0.1,
                                        "random_state": 42}),
)


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    data_dir = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("train"))
    registry = lineage.copy_registry(spark, data_dir, os.path.join(folder, "registry"))
    outcome = train_candidates(spark, prepared_rows(spark, data_dir), folder, registry, candidates=SMALL)
    return data_dir, registry, outcome


def test_one_candidate_selected_and_promoted(spark, trained):
    _, registry, outcome = trained
    rows = outcome.candidates.collect()
    assert len(rows) == 2 and sum(r.selected for r in rows) == 1
    best = max(rows, key=lambda r: r.roc_auc)
    assert best.selected
    for r in rows:
        assert 0 <= r.accuracy <= 1 and 0 <= r.f1_score <= 1 and 0.6 < r.roc_auc <= 1
        assert r.training_rows == outcome.training_rows
    assert outcome.version == 7
    assert lineage.resolve_version(spark, registry, CHAMPION, MODEL_NAME) == 7
    runs = lineage.read_registry(spark, registry, "training_runs")
    assert runs.count() == 19 + 2
    versions = lineage.read_registry(spark, registry, "model_versions")
    assert versions.groupBy("version").count().where("count > 1").count() == 0


def test_reload_and_refit_score_the_same(spark, trained):
    _, registry, outcome = trained
    test = outcome.table.where(F.col("split") == "test")
    loaded = PipelineModel.load(lineage.model_path(registry, MODEL_NAME, outcome.version))
    a = {r.applicant_id: r.probability for r in score(loaded, test, ["applicant_id"]).collect()}
    spec = next(s for s in SMALL if s.model_type == outcome.selected)
    refit = fit(spec, outcome.table.where(F.col("split") == "train"))
    b = {r.applicant_id: r.probability for r in score(refit, test, ["applicant_id"]).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)
    assert all(0.0 <= v <= 1.0 for v in a.values())


def test_serving_path_matches_holdout_scores(spark, trained):
    data_dir, registry, outcome = trained
    model = PipelineModel.load(lineage.model_path(registry, MODEL_NAME, outcome.version))
    snapshot = online_snapshot(spark, data_dir)
    requests = snapshot.select(
        F.col("applicant_id").alias("request_id"),
        F.current_timestamp().alias("sent_at"), F.current_timestamp().alias("received_at"),
        F.lit("test").alias("client_id"),
        F.format_string('{"applicant_id": %d}', "applicant_id").alias("body"))
    served = {r.request_id: r for r in score_requests(requests, snapshot, model, outcome.version).collect()}
    direct = {r.applicant_id: r.probability for r in score(model, snapshot, ["applicant_id"]).collect()}
    assert served.keys() == direct.keys()
    for k, r in served.items():
        assert r.status == "ok" and r.model_version == str(outcome.version)
        assert r.approved == (direct[k] > 0.5)
        assert abs(r.approval_probability - direct[k]) <= 0.00005 + 1e-12


def test_bucket_coding_inside_the_pipeline(spark, trained):
    _, registry, outcome = trained
    model = PipelineModel.load(lineage.model_path(registry, MODEL_NAME, outcome.version))
    coded = model.stages[0].transform(outcome.table).select("credit_score_bucket", "credit_score_bucket_code")
    pairs = {(r[0], r[1]) for r in coded.distinct().collect()}
    assert pairs <= {("poor", 0.0), ("fair", 1.0), ("good", 2.0), ("excellent", 3.0)}


def test_registry_tables_are_read_with_declared_schema(spark, data_root):
    runs = read_table(spark, os.path.join(data_root, "sf0.001"), "training_runs")
    assert runs.schema["feature_columns"].dataType.simpleString() == "array<string>"


@pytest.fixture
def decided(spark):
    return spark.range(3000).select(
        "id", *[F.pmod(F.xxhash64("id", F.lit(c)), F.lit(1000)).cast("double").alias(c)
                for c in MODEL_FEATURES if c != "credit_score_bucket"],
        F.element_at(F.array(*map(F.lit, BUCKET_LABELS)), (F.col("id") % 4 + 1).cast("int")).alias("credit_score_bucket"),
    ).withColumn(LABEL, (F.col("annual_income") > F.col("loan_amount")).cast("bigint"))


def test_large_forest_grows_in_parts_and_counts_every_tree(spark, decided, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "LARGE_TABLE", 1000)
    spec = CandidateSpec("random_forest", {"n_estimators": 45, "max_depth": 4, "random_state": 42})
    model = fit(spec, decided)
    forests = [s for s in model.stages if hasattr(s, "trees")]
    assert [f.getNumTrees for f in forests] == [20, 20, 5]
    assert len({t.toDebugString.split("\n", 1)[1] for f in forests for t in f.trees}) == 45

    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    scored = {r.id: r for r in score(loaded, decided, ["id", LABEL]).collect()}
    assert sum(r.prediction == r[LABEL] for r in scored.values()) > 0.85 * len(scored)
    encoded = PipelineModel(model.stages[:2]).transform(decided.limit(5)).select("id", "features").collect()
    for row in encoded:
        votes = [t.predictProbability(row.features)[1] for f in forests for t in f.trees]
        assert scored[row.id].probability == pytest.approx(sum(votes) / 45, abs=1e-12)

    # the same rows in another order and layout give the same forest
    again = fit(spec, decided.orderBy(F.desc("id")).repartition(3))
    refit = {r.id: r.probability for r in score(again, decided, ["id"]).collect()}
    assert refit == {i: r.probability for i, r in scored.items()}
