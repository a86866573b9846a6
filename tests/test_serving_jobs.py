"""Jobs that bring models, parity rules and retraining to the scores that applicants get."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlytics.functions.columns import normalize_group
from loanlytics.operators import lineage
from loanlytics.operators.rules import rule_scores, scores_by_version
from loanlytics.operators.training import CandidateSpec
from loanlytics.plans import models, retraining, serving, store
from loanlytics.plans.sampling import split_rows
from loanlytics.schema import MODEL_FEATURES
from loanlytics.sources.tables import read_table
from loanlytics.streaming import jobs
from loanlytics.streaming.sinks import folder_stream, read_batches, run_available

QUICK = (CandidateSpec("random_forest", {"n_estimators": 5, "max_depth": 4}),
         CandidateSpec("gradient_boosting", {"n_estimators": 3, "max_depth": 2, "learning_rate": 0.1}))


def exceeding(rows, threshold: float) -> float:
    return sum(r.score > threshold for r in rows) / len(rows)


def test_parity_rules_reach_the_answers(spark, sf001, work_dir):
    rules = {r.gender: r for r in serving.parity_thresholds_on_champion_scores(spark, sf001, work_dir).collect()}
    assert len({r.selection_rate for r in rules.values()}) == 1 and set(rules) == {"female", "male"}
    train = split_rows(spark, sf001).where("split = 'train'").withColumn("gender", normalize_group("gender"))
    version = serving.champion_version(spark, sf001)
    scored = serving.champion_scores(spark, sf001, train, version).select("gender", F.bround("score", 4).alias("score")).collect()
    for gender, r in rules.items():
        rows = [s for s in scored if s.gender == gender]
        assert r.p0 + r.p1 == pytest.approx(1) and r.threshold_0 >= r.threshold_1
        assert r.p0 * exceeding(rows, r.threshold_0) + r.p1 * exceeding(rows, r.threshold_1) == pytest.approx(r.selection_rate, abs=1e-6)

    answers = serving.fair_batch_score(spark, sf001, work_dir)
    known = store.valid_requests(spark, sf001).join(store.online_snapshot(spark, sf001), "applicant_id", "left_semi")
    assert answers.count() == answers.select("request_id").distinct().count() == known.count()
    people = answers.drop("request_id").distinct()
    assert people.count() == people.select("applicant_id").distinct().count()
    shares = people.groupBy("gender").agg(F.avg(F.col("fair_approved").cast("int")).alias("share"), F.count("*").alias("n")).collect()
    for s in shares:
        assert abs(s.share - rules[s.gender].selection_rate) < 4 * (0.25 / s.n) ** 0.5 + 0.02
    plain = [r[0] for r in people.groupBy("gender").agg(F.avg(F.col("approved").cast("int"))).select(F.col("avg(CAST(approved AS INT))")).collect()]
    assert max(s.share for s in shares) - min(s.share for s in shares) < max(plain) - min(plain)


def test_saved_rules_of_another_champion_are_fitted_anew(spark, sf0001, work_dir):
    version = serving.champion_version(spark, sf0001)
    serving.saved_parity_rules(spark, sf0001, version, work_dir)
    root = serving._parity_rules_folder(spark, sf0001, work_dir)
    first = serving.read_current(spark, root).inputFiles()
    serving.saved_parity_rules(spark, sf0001, version, work_dir)
    assert serving.read_current(spark, root).inputFiles() == first
    serving.saved_parity_rules(spark, sf0001, version + 1, work_dir)
    assert serving.read_current(spark, root).inputFiles() != first


def test_all_versions_score_as_each_alone(spark, sf0001):
    rows = store.online_snapshot(spark, sf0001).withColumn("age", F.when(F.col("applicant_id") % 5 > 0, F.col("age")))
    rules = read_table(spark, sf0001, "model_rules")
    versions = [1, 3, 99]
    together = {r.applicant_id: r.scores for r in scores_by_version(rows, rules, versions, ["applicant_id"]).collect()}
    for i, v in enumerate(versions):
        alone = rule_scores(rows.withColumn("version", F.lit(v)), rules).select("applicant_id", "score").collect()
        assert all(together[r.applicant_id][i] == r.score for r in alone) and len(alone) == len(together) > 50


def test_a_rollback_swaps_what_a_promotion_changed(spark, sf0001):
    scored = scores_by_version(split_rows(spark, sf0001).withColumn("gender", normalize_group("gender")),
                               read_table(spark, sf0001, "model_rules"), [1, 2], ["gender", "approved"])
    quality, moved = serving.compare_versions(scored, [1, 2], [(1, 2), (2, 1)], "approved", "gender")
    there, back = (moved.where(F.col("from_version") == v).first() for v in (1, 2))
    assert (there.newly_approved, there.newly_rejected) == (back.newly_rejected, back.newly_approved)
    assert quality.count() == 2 and there.newly_approved + there.newly_rejected > 0


def test_scores_follow_the_alias_however_requests_arrive(spark, sf0001, work_dir, tmp_path):
    expected = {tuple(r) for r in jobs.stream_score_alias_move(spark, sf0001, work_dir).collect()}
    requests = read_table(spark, sf0001, "score_requests")
    part = F.pmod(F.xxhash64("request_id", F.monotonically_increasing_id()), F.lit(4))  # repeats fall into other batches
    root, landed = str(tmp_path / "out"), str(tmp_path / "in")
    for i in range(4):  # each start reads what has landed since the last
        requests.where(part == i).coalesce(1).write.mode("append").parquet(landed)
        run_available(jobs.start_scoring_by_arrival(
            folder_stream(spark, landed, requests.schema), jobs.served_snapshot(spark, sf0001, work_dir),
            lambda: read_table(spark, sf0001, "model_aliases"), read_table(spark, sf0001, "model_rules"), root))
    found = [tuple(r) for r in read_batches(spark, os.path.join(root, "output")).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert len({r[5] for r in found}) > 1


def test_point_in_time_training_never_looks_ahead(spark, sf001, work_dir):
    table = models.point_in_time_table(spark, sf001, work_dir)
    ahead = F.col("feature_timestamp") > F.col("decided_at")
    stale = F.col("feature_timestamp") < F.col("decided_at") - F.expr("INTERVAL 365 DAYS")
    assert table.where(ahead | stale).count() == 0 < table.count() == table.select("outcome_key").distinct().count()
    again = models.point_in_time_table(spark, sf001, work_dir + "-again")
    assert table.select("outcome_key", "split").exceptAll(again.select("outcome_key", "split")).count() == 0
    registry = lineage.copy_registry(spark, sf001, os.path.join(work_dir, "registry"))
    runs = lineage.read_registry(spark, registry, "training_runs").count()
    report = models.train_on_point_in_time_set(spark, sf001, work_dir, registry, QUICK).collect()
    assert [r.selected for r in report].count(True) == 1 and all(r.roc_auc > 0.55 for r in report)
    assert {r.training_rows for r in report} == {table.where("split = 'train'").count()}
    new = lineage.read_registry(spark, registry, "training_runs").orderBy(F.desc("started_at")).limit(2).collect()
    assert lineage.read_registry(spark, registry, "training_runs").count() == runs + 2
    assert all(lineage.exists(spark, lineage.run_model_path(registry, r.run_id)) for r in new)


def test_each_cycle_goes_live(spark, sf0001, work_dir):
    registry = os.path.join(work_dir, "registry")
    for version in (7, 8):
        rows = retraining.retrain_and_go_live(spark, sf0001, work_dir, registry, QUICK)
        assert {r.new_version for r in rows.collect()} == {version} == {lineage.resolve_version(spark, registry)}
    assert {r.old_version for r in rows.collect()} == {7} and set(MODEL_FEATURES).isdisjoint(rows.columns)
    assert all(r.decision_changed == ((r.old_probability > 0.5) != (r.new_probability > 0.5)) for r in rows.collect())


def test_a_stopped_retraining_goes_on_where_it_was(spark, sf001, work_dir, monkeypatch):
    months = [dt.datetime(2026, m, 1) for m in (1, 3, 4, 5, 6)]
    whole = retraining.drift_triggered_retraining(spark, sf001, work_dir, os.path.join(work_dir, "a"), QUICK, months)
    expected = sorted(tuple(r) for r in whole.collect())
    assert any(r[4] for r in expected) and [r[1] for r in expected] == sorted(r[1] for r in expected)
    trained, sink = [], retraining.parquet_sink
    monkeypatch.setattr(retraining, "train_candidates", lambda *a: trained.append(1) or models.train_candidates(*a))

    def stop_before_verdicts(df, path):
        if path.endswith("verdict") and path not in stopped:
            stopped.append(path)
            raise KeyboardInterrupt
        sink(df, path)

    stopped: list[str] = []
    monkeypatch.setattr(retraining, "parquet_sink", stop_before_verdicts)
    found = None
    while found is None:
        try:
            found = retraining.drift_triggered_retraining(spark, sf001, work_dir, os.path.join(work_dir, "b"), QUICK, months)
        except KeyboardInterrupt:
            pass
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert len(stopped) == len(expected) and len(trained) == sum(r[4] for r in expected)
