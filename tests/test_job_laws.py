"""Laws of jobs whose result has no fixed reference: planted effects are found, gaps shrink."""

from __future__ import annotations

from loanlytics.plans import decisions as dec
from loanlytics.plans import drift


def test_monitor_flags_the_three_shifted_columns(spark, sf001, work_dir):
    rows = drift.monitor_drift(spark, sf001, work_dir=work_dir).collect()
    assert len(rows) == 8
    assert {r.column for r in rows if r.drifted} == {"annual_income", "credit_score", "debt_to_income"}
    assert {(r.drifted_columns, r.drifted_share, r.dataset_drift) for r in rows} == {(3, 0.375, False)}


def test_decision_audit_mitigation_shrinks_the_parity_gap(spark, sf001, work_dir):
    rows = dec.bias_audit_decisions(spark, sf001, work_dir=work_dir).collect()
    by_phase = {}
    for r in rows:
        by_phase.setdefault(r.phase, {})[r.gender] = r
    assert set(by_phase) == {"before", "after"}
    assert {g: r.rows for g, r in by_phase["before"].items()} == {g: r.rows for g, r in by_phase["after"].items()}
    before = next(iter(by_phase["before"].values())).demographic_parity_difference
    after = next(iter(by_phase["after"].values())).demographic_parity_difference
    assert after < before
    assert len({r.bias_flagged for r in rows}) == 1


def test_ingest_group_rows_sum_to_all(spark, sf0001, work_dir):
    from loanlytics.plans import applications as apps

    rows = apps.ingest_applications(spark, sf0001, work_dir=work_dir).collect()
    total = [r.rows for r in rows if r.scope == "all"]
    assert len(total) == 1 and sum(r.rows for r in rows if r.scope == "gender") == total[0]


def test_rejected_plus_prepared_is_raw(spark, sf001, work_dir):
    from loanlytics.plans import applications as apps
    from loanlytics.plans.common import raw_applications

    rejected = apps.rejected_rows_job(spark, sf001, work_dir=work_dir).count()
    prepared = apps.prepare_features_job(spark, sf001, work_dir=work_dir).count()
    assert rejected + prepared == raw_applications(spark, sf001).count()


def test_ttl_lookup_is_a_restriction_of_the_plain_lookup(spark, sf001):
    from loanlytics.plans import store
    from loanlytics.schema import VIEW_FIELDS

    plain = {r.request_id: r for r in store.lookup_features_job(spark, sf001).collect()}
    ttl = {r.request_id: r for r in store.lookup_features_with_ttl(spark, sf001).collect()}
    assert plain.keys() == ttl.keys()
    for k, r in ttl.items():
        if r.found:
            assert plain[k].found
            assert all(r[f] == plain[k][f] for f in VIEW_FIELDS)
        else:
            assert all(r[f] is None for f in VIEW_FIELDS) and r.feature_timestamp is None


def test_stream_scoring_equals_batch_scoring(spark, sf0001, tmp_path):
    from loanlytics.plans import models
    from loanlytics.streaming import jobs

    work = str(tmp_path / "shared")
    batch = {r.request_id: tuple(r) for r in models.batch_score(spark, sf0001, work_dir=work).collect()}
    stream = {r.request_id: tuple(r) for r in jobs.stream_score(spark, sf0001, work_dir=work).collect()}
    assert batch == stream
    assert {r[5] for r in batch.values()} == {"7"}
