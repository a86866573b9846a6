"""Approximate jobs stay within their stated error of the exact jobs, on the given tables."""

from __future__ import annotations

from loanlytics.plans import decisions as dec
from loanlytics.plans import sampling as samp


def test_approx_quantile_label_within_rank_tolerance(spark, sf001):
    exact = {r.applicant_id: r for r in samp.quantile_label(spark, sf001).collect()}
    approx = {r.applicant_id: r for r in samp.approx_quantile_label(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    scores = sorted(r.score for r in exact.values())
    n = len(scores)
    cut = next(iter(approx.values())).cut
    rank = sum(1 for s in scores if s < cut)
    assert abs(rank - 0.42 * (n - 1)) <= 0.001 * n + 1
    exact_cut = next(iter(exact.values())).cut
    lo, hi = sorted((cut, exact_cut))
    for k, r in approx.items():
        assert r.score == exact[k].score
        if r.label != exact[k].label:
            assert lo <= r.score <= hi
    # labels are monotone in the score
    ordered = sorted(approx.values(), key=lambda r: r.score)
    assert all(a.label <= b.label for a, b in zip(ordered, ordered[1:]))


def test_approx_auc_within_tolerance(spark, sf001):
    exact = dec.decision_roc_auc(spark, sf001).first()
    approx = dec.approx_decision_roc_auc(spark, sf001).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.roc_auc - exact.roc_auc) <= 0.005
