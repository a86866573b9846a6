"""Golden cases for classification metrics, fairness gaps and parity-threshold mitigation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanlytics.operators.fairness import (
    apply_parity_thresholds,
    bias_flag_expr,
    fit_parity_thresholds,
    group_metrics,
    parity_gaps,
)
from loanlytics.operators.metrics import approx_roc_auc, classification_metrics, roc_auc

# Two groups of five scored rows (score, label).
SCORED = [
    ("A", 0.9, 1), ("A", 0.8, 1), ("A", 0.7, 0), ("A", 0.6, 0), ("A", 0.2, 0),
    ("B", 0.7, 1), ("B", 0.5, 0), ("B", 0.4, 1), ("B", 0.3, 0), ("B", 0.1, 0),
]


@pytest.fixture()
def scored(spark):
    rows = [(i, g, s, y) for i, (g, s, y) in enumerate(SCORED)]
    df = spark.createDataFrame(rows, "id long, grp string, score double, label long")
    return df.withColumn("pred", (F.col("score") > 0.5).cast("int"))


def test_overall_metrics(scored):
    m = classification_metrics(scored, "label", "pred").first()
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["selection_rate"] == pytest.approx(0.5)
    assert m["f1_score"] == pytest.approx(2 / 3)
    assert m["tpr"] == pytest.approx(0.75)
    assert m["fpr"] == pytest.approx(1 / 3)


def test_exact_auc_counts_ties_half(scored):
    r = roc_auc(scored, "label", "score").first()
    assert (r["positives"], r["negatives"]) == (4, 6)
    assert r["roc_auc"] == pytest.approx(41 / 48)


def test_auc_invariant_to_monotone_change_and_partitioning(scored):
    base = roc_auc(scored, "label", "score").first()["roc_auc"]
    moved = scored.withColumn("score", F.exp(F.col("score") * 3) + 7).repartition(7)
    assert roc_auc(moved, "label", "score").first()["roc_auc"] == pytest.approx(base)
    assert roc_auc(scored.coalesce(1), "label", "score").first()["roc_auc"] == pytest.approx(base)


def test_auc_without_negatives_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, label long")
    assert roc_auc(df, "label", "score").first()["roc_auc"] is None


def test_approx_auc_close_to_exact(scored):
    approx = approx_roc_auc(scored, "label", "score", bins=1000).first()["roc_auc"]
    assert abs(approx - 41 / 48) <= 0.005


def test_group_rates_and_gaps(scored):
    m = {r["grp"]: r for r in group_metrics(scored, "grp", "label", "pred").collect()}
    assert (m["A"]["accuracy"], m["A"]["selection_rate"], m["A"]["tpr"]) == pytest.approx((0.6, 0.8, 1.0))
    assert m["A"]["fpr"] == pytest.approx(2 / 3)
    assert (m["B"]["accuracy"], m["B"]["selection_rate"], m["B"]["tpr"], m["B"]["fpr"]) == pytest.approx(
        (0.8, 0.2, 0.5, 0.0))
    gaps = parity_gaps(group_metrics(scored, "grp", "label", "pred"))
    g = gaps.select("*", bias_flag_expr().alias("flag")).first()
    assert g["groups"] == 2
    assert g["demographic_parity_difference"] == pytest.approx(0.6)
    assert g["tpr_gap"] == pytest.approx(0.5)
    assert g["equalized_odds_difference"] == pytest.approx(2 / 3)
    assert g["flag"] is True


def test_gap_of_exactly_the_limit_is_not_flagged(spark):
    df = spark.createDataFrame([(0.1, 0.1)], "demographic_parity_difference double, "
                                            "equalized_odds_difference double")
    assert df.select(bias_flag_expr().alias("f")).first()["f"] is False


def test_parity_thresholds_golden(scored):
    rules = {r["grp"]: r for r in fit_parity_thresholds(scored, "grp", "label", "score").collect()}
    a, b = rules["A"], rules["B"]
    assert a["selection_rate"] == pytest.approx(0.4) and b["selection_rate"] == pytest.approx(0.4)
    assert a["threshold_0"] == pytest.approx(0.75) and a["threshold_1"] == pytest.approx(0.75)
    assert a["p0"] == pytest.approx(1.0)
    assert b["threshold_0"] == pytest.approx(0.6) and b["threshold_1"] == pytest.approx(0.35)
    assert b["p0"] == pytest.approx(0.5) and b["p1"] == pytest.approx(0.5)


def test_parity_thresholds_read_their_rows_once(spark, scored):
    read = spark.sparkContext.accumulator(0)

    def counted(score: float) -> float:
        read.add(1)
        return score

    fit_parity_thresholds(scored.withColumn("score", F.udf(counted, "double")("score")), "grp", "label", "score").collect()
    assert read.value == scored.count()


def test_parity_thresholds_fail_on_single_label_group(spark):
    df = spark.createDataFrame([("A", 0.9, 1), ("A", 0.1, 0), ("B", 0.5, 1), ("B", 0.4, 1)],
                               "grp string, score double, label long")
    with pytest.raises(Exception, match="single label"):
        fit_parity_thresholds(df, "grp", "label", "score").collect()


def test_apply_thresholds_and_missing_group(spark, scored):
    rules = fit_parity_thresholds(scored, "grp", "label", "score")
    out = apply_parity_thresholds(scored, rules, "grp", "score", "id").collect()
    a = [r["mitigated"] for r in out if r["grp"] == "A"]
    # group A sits on a vertex: the two highest scores are selected, no randomness
    assert sum(a) == 2
    stranger = scored.limit(1).withColumn("grp", F.lit("C"))
    with pytest.raises(Exception, match="no parity rule"):
        apply_parity_thresholds(stranger, rules, "grp", "score", "id").collect()


def test_mitigated_rate_close_to_fitted_on_larger_input(spark):
    rows = []
    for i in range(4000):
        grp = "A" if i % 2 else "B"
        score = ((i * 7919) % 1000) / 1000.0
        label = 1 if (score + (0.2 if grp == "A" else 0.0) + ((i * 31) % 100) / 250.0) > 0.8 else 0
        rows.append((i, grp, score, label))
    df = spark.createDataFrame(rows, "id long, grp string, score double, label long")
    rules = fit_parity_thresholds(df, "grp", "label", "score", chunk_rows=50, fan_in=3)
    out = apply_parity_thresholds(df, rules, "grp", "score", "id")
    rates = {r["grp"]: r["rate"] for r in out.groupBy("grp").agg(
        F.avg(F.col("mitigated").cast("double")).alias("rate")).collect()}
    target = rules.first()["selection_rate"]
    for rate in rates.values():
        assert abs(rate - target) < 0.05
    assert not math.isnan(target)


def test_hulls_merged_in_rounds_equal_one_hull(spark):
    rows = [(i, "A" if i % 3 else "B", ((i * 7919) % 997) / 997.0, (i * 13) % 5 // 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp string, score double, label long")
    one = {r["grp"]: r for r in fit_parity_thresholds(df, "grp", "label", "score").collect()}
    many = {r["grp"]: r for r in fit_parity_thresholds(df, "grp", "label", "score", chunk_rows=10, fan_in=2).collect()}
    assert one.keys() == many.keys()
    for g in one:
        assert tuple(one[g]) == pytest.approx(tuple(many[g]))
