"""Golden values and laws of the drift statistics."""

from __future__ import annotations

import math

import pytest

from loanlytics.operators import drift


def _sides(spark, ref, cur, col="x", kind="double"):
    r = spark.createDataFrame([(v,) for v in ref], f"{col} {kind}")
    c = spark.createDataFrame([(v,) for v in cur], f"{col} {kind}")
    return r, c


def test_wasserstein_and_ks_golden(spark):
    r, c = _sides(spark, [1.0, 2.0, 3.0, 4.0], [2.0, 3.0, 4.0, 5.0])
    counts = drift.value_counts(r, c, ["x"])
    w = drift.wasserstein(counts).first()
    assert w["wasserstein"] == pytest.approx(1.0)
    assert w["score"] == pytest.approx(0.894427, abs=1e-6)
    ks = drift.kolmogorov_smirnov(counts).first()
    assert ks["statistic"] == pytest.approx(0.25)
    assert (ks["n_ref"], ks["n_cur"]) == (4, 4)


def test_share_statistics_golden(spark):
    r, c = _sides(spark, [0] * 8 + [1] * 2, [0] * 5 + [1] * 5, kind="long")
    cat = drift.value_counts(r, c, ["x"], categorical=True)
    assert drift.jensen_shannon(cat).first()["js"] == pytest.approx(0.225104, abs=1e-6)
    chi = drift.chi_square(cat).first()
    assert chi["statistic"] == pytest.approx(5.625)
    # upper tail of chi-square with one degree of freedom at 5.625
    assert chi["p_value"] == pytest.approx(math.erfc(math.sqrt(5.625 / 2)), rel=1e-9)
    z = drift.proportion_z(drift.value_counts(r, c, ["x"]), positive=1).first()
    assert abs(z["z"]) == pytest.approx(1.406422, abs=1e-6)
    assert z["p_value"] == pytest.approx(math.erfc(1.406422 / math.sqrt(2)), abs=1e-6)


def test_side_against_itself_has_no_drift(spark):
    vals = [float((i * 37) % 101) for i in range(500)]
    r, c = _sides(spark, vals, vals)
    counts = drift.value_counts(r, c, ["x"])
    assert drift.wasserstein(counts).first()["wasserstein"] == pytest.approx(0.0)
    ks = drift.kolmogorov_smirnov(counts).first()
    assert ks["statistic"] == pytest.approx(0.0) and ks["p_value"] == pytest.approx(1.0)
    assert drift.jensen_shannon(counts).first()["js"] == pytest.approx(0.0, abs=1e-12)
    report = drift.column_drift(counts)
    assert report.first()["drifted"] is False


def test_wasserstein_symmetric_and_partition_independent(spark):
    a = [float(i % 17) + 0.5 * (i % 3) for i in range(300)]
    b = [float(i % 13) * 1.3 for i in range(200)]
    r, c = _sides(spark, a, b)
    one = drift.wasserstein(drift.value_counts(r, c, ["x"])).first()["wasserstein"]
    two = drift.wasserstein(drift.value_counts(c.repartition(5), r.repartition(3), ["x"])).first()["wasserstein"]
    assert one == pytest.approx(two)


def test_nan_null_and_infinite_values_are_dropped(spark):
    r, c = _sides(spark, [1.0, None, float("nan"), 2.0, float("inf")], [1.0, 2.0])
    counts = drift.value_counts(r, c, ["x"])
    assert drift.wasserstein(counts).first()["wasserstein"] == pytest.approx(0.0)


def test_ks_pvalue_matches_series_definition(spark):
    r, c = _sides(spark, [float(i) for i in range(200)], [float(i) + 20 for i in range(150)])
    ks = drift.kolmogorov_smirnov(drift.value_counts(r, c, ["x"])).first()
    lam = ks["statistic"] * math.sqrt(200 * 150 / 350)
    series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 2000))
    assert ks["p_value"] == pytest.approx(min(1.0, max(0.0, series)), abs=1e-9)


def test_histogram_shares_sum_to_one(spark):
    r, c = _sides(spark, [float(i) for i in range(50)], [float(i) * 2 for i in range(30)])
    h = drift.histograms(drift.value_counts(r, c, ["x"]), bins=10).collect()
    assert len(h) == 10
    assert sum(x["ref_share"] for x in h) == pytest.approx(1.0)
    assert sum(x["cur_share"] for x in h) == pytest.approx(1.0)
    assert sorted(x["bin"] for x in h) == list(range(10))
