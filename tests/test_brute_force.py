"""Distributed operators against brute-force Python versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlytics.operators.drift import _chi2_sf_values, ks_pvalue
from loanlytics.operators.fairness import apply_parity_thresholds, fit_parity_thresholds
from loanlytics.operators.joins import point_in_time_join
from loanlytics.operators.ordered import running_sums
from loanlytics.schema import APPLICANT_VIEW

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 2), st.integers(-50, 50), st.integers(0, 9)), min_size=1, max_size=60),
    buckets=st.sampled_from([1, 2, 5, 64]),
    descending=st.booleans(),
)
def test_running_sums_match_brute_force(spark, rows, buckets, descending):
    # make (group, value) unique: the helper orders by the value within a group
    seen, data = set(), []
    for g, v, w in rows:
        if (g, v) not in seen:
            seen.add((g, v))
            data.append((g, float(v), w))
    df = spark.createDataFrame(data, "g long, v double, w long")
    out = running_sums(df, ["g"], ["v"], ["w"], buckets=buckets, descending=descending, next_value=True)
    got = {(r.g, r.v): (r.cum_w, r.next_v) for r in out.collect()}
    for g in {d[0] for d in data}:
        vals = sorted((d for d in data if d[0] == g), key=lambda d: d[1], reverse=descending)
        total = 0
        for i, (_, v, w) in enumerate(vals):
            total += w
            nxt = vals[i + 1][1] if i + 1 < len(vals) else None
            assert got[(g, v)] == (total, nxt)


T0 = dt.datetime(2025, 1, 1)


@SETTINGS
@given(
    feats=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 120), st.integers(0, 3), st.integers(0, 99)),
                   max_size=25),
    ents=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 130)), min_size=1, max_size=15),
    ttl=st.sampled_from([0, 10, 45]),
    bucket_days=st.sampled_from([1, 7, 30]),
    hot_key_rows=st.sampled_from([2, 1_000_000]),
)
def test_as_of_join_matches_brute_force(spark, feats, ents, ttl, bucket_days, hot_key_rows):
    fields = APPLICANT_VIEW.field_names
    frows = []
    for key, day, ing, val in feats:
        t = T0 + dt.timedelta(days=day)
        frows.append((key, t, t + dt.timedelta(hours=ing), float(val)))
    fdf = spark.createDataFrame(frows or [(0, T0, T0, 0.0)],
                                "applicant_id long, event_timestamp timestamp, ingested_at timestamp, annual_income double")
    if not frows:
        fdf = fdf.limit(0)
    for f in fields:
        if f != "annual_income":
            fdf = fdf.withColumn(f, F.lit(None).cast(dict(APPLICANT_VIEW.fields)[f]))
    erows = [(i, key, T0 + dt.timedelta(days=day)) for i, (key, day) in enumerate(ents)]
    edf = spark.createDataFrame(erows, "eid long, applicant_id long, decided_at timestamp")
    got = {r.eid: r.annual_income for r in
           point_in_time_join(edf, "decided_at", fdf, ttl_days=ttl, bucket_days=bucket_days,
                              hot_key_rows=hot_key_rows, min_bucket_micros=3_600_000_000).collect()}
    for eid, key, t in erows:
        ok = [f for f in frows if f[0] == key and t - dt.timedelta(days=ttl) <= f[1] <= t]
        # newest event time, then latest ingestion, then the largest value
        want = max(ok, key=lambda f: (f[1], f[2], f[3]))[3] if ok else None
        assert got[eid] == want


def _curve(scores, labels):
    """(selected, correct, threshold) points of the rule score > t for every candidate t."""
    distinct = sorted(set(scores), reverse=True)
    neg = sum(1 for y in labels if y == 0)
    points = [(0, neg, math.inf)]
    for i, s in enumerate(distinct):
        sel = [y for sc, y in zip(scores, labels) if sc >= s]
        t = (s + distinct[i + 1]) / 2 if i + 1 < len(distinct) else -math.inf
        points.append((len(sel), sum(sel) + (neg - (len(sel) - sum(sel))), t))
    return points


def _hull_value(points, n, x):
    """Upper hull at x as the best interpolation over all point pairs around x."""
    best = -1.0
    for xa, ya, _ in points:
        for xb, yb, _ in points:
            a, b = xa / n, xb / n
            if a <= x <= b:
                y = ya / n if b == a else ya / n + (yb / n - ya / n) * (x - a) / (b - a)
                best = max(best, y)
    return best


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 20), st.integers(0, 1)),
                     min_size=6, max_size=40))
def test_parity_optimum_matches_brute_force(spark, data):
    groups = {g for g, _, _ in data}
    if any(len({y for gg, _, y in data if gg == g}) < 2 for g in groups) or len(groups) < 2:
        return
    rows = [(i, g, s / 20.0, y) for i, (g, s, y) in enumerate(data)]
    df = spark.createDataFrame(rows, "id long, grp string, score double, label long")
    rules = {r.grp: r for r in fit_parity_thresholds(df, "grp", "label", "score").collect()}
    curves = {}
    for g in groups:
        sc = [s for _, gg, s, _ in rows if gg == g]
        lb = [y for _, gg, _, y in rows if gg == g]
        curves[g] = (_curve(sc, lb), len(sc))
    total = len(rows)
    objective = [round(sum(n / total * _hull_value(p, n, k / 1000) for p, n in curves.values()), 9)
                 for k in range(1001)]
    best = max(range(1001), key=lambda k: (objective[k], -k))
    for g in groups:
        assert rules[g].selection_rate == pytest.approx(best / 1000)
        assert rules[g].p0 + rules[g].p1 == pytest.approx(1.0)
    fitted = sum(curves[g][1] / total * _rule_accuracy(rows, g, rules[g]) for g in groups)
    assert fitted == pytest.approx(objective[best], abs=1e-6)


def _rule_accuracy(rows, g, rule):
    """Expected accuracy of a group's randomized rule on its own rows."""
    acc = 0.0
    mine = [(s, y) for _, gg, s, y in rows if gg == g]
    for s, y in mine:
        p = rule.p0 * (s > rule.threshold_0) + rule.p1 * (s > rule.threshold_1)
        acc += p if y == 1 else 1 - p
    return acc / len(mine)


def _u(seed, key):
    h = int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return (h + 0.5) / 2**32


def test_apply_thresholds_matches_brute_force(spark):
    rows = [(i, "a" if i % 3 else "b", ((i * 37) % 100) / 100.0) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, grp string, score double")
    rules = spark.createDataFrame([("a", 0.7, 0.25, 0.4, 0.75), ("b", float("inf"), 0.5, -float("inf"), 0.5)],
                                  "grp string, threshold_0 double, p0 double, threshold_1 double, p1 double")
    got = {r.id: r.mitigated for r in apply_parity_thresholds(df, rules, "grp", "score", "id").collect()}
    table = {"a": (0.7, 0.25, 0.4, 0.75), "b": (math.inf, 0.5, -math.inf, 0.5)}
    for i, g, s in rows:
        t0, p0, t1, p1 = table[g]
        assert got[i] == (_u("parity:42", i) < p0 * (s > t0) + p1 * (s > t1))


def test_chi_square_tail_values():
    x = np.array([3.841458820694124, 5.991464547107979, 0.0, 10.0, 1e-9])
    dof = np.array([1.0, 2.0, 3.0, 2.0, 4.0])
    got = _chi2_sf_values(x, dof)
    assert got[0] == pytest.approx(0.05, rel=1e-9)
    assert got[1] == pytest.approx(0.05, rel=1e-9)
    assert got[2] == 1.0
    assert got[3] == pytest.approx(math.exp(-5.0), rel=1e-12)
    assert got[4] == pytest.approx(1.0)


def test_ks_pvalue_series_and_dual_forms_agree(spark):
    rows = [(float(n1), float(n2), d) for n1, n2 in [(50, 70), (400, 300)] for d in (0.05, 0.15, 0.3, 0.6)]
    df = spark.createDataFrame(rows, "a double, b double, d double")
    got = [r.p for r in df.select(ks_pvalue(F.col("a"), F.col("b"), F.col("d")).alias("p")).collect()]
    for (n1, n2, d), p in zip(rows, got):
        lam = d * math.sqrt(n1 * n2 / (n1 + n2))
        series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 20000))
        assert p == pytest.approx(min(1.0, max(0.0, series)), abs=1e-9)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 5), st.integers(0, 60), st.integers(0, 30), st.integers(0, 9)),
                     min_size=1, max_size=30),
       since=st.integers(0, 90))
def test_incremental_snapshot_equals_full(spark, rows, since):
    from loanlytics.operators.features import prepare_features
    from loanlytics.operators.snapshot import incremental_snapshot, latest_snapshot
    from loanlytics.schema import APPLICATION_SCHEMA

    apps = []
    for aid, sub, lag, income in rows:
        t = T0 + dt.timedelta(days=sub)
        apps.append((aid, 30, "Male", float(income), 700, 1000.0, 3, 0.2, 0, 1, t, t + dt.timedelta(days=lag)))
    prepared = prepare_features(spark.createDataFrame(apps, APPLICATION_SCHEMA))
    since_t, end_t = T0 + dt.timedelta(days=since), T0 + dt.timedelta(days=120)
    first = latest_snapshot(prepared.where(F.col("ingested_at") <= since_t), since_t, 3650)
    second = incremental_snapshot(first, prepared, since_t, end_t, 3650)
    full = latest_snapshot(prepared.where(F.col("ingested_at") <= end_t), end_t, 3650)
    assert sorted(second.collect()) == sorted(full.collect())
