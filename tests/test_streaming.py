"""Streams equal their batch results across micro-batches and restarts; scoring follows the alias."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from loanlytics.operators import lineage
from loanlytics.operators.features import prepare_features
from loanlytics.operators.snapshot import latest_per_key, latest_snapshot
from loanlytics.operators.training import CandidateSpec, fit
from loanlytics.schema import APPLICATION_SCHEMA, DECISION_SCHEMA, REQUEST_SCHEMA
from loanlytics.sources.tables import publish_version
from loanlytics.streaming import jobs
from loanlytics.streaming.sinks import folder_stream, read_batches, read_partitions, run_available

T0 = dt.datetime(2026, 1, 1)


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _requests(start, n, dup_of=None):
    rows = []
    for i in range(start, start + n):
        t = T0 + dt.timedelta(minutes=i)
        body = '{"applicant_id": %d}' % (i % 7) if i % 5 else "not json"
        rows.append((i, t, t + dt.timedelta(seconds=1), f"client-{i % 2}", body))
    return rows


def test_validation_over_batches_and_restart(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    first = _requests(0, 20)
    _land(spark, first, REQUEST_SCHEMA, landing, "part=0")
    _land(spark, _requests(20, 20) + [first[3], first[4]], REQUEST_SCHEMA, landing, "part=1")
    stream = folder_stream(spark, landing + "/*", REQUEST_SCHEMA, max_files=1)
    run_available(jobs.start_request_validation(stream, root))
    # restart on the same folders after more requests arrive, one of them a late redelivery
    _land(spark, _requests(40, 10) + [first[6]], REQUEST_SCHEMA, landing, "part=2")
    stream = folder_stream(spark, landing + "/*", REQUEST_SCHEMA, max_files=1)
    run_available(jobs.start_request_validation(stream, root))
    out = os.path.join(root, "output")
    valid = read_batches(spark, os.path.join(out, "valid")).collect()
    bad = read_batches(spark, os.path.join(out, "quarantine")).collect()
    ids = [r.request_id for r in valid]
    assert len(ids) == len(set(ids)) == 40
    assert sorted(r.request_id for r in bad) == [i for i in range(50) if i % 5 == 0]
    assert not set(ids) & {r.request_id for r in bad}


def _applications(rows):
    out = []
    for aid, income, sub_days, ing_days in rows:
        out.append((aid, 30, "Male", income, 700, 1000.0, 3, 0.2, 0, 1,
                    T0 + dt.timedelta(days=sub_days), T0 + dt.timedelta(days=ing_days)))
    return out


def test_snapshot_upsert_equals_batch_and_ignores_late_rows(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    batches = [
        [(1, 10.0, 1, 1), (2, 20.0, 1, 1), (1, 11.0, 2, 2)],
        [(3, 30.0, 3, 3), (1, 99.0, 0, 4)],          # a late row for applicant 1
        [(2, 21.0, 5, 5), (2, 22.0, 5, 6)],          # a correction wins on ingestion time
    ]
    for i, b in enumerate(batches):
        _land(spark, _applications(b), APPLICATION_SCHEMA, landing, f"part={i}")
        stream = folder_stream(spark, landing + "/*", APPLICATION_SCHEMA, max_files=1)
        run_available(jobs.start_snapshot_upsert(stream, root, buckets=4))
    got = {r.applicant_id: r.annual_income for r in read_partitions(spark, os.path.join(root, "output")).collect()}
    assert got == {1: 11.0, 2: 22.0, 3: 30.0}
    every = [row for b in batches for row in b]
    full = latest_per_key(prepare_features(spark.createDataFrame(_applications(every), APPLICATION_SCHEMA)),
                          ["applicant_id"], ("event_timestamp", "ingested_at"))
    assert got == {r.applicant_id: r.annual_income for r in full.collect()}


def test_daily_monitor_counts_each_decision_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    rows = []
    for i in range(40):
        g = ["Female", " female", "MALE", "Male "][i % 4]
        rows.append((i, T0 + dt.timedelta(hours=3 * i), i, g, "1", 0.6, i % 3 == 0, None))
    _land(spark, rows[:20], DECISION_SCHEMA, landing, "part=0")
    _land(spark, rows[20:] + rows[18:20], DECISION_SCHEMA, landing, "part=1")
    stream = folder_stream(spark, landing + "/*", DECISION_SCHEMA, max_files=1)
    run_available(jobs.start_decision_monitor(stream, root))
    rates = read_partitions(spark, os.path.join(root, "output", "rates"))
    assert rates.agg(F.sum("decisions")).first()[0] == 40
    assert {r.gender for r in rates.collect()} == {"female", "male"}
    gaps = read_partitions(spark, os.path.join(root, "output", "gaps")).collect()
    assert len(gaps) == 5 and all(0 <= g.parity_gap <= 1 for g in gaps)


def test_scoring_follows_a_promoted_champion_without_restart(spark, tmp_path):
    registry, root, landing = str(tmp_path / "registry"), str(tmp_path / "job"), str(tmp_path / "landing")
    apps = prepare_features(spark.createDataFrame(
        _applications([(i, 20000.0 + 1000 * i, i, i) for i in range(7)]), APPLICATION_SCHEMA))
    train = apps.withColumn("approved", (F.col("applicant_id") % 2).cast("bigint"))
    small = CandidateSpec("random_forest", {"n_estimators": 3, "max_depth": 2, "random_state": 1})
    for _ in range(2):
        lineage.register_version(spark, registry, "run", "test", model=fit(small, train))
    lineage.set_alias(spark, registry, 1)
    snapshot_root = str(tmp_path / "snapshot")
    publish_version(latest_snapshot(apps, T0 + dt.timedelta(days=30), 3650), snapshot_root)
    _land(spark, _requests(0, 10), REQUEST_SCHEMA, landing, "part=0")
    stream = folder_stream(spark, landing + "/*", REQUEST_SCHEMA, max_files=1)
    run_available(jobs.start_scoring(stream, snapshot_root, registry, root))
    lineage.set_alias(spark, registry, 2)
    _land(spark, _requests(10, 10), REQUEST_SCHEMA, landing, "part=1")
    stream = folder_stream(spark, landing + "/*", REQUEST_SCHEMA, max_files=1)
    run_available(jobs.start_scoring(stream, snapshot_root, registry, root))
    out = read_batches(spark, os.path.join(root, "output")).collect()
    versions = {r.request_id: r.model_version for r in out}
    assert len(out) == 20
    assert {versions[i] for i in range(10)} == {"1"} and {versions[i] for i in range(10, 20)} == {"2"}
    for r in out:
        assert (r.status == "ok") == (r.approval_probability is not None)
        if r.status == "ok":
            assert 0.0 <= r.approval_probability <= 1.0


def test_windowed_drift_over_batches_equals_batch(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    apps = []
    for i in range(120):
        aid, sub = i % 40, (i * 13) % 60
        ing = sub + (20 if i % 9 == 0 else 0)  # some rows arrive weeks after submission
        apps.append((aid, 30 + aid % 20, "Male", 20000.0 + 500 * (i % 17) + 30 * sub, 600 + aid,
                     5000.0 + aid, aid % 10, 0.3, aid % 3, 1,
                     T0 + dt.timedelta(days=sub), T0 + dt.timedelta(days=ing, hours=1)))
    apps.sort(key=lambda r: r[11])
    reference = prepare_features(spark.createDataFrame(apps[:40], APPLICATION_SCHEMA))
    bounds, shares = jobs.reference_bins(reference, jobs.MONITORED_COLUMNS)
    bounds, shares = bounds.cache(), shares.cache()
    for part, chunk in enumerate([apps[:50], apps[50:90], apps[90:]]):
        _land(spark, chunk, APPLICATION_SCHEMA, landing, f"part={part}")
        stream = folder_stream(spark, landing + "/*", APPLICATION_SCHEMA, max_files=1)
        run_available(jobs.start_windowed_drift(stream, bounds, shares, root))
    got = read_partitions(spark, os.path.join(root, "output", "verdicts")).drop("window_key")

    prepared = prepare_features(spark.createDataFrame(apps, APPLICATION_SCHEMA))
    values = prepared.select("submitted_at", *[F.col(c).cast("double").alias(c) for c in jobs.MONITORED_COLUMNS])
    long = values.unpivot(["submitted_at"], jobs.MONITORED_COLUMNS, "column", "value").where(F.col("value").isNotNull())
    binned = long.join(bounds, "column").withColumn("bin", jobs.bin_expr(jobs.DRIFT_BINS))
    counts = binned.groupBy(F.window("submitted_at", jobs.WINDOW, jobs.WINDOW, jobs.WINDOW_OFFSET).alias("w"),
                            "column", "bin").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(F.col("w.start").alias("window_start"), "column", "bin", "n",
                           F.date_format("w.start", "yyyy-MM-dd").alias("window_key"))
    want = jobs.window_verdicts(counts, shares, len(jobs.MONITORED_COLUMNS)).drop("window_key")
    key = ["window_start", "column"]
    g = {tuple(r[k] for k in key): r for r in got.collect()}
    w = {tuple(r[k] for k in key): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k].rows == w[k].rows
        assert g[k].js_distance == pytest.approx(w[k].js_distance, abs=1e-12)
        assert g[k].retrain_needed == w[k].retrain_needed
    assert all(d.weekday() == 0 for d, _ in g)


def test_snapshot_upsert_independent_of_batch_split(spark, tmp_path):
    # rows in ingestion order, with late rows and corrections; three different micro-batch splits
    rows = [(i % 6, float(i), (i * 7) % 11, i + ((i * 5) % 3)) for i in range(30)]
    apps = sorted(_applications(rows), key=lambda r: r[11])
    full = latest_per_key(prepare_features(spark.createDataFrame(apps, APPLICATION_SCHEMA)),
                          ["applicant_id"], ("event_timestamp", "ingested_at"))
    want = {r.applicant_id: (r.event_timestamp, r.annual_income) for r in full.collect()}
    for n, cuts in enumerate([[30], [7, 19, 30], [1, 2, 29, 30]]):
        landing, root = str(tmp_path / f"landing{n}"), str(tmp_path / f"job{n}")
        start = 0
        for part, end in enumerate(cuts):
            _land(spark, apps[start:end], APPLICATION_SCHEMA, landing, f"part={part}")
            start = end
        stream = folder_stream(spark, landing + "/*", APPLICATION_SCHEMA, max_files=1)
        run_available(jobs.start_snapshot_upsert(stream, root, buckets=3))
        got = {r.applicant_id: (r.event_timestamp, r.annual_income)
               for r in read_partitions(spark, os.path.join(root, "output")).collect()}
        assert got == want
