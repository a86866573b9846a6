"""Edge cases of cleaning, derived features, snapshots, lookups and the as-of join."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loanlytics.functions.columns import (
    bucketize,
    clip,
    ordinal_code,
    ratio,
    round_half_even,
    uniform_draw,
)
from loanlytics.operators.features import (
    UnknownFeature,
    drop_incomplete,
    feature_view_scan,
    lookback_filter,
    prepare_features,
    range_filter,
    rejected_rows,
)
from loanlytics.operators.joins import lookup_features, missing_entities, point_in_time_join
from loanlytics.operators.snapshot import incremental_snapshot, latest_snapshot
from loanlytics.schema import APPLICATION_SCHEMA, BUCKET_LABELS
from loanlytics.sources.tables import SchemaMismatch, check_schema, csv_scan, csv_sink

T0 = dt.datetime(2026, 1, 1)


def _app(aid, *, age=30, gender="Male", income=50000.0, score=700, loan=10000.0, years=5, dti=0.3,
         defaults=0, approved=1, submitted=T0, ingested=None):
    return (aid, age, gender, income, score, loan, years, dti, defaults, approved, submitted,
            ingested or submitted + dt.timedelta(hours=1))


def _apps(spark, rows):
    return spark.createDataFrame(rows, APPLICATION_SCHEMA)


def test_drop_incomplete_drops_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert [r.x for r in drop_incomplete(df, ["x"]).collect()] == [1.0]


def test_age_range_keeps_both_ends(spark):
    df = spark.createDataFrame([(a,) for a in (17, 18, 100, 101, None)], "age long")
    assert sorted(r.age for r in range_filter(df).collect()) == [18, 100]


def test_ratio_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(100.0, 0.0), (100.0, 3.0), (float("nan"), 2.0)], "a double, b double")
    assert [r.r for r in df.select(ratio("a", "b").alias("r")).collect()] == [None, 33.333, None]


def test_bucket_edges_are_right_closed(spark):
    scores = [0, 580, 581, 670, 671, 740, 741, 850, 851, None]
    df = spark.createDataFrame([(s,) for s in scores], "s long")
    got = [r.b for r in df.select(bucketize("s").alias("b")).collect()]
    assert got == [None, "poor", "fair", "fair", "good", "good", "excellent", "excellent", None, None]


def test_clip_keeps_missing_missing(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-1.0,), (0.5,), (2.0,)], "x double")
    got = [r.c for r in df.select(clip("x", 0.0, 0.95).alias("c")).collect()]
    assert got == [None, None, 0.0, 0.5, 0.95]
    again = df.select(clip(clip("x", 0.0, 0.95), 0.0, 0.95).alias("c")).collect()
    assert [r.c for r in again] == got


def test_round_half_even_ties(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (float("nan"),)], "x double")
    assert [r.y for r in df.select(round_half_even("x", 0).alias("y")).collect()] == [0.0, 2.0, 2.0, -0.0, None]


def test_bucket_codes(spark):
    df = spark.createDataFrame([(b,) for b in ["poor", "fair", "good", "excellent", None]], "b string")
    got = [r.c for r in df.select(ordinal_code("b", BUCKET_LABELS).alias("c")).collect()]
    assert got == [0, 1, 2, 3, None]
    bad = spark.createDataFrame([("great",)], "b string")
    with pytest.raises(Exception, match="unknown category"):
        bad.select(ordinal_code("b", BUCKET_LABELS)).collect()


def test_uniform_draw_is_stable_and_in_range(spark):
    df = spark.range(1000).select(uniform_draw("split:42", F.col("id")).alias("u"))
    vals = [r.u for r in df.collect()]
    assert all(0 < v < 1 for v in vals)
    again = [r.u for r in spark.range(1000).repartition(7).orderBy("id")
             .select(uniform_draw("split:42", F.col("id")).alias("u")).collect()]
    assert vals == again


def test_prepare_and_reject_partition_the_rows(spark):
    rows = [
        _app(1), _app(1),  # an exact repeat stays repeated
        _app(2, age=17), _app(3, age=None), _app(4, income=float("nan")), _app(5, gender=None),
        _app(6, loan=0.0), _app(7, score=900),
    ]
    raw = _apps(spark, rows)
    prepared = prepare_features(raw)
    rejected = rejected_rows(raw)
    assert prepared.count() + rejected.count() == len(rows)
    reasons = {r.applicant_id: r.reason for r in rejected.collect()}
    assert reasons == {2: "age_out_of_range", 3: "incomplete", 4: "incomplete", 5: "incomplete"}
    by_id = {r.applicant_id: r for r in prepared.collect()}
    assert by_id[6].income_to_loan_ratio is None
    assert by_id[7].credit_score_bucket is None
    assert by_id[1].event_timestamp == by_id[1].submitted_at


def test_feature_view_rejects_unknown_fields(spark):
    prepared = prepare_features(_apps(spark, [_app(1)]))
    cols = feature_view_scan(prepared).columns
    assert "approved" not in cols and "submitted_at" not in cols
    assert feature_view_scan(prepared, refs=["applicant_features:age"]).columns[-1] == "age"
    with pytest.raises(UnknownFeature):
        feature_view_scan(prepared, refs=["salary"])


def test_lookback_includes_both_ends(spark):
    end = dt.datetime(2026, 4, 1)
    rows = [_app(i, submitted=end - dt.timedelta(days=d)) for i, d in enumerate([-1, 0, 10, 3650, 3651])]
    prepared = prepare_features(_apps(spark, rows))
    kept = {r.applicant_id for r in lookback_filter(prepared, end, 3650).collect()}
    assert kept == {1, 2, 3}


def test_snapshot_picks_newest_then_latest_ingestion(spark):
    rows = [
        _app(1, income=1.0, submitted=T0),
        _app(1, income=2.0, submitted=T0 + dt.timedelta(days=1)),
        _app(1, income=3.0, submitted=T0 + dt.timedelta(days=1), ingested=T0 + dt.timedelta(days=9)),
        _app(2, income=4.0, submitted=T0 + dt.timedelta(days=400)),  # after the snapshot's end
        _app(2, income=5.0, submitted=T0),
    ]
    snap = latest_snapshot(prepare_features(_apps(spark, rows)), T0 + dt.timedelta(days=30), 3650)
    got = {r.applicant_id: r.annual_income for r in snap.collect()}
    assert got == {1: 3.0, 2: 5.0}


def test_incremental_equals_full_when_nothing_is_late(spark):
    rows = [_app(i % 7, income=float(i), submitted=T0 + dt.timedelta(days=i)) for i in range(40)]
    prepared = prepare_features(_apps(spark, rows))
    since, end = T0 + dt.timedelta(days=20), T0 + dt.timedelta(days=60)
    first = latest_snapshot(prepared.where(F.col("ingested_at") <= since), since, 3650)
    second = incremental_snapshot(first, prepared, since, end, 3650)
    full = latest_snapshot(prepared, end, 3650)
    assert sorted(second.drop("ingested_at").collect()) == sorted(full.drop("ingested_at").collect())


def test_late_row_never_displaces_newer(spark):
    rows = [_app(1, income=1.0, submitted=T0 + dt.timedelta(days=5), ingested=T0 + dt.timedelta(days=5))]
    prepared = prepare_features(_apps(spark, rows))
    first = latest_snapshot(prepared, T0 + dt.timedelta(days=10), 3650)
    late = prepare_features(_apps(spark, [_app(1, income=9.0, submitted=T0, ingested=T0 + dt.timedelta(days=20))]))
    second = incremental_snapshot(first, late, T0 + dt.timedelta(days=10), T0 + dt.timedelta(days=30), 3650)
    assert second.first().annual_income == 1.0


def test_lookup_found_by_key_not_by_values(spark):
    snap = spark.createDataFrame([(1, None), (2, 5.0)], "applicant_id long, annual_income double")
    reqs = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "request_id long, applicant_id long")
    found = {r.request_id: r.found for r in lookup_features(reqs, snap, ["applicant_id"], ["annual_income"]).collect()}
    assert found == {10: True, 11: True, 12: False}
    assert [r.request_id for r in missing_entities(reqs, snap, ["applicant_id"]).collect()] == [12]


def test_point_in_time_edges(spark):
    t = T0 + dt.timedelta(days=500)
    features = prepare_features(_apps(spark, [
        _app(1, income=1.0, submitted=t),                              # at the entity time: match
        _app(2, income=2.0, submitted=t - dt.timedelta(days=365)),     # exactly one TTL old: match
        _app(3, income=3.0, submitted=t - dt.timedelta(days=366)),     # older than the TTL: NULL
        _app(4, income=4.0, submitted=t + dt.timedelta(seconds=1)),    # in the future: NULL
        _app(5, income=5.0, submitted=t - dt.timedelta(days=200)),     # newest before wins
        _app(5, income=6.0, submitted=t - dt.timedelta(days=100)),
        _app(5, income=7.0, submitted=t + dt.timedelta(days=1)),
    ]))
    entities = spark.createDataFrame([(i, t, 1) for i in range(1, 7)] + [(5, t, 1)],
                                     "applicant_id long, decided_at timestamp, approved long")
    out = point_in_time_join(entities, "decided_at", features, ttl_days=365, bucket_days=30).collect()
    assert len(out) == 7
    got = sorted((r.applicant_id, r.annual_income) for r in out)
    assert got == [(1, 1.0), (2, 2.0), (3, None), (4, None), (5, 6.0), (5, 6.0), (6, None)]
    assert all(r.feature_timestamp is None or r.feature_timestamp <= t for r in out)


def test_point_in_time_does_not_fill_null_fields_from_older_rows(spark):
    features = spark.createDataFrame([
        (1, T0, T0, 1.0, "poor"), (1, T0 + dt.timedelta(days=40), T0 + dt.timedelta(days=40), 2.0, None),
    ], "applicant_id long, event_timestamp timestamp, ingested_at timestamp, annual_income double, "
       "credit_score_bucket string")
    for c in ["credit_score", "loan_amount", "employment_years", "debt_to_income", "previous_defaults",
              "income_to_loan_ratio", "age", "gender"]:
        features = features.withColumn(c, F.lit(None))
    entities = spark.createDataFrame([(1, T0 + dt.timedelta(days=50))], "applicant_id long, decided_at timestamp")
    row = point_in_time_join(entities, "decided_at", features, ttl_days=365, bucket_days=7).first()
    assert row.annual_income == 2.0 and row.credit_score_bucket is None


def test_as_of_join_independent_of_time_bucket_width(spark):
    rows = [_app(i % 3, income=float(i), submitted=T0 + dt.timedelta(days=11 * i)) for i in range(30)]
    features = prepare_features(_apps(spark, rows))
    ents = spark.createDataFrame([(i % 3, T0 + dt.timedelta(days=7 * i + 3)) for i in range(45)],
                                 "applicant_id long, decided_at timestamp")
    a = sorted(point_in_time_join(ents, "decided_at", features, ttl_days=100, bucket_days=1).collect())
    b = sorted(point_in_time_join(ents, "decided_at", features, ttl_days=100, bucket_days=10000).collect())
    # every key counts as hot here, so each gets its own narrower buckets
    c = sorted(point_in_time_join(ents, "decided_at", features, ttl_days=100, bucket_days=10000,
                                  hot_key_rows=3, min_bucket_micros=3_600_000_000).collect())
    assert a == b == c


def test_schema_check_fails_on_missing_or_mistyped_column(spark):
    df = spark.createDataFrame([(1, "x")], "applicant_id long, age string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, APPLICATION_SCHEMA, "t")


def test_csv_round_trip_keeps_nulls_nan_and_white_space(spark, tmp_path):
    rows = [
        _app(1, gender=" Male"), _app(2, gender=""), _app(3, gender=None), _app(4, income=float("nan")),
        _app(5, gender='say "hi", ok\nnext line'), _app(5, gender='say "hi", ok\nnext line'),
        _app(6, income=0.1 + 0.2, dti=1e-7),
    ]
    df = _apps(spark, rows)
    path = str(tmp_path / "raw")
    csv_sink(df, path)
    back = csv_scan(spark, path, APPLICATION_SCHEMA)

    def norm(rs):
        return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rs)

    assert norm(back.collect()) == norm(df.collect())
    path2 = str(tmp_path / "raw2")
    csv_sink(back, path2)
    assert norm(csv_scan(spark, path2, APPLICATION_SCHEMA).collect()) == norm(df.collect())
