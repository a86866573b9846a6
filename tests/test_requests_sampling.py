"""Request validation and response formatting; exact, reproducible splits and samples."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from loanlytics.functions.requests import applicant_id_from_body, format_responses, parse_requests
from loanlytics.operators.sampling import class_quotas, sample_exact, stratified_split

# Request bodies made up for the test, one per rule of validation.
BODIES = [
    ('{"applicant_id": 5}', 5, None),
    ('  {"applicant_id": 6}\n', 6, None),
    ('{"applicant_id": 7.0}', 7, None),
    ('{"applicant_id": "8"}', 8, None),
    ('{"applicant_id": "-9"}', -9, None),
    ('{"applicant_id": 10, "note": "extra members are ignored"}', 10, None),
    ('{"applicant_id": -9223372036854775808}', -9223372036854775808, None),
    (None, None, "null_body"),
    ("", None, "not_json"),
    ("{\"applicant_id\": 5", None, "not_json"),
    ("hello", None, "not_json"),
    ("[1, 2]", None, "not_object"),
    ("null", None, "not_object"),
    ('{"Applicant_ID": 5}', None, "missing_id"),
    ('{"id": 5}', None, "missing_id"),
    ('{"applicant_id": null}', None, "bad_id"),
    ('{"applicant_id": 5.5}', None, "bad_id"),
    ('{"applicant_id": "5x"}', None, "bad_id"),
    ('{"applicant_id": true}', None, "bad_id"),
    ('{"applicant_id": 9223372036854775808}', None, "bad_id"),
    ('{"applicant_id": {"v": 1}}', None, "bad_id"),
]


def test_parse_and_reasons(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "request_id long, body string")
    out = (parse_requests(df, reason=True).withColumn("as_column", applicant_id_from_body("body"))
           .orderBy("request_id").collect())
    for row, (body, want_id, want_reason) in zip(out, BODIES):
        assert row.applicant_id == want_id, body
        assert row.as_column == want_id, body
        assert row.reason == want_reason, body
        assert row.status == ("ok" if want_id is not None else "invalid")


def test_format_responses_parse_back(spark):
    rows = [(1, 11, True, 0.75, "3"), (2, 12, None, None, "4"), (3, 13, False, 0.5, "4")]
    df = spark.createDataFrame(rows, "decision_id long, applicant_id long, approved boolean, "
                                     "approval_probability double, model_version string")
    for r, (_, aid, ok, p, v) in zip(format_responses(df).orderBy("decision_id").collect(), rows):
        doc = json.loads(r.response)
        assert doc == {"applicant_id": aid, "approved": ok, "approval_probability": p, "model_version": v}


def test_quotas_by_largest_remainder(spark):
    df = spark.createDataFrame([(i, 1 if i < 3480 else 0) for i in range(6000)], "k long, y long")
    q = {r.y: r.quota for r in class_quotas(df, "y", 0.2).collect()}
    assert q == {1: 696, 0: 504}
    odd = spark.createDataFrame([(i, i % 3) for i in range(10)], "k long, y long")
    q = {r.y: r.quota for r in class_quotas(odd, "y", 0.25).collect()}
    assert sum(q.values()) == 3 and q[0] == 1


def test_split_disjoint_complete_and_partition_free(spark):
    df = spark.createDataFrame([(i, int(i % 5 < 3)) for i in range(3000)], "k long, y long")
    a = stratified_split(df, "k", "y")
    b = stratified_split(df.repartition(11), "k", "y")
    rows_a = sorted((r.k, r.split) for r in a.collect())
    assert rows_a == sorted((r.k, r.split) for r in b.collect())
    assert len(rows_a) == 3000
    test = a.where(F.col("split") == "test").groupBy("y").count().collect()
    assert {r.y: r["count"] for r in test} == {1: 360, 0: 240}


def test_sample_exact_size_and_reproducible(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    one = sorted(r.k for r in sample_exact(df, "k", 1500, "sample:7").collect())
    two = sorted(r.k for r in sample_exact(df.repartition(9), "k", 1500, "sample:7").collect())
    assert len(one) == 1500 and one == two
    large = sorted(r.k for r in sample_exact(df, "k", 1500, "sample:7").collect())
    assert large == one


def test_sample_fails_on_a_short_or_empty_table(spark):
    with pytest.raises(Exception, match="sample of 1500 rows"):
        sample_exact(spark.range(10).withColumnRenamed("id", "k"), "k", 1500).collect()
    with pytest.raises(Exception, match="sample of 5 rows"):
        sample_exact(spark.range(0).withColumnRenamed("id", "k"), "k", 5).collect()


def test_sample_equals_plain_top_k_for_any_bucket_count(spark):
    df = spark.range(4000).withColumnRenamed("id", "k")
    from loanlytics.functions.columns import uniform_draw

    plain = sorted(r.k for r in df.withColumn("u", uniform_draw("sample:7", F.col("k")))
                   .orderBy("u", "k").limit(700).collect())
    for buckets in (1, 7, 1 << 16):
        assert sorted(r.k for r in sample_exact(df, "k", 700, buckets=buckets).collect()) == plain
