"""Late deliveries, exact request bodies, gaps on the limit and empty sides."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlytics.functions.requests import parse_requests
from loanlytics.operators import drift
from loanlytics.operators.fairness import bias_flag_expr
from loanlytics.operators.metrics import roc_auc
from loanlytics.schema import TABLE_SCHEMAS
from loanlytics.streaming import jobs
from loanlytics.streaming.sinks import folder_stream, read_batches, run_available

DAY = dt.datetime(2026, 3, 20, 12, tzinfo=dt.timezone.utc)


# The bodies are made up for the test.
@pytest.mark.parametrize("body, expected", [
    ('{"applicant_id": 5}', 5), (' {"applicant_id": "12"}\n', 12), ('{"applicant_id": 1e7}', 10_000_000),
    ('{"applicant_id": 123.0}', 123), ('{"applicant_id": 5} x', None), ('{"applicant_id": 5}{"applicant_id": 6}', None),
    ('{"applicant_id": 5}, 6', None), ('{"applicant_id": 5}]', None), ('{"applicant_id": 5}}', None),
    ('{"applicant_id": 123.0000000001}', None), ('{"applicant_id": 123.5e1}', 1235), ('{"applicant_id": -0.0}', 0),
    ('{"applicant_id": 9223372036854775808.0}', None), ('{"x": 1, "applicant_id": 5, "x": 2}', 5), ("null", None), ('{"applicant_id": 5}, "x"', None),
    ('{"applicant_id": "12\\n"}', None), ('{"applicant_id": 1.5}', None), ('[{"applicant_id": 5}]', None), ("", None),
])
def test_a_body_is_exactly_one_object(spark, body, expected):
    row = parse_requests(spark.createDataFrame([(body,)], "body string")).first()
    assert (row.applicant_id, row.status) == (expected, "ok" if expected is not None else "invalid")


def test_a_new_category_is_drift_however_small(spark):
    counts = spark.createDataFrame([("a", float(v), 300, 300) for v in range(3)] + [("a", 3.0, 0, 1), ("b", 0.0, 9, 9), ("b", 1.0, 9, 9)],
                                   "column string, value double, n_ref long, n_cur long")
    report = {r.column: r for r in drift.column_drift(counts).collect()}
    assert report["a"].method == "chi_square" and report["a"].score > 0.05 and report["a"].drifted
    assert report["b"].method == "z" and not report["b"].drifted


def test_first_deliveries_count_however_late(spark, tmp_path):
    schema = TABLE_SCHEMAS["score_requests"]
    for file, days in enumerate([0, -9, 1]):
        at = DAY + dt.timedelta(days=days)
        rows = [(file * 10 + i, at, at, "client", '{"applicant_id": 1}') for i in range(10)]
        repeats = [(0, DAY, DAY, "client", '{"applicant_id": 1}')] if file else []
        frame = spark.createDataFrame(rows + repeats, "request_id long, sent_at timestamp, received_at timestamp, client_id string, body string")
        frame.select(*schema.fieldNames()).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        run_available(jobs.start_request_validation(folder_stream(spark, str(tmp_path / "in"), schema, 1), str(tmp_path / "out")))
    valid = read_batches(spark, str(tmp_path / "out" / "output" / "valid"))
    assert sorted(r.request_id for r in valid.collect()) == list(range(30))


def test_a_gap_on_the_limit_is_not_flagged(spark):
    gaps = spark.createDataFrame([(8 / 10 - 7 / 10, 0.0), (0.11, 0.0)], "demographic_parity_difference double, equalized_odds_difference double")
    assert [r[0] for r in gaps.select(bias_flag_expr()).collect()] == [False, True]


def test_empty_sides_give_counts_and_no_failure(spark):
    empty = spark.createDataFrame([], "label int, score double")
    assert roc_auc(empty, "label", "score").first().asDict() == {"positives": 0, "negatives": 0, "roc_auc": None}
    counts = spark.createDataFrame([("a", 0.0, 3, 0), ("a", 1.0, 2, 0)], "column string, value double, n_ref long, n_cur long")
    for measure in (drift.jensen_shannon, drift.chi_square, drift.proportion_z):
        assert measure(counts).count() == 1
    assert counts.select(F.sum("n_cur")).first()[0] == 0
