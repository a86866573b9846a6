"""Physical-plan properties that keep the jobs cheap on large inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from loanlytics.plans import applications as apps
from loanlytics.plans import common
from loanlytics.plans import decisions as dec
from loanlytics.plans import store


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scan_details(plan: str, table: str) -> str:
    blocks = plan.split("\n\n")
    return "\n".join(b for b in blocks if "Scan parquet" in b and table in b)


def test_snapshot_time_range_and_nulls_reach_the_scan(spark, sf001):
    scan = _scan_details(_plan(common.online_snapshot(spark, sf001)), "loan_applications")
    assert "GreaterThanOrEqual(submitted_at" in scan and "LessThanOrEqual(submitted_at" in scan
    assert "IsNotNull(applicant_id)" in scan


def test_projection_reads_only_needed_columns(spark, sf001):
    scan = _scan_details(_plan(apps.income_to_loan_ratio(spark, sf001)), "loan_applications")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["applicant_id", "annual_income", "loan_amount", "submitted_at", "ingested_at"])


def test_decision_jobs_read_only_their_columns(spark, sf001):
    scan = _scan_details(_plan(dec.decision_accuracy(spark, sf001)), "decision_log")
    assert "applicant_id" not in re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)


def test_latest_per_key_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(common.online_snapshot(spark, sf001))
    # a partial aggregate sits below the exchange on the key, so a hot key is reduced map-side
    assert "partial_max" in plan
    assert "Window" not in plan


def test_no_python_in_row_level_jobs(spark, sf001):
    for df in [common.prepared_rows(spark, sf001), store.lookup_features_job(spark, sf001),
               store.point_in_time_training_set(spark, sf001), dec.decision_roc_auc(spark, sf001)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_ordered_sums_do_not_window_the_whole_table(spark, sf001):
    plan = _plan(dec.decision_roc_auc(spark, sf001))
    windows = [b for b in plan.split("\n\n") if b.startswith("(") and " Window" in b.split("\n")[0]]
    assert windows
    # the window over rows is partitioned by the value bucket; only per-bucket totals, a table of
    # at most one row per bucket, are ordered without a partition
    assert any("_bucket" in b for b in windows)


def test_as_of_join_has_no_pairwise_join(spark, sf001):
    plan = _plan(store.point_in_time_training_set(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_written_feature_table_prunes_months(spark, sf001, tmp_path):
    from loanlytics.operators.features import lookback_filter

    path = str(tmp_path / "features")
    apps.write_feature_table(common.prepared_rows(spark, sf001), path)
    table = spark.read.parquet(path)
    recent = lookback_filter(table, "2026-07-01 00:00:00", 30)
    scan = _scan_details(_plan(recent), "features")
    assert "PartitionFilters: [isnotnull(event_month" in scan
    assert re.search(r"event_month#\d+ >= 2026-06", scan)
    assert recent.count() == lookback_filter(common.prepared_rows(spark, sf001), "2026-07-01 00:00:00", 30).count()
