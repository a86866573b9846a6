"""Comparisons by stored summaries stay within their stated error of comparisons by all rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlytics.operators.summaries import compare_summaries, merge_summaries, summarize
from loanlytics.plans.common import prepared_rows
from loanlytics.sources.tables import read_table
from loanlytics.streaming import jobs
from loanlytics.streaming.sinks import folder_stream, read_batches, run_available

ERROR = 0.01


def by_all_rows(ref: np.ndarray, cur: np.ndarray) -> tuple[float, float]:
    """Statistic and Wasserstein distance in units of the reference's deviation."""
    x = np.unique(np.concatenate((ref, cur)))
    gaps = np.abs(np.searchsorted(np.sort(ref), x, "right") / len(ref) - np.searchsorted(np.sort(cur), x, "right") / len(cur))
    return gaps.max(), (gaps[:-1] * np.diff(x)).sum() / max(ref.std(), 0.001)


def assert_near(found, ref: np.ndarray, cur: np.ndarray) -> None:
    statistic, score = by_all_rows(ref, cur)
    span = max(ref.max(), cur.max()) - min(ref.min(), cur.min())
    assert (found.n_ref, found.n_cur) == (len(ref), len(cur)) and found.drifted == (found.score >= 0.1)
    assert found.statistic == pytest.approx(statistic, abs=ERROR)
    assert found.score == pytest.approx(score, abs=ERROR * span / max(ref.std(), 0.001))


def test_merged_days_compare_like_all_rows(spark, tmp_path):
    rows = spark.range(120_000, numPartitions=6).select(
        (F.col("id") % 4).alias("day"), (F.randn(3) * (1 + F.col("id") % 4) + 1e6).alias("wide"),
        F.floor(F.rand(4) * (3 + F.col("id") % 4)).alias("few"), F.when(F.col("id") == 1, 5.0).otherwise(float("nan")).alias("once"))
    values = rows.toPandas()
    # sketches draw at random, so compare stored ones
    summarize(rows, ["wide", "few", "once"], ["day"]).write.parquet(str(tmp_path / "days"))
    days = spark.read.parquet(str(tmp_path / "days"))
    assert days.count() == 2 * 4 + 1 and days.agg(F.max(F.length("sketch"))).first()[0] < 100_000
    sides = [merge_summaries(days.where(F.col("day").isin(d)), []) for d in ([0, 1], [2, 3])]
    found = {r.column: r for r in compare_summaries(*sides).collect()}
    assert set(found) == {"wide", "few"}  # the third has no values on one side
    for column, row in found.items():
        assert_near(row, *(values[column][values.day.isin(d)].to_numpy(float) for d in ([0, 1], [2, 3])))
    day = days.where("day = 3")
    assert all(r.statistic == r.score == 0 for r in compare_summaries(day, day).collect())


def test_loads_add_to_the_summaries_of_their_days(spark, sf001, work_dir, tmp_path):
    raw, root, landed = read_table(spark, sf001, "loan_applications"), str(tmp_path / "out"), str(tmp_path / "in")
    part = F.pmod(F.xxhash64("applicant_id", "submitted_at"), F.lit(3))
    for i in range(3):
        raw.where(part == i).coalesce(1).write.mode("append").parquet(landed)
        run_available(jobs.start_daily_summaries(folder_stream(spark, landed, raw.schema), root))
    periods = ("2024-03-05", "2024-09-01"), ("2025-11-11", "2026-05-02")
    found = {r.column: r for r in jobs.drift_of_periods(spark, root, *periods).collect()}
    rows = prepared_rows(spark, sf001).toPandas()
    assert len(found) == 8
    for column, row in found.items():
        sides = [rows[column][(rows.submitted_at >= a) & (rows.submitted_at < b)].to_numpy(float) for a, b in periods]
        assert_near(row, *(side[np.isfinite(side)] for side in sides))


def test_labels_do_not_depend_on_arrival(spark, sf0001, tmp_path):
    scores, outcomes = read_table(spark, sf0001, "served_scores"), read_table(spark, sf0001, "loan_outcomes")
    expected = {tuple(r) for r in jobs.stream_label_scores(spark, sf0001, str(tmp_path / "whole")).collect()}
    root, inputs = str(tmp_path / "out"), [str(tmp_path / "scores"), str(tmp_path / "outcomes")]
    early = F.col("decided_at") < F.lit(dt.datetime(2025, 9, 1))
    # later outcomes come first, then scores, then earlier outcomes; some of each come twice
    steps = [(None, outcomes.where(~early)), (scores, None), (scores.limit(50), outcomes.where(early)), (None, outcomes.limit(50))]
    for folder in inputs:
        os.makedirs(folder)
    for step in steps:
        for folder, rows in zip(inputs, step):
            if rows is not None:
                rows.coalesce(1).write.mode("append").parquet(folder)
        streams = [folder_stream(spark, folder, rows.schema) for folder, rows in zip(inputs, (scores, outcomes))]
        run_available(jobs.start_score_labels(*streams, root))
    found = [tuple(r) for r in jobs.labelled_scores(spark, root).collect()]
    assert len(found) == len(expected) > 20 and set(found) == expected
    assert read_batches(spark, os.path.join(root, "output")).count() > len(found)
