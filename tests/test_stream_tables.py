"""Stream tables survive a stop at any point of a write, and a batch's cost doesn't grow with their age."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlytics.streaming import sinks

SCHEMA = "key int, n long, day string"


def add(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """A merge that a second application of the same batch would spoil."""
    both = batch if existing is None else existing.unionByName(batch)
    return both.groupBy("key", "day").agg(F.sum("n").alias("n"))


def stored(spark, root) -> set[tuple]:
    return {tuple(r) for r in sinks.read_partitions(spark, root, spark.createDataFrame([], SCHEMA).schema).collect()}


@pytest.mark.parametrize("stop", ["rows", "places"])
def test_a_stop_inside_a_write_and_a_replay_lose_and_repeat_nothing(spark, tmp_path, monkeypatch, stop):
    root = str(tmp_path / "table")
    assert stored(spark, root) == set()
    batches = [[(1, 5, "a"), (2, 1, "b")], [], [(1, 2, "a"), (3, 4, "c")]]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in batches]
    for i in (0, 1):
        sinks.upsert_partitions(frames[i], root, "day", add, i)
    before = stored(spark, root)
    assert before == {(1, 5, "a"), (2, 1, "b")}
    # what a stop leaves behind: some files of the batch's folder, and no mark that it is complete
    half = os.path.join(root, stop, "batch_id=2", *(["rows_of=a"] if stop == "rows" else []))
    spark.createDataFrame([(9, 9, "a")], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert stored(spark, root) == before
    for _ in range(2):
        sinks.upsert_partitions(frames[2], root, "day", add, 2)
        assert stored(spark, root) == {(1, 7, "a"), (2, 1, "b"), (3, 4, "c")}


def test_a_batch_reads_only_the_days_it_touches(spark, tmp_path):
    root = str(tmp_path / "kept")
    for i in range(6):
        rows = spark.createDataFrame([(i, 20260101 + i), (100 + i, 20260101)], "id long, kept_day int")
        kept = sinks.keep_rows(rows, root, i)
        kept = sinks.keep_rows(rows, root, i)  # a replay replaces its own rows
        assert {r.id for r in kept.collect()} == {i, *range(100, 101 + i), 0}
        assert all(f"kept_day={20260101 + i}" in f or "kept_day=20260101" in f for f in kept.inputFiles())
    assert sinks.keep_rows(rows.limit(0), root, 7).count() == 0


def test_kept_rows_lie_in_one_file_per_day_however_many_tasks_had_them(spark, tmp_path):
    rows = spark.range(400).selectExpr("id", "int(20260101 + id % 5) AS kept_day").repartition(8)
    kept = sinks.keep_rows(rows, str(tmp_path / "kept"), 0)
    assert kept.select("id").distinct().count() == kept.count() == 400
    assert len(list((tmp_path / "kept").glob("*/*/*.parquet"))) == 5
