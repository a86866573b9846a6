"""Text comes back from CSV as it was, and jobs replace what they published before."""

from __future__ import annotations

import os

from loanlytics.plans import applications
from loanlytics.session import served_folder
from loanlytics.sources.tables import csv_scan, csv_sink, read_current


def test_text_like_the_null_mark_stays_text(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "\\", "a\\N", ' "x",\n\\', "N"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    csv_sink(df, str(tmp_path / "csv"))
    assert {r.id: r.text for r in csv_scan(spark, str(tmp_path / "csv"), df.schema).collect()} == dict(enumerate(texts))


def test_the_next_feature_table_takes_the_place_of_the_last(spark, sf0001, work_dir, tmp_path):
    grown = str(tmp_path / "data")
    raw = spark.read.parquet(os.path.join(sf0001, "loan_applications.parquet"))
    for rows in (raw.limit(100), raw):
        rows.write.mode("overwrite").parquet(os.path.join(grown, "loan_applications.parquet"))
        written = applications.prepare_features_job(spark, grown, work_dir)
        assert read_current(spark, served_folder(spark, "features", grown, work_dir)).count() == written.count() > 0
        assert applications.csv_round_trip(spark, grown, work_dir).count() == rows.count()
