"""Tables written between the steps of an operator."""

from __future__ import annotations

import gc
import os
import time

import pyarrow as pa
from pyspark.sql import functions as F

from loanlytics.llm import packing
from loanlytics.llm.tables import SMALL_BATCHES, configured, written


def shuffle_files(spark) -> set[str]:
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counted = written(spark.range(1000).repartition(3, "id").groupBy("id").count(), "counted")
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert counted.count() == 1000


def test_small_batches_hold_inside_only(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    key, = SMALL_BATCHES
    before = spark.conf.get(key, None)
    rows = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("text"), 2500).alias("text"))
    with configured(spark, SMALL_BATCHES):
        found = [r.bytes for r in rows.mapInArrow(sizes, "bytes long").collect()]
    assert len(found) > 5 and max(found) < 3 << 20
    assert spark.conf.get(key, None) == before


def test_idle_workers_keep_no_packing_encoder(spark):
    def kept(batches):
        for _ in batches:
            names = [type(x).__name__ for x in gc.get_objects()]
            yield pa.RecordBatch.from_arrays([pa.array([names.count("Encoder")])], names=["n"])

    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(64)], "doc_id long, text string").repartition(8)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.pack(docs, tokenizer).count() == 64
    assert sum(r.n for r in spark.range(0, 64, 1, 8).mapInArrow(kept, "n long").collect()) == 0
