"""Tables that an operator writes between its steps, in the shared folder of the session."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.session import run_folder, table_path


#: Has Spark remove the shuffle files of a query as soon as it ends, not when memory runs short.
SHUFFLES_REMOVED = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Sends rows to Python in batches of 2 MB: a worker keeps the memory that its largest batch took.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Run the queries inside with these settings of the session; the earlier ones come back after."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps then read the same rows however often they run and whichever executors are lost, and
    the disk holds the shuffle files of one step at a time.
    """
    spark = df.sparkSession
    path = posixpath.join(run_folder(spark, "llm"), job)
    with configured(spark, SHUFFLES_REMOVED):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


OTHERS = "_others"


def set_aside(docs: DataFrame, used: Sequence[str]) -> DataFrame:
    """Leave only the ``used`` columns and put all others into one, where their names can't clash."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(c for c in docs.columns if c not in used)]
    return docs.select(*used, F.struct(F.lit(True).alias("c"), *others).alias(OTHERS))


def brought_back(found: DataFrame, columns: Sequence[str], used: Sequence[str], added: Sequence[str] = ()) -> DataFrame:
    """The ``columns`` that were there before ``set_aside``, in their order, then those ``added``."""
    others = {c: F.col(OTHERS).getField(f"c{i}") for i, c in enumerate(c for c in columns if c not in used)}
    return found.select(*[others.get(c, F.col(f"`{c}`")).alias(c) for c in columns if c not in added], *added)
