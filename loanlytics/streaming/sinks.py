"""Stream sources and idempotent micro-batch sinks.

Two sink shapes cover the streaming jobs:

* ``write_batch`` writes each micro-batch to its own folder named by batch id, replacing it if
  the batch is replayed after a failure, so output rows are never repeated.
* ``upsert_partitions`` merges a micro-batch into a table partitioned by a coarse key (a day, a
  window, a hash bucket). The merged partitions go to a folder of the batch's own, then a list of
  where each partition's newest rows are. Nothing is replaced in place: a stop at any point leaves
  the state of the batch before, from which the replay starts again.

What a batch reads follows from the partitions it touches, not from how many batches came before.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.lineage import exists
from ..schema import TABLE_SCHEMAS
from ..session import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over a lifecycle table: its Parquet files, in file order, with the declared schema, if any."""
    path = table_path(data_dir, name)
    # a one-character class turns the table's path into a glob the file source can watch
    watched = path[:-1] + f"[{path[-1]}]"
    schema = TABLE_SCHEMAS[name] if name in TABLE_SCHEMAS else spark.read.parquet(path).schema
    return folder_stream(spark, watched, schema, max_files)


def folder_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream over Parquet files landing in a folder (or matching a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to ``root/batch_id=<id>``, replacing a replayed batch's output."""
    df.write.mode("overwrite").parquet(posixpath.join(root, f"batch_id={int(batch_id)}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All micro-batch outputs under ``root``, without the batch id."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def day_number(time_col: str) -> Column:
    """The UTC day of a time as yyyymmdd, by which delivered rows are kept."""
    return F.date_format(time_col, "yyyyMMdd").cast("int")


def by_partition(rows: DataFrame, key: str) -> DataFrame:
    """Bring rows of one partition together, so that its files grow with its rows, not with the tasks.

    Partitions too large for one task are split.
    """
    return rows.hint("rebalance", key)


def keep_rows(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Keep a batch's rows by ``kept_day``; return what all batches have kept for the days it touches.

    However late a row comes, its day is read again, so nothing is dropped. A replayed batch
    replaces its own rows. ``batch_id`` tells which batch a row came with.
    """
    spark = rows.sparkSession
    marked = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    (by_partition(marked, "kept_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kept_day", "batch_id").parquet(root))
    days = [posixpath.join(root, f"kept_day={r[0]}") for r in rows.select("kept_day").distinct().collect()]
    if not days:
        return spark.createDataFrame([], marked.schema)
    return spark.read.schema(marked.schema).option("basePath", root).parquet(*days)


def first_deliveries(batch: DataFrame, root: str, batch_id: int, key: str, time_col: str) -> DataFrame:
    """The rows of a batch whose key no earlier batch has delivered, once each.

    Repeats are equal rows, so one is found among the keys kept for its own day. There is no limit on
    how late a first delivery or a repeat may come.
    """
    fresh = batch.dropDuplicates([key]).withColumn("kept_day", day_number(time_col))
    kept = keep_rows(fresh.select(key, "kept_day"), root, batch_id)
    return fresh.join(kept.where(F.col("batch_id") < batch_id).select(key), key, "left_anti").drop("kept_day")


def replace_keys(keys: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge where a batch row replaces the stored row with the same keys."""
    def merge(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
        if existing is None:
            return batch
        kept = existing.join(batch.select(*keys), keys, "left_anti")
        return kept.unionByName(batch)
    return merge


PLACES_SCHEMA = "key string, path string"


def _places_folder(root: str, batch_id: int) -> str:
    return posixpath.join(root, "places", f"batch_id={int(batch_id)}")


def _places(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where each partition's newest rows are: one entry per partition."""
    return {r.key: r.path for r in spark.read.schema(PLACES_SCHEMA).parquet(folder).collect()}


def upsert_partitions(batch: DataFrame, root: str, partition_col: str,
                      merge: Callable[[DataFrame | None, DataFrame], DataFrame], batch_id: int) -> None:
    """Merge ``batch`` into the partitioned table at ``root``, writing touched partitions only.

    Call it once for every micro-batch, empty ones too: each starts from what the one before left.
    """
    spark = batch.sparkSession
    places = _places(spark, _places_folder(root, batch_id - 1)) if batch_id else {}
    # the touched partition values are coarse keys (days, windows, buckets): a short list
    touched = [str(r[0]) for r in batch.select(partition_col).distinct().collect()]
    if touched:
        old = [places[key] for key in touched if key in places]
        existing = spark.read.schema(batch.schema).parquet(*old) if old else None
        folder = posixpath.join(root, "rows", f"batch_id={int(batch_id)}")
        merged = merge(existing, batch).select(*batch.columns).withColumn("rows_of", F.col(partition_col))
        by_partition(merged, "rows_of").write.mode("overwrite").partitionBy("rows_of").parquet(folder)
        places.update({key: posixpath.join(folder, f"rows_of={key}") for key in touched})
    listed = spark.createDataFrame(list(places.items()), PLACES_SCHEMA)
    listed.coalesce(1).write.mode("overwrite").parquet(_places_folder(root, batch_id))


def read_partitions(spark: SparkSession, root: str, schema: T.StructType | None = None, keys: Sequence[str] | None = None) -> DataFrame:
    """The table that ``upsert_partitions`` keeps at ``root``, as of its last complete batch.

    ``keys`` limits it to some partitions.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(root, "places"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    batches = sorted((int(s.getPath().getName().split("=")[1]) for s in files.listStatus(path)), reverse=True) if files.exists(path) else []
    complete = (_places_folder(root, b) for b in batches)
    last = next((f for f in complete if exists(spark, posixpath.join(f, "_SUCCESS"))), None)
    places = _places(spark, last) if last else {}
    paths = [p for key, p in places.items() if keys is None or key in keys]
    if not paths:
        return spark.createDataFrame([], schema or T.StructType())
    return (spark.read.schema(schema) if schema else spark.read).parquet(*paths)


def run_available(writer) -> None:
    """Process everything available now in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
