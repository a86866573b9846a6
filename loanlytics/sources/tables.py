"""Scans and sinks: declared-schema Parquet and CSV reads, overwriting writes, versioned tables.

A versioned table is a folder of immutable version folders plus an append-only pointer log.
Readers resolve the newest published version, so a job can write a new version next to the one
being served and publish it only once the write has completed.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import TABLE_SCHEMAS
from ..session import table_path


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the declared columns in declared order; raise on a missing or mistyped column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"column {f.name} is {actual[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 cols: list[str] | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, enforce it (the check reads only file footers)."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = check_schema(df, schema, path)
    if cols is not None:
        df = df.select(*cols)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the lifecycle's tables from a folder of ``<name>.parquet`` tables."""
    return parquet_scan(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))


def parquet_sink(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# CSV cannot tell NULL from empty text on its own; a sentinel keeps them apart, and quoting everything
# keeps surrounding white space. Text that begins with the sentinel's backslash gets one more.
CSV_NULL = "\\N"


def csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "nullValue": CSV_NULL,
        "emptyValue": "",
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nanValue": "NaN",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "escape": '"',
        "multiLine": "true",
    }


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Change the text columns that begin with a backslash."""
    texts = [f.name for f in df.schema.fields if f.dataType == T.StringType()]
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), change(F.col(c))).otherwise(F.col(c)) for c in texts})


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a headered CSV folder. Doubles are written in their shortest exact form."""
    escaped = _texts(df, lambda c: F.concat(F.lit("\\"), c))
    escaped.write.mode("overwrite").options(**csv_options()).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder of ``csv_sink`` with a declared schema, or infer types when none is given."""
    reader = spark.read.options(**csv_options())
    if schema is None:
        found = reader.option("inferSchema", "true").csv(path)
    else:
        found = reader.option("enforceSchema", "false").schema(schema).csv(path)
    return _texts(found, lambda c: F.substring(c, 2, 2**31 - 1))


# -- versioned tables -------------------------------------------------------------------------

POINTER = "_published"


def publish_version(df: DataFrame, root: str, write: Callable[[DataFrame, str], None] = parquet_sink) -> str:
    """Write ``df`` as a new immutable version under ``root`` and then publish it in place of the last."""
    spark = df.sparkSession
    version = uuid.uuid4().hex
    path = posixpath.join(root, "versions", version)
    write(df, path)
    pointer = spark.createDataFrame(
        [(version, path)], "version string, path string"
    ).withColumn("published_at", F.current_timestamp())
    pointer.write.mode("append").parquet(posixpath.join(root, POINTER))
    return path


def current_version_path(spark: SparkSession, root: str) -> str:
    """Path of the newest published version of a versioned table."""
    log = spark.read.parquet(posixpath.join(root, POINTER))
    row = log.agg(F.max_by("path", F.struct("published_at", "version")).alias("p")).first()
    if row is None or row["p"] is None:
        raise FileNotFoundError(f"no published version under {root}")
    return row["p"]


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_version_path(spark, root))
