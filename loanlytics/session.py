"""Session settings and the shared working folder that jobs write their tables into."""

from __future__ import annotations

import calendar
import datetime as dt
import posixpath
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORK_SUBDIR = "loanlytics"


def use_utc(spark: SparkSession) -> None:
    """Jobs reason in UTC calendar days and months; pin the session zone once per job."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return None


def work_root(spark: SparkSession, work_dir: str | None = None) -> str:
    """Folder for tables a job writes: ``work_dir`` if given, else under the checkpoint folder."""
    if work_dir:
        return work_dir.rstrip("/")
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError(
            "No working folder: pass work_dir or set spark.checkpoint.dir to a shared folder"
        )
    return posixpath.join(base.rstrip("/"), WORK_SUBDIR)


def run_folder(spark: SparkSession, job: str, work_dir: str | None = None) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other's outputs."""
    return posixpath.join(work_root(spark, work_dir), job, uuid.uuid4().hex)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def utc_datetime(value: str | dt.datetime) -> dt.datetime:
    """A UTC wall-clock time without its zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def utc(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session zone."""
    value = utc_datetime(value)
    seconds = calendar.timegm(value.timetuple())
    micros = seconds * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def dataset_tag(data_dir: str) -> str:
    """A short stable name for a source folder, used to keep its served tables apart."""
    import hashlib
    import os

    path = data_dir.rstrip("/")
    path = path if ":/" in path else os.path.abspath(path)
    digest = hashlib.md5(path.encode("utf-8")).hexdigest()[:10]
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(path))
    return f"{base}-{digest}"


def served_folder(spark: SparkSession, table: str, data_dir: str, work_dir: str | None = None) -> str:
    """Stable folder of a served (versioned) table derived from the tables in ``data_dir``.

    It lies under the folder the user named, not under the part Spark adds per application, so that
    later applications find the same tables.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    root = posixpath.join(named.rstrip("/"), WORK_SUBDIR) if named and not work_dir else work_root(spark, work_dir)
    return posixpath.join(root, "served", dataset_tag(data_dir), table)
