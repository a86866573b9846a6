"""Run, model-version and alias tables: an append-only model registry on Parquet.

A registry is a folder with three append-only tables (``training_runs``, ``model_versions``,
``model_aliases``) and saved pipeline models under ``models/<name>/<version>``. Writers only
append; an alias resolves to the version of its latest row, so a rollback is just another row.
Registry tables hold metadata (one row per run, version or alias move), so their size grows with
the number of training cycles, not with data.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import ALIAS_SCHEMA, CHAMPION, EXPERIMENT, MODEL_NAME, RUN_SCHEMA, VERSION_SCHEMA
from ..sources.tables import read_table

REGISTRY_TABLES = {
    "training_runs": RUN_SCHEMA,
    "model_versions": VERSION_SCHEMA,
    "model_aliases": ALIAS_SCHEMA,
}

_PERIOD = ("valid_from", "version", "valid_to")


def copy_registry(spark: SparkSession, data_dir: str, root: str) -> str:
    """Start a registry at ``root`` holding the rows of the registry tables in ``data_dir``."""
    for name in REGISTRY_TABLES:
        read_table(spark, data_dir, name).write.mode("overwrite").parquet(posixpath.join(root, name))
    return root


def read_registry(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A registry table; a registry that has no rows of that kind yet reads as empty."""
    schema = REGISTRY_TABLES[name]
    try:
        return spark.read.schema(schema).parquet(posixpath.join(root, name))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a registry table's columns in order, casting and filling absent ones with NULL."""
    have = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in REGISTRY_TABLES[name].fields
    ]
    return df.select(*cols)


def append(df: DataFrame, root: str, name: str) -> None:
    conform(df, name).write.mode("append").parquet(posixpath.join(root, name))


def new_run_id() -> Column:
    """A fresh 32-hex run id per row."""
    return F.regexp_replace(F.uuid(), "-", "")


def append_audit_run(spark: SparkSession, report: DataFrame, root: str,
                     experiment: str = EXPERIMENT) -> DataFrame:
    """Log one bias-audit run from a (phase, group) report: both parity gaps, odds gap, flag."""
    summary = report.agg(
        F.max(F.when(F.col("phase") == "before", F.col("demographic_parity_difference")))
        .alias("demographic_parity_diff_before"),
        F.max(F.when(F.col("phase") == "before", F.col("equalized_odds_difference")))
        .alias("equalized_odds_diff_before"),
        F.max(F.when(F.col("phase") == "after", F.col("demographic_parity_difference")))
        .alias("demographic_parity_diff_after"),
        F.max(F.col("bias_flagged").cast("bigint")).alias("bias_flagged"),
    )
    run = summary.select(
        F.lit(uuid.uuid4().hex).alias("run_id"), F.lit(experiment).alias("experiment"),
        F.lit("bias_audit").alias("run_name"), F.current_timestamp().alias("started_at"), "*")
    append(run, root, "training_runs")
    return run


def log_training_run(spark: SparkSession, root: str, model_type: str, metrics: dict,
                     params: dict, features: Sequence[str], training_rows: int,
                     experiment: str = EXPERIMENT) -> str:
    """Append one candidate's run: parameters, metrics, feature list and training row count."""
    run_id = uuid.uuid4().hex
    row = spark.createDataFrame(
        [(run_id, experiment, model_type, model_type, metrics.get("accuracy"), metrics.get("f1_score"),
          metrics.get("roc_auc"), int(training_rows), list(features), json.dumps(params, sort_keys=True))],
        "run_id string, experiment string, run_name string, model_type string, accuracy double, "
        "f1_score double, roc_auc double, training_rows bigint, feature_columns array<string>, params string",
    ).withColumn("started_at", F.current_timestamp())
    append(row, root, "training_runs")
    return run_id


def best_candidate(runs: DataFrame) -> DataFrame:
    """The logged training run with the highest AUC; ties to the earliest start, then run id."""
    considered = runs.where(F.col("model_type").isNotNull() & F.col("roc_auc").isNotNull())
    return (considered.orderBy(F.col("roc_auc").desc(), F.col("started_at").asc(), F.col("run_id").asc())
            .limit(1).select("run_id", "model_type", "roc_auc", "started_at"))


def next_version(spark: SparkSession, root: str, model_name: str = MODEL_NAME) -> int:
    versions = read_registry(spark, root, "model_versions").where(F.col("model_name") == model_name)
    top = versions.agg(F.max("version").alias("v")).first()["v"]
    return 1 if top is None else int(top) + 1


def version_row(spark: SparkSession, model_name: str, version: int, run_id: str,
                source_run_id: str | None, promoted_by: str) -> DataFrame:
    return spark.createDataFrame(
        [(model_name, int(version), run_id, source_run_id, promoted_by)],
        "model_name string, version bigint, run_id string, source_run_id string, promoted_by string",
    ).withColumn("created_at", F.current_timestamp())


def register_version(spark: SparkSession, root: str, run_id: str, promoted_by: str = "train.py",
                     model_name: str = MODEL_NAME, model=None) -> DataFrame:
    """Append the next version of a model, tagged with its source run; save the model if given."""
    version = next_version(spark, root, model_name)
    if model is not None:
        model.write().overwrite().save(model_path(root, model_name, version))
    row = version_row(spark, model_name, version, run_id, run_id, promoted_by)
    append(row, root, "model_versions")
    return read_registry(spark, root, "model_versions").where(
        (F.col("model_name") == model_name) & (F.col("version") == version))


def set_alias(spark: SparkSession, root: str, version: int, alias: str = CHAMPION,
              model_name: str = MODEL_NAME) -> None:
    row = spark.createDataFrame([(model_name, alias, int(version))],
                                "model_name string, alias string, version bigint")
    append(row.withColumn("set_at", F.current_timestamp()), root, "model_aliases")


def resolve_aliases(aliases: DataFrame, versions: DataFrame) -> DataFrame:
    """Each (model, alias) with the version of its latest move and that version's run id."""
    latest = aliases.groupBy("model_name", "alias").agg(
        F.max_by(F.struct("version", "set_at"), F.struct("set_at", "version")).alias("_l"))
    latest = latest.select("model_name", "alias", F.col("_l.version").alias("version"),
                           F.col("_l.set_at").alias("set_at"))
    runs = versions.select("model_name", "version", "run_id").dropDuplicates(["model_name", "version"])
    return latest.join(runs, ["model_name", "version"], "left").select(
        "model_name", "alias", "version", "set_at", "run_id")


def latest_version(aliases: DataFrame, alias: str = CHAMPION, model_name: str = MODEL_NAME) -> int | None:
    """The version an alias points to now (one small aggregation over the alias log)."""
    moves = aliases.where((F.col("model_name") == model_name) & (F.col("alias") == alias))
    row = moves.agg(F.max_by("version", F.struct("set_at", "version")).alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def resolve_version(spark: SparkSession, root: str, alias: str = CHAMPION,
                    model_name: str = MODEL_NAME) -> int | None:
    return latest_version(read_registry(spark, root, "model_aliases"), alias, model_name)


def model_path(root: str, model_name: str, version: int) -> str:
    return posixpath.join(root, "models", model_name, str(int(version)))


def run_model_path(root: str, run_id: str) -> str:
    """Where a run's own model is saved, whether or not it becomes a version."""
    return posixpath.join(root, "runs", run_id, "model")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is such a folder; storage errors are raised, not taken for no."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def start_registry(spark: SparkSession, data_dir: str, root: str) -> str:
    """The registry at ``root``, started from the registry tables in ``data_dir`` if there is none."""
    *_, last = REGISTRY_TABLES
    if not exists(spark, posixpath.join(root, last, "_SUCCESS")):
        copy_registry(spark, data_dir, root)
    return root


def has_champion(spark: SparkSession, root: str, model_name: str = MODEL_NAME) -> bool:
    """Whether the champion alias names a version whose pipeline has been saved whole."""
    version = resolve_version(spark, root, CHAMPION, model_name)
    return version is not None and exists(spark, posixpath.join(model_path(root, model_name, version), "metadata"))


def champion_timeline(aliases: DataFrame, model_name: str = MODEL_NAME,
                      alias: str = CHAMPION) -> DataFrame:
    """Periods ``[valid_from, valid_to)`` during which each version held the alias."""
    moves = aliases.where((F.col("model_name") == model_name) & (F.col("alias") == alias))
    w = Window.partitionBy("model_name", "alias").orderBy("set_at", "version")
    return moves.select(F.col("set_at").alias("valid_from"),
                        F.lead("set_at").over(w).alias("valid_to"), "version")


def assign_periods(events: DataFrame, time_col: str, periods: DataFrame, how: str = "inner") -> DataFrame:
    """Attach to each event the period with ``valid_from <= time < valid_to`` (open last end).

    The periods of an alias follow each other without gaps, so an event's period is the last one that
    starts by then. They travel as one sorted array, which each event searches by halves; events may
    be a stream. With ``how`` "left", events before the first period stay, with NULLs.
    """
    ordered = periods.agg(F.array_sort(F.collect_list(F.struct(*_PERIOD))).alias("_periods"))
    steps = F.lit([1 << power for power in range(30, -1, -1)])

    def descend(at: Column, step: Column) -> Column:
        ahead = at + step
        return F.when((ahead <= F.size("_periods")) & (F.get("_periods", ahead - 1)["valid_from"] <= F.col(time_col)), ahead).otherwise(at)

    found = events.join(F.broadcast(ordered), how="cross").withColumn("_at", F.aggregate(steps, F.lit(0), descend))
    if how == "inner":
        found = found.where("_at > 0")
    period = F.when(F.col("_at") > 0, F.get("_periods", F.col("_at") - 1))
    return found.withColumn("_period", period).select(*events.columns, *[F.col(f"_period.{c}").alias(c) for c in _PERIOD])


def version_lineage(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each version with its source run's type and AUC, and the first audit after it."""
    w = Window.partitionBy("model_name").orderBy("version")
    v = versions.withColumn("_next_created", F.lead("created_at").over(w))
    src = runs.select(F.col("run_id"), "model_type", "roc_auc")
    v = v.join(src, "run_id", "left")
    audits = runs.where(F.col("run_name") == "bias_audit").select(
        F.col("run_id").alias("audit_run_id"), F.col("started_at").alias("_a_at"),
        F.col("bias_flagged"))
    cond = (F.col("_a_at") >= F.col("created_at")) & (
        F.col("_next_created").isNull() | (F.col("_a_at") < F.col("_next_created")))
    matched = v.join(F.broadcast(audits), cond, "left")
    first = matched.groupBy("model_name", "version", "run_id", "promoted_by", "model_type", "roc_auc").agg(
        F.min_by(F.struct("audit_run_id", "bias_flagged"), F.struct("_a_at", "audit_run_id")).alias("_a"))
    return first.select("model_name", "version", "run_id", "promoted_by", "model_type", "roc_auc",
                        F.col("_a.audit_run_id").alias("audit_run_id"),
                        F.col("_a.bias_flagged").alias("bias_flagged"))
