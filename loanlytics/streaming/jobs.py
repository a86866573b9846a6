"""Structured Streaming jobs: scoring, validation, snapshot upkeep, daily monitors, windowed drift.

Each ``start_*`` function takes a streaming DataFrame and output folders and returns a started
query; each job function of (spark, data_dir) runs one over the lifecycle's tables until it has
read everything available, then returns the sink as a batch DataFrame. Checkpoints live next to
the outputs, so rerunning a job on the same folders resumes where it stopped.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import normalize_group, round_half_even
from ..functions.requests import parse_requests
from ..operators import lineage
from ..operators.drift import side_counts
from ..operators.features import prepare_features
from ..operators.joins import lookup_features
from ..operators.rules import rule_scores
from ..operators.snapshot import latest_per_key, snapshot_columns
from ..operators.summaries import compare_summaries, merge_summaries, summarize
from ..plans.applications import GENDER_SQL, prepared_sql
from ..plans.common import SNAPSHOT_END, prepared_rows, snapshot_with_ingestion
from ..plans.models import score_requests, serving_registry
from ..plans.registry import CHAMPION_PERIODS_SQL
from ..plans.requests import PARSED_REQUESTS_SQL
from ..plans.served import rule_scores_sql
from ..plans.store import NEWEST_FIRST_SQL, VALID_REQUESTS_SQL, VIEW_SQL, snapshot_body
from ..schema import MODEL_FEATURES, MODEL_NAME, MONITORED_COLUMNS, VIEW_FIELDS
from ..session import run_folder, served_folder, use_utc, utc
from ..sources.tables import publish_version, read_current, read_table
from .sinks import (
    day_number,
    first_deliveries,
    keep_rows,
    read_batches,
    read_partitions,
    replace_keys,
    run_available,
    table_stream,
    upsert_partitions,
    write_batch,
)

def _paths(root: str) -> tuple[str, str]:
    return posixpath.join(root, "output"), posixpath.join(root, "checkpoint")


def _new_requests(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """A batch's requests that haven't come before; kept in memory, since several sinks use them."""
    return first_deliveries(batch.persist(), posixpath.join(root, "delivered"), batch_id, "request_id", "received_at")


# -- request validation ----------------------------------------------------------------------------


VALID_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("client_id", T.StringType()),
    T.StructField("applicant_id", T.LongType()),
])


def start_request_validation(requests: DataFrame, root: str):
    """Valid requests pass once each; invalid ones go once to a quarantine with the reason."""
    out, ckpt = _paths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # one parse feeds two sinks: keep the parsed batch rather than parse per sink
        parsed = parse_requests(_new_requests(batch, root, batch_id), reason=True).persist()
        write_batch(parsed.where(F.col("applicant_id").isNotNull())
                    .select("request_id", "sent_at", "received_at", "client_id", "applicant_id"),
                    posixpath.join(out, "valid"), batch_id)
        write_batch(parsed.where(F.col("reason").isNotNull())
                    .select("request_id", "client_id", "reason", "body"),
                    posixpath.join(out, "quarantine"), batch_id)
        parsed.unpersist()
        batch.unpersist()

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", ckpt)
    return writer


def stream_request_validation(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              root: str | None = None, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "stream_request_validation", work_dir)
    run_available(start_request_validation(table_stream(spark, data_dir, "score_requests", max_files), root))
    return read_batches(spark, posixpath.join(_paths(root)[0], "valid"), VALID_SCHEMA)


# -- scoring ----------------------------------------------------------------------------------------


def start_scoring(requests: DataFrame, snapshot_root: str, registry: str, root: str,
                  model_name: str = MODEL_NAME):
    """Score each micro-batch with the champion resolved once per batch.

    A promoted version is picked up at the next micro-batch; loaded pipelines are cached by
    version, so a model is read once however many batches it serves.
    """
    out, ckpt = _paths(root)
    models: dict[int, PipelineModel] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = lineage.resolve_version(spark, registry, "champion", model_name)
        if version is None:
            raise LookupError(f"no champion alias for {model_name}")
        if version not in models:
            models[version] = PipelineModel.load(lineage.model_path(registry, model_name, version))
        snapshot = read_current(spark, snapshot_root).select(*snapshot_columns())
        new = _new_requests(batch, root, batch_id)
        write_batch(score_requests(new, snapshot, models[version], version), out, batch_id)
        batch.unpersist()

    return requests.writeStream.foreachBatch(handle).option("checkpointLocation", ckpt)


RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("applicant_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("approved", T.BooleanType()),
    T.StructField("approval_probability", T.DoubleType()), T.StructField("model_version", T.StringType()),
])


def served_snapshot(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> str:
    """Publish the online snapshot of ``data_dir`` as the served version; return its folder."""
    root = served_folder(spark, "online_snapshot", data_dir, work_dir)
    publish_version(snapshot_with_ingestion(spark, data_dir), root)
    return root


def stream_score(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 root: str | None = None, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    registry = serving_registry(spark, data_dir, work_dir)
    snapshot_root = served_snapshot(spark, data_dir, work_dir)
    root = root or run_folder(spark, "stream_score", work_dir)
    run_available(start_scoring(table_stream(spark, data_dir, "score_requests", max_files),
                                snapshot_root, registry, root))
    return read_batches(spark, _paths(root)[0], RESPONSE_SCHEMA)


def start_scoring_by_arrival(requests: DataFrame, snapshot_root: str, aliases: Callable[[], DataFrame],
                             rules: DataFrame, root: str, model_name: str = MODEL_NAME):
    """Score each request with the version that was champion when it arrived.

    ``aliases`` gives the alias log as it is now; it is read for every micro-batch, so moves are followed
    without a restart. A request's version depends on its arrival time alone, not on its micro-batch.
    """
    out, ckpt = _paths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        periods = lineage.champion_timeline(aliases(), model_name).persist()
        # one version per alias move at most
        versions = [r[0] for r in periods.select("version").distinct().collect()]
        snapshot = read_current(spark, snapshot_root).select("applicant_id", *MODEL_FEATURES)
        parsed = parse_requests(_new_requests(batch, root, batch_id)).select("request_id", "received_at", "applicant_id", "status")
        named = lineage.assign_periods(parsed, "received_at", periods, how="left").drop("valid_from", "valid_to", "received_at")
        looked = lookup_features(named, snapshot, ["applicant_id"], MODEL_FEATURES)
        scored = rule_scores(looked, rules, model_name, versions=versions)
        status = (F.when(F.col("status") == "invalid", F.lit("invalid"))
                  .when(~F.col("found"), F.lit("not_found")).otherwise(F.lit("ok")))
        score = F.when(status == "ok", F.col("score"))
        write_batch(scored.select(
            "request_id", "applicant_id", status.alias("status"), (score > 0.5).alias("approved"),
            round_half_even(score, 4).alias("approval_probability"), F.col("version").cast("string").alias("model_version")),
            out, batch_id)
        periods.unpersist()
        batch.unpersist()

    return requests.writeStream.foreachBatch(handle).option("checkpointLocation", ckpt)


def stream_score_alias_move(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            root: str | None = None, max_files: int | None = None) -> DataFrame:
    """The request stream scored while the champion alias moves, by the registered models' rules."""
    use_utc(spark)
    root = root or run_folder(spark, "stream_score_alias_move", work_dir)
    run_available(start_scoring_by_arrival(
        table_stream(spark, data_dir, "score_requests", max_files), served_snapshot(spark, data_dir, work_dir),
        lambda: read_table(spark, data_dir, "model_aliases"), read_table(spark, data_dir, "model_rules"), root))
    return read_batches(spark, _paths(root)[0], RESPONSE_SCHEMA)


_ARRIVALS_SQL = f"""
first AS (SELECT request_id, any_value(received_at) AS received_at, any_value(applicant_id) AS applicant_id
          FROM parsed GROUP BY request_id),
named AS (SELECT f.*, p.version, s.applicant_id IS NOT NULL AS found, s.* EXCLUDE (applicant_id)
          FROM first f ASOF LEFT JOIN periods p ON f.received_at >= p.valid_from LEFT JOIN snap s USING (applicant_id)),
scores AS ({rule_scores_sql("SELECT * FROM named WHERE found", "request_id")})"""

SCORE_BY_ARRIVAL_SQL = prepared_sql(f""", snap AS ({snapshot_body(SNAPSHOT_END)}), {PARSED_REQUESTS_SQL},
{CHAMPION_PERIODS_SQL}, {_ARRIVALS_SQL}
SELECT n.request_id, n.applicant_id,
       CASE WHEN n.applicant_id IS NULL THEN 'invalid' WHEN NOT found THEN 'not_found' ELSE 'ok' END AS status,
       score > 5e-1 AS approved, round_even(score, 4) AS approval_probability, CAST(n.version AS VARCHAR) AS model_version
FROM named n LEFT JOIN scores s USING (request_id)""")


# -- snapshot upkeep ----------------------------------------------------------------------------

SNAPSHOT_BUCKETS = 64
SNAPSHOT_FIELDS = ["applicant_id", "event_timestamp", "ingested_at", *VIEW_FIELDS]


def start_snapshot_upsert(applications: DataFrame, root: str, buckets: int = SNAPSHOT_BUCKETS):
    """Keep a one-row-per-applicant table current: the newest prepared row wins.

    Each micro-batch is reduced to its newest row per key first, then merged into the hash
    buckets it touches. The merge takes the newest of old and new rows, so a late row never
    displaces a newer one and a replayed batch changes nothing.
    """
    out, ckpt = _paths(root)
    def newest(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
        both = batch if existing is None else existing.unionByName(batch)
        merged = latest_per_key(both, ["applicant_id"], ("event_timestamp", "ingested_at"))
        return merged.select(*batch.columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch.select(*SNAPSHOT_FIELDS), ["applicant_id"], ("event_timestamp", "ingested_at"))
        latest = latest.withColumn("bucket", F.pmod(F.xxhash64("applicant_id"), F.lit(buckets)).cast("int"))
        upsert_partitions(latest, out, "bucket", newest, batch_id)

    prepared = prepare_features(applications)
    return prepared.writeStream.foreachBatch(handle).option("checkpointLocation", ckpt)


def stream_snapshot_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           root: str | None = None, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "stream_snapshot_upsert", work_dir)
    run_available(start_snapshot_upsert(table_stream(spark, data_dir, "loan_applications", max_files), root))
    empty = prepared_rows(spark, data_dir).select(*SNAPSHOT_FIELDS).schema
    return read_partitions(spark, _paths(root)[0], empty).select(*snapshot_columns())


# -- daily decision monitors ------------------------------------------------------------------------

DAY_RATES_SCHEMA = T.StructType([
    T.StructField("day", T.TimestampType()), T.StructField("gender", T.StringType()),
    T.StructField("decisions", T.LongType()), T.StructField("approvals", T.LongType()),
    T.StructField("approval_rate", T.DoubleType()), T.StructField("day_key", T.StringType()),
])

DAY_GAPS_SCHEMA = T.StructType([
    T.StructField("day", T.TimestampType()), T.StructField("groups", T.LongType()),
    T.StructField("parity_gap", T.DoubleType()), T.StructField("flagged", T.BooleanType()),
    T.StructField("day_key", T.StringType()),
])

PARITY_LIMIT = 0.10


def _whole_day(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge where a batch holds all rows of the days it touches."""
    return batch


def start_decision_monitor(decisions: DataFrame, root: str):
    """Daily approval rate per gender, and the daily parity gap across genders.

    The few columns needed of each decision are kept by day, and the days a batch touches are
    counted again, each decision once. A decision counts however late it comes.
    """
    out, ckpt = _paths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = batch.where(F.col("approved").isNotNull() & F.col("gender").isNotNull()).select(
            "decision_id", F.date_trunc("day", "decided_at").alias("day"), normalize_group("gender").alias("gender"),
            "approved", day_number("decided_at").alias("kept_day")).persist()
        known = keep_rows(usable, posixpath.join(root, "delivered"), batch_id).dropDuplicates(["decision_id"])
        rates = known.groupBy("day", "gender").agg(
            F.count(F.lit(1)).alias("decisions"), F.count_if("approved").alias("approvals"))
        rates = rates.withColumn("approval_rate", F.col("approvals") / F.col("decisions")).withColumn(
            "day_key", F.date_format("day", "yyyy-MM-dd")).persist()
        upsert_partitions(rates, posixpath.join(out, "rates"), "day_key", _whole_day, batch_id)
        gaps = rates.groupBy("day", "day_key").agg(
            F.count(F.lit(1)).alias("groups"), (F.max("approval_rate") - F.min("approval_rate")).alias("parity_gap"))
        gaps = gaps.withColumn("flagged", F.round("parity_gap", 12) > PARITY_LIMIT).select(
            "day", "groups", "parity_gap", "flagged", "day_key")
        upsert_partitions(gaps, posixpath.join(out, "gaps"), "day_key", _whole_day, batch_id)
        rates.unpersist()
        usable.unpersist()

    return decisions.writeStream.foreachBatch(handle).option("checkpointLocation", ckpt)


def _decision_monitor(spark: SparkSession, data_dir: str, work_dir: str | None, root: str | None,
                      max_files: int | None, name: str) -> str:
    use_utc(spark)
    root = root or run_folder(spark, name, work_dir)
    run_available(start_decision_monitor(table_stream(spark, data_dir, "decision_log", max_files), root))
    return _paths(root)[0]


def stream_approval_rate_by_gender(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                   root: str | None = None, max_files: int | None = None) -> DataFrame:
    out = _decision_monitor(spark, data_dir, work_dir, root, max_files, "stream_approval_rate_by_gender")
    return read_partitions(spark, posixpath.join(out, "rates"), DAY_RATES_SCHEMA).select(
        "day", "gender", "decisions", "approvals", "approval_rate")


def stream_decision_parity_monitor(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                   root: str | None = None, max_files: int | None = None) -> DataFrame:
    out = _decision_monitor(spark, data_dir, work_dir, root, max_files, "stream_decision_parity_monitor")
    return read_partitions(spark, posixpath.join(out, "gaps"), DAY_GAPS_SCHEMA).select(
        "day", "groups", "parity_gap", "flagged")


# -- missing applicants per client and day -------------------------------------------------------

MISSING_SCHEMA = T.StructType([
    T.StructField("day", T.TimestampType()), T.StructField("client_id", T.StringType()),
    T.StructField("valid_requests", T.LongType()), T.StructField("not_found", T.LongType()),
    T.StructField("day_key", T.StringType()),
])


def start_missing_applicants(requests: DataFrame, snapshot: DataFrame, root: str):
    """Per (day of sending, client): valid requests and those naming an applicant with no features.

    The snapshot is a static table joined to the stream by key; its key column alone is used.
    """
    out, ckpt = _paths(root)
    # the snapshot holds one row per applicant, so its keys join without de-duplication
    known = snapshot.select("applicant_id").withColumn("_known", F.lit(True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = parse_requests(batch).where(F.col("applicant_id").isNotNull()).join(known, "applicant_id", "left").select(
            "request_id", F.date_trunc("day", "sent_at").alias("day"), "client_id",
            F.col("_known").isNull().alias("missing"), day_number("sent_at").alias("kept_day")).persist()
        kept = keep_rows(valid, posixpath.join(root, "delivered"), batch_id).dropDuplicates(["request_id"])
        rows = kept.groupBy("day", "client_id").agg(
            F.count(F.lit(1)).alias("valid_requests"), F.count_if("missing").alias("not_found"))
        upsert_partitions(rows.withColumn("day_key", F.date_format("day", "yyyy-MM-dd")), out, "day_key", _whole_day, batch_id)
        valid.unpersist()

    return requests.writeStream.foreachBatch(handle).option("checkpointLocation", ckpt)


def stream_missing_applicants(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              root: str | None = None, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    snapshot = read_current(spark, served_snapshot(spark, data_dir, work_dir))
    root = root or run_folder(spark, "stream_missing_applicants", work_dir)
    run_available(start_missing_applicants(table_stream(spark, data_dir, "score_requests", max_files),
                                           snapshot, root))
    return read_partitions(spark, _paths(root)[0], MISSING_SCHEMA).select(
        "day", "client_id", "valid_requests", "not_found")


# -- windowed drift ---------------------------------------------------------------------------------

# Weekly windows aligned to Monday 2024-01-01 00:00 UTC: epoch day 0 is a Thursday, 4 days earlier
# in the weekly cycle.
WINDOW = "7 days"
WINDOW_OFFSET = "4 days"
DRIFT_BINS = 10
REFERENCE_PERIOD = ("2025-01-01 00:00:00", "2026-01-01 00:00:00")


def reference_bins(reference: DataFrame, cols: list[str], bins: int = DRIFT_BINS) -> tuple[DataFrame, DataFrame]:
    """Per column the reference's [min, max] and its share in each of ``bins`` equal-width bins."""
    counts = side_counts(reference, cols)
    bounds = counts.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    binned = counts.join(F.broadcast(bounds), "column").withColumn("bin", bin_expr(bins))
    shares = binned.groupBy("column", "bin").agg(F.sum("n").alias("n"))
    total = shares.groupBy("column").agg(F.sum("n").alias("total"))
    shares = shares.join(total, "column").select("column", "bin", (F.col("n") / F.col("total")).alias("p"))
    return bounds, shares


def bin_expr(bins: int):
    width = F.col("hi") - F.col("lo")
    raw = F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / width)
    return F.when(width > 0, F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")


def start_windowed_drift(applications: DataFrame, bounds: DataFrame, ref_shares: DataFrame, root: str,
                         cols: list[str] = MONITORED_COLUMNS, bins: int = DRIFT_BINS,
                         delay: str | None = None):
    """Counts per (weekly window, column, reference bin) kept in state; each batch refreshes the
    Jensen-Shannon distance and the retraining verdict of the windows it touched.

    Without ``delay`` every window stays open, so late rows always count and the result equals
    the batch computation; state is windows x columns x bins, independent of the row count.
    """
    out, ckpt = _paths(root)
    prepared = prepare_features(applications)
    if delay:
        prepared = prepared.withWatermark("submitted_at", delay)
    typed = {f.name: f.dataType.simpleString() for f in prepared.schema.fields}
    values = [(F.when(F.isnan(c), None).otherwise(F.col(c)) if typed[c] in ("double", "float")
               else F.col(c)).cast("double").alias(c) for c in cols]
    long = (prepared.select("submitted_at", *values)
            .unpivot(["submitted_at"], cols, "column", "value").where(F.col("value").isNotNull()))
    binned = long.join(F.broadcast(bounds), "column").withColumn("bin", bin_expr(bins))
    counts = binned.groupBy(F.window("submitted_at", WINDOW, WINDOW, WINDOW_OFFSET).alias("w"),
                            "column", "bin").agg(F.count(F.lit(1)).alias("n"))
    counts_root = posixpath.join(out, "counts")
    verdict_root = posixpath.join(out, "verdicts")
    n_cols = len(cols)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(F.col("w.start").alias("window_start"), "column", "bin", "n",
                            F.date_format(F.col("w.start"), "yyyy-MM-dd").alias("window_key"))
        upsert_partitions(rows, counts_root, "window_key", replace_keys(["window_start", "column", "bin"]), batch_id)
        keys = [r[0] for r in rows.select("window_key").distinct().collect()]
        stored = read_partitions(spark, counts_root, rows.schema, keys)
        verdicts = window_verdicts(stored, ref_shares, n_cols)
        upsert_partitions(verdicts, verdict_root, "window_key", replace_keys(["window_start", "column"]), batch_id)

    mode = "update"
    return counts.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", ckpt)


def window_verdicts(counts: DataFrame, ref_shares: DataFrame, n_cols: int) -> DataFrame:
    """Per (window, column): rows, JS distance to the reference bin shares, and the verdicts."""
    keys = ["window_start", "window_key", "column"]
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("rows"))
    grid = totals.join(ref_shares, "column", "left")
    cur = counts.select(*keys, "bin", "n")
    both = (grid.join(cur, [*keys, "bin"], "full")
            .withColumn("p", F.coalesce("p", F.lit(0.0))).withColumn("n", F.coalesce("n", F.lit(0))))
    both = both.drop("rows").join(totals, keys)
    q = F.col("n") / F.col("rows")
    p = F.col("p")
    m = (p + q) / 2
    term = F.when(p > 0, p * F.log(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log(q / m)).otherwise(0.0)
    js = both.groupBy(*keys, "rows").agg(F.sqrt(F.greatest(F.sum(term), F.lit(0.0)) / 2).alias("js_distance"))
    js = js.withColumn("drifted", F.col("js_distance") >= 0.1)
    share = js.groupBy("window_start").agg((F.count_if("drifted") / F.lit(float(n_cols))).alias("drifted_share"))
    out = js.join(share, "window_start").withColumn("retrain_needed", F.col("drifted_share") >= 0.5)
    return out.select("window_start", "column", F.col("rows").cast("bigint").alias("rows"), "js_distance",
                      "drifted", "drifted_share", "retrain_needed", "window_key")


VERDICT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("column", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("js_distance", T.DoubleType()),
    T.StructField("drifted", T.BooleanType()), T.StructField("drifted_share", T.DoubleType()),
    T.StructField("retrain_needed", T.BooleanType()), T.StructField("window_key", T.StringType()),
])


def windowed_drift_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          root: str | None = None, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    prepared = prepared_rows(spark, data_dir)
    reference = prepared.where((F.col("submitted_at") >= utc(REFERENCE_PERIOD[0]))
                               & (F.col("submitted_at") < utc(REFERENCE_PERIOD[1])))
    bounds, shares = reference_bins(reference, MONITORED_COLUMNS)
    root = root or run_folder(spark, "windowed_drift_stream", work_dir)
    # the reference tables are small (columns x bins); write them once so batches reuse them
    ref_path = posixpath.join(root, "reference")
    bounds.write.mode("overwrite").parquet(posixpath.join(ref_path, "bounds"))
    shares.write.mode("overwrite").parquet(posixpath.join(ref_path, "shares"))
    bounds = spark.read.parquet(posixpath.join(ref_path, "bounds"))
    shares = spark.read.parquet(posixpath.join(ref_path, "shares"))
    run_available(start_windowed_drift(table_stream(spark, data_dir, "loan_applications", max_files),
                                       bounds, shares, root))
    return read_partitions(spark, posixpath.join(_paths(root)[0], "verdicts"), VERDICT_SCHEMA).select(
        "window_start", "column", "rows", "js_distance", "drifted", "drifted_share", "retrain_needed")


# -- daily summaries for drift -----------------------------------------------------------------------


def start_daily_summaries(applications: DataFrame, root: str, cols: list[str] = MONITORED_COLUMNS):
    """Keep one summary per day and column; new rows are added to those of their days.

    A load rewrites the months it touches. A day's summary has the same size whatever its rows.
    """
    out, ckpt = _paths(root)

    def add(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
        return batch if existing is None else merge_summaries(existing.unionByName(batch), ["day", "month_key"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = batch.select(F.date_trunc("day", "submitted_at").alias("day"), *cols)
        found = summarize(days, cols, ["day"]).withColumn("month_key", F.date_format("day", "yyyy-MM")).persist()
        upsert_partitions(found, out, "month_key", add, batch_id)
        found.unpersist()

    return prepare_features(applications).writeStream.foreachBatch(handle).option("checkpointLocation", ckpt)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("day", T.TimestampType()), T.StructField("column", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("deviations", T.DoubleType()), T.StructField("sketch", T.BinaryType()),
    T.StructField("month_key", T.StringType()),
])


def drift_of_periods(spark: SparkSession, root: str, reference: tuple[str, str], current: tuple[str, str]) -> DataFrame:
    """Compare two periods of whole days, each from its first day up to its end, by the summaries at ``root`` alone."""
    days = read_partitions(spark, _paths(root)[0], SUMMARY_SCHEMA)
    ref, cur = (merge_summaries(days.where((F.col("day") >= utc(start)) & (F.col("day") < utc(end))), [])
                for start, end in (reference, current))
    return compare_summaries(ref, cur)


def drift_between_periods(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every month against every earlier one. With an earlier run's ``root``, only new files are read."""
    use_utc(spark)
    root = root or run_folder(spark, "drift_between_periods", work_dir)
    run_available(start_daily_summaries(table_stream(spark, data_dir, "loan_applications", max_files), root))
    days = read_partitions(spark, _paths(root)[0], SUMMARY_SCHEMA).withColumn("month", F.date_trunc("month", "day"))
    path = posixpath.join(run_folder(spark, "drift_between_periods", work_dir), "months")
    merge_summaries(days, ["month"]).write.parquet(path)
    months = spark.read.parquet(path)
    return compare_summaries(months, months, F.col("r.month") < F.col("c.month"),
                             [F.col("r.month").alias("reference_month"), F.col("c.month").alias("month")])


# -- labels for served scores ------------------------------------------------------------------------

LABEL_DAYS = 365


def start_score_labels(scores: DataFrame, outcomes: DataFrame, root: str, delay: str | None = None):
    """Join served scores with the applicants' outcomes of the year after, whichever arrives first.

    Both sides wait in the join's state. Without ``delay`` they wait for good, so that nothing is too
    late; with it, state older than the delay and the year is dropped. A batch writes its earliest outcome
    per score, and ``labelled_scores`` takes the earliest of all batches, so repeats change nothing.
    """
    out, ckpt = _paths(root)
    scores = scores.select("score_id", "applicant_id", "version", "served_at", "approval_probability")
    outcomes = outcomes.select(F.col("applicant_id").alias("labelled"), "decided_at", "approved")
    if delay:
        scores, outcomes = scores.withWatermark("served_at", delay), outcomes.withWatermark("decided_at", delay)
    year = F.col("decided_at").between(F.col("served_at"), F.col("served_at") + F.expr(f"INTERVAL {LABEL_DAYS} DAYS"))
    pairs = scores.join(outcomes, (F.col("applicant_id") == F.col("labelled")) & year).drop("labelled")
    return pairs.writeStream.foreachBatch(lambda batch, batch_id: write_batch(earliest_outcomes(batch), out, batch_id)).option(
        "checkpointLocation", ckpt)


def earliest_outcomes(pairs: DataFrame) -> DataFrame:
    """One row per score with its earliest outcome; of several at that time, an approval wins."""
    first = F.min(F.struct("decided_at", (-F.col("approved")).alias("rejected")))
    rows = pairs.groupBy("score_id").agg(
        F.first(F.struct("applicant_id", "version", "served_at", "approval_probability")).alias("s"), first.alias("o"))
    return rows.select("score_id", "s.*", "o.decided_at", (-F.col("o.rejected")).alias("approved"))


LABELLED_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()), T.StructField("applicant_id", T.LongType()), T.StructField("version", T.LongType()),
    T.StructField("served_at", T.TimestampType()), T.StructField("approval_probability", T.DoubleType()),
    T.StructField("decided_at", T.TimestampType()), T.StructField("approved", T.LongType()),
])


def labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scores at ``root`` that have an outcome so far."""
    return earliest_outcomes(read_batches(spark, _paths(root)[0], LABELLED_SCHEMA))


def stream_label_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each served score with the applicant's next outcome within a year, both read as streams."""
    use_utc(spark)
    root = root or run_folder(spark, "stream_label_scores", work_dir)
    run_available(start_score_labels(table_stream(spark, data_dir, "served_scores", max_files),
                                     table_stream(spark, data_dir, "loan_outcomes", max_files), root))
    return labelled_scores(spark, root)


# -- reference SQL: the batch results the streams must end with ------------------------------------

VALID_REQUEST_STREAM_SQL = (
    "WITH " + PARSED_REQUESTS_SQL + "SELECT DISTINCT request_id, sent_at, received_at, client_id, applicant_id "
    "FROM parsed WHERE applicant_id IS NOT NULL")

NEWEST_ROW_PER_APPLICANT_SQL = prepared_sql(
    f"SELECT applicant_id, event_timestamp, {VIEW_SQL} FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY applicant_id ORDER BY {NEWEST_FIRST_SQL}) AS rn FROM prepared) WHERE rn = 1")

_DAILY_RATES = (
    "rates AS (SELECT date_trunc('day', decided_at) AS day, gender, count(*) AS decisions, "
    "count(*) FILTER (WHERE approved) AS approvals, "
    "CAST(count(*) FILTER (WHERE approved) AS DOUBLE) / count(*) AS approval_rate FROM ("
    f"SELECT DISTINCT decision_id, decided_at, approved, {GENDER_SQL} AS gender FROM decision_log "
    "WHERE approved IS NOT NULL AND gender IS NOT NULL) GROUP BY 1, 2)")

DAILY_APPROVAL_RATE_BY_GENDER_SQL = f"WITH {_DAILY_RATES} SELECT * FROM rates"

DAILY_PARITY_GAP_SQL = (
    f"WITH {_DAILY_RATES} SELECT day, count(*) AS groups, max(approval_rate) - min(approval_rate) AS parity_gap, "
    "max(approval_rate) - min(approval_rate) > 10e-2 AS flagged FROM rates GROUP BY day")

DAILY_MISSING_APPLICANTS_SQL = prepared_sql(
    f", {PARSED_REQUESTS_SQL}, {VALID_REQUESTS_SQL}, snap AS ({snapshot_body('2026-07-01 00:00:00')})\n"
    "SELECT date_trunc('day', sent_at) AS day, client_id, count(*) AS valid_requests, "
    "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.applicant_id = v.applicant_id)) AS not_found "
    "FROM valid v GROUP BY 1, 2")

_MONITORED = ", ".join(MONITORED_COLUMNS)
WEEKLY_DRIFT_SQL = prepared_sql(
    f""", vals AS (
    SELECT submitted_at, col, CAST(v AS DOUBLE) AS v FROM (SELECT submitted_at, {_MONITORED} FROM prepared)
    UNPIVOT (v FOR col IN ({_MONITORED}))),
ref AS (SELECT col, v FROM vals WHERE submitted_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
                               AND submitted_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
bounds AS (SELECT col, min(v) AS lo, max(v) AS hi FROM ref GROUP BY col),
ref_bins AS (SELECT r.col, CASE WHEN hi > lo THEN least(greatest(CAST(floor(10 * (v - lo) / (hi - lo)) AS BIGINT), 0), 9)
                         ELSE 0 END AS bin, count(*) AS n FROM ref r JOIN bounds USING (col) GROUP BY ALL),
ref_shares AS (SELECT col, bin, n / sum(n) OVER (PARTITION BY col) AS p FROM ref_bins),
cur_bins AS (
    SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00'
             + to_days(CAST(7 * floor(date_diff('second', TIMESTAMPTZ '2024-01-01 00:00:00+00', submitted_at)
                                     / 604800.0) AS INTEGER)) AS window_start,
           c.col, CASE WHEN hi > lo THEN least(greatest(CAST(floor(10 * (v - lo) / (hi - lo)) AS BIGINT), 0), 9)
                  ELSE 0 END AS bin, count(*) AS n
    FROM vals c JOIN bounds USING (col) GROUP BY ALL),
cur_tot AS (SELECT window_start, col, sum(n) AS rows FROM cur_bins GROUP BY ALL),
grid AS (SELECT t.window_start, t.col, t.rows, g.bin FROM cur_tot t CROSS JOIN range(0, 10) g(bin)),
joined AS (SELECT g.window_start, g.col, g.rows, coalesce(s.p, 0) AS p, coalesce(c.n, 0) / g.rows AS q
           FROM grid g LEFT JOIN ref_shares s ON s.col = g.col AND s.bin = g.bin
           LEFT JOIN cur_bins c ON c.window_start = g.window_start AND c.col = g.col AND c.bin = g.bin),
js AS (SELECT window_start, col, CAST(max(rows) AS BIGINT) AS rows,
              sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                              + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END), 0) / 2) AS js_distance
       FROM joined GROUP BY ALL)
SELECT window_start, col AS "column", rows, js_distance, js_distance >= 1e-1 AS drifted,
       count(*) FILTER (WHERE js_distance >= 1e-1) OVER (PARTITION BY window_start) / 8.0 AS drifted_share,
       count(*) FILTER (WHERE js_distance >= 1e-1) OVER (PARTITION BY window_start) / 8.0 >= 5e-1 AS retrain_needed
FROM js""")

LABELLED_SCORES_SQL = """
SELECT score_id, applicant_id, version, served_at, approval_probability, decided_at, approved FROM (
    SELECT s.*, o.decided_at, o.approved,
           row_number() OVER (PARTITION BY score_id ORDER BY o.decided_at, o.approved DESC) AS place
    FROM (SELECT DISTINCT score_id, applicant_id, version, served_at, approval_probability FROM served_scores) s
    JOIN loan_outcomes o ON o.applicant_id = s.applicant_id
     AND o.decided_at BETWEEN s.served_at AND s.served_at + INTERVAL 365 DAY)
WHERE place = 1"""
