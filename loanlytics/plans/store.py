"""Feature-store jobs: online snapshots, incremental upserts, key lookups and as-of joins."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.requests import parse_requests
from ..operators.joins import lookup_features as lookup, missing_entities, point_in_time_join
from ..operators.snapshot import incremental_snapshot, latest_snapshot, snapshot_columns, snapshots_as_of
from ..schema import VIEW_FIELDS
from ..session import run_folder, served_folder, utc
from ..sources.tables import publish_version, read_current, read_table
from .applications import prepared_sql
from .requests import PARSED_REQUESTS_SQL
from .common import LOOKBACK_DAYS, SNAPSHOT_END, online_snapshot, prepared_rows

VIEW_SQL = ("annual_income, credit_score, loan_amount, employment_years, debt_to_income, "
            "previous_defaults, income_to_loan_ratio, credit_score_bucket, age, gender")
# Order that makes "newest row" total: event time, ingestion time, then the values themselves.
NEWEST_FIRST_SQL = ("event_timestamp DESC, ingested_at DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in VIEW_SQL.split(", ")))


def snapshot_body(end: str) -> str:
    return (
        f"SELECT applicant_id, event_timestamp, {VIEW_SQL} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY {NEWEST_FIRST_SQL}) AS rn "
        f"FROM prepared WHERE event_timestamp BETWEEN TIMESTAMPTZ '{end}+00' - INTERVAL 3650 DAY "
        f"AND TIMESTAMPTZ '{end}+00') WHERE rn = 1"
    )


def snapshot_sql(end: str) -> str:
    return prepared_sql(snapshot_body(end))


def with_requests_sql(body: str) -> str:
    """Prepared rows, parsed and valid requests and the snapshot as CTEs ahead of ``body``."""
    return prepared_sql(
        f", {PARSED_REQUESTS_SQL}, {VALID_REQUESTS_SQL}, snap AS ({snapshot_body(SNAPSHOT_END)})\n{body}")


def materialize_online_snapshot(spark: SparkSession, data_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Build the snapshot and publish it as a new version of the served snapshot table."""
    root = served_folder(spark, "online_snapshot", data_dir, work_dir)
    path = publish_version(latest_snapshot(prepared_rows(spark, data_dir), SNAPSHOT_END, LOOKBACK_DAYS), root)
    return spark.read.parquet(path).select(*snapshot_columns())


MATERIALIZE_ONLINE_SNAPSHOT_SQL = snapshot_sql("2026-07-01 00:00:00")

INCREMENTAL_SINCE = "2026-06-01 00:00:00"


def materialize_incremental(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Snapshot as of ``since`` (run 1), then upsert rows ingested up to the end (run 2).

    Run 1 stays readable while run 2 writes; run 2 is published only once complete.
    """
    prepared = prepared_rows(spark, data_dir)
    root = served_folder(spark, "incremental_snapshot", data_dir, work_dir)
    first = latest_snapshot(prepared.where(F.col("ingested_at") <= utc(INCREMENTAL_SINCE)),
                            INCREMENTAL_SINCE, LOOKBACK_DAYS)
    publish_version(first, root)
    served = read_current(spark, root)
    second = incremental_snapshot(served, prepared, INCREMENTAL_SINCE, SNAPSHOT_END, LOOKBACK_DAYS)
    path = publish_version(second, root)
    return spark.read.parquet(path).select(*snapshot_columns())


MATERIALIZE_INCREMENTAL_SQL = prepared_sql(
    f"""SELECT applicant_id, event_timestamp, {VIEW_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY {NEWEST_FIRST_SQL}) AS rn FROM (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY {NEWEST_FIRST_SQL}) AS r1
            FROM prepared
            WHERE ingested_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
              AND event_timestamp BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 3650 DAY
                                      AND TIMESTAMPTZ '2026-06-01 00:00:00+00') WHERE r1 = 1
        UNION ALL
        SELECT *, 1 FROM prepared
        WHERE ingested_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'
          AND ingested_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
          AND event_timestamp <= TIMESTAMPTZ '2026-07-01 00:00:00+00'))
WHERE rn = 1 AND event_timestamp >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 3650 DAY"""
)


# The first of every month from February 2024 to July 2026.
MONTH_STARTS = [f"{m // 12}-{m % 12 + 1:02d}-01 00:00:00" for m in range(2024 * 12 + 1, 2026 * 12 + 7)]


def snapshot_backfill(spark: SparkSession, data_dir: str, dates: Sequence[str] = MONTH_STARTS,
                      work_dir: str | None = None) -> DataFrame:
    """The online snapshot as it would have been at each date, written as one table by date."""
    path = posixpath.join(run_folder(spark, "snapshot_backfill", work_dir), "snapshots")
    found = snapshots_as_of(prepared_rows(spark, data_dir), dates, LOOKBACK_DAYS)
    found.hint("rebalance", "as_of").write.partitionBy("as_of").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


SNAPSHOT_BACKFILL_SQL = prepared_sql(
    f""", dates AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AT TIME ZONE 'UTC' AS as_of)
SELECT as_of, applicant_id, event_timestamp, {VIEW_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, applicant_id ORDER BY {NEWEST_FIRST_SQL}) AS rn
    FROM prepared JOIN dates
      ON event_timestamp BETWEEN as_of - INTERVAL 3650 DAY AND as_of AND ingested_at <= as_of)
WHERE rn = 1""")


# -- requests against the snapshot ---------------------------------------------------------------


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id whose body names an applicant."""
    # Parse before de-duplicating, so the shuffle carries ids and times rather than bodies. The
    # filter comes after the de-duplication, where it cannot be pushed into the parse.
    parsed = parse_requests(read_table(spark, data_dir, "score_requests")).drop("status", "body")
    return parsed.dropDuplicates(["request_id"]).where(F.col("applicant_id").isNotNull())


# Valid distinct requests as SQL: bodies are parsed by DuckDB's JSON functions.
VALID_REQUESTS_SQL = """
valid AS (
    SELECT request_id, any_value(sent_at) AS sent_at, any_value(client_id) AS client_id,
           any_value(applicant_id) AS applicant_id
    FROM parsed WHERE applicant_id IS NOT NULL GROUP BY request_id)
"""


def lookup_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = valid_requests(spark, data_dir).select("request_id", "applicant_id")
    return lookup(requests, online_snapshot(spark, data_dir), ["applicant_id"], VIEW_FIELDS)


LOOKUP_FEATURES_SQL = with_requests_sql(
    f"SELECT v.request_id, v.applicant_id, s.applicant_id IS NOT NULL AS found, "
    f"{', '.join('s.' + c for c in VIEW_SQL.split(', '))} "
    "FROM valid v LEFT JOIN snap s ON s.applicant_id = v.applicant_id")


def missing_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = valid_requests(spark, data_dir).select("request_id", "applicant_id", "client_id")
    return missing_entities(requests, online_snapshot(spark, data_dir), ["applicant_id"])


MISSING_APPLICANTS_SQL = with_requests_sql(
    "SELECT v.request_id, v.applicant_id, v.client_id FROM valid v "
    "WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.applicant_id = v.applicant_id)")

TTL_DAYS = 365


def lookup_features_with_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot lookup where features older than the TTL at send time count as missing."""
    requests = valid_requests(spark, data_dir).select("request_id", "applicant_id", "sent_at")
    snap = online_snapshot(spark, data_dir).withColumnRenamed("event_timestamp", "feature_timestamp")
    joined = lookup(requests, snap, ["applicant_id"], ["feature_timestamp", *VIEW_FIELDS])
    fresh = F.col("found") & (
        F.col("feature_timestamp") >= F.col("sent_at") - F.make_dt_interval(F.lit(TTL_DAYS)))
    out = joined.withColumn("found", F.coalesce(fresh, F.lit(False)))
    return out.select(
        "request_id", "applicant_id", "found",
        *[F.when(F.col("found"), F.col(c)).alias(c) for c in [*VIEW_FIELDS, "feature_timestamp"]],
    )


LOOKUP_FEATURES_WITH_TTL_SQL = with_requests_sql(
    "SELECT request_id, applicant_id, found, "
    + ", ".join(f"CASE WHEN found THEN {c} END AS {c}" for c in VIEW_SQL.split(", "))
    + ", CASE WHEN found THEN feature_timestamp END AS feature_timestamp FROM ("
    "SELECT v.request_id, v.applicant_id, coalesce(s.event_timestamp >= v.sent_at - INTERVAL 365 DAY, false) "
    "AS found, s.event_timestamp AS feature_timestamp, "
    + ", ".join("s." + c for c in VIEW_SQL.split(", "))
    + " FROM valid v LEFT JOIN snap s ON s.applicant_id = v.applicant_id)")


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled outcome with the applicant's features as known at the decision time."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return point_in_time_join(outcomes, "decided_at", prepared_rows(spark, data_dir), ttl_days=TTL_DAYS)


def pit_sql(entities: str, time_col: str, entity_cols: str, extra_ctes: str = "") -> str:
    return prepared_sql(
        f"""{extra_ctes}, ents AS (SELECT *, row_number() OVER () AS _eid FROM ({entities}))
SELECT {entity_cols}, feature_timestamp, {VIEW_SQL} FROM (
    SELECT e.*, p.event_timestamp AS feature_timestamp,
           p.annual_income, p.credit_score, p.loan_amount, p.employment_years, p.debt_to_income,
           p.previous_defaults, p.income_to_loan_ratio, p.credit_score_bucket, p.age, p.gender,
           row_number() OVER (PARTITION BY e._eid ORDER BY p.event_timestamp DESC, p.ingested_at DESC,
               {", ".join(f"p.{c} DESC NULLS LAST" for c in VIEW_SQL.split(", "))}) AS rn
    FROM ents e LEFT JOIN prepared p
      ON p.applicant_id = e.applicant_id
     AND p.event_timestamp BETWEEN e.{time_col} - INTERVAL 365 DAY AND e.{time_col})
WHERE rn = 1"""
    )


POINT_IN_TIME_TRAINING_SET_SQL = pit_sql(
    "SELECT applicant_id, decided_at, approved FROM loan_outcomes", "decided_at",
    "applicant_id, decided_at, approved")


def request_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request with the applicant's features as they were when it was sent."""
    requests = valid_requests(spark, data_dir).select("request_id", "applicant_id", "sent_at")
    return point_in_time_join(requests, "sent_at", prepared_rows(spark, data_dir), ttl_days=TTL_DAYS)



REQUEST_POINT_IN_TIME_FEATURES_SQL = pit_sql(
    "SELECT request_id, applicant_id, sent_at FROM valid", "sent_at",
    "request_id, applicant_id, sent_at", extra_ctes=f", {PARSED_REQUESTS_SQL}, {VALID_REQUESTS_SQL}")


def feature_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: valid requests whose applicant is in the snapshot, the mean age in days of the
    features served to them at send time, and the share older than the time-to-live."""
    requests = valid_requests(spark, data_dir).select("request_id", "applicant_id", "client_id", "sent_at")
    snap = online_snapshot(spark, data_dir).select("applicant_id", "event_timestamp")
    found = requests.join(snap, "applicant_id")
    age_days = (F.unix_micros("sent_at") - F.unix_micros("event_timestamp")) / F.lit(86_400_000_000.0)
    out = found.select("client_id", age_days.alias("age")).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("found_requests"),
        F.avg("age").alias("mean_feature_age_days"),
        F.count_if(F.col("age") > TTL_DAYS).alias("_stale"),
    )
    return out.select("client_id", "found_requests", "mean_feature_age_days",
                      (F.col("_stale") / F.col("found_requests")).cast("double").alias("stale_share"))


FEATURE_STALENESS_SQL = with_requests_sql(
    "SELECT client_id, count(*) AS found_requests, avg(age) AS mean_feature_age_days, "
    "CAST(count(*) FILTER (WHERE age > 365) AS DOUBLE) / count(*) AS stale_share FROM ("
    "SELECT v.client_id, (epoch_us(v.sent_at) - epoch_us(s.event_timestamp)) / 864e8 AS age "
    "FROM valid v JOIN snap s ON s.applicant_id = v.applicant_id) GROUP BY client_id")
