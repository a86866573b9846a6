"""Jobs over the application history: ingest, clean, derive, summarize, transform.

Each job takes a Spark session and the folder holding the lifecycle's Parquet tables, and returns
a DataFrame. Jobs with side outputs write them under the session's working folder (see
``loanlytics.session.work_root``) or under an explicit ``work_dir``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    bucketize,
    clip,
    group_offset,
    normalize_group,
    ordinal_code,
    ratio,
    round_half_even,
    weighted_score,
)
from ..operators.features import (
    EVENT_MONTH,
    feature_view_scan,
    lookback_filter,
    range_filter,
    rejected_rows,
    with_event_month,
)
from ..schema import APPLICATION_SCHEMA, BUCKET_LABELS, VIEW_FIELDS
from ..session import run_folder, served_folder, utc
from ..sources.tables import csv_scan, csv_sink, parquet_sink, publish_version
from .common import prepared_rows, raw_applications

ID_TIMES = ["applicant_id", "submitted_at", "ingested_at"]

# The prepared rows, as SQL over the raw table: the reference definition the jobs below share.
PREPARED_ROWS_SQL = """
SELECT *,
       CASE WHEN loan_amount <> 0
            THEN round_even(annual_income / loan_amount * 1000, 0) / 1000 END AS income_to_loan_ratio,
       CASE WHEN credit_score > 0 AND credit_score <= 580 THEN 'poor'
            WHEN credit_score > 580 AND credit_score <= 670 THEN 'fair'
            WHEN credit_score > 670 AND credit_score <= 740 THEN 'good'
            WHEN credit_score > 740 AND credit_score <= 850 THEN 'excellent' END AS credit_score_bucket,
       submitted_at AS event_timestamp
FROM loan_applications
WHERE applicant_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
  AND annual_income IS NOT NULL AND NOT isnan(annual_income)
  AND credit_score IS NOT NULL
  AND loan_amount IS NOT NULL AND NOT isnan(loan_amount)
  AND employment_years IS NOT NULL
  AND debt_to_income IS NOT NULL AND NOT isnan(debt_to_income)
  AND previous_defaults IS NOT NULL AND approved IS NOT NULL
  AND age BETWEEN 18 AND 100
"""


def prepared_sql(body: str) -> str:
    """Wrap a query over ``prepared`` with the prepared-rows definition."""
    return f"WITH prepared AS ({PREPARED_ROWS_SQL})\n{body}"


# -- ingest, round trip, prepare -----------------------------------------------------------------


def approval_summary(raw: DataFrame) -> DataFrame:
    """Row count, labelled count and approval rate overall and per stored gender value."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count("approved").alias("labelled"),
        F.avg("approved").alias("approval_rate"),
    ]
    overall = raw.agg(*aggs).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("gender"),
                                    "rows", "labelled", "approval_rate")
    by_gender = raw.groupBy("gender").agg(*aggs).select(F.lit("gender").alias("scope"), "gender",
                                                        "rows", "labelled", "approval_rate")
    return overall.unionByName(by_gender)


def publish_raw_csv(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write raw applications as the current CSV copy, in place of any earlier one; read it back."""
    root = served_folder(spark, "raw_applications_csv", data_dir, work_dir)
    return csv_scan(spark, publish_version(raw_applications(spark, data_dir), root, csv_sink), APPLICATION_SCHEMA)


def ingest_applications(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Read raw applications with their declared schema, keep them as CSV, summarize them."""
    return approval_summary(publish_raw_csv(spark, data_dir, work_dir))


INGEST_APPLICATIONS_SQL = """
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS gender, count(*) AS rows,
       count(approved) AS labelled, avg(approved) AS approval_rate
FROM loan_applications
UNION ALL
SELECT 'gender', gender, count(*), count(approved), avg(approved)
FROM loan_applications GROUP BY gender
"""


def csv_round_trip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write raw applications as a headered CSV folder and read them back with the schema."""
    return publish_raw_csv(spark, data_dir, work_dir)


CSV_ROUND_TRIP_SQL = "SELECT * FROM loan_applications"


def write_feature_table(prepared: DataFrame, path: str) -> None:
    """Write prepared rows as Parquet partitioned by event month, so time ranges prune files."""
    with_event_month(prepared).write.mode("overwrite").partitionBy(EVENT_MONTH).parquet(path)


def prepare_features_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean, derive, publish the feature table in place of the previous one, and return it as written."""
    root = served_folder(spark, "features", data_dir, work_dir)
    path = publish_version(prepared_rows(spark, data_dir), root, write_feature_table)
    return spark.read.parquet(path).drop(EVENT_MONTH)


PREPARE_FEATURES_SQL = PREPARED_ROWS_SQL


def rejected_rows_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quarantine the rows cleaning drops, with the reason, as a Parquet table."""
    path = posixpath.join(run_folder(spark, "rejected_rows", work_dir), "quarantine")
    parquet_sink(rejected_rows(raw_applications(spark, data_dir)), path)
    return spark.read.parquet(path)


REJECTED_ROWS_SQL = """
SELECT *, CASE
    WHEN applicant_id IS NULL OR age IS NULL OR gender IS NULL
      OR annual_income IS NULL OR isnan(annual_income) OR credit_score IS NULL
      OR loan_amount IS NULL OR isnan(loan_amount) OR employment_years IS NULL
      OR debt_to_income IS NULL OR isnan(debt_to_income)
      OR previous_defaults IS NULL OR approved IS NULL THEN 'incomplete'
    ELSE 'age_out_of_range' END AS reason
FROM loan_applications
WHERE NOT (applicant_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
  AND annual_income IS NOT NULL AND NOT isnan(annual_income) AND credit_score IS NOT NULL
  AND loan_amount IS NOT NULL AND NOT isnan(loan_amount) AND employment_years IS NOT NULL
  AND debt_to_income IS NOT NULL AND NOT isnan(debt_to_income)
  AND previous_defaults IS NOT NULL AND approved IS NOT NULL AND age BETWEEN 18 AND 100)
"""


# -- row-wise transforms ---------------------------------------------------------------------------


def age_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_filter(raw_applications(spark, data_dir), "age", 18, 100)


AGE_RANGE_FILTER_SQL = "SELECT * FROM loan_applications WHERE age BETWEEN 18 AND 100"


def income_to_loan_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_applications(spark, data_dir)
    return raw.select(*ID_TIMES, ratio("annual_income", "loan_amount", 3).alias("income_to_loan_ratio"))


INCOME_TO_LOAN_RATIO_SQL = """
SELECT applicant_id, submitted_at, ingested_at,
       CASE WHEN loan_amount <> 0 AND NOT isnan(annual_income) AND NOT isnan(loan_amount)
            THEN round_even(annual_income / loan_amount * 1000, 0) / 1000 END AS income_to_loan_ratio
FROM loan_applications
"""


def credit_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_applications(spark, data_dir)
    return raw.select(*ID_TIMES, "credit_score", bucketize("credit_score").alias("credit_score_bucket"))


CREDIT_SCORE_BUCKETS_SQL = """
SELECT applicant_id, submitted_at, ingested_at, credit_score,
       CASE WHEN credit_score > 0 AND credit_score <= 580 THEN 'poor'
            WHEN credit_score > 580 AND credit_score <= 670 THEN 'fair'
            WHEN credit_score > 670 AND credit_score <= 740 THEN 'good'
            WHEN credit_score > 740 AND credit_score <= 850 THEN 'excellent' END AS credit_score_bucket
FROM loan_applications
"""

# Fixed event time of a single-batch load.
BATCH_EVENT_TIME = "2026-07-01 00:00:00"


def stamp_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_rows(spark, data_dir)
    return prepared.select(*ID_TIMES, utc(BATCH_EVENT_TIME).alias("event_timestamp"))


STAMP_EVENT_TIME_SQL = prepared_sql(
    "SELECT applicant_id, submitted_at, ingested_at, "
    "TIMESTAMPTZ '2026-07-01 00:00:00+00' AS event_timestamp FROM prepared"
)


def clip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_applications(spark, data_dir)
    return raw.select(
        *ID_TIMES,
        clip("credit_score", 300, 850).cast("bigint").alias("credit_score_clipped"),
        clip("debt_to_income", 0.0, 0.95).alias("debt_to_income_clipped"),
        clip("annual_income", 15000.0, None).alias("annual_income_clipped"),
    )


CLIP_VALUES_SQL = """
SELECT applicant_id, submitted_at, ingested_at,
       CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 850 THEN 850
            ELSE credit_score END AS credit_score_clipped,
       CASE WHEN isnan(debt_to_income) THEN NULL WHEN debt_to_income < 0 THEN 0.0
            WHEN debt_to_income > 95e-2 THEN 95e-2 ELSE debt_to_income END AS debt_to_income_clipped,
       CASE WHEN isnan(annual_income) THEN NULL WHEN annual_income < 15000 THEN 15000.0
            ELSE annual_income END AS annual_income_clipped
FROM loan_applications
"""


def round_half_even_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_applications(spark, data_dir)
    return raw.select(
        *ID_TIMES,
        round_half_even("annual_income", 0).cast("bigint").alias("income_whole"),
        round_half_even("debt_to_income", 2).alias("debt_to_income_2"),
    )


ROUND_HALF_EVEN_SQL = """
SELECT applicant_id, submitted_at, ingested_at,
       CAST(CASE WHEN NOT isnan(annual_income) THEN round_even(annual_income, 0) END AS BIGINT) AS income_whole,
       CASE WHEN NOT isnan(debt_to_income) THEN round_even(debt_to_income * 100, 0) / 100 END AS debt_to_income_2
FROM loan_applications
"""


def scorecard_score(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_rows(spark, data_dir)
    return prepared.select(*ID_TIMES, weighted_score().alias("score"))


# The default scorecard as SQL (decimal literals written as doubles).
SCORECARD_EXPR_SQL = (
    "45e-2 * (credit_score - 300) / 550 + 25e-2 * (1 - debt_to_income)"
    " + 15e-2 * annual_income / 250000 + 10e-2 * employment_years / 35 - 15e-2 * previous_defaults"
)

SCORECARD_SCORE_SQL = prepared_sql(
    f"SELECT applicant_id, submitted_at, ingested_at, {SCORECARD_EXPR_SQL} AS score FROM prepared"
)

# Planted bias: offset added to the score of one exact group value.
PLANTED_OFFSETS = {"Female": -0.06}


def planted_group_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_rows(spark, data_dir)
    scored = prepared.select(*ID_TIMES, "gender", weighted_score().alias("score"))
    return scored.withColumn("biased_score", group_offset("score", "gender", PLANTED_OFFSETS))


PLANTED_GROUP_OFFSET_SQL = prepared_sql(
    f"SELECT applicant_id, submitted_at, ingested_at, gender, {SCORECARD_EXPR_SQL} AS score, "
    f"{SCORECARD_EXPR_SQL} + CASE WHEN gender = 'Female' THEN -6e-2 ELSE 0.0 END AS biased_score "
    "FROM prepared"
)


# -- aggregates over the prepared rows -------------------------------------------------------------


def approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_rows(spark, data_dir)
    return prepared.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("approved").alias("approved")
    ).withColumn("approval_rate", F.try_divide(F.col("approved"), F.col("rows")).cast("double"))


APPROVAL_RATE_SQL = prepared_sql(
    "SELECT count(*) AS rows, CAST(sum(approved) AS BIGINT) AS approved, "
    "CAST(sum(approved) AS DOUBLE) / NULLIF(count(*), 0) AS approval_rate FROM prepared"
)


def _rate_by(df: DataFrame, *groups: str) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("approved").alias("approved")
    ).withColumn("approval_rate", (F.col("approved") / F.col("rows")).cast("double"))


def approval_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_rows(spark, data_dir).withColumn("gender", normalize_group("gender"))
    return _rate_by(prepared, "gender")


GENDER_SQL = "lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g'))"

APPROVAL_RATE_BY_GENDER_SQL = prepared_sql(
    f"SELECT {GENDER_SQL} AS gender, count(*) AS rows, CAST(sum(approved) AS BIGINT) AS approved, "
    f"CAST(sum(approved) AS DOUBLE) / count(*) AS approval_rate FROM prepared GROUP BY 1"
)


def approval_rate_by_bucket_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate by credit bucket and normalized gender, over prepared rows with a bucket."""
    prepared = (prepared_rows(spark, data_dir)
                .where(F.col("credit_score_bucket").isNotNull())
                .withColumn("gender", normalize_group("gender")))
    return _rate_by(prepared, "credit_score_bucket", "gender")


APPROVAL_RATE_BY_BUCKET_AND_GENDER_SQL = prepared_sql(
    f"SELECT credit_score_bucket, {GENDER_SQL} AS gender, count(*) AS rows, "
    "CAST(sum(approved) AS BIGINT) AS approved, CAST(sum(approved) AS DOUBLE) / count(*) AS approval_rate "
    "FROM prepared WHERE credit_score_bucket IS NOT NULL GROUP BY 1, 2"
)


def _bucket_rows(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("credit_score_bucket").agg(F.count(F.lit(1)).alias("rows"))


def bucket_codes_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code buckets 0..k-1 by the sorted order of the observed values, as a fitted encoder does."""
    counts = _bucket_rows(prepared_rows(spark, data_dir)).where(F.col("credit_score_bucket").isNotNull())
    # one row per distinct bucket value
    code = (F.row_number().over(Window.orderBy("credit_score_bucket")) - 1).cast("bigint")
    return counts.select("credit_score_bucket", code.alias("code"), "rows")


BUCKET_CODES_FITTED_SQL = prepared_sql(
    "SELECT credit_score_bucket, row_number() OVER (ORDER BY credit_score_bucket) - 1 AS code, "
    "count(*) AS rows FROM prepared WHERE credit_score_bucket IS NOT NULL GROUP BY 1"
)


def bucket_codes_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code buckets by credit quality, as the serving encoder does; unknown values fail."""
    counts = _bucket_rows(prepared_rows(spark, data_dir))
    return counts.select("credit_score_bucket",
                         ordinal_code("credit_score_bucket", BUCKET_LABELS).alias("code"), "rows")


BUCKET_CODES_FIXED_SQL = prepared_sql(
    "SELECT credit_score_bucket, CASE credit_score_bucket WHEN 'poor' THEN 0 WHEN 'fair' THEN 1 "
    "WHEN 'good' THEN 2 WHEN 'excellent' THEN 3 END AS code, count(*) AS rows "
    "FROM prepared GROUP BY 1"
)


def bucket_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = bucket_codes_fitted(spark, data_dir).withColumnRenamed("code", "fitted_code")
    fixed = bucket_codes_fixed(spark, data_dir).select(
        "credit_score_bucket", F.col("code").alias("fixed_code"))
    out = fitted.join(fixed, "credit_score_bucket")
    return out.select("credit_score_bucket", "fitted_code", "fixed_code", "rows",
                      (F.col("fitted_code") != F.col("fixed_code")).alias("differs"))


BUCKET_CODE_MISMATCH_SQL = prepared_sql(
    "SELECT credit_score_bucket, fitted_code, fixed_code, rows, fitted_code <> fixed_code AS differs "
    "FROM (SELECT credit_score_bucket, row_number() OVER (ORDER BY credit_score_bucket) - 1 AS fitted_code, "
    "CASE credit_score_bucket WHEN 'poor' THEN 0 WHEN 'fair' THEN 1 WHEN 'good' THEN 2 "
    "WHEN 'excellent' THEN 3 END AS fixed_code, count(*) AS rows "
    "FROM prepared WHERE credit_score_bucket IS NOT NULL GROUP BY 1)"
)


# -- feature view and time ranges ------------------------------------------------------------------


def feature_view_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_view_scan(prepared_rows(spark, data_dir))


FEATURE_VIEW_SCAN_SQL = prepared_sql(
    "SELECT applicant_id, event_timestamp, annual_income, credit_score, loan_amount, employment_years, "
    "debt_to_income, previous_defaults, income_to_loan_ratio, credit_score_bucket, age, gender FROM prepared"
)

LOOKBACK_END = "2026-04-01 00:00:00"


def lookback_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = lookback_filter(prepared_rows(spark, data_dir), LOOKBACK_END, 3650)
    return rows.select("applicant_id", "event_timestamp", "ingested_at", *VIEW_FIELDS, "approved")


LOOKBACK_FILTER_SQL = prepared_sql(
    "SELECT applicant_id, event_timestamp, ingested_at, annual_income, credit_score, loan_amount, "
    "employment_years, debt_to_income, previous_defaults, income_to_loan_ratio, credit_score_bucket, "
    "age, gender, approved FROM prepared WHERE event_timestamp BETWEEN "
    "TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 3650 DAY AND TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)

