"""Drift jobs: a reference period against a current period, months, versions and a stress test."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import normalize_group
from ..operators import drift
from ..operators.sampling import sample_exact
from ..schema import MONITORED_COLUMNS
from ..session import run_folder, utc
from .applications import prepared_sql
from .common import online_snapshot, prepared_rows
from .requests import distinct_decisions
from .sampling import SAMPLE_SEED, SAMPLE_SIZE, shift_frame

REFERENCE_PERIOD = ("2025-01-01 00:00:00", "2026-01-01 00:00:00")
CURRENT_PERIOD = ("2026-04-01 00:00:00", "2026-07-01 00:00:00")
CATEGORICAL_COLUMNS = ["previous_defaults", "credit_score_bucket", "gender"]
CHI_SQUARE_COLUMNS = ["previous_defaults", "credit_score_bucket"]


def _period(df: DataFrame, period: tuple[str, str]) -> DataFrame:
    return df.where((F.col("submitted_at") >= utc(period[0])) & (F.col("submitted_at") < utc(period[1])))


def reference_and_current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepared = prepared_rows(spark, data_dir).withColumn("gender", normalize_group("gender"))
    return _period(prepared, REFERENCE_PERIOD), _period(prepared, CURRENT_PERIOD)


def numeric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = reference_and_current(spark, data_dir)
    return drift.value_counts(ref, cur, MONITORED_COLUMNS)


def categorical_counts(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    ref, cur = reference_and_current(spark, data_dir)
    return drift.value_counts(ref, cur, cols, categorical=True)


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.wasserstein(numeric_counts(spark, data_dir))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.kolmogorov_smirnov(numeric_counts(spark, data_dir))


def jensen_shannon_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.jensen_shannon(categorical_counts(spark, data_dir, CATEGORICAL_COLUMNS))


def chi_square_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.chi_square(categorical_counts(spark, data_dir, CHI_SQUARE_COLUMNS))


def proportion_z_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = reference_and_current(spark, data_dir)
    counts = drift.value_counts(ref, cur, ["approved"])
    return drift.proportion_z(counts, positive=1).select(
        "column", "p_ref", "p_cur", "z", "p_value", "drifted")


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.column_drift(drift.materialize(numeric_counts(spark, data_dir)))


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.histograms(numeric_counts(spark, data_dir), bins=10)


# Months of the current year judged against the previous year.
MONTHS = [f"2026-{m:02d}-01 00:00:00" for m in range(1, 7)]
MONTHLY_REFERENCE = ("2025-01-01 00:00:00", "2026-01-01 00:00:00")


def monthly_dataset_drift(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each month of 2026 against all of 2025, with the column rules of ``column_drift``.

    The reference is counted once and its count table is repeated per month, so the reference
    rows are scanned and shuffled once whatever the number of months.
    """
    prepared = prepared_rows(spark, data_dir)
    months = spark.createDataFrame([(m,) for m in MONTHS], "m string").select(
        F.to_timestamp("m").alias("month"))
    ref_counts = drift.side_counts(_period(prepared, MONTHLY_REFERENCE), MONITORED_COLUMNS)
    ref_counts = ref_counts.crossJoin(F.broadcast(months))
    cur = prepared.withColumn("month", F.date_trunc("month", "submitted_at")).where(
        (F.col("submitted_at") >= utc(MONTHS[0])) & (F.col("submitted_at") < utc("2026-07-01 00:00:00")))
    cur_counts = drift.side_counts(cur, MONITORED_COLUMNS, groups=["month"])
    counts = drift.materialize(drift.merge_counts(ref_counts, cur_counts, ["month"]))
    present = cur.select("month").distinct()
    report = drift.column_drift(counts, ["month"]).join(present, "month")
    verdicts = drift.dataset_drift(report, ["month"], columns=len(MONITORED_COLUMNS))
    path = posixpath.join(run_folder(spark, "monthly_dataset_drift", work_dir), "verdicts")
    verdicts.write.parquet(path)
    return spark.read.parquet(path)


def score_drift_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model version's served probabilities against the previous version's."""
    decisions = distinct_decisions(spark, data_dir, ["model_version", "approval_probability"]).where(
        F.col("approval_probability").isNotNull())
    versions = decisions.groupBy("model_version").agg(F.count(F.lit(1)).alias("rows"))
    # one row per version: a small table
    order = Window.orderBy(F.col("model_version").cast("bigint"))
    pairs = versions.select(F.col("model_version").alias("version"), "rows",
                            F.lag("model_version").over(order).alias("previous_version"))
    pairs = pairs.where(F.col("previous_version").isNotNull())
    cur = decisions.join(F.broadcast(pairs.select("version").withColumnRenamed("version", "model_version")),
                         "model_version").withColumnRenamed("model_version", "version")
    ref = decisions.join(F.broadcast(pairs.select("version", F.col("previous_version").alias("model_version"))),
                         "model_version").drop("model_version")
    counts = drift.merge_counts(drift.side_counts(ref, ["approval_probability"], ["version"]),
                                drift.side_counts(cur, ["approval_probability"], ["version"]), ["version"])
    w = drift.wasserstein(counts, ["version"])
    return pairs.join(w, "version").select("version", "previous_version", "rows", "wasserstein", "score",
                                           "drifted")


def monitor_drift(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """A shifted sample of current applicants against the snapshot, per column and overall."""
    snap = online_snapshot(spark, data_dir)
    current = shift_frame(sample_exact(snap, "applicant_id", SAMPLE_SIZE, SAMPLE_SEED))
    counts = drift.materialize(drift.value_counts(snap, current, MONITORED_COLUMNS))
    report = drift.column_drift(counts)
    summary = drift.dataset_drift(report, columns=len(MONITORED_COLUMNS))
    out = report.crossJoin(F.broadcast(summary))
    path = posixpath.join(run_folder(spark, "monitor_drift", work_dir), "report")
    out.write.parquet(path)
    return spark.read.parquet(path)


# -- reference SQL ---------------------------------------------------------------------------------

_MONITORED_SQL = ", ".join(MONITORED_COLUMNS)


def _sides_sql() -> str:
    def side(name: str, period: tuple[str, str]) -> str:
        return (f"SELECT '{name}' AS side, col, CAST(v AS DOUBLE) AS v FROM ("
                f"SELECT {_MONITORED_SQL} FROM prepared WHERE submitted_at >= TIMESTAMPTZ '{period[0]}+00' "
                f"AND submitted_at < TIMESTAMPTZ '{period[1]}+00') "
                f"UNPIVOT (v FOR col IN ({_MONITORED_SQL}))")

    return prepared_sql(
        f", sides AS (SELECT * FROM ({side('ref', REFERENCE_PERIOD)} UNION ALL {side('cur', CURRENT_PERIOD)}) "
        "WHERE v IS NOT NULL AND isfinite(v)), "
        "counts AS (SELECT col, v, count(*) FILTER (WHERE side = 'ref') AS n_ref, "
        "count(*) FILTER (WHERE side = 'cur') AS n_cur FROM sides GROUP BY col, v), "
        "cdf AS (SELECT col, v, lead(v) OVER (PARTITION BY col ORDER BY v) AS nv, "
        "sum(n_ref) OVER (PARTITION BY col ORDER BY v) / sum(n_ref) OVER (PARTITION BY col) AS f_ref, "
        "sum(n_cur) OVER (PARTITION BY col ORDER BY v) / sum(n_cur) OVER (PARTITION BY col) AS f_cur, "
        "sum(n_ref) OVER (PARTITION BY col) AS tot_ref, sum(n_cur) OVER (PARTITION BY col) AS tot_cur "
        "FROM counts)\n")


WASSERSTEIN_DRIFT_SQL = _sides_sql() + (
    "SELECT col AS \"column\", w AS wasserstein, w / greatest(coalesce(sd, 0), 1e-3) AS score, "
    "w / greatest(coalesce(sd, 0), 1e-3) >= 1e-1 AS drifted FROM ("
    "SELECT col, coalesce(sum(abs(f_ref - f_cur) * (nv - v)) FILTER (WHERE nv IS NOT NULL), 0) AS w "
    "FROM cdf GROUP BY col) JOIN (SELECT col, stddev_pop(v) AS sd FROM sides WHERE side = 'ref' GROUP BY col) "
    "USING (col)")

KS_DRIFT_SQL = _sides_sql() + (
    ", stat AS (SELECT col, CAST(max(tot_ref) AS BIGINT) AS n_ref, CAST(max(tot_cur) AS BIGINT) AS n_cur, "
    "max(abs(f_ref - f_cur)) AS statistic FROM cdf GROUP BY col), "
    "lam AS (SELECT *, statistic * sqrt(n_ref * n_cur / (n_ref + n_cur)) AS l FROM stat), "
    "p AS (SELECT col, CASE WHEN l <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0, "
    "2 * sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * l * l)))) END AS p_value "
    "FROM lam, range(1, 5001) t(k) GROUP BY col, l) "
    "SELECT col AS \"column\", n_ref, n_cur, statistic, p_value, p_value <= 5e-2 AS drifted "
    "FROM stat JOIN p USING (col)")

DRIFT_HISTOGRAMS_SQL = _sides_sql() + (
    ", b AS (SELECT col, min(v) AS lo, max(v) AS hi, count(*) FILTER (WHERE side = 'ref') AS tr, "
    "count(*) FILTER (WHERE side = 'cur') AS tc FROM sides GROUP BY col), "
    "binned AS (SELECT s.col, CASE WHEN hi > lo THEN least(greatest(CAST(floor(10 * (v - lo) / (hi - lo)) AS BIGINT), 0), 9) "
    "ELSE 0 END AS bin, count(*) FILTER (WHERE side = 'ref') AS rc, count(*) FILTER (WHERE side = 'cur') AS cc "
    "FROM sides s JOIN b USING (col) GROUP BY ALL) "
    "SELECT b.col AS \"column\", g.bin, lo + g.bin * (hi - lo) / 10 AS lower, lo + (g.bin + 1) * (hi - lo) / 10 AS upper, "
    "coalesce(rc, 0) AS ref_count, coalesce(cc, 0) AS cur_count, coalesce(rc, 0) / tr AS ref_share, "
    "coalesce(cc, 0) / tc AS cur_share FROM b CROSS JOIN range(0, 10) g(bin) "
    "LEFT JOIN binned ON binned.col = b.col AND binned.bin = g.bin")

_CAT_SQL = ("CAST(previous_defaults AS VARCHAR) AS previous_defaults, credit_score_bucket, "
            "lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS gender")


def _js_sql() -> str:
    def side(name: str, period: tuple[str, str]) -> str:
        return (f"SELECT '{name}' AS side, col, v FROM (SELECT {_CAT_SQL} FROM prepared "
                f"WHERE submitted_at >= TIMESTAMPTZ '{period[0]}+00' AND submitted_at < TIMESTAMPTZ '{period[1]}+00') "
                "UNPIVOT (v FOR col IN (previous_defaults, credit_score_bucket, gender))")

    return prepared_sql(
        f", sides AS ({side('ref', REFERENCE_PERIOD)} UNION ALL {side('cur', CURRENT_PERIOD)}), "
        "shares AS (SELECT col, v, count(*) FILTER (WHERE side = 'ref') / sum(count(*) FILTER (WHERE side = 'ref')) "
        "OVER (PARTITION BY col) AS p, count(*) FILTER (WHERE side = 'cur') / sum(count(*) FILTER "
        "(WHERE side = 'cur')) OVER (PARTITION BY col) AS q FROM sides GROUP BY col, v) "
        "SELECT col AS \"column\", sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END "
        "+ CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END), 0) / 2) AS js, "
        "sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END "
        "+ CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END), 0) / 2) >= 1e-1 AS drifted "
        "FROM shares GROUP BY col")


JENSEN_SHANNON_DRIFT_SQL = _js_sql()

SCORE_DRIFT_BY_VERSION_SQL = """
WITH d AS (SELECT DISTINCT decision_id, model_version, approval_probability AS v FROM decision_log
           WHERE approval_probability IS NOT NULL),
vs AS (SELECT model_version AS version, count(*) AS rows,
              lag(model_version) OVER (ORDER BY CAST(model_version AS BIGINT)) AS previous_version
       FROM d GROUP BY model_version),
pairs AS (SELECT * FROM vs WHERE previous_version IS NOT NULL),
sides AS (SELECT p.version, 'cur' AS side, d.v FROM pairs p JOIN d ON d.model_version = p.version
          UNION ALL SELECT p.version, 'ref', d.v FROM pairs p JOIN d ON d.model_version = p.previous_version),
counts AS (SELECT version, v, count(*) FILTER (WHERE side = 'ref') AS n_ref,
                  count(*) FILTER (WHERE side = 'cur') AS n_cur FROM sides GROUP BY version, v),
cdf AS (SELECT version, v, lead(v) OVER (PARTITION BY version ORDER BY v) AS nv,
               sum(n_ref) OVER (PARTITION BY version ORDER BY v) / sum(n_ref) OVER (PARTITION BY version) AS f_ref,
               sum(n_cur) OVER (PARTITION BY version ORDER BY v) / sum(n_cur) OVER (PARTITION BY version) AS f_cur
        FROM counts),
w AS (SELECT version, coalesce(sum(abs(f_ref - f_cur) * (nv - v)) FILTER (WHERE nv IS NOT NULL), 0) AS w
      FROM cdf GROUP BY version),
sd AS (SELECT version, stddev_pop(v) AS sd FROM sides WHERE side = 'ref' GROUP BY version)
SELECT p.version, p.previous_version, p.rows, w.w AS wasserstein, w.w / greatest(coalesce(sd.sd, 0), 1e-3) AS score,
       w.w / greatest(coalesce(sd.sd, 0), 1e-3) >= 1e-1 AS drifted
FROM pairs p JOIN w USING (version) JOIN sd USING (version)
"""
