"""Jobs that draw, perturb and label the snapshot: noise, stress shifts, quantile labels, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import add_noise, clip, gaussian_noise, weighted_score
from ..operators.ordered import running_sums
from ..operators.sampling import sample_exact, stratified_split
from ..operators.snapshot import latest_snapshot
from ..schema import VIEW_FIELDS
from .applications import SCORECARD_EXPR_SQL, prepared_sql
from .common import LOOKBACK_DAYS, SNAPSHOT_END, online_snapshot, prepared_rows
from .store import VIEW_SQL, snapshot_body

# Seed of the stress-test draws.
SHIFT_SEED = "7"


def seeded_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = online_snapshot(spark, data_dir)
    noisy = add_noise("annual_income", "applicant_id", 2000, f"{SHIFT_SEED}:annual_income")
    return snap.select("applicant_id", "annual_income", noisy.alias("noisy_income"))


def shift_frame(df: DataFrame, key: str = "applicant_id", seed: str = SHIFT_SEED) -> DataFrame:
    """Stress shift: income x0.78 plus noise, floor 15000; credit -45 plus noise in [300, 850];
    debt ratio x1.25 in [0, 0.95]. Other columns, the ratio included, are left as they are."""
    income = clip(F.lit(0.78) * F.col("annual_income")
                  + gaussian_noise(2000, key, f"{seed}:annual_income"), 15000.0, None)
    credit = clip(F.col("credit_score").cast("double") - F.lit(45.0)
                  + gaussian_noise(10, key, f"{seed}:credit_score"), 300.0, 850.0)
    dti = clip(F.lit(1.25) * F.col("debt_to_income"), 0.0, 0.95)
    return df.withColumns({"annual_income": income, "credit_score": credit, "debt_to_income": dti})


def shift_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = online_snapshot(spark, data_dir)
    return shift_frame(snap).select("applicant_id", *VIEW_FIELDS)


# Draws as SQL: u(seed, key) from the md5 of seed ':' key.
def u_sql(seed: str, key: str = "applicant_id") -> str:
    return (f"((CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) + 5e-1)"
            " / 4294967296.0)")


def noise_sql(sd: float, c: str, key: str = "applicant_id") -> str:
    return (f"({sd} * sqrt(-2 * ln({u_sql(f'7:{c}:1', key)})) * cos(2 * pi() * {u_sql(f'7:{c}:2', key)}))")


def _holds_rank(r):
    """The distinct value whose rows cover 0-based rank ``r``: ``cum - n <= r < cum``."""
    return (F.col("_cum_n") - F.col("_n") <= r) & (r < F.col("_cum_n"))


def exact_quantile(values: DataFrame, col: str, q: float) -> DataFrame:
    """One-row frame with the exact linearly interpolated ``q`` quantile of ``col``.

    Reads the two order statistics around position ``q*(n-1)`` from a distributed running count
    over the distinct values, instead of holding every value in one aggregation buffer.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_sums(counts, groups=[], order=[col], sums=["_n"], prefix="_cum")
    total = counts.agg(F.sum("_n").alias("_total"))
    pos = F.lit(float(q)) * (F.col("_total") - 1)
    with_pos = ranked.crossJoin(F.broadcast(total)).withColumns(
        {"_lo": F.floor(pos), "_hi": F.ceil(pos), "_frac": pos - F.floor(pos)})
    picked = with_pos.agg(
        F.max(F.when(_holds_rank(F.col("_lo")), F.col(col))).alias("_v_lo"),
        F.max(F.when(_holds_rank(F.col("_hi")), F.col(col))).alias("_v_hi"),
        F.max("_frac").alias("_frac"),
    )
    return picked.select(
        (F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))).alias("cut"))


LABEL_QUANTILE = 0.42


def _scored_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_snapshot(spark, data_dir).select("applicant_id", weighted_score().alias("score"))


def quantile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_snapshot(spark, data_dir)
    cut = exact_quantile(scored, "score", LABEL_QUANTILE)
    out = scored.crossJoin(F.broadcast(cut))
    return out.select("applicant_id", "score", "cut",
                      (F.col("score") > F.col("cut")).cast("bigint").alias("label"))


def approx_quantile_label(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As ``quantile_label`` with an approximate cut, rank error at most ``1/accuracy`` of n."""
    scored = _scored_snapshot(spark, data_dir)
    cut = scored.agg(F.percentile_approx("score", LABEL_QUANTILE, accuracy).alias("cut"))
    out = scored.crossJoin(F.broadcast(cut))
    return out.select("applicant_id", "score", "cut",
                      (F.col("score") > F.col("cut")).cast("bigint").alias("label"))


def training_rows_from(prepared: DataFrame) -> DataFrame:
    """Latest prepared row per applicant with its label; rows missing a derived feature drop out."""
    latest = latest_snapshot(prepared, SNAPSHOT_END, LOOKBACK_DAYS, keep_label=True)
    return latest.where(F.col("income_to_loan_ratio").isNotNull() & F.col("credit_score_bucket").isNotNull())


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows_from(prepared_rows(spark, data_dir))


SPLIT_SEED = "split:42"
TEST_SHARE = 0.2


def split_rows_from(prepared: DataFrame) -> DataFrame:
    """Training rows with their ``split`` column ('train' or 'test')."""
    return stratified_split(training_rows_from(prepared), "applicant_id", "approved", TEST_SHARE, SPLIT_SEED)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows_from(prepared_rows(spark, data_dir))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("applicant_id", "approved", "split")


SAMPLE_SIZE = 1500
SAMPLE_SEED = "sample:7"


def sample_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = online_snapshot(spark, data_dir)
    return sample_exact(snap, "applicant_id", SAMPLE_SIZE, SAMPLE_SEED).select("applicant_id", *VIEW_FIELDS)


def snapshot_query_sql(body: str) -> str:
    return prepared_sql(f", snap AS ({snapshot_body(SNAPSHOT_END)})\n{body}")


SEEDED_NOISE_SQL = snapshot_query_sql(
    f"SELECT applicant_id, annual_income, annual_income + {noise_sql(2000, 'annual_income')} AS noisy_income "
    "FROM snap")

SHIFT_COLUMNS_SQL = snapshot_query_sql(
    "SELECT applicant_id, "
    f"CASE WHEN x_income < 15000 THEN 15000.0 ELSE x_income END AS annual_income, "
    "CASE WHEN x_credit < 300 THEN 300.0 WHEN x_credit > 850 THEN 850.0 ELSE x_credit END AS credit_score, "
    "loan_amount, employment_years, "
    "CASE WHEN x_dti < 0 THEN 0.0 WHEN x_dti > 95e-2 THEN 95e-2 ELSE x_dti END AS debt_to_income, "
    "previous_defaults, income_to_loan_ratio, credit_score_bucket, age, gender FROM ("
    f"SELECT *, 78e-2 * annual_income + {noise_sql(2000, 'annual_income')} AS x_income, "
    f"CAST(credit_score AS DOUBLE) - 45 + {noise_sql(10, 'credit_score')} AS x_credit, "
    "125e-2 * debt_to_income AS x_dti FROM snap)")

QUANTILE_LABEL_SQL = snapshot_query_sql(
    f", scored AS (SELECT applicant_id, {SCORECARD_EXPR_SQL} AS score FROM snap), "
    "cut AS (SELECT quantile_cont(score, 42e-2) AS cut FROM scored) "
    "SELECT applicant_id, score, cut, CAST(score > cut AS BIGINT) AS label FROM scored, cut"
)


def split_sql(body: str) -> str:
    """A statement over ``split_rows``: the training rows, each with its ``split``."""
    return prepared_sql(
        f""", train AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY event_timestamp DESC, ingested_at DESC,
            {", ".join(c + " DESC NULLS LAST" for c in VIEW_SQL.split(", "))}, approved DESC) AS rn
        FROM prepared WHERE event_timestamp BETWEEN TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 3650 DAY
                                                AND TIMESTAMPTZ '2026-07-01 00:00:00+00')
    WHERE rn = 1 AND income_to_loan_ratio IS NOT NULL AND credit_score_bucket IS NOT NULL),
classes AS (SELECT approved, count(*) AS n_c FROM train GROUP BY approved),
sizes AS (SELECT sum(n_c) AS n, CAST(ceil(2e-1 * sum(n_c)) AS BIGINT) AS t FROM classes),
base AS (SELECT approved, n_c, (t * n_c) // n AS fl, (t * n_c) % n AS rem, t FROM classes, sizes),
quotas AS (
    SELECT approved, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, approved DESC)
                                    <= t - sum(fl) OVER () THEN 1 ELSE 0 END AS quota FROM base),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY approved ORDER BY {u_sql('split:42')}, applicant_id) AS rk
    FROM train),
split_rows AS (
    SELECT r.* EXCLUDE (rk), CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
    FROM ranked r JOIN quotas q USING (approved))
{body}""")


STRATIFIED_SPLIT_SQL = split_sql("SELECT applicant_id, approved, split FROM split_rows")

SAMPLE_EXACT_SQL = snapshot_query_sql(
    f"SELECT applicant_id, {VIEW_SQL} FROM snap ORDER BY {u_sql('sample:7')}, applicant_id LIMIT 1500")

