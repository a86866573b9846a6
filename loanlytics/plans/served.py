"""Checks of the scoring service's own log: did it use the right model and the right features?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import point_in_time_join
from ..operators.rules import rule_scores
from ..schema import MODEL_FEATURES
from ..session import use_utc
from ..sources.tables import read_table
from .common import prepared_rows
from .store import TTL_DAYS, pit_sql

# Logged probabilities have four places, so honest ones differ from the score by at most half of this.
SCORE_TOLERANCE = 0.0001
FEATURE_TOLERANCE = 0.000001


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged score; repeats of a log row are identical."""
    use_utc(spark)
    return read_table(spark, data_dir, "served_scores").dropDuplicates(["score_id"])


def served_vs_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, how many logged probabilities its registered model doesn't reproduce."""
    logged = distinct_scores(spark, data_dir).where(F.col("approval_probability").isNotNull())
    scored = rule_scores(logged, read_table(spark, data_dir, "model_rules"))
    scored = scored.select("version", F.abs(F.col("score") - F.col("approval_probability")).alias("gap"))
    return scored.groupBy("version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("gap").alias("compared"),
        F.count_if(F.col("gap") > SCORE_TOLERANCE).alias("differing"),
        F.max("gap").alias("largest_difference"),
    )


# The features of a row as numbers, in the order of the names; a missing one is infinite.
_FEATURE_NUMBERS_SQL = ", ".join(
    "coalesce(CAST(list_position(['poor', 'fair', 'good', 'excellent'], credit_score_bucket) AS DOUBLE) - 1, 'infinity')"
    if f == "credit_score_bucket" else
    f"CASE WHEN {f} IS NULL OR isnan(CAST({f} AS DOUBLE)) THEN 'infinity'::DOUBLE ELSE {f} END"
    for f in MODEL_FEATURES)
_FEATURE_NAMES_SQL = ", ".join(f"'{f}'" for f in MODEL_FEATURES)


def rule_scores_sql(rows: str, key: str) -> str:
    """``key``, version and score of the rows that a query returns, for versions with rules."""
    return f"""
SELECT {key}, version, 1 / (1 + exp(-sum(CASE WHEN fired THEN value ELSE 0 END))) AS score FROM (
    SELECT r.{key}, r.version, m.value, len(list_filter(m.conditions, lambda c:
        coalesce(r.x[list_position([{_FEATURE_NAMES_SQL}], c.feature)] <= c.above, false)
        OR coalesce(r.x[list_position([{_FEATURE_NAMES_SQL}], c.feature)] > c.at_most, false))) = 0 AS fired
    FROM (SELECT {key}, version, [{_FEATURE_NUMBERS_SQL}] AS x FROM ({rows})) r
    JOIN model_rules m ON m.model_name = 'loan_approval_model' AND m.version = r.version)
GROUP BY {key}, version"""


SERVED_VS_LOGGED_SCORES_SQL = f"""
WITH logged AS (SELECT DISTINCT * FROM served_scores WHERE approval_probability IS NOT NULL),
scores AS ({rule_scores_sql("SELECT * FROM logged", "score_id")})
SELECT l.version, count(*) AS rows, count(s.score) AS compared,
       count(*) FILTER (WHERE abs(s.score - l.approval_probability) > 1e-4) AS differing,
       max(abs(s.score - l.approval_probability)) AS largest_difference
FROM logged l LEFT JOIN scores s USING (score_id) GROUP BY l.version
"""


def _differs(logged: Column, known: Column, text: bool) -> Column:
    """Whether two values differ; missing ones, NaN too, equal each other only."""
    if text:
        return ~logged.eqNullSafe(known)
    logged, known = (F.nanvl(c.cast("double"), F.lit(None).cast("double")) for c in (logged, known))
    far = (logged != known) & (F.abs(logged - known) > FEATURE_TOLERANCE)
    return F.coalesce(far, logged.isNull() != known.isNull())


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how often the served value isn't the one the history gives for that moment."""
    logged = distinct_scores(spark, data_dir).select(
        "score_id", "applicant_id", "served_at", F.struct(*MODEL_FEATURES).alias("logged"))
    both = point_in_time_join(logged, "served_at", prepared_rows(spark, data_dir), ttl_days=TTL_DAYS)
    found = F.col("feature_timestamp").isNotNull()
    differing = [F.count_if(found & _differs(F.col(f"logged.{f}"), F.col(f), f == "credit_score_bucket")).alias(f)
                 for f in MODEL_FEATURES]
    counts = both.agg(F.count_if(found).alias("compared"), F.count_if(~found).alias("unmatched"), *differing)
    per_feature = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("differing"))
                                      for f in MODEL_FEATURES]))
    return counts.select("compared", "unmatched", per_feature.alias("f")).select(
        "f.feature", "compared", "unmatched", "f.differing",
        F.try_divide(F.col("f.differing").cast("double"), F.col("compared")).alias("skew_share"))


def _skew_sql() -> str:
    entities = "SELECT DISTINCT score_id, applicant_id, served_at, " + ", ".join(
        f"{f} AS logged_{f}" for f in MODEL_FEATURES) + " FROM served_scores"
    matched = pit_sql(entities, "served_at", "score_id, " + ", ".join(f"logged_{f}" for f in MODEL_FEATURES))
    parts = []
    for f in MODEL_FEATURES:
        if f == "credit_score_bucket":
            differs = f"logged_{f} IS DISTINCT FROM {f}"
        else:
            a, b = (f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN {c} END" for c in (f"logged_{f}", f))
            differs = f"coalesce(abs({a} - {b}) > 1e-6, ({a} IS NULL) <> ({b} IS NULL))"
        parts.append(f"SELECT '{f}' AS feature, count(feature_timestamp) AS compared, "
                     "count(*) - count(feature_timestamp) AS unmatched, "
                     f"count(*) FILTER (WHERE feature_timestamp IS NOT NULL AND {differs}) AS differing FROM matched")
    return (f"WITH matched AS MATERIALIZED ({matched}) "
            "SELECT *, differing / nullif(compared, 0) AS skew_share FROM (" + " UNION ALL ".join(parts) + ")")


SERVING_FEATURE_SKEW_SQL = _skew_sql()
