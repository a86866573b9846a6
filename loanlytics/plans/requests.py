"""Request and response jobs: parse and validate bodies, quarantine bad ones, format responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.requests import format_responses, parse_requests
from ..session import use_utc
from ..sources.tables import read_table


def parse_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row with its parsed applicant id and status, redeliveries included."""
    use_utc(spark)
    parsed = parse_requests(read_table(spark, data_dir, "score_requests"))
    return parsed.select("request_id", "applicant_id", "status")


# Body parsing in DuckDB's JSON functions, the reference the Spark parser is checked against.
PARSED_REQUESTS_SQL = r"""
parsed AS (
    SELECT r.*,
        CASE
            WHEN body IS NULL THEN 'null_body'
            WHEN NOT coalesce(json_valid(t), false) OR t = '' THEN 'not_json'
            WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
            WHEN json_extract(t, '$."applicant_id"') IS NULL THEN 'missing_id'
            WHEN id_value IS NULL THEN 'bad_id'
        END AS reason,
        id_value AS applicant_id
    FROM (
        SELECT q.*,
            CASE
                WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN
                    CASE json_type(t, '$."applicant_id"')
                        WHEN 'BIGINT' THEN try_cast(id_text AS BIGINT)
                        WHEN 'UBIGINT' THEN try_cast(id_text AS BIGINT)
                        WHEN 'DOUBLE' THEN CASE WHEN regexp_full_match(id_text, '-?[0-9]+(\.0+)?')
                            THEN try_cast(regexp_replace(id_text, '\.0+$', '') AS BIGINT) END
                        WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+')
                            THEN try_cast(id_text AS BIGINT) END
                    END
            END AS id_value
        FROM (
            SELECT s.*, trim(body, E' \t\n\r') AS t,
                   CASE WHEN json_valid(trim(body, E' \t\n\r'))
                        THEN json_extract_string(trim(body, E' \t\n\r'), '$."applicant_id"') END AS id_text
            FROM score_requests s) q) r
)
"""

PARSE_REQUESTS_SQL = (
    "WITH " + PARSED_REQUESTS_SQL
    + "SELECT request_id, applicant_id, CASE WHEN applicant_id IS NULL THEN 'invalid' ELSE 'ok' END AS status "
    "FROM parsed"
)


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id with an invalid body, with the first reason that applies."""
    use_utc(spark)
    # Parse before de-duplicating, keeping bodies only on invalid rows, so the shuffle carries few
    # bodies. The filter comes after the de-duplication, where it cannot be pushed into the parse.
    parsed = parse_requests(read_table(spark, data_dir, "score_requests"), reason=True)
    narrow = parsed.select("request_id", "client_id", "reason",
                           F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"))
    return narrow.dropDuplicates(["request_id"]).where(F.col("reason").isNotNull())


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_requests(spark, data_dir)


REQUEST_QUARANTINE_SQL = (
    "WITH " + PARSED_REQUESTS_SQL
    + "SELECT DISTINCT request_id, client_id, reason, body FROM parsed WHERE reason IS NOT NULL"
)


def distinct_decisions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per decision id, with ``columns`` (default: all).

    Rows that share a decision id are identical copies, so a hash ``distinct`` over the id and
    the wanted columns keeps one of each; only those columns are read, and filters on them still
    reach the scan below the aggregation.
    """
    use_utc(spark)
    log = read_table(spark, data_dir, "decision_log")
    if columns is not None:
        log = log.select("decision_id", *[c for c in columns if c != "decision_id"])
    return log.distinct()


def format_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged decision as the service's JSON response."""
    cols = ["applicant_id", "approved", "approval_probability", "model_version"]
    return format_responses(distinct_decisions(spark, data_dir, cols))


def threshold_decisions(spark: SparkSession, data_dir: str, cut: float = 0.5) -> DataFrame:
    """Recompute decisions from logged probabilities and mark where they disagree."""
    logged = distinct_decisions(spark, data_dir, ["approval_probability", "approved"]).where(
        F.col("approval_probability").isNotNull())
    recomputed = F.col("approval_probability") > F.lit(cut)
    return logged.select(
        "decision_id", "approval_probability", "approved",
        recomputed.alias("decision_from_logged"),
        (recomputed == F.col("approved")).alias("matches"),
    )


THRESHOLD_DECISIONS_SQL = """
SELECT DISTINCT decision_id, approval_probability, approved,
       approval_probability > 5e-1 AS decision_from_logged,
       (approval_probability > 5e-1) = approved AS matches
FROM decision_log WHERE approval_probability IS NOT NULL
"""


# Requests arriving later than this after sending count as delayed.
DELAY_LIMIT_SECONDS = 600


def request_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: distinct requests, how many arrived over ten minutes after sending, the share,
    and the mean and largest delay in seconds. Late arrivals decide how long streaming jobs must
    wait for a day's requests and how stale send-time features can be."""
    use_utc(spark)
    requests = (read_table(spark, data_dir, "score_requests")
                .select("request_id", "client_id", "sent_at", "received_at").dropDuplicates(["request_id"]))
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    seconds = (delay / F.lit(1_000_000.0)).alias("delay")
    out = requests.select("client_id", seconds).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("delay") > DELAY_LIMIT_SECONDS).alias("delayed"),
        F.avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )
    return out.select("client_id", "requests", "delayed",
                      (F.col("delayed") / F.col("requests")).cast("double").alias("delayed_share"),
                      "mean_delay_seconds", "max_delay_seconds")


REQUEST_ARRIVAL_DELAY_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_id,
                  (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM score_requests)
SELECT client_id, count(*) AS requests, count(*) FILTER (WHERE delay > 600) AS delayed,
       CAST(count(*) FILTER (WHERE delay > 600) AS DOUBLE) / count(*) AS delayed_share,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM r GROUP BY client_id
"""
