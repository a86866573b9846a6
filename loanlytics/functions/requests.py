"""Request bodies in, JSON responses out.

A body is valid when, after trimming surrounding white space, it is one JSON object with a member
named exactly ``applicant_id`` whose value is an integer, a number with zero fraction, or an
optionally signed string of decimal digits, within the signed 64-bit range. Parsing uses Spark's
strict variant parser, so truncated text and trailing garbage are rejected.

The parse runs in stages (document, member, member type and text, id), each a projection of the
previous one. Catalyst does not inline a costly expression into several uses, so every body is
parsed once per row even though the id, the status and the rejection reason all depend on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Reasons a body is rejected, in the order they are tested.
REJECT_REASONS = ("null_body", "not_json", "not_object", "missing_id", "bad_id")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_STAGE = ["_parsed", "_doc", "_member", "_doc_kind", "_kind", "_text"]


def allow_repeated_members(spark: SparkSession) -> None:
    """Members other than the id are ignored, repeated ones too; of a repeated id the last counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integral_id(kind: Column, text: Column) -> Column:
    """The id as bigint from the member's type and text; NULL unless it is an exact integer."""
    real = text.try_cast("double")
    integral = (
        F.when(kind.isin(*_INTEGER_TYPES), text)
        .when(kind.startswith("DECIMAL") & text.rlike(r"^-?[0-9]+(\.0*)?\z"), F.substring_index(text, ".", 1))
        .when(kind.isin("DOUBLE", "FLOAT") & (real == F.floor(real)), real.try_cast("decimal(38,0)").cast("string"))
        .when((kind == "STRING") & text.rlike(r"^[+-]?[0-9]+\z"), text)
    )
    return integral.try_cast("bigint")


def _parsed(body: Column, mark: str) -> Column:
    """An array of the body's value and ``mark``, if the body is exactly one JSON value.

    The parser stops after the first value, so a second value or text after the first one shows in
    the place where the mark should be.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{mark}"]')))


def _document(parsed: Column, mark: str) -> Column:
    single = F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(F.lit(mark)) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(single, F.try_variant_get(parsed, "$[0]", "variant"))


def _with_parse(df: DataFrame, body: str) -> DataFrame:
    allow_repeated_members(df.sparkSession)
    mark = uuid.uuid4().hex
    staged = df.withColumn("_parsed", _parsed(F.col(body), mark)).withColumn("_doc", _document(F.col("_parsed"), mark))
    staged = staged.withColumns({
        "_member": F.try_variant_get("_doc", "$.applicant_id", "variant"),
        "_doc_kind": F.schema_of_variant("_doc"),
    })
    staged = staged.withColumns({
        "_kind": F.schema_of_variant("_member"),
        "_text": F.try_variant_get("_member", "$", "string"),
    })
    return staged.withColumn("applicant_id", _integral_id(F.col("_kind"), F.col("_text")))


def _reason(body: str) -> Column:
    return (
        F.when(F.col(body).isNull(), F.lit("null_body"))
        .when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(~F.col("_doc_kind").startswith("OBJECT"), F.lit("not_object"))
        .when(F.col("_member").isNull(), F.lit("missing_id"))
        .when(F.col("applicant_id").isNull(), F.lit("bad_id"))
    )


def parse_requests(requests: DataFrame, body: str = "body", reason: bool = False) -> DataFrame:
    """Add ``applicant_id`` (NULL when invalid) and ``status`` ('ok' or 'invalid').

    With ``reason``, also add the first rejection reason that applies (NULL for a valid body).
    """
    parsed = _with_parse(requests, body)
    status = F.when(F.col("applicant_id").isNotNull(), F.lit("ok")).otherwise(F.lit("invalid"))
    parsed = parsed.withColumn("status", status)
    if reason:
        parsed = parsed.withColumn("reason", _reason(body))
    return parsed.drop(*_STAGE)


def applicant_id_from_body(body: str | Column) -> Column:
    """The requested applicant id as one column expression, NULL for an invalid body.

    Prefer ``parse_requests`` on a DataFrame: it parses each body once for id and status, and accepts
    bodies with repeated members (see ``allow_repeated_members``).
    """
    mark = uuid.uuid4().hex
    doc = _document(_parsed(_col(body), mark), mark)
    member = F.try_variant_get(doc, "$.applicant_id", "variant")
    return _integral_id(F.schema_of_variant(member), F.try_variant_get(member, "$", "string"))


def format_responses(df: DataFrame, key: str = "decision_id") -> DataFrame:
    """Serialize applicant id, decision, probability and model version as a JSON object."""
    payload = F.struct(
        F.col("applicant_id"),
        F.col("approved"),
        F.col("approval_probability"),
        F.col("model_version"),
    )
    return df.select(key, F.to_json(payload, {"ignoreNullFields": "false"}).alias("response"))
