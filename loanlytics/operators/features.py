"""Cleaning and feature derivation: one narrow stage, no shuffle.

Each output row depends only on its input row, so these operators pipeline into the scan's
whole-stage code generation and scale with the number of input partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import bucketize, missing, ratio
from ..schema import AGE_RANGE, APPLICANT_VIEW, CHECKED_COLUMNS, FeatureView
from ..session import utc


def complete(df: DataFrame, cols: Sequence[str] = CHECKED_COLUMNS) -> Column:
    """True when none of ``cols`` is NULL, or NaN for floating-point columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        floating = isinstance(types[c], (T.DoubleType, T.FloatType))
        cond = cond & ~(missing(c) if floating else F.col(c).isNull())
    return cond


def in_range(c: str, lo: float, hi: float) -> Column:
    """``lo <= c <= hi``; NULL compares as not in range."""
    return F.coalesce(F.col(c).between(lo, hi), F.lit(False))


def drop_incomplete(df: DataFrame, cols: Sequence[str] = CHECKED_COLUMNS) -> DataFrame:
    return df.where(complete(df, cols))


def range_filter(df: DataFrame, c: str = "age", lo: float = AGE_RANGE[0],
                 hi: float = AGE_RANGE[1]) -> DataFrame:
    return df.where(in_range(c, lo, hi))


def derive_features(df: DataFrame) -> DataFrame:
    """Add the income-to-loan ratio, the credit bucket and the event time."""
    return df.withColumns(
        {
            "income_to_loan_ratio": ratio("annual_income", "loan_amount", 3),
            "credit_score_bucket": bucketize("credit_score"),
            "event_timestamp": F.col("submitted_at"),
        }
    )


def prepare_features(raw: DataFrame) -> DataFrame:
    """Clean raw applications and derive features: drop incomplete rows and ages out of range."""
    return derive_features(range_filter(drop_incomplete(raw)))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows ``prepare_features`` drops, with the first reason that applies."""
    ok = complete(raw)
    reason = (F.when(~ok, F.lit("incomplete"))
              .when(~in_range("age", *AGE_RANGE), F.lit("age_out_of_range")))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def stamp_event_time(df: DataFrame, at: str | dt.datetime | None = None) -> DataFrame:
    """Give every row one event time: ``at``, or the job's start time when not given."""
    stamp = utc(at) if at is not None else F.current_timestamp()
    return df.withColumn("event_timestamp", stamp)


# Feature tables are written partitioned by the UTC month of their event time.
EVENT_MONTH = "event_month"


def with_event_month(df: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    return df.withColumn(EVENT_MONTH, F.date_format(F.col(ts), "yyyy-MM"))


def lookback_filter(df: DataFrame, end: str | dt.datetime, days: int,
                    ts: str = "event_timestamp") -> DataFrame:
    """Keep rows with ``end - days <= ts <= end``, both ends included.

    On a feature table partitioned by event month, the same range also selects the partitions
    to read, so older months are never scanned.
    """
    end_col = utc(end)
    start_col = end_col - F.make_dt_interval(F.lit(days))
    cond = F.col(ts).between(start_col, end_col)
    if EVENT_MONTH in df.columns:
        months = F.col(EVENT_MONTH).between(F.date_format(start_col, "yyyy-MM"), F.date_format(end_col, "yyyy-MM"))
        cond = months & cond
    return df.where(cond)


class UnknownFeature(KeyError):
    """A feature reference names a field the view does not declare."""


def feature_view_scan(df: DataFrame, view: FeatureView = APPLICANT_VIEW,
                      refs: Sequence[str] | None = None) -> DataFrame:
    """Expose a feature view: keys, event time and declared fields cast to their types.

    ``refs`` may name fields as ``field`` or ``view:field``; an undeclared field raises.
    """
    declared = dict(view.fields)
    if refs is None:
        names = view.field_names
    else:
        names = []
        for ref in refs:
            owner, _, name = ref.rpartition(":")
            if (owner and owner != view.name) or name not in declared:
                raise UnknownFeature(f"{ref} is not a field of feature view {view.name}")
            names.append(name)
    cols = [F.col(k) for k in view.keys] + [F.col(view.timestamp)]
    cols += [F.col(n).cast(declared[n]).alias(n) for n in names]
    return df.select(*cols)
