"""Latest value per entity: full and incremental snapshots of a feature table.

The newest row per key is an aggregate, ``max`` of a struct whose leading fields are the event
time and the ingestion time, so it runs as a partial aggregation on each partition before the
shuffle. A key holding a third of all rows is reduced map-side to one row per partition, and no
task ever sees a whole key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import APPLICANT_VIEW, FeatureView
from ..session import utc, utc_datetime
from .features import lookback_filter

ORDER_COLUMNS = ("event_timestamp", "ingested_at")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER_COLUMNS,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order``; later columns break remaining ties.

    Exact repeats collapse. Rows that tie on every ``order`` column but differ elsewhere resolve
    deterministically by the remaining values.
    """
    keys = list(keys)
    rest = [c for c in (keep if keep is not None else df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]]))


def snapshot_columns(view: FeatureView = APPLICANT_VIEW) -> list[str]:
    return [*view.keys, view.timestamp, *view.field_names]


def latest_snapshot(prepared: DataFrame, end: str | dt.datetime, days: int = 3650,
                    view: FeatureView = APPLICANT_VIEW, keep_label: bool = False) -> DataFrame:
    """Newest row per entity with event time in ``[end - days, end]``.

    The result keeps ``ingested_at`` so that a later incremental run can order against it.
    """
    cols = [view.timestamp, "ingested_at", *view.field_names] + (["approved"] if keep_label else [])
    rows = lookback_filter(prepared, end, days, view.timestamp)
    return latest_per_key(rows, view.keys, (view.timestamp, "ingested_at"), keep=cols)


def snapshots_as_of(prepared: DataFrame, dates: Sequence[str | dt.datetime], days: int = 3650,
                    view: FeatureView = APPLICANT_VIEW) -> DataFrame:
    """The newest row per entity at each date, as the rows loaded by then gave it.

    A row counts from the first date by which it had both happened and been loaded. So each entity
    is reduced to one row per date at which something new came in, before any row is repeated for
    the later dates at which it still was the newest.
    """
    keys = list(view.keys)
    order = sorted({utc_datetime(d) for d in dates})
    instants = F.array(*[utc(d) for d in order])
    known = F.greatest(view.timestamp, "ingested_at")
    rows = prepared.where(F.col(view.timestamp).isNotNull() & F.col("ingested_at").isNotNull()).select(
        *keys, F.size(F.filter(instants, lambda d: d < known)).alias("_from"),
        F.struct(view.timestamp, "ingested_at", *view.field_names).alias("_row"))
    changes = rows.where(F.col("_from") < len(order)).groupBy(*keys, "_from").agg(F.max("_row").alias("_row"))
    by_date = Window.partitionBy(*keys).orderBy("_from")
    until = F.coalesce(F.lead("_from").over(by_date), F.lit(len(order)))
    newest = changes.select(*keys, "_from", until.alias("_until"), F.max("_row").over(by_date).alias("_row"))
    out = newest.select(F.explode(F.slice(instants, F.col("_from") + 1, F.col("_until") - F.col("_from"))).alias("as_of"),
                        *keys, *[F.col(f"_row.{c}").alias(c) for c in [view.timestamp, *view.field_names]])
    return out.where(F.col(view.timestamp) >= F.col("as_of") - F.make_dt_interval(F.lit(days)))


def incremental_snapshot(snapshot: DataFrame, prepared: DataFrame, since: str | dt.datetime,
                         end: str | dt.datetime, days: int = 3650,
                         view: FeatureView = APPLICANT_VIEW) -> DataFrame:
    """Upsert rows ingested in ``(since, end]`` into an existing snapshot.

    Per key the later event time wins, then the later ingestion; keys absent from the slice keep
    their row; rows older than ``end - days`` fall out. The existing snapshot must carry
    ``ingested_at``.
    """
    cols = [*view.keys, view.timestamp, "ingested_at", *view.field_names]
    end_col = utc(end)
    slice_rows = prepared.where(
        (F.col("ingested_at") > utc(since)) & (F.col("ingested_at") <= end_col)
        & (F.col(view.timestamp) <= end_col)
    ).select(*cols)
    merged = latest_per_key(snapshot.select(*cols).unionByName(slice_rows), view.keys,
                            (view.timestamp, "ingested_at"))
    floor = end_col - F.make_dt_interval(F.lit(days))
    return merged.where(F.col(view.timestamp) >= floor)
