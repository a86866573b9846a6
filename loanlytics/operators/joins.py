"""Key lookups against a snapshot and the point-in-time (as-of) join.

Lookups are plain equi-joins; Catalyst and adaptive execution pick broadcast or sort-merge from the
measured snapshot size, and adaptive skew handling splits a hot request key.

The as-of join never compares rows pairwise. Entity rows and feature rows are unioned and ordered
by time per key, and each entity row takes the newest feature struct at or before it. To keep a key
holding a third of all rows from landing in one task, the timeline is cut into time buckets, finer
for keys with many rows: each (key, bucket) is ordered on its own, and an entity whose bucket has
no earlier feature row takes the newest feature of the earlier buckets, found on a table with one
row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import APPLICANT_VIEW, FeatureView

DAY_MICROS = 86_400_000_000


def lookup_features(requests: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                    features: Sequence[str], found: str = "found") -> DataFrame:
    """One row per request row with the snapshot's features, NULL features for unknown keys.

    ``found`` tells a key match apart from a matched row whose features are NULL.
    """
    right = snapshot.select(*keys, *features).withColumn(found, F.lit(True))
    out = requests.join(right, list(keys), "left")
    return out.withColumn(found, F.coalesce(F.col(found), F.lit(False)))


def missing_entities(requests: DataFrame, snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Requests whose key has no snapshot row."""
    return requests.join(snapshot.select(*keys), list(keys), "left_anti")


def point_in_time_join(
    entities: DataFrame,
    entity_time: str,
    features: DataFrame,
    view: FeatureView = APPLICANT_VIEW,
    ttl_days: int | None = None,
    feature_time_alias: str = "feature_timestamp",
    bucket_days: int = 30,
    hot_key_rows: int = 1_000_000,
    min_bucket_micros: int = 60_000_000,
) -> DataFrame:
    """For each entity row, the newest feature row with ``time - ttl <= event time <= time``.

    At equal event times the later ``ingested_at`` wins and features sort before entity rows, so
    a feature stamped exactly at the entity time matches. Fields travel as one struct, so a NULL
    field is never filled from an older row. Every entity row appears once, repeats included.

    Time buckets are ``bucket_days`` wide; a key with more than ``hot_key_rows`` rows gets
    proportionally narrower buckets (down to ``min_bucket_micros``), so its rows spread over
    many tasks.
    """
    keys = list(view.keys)
    ts = view.timestamp
    ttl = view.ttl_days if ttl_days is None else ttl_days
    fields = view.field_names
    bucket_micros = bucket_days * DAY_MICROS

    feat_struct = F.struct(F.col(ts).alias("ts"), F.col("ingested_at").alias("ing"),
                           *[F.col(f) for f in fields])
    feats = features.select(
        *keys,
        F.col(ts).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("ingested_at").alias("_ing"),
        feat_struct.alias("_feat"),
    )
    ent_cols = [c for c in entities.columns]
    ents = entities.select(
        *keys,
        F.col(entity_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_ing"),
        F.lit(None).cast(feats.schema["_feat"].dataType).alias("_feat"),
        F.struct(*[F.col(c) for c in ent_cols]).alias("_ent"),
    )
    both = feats.withColumn("_ent", F.lit(None).cast(ents.schema["_ent"].dataType)).unionByName(ents)

    # hot keys: narrower time buckets in proportion to their row count
    counts = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > hot_key_rows).select(
        *keys,
        F.greatest(F.lit(min_bucket_micros),
                   F.floor(F.lit(float(bucket_micros)) * F.lit(float(hot_key_rows)) / F.col("_n")))
        .cast("bigint").alias("_width"))
    both = both.join(hot, keys, "left").withColumn(
        "_width", F.coalesce(F.col("_width"), F.lit(bucket_micros).cast("bigint")))
    both = both.withColumn("_bucket", F.floor(F.unix_micros("_t") / F.col("_width")))

    # newest feature at or before each entity row, within its own (key, bucket); rows tied on
    # event and ingestion time resolve by their values, as the carry-in's max does
    w = (Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind", "_ing", "_feat")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (both.withColumn("_in", F.last("_feat", ignorenulls=True).over(w))
             .where(F.col("_kind") == 1))

    # newest feature of all earlier buckets, per (key, bucket) holding entity rows; the entity
    # marker sorts before its own bucket's features so that only earlier buckets are seen
    per_bucket = both.where(F.col("_kind") == 0).groupBy(*keys, "_bucket").agg(
        F.max(F.struct("_t", "_ing", "_feat")).alias("_last")
    ).select(*keys, "_bucket", F.col("_last._feat").alias("_last"))
    ent_buckets = local.select(*keys, "_bucket").distinct().withColumn(
        "_last", F.lit(None).cast(per_bucket.schema["_last"].dataType))
    wb = (Window.partitionBy(*keys).orderBy("_bucket", F.col("_last").isNotNull())
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = (per_bucket.unionByName(ent_buckets)
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(wb))
             .where(F.col("_last").isNull())
             .select(*keys, "_bucket", "_carry"))

    joined = local.join(carry, [*keys, "_bucket"], "left")
    feat = F.coalesce(F.col("_in"), F.col("_carry"))
    start = F.col("_t") - F.make_dt_interval(F.lit(ttl))
    fresh = F.when(feat.getField("ts") >= start, feat)
    out = joined.withColumn("_match", fresh)
    return out.select(
        *[F.col(f"_ent.{c}").alias(c) for c in ent_cols],
        F.col("_match.ts").alias(feature_time_alias),
        *[F.col(f"_match.{f}").alias(f) for f in fields],
    )
