"""Exact running sums over an ordered column without a single-task window.

A window ordered over a whole group puts that group in one task; for a score column or a class
of a split, the group is the whole table. Instead the ordered values are cut into range buckets,
the running sum is taken per bucket, and each bucket adds the total of all earlier buckets. The
per-bucket totals table has at most ``groups * buckets`` rows, so it is broadcast.

Cut points are approximate quantiles of each group's values (one ``percentile_approx`` per
group), so buckets hold similar numbers of rows even when a few extreme values stretch the range;
a row finds its bucket by a fixed-depth binary search over the group's cut array. The result is
exact whatever the cut points are; the cuts only decide how evenly work spreads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def with_quantile_buckets(d: DataFrame, groups: list[str], okey: str, buckets: int,
                          accuracy: int = 10_000) -> DataFrame:
    """Add ``_bucket`` in [0, buckets): the number of the group's quantile cuts at or below the
    value, found by binary search over the sorted cut array."""
    if buckets <= 1:
        return d.withColumn("_bucket", F.lit(0))
    # one array literal, not an array of literals: the plan stays small for any bucket count
    fractions = F.lit([i / buckets for i in range(1, buckets)])
    cuts = d.groupBy(*groups).agg(F.percentile_approx(okey, fractions, accuracy).alias("_cuts"))
    # one row per group with buckets - 1 cut values: the group domain is small by construction
    d = d.join(F.broadcast(cuts), groups) if groups else d.crossJoin(F.broadcast(cuts))
    # binary search as one fold over the step sizes, so the expression does not grow per step
    steps = []
    step = 1 << (buckets - 1).bit_length() - 1
    while step >= 1:
        steps.append(step)
        step >>= 1
    value = F.col(okey)

    def descend(pos, size):
        nxt = pos + size
        fits = (nxt <= F.size("_cuts")) & (F.element_at("_cuts", nxt) <= value)
        return F.when(fits, nxt).otherwise(pos)

    d = d.withColumn("_bucket", F.aggregate(F.lit(steps), F.lit(0), descend))
    return d.drop("_cuts")


def running_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    descending: bool = False,
    next_value: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + s`` for each ``s`` in ``sums``: the inclusive running sum in ``order``.

    Rows are ordered within ``groups`` by ``order`` (ascending, or descending when asked); the
    first order column must be numeric and drives the bucketing, later ones break ties. The
    combination of ``groups`` and ``order`` should identify a row, or tied rows get an arbitrary
    but consistent order. With ``next_value``, a column ``next_<order[0]>`` holds the following
    row's first order value in the group (NULL for the last row).
    """
    groups = list(groups)
    key = order[0]
    sign = -1.0 if descending else 1.0
    okey = "_ordkey"
    d = df.withColumn(okey, F.col(key).cast("double") * F.lit(sign))

    d = with_quantile_buckets(d, groups, okey, buckets)

    totals = d.groupBy(*groups, "_bucket").agg(
        *[F.sum(s).alias(f"_tot_{s}") for s in sums], F.min(okey).alias("_first")
    )
    wb = Window.partitionBy(*groups).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
        F.lead("_first").over(wb).alias("_next_first"),
    )
    d = d.join(F.broadcast(offsets), [*groups, "_bucket"])

    order_cols = [F.col(okey)] + [
        (F.col(c).desc() if descending else F.col(c).asc()) for c in order[1:]
    ]
    w = Window.partitionBy(*groups, "_bucket").orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = d.withColumns(
        {f"{prefix}{s}": F.col(f"_off_{s}") + F.sum(s).over(upto) for s in sums}
    )
    if next_value:
        nxt = F.coalesce(F.lead(okey).over(w), F.col("_next_first")) * F.lit(sign)
        out = out.withColumn(f"next_{key}", nxt)
    return out.drop(okey, "_bucket", "_next_first", *[f"_off_{s}" for s in sums])
