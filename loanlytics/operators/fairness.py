"""Group fairness: per-group rates, parity and equalized-odds gaps, and parity-threshold mitigation.

Mitigation fits, per group, a randomized pair of score thresholds such that every group gets the
same selection rate and the size-weighted accuracy is as high as possible (the post-processing of
Hardt, Price and Srebro, with demographic parity as the constraint).

Each group's (selection rate, accuracy) curve has one point per distinct score. Points come from a
distributed running count over the group's scores. The upper convex hull is taken in rounds: first
over ranges of a fixed number of selected rows, then over a fixed number of neighbouring hulls at a
time, until each group has one. What a task holds doesn't grow with the table; a hull over n rows has
far fewer than n points.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import uniform_draw
from .metrics import classification_metrics
from .ordered import running_sums

# The pandas functions below run on executors; ship them by value so that executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DP_LIMIT = 0.10
EO_LIMIT = 0.10


def group_metrics(df: DataFrame, group: str, label: str, pred: str,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Per group (and ``extra`` keys): rows, accuracy, selection_rate, tpr and fpr."""
    m = classification_metrics(df, label, pred, [*extra, group])
    return m.select(*extra, group, "rows", "accuracy", "selection_rate", "tpr", "fpr")


def parity_gaps(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """From per-group metrics: number of groups, both gaps and the equalized-odds difference."""
    def gap(c: str) -> Column:
        return F.coalesce(F.max(c) - F.min(c), F.lit(0.0))

    out = metrics.groupBy(*by).agg(
        F.count(F.lit(1)).alias("groups"),
        (F.max("selection_rate") - F.min("selection_rate")).alias("demographic_parity_difference"),
        gap("tpr").alias("tpr_gap"),
        gap("fpr").alias("fpr_gap"),
    )
    return out.withColumn("equalized_odds_difference", F.greatest("tpr_gap", "fpr_gap"))


def bias_flag_expr(dp: str = "demographic_parity_difference", eo: str = "equalized_odds_difference",
                   dp_limit: float = DP_LIMIT, eo_limit: float = EO_LIMIT) -> Column:
    """True when either gap is strictly above its limit, leaving out the error of subtracting rates."""
    return (F.round(dp, 12) > dp_limit) | (F.round(eo, 12) > eo_limit)


# -- parity thresholds ---------------------------------------------------------------------------

HULL_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def _upper_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    """Vertices of the upper convex hull of integer points (x, y), x ascending; ties keep max y."""
    pdf = pdf.sort_values(["x", "y"], ascending=[True, False]).drop_duplicates("x", keep="first")
    xs, ys = pdf["x"].tolist(), pdf["y"].tolist()
    keep: list[int] = []
    for i in range(len(xs)):
        while len(keep) >= 2:
            a, b = keep[-2], keep[-1]
            cross = (xs[b] - xs[a]) * (ys[i] - ys[a]) - (ys[b] - ys[a]) * (xs[i] - xs[a])
            if cross >= 0:
                keep.pop()
            else:
                break
        keep.append(i)
    return pdf.iloc[keep][HULL_SCHEMA.names]


GRID_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("k", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("threshold_0", T.DoubleType()),
    T.StructField("p0", T.DoubleType()),
    T.StructField("threshold_1", T.DoubleType()),
    T.StructField("p1", T.DoubleType()),
])

# A selection rate this near to a vertex of the hull lies on it.
ON_VERTEX = 1e-9


def _grid_values(grid: int):
    def evaluate(hull: pd.DataFrame) -> pd.DataFrame:
        hull = hull.sort_values("x")
        n = int(hull["n"].iloc[0])
        xs, ys = (hull[c].to_numpy(dtype=np.float64) / n for c in ("x", "y"))
        ts = hull["t"].to_numpy(dtype=np.float64)
        ks = np.arange(grid + 1)
        rate = ks / grid
        hi = np.clip(np.searchsorted(xs, rate - ON_VERTEX), 0, len(xs) - 1)
        on_vertex = np.abs(xs[hi] - rate) <= ON_VERTEX
        lo = np.where(on_vertex, hi, np.maximum(hi - 1, 0))
        span = np.where(on_vertex, 1.0, xs[hi] - xs[lo])
        p0 = np.where(on_vertex, 1.0, (xs[hi] - rate) / span)
        return pd.DataFrame({
            "grp": hull["grp"].iloc[0], "k": ks, "n": n, "value": p0 * ys[lo] + (1 - p0) * ys[hi],
            "threshold_0": ts[lo], "p0": p0, "threshold_1": ts[hi], "p1": 1 - p0})
    return evaluate


def curve_points(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Per group, one point per candidate threshold: (selected rows, correct rows, threshold)."""
    y = F.col(label).cast("int")
    by_score = df.groupBy(F.col(group).alias("grp"), F.col(score).alias("s")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(y == 1).alias("_pos")).checkpoint()
    totals = by_score.groupBy("grp").agg(F.sum("_n").alias("n"), F.sum("_pos").alias("pos"))
    cum = running_sums(by_score, ["grp"], ["s"], ["_n", "_pos"], descending=True, next_value=True,
                       prefix="_c")
    cum = cum.join(F.broadcast(totals), "grp")
    neg = F.col("n") - F.col("pos")
    # selecting every score >= s: the threshold sits halfway to the next lower score
    t = F.when(F.col("next_s").isNull(), F.lit(float("-inf"))).otherwise((F.col("s") + F.col("next_s")) / 2)
    correct = F.col("_c_pos") + (neg - (F.col("_c_n") - F.col("_c_pos")))
    points = cum.select("grp", F.col("_c_n").alias("x"), correct.alias("y"), t.alias("t"), "n", "pos")
    # selecting nothing: threshold +inf, every negative counted correct
    origin = totals.select("grp", F.lit(0).cast("bigint").alias("x"), (F.col("n") - F.col("pos")).alias("y"),
                           F.lit(float("inf")).alias("t"), "n", "pos")
    return points.unionByName(origin)


def convex_hulls(points: DataFrame, chunk_rows: int, fan_in: int) -> DataFrame:
    """The upper convex hull of each group's curve, merged in rounds.

    The first round takes ranges of ``chunk_rows`` selected rows, each later one ``fan_in`` hulls.
    """
    largest = points.agg(F.max("n")).first()[0] or 0
    hulls = points.withColumn("chunk", F.floor(F.col("x") / F.lit(chunk_rows)))
    chunks = largest // chunk_rows + 1
    while True:
        hulls = hulls.groupBy("grp", "chunk").applyInPandas(_upper_hull, HULL_SCHEMA)
        if chunks == 1:
            return hulls
        hulls = hulls.withColumn("chunk", F.floor(F.col("chunk") / F.lit(fan_in)))
        chunks = -(-chunks // fan_in)


def fit_parity_thresholds(df: DataFrame, group: str, label: str, score: str, grid: int = 1000,
                          chunk_rows: int = 200_000, fan_in: int = 32) -> DataFrame:
    """Per group: selection_rate, threshold_0, p0, threshold_1, p1 (see module docstring).

    Fails when a group has only one label value. Scores and curves are checkpointed, since several steps
    read them; ``df`` is read once.
    """
    points = curve_points(df, group, label, score)
    guard = F.when((F.col("pos") == 0) | (F.col("pos") == F.col("n")),
                   F.raise_error(F.concat(F.lit("group has a single label value: "), F.col("grp"))))
    points = points.withColumn("_guard", guard).where(F.col("_guard").isNull()).drop("_guard").checkpoint()
    curves = convex_hulls(points, chunk_rows, fan_in).groupBy("grp").applyInPandas(_grid_values(grid), GRID_SCHEMA)
    # a rate's rules of all groups travel with its objective: one row per group
    rates = curves.groupBy("k").agg(
        F.round(F.sum(F.col("value") * F.col("n")) / F.sum("n"), 9).alias("objective"),
        F.collect_list(F.struct("grp", "threshold_0", "p0", "threshold_1", "p1")).alias("rules"))
    best = rates.orderBy(F.desc("objective"), "k").limit(1)
    return best.select((F.col("k") / F.lit(float(grid))).alias("selection_rate"), F.inline("rules")).select(
        F.col("grp").alias(group), "selection_rate", "threshold_0", "p0", "threshold_1", "p1")


def apply_parity_thresholds(df: DataFrame, rules: DataFrame, group: str, score: str, key: str,
                            seed: str = "parity:42", out: str = "mitigated", margin: float = 0.0) -> DataFrame:
    """Randomized decision: ``u(seed, key) < p0*[score > t0] + p1*[score > t1]``.

    A score exceeds a threshold when it is more than ``margin`` above it.
    Rules hold one row per group and are broadcast; a row whose group has no rule fails the job.
    """
    r = rules.select(group, F.col("threshold_0").alias("_t0"), F.col("p0").alias("_p0"),
                     F.col("threshold_1").alias("_t1"), F.col("p1").alias("_p1"),
                     F.lit(True).alias("_has_rule"))
    joined = df.join(F.broadcast(r), group, "left")
    s = F.col(score)
    chance = (F.col("_p0") * F.when(s > F.col("_t0") + margin, 1.0).otherwise(0.0)
              + F.col("_p1") * F.when(s > F.col("_t1") + margin, 1.0).otherwise(0.0))
    decision = F.when(F.col("_has_rule").isNull(),
                      F.raise_error(F.concat(F.lit("no parity rule for group: "),
                                             F.coalesce(F.col(group).cast("string"), F.lit("NULL"))))
                      .cast("boolean")).otherwise(uniform_draw(seed, key) < chance)
    return joined.withColumn(out, decision).drop("_t0", "_p0", "_t1", "_p1", "_has_rule")
