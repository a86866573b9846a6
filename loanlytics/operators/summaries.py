"""Mergeable summaries of numeric columns, from which any two periods are compared for drift.

A summary is one row: how many values, their mean and squared deviations, and a KLL sketch of their
distribution. Its size is bounded however many rows it stands for, and summaries of days add up to
those of any period, so a comparison never rereads the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .drift import STD_FLOOR, WASSERSTEIN_THRESHOLD, column_values

# Items a sketch keeps per level. Ranks are then off by about 0.25% of the rows, and exact below it.
SKETCH_SIZE = 2048
# Distributions are compared by so many quantiles of each side, which adds at most 1 / COMPARED_POINTS.
COMPARED_POINTS = 512


def summarize(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One summary per ``keys`` and column: n, mean, deviations and sketch of its finite values."""
    n = F.count(F.lit(1))
    return column_values(df, cols, keys).groupBy(*keys, "column").agg(
        n.alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * n).alias("deviations"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up summaries that agree in ``keys`` and column."""
    together = Window.partitionBy(*keys, "column")
    mean = F.sum(F.col("n") * F.col("mean")).over(together) / F.sum("n").over(together)
    # deviations from the common mean, not differences of squares, which would lose digits
    moved = summaries.withColumn("_mean", mean).withColumn(
        "_deviations", F.col("deviations") + F.col("n") * F.pow(F.col("mean") - F.col("_mean"), 2))
    return moved.groupBy(*keys, "column").agg(
        F.sum("n").alias("n"), F.first("_mean").alias("mean"), F.sum("_deviations").alias("deviations"),
        F.kll_merge_agg_double("sketch").alias("sketch"))


def _gaps(ref: Column, cur: Column) -> Column:
    """Largest gap between the distribution functions of two equally long lists of values, and the area between."""
    marked = F.concat(*[F.transform(side, lambda x: F.struct(x.alias("x"), F.lit(sign).alias("sign")))
                        for side, sign in ((ref, 1.0), (cur, -1.0))])
    points = F.array_sort(marked)
    start = F.struct(*[F.lit(0.0).alias(c) for c in ("x", "ahead", "area", "largest")])

    def step(seen: Column, point: Column) -> Column:
        # equal values are one step of both functions, so only what is ahead where they end counts
        width, gap = point["x"] - seen["x"], F.abs(seen["ahead"])
        return F.struct(point["x"].alias("x"), (seen["ahead"] + point["sign"]).alias("ahead"), (seen["area"] + gap * width).alias("area"),
                        F.when(width != 0, F.greatest(seen["largest"], gap)).otherwise(seen["largest"]).alias("largest"))

    return F.aggregate(points, start, step)


def compare_summaries(ref: DataFrame, cur: DataFrame, on: Column | None = None, keep: Sequence[Column] = ()) -> DataFrame:
    """Compare the summaries of two sides, column by column, for drift.

    Returns column, ``keep``, n_ref, n_cur, the Kolmogorov-Smirnov statistic, the normalized Wasserstein
    score and whether it drifted. ``on`` says which rows of the sides, named r and c, to compare, by
    default all of a column. A column without values on either side has no row.
    """
    ranks = F.lit([(i + 0.5) / COMPARED_POINTS for i in range(COMPARED_POINTS)])
    ref, cur = (side.withColumn("points", F.kll_sketch_get_quantile_double("sketch", ranks)).drop("sketch") for side in (ref, cur))
    same = F.col("r.column") == F.col("c.column")
    found = ref.alias("r").join(cur.alias("c"), same if on is None else same & on).select(
        F.col("r.column").alias("column"), *keep, F.col("r.n").alias("n_ref"), F.col("c.n").alias("n_cur"),
        F.sqrt(F.col("r.deviations") / F.col("r.n")).alias("std"), _gaps(F.col("r.points"), F.col("c.points")).alias("gaps"))
    score = F.col("gaps.area") / COMPARED_POINTS / F.greatest("std", F.lit(STD_FLOOR))
    return found.withColumn("statistic", F.col("gaps.largest") / COMPARED_POINTS).withColumn("score", score).withColumn(
        "drifted", F.col("score") >= WASSERSTEIN_THRESHOLD).drop("std", "gaps")
