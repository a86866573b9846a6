"""Data drift between a reference and a current table, per column and per dataset.

Both sides are unpivoted to (column, value) and reduced once, with partial aggregation, to one
count table ``(groups..., column, value, n_ref, n_cur)``. Every statistic derives from that table,
so the number of scans does not grow with the number of columns, and the ordered statistics
(Wasserstein, Kolmogorov-Smirnov) run their running sums over distinct values spread across
value buckets. ``groups`` lets one pass judge many comparisons at once (months, versions).

P-values come from the aggregated statistics, one row per column, through vectorized pandas
functions for the chi-square and normal tails.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import finite
from .ordered import running_sums

# The tail functions below run on executors; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WASSERSTEIN_THRESHOLD = 0.1
JS_THRESHOLD = 0.1
P_THRESHOLD = 0.05
STD_FLOOR = 0.001
SMALL_REFERENCE = 1000
FEW_VALUES = 5


# -- counts --------------------------------------------------------------------------------------


def column_values(df: DataFrame, cols: Sequence[str], groups: Sequence[str] = (), categorical: bool = False) -> DataFrame:
    """One row per finite value: (groups, column, value); NULL, NaN and infinities are dropped."""
    typed = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    values = []
    for c in cols:
        v = finite(c) if typed[c] in ("double", "float") else F.col(c)
        values.append((v.cast("string") if categorical else v.cast("double")).alias(c))
    narrow = df.select(*groups, *values)
    return narrow.unpivot(list(groups), list(cols), "column", "value").where(F.col("value").isNotNull())


def side_counts(df: DataFrame, cols: Sequence[str], groups: Sequence[str] = (),
                categorical: bool = False) -> DataFrame:
    """Count finite values per (groups, column, value)."""
    long = column_values(df, cols, groups, categorical)
    return long.groupBy(*groups, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(ref: DataFrame, cur: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Shared histogram of both sides: ``n_ref`` and ``n_cur`` per (groups, column, value)."""
    keys = [*groups, "column", "value"]
    both = (ref.select(*keys, F.col("n").alias("n_ref"), F.lit(0).cast("bigint").alias("n_cur"))
            .unionByName(cur.select(*keys, F.lit(0).cast("bigint").alias("n_ref"), F.col("n").alias("n_cur"))))
    return both.groupBy(*keys).agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))


def materialize(counts: DataFrame) -> DataFrame:
    """Write the count table once to the checkpoint folder, so that the several statistics read
    it instead of rescanning and re-aggregating both sides; it also cuts the lineage there."""
    return counts.checkpoint(eager=True)


def value_counts(ref: DataFrame, cur: DataFrame, cols: Sequence[str], groups: Sequence[str] = (),
                 categorical: bool = False) -> DataFrame:
    return merge_counts(side_counts(ref, cols, groups, categorical),
                        side_counts(cur, cols, groups, categorical), groups)


def side_totals(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per (groups, column): side sizes, distinct values over both sides, reference mean."""
    return counts.groupBy(*groups, "column").agg(
        F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.try_divide(F.sum(F.col("n_ref") * F.col("value").cast("double")), F.sum("n_ref")).alias("_mean_ref"),
    )


# -- ordered statistics --------------------------------------------------------------------------


def _cdf_gaps(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    keys = [*groups, "column"]
    totals = side_totals(counts, groups)
    cum = running_sums(counts.withColumn("value", F.col("value").cast("double")), keys, ["value"],
                       ["n_ref", "n_cur"], next_value=True, prefix="cum_")
    # one row per (groups, column): a bounded table
    cum = cum.join(F.broadcast(totals), keys)
    f_ref = F.try_divide(F.col("cum_n_ref"), F.col("tot_ref"))
    f_cur = F.try_divide(F.col("cum_n_cur"), F.col("tot_cur"))
    return cum.withColumn("_gap", F.abs(f_ref - f_cur))


def wasserstein(counts: DataFrame, groups: Sequence[str] = (), gaps: DataFrame | None = None) -> DataFrame:
    """``integral |F_ref - F_cur| dx`` and its ratio to the reference's population std."""
    keys = [*groups, "column"]
    gaps = _cdf_gaps(counts, groups) if gaps is None else gaps
    step = F.col("next_value") - F.col("value")
    dev = F.col("n_ref") * F.pow(F.col("value") - F.col("_mean_ref"), 2)
    out = gaps.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("next_value").isNotNull(), F.col("_gap") * step)), F.lit(0.0))
        .alias("wasserstein"),
        F.try_divide(F.sum(dev), F.max("tot_ref")).alias("_var_ref"),
    )
    std = F.sqrt(F.col("_var_ref"))
    score = F.col("wasserstein") / F.greatest(F.coalesce(std, F.lit(0.0)), F.lit(STD_FLOOR))
    return out.select(*keys, "wasserstein", score.alias("score"),
                      (score >= WASSERSTEIN_THRESHOLD).alias("drifted"))


def ks_pvalue(n_ref: Column, n_cur: Column, stat: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample KS p-value ``min(1, 2 sum (-1)^(k-1) exp(-2 k^2 L^2))``.

    For ``L < 1`` the same distribution is summed in its quickly converging dual form.
    """
    lam = stat * F.sqrt(n_ref * n_cur / (n_ref + n_cur))
    ks = F.sequence(F.lit(1), F.lit(terms))
    alt = F.aggregate(ks, F.lit(0.0), lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * lam * lam))
    dual = F.aggregate(ks, F.lit(0.0), lambda acc, k: acc + F.exp(
        -F.pow(2.0 * k - 1.0, 2) * F.lit(math.pi ** 2) / (8.0 * lam * lam)))
    cdf_small = F.lit(math.sqrt(2 * math.pi)) / lam * dual
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1, F.lit(1.0) - cdf_small).otherwise(F.lit(2.0) * alt)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def kolmogorov_smirnov(counts: DataFrame, groups: Sequence[str] = (), gaps: DataFrame | None = None) -> DataFrame:
    keys = [*groups, "column"]
    gaps = _cdf_gaps(counts, groups) if gaps is None else gaps
    out = gaps.groupBy(*keys).agg(
        F.max("tot_ref").alias("n_ref"), F.max("tot_cur").alias("n_cur"), F.max("_gap").alias("statistic"))
    p = ks_pvalue(F.col("n_ref").cast("double"), F.col("n_cur").cast("double"), F.col("statistic"))
    return out.select(*keys, "n_ref", "n_cur", "statistic", p.alias("p_value"),
                      (p <= P_THRESHOLD).alias("drifted"))


# -- share statistics ----------------------------------------------------------------------------


def jensen_shannon(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``sqrt((KL(p,m) + KL(q,m)) / 2)`` over value shares, natural log, zero shares adding 0."""
    keys = [*groups, "column"]
    totals = side_totals(counts, groups).select(*keys, "tot_ref", "tot_cur")
    c = counts.join(F.broadcast(totals), keys)
    p = F.try_divide("n_ref", "tot_ref")
    q = F.try_divide("n_cur", "tot_cur")
    m = (p + q) / 2
    term = (F.when(p > 0, p * F.log(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log(q / m)).otherwise(0.0))
    out = c.groupBy(*keys).agg(F.sum(term).alias("_kl"))
    js = F.sqrt(F.greatest(F.col("_kl"), F.lit(0.0)) / 2)
    return out.select(*keys, js.alias("js"), (js >= JS_THRESHOLD).alias("drifted"))


def _chi2_sf_values(x: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Upper tail of the chi-square distribution via the regularized incomplete gamma."""
    out = np.ones_like(x, dtype=float)
    for i, (xi, di) in enumerate(zip(x, dof)):
        if not np.isfinite(xi) or not np.isfinite(di):
            out[i] = np.nan
        elif di <= 0 or xi <= 0:
            out[i] = 1.0
        else:
            out[i] = _gamma_q(di / 2.0, xi / 2.0)
    return out


def _gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x): series below a + 1, continued fraction above."""
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return min(1.0, math.exp(log_front) * h)


@F.pandas_udf(T.DoubleType())
def chi2_sf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(_chi2_sf_values(x.to_numpy(dtype=float), dof.to_numpy(dtype=float)))


@F.pandas_udf(T.DoubleType())
def normal_two_sided(z: pd.Series) -> pd.Series:
    vals = z.to_numpy(dtype=float)
    return pd.Series([math.erfc(abs(v) / math.sqrt(2)) if np.isfinite(v) else np.nan for v in vals])


def chi_square(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Goodness of fit of current counts to reference shares over the reference's values.

    A current value the reference lacks counts as drift.
    """
    keys = [*groups, "column"]
    totals = side_totals(counts, groups).select(*keys, "tot_ref", "tot_cur")
    c = counts.join(F.broadcast(totals), keys)
    expected = F.try_divide(F.col("tot_cur") * F.col("n_ref"), F.col("tot_ref"))
    out = c.groupBy(*keys).agg(
        F.sum(F.when(F.col("n_ref") > 0, F.try_divide(F.pow(F.col("n_cur") - expected, F.lit(2)), expected))).alias("statistic"),
        F.count_if(F.col("n_ref") > 0).alias("_k"),
        F.max(F.when((F.col("n_ref") == 0) & (F.col("n_cur") > 0), 1).otherwise(0)).alias("_unseen"),
    )
    p = chi2_sf(F.col("statistic"), (F.col("_k") - 1).cast("double"))
    out = out.withColumn("p_value", p)
    drifted = (F.col("p_value") < P_THRESHOLD) | (F.col("_unseen") == 1)
    return out.select(*keys, "statistic", "p_value", drifted.alias("drifted"))


def proportion_z(counts: DataFrame, groups: Sequence[str] = (), positive: str | float | None = None) -> DataFrame:
    """Pooled two-proportion z-test on the share of ``positive`` (default: the larger value)."""
    keys = [*groups, "column"]
    c = counts.withColumn("_v", F.col("value").cast("double"))
    if positive is None:
        tops = c.groupBy(*keys).agg(F.max("_v").alias("_pos"))
        c = c.join(F.broadcast(tops), keys)
    else:
        c = c.withColumn("_pos", F.lit(float(positive)))
    hit = F.col("_v") == F.col("_pos")
    out = c.groupBy(*keys).agg(
        F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"),
        F.sum(F.when(hit, F.col("n_ref")).otherwise(0)).alias("ones_ref"),
        F.sum(F.when(hit, F.col("n_cur")).otherwise(0)).alias("ones_cur"),
    )
    p_ref = F.try_divide("ones_ref", "tot_ref")
    p_cur = F.try_divide("ones_cur", "tot_cur")
    pooled = F.try_divide(F.col("ones_ref") + F.col("ones_cur"), F.col("tot_ref") + F.col("tot_cur"))
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("tot_ref")) + F.try_divide(F.lit(1), F.col("tot_cur"))))
    z = F.when(se > 0, (p_ref - p_cur) / se).otherwise(F.lit(0.0))
    out = out.select(*keys, p_ref.alias("p_ref"), p_cur.alias("p_cur"), z.alias("z"))
    out = out.withColumn("p_value", normal_two_sided(F.col("z")))
    return out.withColumn("drifted", F.col("p_value") < P_THRESHOLD)


# -- method choice and verdicts ------------------------------------------------------------------


def column_drift(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Pick the test per column by reference size and distinct values; report its verdict.

    Reference above 1000 values: Wasserstein (more than 5 distinct) or Jensen-Shannon. Otherwise
    KS (more than 5 distinct), chi-square (3 to 5) or the z-test (at most 2), scored by p-value.
    Each test runs on the columns that chose it, and its verdict stands. Pass a materialized count
    table (see ``materialize``), since it is read once per test.
    """
    keys = [*groups, "column"]
    big = F.col("tot_ref") > SMALL_REFERENCE
    many = F.col("distinct_values") > FEW_VALUES
    chosen = (F.when(big & many, F.lit("wasserstein")).when(big, F.lit("jensen_shannon"))
              .when(many, F.lit("ks")).when(F.col("distinct_values") >= 3, F.lit("chi_square"))
              .otherwise(F.lit("z")))
    # one row per (groups, column)
    methods = side_totals(counts, groups).select(*keys, chosen.alias("method"))
    parts = []
    for method, (test, score, threshold) in COLUMN_TESTS.items():
        own = counts.join(F.broadcast(methods.where(F.col("method") == method)), keys).drop("method")
        parts.append(test(own, groups).select(
            *keys, F.lit(method).alias("method"), F.col(score).alias("score"), F.lit(threshold).alias("threshold"),
            F.coalesce("drifted", F.lit(False)).alias("drifted")))
    return reduce(DataFrame.unionByName, parts)


# Each method's test, what it is judged by and the limit of that.
COLUMN_TESTS = {
    "wasserstein": (wasserstein, "score", WASSERSTEIN_THRESHOLD),
    "jensen_shannon": (jensen_shannon, "js", JS_THRESHOLD),
    "ks": (kolmogorov_smirnov, "p_value", P_THRESHOLD),
    "chi_square": (chi_square, "p_value", P_THRESHOLD),
    "z": (proportion_z, "p_value", P_THRESHOLD),
}


def dataset_drift(report: DataFrame, groups: Sequence[str] = (), columns: int | None = None,
                  share: float = 0.5) -> DataFrame:
    """Number and share of drifted columns, and the dataset verdict ``share >= 0.5``."""
    agg = report.groupBy(*groups).agg(F.count_if("drifted").alias("drifted_columns"),
                                      F.count(F.lit(1)).alias("_cols"))
    denom = F.lit(float(columns)) if columns else F.col("_cols")
    drift_share = (F.col("drifted_columns") / denom).cast("double")
    return agg.select(*groups, "drifted_columns", drift_share.alias("drifted_share"),
                      (drift_share >= share).alias("dataset_drift"))


def histograms(counts: DataFrame, bins: int = 10, groups: Sequence[str] = ()) -> DataFrame:
    """Both sides on shared equal-width bins over the pooled [min, max]; empty bins included."""
    keys = [*groups, "column"]
    c = counts.withColumn("value", F.col("value").cast("double"))
    bounds = c.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                  F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"))
    width = F.col("hi") - F.col("lo")
    b = F.when(width > 0, F.least(F.greatest(
        F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / width), F.lit(0)), F.lit(bins - 1))
    ).otherwise(F.lit(0)).cast("bigint")
    binned = (c.join(F.broadcast(bounds), keys).withColumn("bin", b)
              .groupBy(*keys, "bin").agg(F.sum("n_ref").alias("ref_count"), F.sum("n_cur").alias("cur_count")))
    grid = bounds.crossJoin(counts.sparkSession.range(bins).withColumnRenamed("id", "bin"))
    out = grid.join(binned, [*keys, "bin"], "left").fillna(0, ["ref_count", "cur_count"])
    step = width / F.lit(float(bins))
    return out.select(
        *keys, "bin",
        (F.col("lo") + F.col("bin") * step).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * step).alias("upper"),
        F.col("ref_count").cast("bigint").alias("ref_count"),
        F.col("cur_count").cast("bigint").alias("cur_count"),
        F.try_divide(F.col("ref_count"), F.col("tot_ref")).cast("double").alias("ref_share"),
        F.try_divide(F.col("cur_count"), F.col("tot_cur")).cast("double").alias("cur_share"),
    )
