"""Classification quality: confusion counts, accuracy, positive-class F1 and ROC AUC.

All metrics are aggregations, optionally per group (model version, month, gender). The exact AUC
groups rows by score first, so its running sum works on distinct scores rather than rows, and the
running sum itself is spread over score buckets (see ``ordered.running_sums``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import running_sums


def _as_int(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("int")


def confusion_counts(df: DataFrame, label: str, pred: str, groups: Sequence[str] = ()) -> DataFrame:
    y, p = _as_int(label), _as_int(pred)
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )


def accuracy_expr() -> Column:
    return ((F.col("tp") + F.col("tn")) / F.col("rows")).cast("double")


def f1_expr() -> Column:
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return F.when(den > 0, (2 * F.col("tp")) / den).otherwise(F.lit(0.0)).cast("double")


def selection_rate_expr() -> Column:
    return ((F.col("tp") + F.col("fp")) / F.col("rows")).cast("double")


def tpr_expr() -> Column:
    pos = F.col("tp") + F.col("fn")
    return F.when(pos > 0, F.col("tp") / pos).cast("double")


def fpr_expr() -> Column:
    neg = F.col("fp") + F.col("tn")
    return F.when(neg > 0, F.col("fp") / neg).cast("double")


def classification_metrics(df: DataFrame, label: str, pred: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, confusion counts, accuracy, f1_score, selection_rate, tpr and fpr."""
    counts = confusion_counts(df, label, pred, groups)
    return counts.withColumns({
        "accuracy": accuracy_expr(),
        "f1_score": f1_expr(),
        "selection_rate": selection_rate_expr(),
        "tpr": tpr_expr(),
        "fpr": fpr_expr(),
    })


def roc_auc(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group: share of (positive, negative) pairs ordered right, ties one half.

    Returns groups, positives, negatives and roc_auc (NULL without both classes).
    """
    groups = list(groups)
    y = _as_int(label)
    by_score = df.where(F.col(score).isNotNull()).groupBy(*groups, score).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    ranked = running_sums(by_score, groups, [score], ["_neg"], prefix="_cum")
    below = F.col("_cum_neg") - F.col("_neg")
    pairs = F.col("_pos") * (below.cast("double") + F.col("_neg") / F.lit(2.0))
    out = ranked.groupBy(*groups).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("positives"), F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
        F.sum(pairs).alias("_pairs"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*groups, "positives", "negatives", auc.alias("roc_auc"))


def approx_roc_auc(df: DataFrame, label: str, score: str, bins: int = 10000,
                   groups: Sequence[str] = ()) -> DataFrame:
    """AUC from scores in ``bins`` equal-width bins over [0, 1]; pairs in one bin count one half.

    The binned table has at most ``bins`` rows per group, so its running sum is a small window.
    """
    groups = list(groups)
    y = _as_int(label)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1))
    binned = df.where(F.col(score).isNotNull()).groupBy(*groups, b.alias("_bin")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    w = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(w), F.lit(0))
    pairs = F.col("_pos") * (below.cast("double") + F.col("_neg") / F.lit(2.0))
    out = binned.withColumn("_pairs", pairs).groupBy(*groups).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("positives"), F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
        F.sum("_pairs").alias("_pairs"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*groups, "positives", "negatives", auc.alias("roc_auc"))
