"""Reproducible splits and samples driven by the portable hash draw, not by ``rand``.

``rand(seed)`` changes with the partition count; a draw from the md5 of ``seed:key`` does not, so
the same seed gives the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import uniform_draw
from .ordered import running_sums

# Draw buckets used to find where the n smallest draws end; the draws are uniform, so each bucket
# holds about rows / DRAW_BUCKETS rows.
DRAW_BUCKETS = 1 << 16


def class_quotas(df: DataFrame, label: str, test: float) -> DataFrame:
    """Test rows per class: ``ceil(test * n)`` shared by largest remainder, higher label first."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    # one row per class
    w_all = Window.partitionBy()
    n = F.sum("n_c").over(w_all)
    t = F.ceil(F.lit(float(test)) * n).cast("bigint")
    q = counts.withColumns({"_n": n, "_t": t})
    q = q.withColumns({
        "_floor": F.floor(F.col("_t") * F.col("n_c") / F.col("_n")).cast("bigint"),
        "_rem": (F.col("_t") * F.col("n_c")) % F.col("_n"),
    })
    short = F.col("_t") - F.sum("_floor").over(w_all)
    rank = F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(label).desc()))
    q = q.withColumn("quota", F.col("_floor") + F.when(rank <= short, 1).otherwise(0))
    return q.select(label, "n_c", "quota")


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2,
                     seed: str = "split:42", split_col: str = "split") -> DataFrame:
    """Disjoint train/test split with exact per-class test counts.

    Within a class the test rows are those with the smallest draw ``u(seed, key)``, ties by key.
    """
    quotas = class_quotas(df, label, test)
    ranked = running_sums(
        df.withColumns({"_u": uniform_draw(seed, key), "_one": F.lit(1)}),
        groups=[label], order=["_u", key], sums=["_one"], prefix="_rank",
    )
    out = ranked.join(F.broadcast(quotas.select(label, "quota")), label)
    side = F.when(F.col("_rank_one") <= F.col("quota"), F.lit("test")).otherwise(F.lit("train"))
    return out.withColumn(split_col, side).drop("_u", "_one", "_rank_one", "quota")


def sample_exact(df: DataFrame, key: str, n: int, seed: str = "sample:7",
                 buckets: int = DRAW_BUCKETS) -> DataFrame:
    """Exactly ``n`` rows without replacement, the smallest ``u(seed, key)``, ties by key.

    Rows are counted per draw bucket (a table of at most ``buckets`` rows); the first bucket whose
    running count reaches ``n`` bounds the sample, so only the rows up to it, about
    ``n + rows / buckets``, are sorted. Fails (when the result is computed) if the table has
    fewer than ``n`` rows.
    """
    drawn = df.withColumn("_u", uniform_draw(seed, key)).withColumn(
        "_b", F.floor(F.col("_u") * F.lit(float(buckets))).cast("int"))
    counts = drawn.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # one row per occupied draw bucket: bounded by ``buckets``
    cum = counts.withColumn("_cum", F.sum("_c").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    bound = cum.agg(
        F.min(F.when(F.col("_cum") >= n, F.col("_b"))).alias("_last"),
        F.coalesce(F.max("_cum"), F.lit(0)).alias("_total"))
    guard = F.when(
        F.col("_total") < n,
        F.raise_error(F.concat(F.lit(f"sample of {n} rows asked from a table of "),
                               F.col("_total").cast("string"), F.lit(" rows"))),
    )
    candidates = drawn.crossJoin(F.broadcast(bound.select("_last"))).where(F.col("_b") <= F.col("_last"))
    picked = candidates.orderBy("_u", key).limit(n).drop("_u", "_b", "_last")
    # the one-row bound table always evaluates the guard, even when the input is empty
    failure = bound.where(guard.isNotNull()).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in picked.schema.fields])
    return picked.unionByName(failure)
