"""Exact top-k search by integer inner product: term-at-a-time accumulation over every vector.

Vectors are dealt into blocks. For each pair of a query block and a candidate block, the queries'
non-zero components scatter their weights times the term's postings into dense score arrays, the
best k of the block are selected, and the blocks' winners are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlytics.llm.tables import read, written

QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 16_000
SCORE_ROWS = 128


def quantized(vector: Column) -> Column:
    """floor(256 * x) of every component; null where the vector or a component is null or not finite."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(ok, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def _postings(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each component: the rows where it isn't zero, and its values there."""
    rows = np.repeat(np.arange(len(vectors)), np.diff(vectors.offsets.to_numpy()))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    terms = np.arange(len(rows)) - vectors.offsets.to_numpy()[rows] + vectors.offsets[0].as_py()
    keep = np.flatnonzero(values)
    keep = keep[np.argsort(terms[keep], kind="stable")]
    cuts = np.searchsorted(terms[keep], np.arange(1 + (terms.max() if len(terms) else -1)))
    return [(rows[k], values[k]) for k in np.split(keep, cuts[1:])] if len(cuts) else []


def _scores(queries: list, candidates: list, low: int, high: int, n: int, kind: type) -> np.ndarray:
    """Scores of query rows low to high against all n candidates."""
    out = np.zeros((high - low, n), dtype=kind)
    for (q, weights), (rows, values) in zip(queries, candidates):
        here = slice(*np.searchsorted(q, [low, high]))
        values = values.astype(kind)
        for i, w in zip(q[here] - low, weights[here].astype(kind)):
            if len(rows) == n:
                out[i] += w * values
            else:
                out[i, rows] += w * values
    return out


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of a block for each query of a block, ties to the smaller id."""
    candidates = candidates.sort_by("vec_id")
    q_ids, ids = queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy()
    q_post, c_post = (_postings(t["vector"].combine_chunks()) for t in (queries, candidates))
    largest = sum(float(np.abs(a[1]).max(initial=0)) * float(np.abs(b[1]).max(initial=0)) for a, b in zip(q_post, c_post))
    kind = np.int32 if largest < 2**31 else np.int64
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for low in range(0, len(q_ids), SCORE_ROWS):
        high = min(len(q_ids), low + SCORE_ROWS)
        for q, row in zip(q_ids[low:high], _scores(q_post, c_post, low, high, len(ids), kind)):
            own = np.flatnonzero(ids == q)
            room = min(len(row), k + len(own))
            least = np.partition(row, len(row) - room)[len(row) - room]
            over, ties = np.flatnonzero(row > least), np.flatnonzero(row == least)
            best = np.concatenate((over, ties[: room - len(over)]))
            best = best[~np.isin(best, own)]
            found.append((np.full(len(best), q), ids[best], row[best]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of each query row with all other rows.

    Returns query_id, rank (from 1), vec_id and score. Ties go to the smaller id. Rows with a null id,
    or a null or non-finite component, take no part. Of rows that repeat an id, the one with the
    largest vector counts. A component that one vector lacks adds nothing. An empty table gives none.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantized(F.col(vector_col)).alias("vector"),
                          is_query.alias("is_query"))
    rows = rows.where("vec_id is not null and vector is not null")
    rows = written(rows.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")), "vectors")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    q_blocks, c_blocks = 1 + sizes.q // QUERY_BLOCK, 1 + sizes.n // CANDIDATE_BLOCK

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = rows.where("is_query").select(
        F.col("vec_id").alias("query_id"), "vector", dealt(q_blocks).alias("q"), every(c_blocks).alias("c"))
    candidates = rows.select("vec_id", "vector", dealt(c_blocks).alias("c"), every(q_blocks).alias("q"))
    blocks = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(
        lambda a, b: best_of_block(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (blocks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding among all embeddings."""
    return top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
