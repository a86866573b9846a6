"""Reproducible shuffle into shards by a Feistel permutation of global row numbers.

Row ``r`` of ``n`` moves to position ``permute(r)``; shard and slot follow from that position by
arithmetic, so either can be computed for any row, and any slot's row found, without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlytics.llm.tables import brought_back, read, set_aside, written
from loanlytics.llm.texts import mix

ROUNDS = 4
RECORD_OVERHEAD = 16


def _half_bits(n: int) -> int:
    return max(1, -(-max(1, (n - 1).bit_length()) // 2))


def _walk(rows: np.ndarray, n: int, seed: int, backwards: bool) -> np.ndarray:
    """Apply the network until every value is below ``n`` again (cycle walking)."""
    half = np.uint64(_half_bits(n))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 64)) * np.uint64(ROUNDS + 1))
    out = rows.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys[::-1] if backwards else keys:
            if backwards:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def permute(rows: np.ndarray, n: int, seed: int) -> np.ndarray:
    """New positions of row numbers; a permutation of 0 to n - 1."""
    return _walk(rows, n, seed, backwards=False)


def row_at(shard: np.ndarray, slot: np.ndarray, n: int, shards: int, seed: int) -> np.ndarray:
    """Row numbers that lie at the given shards and slots: the inverse of the shuffle."""
    return _walk(np.asarray(slot) * shards + np.asarray(shard), n, seed, backwards=True)


def number_rows(df: DataFrame, order: list[str], number: str) -> DataFrame:
    """Number all rows from 0 without gaps in the order of ``order``; equal rows in any order.

    Rows are sorted into ranges, counted per range and numbered within it, so no task holds more
    than a range. Rows that are equal in ``order`` are spread by the partition they come from.
    """
    ranged = df.withColumn("_from", F.spark_partition_id()).repartitionByRange(*order, "_from")
    ranged = written(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order, "_from")
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(number, F.row_number().over(within) - 1 + F.col("_before"))
            .drop("_range", "_from", "_before"))


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: a seeded shuffle of all rows dealt over ``shards``.

    Shards differ by at most one row and their slots run from 0 without gaps. The result depends on
    the rows' order by ``order``, their number and the seed, not on partitions. Null keys sort
    first; repeated rows get a place each; an empty table stays empty. Other columns stay, but those
    named shard or slot are replaced.
    """
    numbered = written(number_rows(set_aside(df, order), order, "_row"), "numbered")
    n = numbered.count()

    @F.pandas_udf("long")
    def position(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), n, seed))

    placed = (numbered.withColumn("_position", position("_row"))
              .withColumn("shard", (F.col("_position") % shards).cast("int"))
              .withColumn("slot", F.floor(F.col("_position") / shards).cast("long")))
    return brought_back(placed, df.columns, order, added=["shard", "slot"])


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 17) -> DataFrame:
    """Shard and slot of every document, with its stored size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    sizes = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard_rows(sizes, ["doc_id", "text_crc32", "size"], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
