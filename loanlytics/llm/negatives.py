"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every anchor is scored against every row, block by block, twice: first to find its positives, then
to keep of each block the few rows that can be among the first below a positive. What is kept is
packed into (anchor, descending score, id) keys and shuffled by anchor with a secondary sort. One
pass over each sorted partition then opens a window at each positive and emits the negatives that
follow, so that no anchor's rows are ever held together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlytics.llm.tables import written

ANCHOR_BLOCK = 8_000
ROW_BLOCK = 32_000
SCORE_ROWS = 256

#: A packed key: anchor, falling score, 0 for a positive or 1 for a negative, and the row's id.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
_SIGN = np.uint64(1 << 63)
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack_keys(anchors: np.ndarray, scores: np.ndarray, negative: bool, ids: np.ndarray) -> pa.Array:
    """Keys as bytes that sort by anchor, falling score, positives first, then id."""
    keys = np.empty(len(ids), dtype=KEY)
    keys["anchor"] = anchors.astype(np.int64).view(np.uint64) ^ _SIGN
    keys["score"] = ~(scores.astype(np.int64).view(np.uint64) ^ _SIGN)
    keys["negative"] = negative
    keys["id"] = ids.astype(np.int64).view(np.uint64) ^ _SIGN
    return pa.Array.from_buffers(pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys)]).cast(pa.binary())


def unpack_key(key: bytes) -> tuple[int, int, int, int]:
    """Anchor, score, whether negative, and id of a packed key."""
    anchor, score, row = (int.from_bytes(key[i : i + 8], "big") for i in (0, 8, 17))
    return anchor - (1 << 63), (1 << 63) - 1 - score, key[16], row - (1 << 63)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """floor(256 * x) of all components, a row per vector; missing ones are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256)
    return out


def _score_rows(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, slice]]:
    """For some anchors at a time: scores with all rows (sorted by id), same label, same id."""
    vectors = [t["vector"].combine_chunks() for t in (anchors, rows)]
    width = max(int(np.diff(v.offsets.to_numpy()).max(initial=0)) for v in vectors)
    a, b = (_matrix(v, width) for v in vectors)
    largest = float(np.linalg.norm(a, axis=1).max(initial=0)) * float(np.linalg.norm(b, axis=1).max(initial=0))
    # sums of whole numbers are exact below these bounds; others take the slow way
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    a, b = a.astype(kind), b.astype(kind).T.copy()
    labels, _ = pd.factorize(np.concatenate([t["label"].to_numpy() for t in (anchors, rows)]))
    own, ids = anchors["anchor_id"].to_numpy(), rows["vec_id"].to_numpy()
    for low in range(0, len(a), SCORE_ROWS):
        part = slice(low, min(len(a), low + SCORE_ROWS))
        scores = (a[part] @ b).astype(np.int64)
        yield scores, labels[part, None] == labels[None, len(a) :], own[part, None] == ids[None, :], part


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first, ties by place."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.concatenate((np.flatnonzero(scores > least), np.flatnonzero(scores == least)))[:k]
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((at, -scores[at]))]


def positives_of_block(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each anchor's k best rows of its own label in this block."""
    rows = rows.sort_by("vec_id")
    ids, found = rows["vec_id"].to_numpy(), [(np.zeros(0, np.int64),) * 3]
    for scores, same, own, part in _score_rows(anchors, rows):
        for anchor, row, ok in zip(anchors["anchor_id"].to_numpy()[part], scores, same & ~own):
            at = np.flatnonzero(ok)
            at = at[_first(row[at], k)]
            found.append((np.full(len(at), anchor), ids[at], row[at]))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["anchor_id", "vec_id", "score"])


def negatives_of_block(anchors: pa.Table, rows: pa.Table, k: int, floor: int) -> pa.Table:
    """Keys of the rows that can be among an anchor's first k negatives below one of its positives."""
    rows = rows.sort_by("vec_id")
    ids, found = rows["vec_id"].to_numpy(), [(np.zeros(0, np.int64),) * 3]
    tops = anchors["positive_scores"].to_pylist()
    for scores, same, _, part in _score_rows(anchors, rows):
        for anchor, top, row, ok in zip(anchors["anchor_id"].to_numpy()[part], tops[part], scores, ~same):
            top = [t for t in top if t >= 0]  # nothing lies between a share of a negative score and that score
            if not top:
                continue
            at = np.flatnonzero(ok & (row <= max(top)) & (100 * row >= floor * min(top)))
            at = at[np.argsort(-row[at], kind="stable")]
            falling = -row[at]
            near = np.zeros(len(at), dtype=bool)
            for first in np.searchsorted(falling, np.negative(top)):
                near[first : first + k] = True
            found.append((np.full(near.sum(), anchor), ids[at[near]], row[at[near]]))
    anchor, row, score = (np.concatenate(c) for c in zip(*found))
    return pa.table([pack_keys(anchor, score, True, row)], names=["key"])


def negatives_in_order(keys: Iterator[bytes], k: int, floor: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Read sorted keys once: each positive opens a window, the next k negatives in reach fill it."""
    current, windows = None, []
    for key in keys:
        anchor, score, negative, row = unpack_key(key)
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, score, 0])
            continue
        windows = [w for w in windows if w[2] < k and floor * w[1] <= 100 * score]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], row, window[1], score


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, floor: int = 80,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The first ``negatives`` rows of other labels below each of an anchor's first ``positives`` rows.

    A score is the inner product of floor(256 * x) of both vectors; higher ones come first, ties by
    id; a score beyond 64 bits wraps around. A negative scores between ``floor`` percent of its positive's score and all of it. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a
    null id, label or vector, or a null or non-finite component, take no part. Of rows that repeat
    an id, the one with the largest vector, then label, counts. A component that one vector lacks adds
    nothing. Other columns are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.struct(F.col(vector_col).alias("vector"), F.col(label_col).alias("label"),
                                                             F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    rows = written(rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"), "vectors")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("a")).first()
    a_blocks, r_blocks = 1 + sizes.a // ANCHOR_BLOCK, 1 + sizes.n // ROW_BLOCK

    def dealt(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("vec_id", "vector", "label", dealt("vec_id", r_blocks).alias("r"), every(a_blocks).alias("a")).groupBy("a", "r")
    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "vector", "label")

    def in_blocks(found: DataFrame) -> DataFrame:
        return found.select("*", dealt("anchor_id", a_blocks).alias("a"), every(r_blocks).alias("r")).groupBy("a", "r")

    best = in_blocks(anchors).cogroup(candidates).applyInArrow(
        lambda a, b: positives_of_block(a, b, positives), "anchor_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = written(best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")
    tops = best.groupBy("anchor_id").agg(F.collect_list("score").alias("positive_scores"))
    known = anchors.join(tops, "anchor_id").toDF("anchor_id", "vector", "label", "positive_scores")
    below = in_blocks(known).cogroup(candidates).applyInArrow(
        lambda a, b: negatives_of_block(a, b, negatives, floor), "key binary")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            key = pack_keys(*(b.column(c).to_numpy() for c in ("anchor_id", "score")), False, b.column("vec_id").to_numpy())
            yield pa.RecordBatch.from_arrays([key], names=["key"])

    keys = written(below.unionByName(best.mapInArrow(packed, "key binary")), "keys")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = keys.rdd.map(lambda r: (bytes(r.key), None)).repartitionAndSortWithinPartitions(
        partitions, lambda key: zlib.crc32(key[:8]))
    found = in_order.mapPartitions(lambda pairs: negatives_in_order((key for key, _ in pairs), negatives, floor))
    return spark.createDataFrame(found, RESULT, verifySchema=False)
