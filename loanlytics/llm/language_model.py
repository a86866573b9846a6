"""Score whole texts by a language model learned from the corpus.

Word counts over all training texts give the frequent words their own outputs in a gated recurrent
network, and every other word its share of the network's class for the rest. The network starts from a
bounded warm-up, then each shard of the corpus trains a copy on all of its texts, and the copies
are averaged: one vector a task, merged in groups of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm import gated_network as net
from loanlytics.llm.tables import read, written
from loanlytics.llm.texts import slices, words

#: Words with an output of their own; bounds the network, which every task holds.
OUTPUTS = 8192
#: Most frequent words whose counts every task holds; counts of the others are joined.
KNOWN_WORDS = 200_000
WARM_UP_TEXTS = 1000
WARM_UP_RATE, RATE = 0.005, 0.002
WARM_UP_LANES, LANES, SCORED_LANES = 32, 256, 512
SHARD_BYTES = 24 << 20
#: Vectors of parameters that one task merges at a time.
MERGED = 16
VECTORS = "part long, vector binary, weight double"
#: The token that ends each text; words hash to other values.
END = np.uint64(1)


def tokens(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by its end, and a bound more than there are texts."""
    hashes, sizes = [], []
    for part in slices(iter([texts]), "text"):
        found = words(part.column("text"), lower=True)
        hashes.append(np.insert(found.word_hashes(), np.cumsum(found.per_doc), END))
        sizes.append(found.per_doc + 1)
    return np.concatenate(hashes), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` and ``n``: how often each occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            token, n = np.unique(tokens(part)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], names=["token", "n"])

    counted = texts.select("text").mapInArrow(run, "token long, n long")
    return written(counted.groupBy("token").agg(F.sum("n").alias("n")), "counts")


class Vocabulary:
    """Counts of the most frequent tokens, and which of them the network has outputs for."""

    def __init__(self, counts: DataFrame):
        totals = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
        self.total, self.distinct = totals[0] or 0, totals[1]
        top = counts.orderBy(F.desc("n"), "token").limit(KNOWN_WORDS).toArrow()
        token, n = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
        # the end of a text always has an output, since every text begins after one
        rank = np.argsort(token != END, kind="stable")
        token, n = token[rank], n[rank]
        order = np.argsort(token)
        self.outputs = min(OUTPUTS, len(n))
        self.output_counts = n[: self.outputs]
        # words seen once tell how often a new one comes up
        self.once = totals[2] - int(np.count_nonzero(self.output_counts == 1))
        self.token, self.n = token[order], n[order]
        self.output = np.minimum(np.arange(len(n)), self.outputs)[order].astype(np.int32)

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token, -1 if it isn't among the frequent ones, and its output."""
        if not len(self.token):
            return np.full(len(wanted), -1), np.zeros(len(wanted), np.int32)
        i = np.minimum(np.searchsorted(self.token, wanted), len(self.token) - 1)
        there = self.token[i] == wanted
        return np.where(there, self.n[i], -1), np.where(there, self.output[i], self.outputs)

    @property
    def rest(self) -> int:
        return int(self.total - self.output_counts.sum())


def _lanes(part: pa.RecordBatch, vocabulary: Vocabulary, lanes: int) -> net.Lanes:
    token, bounds = tokens(part)
    return net.Lanes.of(vocabulary.look_up(token)[1], bounds, lanes, end=0)


def average(vectors: DataFrame) -> np.ndarray | None:
    """The weighted mean of the vectors, None without any.

    Each row has a ``part``, its number, a ``vector`` of 32-bit floats and a ``weight``. Groups of
    ``MERGED`` vectors become one until one is left, so that no task holds more than a group.
    """
    def merge(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("part")  # sums of floats depend on their order
        weights = group["weight"].to_numpy()
        total = sum(np.frombuffer(v.as_buffer(), np.float32) * w for v, w in zip(group["vector"], weights))
        return pa.table({"part": [key[0].as_py()], "vector": [(total / weights.sum()).astype(np.float32).tobytes()], "weight": [weights.sum()]})

    last = vectors.agg(F.max("part")).first()[0]
    while last:
        group = F.floor(F.col("part") / MERGED)
        vectors = vectors.groupBy(group.alias("group")).applyInArrow(merge, VECTORS)
        last //= MERGED
    found = vectors.first()
    return None if found is None else np.frombuffer(found.vector, np.float32)


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> net.Params:
    """Train on every text: a warm-up in one task, then all shards at once, averaged by their tokens."""
    start = net.initial(vocabulary.output_counts, vocabulary.rest)
    names, sizes = list(start), [start[k].size for k in start]

    def flat(params: net.Params) -> np.ndarray:
        return np.concatenate([params[k].ravel() for k in names])

    def shaped(values: np.ndarray) -> net.Params:
        parts = np.split(values.astype(np.float32), np.cumsum(sizes)[:-1])
        return {k: part.reshape(start[k].shape).copy() for k, part in zip(names, parts)}

    def warm_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params, moments = {k: v.copy() for k, v in start.items()}, None
        for part in slices(batches, "text"):
            moments = net.train(params, _lanes(part, vocabulary, WARM_UP_LANES), WARM_UP_RATE, moments)
        yield pa.RecordBatch.from_arrays([pa.array([flat(params).tobytes()])], names=["params"])

    n = texts.count()
    share = F.pmod(F.xxhash64(F.lit("warm-up"), "id"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, WARM_UP_TEXTS / max(1, n)))
    warm = texts.where(share).select("text").repartition(1).mapInArrow(warm_up, "params binary").first()
    base = flat(start) if warm is None else np.frombuffer(warm.params, np.float32)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved, weight = np.zeros(len(base)), 0.0
        for part in slices(batches, "text", SHARD_BYTES):
            params, lanes = shaped(base), _lanes(part, vocabulary, LANES)
            net.train(params, lanes, RATE)
            read = float(np.count_nonzero(lanes.text >= 0))
            moved += (flat(params) - base) * read
            weight += read
        if weight:
            yield pa.RecordBatch.from_arrays([pa.array([(moved / weight).astype(np.float32).tobytes()]), pa.array([weight])], names=["vector", "weight"])

    moved = average(written(texts.select("text").mapInArrow(shards, "vector binary, weight double")
                            .select(F.spark_partition_id().alias("part"), "vector", "weight"), "moved"))
    return shaped(base if moved is None else base + moved)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, under word frequencies and under the network.

    Learns from the rows where ``training`` holds. Returns the id, n_tokens, n_known (seen in training),
    train_tokens, base_score (frequencies with one added to each count) and score. A null or empty
    text has only its end. Repeated rows and null ids get a result each. Without training texts,
    every token is unknown and both scores are zero.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), training.alias("training"))
    learned = texts.where("training")
    counts = count_tokens(learned)
    vocabulary = Vocabulary(counts)
    params = train_network(learned, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            token, bounds = tokens(part)
            n, output = vocabulary.look_up(token)
            text = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            score = net.log_likelihoods(params, net.Lanes.of(output, bounds, SCORED_LANES, end=0), part.num_rows) / np.log(10)
            logs, rest = np.log10(np.maximum(n, 0) + 1.0), output == vocabulary.outputs
            own = np.where(rest, np.log10(np.maximum(n, 1)), 0.0)
            known = np.bincount(text, n > 0, part.num_rows).astype(np.int64)
            rare = np.flatnonzero(n < 0)
            ends = pa.array(np.searchsorted(text[rare], np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(bounds)), pa.array(known), pa.array(np.bincount(text, logs, part.num_rows)),
                 pa.array(score + np.bincount(text, own, part.num_rows)), pa.array(np.bincount(text, rest, part.num_rows)),
                 pa.ListArray.from_arrays(ends, pa.array(token[rare].view(np.int64)))],
                names=["id", "n_tokens", "known", "logs", "score", "rest", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = texts.select("id", "text").mapInArrow(
        run, f"id {kind}, n_tokens long, known long, logs double, score double, rest double, rare array<long>")
    scored = written(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    # the words that tasks don't hold: a new one counts as the one unknown word
    rare = (scored.select("_row", F.explode("rare").alias("token")).join(counts, "token").groupBy("_row")
            .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("plus_one"), F.sum(F.log10("n")).alias("plain")))
    whole = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    unknown, rest = float(np.log10(vocabulary.once + 1)), float(np.log10(vocabulary.rest + vocabulary.once + 1))
    joined = scored.withColumn("n_rare", F.size("rare")).drop("rare").join(rare, "_row", "left").fillna(0, ["found", "plus_one", "plain"])
    return joined.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.col("found")).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("plus_one") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + F.col("plain") + (F.col("n_rare") - F.col("found")) * unknown - F.col("rest") * rest).alias("score"))


def held_out() -> Column:
    """The seventh of documents that the model never learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document."""
    scored = score_texts(read(spark, data_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
