"""Group spelling variants: words one edit apart, each led to the much more frequent word near it.

Pairs are found by asymmetric chunks. The longer word of a pair contributes its two halves; the
other contributes its positional grams of the same lengths. One edit leaves one half whole, in its
place or moved by one, so each pair meets at a half and is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlytics.llm.tables import written
from loanlytics.llm.texts import flat, slices

MIN_LENGTH = 5
MIN_COUNT = 3
RATIO = 2
#: Words with the same half that one task compares with others; more are dealt to several tasks.
SHARE = 4_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LATIN_1 = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8, and of no other character


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each longest run of A-Z, a-z and U+00C0 to U+00FF in each text."""
    lead = data == _LATIN_1
    inside = _LETTER[data] | lead
    inside[1:] |= lead[:-1]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(inside & (edge[:-1] | ~before[:-1]))
    return starts, np.flatnonzero(inside & (edge[1:] | ~after[1:])) + 1


def _counts(texts: pa.Array, min_length: int) -> pa.RecordBatch:
    data, offsets = flat(texts)
    starts, ends = letter_runs(data, offsets)
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    letters = _LOWER[data[np.cumsum(inside[:-1], dtype=np.int8) > 0]]
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    found = runs.value_counts()
    words = found.field("values").cast(pa.large_string()).cast(pa.string())
    batch = pa.RecordBatch.from_arrays([words, found.field("counts")], names=["word", "n"])
    return batch.filter(pc.greater_equal(pc.utf8_length(words), min_length))


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: every lower-cased run of letters with enough letters and occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield _counts(part.column("text"), min_length)

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _half(length: Column, second: bool, text: Column, moved: Column | int = 0) -> Column:
    """Key of a half of a word with ``length`` letters, read from ``text`` with the half moved left."""
    cut = F.floor(length / 2).cast("int")
    half = F.substring(text, cut + 1 - moved, length - cut) if second else F.substring(text, F.lit(1), cut)
    return F.xxhash64(length, F.lit(second), half)


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of words that one inserted, deleted or replaced letter turns into each other, once.

    ``words`` has distinct words of two letters or more. Returns word, n, near and near_n.
    """
    length, word = F.length("word"), F.col("word")
    halves = words.select("word", "n", F.explode(F.array(_half(length, False, word), _half(length, True, word))).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(
        *[_half(length + longer, second, word, longer) for longer in (0, 1) for second in (False, True)])).alias("key"))
    # a half that very many words share is compared in parts, by several tasks
    busy = (halves.groupBy("key").agg(F.floor(F.count("*") / SHARE).cast("int").alias("more"))
            .where("more > 0"))
    more = F.coalesce("more", F.lit(0))
    halves = halves.join(busy, "key", "left").withColumn("part", F.pmod(F.hash("word"), more + 1)).drop("more")
    grams = grams.join(busy, "key", "left").withColumn("part", F.explode(F.sequence(F.lit(0), more))).drop("more")
    once = (F.length("near") < length) | (F.col("near") < word)
    return (halves.join(grams, ["key", "part"]).where(once & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "n", "near", "near_n").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that following its ``form`` leads to.

    Each round doubles the steps followed. A form is more frequent than its word, so there are no
    circles, and each round's table is written, so a lost executor costs one round at most.
    """
    found = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "roots")
    while found.where("open").head(1):
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = written(found.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "roots")
    return found.select("word", "root")


def variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
             ratio: int = RATIO) -> DataFrame:
    """Every frequent word of all texts with the form that it is a variant of.

    A word's form is its most frequent near word (ties to the first in code-point order) if that
    occurs at least ``ratio`` times (2 or more) as often, else null; its root is where following
    the forms ends. Returns word, form, root, n, n_near and form_n. Null, empty and letterless
    texts add nothing, repeated rows count each time, other columns are ignored, and an empty table
    gives no rows.
    """
    words = written(word_counts(docs, text_col, min_length, min_count), "words")
    pairs = written(near_pairs(words), "near")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = words.join(best, "word", "left")
    is_variant = F.col("form_n") >= ratio * F.col("n")
    found = written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(is_variant, F.col("form")).alias("form"),
                                 F.when(is_variant, F.col("form_n")).alias("form_n")), "forms")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
