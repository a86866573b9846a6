"""Quality rules on repetition: how much of a text lies in repeated word n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read
from loanlytics.llm.texts import mix, range_hashes, slices, sums, window_hashes, words

#: Largest share of a text's word characters that may lie in n-grams seen earlier in the text.
MAX_COVERAGE = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
#: Largest share of its characters in lines seen earlier in the text.
MAX_LINE_COVERAGE = 0.30
MIN_WORDS = 20
BASE_WINDOW = 8
MAX_REPEATED_WORDS_PCT = 30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, some = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    some[order[1:][same]] = True
    some[order[:-1][same]] = True
    return later, some


def _covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``size`` words beginning at one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: the counts of ``_COUNTS``, the characters in repeated n-grams by length, and in lines."""
    found = words(texts, lower=False)
    doc, n = found.doc, len(found.starts)
    bounds = np.concatenate(([0], np.cumsum(found.per_doc)))
    whole = (found.data & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(whole)))
    chars = before[found.ends] - before[found.starts]
    out = {"n_words": found.per_doc, "word_chars": sums(chars, bounds),
           "n_symbols": sums(_SYMBOL[found.data], found.offsets)}

    hashes = found.word_hashes()
    salt = mix(doc.astype(np.uint64) + np.uint64(1))
    left = np.arange(n)
    for size in sorted(MAX_COVERAGE):
        # a repeated window begins with a repeated shorter window, so only those are looked at
        left = left[left + size <= n]
        left = left[doc[left] == doc[left + size - 1]]
        later, some = _repeats(window_hashes(hashes, size)[left] ^ salt[left])
        out[f"in_{size}"] = sums(chars * _covered(left[later], size, n), bounds)
        left = left[some]
        if size == BASE_WINDOW:
            out["n_repeat_words"] = sums(_covered(left, size, n), bounds)

    breaks = np.flatnonzero(found.data == 10)
    cuts = np.unique(np.concatenate((found.offsets, breaks + 1)))
    starts, ends = cuts[:-1], cuts[1:].copy()
    ends[found.data[ends - 1] == 10] -= 1
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_doc = np.searchsorted(found.offsets, starts, "right") - 1
    later, _ = _repeats(range_hashes(found.data, starts, ends) ^ mix(line_doc.astype(np.uint64) + np.uint64(1)))
    out["n_dup_lines"] = np.bincount(line_doc[later], minlength=found.n_docs)
    length = before[ends] - before[starts]
    out["in_lines"] = np.bincount(line_doc[later], weights=length[later], minlength=found.n_docs).astype(np.int64)
    out["line_chars"] = np.bincount(line_doc, weights=length, minlength=found.n_docs).astype(np.int64)
    return out


def repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, repetition coverage and verdict for every text.

    Returns the id, the counts, ``coverage`` (largest share of word characters in repeated n-grams,
    as a part of what is allowed for that length), ``line_coverage``, ``base_failed`` and ``kept``.
    A null or empty text has zero counts and fails for having too few words. Repeated rows and null
    ids are kept, each with its own result.
    """
    sizes = sorted(MAX_COVERAGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            m = measure(part.column("text"))
            share = np.max([m[f"in_{s}"] / MAX_COVERAGE[s] for s in sizes], axis=0) / np.maximum(1, m["word_chars"])
            lines = m["in_lines"] / np.maximum(1, m["line_chars"])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(m[c], pa.int64()) for c in _COUNTS), pa.array(share), pa.array(lines)],
                names=["id", *_COUNTS, "coverage", "line_coverage"])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    measured = rows.mapInArrow(run, f"id {kind}, {counts}, coverage double, line_coverage double")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS_PCT * F.col("n_words")))
    return (measured.withColumnRenamed("id", id_col).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("coverage") <= 1) & (F.col("line_coverage") <= MAX_LINE_COVERAGE)))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and the quality verdict of every document."""
    return repetition(read(spark, data_dir, "documents"))
