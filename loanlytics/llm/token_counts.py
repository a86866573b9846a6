"""Count the tokens of whole texts; huge texts are encoded in overlapping chunks.

Two chunks are spliced where both have a token edge in their overlap that the tokenizer makes
whatever stands further left or right: byte-level tokenizers split a text before they merge bytes,
and these splits need only the two characters beside them. Where an overlap has no such edge, it is
widened, in the end to a chunk that covers both.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from loanlytics.llm.tables import read
from loanlytics.llm.texts import slices

#: Characters encoded at once, and by which neighbouring chunks overlap at first.
CHUNK = 50_000
OVERLAP = 200
BATCH = 64

#: Between these characters a byte-level tokenizer always splits: the end of a run of letters, of
#: numbers, or of anything before white space.
SPLIT = regex.compile(r"(?<=\p{L})\P{L}|(?<=\p{N})\P{N}|(?<=\S)[ \t\r\n]")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


class Chunk:
    """The tokens of text[start:end], by where in the whole text each begins and ends."""

    def __init__(self, encode: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, end
        offsets = encode.encode(text[start:end], add_special_tokens=False).offsets
        self.begins, self.ends = np.array(offsets, dtype=np.int64).reshape(-1, 2).T + start

    def has_edge(self, at: int) -> bool:
        """Whether no token lies across this place."""
        return int(np.searchsorted(self.begins, at)) == int(np.searchsorted(self.ends, at, "right"))

    def count(self, low: int, high: int) -> int:
        return int(np.searchsorted(self.begins, high) - np.searchsorted(self.begins, low))


def common_edge(text: str, left: Chunk, right: Chunk, low: int, longest_special: int) -> int | None:
    """The last splice place from ``low`` on, or None.

    Special strings are tokens too. A place nearer to a chunk's edge than their length doesn't
    count, so that one of the chunks holds a special string around it whole.
    """
    first = max(low, right.start + longest_special)
    places = [m.start() for m in SPLIT.finditer(text, max(first, 1), max(left.end - longest_special, 0))]
    return next((p for p in reversed(places) if left.has_edge(p) and right.has_edge(p)), None)


def count_long(text: str, encode: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, as if it were encoded whole."""
    longest_special = max((len(t.content) for t in encode.get_added_tokens_decoder().values()), default=0)
    total = done = 0  # tokens before the place ``done``, which is an edge
    left = Chunk(encode, text, 0, min(chunk, len(text)))
    while left.end < len(text):
        end, wide, edge = min(left.end + chunk, len(text)), overlap, None
        while edge is None and left.end - wide > done:
            right = Chunk(encode, text, left.end - wide, end)
            edge = common_edge(text, left, right, done + 1, longest_special)
            wide *= 2
        if edge is None:  # no edge anywhere: go on with a chunk that covers both, and larger steps
            chunk = 2 * max(chunk, left.end - left.start)
            left = Chunk(encode, text, left.start, min(left.start + chunk, len(text)))
        else:
            total, done, left = total + left.count(done, edge), edge, right
    return total + left.count(done, len(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", out: str = "n_tokens",
                 keep: Sequence[str] | None = None, chunk: int = CHUNK) -> DataFrame:
    """Each row of ``docs`` with the number of tokens of its whole text in ``out``.

    ``keep`` names the columns to return beside it, by default all. ``tokenizer_path`` names a
    byte-level tokenizer of the tokenizers library. No begin, end or padding tokens are added, and
    nothing is cut; special strings inside a text are the tokens that the library makes of them. A
    null or empty text has none. Repeated rows stay, a column named as ``out`` is replaced, and an
    empty table stays empty.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != out]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(out, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path)
        for part in slices(batches, text_col, max_rows=BATCH):
            texts = part.column(text_col).to_pylist()
            counts = np.zeros(len(texts), dtype=np.int64)
            short = [i for i, t in enumerate(texts) if t and len(t) <= chunk]
            for i, found in zip(short, encode.encode_batch_fast([texts[i] for i in short], add_special_tokens=False)):
                counts[i] = len(found)
            for i, text in enumerate(texts):
                if text and len(text) > chunk:
                    counts[i] = count_long(text, encode, chunk)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(counts)], names=[*kept, out])

    return docs.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a context of ``limit`` tokens.

    ``tokenizer_path`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = read(spark, data_dir, "documents").select("doc_id", "text", n_bytes)
    return count_tokens(docs, path, keep=["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > limit)
