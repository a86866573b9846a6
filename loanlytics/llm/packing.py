"""Pack tokenized documents into fixed-length sequences by the sum-of-squares rule.

Each piece goes to the fill level that keeps the sum of squared counts of partly filled windows
smallest, so that no level piles up and gaps keep finding pieces that fit them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read
from loanlytics.llm.texts import slices

LENGTH = 2048
END_ID = 1
MAX_OPEN = 4096
CACHED_WORDS = 400_000

#: Where byte-level BPE cuts a text first; no token crosses these cuts.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"

_INNER_SPACE = re.compile(r"\s \s")


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    A byte-level tokenizer never joins a word with the space before the next one, so words are
    encoded once and looked up after that. Texts with longer runs of white space are encoded whole.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("words", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes() for text in texts]

    def __call__(self, text: str) -> bytes:
        if _INNER_SPACE.search(text):
            return self._encode([text])[0]
        first, *rest = text.split(" ")
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = [w for w in set(rest) if w not in self.words]
        self.words.update(zip(new, self._encode([" " + w for w in new])))
        return self._encode([first])[0] + b"".join(map(self.words.__getitem__, rest))


Piece = tuple[int, int, bytes]  # document, its ids before this piece, the piece's ids


class Windows:
    """Partly filled windows of one stream of pieces, by fill level."""

    def __init__(self, length: int, max_open: int = MAX_OPEN):
        self.length, self.max_open = length, max_open
        self.counts = np.zeros(length + 1, dtype=np.int64)
        self.at: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece of at most a window's length; returns the windows that are complete now."""
        size = len(piece[2]) // 4
        if size == self.length:
            return [[piece]]
        counts, room = self.counts, self.length - size
        # the change of the sum of squares by moving a window from level h to h + size, halved
        change = counts[size:] - counts[: room + 1] + 1.0
        change[room] = 0.5 - counts[room]
        change[counts[: room + 1] == 0] = np.inf
        change[0] = counts[size] + 0.5
        level = room - int(np.argmin(change[::-1]))
        window = self.at[level].pop() if level else []
        counts[level] -= bool(level)
        window.append(piece)
        if level == room:
            return [window]
        counts[level + size] += 1
        self.at.setdefault(level + size, []).append(window)
        return self.close()[:-1] if counts.sum() > self.max_open else []

    def close(self) -> list[list[Piece]]:
        """Fill the gaps of the fullest windows with cut pieces of the emptiest ones.

        Returns the windows, all complete but the last, which stays open for later pieces.
        """
        windows = [w for level in sorted(self.at, reverse=True) for w in self.at[level]]
        self.counts[:] = 0
        self.at = {}
        done = []
        while windows:
            window = windows.pop(0)
            room = self.length - sum(len(p[2]) for p in window) // 4
            while room and windows:
                doc, start, ids = windows[-1].pop()
                window.append((doc, start, ids[: 4 * room]))
                if len(ids) > 4 * room:
                    windows[-1].append((doc, start + room, ids[4 * room :]))
                if not windows[-1]:
                    windows.pop()
                room -= len(window[-1][2]) // 4
            done.append(window)
        if done and (level := sum(len(p[2]) for p in done[-1]) // 4) < self.length:
            self.counts[level] = 1
            self.at = {level: [done[-1]]}
        elif done:
            done.append([])
        return done


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of ``length`` ids.

    Each text is encoded by the rank file ``tokenizer`` and ends with ``end_id``. Returns a row
    per piece: the id, start (the document's ids before it), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset. Each partition packs its own rows, with at most
    one sequence that isn't full; ``MAX_OPEN`` windows are open at a time. A null text is empty and
    gives only the end. Repeated rows are packed each; null ids stay null.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()
    schema = "id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # made for each task: Python workers outlive it, and would keep the words it has seen
        encode, windows = Encoder(tokenizer), Windows(length)
        sequence = TaskContext.get().partitionId() << 33

        def rows(complete: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out: list[list] = [[] for _ in range(7)]
            for window in complete:
                offset = 0
                for (doc_id, total), start, ids in window:
                    size = len(ids) // 4
                    for column, value in zip(out, (doc_id, start, size, ids, total, sequence, offset)):
                        column.append(value)
                    offset += size
                sequence += bool(window)
            if out[0]:
                types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                                 names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for part in slices(batches, "text"):
            id_type = part.schema.field("id").type
            complete: list[list[Piece]] = []
            for doc_id, text in zip(part.column("id").to_pylist(), part.column("text")):
                ids = encode(text.as_py() or "") + end
                doc = (doc_id, len(ids) // 4)
                for at in range(0, len(ids), 4 * length):
                    complete += windows.place((doc, at // 4, ids[at : at + 4 * length]))
            yield from rows(complete)
        yield from rows(windows.close())

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, schema.format(kind)).withColumnRenamed("id", id_col)


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; a checksum stands for each piece's ids.

    ``tokenizer`` defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack(read(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
