"""Arrow batches of texts as flat numpy arrays: words, lines and their 64-bit hashes.

A batch is one byte array with document offsets, so tokenizing and hashing cost a few vector
operations per byte and no Python step per word. A word is a run of bytes other than the space
and the controls 9 to 13; no other white space separates words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest array seen."""

    up = _powers(BASE, 1)
    down = _powers(INVERSE, 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(BASE, n), _powers(INVERSE, n)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for many ranges, from one running sum."""
    up, down = _Powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring values; empty if there are fewer."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(hashes, starts, starts + size)


@dataclass
class Texts:
    """Some documents of a batch: their bytes, offsets and words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_doc: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), self.per_doc)

    def word_hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and len(texts) + 1 offsets; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, lower: bool) -> Texts:
    """Find the words of all texts; ``lower`` maps A-Z to a-z first."""
    data, offsets = flat(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return Texts(data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES,
           max_rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one longer text.

    After the last one, Arrow's unused memory goes back to the system: a worker may stay idle for long.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, min(at + max_rows, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1))
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for each i, zero for an empty range."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
