"""Words of whole Arrow string columns as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
Words are hashed for a whole batch at once: with ``P`` the running sum of
``byte * BASE**position`` (modulo 2**64), a word from ``a`` to ``b`` has the
position-free hash ``(P[b] - P[a]) * BASE**-a``.  No Python object is made per
word, so a batch costs a few nanoseconds per byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20
_LONG = 1 << 16
PART_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(_BLOCK, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of ``x``."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_parts(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts in ``columns`` take about ``PART_BYTES``, as far as whole rows allow.

    The arrays made from a text take many times its own space.
    """
    for batch in batches:
        step = max(1, PART_BYTES * batch.num_rows // max(1, sum(batch.column(c).nbytes for c in columns)))
        for first in range(0, batch.num_rows, step):
            yield batch.slice(first, step)


def utf8_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the start of each row in them (nulls are empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or at[0] == at[-1]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[starts[i]:ends[i]]``; equal bytes give equal hashes.

    Spans are in order and do not overlap.  Those over 64 KiB are hashed one by one.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    long = ends - starts > _LONG
    for i in np.flatnonzero(long):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    short = np.flatnonzero(~long)
    a, b = starts[short], ends[short]
    up, down = _powers(_BASE), _powers(_INVERSE)
    hashes = np.empty(len(short), dtype=np.uint64)
    at = 0
    while at < len(short):
        first = a[at]
        cut = int(np.searchsorted(b, first + _BLOCK - 1, "right"))
        block = data[first : b[cut - 1]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=sums[1:])
        s, e = a[at:cut] - first, b[at:cut] - first
        hashes[at:cut] = (sums[e] - sums[s]) * down[s]
        at = cut
    out[short] = mix(hashes + (b - a).astype(np.uint64))
    return out


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each row the number of words before it."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, rows)


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a string column, and for each row the number of words before it.

    ``lower`` folds A to Z first.  Row ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """
    data, rows = utf8_of(column)
    starts, ends, bounds = word_spans(data, rows)
    return span_hashes(_LOWER[data] if lower else data, starts, ends), bounds
