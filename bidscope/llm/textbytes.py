"""Texts as numpy byte arrays inside Arrow tasks.

A column slice is one UTF-8 buffer plus offsets, so word boundaries and
hashes of a few megabytes of text are computed in a handful of array
operations instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Multiplier of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_class(inside: str) -> np.ndarray:
    """Truth table over bytes: True for the bytes of ``inside`` (as Latin-1)."""
    table = np.zeros(256, bool)
    table[list(inside.encode("latin-1"))] = True
    return table


BLANK = byte_class("\t\n\v\f\r ")


@dataclass
class Words:
    """Byte runs of a slice; ``first[i]:first[i + 1]`` are those of document i."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``max_bytes`` of text; a longer document stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a string column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of True; none crosses a document, or a byte flagged in ``cuts``."""
    n = len(inside)
    fresh = np.zeros(n + 1, bool)
    fresh[offsets] = True
    if cuts is not None:
        fresh[:n] |= cuts
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:n]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | fresh[1:n]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def _power(which: int, base: int, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hash` reads the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(0, _BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``starts:ends``; equal bytes have equal hashes."""
    inverse = _power(1, _INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def window_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring values, in order."""
    n = len(hashes) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(width):
        if n > 0:
            out = (out ^ hashes[k:k + n]) * np.uint64(_BASE)
    return mix(out)
