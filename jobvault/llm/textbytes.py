"""Texts as numpy byte arrays: rows cut into blocks, words and their hashes without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer single text forms a block of its own.
BLOCK = 1 << 20

#: Word separators: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def blocks(column: pa.Array, limit: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``limit`` bytes: first row, row after the last, bytes, offsets of the rows in them.

    A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    _, starts, values = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of non-separator bytes, and per row the index of its first word (one more at the end)."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = ~SPACE[data]
    open_ = np.ones(n + 1, bool)
    open_[1:n] = ~solid[:-1]
    open_[offsets] = True
    close = np.ones(n + 1, bool)
    close[1:n] = ~solid[1:]
    close[offsets] = True
    starts = np.flatnonzero(solid & open_[:n])
    ends = np.flatnonzero(solid & close[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_held: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse; the longest asked for so far are kept."""
    if not _held or len(_held[0]) < size:
        _held.clear()
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(max(size, 1 << 18), base, np.uint64)
            p[0] = 1
            _held.append(np.multiply.accumulate(p, out=p))
    return _held[0], _held[1]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial hash modulo 2**64, one longer than the data."""
    up, _ = _powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.take(_RANDOM, data, out=out[1:], mode="clip")
    out[1:] *= up[: len(data)]
    np.cumsum(out[1:], out=out[1:])
    return out


def string_hash(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Prefix sums for strings laid end to end, each hashed with powers of its own.

    ``out[start + n] - out[start]`` is the hash of a string's first ``n`` bytes,
    comparable between strings. The powers reach only as far as the longest string.
    """
    up, _ = _powers(int(sizes.max(initial=0)) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.take(_RANDOM, data, out=out[1:], mode="clip")
    first = np.repeat(starts.astype(np.int32), sizes)
    for k in range(0, len(data), BLOCK):
        inside = np.arange(k, min(k + BLOCK, len(data)), dtype=np.int32) - first[k : k + BLOCK]
        out[1 + k : 1 + k + BLOCK] *= up[inside]
    np.cumsum(out[1:], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of the data that ``prefix`` belongs to; equal bytes have equal hashes anywhere."""
    _, down = _powers(len(prefix))
    return (prefix[ends] - prefix[starts]) * down[starts]


def window_hash(prefix: np.ndarray, width: int) -> np.ndarray:
    """:func:`span_hash` of every run of ``width`` bytes."""
    size = max(0, len(prefix) - width)
    _, down = _powers(len(prefix))
    return (prefix[width:] - prefix[:size]) * down[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
