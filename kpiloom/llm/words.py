"""Words of many texts at once, as numpy arrays: places and 64-bit hashes.

Words are the runs of characters other than space and ASCII tab to carriage return. All
arrays are computed from the UTF-8 bytes, with no Python object per word. Hashes depend on
the words alone, so every task of every run computes the same ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit integers whose output bits all depend on all input bits."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_STEP = int(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Per word its text (row), first byte, end byte and hash; per text its first word."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a string array without NULLs; ``lower`` hashes A-Z as a-z."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    black = ~_BLANK[raw]
    first, last = black.copy(), black.copy()
    first[1:] &= ~black[:-1]
    last[:-1] &= ~black[1:]
    cuts = ends[(ends > 0) & (ends < len(raw))]
    first[cuts] = black[cuts]
    last[cuts - 1] = black[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(ends, start, "right") - 1
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    if not len(start):
        return Words(row, start, end, np.zeros(0, np.uint64), bounds)
    length = end - start
    place = np.cumsum(length) - length
    at = np.arange(int(length.sum()), dtype=np.uint64) - np.repeat(place, length).astype(np.uint64)
    values = (_LOWER if lower else _BYTES)[raw[black]] * (mix(at + np.uint64(1)) | np.uint64(1))
    return Words(row, start, end, mix(np.add.reduceat(values, place) + length.astype(np.uint64)), bounds)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; item i covers words i to i + n - 1."""
    if len(hashes) < n:
        return hashes[:0]
    out, width = None, 0
    piece, size = hashes, 1
    while True:
        if n & size:
            if out is None:
                out = piece
            else:
                out = out[: len(piece) - width] * np.uint64(pow(_STEP, size, 1 << 64)) + piece[width:]
            width += size
        size *= 2
        if size > n:
            return out[: len(hashes) - n + 1]
        piece = piece[: max(0, len(piece) - size // 2)] * np.uint64(pow(_STEP, size // 2, 1 << 64)) + piece[size // 2 :]


def text_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()
