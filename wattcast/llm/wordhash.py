"""Hashes of words and of word shingles, computed with numpy over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Text hashed at once; a longer document is a group of its own.
GROUP_BYTES = 1 << 18

_WHITE_SPACE = b"\t\n\x0b\x0c\r "
_FACTOR = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 64, 256, np.uint64)
    values[65:91] = values[97:123]
    values[list(_WHITE_SPACE)] = 0
    return values


_BYTE_VALUES = _byte_values()
_SHINGLE_FACTORS = np.random.default_rng(21).integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective mix of unsigned 64-bit integers whose every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd factor modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            series = np.full(max(n, GROUP_BYTES), factor, np.uint64)
            series[0] = 1
            _powers[i] = np.cumprod(series, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def binary_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column without NULLs."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data if data is not None else b"", np.uint8)


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets from 0, bytes) of successive rows with up to ``limit`` bytes, one row at least."""
    offsets, data = binary_view(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and each text's first word there.

    Words are runs of bytes other than ASCII white space; ASCII letters count as lower case.
    """
    values = _BYTE_VALUES[data]
    begins = values != 0
    inner = begins[:-1].copy()
    inner[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    begins[1:] &= ~inner
    starts = np.flatnonzero(begins)
    up, down = powers(len(data))
    hashes = np.add.reduceat(values * up, starts) * down[starts] if len(starts) else np.zeros(0, np.uint64)
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the hashes of its word shingles in order.

    A text of fewer words than a shingle has one, of all its words; a text without words has none.
    """
    words, first = word_hashes(offsets, data)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    sums = np.zeros(n, np.uint64)
    for i, factor in enumerate(_SHINGLE_FACTORS):
        sums += words[i:i + n] * factor
    sums = mixed(sums)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS or a == b:
            yield sums[a:max(a, b - SHINGLE_WORDS + 1)]
        else:
            yield mixed(np.sum(words[a:b] * _SHINGLE_FACTORS[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
