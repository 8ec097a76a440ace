"""Word hashes of Arrow text columns, computed on whole byte buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those six bytes never occur inside a
multi-byte UTF-8 character, so splitting the raw buffer equals splitting the
text, and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all bits (a bijection)."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), bounds


def word_spans(data: np.ndarray, bounds: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts, its space flags, and how many words each row has."""
    space = apart[data]
    first = ~space
    first[1:] &= space[:-1]
    rows = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[rows] = ~space[rows]
    starts = np.flatnonzero(first)
    return starts, space, np.diff(np.searchsorted(starts, bounds))


def hashed_words(texts: pa.Array, lower: bool = False,
                 apart: np.ndarray = _SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, word hashes, words per row)`` for consecutive slices of rows.

    ``lower`` maps A-Z to a-z first.  ``apart`` flags the byte values between
    words; it must not flag some bytes of a multi-byte character only.  Slices hold about ``CHUNK_BYTES`` of text,
    so the working arrays stay small; a longer row is a slice of its own.
    """
    data, bounds = text_buffers(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1)
        piece = data[bounds[row]:bounds[end]]
        if lower:
            piece = _LOWER[piece]
        starts, space, counts = word_spans(piece, bounds[row:end + 1] - bounds[row], apart)
        if len(starts):
            lengths = np.diff(starts, append=len(piece))
            place = np.arange(starts[0], len(piece)) - np.repeat(starts, lengths)
            value = piece[starts[0]:].astype(np.uint64) + np.uint64(1)
            value[space[starts[0]:]] = 0
            value *= _powers(_BASE, int(lengths.max()))[place]
            hashes = mix(np.add.reduceat(value, starts - starts[0]))
        else:
            hashes = np.empty(0, dtype=np.uint64)
        yield row, hashes, counts
        row = end


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` consecutive values, in one pass.

    The polynomial is taken modulo 2^64: prefix sums of ``h[i] * B^-i`` give the
    window sums, and multiplying by ``B^i`` makes them independent of the place.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    prefix = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(inverse, len(hashes)), dtype=np.uint64, out=prefix[1:])
    return mix((prefix[width:] - prefix[:-width]) * _powers(_BASE, n))
