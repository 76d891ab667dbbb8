"""Texts of an Arrow batch as flat UTF-8 bytes, and hashes over them in NumPy.

Texts are handled in groups of about a megabyte, so memory stays small
whatever a batch holds; only one text longer than that makes a larger group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20
#: Separators behind every text, so that no word or n-gram spans two texts.
PAD = 4
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
WHITE_SPACE = b" \t\n\v\f\r"


def byte_codes(separators: bytes) -> np.ndarray:
    """A 64-bit code per byte: 0 for separators, equal codes for the two cases of A-Z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole result."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def powers(base: int) -> np.ndarray:
    """base ** i modulo 2**64 for every place in a piece."""
    out = np.full(GROUP_BYTES + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, starts, ends) for runs of texts; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    padded = pc.binary_join_element_wise(texts, pa.scalar(b"\n" * PAD, pa.large_binary()),
                                         pa.scalar(b"", pa.large_binary()))
    _, offsets, data = padded.buffers()
    at = np.frombuffer(offsets, np.int64)[padded.offset:padded.offset + len(padded) + 1]
    data = np.frombuffer(data, np.uint8) if len(padded) else np.empty(0, np.uint8)
    lo = 0
    while lo < len(padded):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + GROUP_BYTES, "right")) - 1)
        yield lo, hi, data[at[lo]:at[hi]], at[lo:hi] - at[lo], at[lo + 1:hi + 1] - at[lo] - PAD
        lo = hi


def word_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the number of words before each text (and in all)."""
    inside = codes[data] != 0
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begins, ends = edge[::2], edge[1::2]
    low, high, unit = np.empty(len(begins), np.uint64), np.empty(len(begins), np.uint64), np.empty(len(begins), np.uint64)
    carry = np.uint64(0)
    for a in range(0, len(data), GROUP_BYTES):
        piece = codes[data[a:a + GROUP_BYTES]]
        sums = np.empty(len(piece) + 1, np.uint64)
        sums[0] = carry
        np.cumsum(piece * powers(MULTIPLIER)[:len(piece)] * np.uint64(pow(MULTIPLIER, a, 1 << 64)), out=sums[1:])
        sums[1:] += carry
        carry = sums[-1]
        i, j = np.searchsorted(begins, [a, a + len(piece)])
        low[i:j] = sums[begins[i:j] - a]
        unit[i:j] = powers(INVERSE)[begins[i:j] - a] * np.uint64(pow(INVERSE, a, 1 << 64))
        i, j = np.searchsorted(ends, [a + 1, a + len(piece) + 1])
        high[i:j] = sums[ends[i:j] - a]
    return mix((high - low) * unit), np.append(np.searchsorted(begins, starts), len(begins))
