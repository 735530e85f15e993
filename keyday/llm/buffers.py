"""Words of many texts at once, from the bytes of an Arrow array.

Words are runs of anything but ASCII white space, with A-Z in lower case.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes handled at once; a longer word is not cut.
PIECE = 1 << 20
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0x9E3779B97F4A7C15


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array, and where each text starts and the last ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """The array in parts of about ``size`` bytes at most; a longer text is a part of its own."""
    length = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = length[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(length, before + size, "right")))
        yield texts[first:last]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ x >> np.uint64(32)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``first`` to before its ``last``; equal bytes hash alike anywhere."""
    salt = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(salt[data] * _powers(BASE, len(data)), out=total[1:])
    return mix((total[last] - total[first]) * _powers(pow(BASE, -1, 2**64), len(data) + 1)[first])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and how many words come before each text's start.

    A word's hash is a polynomial in its bytes, taken from running sums over the
    whole piece, so no word is handled alone.
    """
    case = np.arange(256)
    case[65:91] += 32
    salt = mix(case.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    up, down = _powers(BASE, PIECE), _powers(pow(BASE, -1, 2**64), PIECE)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    lo = 0
    while lo < len(data):
        hi = lo + PIECE
        while hi < len(data) and not (gap := np.flatnonzero(SPACE[data[hi:hi + 4096]])).size:
            hi += 4096
        hi = hi + int(gap[0]) if hi < len(data) else len(data)
        if hi - lo > len(up):
            up, down = _powers(BASE, hi - lo), _powers(pow(BASE, -1, 2**64), hi - lo)
        piece = data[lo:hi]
        inside = ~SPACE[piece]
        new = np.zeros(len(piece) + 1, bool)  # where a text or a gap parts words
        new[1:] = ~inside
        new[:-1] |= ~inside
        new[[0, -1]] = True
        new[offsets[(offsets > lo) & (offsets < hi)] - lo] = True
        first = np.flatnonzero(inside & new[:-1])
        last = np.flatnonzero(inside & new[1:]) + 1
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(salt[piece] * up[:len(piece)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + lo)
        lo = hi
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
