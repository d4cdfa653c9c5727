"""Hashes of the words of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, which fit the cache.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
_BYTE_CODE = mix((_LOWER + np.uint64(1)) * _ODD)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _ODD | np.uint64(1), np.uint64))


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text in turn, the 64-bit hashes of its words.

    ``texts`` is a binary array.  Words are parted by blanks, tabs and line
    ends; A-Z count as a-z.  Null texts have no words.
    """
    lengths = np.array([0 if t is None else len(t) for t in (v.as_buffer() for v in texts)], np.int64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(texts):
        base = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        data = np.frombuffer(
            b"".join(b for b in (v.as_buffer() for v in texts[first:last]) if b is not None), np.uint8
        )
        yield from _block(data, ends[first:last] - base)
        first = last


def _block(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    if not len(data):
        for _ in ends:
            yield np.empty(0, np.uint64)
        return
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    bounds = ends[:-1][ends[:-1] < len(data)]
    starts[bounds] = inside[bounds]
    at = np.flatnonzero(starts)
    hashes = np.empty(0, np.uint64)
    if len(at):
        data, inside, ends, at = data[at[0] :], inside[at[0] :], ends - at[0], at - at[0]
        place = np.arange(len(data)) - np.repeat(at, np.diff(at, append=len(data)))
        codes = _BYTE_CODE[data] * _powers(int(place.max()) + 1)[place]
        codes[~inside] = 0
        hashes = mix(np.add.reduceat(codes, at))
    cuts = np.searchsorted(at, ends, "left")
    start = 0
    for cut in cuts:
        yield hashes[start:cut]
        start = cut


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, ascending; a shorter
    text is one shingle, a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    code = words[:n].copy()
    for i in range(1, size):
        code = code * _ODD + words[i : i + n]
    return np.unique(mix(code + np.uint64(size)))
