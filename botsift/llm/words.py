"""The words of many texts at once, as numbers, in numpy.

Texts are read as the bytes of an Arrow array.  A table of 256 entries says
which bytes belong to words, so any definition of a word works that can be told
from single bytes of UTF-8.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are hashed at a time; a longer word is taken whole.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def byte_table(separators: bytes) -> np.ndarray:
    """Which of the 256 bytes belong to words, given those that don't."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends; null is empty."""
    texts = pa.concat_arrays([texts.fill_null("")])
    _, places, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    starts = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, np.int64)
    found = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return found[starts[0]:starts[-1]], starts - starts[0]


def _powers() -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(BLOCK + 1, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, out=powers))
    return both[0], both[1]


_POWERS: list[tuple[np.ndarray, np.ndarray]] = []


def _hashes(points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a block, the same wherever the word stands."""
    if not _POWERS:
        _POWERS.append(_powers())
    up, down = _POWERS[0]
    if len(points) > BLOCK:  # one word longer than a block, and perhaps short ones before it
        up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(points), p[1], np.uint64)])) for p in (up, down))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * up[:len(points)], out=sums[1:])
    mixed = (sums[end] - sums[begin]) * down[begin]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX
    return mixed ^ mixed >> np.uint64(29)


def word_blocks(texts: pa.Array, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (rows, hashes, endings), one entry for each word of the texts, in order.

    ``endings`` holds a word's last three bytes as a number.
    """
    data, starts = utf8(texts)
    at = 0
    while at < len(data):
        stop = min(at + BLOCK, len(data))
        following = starts[np.searchsorted(starts, stop)]
        while stop < following and letters[data[stop]]:  # don't cut a word
            gap = np.flatnonzero(~letters[data[stop:min(stop + BLOCK, following)]])
            stop = stop + int(gap[0]) if len(gap) else min(stop + BLOCK, following)
        block = data[at:stop]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = letters[block]
        first = np.zeros(len(block) + 1, bool)  # places where a text starts
        own = starts[np.searchsorted(starts, at):np.searchsorted(starts, stop, "right")] - at
        first[own] = True
        begin = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
        points = _LOWER[block]
        last = [np.where(end - back > begin, points[np.maximum(end - 1 - back, 0)], np.uint64(0)) for back in range(3)]
        endings = last[0] | last[1] << np.uint64(8) | last[2] << np.uint64(16)
        yield np.searchsorted(starts, begin + at, "right") - 1, _hashes(points, begin, end), endings.astype(np.int64)
        at = stop
