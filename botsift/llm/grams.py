"""Hashed character n-grams of many texts at once, in numpy.

Texts are laid out as one array of code points, so hashing costs a few array
operations per million characters.  Long texts are cut into pieces that overlap
by n - 1 characters, which bounds memory and leaves every count exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters hashed at a time.
CHARS = 1 << 17
#: Odd multipliers: of the rolling hash, and of its last mixing step.
_FACTOR, _LAST = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def _pieces(texts: list[str | None], n: int) -> Iterator[tuple[int, str, int]]:
    """(row, characters, n-grams that start in them): each piece has n - 1 more characters, NUL past the end."""
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), CHARS):
            valid = min(CHARS, len(text) - at)
            yield row, text[at:at + valid + n - 1].ljust(valid + n - 1, "\0"), valid


def gram_buckets(texts: list[str | None], n: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (rows, starts, buckets).

    ``buckets`` holds an n-gram's hash, below 2**bits, for every character of
    the rows in the block; the n-grams of ``rows[i]`` begin at ``starts[i]``
    and end where the next row's begin.  A text's last n - 1 n-grams run past
    its end, so even a single character has one.  Rows without text don't
    occur; a long text's row occurs once for each of its pieces.
    """
    block: list[tuple[int, str, int]] = []
    size = 0
    for piece in _pieces(texts, n):
        block.append(piece)
        size += piece[2]
        if size >= CHARS:
            yield _hashed(block, n, bits)
            block, size = [], 0
    if block:
        yield _hashed(block, n, bits)


def rolling_hash(points: np.ndarray, n: int) -> np.ndarray:
    """The polynomial hash of every ``n`` neighbours, from the hashes of each half."""
    if n == 1:
        return points
    half = n // 2
    part = rolling_hash(points, half)
    both = part[:-half] * _power(half) + part[half:]
    return both[:-1] * _FACTOR + points[n - 1:] if n % 2 else both


def _power(n: int) -> np.uint32:
    return np.uint32(pow(int(_FACTOR), n, 1 << 32))


def _hashed(block: list[tuple[int, str, int]], n: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mixed = rolling_hash(np.frombuffer("".join(p for _, p, _ in block).encode("utf-32-le"), np.uint32), n)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * _LAST
    valid = np.array([v for _, _, v in block])
    if n > 1 and len(block) > 1:  # n-grams that start in the added characters belong to no text
        ends = np.cumsum(valid[:-1] + n - 1)
        keep = np.ones(len(mixed), bool)
        keep[(ends[:, None] - np.arange(1, n)).ravel()] = False
        mixed = mixed[keep]
    starts = np.concatenate(([0], np.cumsum(valid)[:-1]))
    return np.array([r for r, _, _ in block]), starts, (mixed >> np.uint32(32 - bits)).astype(np.int64)


def gram_sums(texts: list[str | None], n: int, bits: int, weights: np.ndarray) -> np.ndarray:
    """For each text, the sum of its n-grams' weights; ``weights`` has one column (or more) per bucket's row."""
    sums = np.zeros((len(texts), *weights.shape[1:]))
    for rows, starts, buckets in gram_buckets(texts, n, bits):
        np.add.at(sums, rows, np.add.reduceat(weights[buckets], starts, axis=0))
    return sums
