"""64-bit hashes of the words of a text and of runs of words, by whole-array arithmetic."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: A random value for each byte; none for the white space that separates words.
BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTES[SPACE] = 0
_POWERS = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def powers(n: int, up: bool = True) -> np.ndarray:
    """The first n powers of the base, or of its inverse."""
    if len(_POWERS[up]) < n:
        steps = np.full(max(n, 1 << 16), BASE if up else INVERSE, np.uint64)
        steps[0] = 1
        _POWERS[up] = np.multiply.accumulate(steps)
    return _POWERS[up][:n]


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, a different one for each seed."""
    x = x + np.uint64(seed * 0xD1B54A32D192ED03 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: bytes, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end; words are runs without separators, ASCII white space by default."""
    space = separators[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, bounds: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """One hash for each word of a text in UTF-8."""
    starts, ends = bounds if bounds is not None else word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    values = BYTES[np.frombuffer(data, np.uint8)] * powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(values)])
    return mixed((sums[ends] - sums[starts]) * powers(len(data), up=False)[starts])


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of words from a start to before an end."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(words * powers(len(words)))])
    return mixed((sums[ends] - sums[starts]) * powers(len(words) + 1, up=False)[starts])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n words, in order; none if there are fewer."""
    starts = np.arange(len(words) - n + 1)
    return span_hashes(words, starts, starts + n) if len(starts) else np.empty(0, np.uint64)
