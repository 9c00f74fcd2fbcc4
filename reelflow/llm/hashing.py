"""Hash the words of a text with numpy, many at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
# Bytes hashed at once; a block ends at white space, so that only a longer word makes a longer block.
BLOCK = 1 << 20

_white = np.zeros(256, bool)
_white[[0x20, *range(0x09, 0x0E)]] = True
_lower = np.arange(256, dtype=np.uint64) + 1
_lower[65:91] += 32
_plain = np.arange(256, dtype=np.uint64) + 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 .. n-1, modulo 2^64."""
    out = np.full(n, BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _blocks(raw: np.ndarray) -> Iterator[np.ndarray]:
    start = 0
    while start < len(raw):
        stop = start + BLOCK
        while stop < len(raw) and not (gap := np.flatnonzero(_white[raw[stop: stop + BLOCK]])[:1]).size:
            stop += BLOCK
        stop = len(raw) if stop >= len(raw) else stop + int(gap[0])
        yield raw[start:stop]
        start = stop


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text in order; `lower` folds A-Z."""
    code, found = _lower if lower else _plain, []
    for raw in _blocks(np.frombuffer(text, np.uint8)):
        word = ~_white[raw]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).view(np.int8)))
        lengths = edges[1::2] - edges[::2]
        if len(lengths):
            first = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(first, lengths)
            found.append(mixed(np.add.reduceat(code[raw[word]] * powers(int(lengths.max()))[place], first)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; of the whole sequence if it's shorter; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + words[k: k + len(runs)]
    return mixed(runs + np.uint64(size))
