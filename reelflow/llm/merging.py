"""Merge the symbols of many short parts at once, pair by pair, and remember the results."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence

import numpy as np

# Longer parts aren't merged here, nor remembered.
SHORT = 48
# Parts merged in one step, few enough for a processor's cache.
STEP = 4096
NEVER = np.iinfo(np.int64).max
NO_SYMBOL = -1
# Bits of a symbol within the key of a pair, and of a place within a part.
SYMBOL_BITS, PLACE_BITS = 21, 6


class PairMerges:
    """Which adjacent symbols join into which token, and which pair goes first."""

    def __init__(self, joins: Iterable[tuple[int, int, int, int]]):
        """`joins` are (left symbol, right symbol, turn, token); the lowest turn is merged first."""
        left, right, turn, token = np.array([*joins, (0, 0, 0, 0)], np.int64).T[:, :-1]
        keys = left << SYMBOL_BITS | right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NEVER)
        self.turns, self.tokens = np.append(turn[order], 0), np.append(token[order], 0)

    def joined(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Turn and place of each pair as one number, NEVER if it doesn't join, and its token."""
        keys = left << SYMBOL_BITS | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.turns[at] << PLACE_BITS | place, NEVER), self.tokens[at]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all parts in order, and how many each part has.

        A column of the agenda holds the pairs of one part.  Its least number is the pair to merge
        next, the leftmost among equals; every step merges one pair in each part.
        """
        n, width = len(lengths), int(lengths.max())
        grid = np.full((width + 1, n), NO_SYMBOL, np.int64)
        grid[np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths), np.repeat(np.arange(n), lengths)] = symbols
        places = np.repeat(np.arange(width + 1)[:, None], n, axis=1)
        # The last row has no symbols; it stands before the first and after the last one.
        before, after = places - 1, places + 1
        agenda, tokens = np.full_like(grid, NEVER), np.zeros_like(grid)
        agenda[:-1], tokens[:-1] = self.joined(grid[:-1], grid[1:], places[:-1])
        while len(part := np.flatnonzero((best := agenda.min(axis=0)) < NEVER)):
            at = best[part] & (1 << PLACE_BITS) - 1
            gone = after[at, part]
            end = after[gone, part]
            grid[at, part], grid[gone, part], agenda[gone, part] = tokens[at, part], NO_SYMBOL, NEVER
            after[at, part], before[end, part] = end, at
            start = before[at, part]
            for left, right in ((start, at), (at, end)):
                agenda[left, part], tokens[left, part] = self.joined(grid[left, part], grid[right, part], left)
        kept = grid.T != NO_SYMBOL
        return grid.T[kept], kept.sum(axis=1)


class Memory:
    """Packed ids of parts; new parts are learned all at once.

    When it's full, its parts become the older generation, from which those still in use come back.
    """

    def __init__(self, most: int):
        self.most = most
        self.recent: dict[Hashable, bytes] = {}
        self.older: dict[Hashable, bytes] = {}

    def look_up(self, texts: Sequence[Sequence], learn: Callable[[list], Iterable[bytes]]) -> list[bytes]:
        """The ids of every text's parts, joined; `learn` gives those of new parts, which come shortest first."""
        if len(self.recent) > self.most:
            self.older, self.recent = self.recent, {}
        known = self.recent
        missing = {p for parts in texts for p in parts if p not in known}
        again = missing & self.older.keys()
        known.update((p, self.older[p]) for p in again)
        new = sorted(missing - again, key=len)
        known.update(zip(new, learn(new), strict=True))
        found = [b"".join(map(known.__getitem__, parts)) for parts in texts]
        for part in reversed(new):
            if len(part) <= SHORT:
                break
            del known[part]
        return found


def packed(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """`ids` as 32-bit integers, cut into parts of `counts`."""
    raw, cuts = ids.astype(np.int32).tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
    return list(map(raw.__getitem__, map(slice, cuts, cuts[1:])))
