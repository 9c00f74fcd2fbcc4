"""Byte-level BPE: encode texts to token ids with byte offsets, and decode them.

Texts are cut into pieces without regular expressions.  Every code point gets a class (letter,
number, white space, other).  The splitter is an automaton over these classes whose transition
functions, composed along the text, forget everything but the neighbouring classes; so the scan
for its state is a comparison of shifted arrays.  Pieces are merged pair by pair by rank, all new
ones of a slice at once, and what short pieces gave is remembered.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.merging import NO_SYMBOL, SHORT, STEP, Memory, PairMerges, packed

OTHER, LETTER, NUMBER, SPACE = range(4)
# Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters and numbers that Unicode 16 added, as first and last code points; Python's own table may be older.
ADDED_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
ADDED_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Each of two generations of remembered pieces holds about this many.
REMEMBERED = 250_000


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((LETTER, ADDED_LETTERS), (NUMBER, ADDED_NUMBERS)):
        for first, last in ranges:
            table[first: last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Where pieces start in a text of code points.

    A piece is a contraction, or a run of one class with the blank before it.  A run of white
    space gives its last character to what follows; that is a piece of its own unless it's a blank.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = code_point_classes()[points]
    white, blank = kind == SPACE, points == 0x20
    start = np.ones(n, bool)
    start[1:] = kind[1:] != kind[:-1]
    start[1:] &= ~(blank[:-1] & ~white[1:])  # joined to the blank before it
    start[1:-1] |= white[1:-1] & white[:-2] & ~white[2:]  # the last of a run of white space
    alone = np.flatnonzero(start[:-1] & (points[:-1] == 0x27) & (kind[1:] == LETTER))
    for i in alone.tolist():
        after = "".join(map(chr, points[i + 1: i + 3].tolist()))
        if length := next((len(c) for c in CONTRACTIONS if after.startswith(c)), 0):
            start[i + 1] = False
            if i + 1 + length < n and kind[i + 1 + length] == LETTER:
                start[i + 1 + length] = True
    return np.flatnonzero(start)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a long piece: the pair of lowest rank is merged first, the leftmost among equals.

    The pairs are kept in a heap, so that the time grows little faster than the length.
    """
    n = len(piece)
    after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    queue = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i: i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, stop = heapq.heappop(queue)
        j = after[i] if end[i] else n
        if j >= n or end[j] != stop:
            continue  # one of the two has been merged since
        end[i], end[j], after[i] = stop, 0, after[j]
        if after[i] < n:
            before[after[i]] = i
            if (r := ranks.get(piece[i: end[after[i]]])) is not None:
                heapq.heappush(queue, (r, i, end[after[i]]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:stop])) is not None:
            heapq.heappush(queue, (r, h, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i: end[i]]])
        i = after[i]
    return ids


class Encoder:
    """Ranks of a vocabulary, with the ids of the pieces seen lately."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks.get(bytes([b]), NO_SYMBOL) for b in range(256)])
        self.merges = PairMerges((ranks[t[:i]], ranks[t[i:]], rank, rank) for t, rank in ranks.items()
                                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.memory = Memory(REMEMBERED)

    def learn(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Packed ids of pieces, which come shortest first."""
        short = bisect_right(pieces, SHORT, key=len)
        for start in range(0, short, STEP):
            some = pieces[start: min(start + STEP, short)]
            symbols = self.byte_ids[np.frombuffer(b"".join(some), np.uint8)]
            if symbols.min() == NO_SYMBOL:
                raise ValueError("the vocabulary has no tokens for some single bytes")
            coded = packed(*self.merges.merge(symbols, np.array(list(map(len, some)))))
            yield from (ids if (rank := self.ranks.get(piece)) is None else rank.to_bytes(4, "little") for piece, ids in zip(some, coded, strict=True))
        for piece in pieces[short:]:
            yield np.array([self.ranks[piece]] if piece in self.ranks else merge(piece, self.ranks), np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        return [np.frombuffer(ids, np.int32) for ids in self.memory.look_up(list(map(pieces_of, texts)), self.learn)]


def pieces_of(text: str) -> list[bytes]:
    """The pieces of a text, within which tokens are merged."""
    raw, points = text.encode(), np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = piece_starts(points)
    if len(raw) != len(text):
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        starts = (np.cumsum(width) - width)[starts]
    cuts = [*starts.tolist(), len(raw)]
    return list(map(raw.__getitem__, map(slice, cuts, cuts[1:])))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, ids, and offsets, the byte at which each token ends.  Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))  # one vocabulary; a Python worker keeps what it has merged

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        width = np.zeros(max(encoder.ranks.values(), default=0) + 1, np.int64)
        for token, rank in encoder.ranks.items():
            width[rank] = len(token)
        for part in slices(batches, "text"):
            coded = encoder.encode([t or "" for t in part["text"].to_pylist()])
            ends = np.cumsum([0, *map(len, coded)])
            offsets = [np.cumsum(width[ids]) for ids in coded]
            yield pa.RecordBatch.from_arrays(
                [part["key"], lists(ends, np.concatenate(coded)), lists(ends, np.concatenate(offsets))],
                ["key", "ids", "offsets"])

    kind = docs.schema[key].dataType.simpleString()
    return (for_python(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, ids array<int>, offsets array<bigint>").withColumnRenamed("key", key))


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`tokens` without its offsets, and with `decoded`: the bytes that its ids stand for.

    The offsets say where each token goes, so all tokens of a batch are copied at once.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in shared.value.items()}
        known = [by_id.get(i, b"") for i in range(max(by_id, default=0) + 1)]
        blob, first = np.frombuffer(b"".join(known), np.uint8), np.cumsum([0, *map(len, known)])
        for part in slices(batches, "ids", count=pc.list_value_length):
            ids, ends = part["ids"].flatten().to_numpy(), part["offsets"].flatten().to_numpy()
            cuts = np.cumsum([0, *pc.list_value_length(part["ids"]).to_pylist()])
            sizes = np.array([ends[b - 1] if b > a else 0 for a, b in zip(cuts, cuts[1:], strict=False)], np.int64)
            base = np.cumsum(np.concatenate(([0], sizes)))
            stops = ends + np.repeat(base[:-1], np.diff(cuts))
            starts = np.concatenate(([0], stops[:-1]))[: len(stops)]
            taken = np.arange(base[-1]) + np.repeat(first[ids] - starts, stops - starts)
            decoded = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(base), pa.py_buffer(blob[taken])])
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in kept), decoded.cast(pa.binary())], [*kept, "decoded"])

    kept = [c for c in tokens.columns if c != "offsets"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "offsets")
    return tokens.mapInArrow(run, f"{columns}, decoded binary")
