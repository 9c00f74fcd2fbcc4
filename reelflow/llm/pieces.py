"""SentencePiece models of merge type: encode texts to piece ids, and decode them.

A text is normalized as the model asks and cut between characters that stand side by side in no
piece of the vocabulary, so that no merge reaches across.  Each part is merged by an agenda of its
adjacent pairs, highest score first.  The merged parts are checked against the sentencepiece
library, all new ones of an Arrow batch at once, and remembered.
"""

from __future__ import annotations

import codecs
import heapq
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.bpe import lists
from reelflow.llm.merging import NO_SYMBOL, SHORT, STEP, Memory, PairMerges, packed

SPACE = "▁"
# Each of two generations of remembered parts holds about this many.
REMEMBERED = 150_000
# A character of private use, in no piece: what follows it is merged as if it stood alone.
GUARD = "\ue000"


def merge(part: str, scores: dict[str, float]) -> list[str]:
    """The pieces of a long part: the adjacent pair of highest score is merged first, the leftmost among equals.

    The agenda is a heap, so that the time grows little faster than the length.
    """
    n, symbols = len(part), list(part)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(-scores[pair], i, pair) for i in range(n - 1) if (pair := part[i: i + 2]) in scores]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if not symbols[i] or j == n or symbols[i] + symbols[j] != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j], after[i] = pair, "", after[j]
        if after[i] < n:
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < n and (wider := symbols[left] + symbols[right]) in scores:
                heapq.heappush(heap, (-scores[wider], left, wider))
    return [s for s in symbols if s]


class Vocabulary:
    """Pieces, scores and byte ids of a merge-type model, with the ids of the parts seen lately."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(len(pieces))]
        byte = {int(p[3:5], 16): i for i, p in enumerate(pieces) if self.library.is_byte(i)}
        if len(byte) < 256:
            raise ValueError("the model has no pieces for single bytes")
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i] and not self.library.is_byte(i)}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [byte[b] for b in range(256)]
        self.ends = [i for i in (self.library.bos_id(),) if i >= 0], [i for i in (self.library.eos_id(),) if i >= 0]
        joined = {p[i: i + 2] for p in self.ids for i in range(len(p) - 1)}
        known = sorted(set("".join(joined)))
        self.classes = np.zeros(0x110000, np.uint16)
        self.classes[list(map(ord, known))] = range(1, len(known) + 1)
        self.apart = np.ones((len(known) + 1, len(known) + 1), bool)
        for a, b in joined:
            self.apart[self.classes[ord(a)], self.classes[ord(b)]] = False
        self.guard = array("i", self.library.encode(GUARD)).tobytes()
        self.leading = self.library.normalize("x").startswith(SPACE)
        self.surfaces = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b, i in byte.items():
            self.surfaces[i] = bytes([b])
        # A character without a piece has a symbol above those of the pieces.
        self.symbols = np.arange(0x110000) + len(pieces)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        turns = {score: turn for turn, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        self.merges = PairMerges((self.symbol(p[:i]), self.symbol(p[i:]), turns[self.scores[p]], whole) for p, whole in self.ids.items()
                                 for i in range(1, len(p)) if self.symbol(p[:i]) >= 0 and self.symbol(p[i:]) >= 0)
        self.memory = Memory(REMEMBERED)

    def symbol(self, piece: str) -> int:
        return int(self.symbols[ord(piece)]) if len(piece) == 1 else self.ids.get(piece, NO_SYMBOL)

    def parts(self, text: str) -> list[str]:
        """The normalized text, cut where no piece reaches across."""
        text = self.library.normalize(text)
        kinds = self.classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        cuts = [0, *(np.flatnonzero(self.apart[kinds[:-1], kinds[1:]]) + 1).tolist(), len(text)]
        return list(map(text.__getitem__, map(slice, cuts, cuts[1:]))) if text else []

    def merged(self, parts: list[str]) -> Iterator[bytes]:
        """Packed ids of parts, which come shortest first; characters without a piece give those of their bytes."""
        short, size = bisect_right(parts, SHORT, key=len), len(self.surfaces)
        for start in range(0, short, STEP):
            some = parts[start: min(start + STEP, short)]
            symbols = self.symbols[np.frombuffer("".join(some).encode("utf-32-le"), np.uint32)]
            ids, counts = self.merges.merge(symbols, np.array(list(map(len, some))))
            for part, coded in zip(some, packed(ids, counts), strict=True):
                yield coded if max(memoryview(coded).cast("i")) < size else self.pieces_or_bytes(merge(part, self.scores))
        for part in parts[short:]:
            yield self.pieces_or_bytes(merge(part, self.scores))

    def pieces_or_bytes(self, found: list[str]) -> bytes:
        ids: list[int] = []
        for piece in found:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += map(self.byte_ids.__getitem__, piece.encode())
        return np.array(ids, np.int32).tobytes()

    def learn(self, parts: list[str]) -> list[bytes]:
        """Merge new parts, and compare their ids with the library's in one batch."""
        coded = list(self.merged(parts))
        theirs = self.library.encode([GUARD + p for p in parts], num_threads=1)
        for part, own, whole in zip(parts, coded, theirs, strict=True):
            if array("i", whole).tobytes() != self.guard + own:
                raise ValueError(f"the library encodes {part!r} as {whole[len(self.guard) // 4:]}; is the model of merge type?")
        return coded

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, between the begin and end ids that the model has."""
        start, stop = (np.array(e, np.int32).tobytes() for e in self.ends)
        return [np.frombuffer(start + ids + stop, np.int32) for ids in self.memory.look_up(list(map(self.parts, texts)), self.learn)]

    def decode(self, surfaces: list[bytes]) -> str:
        """The text of what the ids of a text stand for, without the leading space of the model."""
        text = b"".join(surfaces).decode(errors="each byte")
        return text[1:] if text[:1] == " " and self.leading else text


def _replace_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each byte", _replace_byte)


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model; a Python worker keeps it, and the parts merged so far, from task to task."""
    return Vocabulary(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key and ids, begin and end ids included.

    A null text counts as empty and gives these two alone.  Repeated rows and null keys give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(shared.value)
        for part in slices(batches, "text"):
            coded = known.encode([t or "" for t in part["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part["key"], lists(np.cumsum([0, *map(len, coded)]), np.concatenate(coded))], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (for_python(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key))


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """`tokens` with `decoded`, the text that its ids stand for; null ids count as none."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(shared.value)
        for part in slices(batches, "ids", count=pc.list_value_length):
            found = list(map(known.surfaces.__getitem__, part["ids"].flatten().to_numpy().tolist()))
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(part["ids"]), 0).to_pylist()]).tolist()
            texts = [known.decode(found[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{columns}, decoded string")
