"""Group spelling variants: words that one inserted, deleted or replaced letter turns into a far more frequent word.

One edit changes the letter counts of a word by at most two in all: one letter more, one letter less, or
both.  So near words are looked up in k-d trees over letter-count vectors.  A tree over a sample deals the
words of each length out to cells; a word also visits the cells that its edits can reach.  Within a cell a
second tree leads every visitor to small boxes of words, whose letters are then compared in order.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.common import stored

SHORTEST, LEAST_COUNT, DOMINANCE = 7, 2, 10
LETTERS = 32
# One in so many pairs of a document and a word loses a letter, so that there are misspelt words to find.
MISSPELT = 31
# Words to a cell, and to a box of the tree within it; sampled words that place a cell's borders; most of them in all.
CELL, BOX, SAMPLED, MOST_SAMPLED = 20_000, 24, 16, 200_000
# Counts that a task gathers before it hands them on.
GATHERED = 500_000


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST,
                misspelt: int = MISSPELT) -> DataFrame:
    """(word, n): Latin words of at least `shortest` letters, A-Z lower-cased, and how often the texts hold them.

    Where `misspelt` divides the CRC-32 of "<key>:<word>", the word loses one letter in that document, at the
    place that the remainder by its length names; 0 leaves all words as they are.  Null texts hold no words, a
    null key counts as an empty one, and repeated rows count again.
    """
    runs = re.compile(b"[a-z\xc0-\xff]{%d,}" % shortest)
    fold = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in found], pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for part in slices(batches, "text"):
            for doc, content in zip(part["key"].to_pylist(), part["text"].to_pylist(), strict=True):
                # one byte for each code point; those beyond Latin-1 become "?", which ends a word
                own = Counter(runs.findall((content or "").encode("latin-1", "replace").translate(fold)))
                for word, n in own.items() if misspelt else ():
                    if (h := zlib.crc32(f"{doc or ''}:{word.decode('latin-1')}".encode())) % misspelt == 0:
                        at = h % len(word)
                        own[word] = 0
                        if len(word) > shortest:
                            found[word[:at] + word[at + 1:]] += n
                found.update(own)
            if len(found) > GATHERED:
                yield flush()
        yield flush()

    texts = for_python(docs).select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


class Split(NamedTuple):
    """A node: words with at most `most` of `letter` lie `below`, the others `above`; a leaf is its number or its words."""

    letter: int
    most: int
    below: Split | int | np.ndarray
    above: Split | int | np.ndarray


def letters(words: list[bytes]) -> np.ndarray:
    """How often each word holds each letter; accented letters share counters with others, which keeps near words near."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    cell = np.repeat(np.arange(len(words)) * LETTERS, sizes) + np.frombuffer(b"".join(words), np.uint8) % LETTERS
    return np.minimum(np.bincount(cell, minlength=len(words) * LETTERS), 255).astype(np.uint8).reshape(-1, LETTERS)


def build(vectors: np.ndarray, rows: np.ndarray, most: int):
    """A k-d tree whose leaves are arrays of at most `most` rows, or of more that have equal letters."""
    if len(rows) <= most:
        return rows
    here = vectors[rows]
    middle = np.partition(here, len(rows) // 2, axis=0)[len(rows) // 2]
    best = (0, 0, 0)
    for border in (middle, np.maximum(middle, 1) - 1):  # halves are rarely even, for counts are small
        below = (here <= border).sum(0)
        even = np.minimum(below, len(rows) - below)
        best = max(best, (int(even.max()), letter := int(even.argmax()), int(border[letter])))
    even, letter, border = best
    if not even:
        return rows
    low = here[:, letter] <= border
    return Split(letter, border, build(vectors, rows[low], most), build(vectors, rows[~low], most))


def numbered(tree, first: int = 0):
    """The tree with its leaves numbered from `first`, and the next free number."""
    if not isinstance(tree, Split):
        return first, first + 1
    below, after = numbered(tree.below, first)
    above, after = numbered(tree.above, after)
    return tree._replace(below=below, above=above), after


def search(tree, vectors: np.ndarray, rows: np.ndarray, more: np.ndarray, less: np.ndarray) -> Iterator[tuple[object, np.ndarray]]:
    """(leaf, rows of `vectors`) for all boxes within reach of the rows.

    A row may still gain `more` letters and lose `less` (0 or 1 each); to cross a border it must lie next to it.
    """
    if not len(rows):
        return
    if not isinstance(tree, Split):
        yield tree, rows
        return
    count = vectors[rows, tree.letter].astype(np.int64)
    low = count <= tree.most
    down, up = ~low & (count - less <= tree.most), low & (count + more > tree.most)
    below, above = low | down, ~low | up
    yield from search(tree.below, vectors, rows[below], more[below], (less - down)[below])
    yield from search(tree.above, vectors, rows[above], (more - up)[above], less[above])


def one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which words (rows) and others (columns) one replaced letter sets apart, or one added letter if the others are longer.

    Both hold a word in each column and a letter in each row, so that all pairs are compared letter by letter.
    """
    equal = np.ones((words.shape[1], others.shape[1]), bool)  # so far
    edited = ~equal  # equal so far but for one edit
    for i, letter in enumerate(words[:, :, None]):
        same = letter == others[i]
        if len(others) > len(words):
            edited = (edited | equal) & (letter == others[i + 1])
        else:
            edited = edited & same | equal & ~same
        equal &= same
    return edited | equal if len(others) > len(words) else edited


def _columns(words: list[bytes]) -> np.ndarray:
    """Words of one length as the columns of a matrix."""
    return np.ascontiguousarray(np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1).T)


def _near(cell: pa.Table) -> pa.Table:
    """Near words within a cell: those at `home` there, and the visitors of their length or of one letter more."""
    words = [w.encode("latin-1") for w in cell["word"].to_pylist()]
    length = np.fromiter(map(len, words), np.int64, len(words))
    own = np.flatnonzero(cell["home"].to_numpy())
    found, asked = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(own):
        residents = [words[i] for i in own]
        tree, text = build(letters(residents), np.arange(len(own)), BOX), _columns(residents)
        for gap in (0, 1):
            guests = np.flatnonzero(length == length[own[0]] + gap)
            visitors = [words[i] for i in guests]
            if not visitors:
                continue
            one, asking = np.ones(len(guests), np.int64), _columns(visitors)
            for box, rows in search(tree, letters(visitors), np.arange(len(guests)), one - gap, one):
                left, right = np.nonzero(one_edit(text[:, box], asking[:, rows]))
                found.append(own[box[left]])
                asked.append(guests[rows[right]])
    a, b = np.concatenate(found), np.concatenate(asked)
    back = length[b] > length[a]  # words of equal length ask each other; of the others only the longer one does
    word, near = pa.array(np.concatenate((b, a[back]))), pa.array(np.concatenate((a, b[back])))
    return pa.table({"word": cell["word"].take(word), "near": cell["word"].take(near), "near_n": cell["n"].take(near)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct `words(word, n)` that one edit sets apart, both ways."""
    share = min(1.0, SAMPLED / CELL, MOST_SAMPLED / max(words.count(), 1))
    # the sample only decides where words meet, never which do
    sample = [r["word"].encode("latin-1") for r in words.select("word").sample(share, seed=1).limit(2 * MOST_SAMPLED).collect()]
    tree, _ = numbered(build(letters(sample), np.arange(len(sample)), SAMPLED))
    shared = words.sparkSession.sparkContext.broadcast(tree)  # a few letters and numbers for each cell

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "word", 1 << 18):
            texts = [w.encode("latin-1") for w in part["word"].to_pylist()]
            vectors, every = letters(texts), np.arange(len(texts))
            length, home = np.fromiter(map(len, texts), np.int64, len(texts)), np.zeros(len(texts), np.int64)
            one = np.ones(len(texts), np.int64)
            for cell, rows in search(shared.value, vectors, every, one - 1, one - 1):
                home[rows] = cell
            for gap in (0, 1):  # among words of the same length, and of one letter less
                for cell, rows in search(shared.value, vectors, every, one - gap, one):
                    columns = (length[rows] - gap, np.full(len(rows), cell), (home[rows] == cell) & (gap == 0))
                    yield pa.RecordBatch.from_arrays([*(part[c].take(pa.array(rows)) for c in ("word", "n")), *map(pa.array, columns)],
                                                     ["word", "n", "length", "cell", "home"])

    dealt = for_python(words).select("word", "n").mapInArrow(deal, "word string, n long, length long, cell long, home boolean")
    return dealt.groupBy("length", "cell").applyInArrow(_near, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of `forms(word, form)`: where the steps from each word lead.  Every pass doubles the steps taken."""
    found = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        after = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(found.join(after, "root", "left"))
        found = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return found


def variants(words: DataFrame, least: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the `words(word, n)` that occur at least `least` times.

    `n_near` counts the words that one edit sets apart.  The most frequent of them (of equals the first in
    code-point order) is the word's form if it is at least `dominance` times as frequent; else the form is null.
    `root` follows the forms to the last, and is the word itself if it has none.  No words give no rows.
    """
    words = stored(words.where(F.col("n") >= least))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    dominated = F.col("n") * dominance <= -F.col("best.less")
    rated = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominated, F.col("best.near")).alias("form"), F.when(dominated, -F.col("best.less")).alias("form_n")))
    return (rated.join(roots(rated.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
