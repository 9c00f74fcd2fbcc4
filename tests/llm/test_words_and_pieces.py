"""Spelling variants, source divergence and piece encoding, on made-up rows with nulls, copies, long texts and clashing columns."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from reelflow.llm import divergence, pieces, spelling
from reelflow.llm.common import table

WORDS = "word string, n long"


def edits(word: str, other: str) -> int:
    """Edit distance by the plain recurrence."""
    row = list(range(len(other) + 1))
    for i, a in enumerate(word, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def made_up_words() -> dict[str, int]:
    """Invented words and misspellings of them, some of them anagrams, some with accents, one very long."""
    rng = random.Random(11)
    words = {"".join(rng.choice("abceéÉ×") for _ in range(rng.randint(3, 9))): rng.choice((2, 3, 30, 400)) for _ in range(150)}
    for word in list(words):
        at = rng.randrange(len(word))
        for other in (word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1:], word[::-1]):
            words.setdefault(other, rng.choice((1, 2, 20, 300)))
    return words | {"z" * 70_000: 5, "z" * 70_001: 50, "z" * 70_002: 600}


@pytest.mark.parametrize("cell", [spelling.CELL, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)  # few words to a cell, so that many lie across borders
    counts = made_up_words()
    kept = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [o for o in kept if abs(len(o) - len(w)) <= 1 and (edits(w, o) == 1 if len(w) < 100 else o != w)] for w in kept}
    best = {w: min(near[w], key=lambda o: (-kept[o], o), default=None) for w in kept}
    form = {w: b if b and kept[b] >= 10 * n else None for (w, n), b in zip(kept.items(), best.values(), strict=True)}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    rows = spark.createDataFrame(list(counts.items()), WORDS).repartition(4)
    assert sorted(map(tuple, spelling.variants(rows).collect()), key=str) == sorted(want, key=str)


def test_words_lose_a_letter_by_their_checksum(spark):
    texts = {1: "Éclairage ÉCLAIRAGE, éclairage! Straßen", 2: None, 3: "", 4: "shorts ordinary世ordinary", 5: "Ordinary " * 40}
    texts |= {i: "ordinary straßen" for i in range(6, 90)}
    want: Counter = Counter()
    for key, text in texts.items():
        for word in "".join(c if c.isalpha() and c < "Ā" else " " for c in text or "").split():
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            if (h := zlib.crc32(f"{key}:{word}".encode())) % 31 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            if len(word) >= 7:
                want[word] += 1
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, word string")
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == want and len(want) > 4


def test_words_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.variants(spelling.word_counts(none)).count() == 0


DOCUMENTS = "doc_id long, text string, lang string, source string, term string, n int"


def compare_with_sql(documents, **options):
    """Rows of the operator against those of the SQL statement over the same documents."""
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    want = con.execute(divergence.DIVERGENCE_SQL).fetchall()
    got = list(map(tuple, divergence.divergence(documents, **options).collect()))
    assert sorted(got) == sorted(want)
    return got


def test_divergence_of_odd_groups(spark):
    rng = random.Random(2)
    terms = ["".join(rng.choice("abcdeÉé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(terms, range(1, 61) if i % 3 else range(60, 0, -1), k=40)).title() + "\x00x9y", lang, source, "clash", 1)
            for i in range(240) for lang, source in [(("en", None)[i % 2], ("a", "b", None, "ü")[i % 4 if i % 5 else 0])]]
    rows += [(1, None, "en", "silent", None, None), (2, "", "de", "a", None, None), (3, "few words", "de", "b", None, None), (4, "alone", "fr", "a", None, None), rows[0]]
    got = compare_with_sql(spark.createDataFrame(rows, DOCUMENTS).repartition(5), block_terms=7)
    assert ("de", "a", "pair", "b", 0, 1) in got and {r[1] for r in got if r[0] == "en"} >= {"silent"} and not [r for r in got if r[0] == "fr"]


def test_divergence_of_a_whole_corpus(spark, sf001):
    assert {r[2] for r in compare_with_sql(table(spark, sf001, "documents"))} == {"pair", "term"}
    assert divergence.divergence(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_shares_of_very_large_counts_are_exact():
    counts = [0, 7, 10**12, 3 * 10**14]
    total, size = sum(counts), 4
    assert divergence.shares(np.array(counts), total, size).tolist() == [1 + 10**9 * (c + 5) // (total + 5 * size) for c in counts]


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, sf001, model):
    rng = random.Random(4)
    bits = ["  ", "▁", " the", "ing", "\n", "\t", "\x00", "é", "世界", "😀", "　", "12", "<s>", "<0x0A>", "</s>", ".", "x" * 30, "́", "\U0010ffff"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(400)] + ["", None, " ", "ab" * 100_000, "a b " * 50_000]
    texts += [r["text"] for r in table(spark, sf001, "documents").select("text").collect()]
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no key", 1)] * 2, "doc_id long, text string, ids int").repartition(3)
    found = pieces.decode(pieces.encode(docs, model), model).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "no key" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)
    assert pieces.encode(docs.where("false"), model).count() == 0
