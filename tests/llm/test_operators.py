"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken

from reelflow.llm import bpe, classifier, fingerprints, html, merging, mixing, near_duplicates, passages, queries, substrings, warc
from reelflow.llm.common import table
from reelflow.llm.graph import components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, copies int"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts() -> list[str | None]:
    """Invented texts: ordinary, copied, nearly copied, repetitive, empty, null, and one very long word and text."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 200))) for _ in range(25)]
    shared = " ".join(rng.choice(vocabulary) for _ in range(70))
    near = texts[0].split()
    near[30] = "changed"
    return [*texts, texts[1], " ".join(near), f"{texts[2]}\n{shared}", f"{shared}\n{texts[3]}", "", None, " \n\t ", "one", "two words",
            "x" * 5000, "again and again " * 60, " ".join(texts[4:12]) * 3, "it's  we'll\r\n\n  don't 12½ 世界 😀"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), "clash", None, 7) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, rows[6][1], None, None, None, None, None, None)], DOCUMENTS).repartition(5)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_mix_meets_the_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000), ("c", 0)], "source string, size long")
    got = {r["source"]: (r["source_size"], round(r["target"], 6)) for r in mixing.source_targets(sizes).collect()}
    # weights a 3, b 1, c 2, null 3: a stops at 200 and c at 0; the null source stops at 2000, b gets the rest
    assert got == {"a": (100, 200.0), "b": (1000, 950.0), None: (1000, 2000.0), "c": (0, 0.0)}


def test_mix_repeats_whole_rows(docs):
    taken = {r["row"]["doc_id"]: r["copies"] for r in mixing.repetition(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and max(taken.values()) <= 2
    assert rows_of(mixed) == rows_of(mixing.mix(docs))


def test_classifier_on_held_out_labels(spark, sf01):
    labels = {r["doc_id"]: r["quality"] for r in table(spark, sf01, "labels").collect()}
    held = [r for r in queries.score_quality(spark, sf01).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in held) >= 0.95 * len(held) > 0


def test_classifier_with_one_class(docs, spark):
    model = classifier.fit(docs, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int"))
    assert model.weights == {} and 0.5 < classifier.statistics(docs).select(model.score().alias("s")).first()["s"] < 1


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    top = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    found = near_duplicates.near_duplicates(docs, size=3, percent=85).where("doc_id is not null").distinct().collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component"]) for r in found} == {i: (len(s), top[i]) for i, s in sets.items()}
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_repeated_passages_equal_brute_force(docs):
    first, want = {}, {}
    texts = [(t or "").encode() for t in made_up_texts()]
    for i, raw in enumerate(texts):
        for j in range(len(raw) - 49):
            first.setdefault(raw[j:j + 50], i)
    for i, raw in enumerate(texts):
        gone = {k for j in range(len(raw) - 49) if first[raw[j:j + 50]] < i for k in range(j, j + 50)}
        want[i] = bytes(b for k, b in enumerate(raw) if k not in gone)
    got = {r["row"]["doc_id"]: bytes(r["kept"]) for r in substrings.find_repeats(docs).collect() if r["row"]["doc_id"] is not None}
    assert got == want
    assert substrings.drop_repeats(docs).columns == docs.columns


def test_shared_passages_are_found(docs):
    pairs = {(r["doc"], r["other"]) for r in passages.shared_passages(docs).collect()}
    assert {(25, 1), (26, 0), (28, 27)} <= pairs
    assert not [p for p in pairs if p[0] < 25]


def test_every_version_of_a_passage_is_shared(spark):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, texts = words(50), []
    for _ in range(200):
        version = list(passage)
        for at in rng.sample(range(50), 2):
            version[at] = words(1)[0]
        texts += [" ".join(words(30) + version + words(30)) for _ in range(2)]
    order = rng.sample(range(400), 400)
    rows = spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string")
    pairs = {(r["doc"], r["other"]) for r in passages.shared_passages(rows).collect()}
    assert not [i for i in range(0, 400, 2) if (max(order[i:i + 2]), min(order[i:i + 2])) not in pairs]


def test_unequal_versions_of_a_passage_are_all_linked(spark):
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    short, long, texts = words(50), words(100), []
    for i in range(81):
        once, often = list(short), list(long)
        if i:
            at = 10 + i // 6 * 2  # no two versions lack the same word
            once[at: at + 1] = words(1) if i % 3 else words(2) if i % 2 else []
        for at in rng.sample(range(100), 3):
            often[at] = words(1)[0]
        texts += [" ".join(words(30) + version + words(30)) for version in (once, often)]
    order = rng.sample(range(len(texts)), len(texts))
    found = passages.shared_passages(spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    paired = {i: {i} for i in order}
    for r in found:
        paired[r["doc"]].add(r["other"])
        paired[r["other"]].add(r["doc"])
    terms = {order[i]: passages.shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in terms for b in terms if b < a and (there := passages.alike(terms[a], terms[b])) and passages.alike(terms[b], terms[a][slice(*there[0])])]
    # Equal passages are linked through the first document that has them.
    assert len(links) > 1000 and not [(a, b) for a, b in links if not any(paired[x] & paired[b] for x in paired[a])]
    assert all((r["doc"], r["other"]) in set(links) for r in found)
    # Not every link has a row, but all are counted, and lead to the group.
    top = {i: i for i in order}
    for _ in order:
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    counted = {r["doc"]: (r["group"], r["links"]) for r in found} | {r["other"]: (r["group"], r["other_links"]) for r in found}
    assert counted == {i: (top[i], n) for i in order if (n := sum(i in link for link in links))}


def test_rows_of_shared_passages_grow_with_the_documents(spark, monkeypatch):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, texts = words(120), []
    for i in range(150):
        version = list(passage)
        version[rng.randrange(120)] = f"changed{i}"
        texts.append(" ".join(words(30) + version + words(30)))
    rows = spark.createDataFrame([*enumerate(texts), (150, texts[9])], "doc_id long, text string")
    for block in (passages.BLOCK, 60):  # one block, and several that are compared with each other
        monkeypatch.setattr(passages, "BLOCK", block)
        found = passages.shared_passages(rows).collect()
        assert {r["doc"] for r in found} == set(range(1, 151)) and len(found) < 10 * len(texts)
        # All 150 versions are linked with each other; the copy has the links of its text.
        assert {(r["group"], r["links"], r["other_links"]) for r in found} == {(0, 149, 149)}


def test_runs_of_one_word_meet_at_their_ends(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    places = lambda n: passages.meeting_places(passages.string_hashes(passages.word_hashes(("the " * n).encode()), passages.STRING_WORDS)[0])
    assert len(places(5000)) == len(places(100)) < 30  # more would all be compared with those of every other text
    tail, the = words(14), ["the"]
    parts = [the * 400, the * 60, the * 60 + tail, the * 30 + words(1) + the * 5 + tail, the * 30 + words(1) + the * 30, the * 20]
    texts = [" ".join(words(30) + part + words(30)) for part in parts]
    terms = [passages.shingles(t) for t in texts]
    links = {(a, b) for a in range(len(texts)) for b in range(a) if any(passages.passages_of(0, terms[a], 0, terms[b]))}
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    counted = {r["doc"]: r["links"] for r in found} | {r["other"]: r["other_links"] for r in found}
    assert len(links) > 5 and counted == {i: n for i in range(len(texts)) if (n := sum(i in link for link in links))}


def test_every_place_of_a_shared_passage_is_named(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    once, twice = f"{words('a', 40)} {words('p', 60)}", f"{words('p', 60)} {words('b', 400)} {words('p', 60)}"
    for texts, side in (((once, twice), "start"), ((twice, once), "other_start")):
        found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        assert len(found) == 2 and [abs(r[side] - at) < 10 for r, at in zip(sorted(found, key=lambda r: r[side]), (0, 460), strict=True)] == [True, True]


def test_texts_that_share_nothing_are_not_moved(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(2000)]
    texts[7] += " " + " ".join(texts[5].split()[100:180])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    written = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if f.endswith(".data")}
    before = written()
    assert [tuple(r) for r in passages.shared_passages(rows).collect()] == [(7, 5, 295, 380, 95, 185, 5, 1, 1)]  # nearly equal ends belong to it
    assert sum(os.path.getsize(f) for f in written() - before if os.path.exists(f)) < sum(map(len, texts))


def test_fingerprints(docs, spark):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = made_up_texts()
    assert rows[1]["fingerprint"] == rows[25]["fingerprint"]
    assert rows[20]["edited"] == fingerprints.edit(texts[20], texts[19]) and rows[20]["near_edited"] > rows[20]["near_next"]
    rng = random.Random(5)
    base = rng.getrandbits(256)
    marks = [base ^ sum(1 << b for b in rng.sample(range(256), k)) for k in (0, 1, 3, 4, 5, 9)] + [rng.getrandbits(256) for _ in range(20)]
    table_ = spark.createDataFrame([(f"{m:064x}",) for m in marks], "fingerprint string")
    want = {(f"{a:064x}", f"{b:064x}", (a ^ b).bit_count()) for a in marks for b in marks if (a ^ b).bit_count() <= 4}
    assert {tuple(r) for r in fingerprints.within_radius(table_, table_, 4).collect()} == want


def test_bpe_equals_the_library_and_decodes(docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(enumerate(made_up_texts()))
    for r in bpe.decode(bpe.encode(docs, ranks), ranks).where("doc_id is not null").collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["decoded"]).decode() == text


def test_classes_of_all_code_points_equal_the_library():
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for pattern, kind in ((r"\p{L}", bpe.LETTER), (r"\p{N}", bpe.NUMBER), (r"\s", bpe.SPACE)):
        library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(library.encode_ordinary("".join(map(chr, points)))).decode()  # only what the pattern matches is encoded
        assert list(map(ord, found)) == [c for c in points if bpe.code_point_classes()[c] == kind]


def test_merging_equals_one_merge_at_a_time():
    rng = random.Random(5)
    ranks = {bytes([b]): b for b in range(256)}
    while len(ranks) < 400:
        joined = b"".join(rng.choices([t for t in ranks if t[0] in b"abc"], k=2))
        if len(joined) < 9 and joined[0] in b"abc":
            ranks.setdefault(joined, len(ranks))
    parts = sorted({bytes(rng.choices(b"abcd", k=rng.randrange(1, 80))) for _ in range(2000)}, key=len)

    def slowly(part):
        tokens = [part[i: i + 1] for i in range(len(part))]
        while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in ranks]:
            i = min(found)[1]
            tokens[i: i + 2] = [tokens[i] + tokens[i + 1]]
        return [ranks[t] for t in tokens]

    got = [np.frombuffer(x, np.int32).tolist() for x in bpe.Encoder(ranks).learn(parts)]
    assert got == [[ranks[p]] if p in ranks else slowly(p) for p in parts]
    with pytest.raises(ValueError):
        list(bpe.Encoder({b"a": 0}).learn([b"ab"]))


def test_parts_in_use_are_remembered():
    memory, learned = merging.Memory(2), []

    def learn(parts):
        learned.extend(parts)
        return [p.encode() for p in parts]

    for part in ("ab", "cd", "ab", "ef", "ab", "gh", "ij", "ab", "x" * 99):
        assert memory.look_up([[part, part], []], learn) == [2 * part.encode(), b""]
        assert len(memory.recent) <= 3 and len(memory.older) <= 3
    assert learned == ["ab", "cd", "ef", "gh", "ij", "x" * 99] and "x" * 99 not in memory.recent


PAGES = [
    (1, "http://a.example/1", "<html><head><title>T</title></head><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>Head</h1>"
        "<p>One <b>two</b><br>three &amp; four<p>Five</article><div id=comments>Me too</div><footer>End</footer></body>"),
    (2, "http://b.example/1", "<div>Home News Sport Weather Culture Travel Food Shop</div><div>Only this page says so</div>"),
    (3, "http://b.example/2", "<div>Home News Sport Weather Culture Travel Food Shop</div><div>And this one says that</div>"),
    (4, None, None), (5, "x", ""), (6, "http://a.example/2", "y" * 3_000_000),
]


def test_archives_in_folders_of_any_kind(spark, tmp_path):
    given = {"s3a://bucket/a b/c%d": "s3://bucket/a%20b/c%25d", "dbfs:/tmp/a b": "/dbfs/tmp/a b", "file:/tmp/a b": "/tmp/a b", "file:///tmp/x": "/tmp/x",
             "/tmp/at 10:30": "/tmp/at 10:30", "hdfs://name:8020/x": "hdfs://name:8020/x"}
    assert {path: warc.address(path) for path in given} == given
    pages = spark.createDataFrame([(1, "http://a.example/", "text")], "page_id long, url string, html string")
    for folder in (f"{tmp_path}/with space", f"file://{tmp_path}/with 100% space"):
        assert [bytes(r["data"]) for r in warc.read(warc.write(pages, folder)).collect()] == [b"text"]


@pytest.mark.parametrize("page, blocks", [
    ("<article>One<svg class='i'/> two<p>Three</article>", ["One two", "Three"]),
    ("<article><p>One<p class='ad'>Buy<p>Two <span class=advert>now <span>or</span> never</span>three</article>", ["One", "Two three"]),
    ("<article>One<ul><li>a<li class=ad>Buy<li>b</ul>Two</article>", ["One", "a", "b", "Two"]),
    ("<article>One</article><article class='comment'>Me too</article>", ["One"]),
    ("<nav>Menu <a>Home</a><article>One</article>", ["One"]),
    ("<nav>Menu<nav>More<main>One</main><nav>Less</nav>", ["One"]),
    ("<article>It <b it's>is</b> so<template>.</article>", ["It is so."]),
    ("<article>One <b x", ["One"]),
])
def test_blocks_of_broken_or_unusual_markup(page, blocks):
    assert html.text_blocks(page)[0] == blocks


@pytest.mark.parametrize("tag", ["<b x ", "<!x ", "<b x='", '<b x="\'', "<svg>", "<div>", "</nav>", "<div></p>", "<p class=ad>", "<i class=ad>", "< ", "<!-- "])
def test_time_grows_with_the_length_of_broken_markup(tag):
    start = time.process_time()
    html.text_blocks("<article>" + tag * (1_000_000 // len(tag)))
    assert time.process_time() - start < 20


def test_main_text(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html.main_text(pages).collect()}
    assert got == {1: "Head\n\nOne two three & four\n\nFive", 2: "Only this page says so", 3: "And this one says that", 4: "", 5: "", 6: "y" * 3_000_000}


def test_main_text_without_a_real_article_element(spark):
    pages = [(1, "http://a.example/1", "<!-- <article> --><p>Said in full"), (2, "http://b.example/1", "<script>'<main >'</script><p>Said as well"),
             (3, "http://c.example/1", "<aside><article>Another story</article></aside><p>The story")]
    got = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "Said in full", 2: "Said as well", 3: "The story"}


def test_main_text_keeps_sections_with_telling_names(spark):
    links = "<div class='post related'>Read these other stories of our paper next week</div>"
    pages = [(1, "http://a.example/1", f"<article><section id='social-history'>How people lived</section><div class='x ad'>Buy</div>{links}</article>"),
             (2, "http://a.example/2", f"<article><section id=related-work>What others found</section><div class='search'>Where we looked</div>{links}</article>")]
    got = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "How people lived", 2: "What others found\n\nWhere we looked"}


def test_main_text_keeps_copied_articles_and_headings(spark):
    menu = "".join(f"<li>{w}" for w in "Home News Sport Weather Culture Travel Food Shop Jobs".split())
    story = " ".join(f"word{i}" for i in range(80))
    other = " ".join(f"term{i}" for i in range(60))
    pages = [(1, "http://a.example/1", f"<ul>{menu}</ul><h2>Summary</h2><p>{story}"), (2, "http://a.example/2", f"<ul>{menu}</ul><h2>Summary</h2><p>{story}"),
             (3, "http://a.example/3", f"<ul>{menu}</ul><p>Before<h2>Summary</h2><p>{other}"),
             (4, None, "<p>One two three four five six seven eight nine"), (5, None, "<p>One two three four five six seven eight ten<p>And more of it")]
    got = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: f"Summary\n\n{story}", 2: f"Summary\n\n{story}", 3: f"Before\n\nSummary\n\n{other}",
                   4: "One two three four five six seven eight nine", 5: "One two three four five six seven eight ten\n\nAnd more of it"}


def test_main_text_of_marked_articles_is_compared_across_the_host(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    notice, shared = words("notice", 30), words("shared", 30)
    own = [[f"Part {i}", words(f"own{i}x", 60), *([shared] if i % 2 else [])] for i in range(24)]
    page = lambda blocks: "<nav>Menu</nav><article>" + "".join(f"<p>{b}" for b in blocks) + "</article>"
    copied = ["Head", words("copied", 60)]
    pages = [(i, f"http://a.example/{i}", page([*b, notice])) for i, b in enumerate(own)] + [(100 + i, f"http://b.example/{i}", page([*copied, f"Copy {i}"])) for i in range(24)]
    got = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n\n".join(b) for i, b in enumerate(own)} | {100 + i: "\n\n".join([*copied, f"Copy {i}"]) for i in range(24)}


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([*PAGES, (7, "http://c.example", PAGES[0][2]), (8, None, "short"), (9, None, "short")], "page_id long, url string, html string")
    chunks = warc.archive(pages).collect()
    want = {i: (h or "").encode() for i, _, h in PAGES} | {8: b"short", 9: b"short"}
    for page, payload in want.items():
        mine = sorted((c for c in chunks if c["key"] == page), key=lambda c: c["chunk"])
        assert b"".join(bytes(c["data"] or b"") for c in mine) == payload and all(len(c["data"] or b"") <= warc.CHUNK_BYTES for c in mine)
        assert mine[-1]["last"] and mine[-1]["digest_so_far"] == hashlib.sha256(payload).hexdigest() and mine[-1]["record_type"] == "response"
    copy, = (c for c in chunks if c["key"] == 7)
    assert (copy["record_type"], copy["refers_to"], copy["bytes_so_far"]) == ("revisit", 1, len(PAGES[0][2]))
