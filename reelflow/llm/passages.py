"""Find passages that documents share almost word for word, wherever they stand.

Two stretches of PASSAGE_WORDS words are alike if nearly all of their word shingles are the same.  As
a changed word spoils SHINGLE_WORDS shingles, they then have half a stretch in common word for word.  Under a
hash function over short strings of words, every half stretch has a least value, and the half stretches
with the same one form a compact window.  So documents that share a passage always meet under the
value of such a window, and the shingles around the places where they meet tell whether they share more.

Documents connected by such values form a family.  All that meet within a family are compared, large families in
blocks, so that any two documents are compared in one task.  It counts their links, but returns only passages that
name a first partner for every place, or connect what isn't connected yet: the result grows with the documents, not
with their pairs.  Texts that meet no other aren't moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.common import broadcast_small, stored
from reelflow.llm.graph import components
from reelflow.llm.hashing import BASE, mixed, shingle_hashes, word_hashes
from reelflow.llm.substrings import least_of, string_hashes
from reelflow.session import run_dir

SHINGLE_WORDS, PASSAGE_WORDS, SIMILARITY = 5, 50, 0.8
STRETCH = PASSAGE_WORDS - SHINGLE_WORDS + 1
# Shingles that two stretches must share; shared in one run, they make any stretch around them alike.
CORE = math.ceil(2 * SIMILARITY / (1 + SIMILARITY) * STRETCH)
# What is left in one piece if a single change spoils the others.
HALF = -(-CORE // 2)
# Words that are hashed, and how many of such strings half a stretch holds.
STRING_WORDS = 12
WINDOW = HALF + SHINGLE_WORDS - STRING_WORDS
# Shingles in a string, and those known on each side of it: the rest of a stretch, and one more for an added or missing word.
INNER = STRING_WORDS - SHINGLE_WORDS + 1
SIDE = STRETCH - INNER + 1
AROUND = INNER + 2 * SIDE
# Documents in a block of a family, places looked at together, and pairs compared at once.
BLOCK, PLACES, PAIRS = 2048, 1 << 14, 1 << 16
COLUMNS = "doc bigint, other bigint, start bigint, end bigint, other_start bigint, other_end bigint"
LINKS = f"{COLUMNS}, links bigint"


def shingles(text: str) -> np.ndarray:
    return shingle_hashes(word_hashes(text.encode(), lower=True), SHINGLE_WORDS)


def compact_windows(hashes: np.ndarray) -> np.ndarray:
    """Where the least value of each compact window stands, the first if it recurs."""
    least = least_of(hashes, WINDOW)
    return np.unique(np.arange(len(least)) + np.argmax(sliding_window_view(hashes, WINDOW) == least[:, None], axis=1))


def meeting_places(hashes: np.ndarray) -> np.ndarray:
    """Where a text can meet others: the places of compact windows, and of a run of one repeated word its ends only.

    Where two texts that agree in such a run stop doing so, or the run stops in both, it ends in one of them.  The
    other's run then ends there too, or less than a string later, unless the runs also agree from their start.
    """
    start, new = compact_windows(hashes), np.concatenate(([True], hashes[1:] != hashes[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hashes)) - 1
    run = np.unique(np.cumsum(new)[start] - 1)
    first, last = first[run], last[run]
    long, near = first < last, np.arange(STRING_WORDS + 1)
    ends = np.minimum(first[long, None] + near, last[long, None]), np.maximum(last[long, None] - near, first[long, None])
    return np.unique(np.concatenate([first[~long], *(e.ravel() for e in ends)]))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        rows = []
        for key, text in zip(part["key"].to_pylist(), part["text"].to_pylist(), strict=True):
            words = word_hashes(text.encode(), lower=True)
            if len(words) >= PASSAGE_WORDS:
                hashes = mixed(string_hashes(words, STRING_WORDS)[0])
                start = meeting_places(hashes)
                value = hashes[start].view(np.int64)
                rows.append((value, np.full(len(start), key), start))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], ["value", "key", "start"])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the part of each text in which it met others, and the places there."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    for part in slices(batches, "text"):
        rows = []
        for key, family, blocks, text, met in zip(*(part[c].to_pylist() for c in ("key", "family", "blocks", "text", "met")), strict=True):
            terms = shingles(text).astype(np.uint32).view(np.int32)
            value, start = (np.array([m[c] for m in met], np.int64) for c in ("value", "start"))
            inside = start + INNER <= len(terms)  # another text may have the same key
            if inside.any():
                value, start = value[inside], start[inside]
                low = max(0, int(start.min()) - STRETCH)
                rows.append((key, family, blocks, low, terms[low: int(start.max()) + 2 * STRETCH], value, start - low))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             ["key", "family", "blocks", "from", "terms", "value", "start"])


def recurring(around: np.ndarray, run: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a stretch around each place could be alike to another document's, by the shingles that others have there too."""
    _, name = np.unique(mixed(around + mixed(run.astype(np.uint64))[:, None]), return_inverse=True)
    name, docs = name.ravel(), np.repeat(doc, around.shape[1])
    one = np.zeros(name.max() + 1, np.int64)
    one[name] = docs
    several = np.zeros(len(one), bool)
    several[name[docs != one[name]]] = True
    return enough(several[name].reshape(around.shape))


def enough(same: np.ndarray) -> np.ndarray:
    """Rows in which some stretch has CORE shingles that are the same."""
    count = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
    width = min(STRETCH, same.shape[1])
    return (count[:, width:] - count[:, :-width] >= CORE).any(axis=1)


def compare(around: np.ndarray, cores: np.ndarray, run: np.ndarray, doc: np.ndarray, unit: np.ndarray, linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Mark in `linked` which documents have stretches that are alike, from places sorted by run and document.

    Places of a run have the same value.  Yields pairs of documents (later, earlier): for every place those that are
    the first with an equal run of CORE shingles, or else the first that is alike.  Documents of one unit aren't compared.
    """
    able = recurring(around, run, doc)
    if not able.any():
        return
    around, cores, run, doc = around[able], cores[able], run[able], doc[able]
    column = np.arange(cores.shape[1], dtype=np.uint64)
    _, first, name, times = np.unique(mixed(cores + mixed(run.astype(np.uint64)[:, None] << np.uint64(8) | column)),
                                      return_index=True, return_inverse=True, return_counts=True)
    name = name.reshape(cores.shape)
    core = (first // len(column))[name]
    b, at = np.nonzero(doc[core] != doc[:, None])
    pairs = np.unique(doc[b] * len(linked) + doc[core[b, at]])
    later, earlier = np.divmod(pairs, len(linked))
    linked[later, earlier] = linked[earlier, later] = True
    yield later, earlier
    has = np.zeros(len(doc), bool)
    has[b] = True
    # Many that share a stretch word for word are all linked, without a comparison.
    for i in np.flatnonzero(times > 64):
        leader, at = divmod(int(first[i]), len(column))
        same = np.unique(doc[np.flatnonzero(name[:, at] == i)])
        if not linked[np.ix_(same[-1:], same[:-1])].all():
            linked[np.ix_(same, same)] = True

    closed = np.zeros(len(run), bool)
    for part in np.split(np.arange(len(run)), np.flatnonzero(np.diff(run)) + 1):
        if len(part) > 64:
            docs, place = np.unique(doc[part], return_inverse=True)
            known = linked[np.ix_(docs, docs)] | (unit[docs][:, None] == unit[docs])
            closed[part] = known.all(axis=1)[place] & has[part]
    some = np.flatnonzero(~closed)
    # Within a run of one repeated word, a place is only compared with the ends of other runs.
    end = (around[some, SIDE - 1: SIDE + INNER + 1] != around[some, SIDE: SIDE + 1]).any(axis=1)
    ends, begin = np.concatenate(([0], np.cumsum(end))), np.searchsorted(run[some], run[some])
    before = np.where(end, np.arange(len(some)) - begin, ends[:-1] - ends[begin])
    begin = np.where(end, begin, len(some) + ends[begin])
    others = np.concatenate((some, some[end]))
    total = np.concatenate(([0], np.cumsum(before)))
    for at in range(0, int(total[-1]), PAIRS):
        pair = np.arange(at, min(at + PAIRS, int(total[-1])))
        b = np.searchsorted(total, pair, "right") - 1
        a, b = others[begin[b] + pair - total[b]], some[b]
        asked = (unit[doc[a]] != unit[doc[b]]) & ~(linked[doc[a], doc[b]] & has[b])
        a, b = a[asked], b[asked]
        one, other = around[a], around[b]
        # A word more or less moves what follows it by one.
        alike = enough((one[:, 1:-1] == other[:, 1:-1]) | (one[:, 1:-1] == other[:, 2:]) | (one[:, 1:-1] == other[:, :-2]))
        a, b = a[alike], b[alike]
        linked[doc[a], doc[b]] = linked[doc[b], doc[a]] = True
        new, at_first = np.unique(b, return_index=True)
        at_first = at_first[~has[new]]
        has[new] = True
        yield doc[b[at_first]], doc[a[at_first]]


def connecting(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (later, earlier) that connect all that is linked, no more than there are documents."""
    new = linked.any(axis=1)
    for root in np.flatnonzero(new).tolist():
        reached = [root] if new[root] else []
        new[root] = False
        for one in reached:
            found = np.flatnonzero(linked[one] & new).tolist()
            new[found] = False
            reached += found
            yield from ((max(one, x), min(one, x)) for x in found)


def shared_in(table: pa.Table) -> pa.Table:
    """Passages and numbers of links (LINKS) of the documents of whole groups, sorted by group and key."""
    group, key, own, low = (table[c].to_numpy() for c in ("group", "key", "own", "from"))
    doc = np.cumsum(np.concatenate(([0], (group[1:] != group[:-1]) | (key[1:] != key[:-1]))))
    rows = np.flatnonzero(np.diff(doc, prepend=-1))
    # In a group of two blocks, only documents of different blocks are compared.
    unit = np.where(table["across"].to_numpy()[rows], -1 - own[rows], np.arange(len(rows)))
    flat = table["terms"].combine_chunks()
    cuts, values = flat.offsets.to_numpy(), flat.values.to_numpy().view(np.uint32)
    terms = [values[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    # What would stand beyond the ends of the terms equals nothing.
    beyond = mixed(key.astype(np.uint64)[:, None] * np.uint64(BASE) + np.arange(2 * SIDE, dtype=np.uint64)).astype(np.uint32)
    padded = np.concatenate([x for t, edge in zip(terms, beyond, strict=True) for x in (edge[:SIDE], t, edge[SIDE:])])
    begin = np.cumsum([0, *(len(t) + 2 * SIDE for t in terms[:-1])])

    met = table["value"].combine_chunks()
    row = np.repeat(np.arange(len(key)), np.diff(met.offsets.to_numpy()))
    value, place = met.values.to_numpy(), begin[row] + table["start"].combine_chunks().values.to_numpy()
    whole, core = string_hashes(padded, AROUND, CORE)
    order = np.lexsort((place, whole[place], doc[row], value, group[row]))
    row, value, place = row[order], value[order], place[order]
    run = np.cumsum(np.concatenate(([0], (value[1:] != value[:-1]) | (group[row[1:]] != group[row[:-1]]))))
    # Of a document's places with equal surroundings, one is enough; of values, those that different units have.
    new = np.concatenate(([True], (run[1:] != run[:-1]) | (doc[row[1:]] != doc[row[:-1]]) | (whole[place[1:]] != whole[place[:-1]])))
    edges = np.flatnonzero(np.diff(run, prepend=-1))
    units = unit[doc[row]]
    new &= (np.minimum.reduceat(units, edges) != np.maximum.reduceat(units, edges))[run]
    row, place, run = row[new], place[new], run[new]

    linked, chosen = np.zeros((len(rows), len(rows)), bool), set()
    start = 0
    while start < len(run):
        stop = max(int(np.searchsorted(run, run[min(start + PLACES, len(run) - 1)])), int(np.searchsorted(run, run[start], "right")))
        stop = len(run) if start + PLACES >= len(run) else stop
        at = place[start:stop]
        for later, earlier in compare(padded[at[:, None] + np.arange(AROUND)], core[at[:, None] + np.arange(SIDE + INNER - CORE, SIDE + 1)],
                                      run[start:stop], doc[row[start:stop]], unit, linked):
            apart = unit[later] != unit[earlier]
            chosen.update(zip(later[apart].tolist(), earlier[apart].tolist(), strict=True))
        start = stop
    linked &= unit[:, None] != unit
    chosen.update(connecting(linked))

    texts = np.append(rows, len(key))
    found = [(int(key[rows[b]]), int(key[rows[a]]), *spans, None) for b, a in sorted(chosen)
             # A document that is there twice shares its passages once.
             for spans in dict.fromkeys(s for i in range(texts[b], texts[b + 1]) for j in range(texts[a], texts[a + 1])
                                        for s in passages_of(int(low[i]), terms[i], int(low[j]), terms[j]))]
    links = linked.sum(axis=1)
    found += [(int(key[rows[i]]), *[None] * 5, int(links[i])) for i in np.flatnonzero(links)]
    columns = zip(*found, strict=True) if found else [[]] * 7
    return pa.table({c.split()[0]: pa.array(x, pa.int64()) for c, x in zip(LINKS.split(", "), columns, strict=True)})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each group, from rows sorted by group and key; holds one group from batch to batch."""
    held: list[pa.RecordBatch] = []
    for part in batches:
        if not len(part):
            continue
        group = part["group"].to_numpy()
        last = int(np.searchsorted(group, group[-1]))
        if held and (last or held[-1]["group"][-1].as_py() != group[-1]):
            yield from shared_in(pa.Table.from_batches([*held, part.slice(0, last)])).to_batches()
            held = []
        elif last:
            yield from shared_in(pa.Table.from_batches([part.slice(0, last)])).to_batches()
        held.append(part.slice(last))
    if held:
        yield from shared_in(pa.Table.from_batches(held)).to_batches()


def alike(terms: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Runs of `terms` made of stretches of which so many are in `others` that the similarity is reached."""
    if len(terms) < STRETCH:
        return []
    total = np.concatenate(([0], np.cumsum(np.isin(terms, others))))
    good = total[STRETCH:] - total[:-STRETCH] >= CORE
    edges = np.flatnonzero(np.diff(np.concatenate(([False], good, [False])).view(np.int8)))
    runs: list[tuple[int, int]] = []
    for a, b in zip(edges[::2].tolist(), (edges[1::2] + STRETCH - 1).tolist(), strict=True):
        runs = [*runs[:-1], (runs[-1][0], b)] if runs and a <= runs[-1][1] else [*runs, (a, b)]
    return runs


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct values of both that are in both."""
    return len(np.intersect1d(a, b)) / len(np.union1d(a, b))


def passages_of(low: int, terms: np.ndarray, other_low: int, others: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Start and end of the passages that two texts share, in both, in words; their terms begin at `low` and `other_low`."""
    runs, more = [], {}
    for a, b in alike(terms, others):
        if there := alike(others, terms[a:b]):
            best = there[0] if len(there) == 1 else max(there, key=lambda at: overlap(terms[a:b], others[slice(*at)]))
            runs.append((a, b, *best))
            more |= {at: (a, b) for at in there if at not in more}
    # Further places of a passage in the other document.
    for (c, d), (a, b) in more.items():
        if not any(c < y and x < d for _, _, x, y in runs):
            runs.append((a, b, c, d))
    for a, b, c, d in runs:
        yield low + a, low + b + SHINGLE_WORDS - 1, other_low + c, other_low + d + SHINGLE_WORDS - 1


def with_first(pairs: DataFrame) -> DataFrame:
    """The passages (COLUMNS) of every document with the first text that has just as much of them, and one for every other text."""
    first = F.min("other").over(Window.partitionBy("doc", "start", "end"))
    next_doc = pairs.groupBy("other").agg(F.min("doc").alias("next"))
    return (pairs.withColumn("first", first).join(next_doc, "other").where("other = first or doc = next")
            .select(*(c.split()[0] for c in COLUMNS.split(", "))))


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of PASSAGE_WORDS words or more that a document shares with an earlier one.

    Columns: doc, other (smaller key), and start and end of the passage in both, in words; group, the smallest key
    that shared passages lead to; links and other_links, the number of different texts that share a passage with
    doc's text and with other's.  Not every link has a row: a document is paired with the first that has a passage word for
    word, or else with the first that has another version of it, and further pairs connect the rest of a group.
    A whole copy is one passage, paired with the first copy only.  Null, empty and short texts share nothing; rows
    without a key are left out, and so are matches between rows with the same key.
    """
    digest = F.unhex(F.md5("text"))
    rows = for_python(docs).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).dropna()
    firsts = (rows.groupBy(digest.alias("digest")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .where("first < last").select("digest", "first"))
    rows = rows.join(broadcast_small(stored(firsts)), digest == F.col("digest"), "left").withColumn("copy", F.coalesce(F.col("key") > F.col("first"), F.lit(False)))
    texts = rows.where("not copy").select(F.coalesce("key", F.lit(0)).alias("key"), "text")

    under, folder = Window.partitionBy("value"), run_dir(docs.sparkSession, "passages")
    (texts.mapInArrow(_windows, "value bigint, key bigint, start bigint")
     .select("*", F.min("key").over(under).alias("first"), F.max("key").over(under).alias("last"))
     .where("first < last").drop("last").write.parquet(folder))
    shared = docs.sparkSession.read.schema("value bigint, key bigint, start bigint, first bigint").parquet(folder)
    families = components(shared.where("key > first").select(F.col("key").alias("a"), F.col("first").alias("b")))
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    members = stored(families.select(F.col("node").alias("key"), F.col("component").alias("family"), F.ceil(size / BLOCK).cast("int").alias("blocks")))
    places = shared.groupBy("key").agg(F.collect_list(F.struct("value", "start")).alias("met"))
    # A large family is dealt into blocks, and every two blocks are compared.
    own, blocks = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    found = stored(texts.join(broadcast_small(members), "key").join(places, "key").select("key", "family", "blocks", "text", "met")
                   .mapInArrow(_terms, "key bigint, family bigint, blocks int, `from` bigint, terms array<int>, value array<bigint>, start array<int>")
                   .withColumn("own", own).withColumn("with", F.explode(blocks))
                   .select(F.xxhash64("family", F.least("own", "with"), F.greatest("own", "with")).alias("group"), "key", "own",
                           (F.col("own") != F.col("with")).alias("across"), "from", "terms", "value", "start")
                   .repartition("group").sortWithinPartitions("group", "key").mapInArrow(_shared, LINKS))
    pairs = found.where("other is not null").drop("links")
    links = found.where("other is null").groupBy("doc").agg(F.sum("links").alias("links"))
    named = broadcast_small(stored(components(pairs.select(F.col("doc").alias("a"), F.col("other").alias("b")))
                                   .join(links, F.col("node") == F.col("doc")).select("node", "component", "links")))

    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    zero = F.lit(0).cast("long")
    copies = (rows.where("copy").select(F.col("key").alias("doc"), F.col("first").alias("other"), zero.alias("start"), words.alias("end"),
                                        zero.alias("other_start"), words.alias("other_end"), F.col("first").alias("same")).where(F.col("end") >= PASSAGE_WORDS))
    of_doc = named.select(F.col("node").alias("same"), "links")
    of_other = named.select(F.col("node").alias("other"), F.col("component").alias("group"), F.col("links").alias("other_links"))
    return (with_first(pairs).withColumn("same", F.col("doc")).union(copies).join(of_doc, "same", "left").join(of_other, "other", "left")
            .select(*(c.split()[0] for c in COLUMNS.split(", ")), F.coalesce("group", "other").alias("group"),
                    F.coalesce("links", zero).alias("links"), F.coalesce("other_links", zero).alias("other_links")))
