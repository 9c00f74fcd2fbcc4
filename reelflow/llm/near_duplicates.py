"""Near-duplicate documents by min-max hashing.

A document's set holds its distinct word shingles.  Each hash function gives two signature
values, the least and the greatest hash of the set, so half as many functions are evaluated.
Bands of the signature bring likely pairs together, and documents connected by bands form a
family.  Within a family every two sets are compared in full, so a link is never a guess.
Documents with equal sets take part once.  Only a family's links that connect something new
leave its task, never all of its pairs, and large families are dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.common import broadcast_small, stored
from reelflow.llm.graph import components
from reelflow.llm.hashing import mixed, shingle_hashes, word_hashes

# 28 bands of 5 values miss a pair of similarity 0.8 once in 70,000, and more similar ones less often.
BANDS, ROWS = 28, 5
MULTIPLIERS = mixed(np.arange(1, BANDS * ROWS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
# A block of a family holds about this many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, with A-Z in lower case."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode(), lower=True), size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least and greatest value of every hash function over a set that isn't empty."""
    low, high = None, None
    for at in range(0, len(shingles), 4096):
        hashes = shingles[at: at + 4096, None] * MULTIPLIERS
        hashes ^= hashes >> np.uint64(32)
        a, b = hashes.min(axis=0), hashes.max(axis=0)
        low, high = (a, b) if low is None else (np.minimum(low, a), np.maximum(high, b))
    return np.stack([low, high], axis=1).ravel()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """key, n_shingles, same (a digest of the set, null if empty) and bands of every document."""
    places = np.arange(BANDS * ROWS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            n, same, bands = [], [], []
            for text in part["text"].to_pylist():
                shingles = shingle_set(text, size)
                n.append(len(shingles))
                same.append(np.array([mixed(shingles).sum(), mixed(shingles + np.uint64(1)).sum()]).tobytes() if n[-1] else None)
                bands.append(mixed(mixed(signature(shingles) + places).reshape(BANDS, ROWS).sum(axis=1)).view(np.int64) if n[-1] else None)
            yield pa.RecordBatch.from_arrays(
                [part["key"], pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["key", "n_shingles", "same", "bands"])

    return docs.select("key", "text").mapInArrow(run, "key bigint, n_shingles bigint, same binary, bands array<bigint>")


def families(leaders: DataFrame) -> DataFrame:
    """(node, component) of the leaders connected by shared bands."""
    banded = leaders.select("leader", F.posexplode("bands").alias("band", "value"))
    first = banded.groupBy("band", "value").agg(F.min("leader").alias("b"), F.max("leader").alias("z")).where("b < z")
    edges = banded.join(first, ["band", "value"]).where("leader > b").select(F.col("leader").alias("a"), "b")
    return components(edges)


def linked(sets: list[np.ndarray], split: int, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs with 100 * intersection >= percent * union that connect something new.

    `sets[:split]` are compared with `sets[split:]`, or all with each other if split is 0.
    Intersections are counted by matrix products over the shingles that several sets have.
    """
    sizes = np.array([len(s) for s in sets])
    names, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int((times > 1).sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes[None, :] - common
    found = np.triu(100 * common.astype(np.float64) >= percent * either, 1)
    if split:
        found[:split, :split] = found[split:, split:] = False
    top = list(range(len(sets)))

    def root(x: int) -> int:
        while top[x] != x:
            top[x] = x = top[top[x]]
        return x

    for a, b in zip(*(x.tolist() for x in np.nonzero(found)), strict=True):
        if (p := root(a)) != (q := root(b)):
            top[p] = q
            yield a, b


def links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of the same family, enough to connect all that are similar.

    `members` has key, family and n_shingles.  A family is dealt into blocks by a hash of the key,
    and there is a task for every two blocks.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members = stored(members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family")
                     .select(F.col("key").alias("member"), "family", "blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = [shingle_set(t, size).view(np.int64) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["member"], part["family"], part["blocks"], pa.array(sets, pa.list_(pa.int64()))],
                                             ["member", "family", "blocks", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("own", "ascending"), ("member", "ascending")])
        keys, own = group["member"].to_numpy(), group["own"].to_numpy()
        flat = group["shingles"].combine_chunks()
        cuts, values = flat.offsets.to_numpy(), flat.values.to_numpy().view(np.uint64)
        sets = [values[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        split = int(np.searchsorted(own, own[0], "right")) if own[0] != own[-1] else 0
        alone = group["low"][0] != group["high"][0] and not split  # one of the two blocks is empty
        pairs = [] if alone else list(linked(sets, split, percent))
        return pa.table({"a": pa.array([keys[a] for a, _ in pairs], pa.int64()), "b": pa.array([keys[b] for _, b in pairs], pa.int64())})

    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (docs.join(broadcast_small(members), F.col("key") == F.col("member")).select("member", "family", "blocks", "text")
            .mapInArrow(run, "member bigint, family bigint, blocks int, shingles array<bigint>")
            .withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .groupBy("family", "low", "high").applyInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: key, n_shingles and component, the smallest key that links lead to.

    A text shorter than a shingle is one shingle; null, empty and wordless texts link with nothing.
    Rows that repeat a key are one document each and share its component if their texts are alike.
    """
    docs = for_python(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = stored(signatures(docs, size))
    leaders = stored(signed.where("same is not null and key is not null").groupBy("same")
                     .agg(F.min("key").alias("leader"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")))
    family = families(leaders)
    members = leaders.join(family, F.col("leader") == F.col("node")).select(
        F.col("leader").alias("key"), F.col("component").alias("family"), "n_shingles")
    groups = components(links(docs, members, size, percent))
    named = (leaders.select("same", "leader").join(groups, F.col("leader") == F.col("node"), "left")
             .select("same", F.coalesce("component", "leader").alias("component")))
    return (signed.select("key", "n_shingles", "same").join(named, "same", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """`docs` with one document of each component, that with the smallest key; rows without a key stay."""
    found = near_duplicates(docs, key, text, **options).where(f"component < `{key}`")
    dropped = broadcast_small(stored(found.select(F.col(key).alias("dropped")).distinct()))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col(f"row.{key}") == F.col("dropped"), "left_anti").select("row.*")
