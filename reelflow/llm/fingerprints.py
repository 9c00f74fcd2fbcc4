"""SimHash fingerprints of texts, and the search for near ones.

The terms of a text are its word pairs.  Each term votes on every bit of the fingerprint with the
bits of its hash, and votes more, the more often it occurs; a bit is set if most votes say so.  The share of
equal bits of two fingerprints estimates the angle between the texts' term vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.common import stored
from reelflow.llm.hashing import mixed, shingle_hashes, word_hashes

BITS, TERM_WORDS = 256, 2
SALTS = mixed(np.arange(1, BITS // 64 + 1, dtype=np.uint64))


def simhash(text: str | None) -> bytes:
    """The fingerprint of a whole text; all zeros without words."""
    terms = np.sort(shingle_hashes(word_hashes((text or "").encode()), TERM_WORDS))
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))[: len(terms)]
    repeats = np.diff(np.append(first, len(terms)))
    weight = 1 + np.log2(np.maximum(repeats, 1)).astype(np.int64)
    terms, votes = terms[first], np.zeros(BITS, np.int64)
    for level in range(1, int(weight.max(initial=0)) + 1):  # a term of weight w votes at w levels
        voters = terms[weight >= level]
        for at in range(0, len(voters), 255):  # sums of at most 255 bits fit a byte
            some = mixed(voters[at: at + 255, None] ^ SALTS)
            bits = np.unpackbits(some.view(np.uint8), axis=1)
            votes += 2 * np.add.reduce(bits, axis=0, dtype=np.uint8).astype(np.int64) - len(some)
    return np.packbits(votes > 0).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine of two texts from their fingerprints, 0 to 1."""
    apart = (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()
    return float(max(0.0, np.cos(np.pi * apart / (8 * len(a))))) if apart else 1.0


def with_next(docs: DataFrame, key: str, text: str, parts: int | None = None) -> DataFrame:
    """Columns part, follows, key, text: the texts dealt to ranges of descending keys.

    Each range also gets the first row of the next one (`follows`), so that a task that reads its
    ranges in order sees every text with the next; the last range is followed by the first.  Null
    keys come last.  Only the bounds of the ranges, `parts` numbers, are held by the driver.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = for_python(docs).select(F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("order"), F.col(key).alias("key"), F.col(text).alias("text"))
    bounds = np.unique(np.array(rows.select("order").approxQuantile(
        "order", [i / parts for i in range(1, parts)], 0.2 / parts), dtype=np.float64))

    @F.pandas_udf("int")
    def range_of(order: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, order.to_numpy(np.float64), "left")).astype("int32")

    ranges = stored(rows.select("order").withColumn("part", range_of("order")).groupBy("part").agg(F.max("order").alias("first")))
    firsts = sorted(map(tuple, ranges.collect()))
    before = {order: firsts[i - 1][0] for i, (_, order) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def places(part: pd.Series, order: pd.Series) -> pd.Series:
        return pd.Series([[p, before[o]] if o in before else [p] for p, o in zip(part, order, strict=True)])

    return (rows.withColumn("part", range_of("order"))
            .select("order", "key", "text", F.posexplode(places("part", "order")).alias("follows", "part"))
            .repartition(parts, "part").sortWithinPartitions("part", "follows", F.desc("order"), F.col("text").asc_nulls_last()))


def edit(text: str, following: str) -> str:
    """`text` with its last third replaced by as much of the start of the following text."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react to edits: per document, its own, that of its edited text, and likenesses.

    The edit brings in the start of the next document in descending order of the key.  Null texts
    count as empty; rows with equal keys follow each other in order of their texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for part in slices(batches, "text"):
            found = []
            for place, follows, name, body in zip(*(part[c].to_pylist() for c in ("part", "follows", "key", "text")), strict=True):
                body = body or ""
                if waiting and waiting[0] == place:
                    own, following = waiting[3], simhash(body)
                    edited = edit(waiting[2], body)
                    other = simhash(edited)
                    found.append((waiting[1], len(waiting[2]), edited, own.hex(), other.hex(), likeness(own, other), likeness(own, following)))
                    waiting = None if follows else (place, name, body, following)
                else:
                    waiting = None if follows else (place, name, body, simhash(body))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), kinds, strict=True)], names)

    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    kinds[0] = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    return with_next(docs, key, text).select("part", "follows", "key", "text").mapInArrow(
        run, f"key {kind}, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double").withColumnRenamed("key", key)


def blocks(fingerprint: Column, radius: int, bits: int = BITS) -> Column:
    """radius + 1 blocks of a hex fingerprint; fingerprints within `radius` bits agree in one at least."""
    digits = bits // 4
    cuts = [digits * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*(F.substring(fingerprint, a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)))


def within_radius(queries: DataFrame, index: DataFrame, radius: int, bits: int = BITS) -> DataFrame:
    """Distinct pairs (query, match, distance) of hex fingerprints at most `radius` bits apart.

    Both tables have a column `fingerprint`; equal fingerprints are searched once, and owners
    are found by joining them back.  There is a block table for each block, and a pair is taken from
    the first block in which it agrees, so every pair is found once.
    """
    def table(df: DataFrame, name: str) -> DataFrame:
        return (df.select(F.col("fingerprint").alias(name)).dropna().distinct()
                .withColumn(f"{name}_blocks", blocks(F.col(name), radius, bits))
                .select("*", F.posexplode(f"{name}_blocks").alias("place", "block")))

    words = [F.conv(F.substring(c, 8 * i + 1, 8), 16, 10).cast("long") for i in range(bits // 32) for c in ("query", "match")]
    distance = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(words[::2], words[1::2], strict=True)), F.lit(0))
    first = F.array_position(F.zip_with("query_blocks", "match_blocks", lambda a, b: a == b), True) - 1
    return (table(queries, "query").join(table(index, "match"), ["place", "block"])
            .where(F.col("place") == first).withColumn("distance", distance)
            .where(F.col("distance") <= radius).select("query", "match", "distance"))
