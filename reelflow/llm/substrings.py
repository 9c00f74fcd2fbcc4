"""Remove passages that an earlier document has word for word.

A passage is any LENGTH bytes.  In a suffix array, equal passages are neighbours: suffixes that
tie for LENGTH bytes.  Sorting every suffix of a corpus is out of reach, so, as with a difference
cover, only a sample takes part, chosen so that equal passages always meet in it: each passage is
represented by the least hash among the short strings in it, whatever its position.  About one
suffix in sixteen is sampled.  Sampled suffixes are sorted in buckets by that hash, a few at a
time, with a digest of their surroundings as rank.  Equal ranks settle long ties at once; only
where an equal sample has different surroundings are the bytes compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.common import broadcast_small, stored
from reelflow.llm.hashing import BASE, mixed
from reelflow.session import run_dir

LENGTH, SAMPLE = 50, 20
# Bytes hashed at once; passages across two blocks are seen by the first.
BLOCK = 1 << 18
NO_KEY = (1 << 63) - 1


def string_hashes(raw: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """Hashes of the strings of each of `sizes` bytes that start at every byte, by doubling."""
    found: dict[int, tuple[np.ndarray, int]] = {s: (np.zeros(0, np.uint64), 0) for s in sizes}
    power, factor, n = raw.astype(np.uint64) + np.uint64(1), BASE, 1
    while True:
        for size, (have, done) in found.items():
            if size & n:
                m = len(raw) - done - n + 1
                joined = have[:m] * np.uint64(factor) + power[done: done + m] if done else power
                found[size] = joined, done + n
        if 2 * n > max(sizes):
            return [have for have, _ in found.values()]
        m = len(raw) - 2 * n + 1
        power = power[:m] * np.uint64(factor) + power[n: n + m]
        factor, n = factor * factor % (1 << 64), 2 * n


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` values in a row."""
    n, least = 1, values
    while 2 * n <= width:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    return np.minimum(least[: len(values) - width + 1], least[width - n:]) if n < width else least


def samples(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bucket, rank, start, count): runs of passages that share their least string, at most LENGTH to a run.

    The rank is a digest of the first and the last passage of a run, which together are all of it.
    """
    for at in range(0, max(0, len(text) - LENGTH + 1), BLOCK):
        short, whole = string_hashes(np.frombuffer(text[at: at + BLOCK + LENGTH - 1], np.uint8), SAMPLE, LENGTH)
        least = least_of(mixed(short), LENGTH - SAMPLE + 1)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        runs = np.diff(np.append(first, len(least)))
        if runs.max() > LENGTH:
            pieces = -(-runs // LENGTH)
            first = np.repeat(first, pieces) + LENGTH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            runs = np.diff(np.append(first, len(least)))
        rank = mixed(mixed(whole[first]) + whole[first + runs - 1] * np.uint64(BASE) + runs.astype(np.uint64))
        yield (least[first] >> np.uint64(32)).astype(np.uint32).view(np.int32), rank.view(np.int64), first + at, runs


def pack(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return start.astype(np.int64) << 6 | count


def batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        rows = []
        for key, copy, text in zip(*(part[c].to_pylist() for c in ("key", "copy", "text")), strict=True):
            for bucket, rank, start, count in samples(text.encode()):
                rows.append((bucket, rank, np.full(len(bucket), key), pack(start, count) | copy << 44))
        if rows:
            yield batch(**dict(zip(("bucket", "rank", "key", "place"), map(np.concatenate, zip(*rows, strict=True)), strict=True)))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by bucket, rank, key: those that an earlier document has as a whole, and those to compare.

    The first of each rank is compared if its bucket has another rank.  What is held from batch to
    batch is the first key of a rank and the first rows of a bucket that has had one rank so far.
    """
    last_bucket = last_rank = first_key = None
    several, held = False, [np.zeros(0, np.int64)] * 2
    for part in batches:
        if not len(part):
            continue
        bucket, rank, key, place = (part[c].to_numpy() for c in ("bucket", "rank", "key", "place"))
        new_bucket = np.concatenate(([bucket[0] != last_bucket], bucket[1:] != bucket[:-1]))
        new_rank = new_bucket | np.concatenate(([rank[0] != last_rank], rank[1:] != rank[:-1]))
        if new_bucket[0]:
            several, held = False, [np.zeros(0, np.int64)] * 2
        at = np.maximum.accumulate(np.where(new_rank, np.arange(len(key)), -1))
        first = np.where(at >= 0, key[at], first_key if first_key is not None else 0)
        group = np.cumsum(new_bucket) - new_bucket[0]
        mixed_group = np.bincount(group, new_rank & ~new_bucket) > 0
        mixed_group[0] |= several
        whole = key > first
        compare = ~whole & mixed_group[group]
        if mixed_group[0] and len(held[0]):
            yield batch(bucket=np.full(len(held[0]), bucket[0]), key=held[0], place=held[1], whole=np.zeros(len(held[0]), bool))
            held = [held[0][:0], held[1][:0]]
        out = whole | compare
        yield batch(bucket=bucket[out], key=key[out], place=place[out], whole=whole[out])
        open_rows = (group == group[-1]) & ~whole & ~mixed_group[-1]
        if group[-1]:
            held = [held[0][:0], held[1][:0]]
        held = [np.concatenate((held[0], key[open_rows])), np.concatenate((held[1], place[open_rows]))]
        last_bucket, last_rank, first_key, several = bucket[-1], rank[-1], first[-1], bool(mixed_group[-1])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs to compare."""
    for part in slices(batches, "text"):
        rows = []
        for key, text, open_runs in zip(*(part[c].to_pylist() for c in ("key", "text", "open")), strict=True):
            raw = text.encode()
            for run in open_runs:
                start, count = (run["place"] & (1 << 44) - 1) >> 6, run["place"] & 63
                rows.append((run["bucket"], key, run["place"], raw[start: start + count + LENGTH - 1]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                             ["bucket", "key", "place", "bytes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that an earlier document of their bucket has, from runs sorted by bucket and key.

    From batch to batch it holds one hash and key for each different passage of the last bucket.
    """
    last, seen_hash, seen_key = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in batches:
        if not len(part):
            continue
        bucket, key, place = (part[c].to_numpy() for c in ("bucket", "key", "place"))
        text = part["bytes"]
        sizes = np.array([len(b) for b in text.to_pylist()]) - LENGTH + 1
        whole, = string_hashes(np.frombuffer(b"".join(text.to_pylist()), np.uint8), LENGTH)
        skip = np.cumsum(sizes + LENGTH - 1) - (sizes + LENGTH - 1)
        run = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes, keys, buckets = whole[skip[run] + within], key[run], bucket[run]
        if bucket[0] != last:
            seen_hash, seen_key = seen_hash[:0], seen_key[:0]
        old = len(seen_hash)
        all_hashes, all_keys = np.concatenate((seen_hash, hashes)), np.concatenate((seen_key, keys))
        all_buckets = np.concatenate((np.full(old, bucket[0]), buckets))
        order = np.lexsort((all_keys, all_hashes, all_buckets))
        h, b, k = all_hashes[order], all_buckets[order], all_keys[order]
        new = np.concatenate(([True], (h[1:] != h[:-1]) | (b[1:] != b[:-1])))
        first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
        covered = np.zeros(len(h), bool)
        covered[order] = k > k[first]
        last = bucket[-1]
        keep = new & (b == last)
        seen_hash, seen_key = h[keep], k[keep]
        covered = covered[old:]
        starts = np.flatnonzero(covered & np.concatenate(([True], ~covered[:-1] | (run[1:] != run[:-1]))))
        ends = np.flatnonzero(covered & np.concatenate((~covered[1:] | (run[1:] != run[:-1]), [True]))) + 1
        where = run[starts]
        yield batch(key=key[where], place=(place[where] >> 6 << 6) + (within[starts] << 6) + (ends - starts))


def removed_spans(places: np.ndarray) -> np.ndarray:
    """Maximal runs (start, end) of bytes covered by packed runs of passages."""
    start = np.sort((places & (1 << 44) - 1), kind="stable")
    start, end = start >> 6, (start >> 6) + (start & 63) + LENGTH - 1
    end = np.maximum.accumulate(end)
    new = np.concatenate(([True], start[1:] > end[:-1]))[: len(start)]
    return np.stack([start[new], end[np.concatenate((new[1:], [True]))[: len(start)]]], axis=1)


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Struct `row` of every document, n_bytes, the removed `spans` (start, end), and `kept`, the bytes left.

    A byte is removed if it lies in LENGTH equal bytes of a document with a smaller key.  Null texts
    are empty; rows without a key come after all others.  Nothing is found inside one document, or
    between rows with the same key.
    """
    spark = docs.sparkSession
    body, digest = F.coalesce(F.col(text), F.lit("")), F.unhex(F.md5("text"))
    rows = for_python(docs).select(F.coalesce(F.col(key), F.lit(NO_KEY)).alias("key"), body.alias("text"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("rest"))
    # Whole copies are settled by a digest, so that only different texts are sampled.
    firsts = (rows.where(F.octet_length("text") >= LENGTH).groupBy(digest.alias("digest"))
              .agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last"))
    rows = rows.join(broadcast_small(stored(firsts)), digest == F.col("digest"), "left").withColumn("again", F.coalesce(F.col("key") > F.col("first"), F.lit(False)))
    # Rows that repeat a key are told apart by a hash of their texts.
    texts = rows.where("not again").select("key", F.coalesce(F.pmod(F.xxhash64("text"), F.lit(1 << 16)), F.lit(0)).alias("copy"), "text", "rest")
    folder = run_dir(spark, "repeats")
    (texts.select("key", "copy", "text").mapInArrow(_sample, "bucket int, rank bigint, key bigint, place bigint")
     .repartition("bucket").sortWithinPartitions("bucket", "rank", "key")
     .mapInArrow(_settle, "bucket int, key bigint, place bigint, whole boolean").write.parquet(folder))
    settled = (spark.read.schema("bucket int, key bigint, place bigint, whole boolean").parquet(folder)
               .withColumn("copy", F.shiftright("place", 44)))
    at = ["key", "copy"]
    open_runs = settled.where("not whole").groupBy(*at).agg(F.collect_list(F.struct("bucket", "place")).alias("open"))
    partly = (texts.join(open_runs, at).select("key", "text", "rest", "open")
              .mapInArrow(_surroundings, "bucket int, key bigint, place bigint, bytes binary")
              .repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(_compare, "key bigint, place bigint"))
    places = (settled.where("whole").select("key", "place").union(partly).withColumn("copy", F.shiftright("place", 44))
              .groupBy(*at).agg(F.collect_list("place").alias("places")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, spans, kept = [], [], []
            for body, found in zip(part["text"].to_pylist(), part["places"].to_pylist(), strict=True):
                raw, cuts = body.encode(), removed_spans(np.array(found or [], np.int64)).tolist()
                stay = zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(raw)], strict=True)
                sizes.append(len(raw))
                spans.append(cuts)
                kept.append(b"".join(raw[a:b] for a, b in stay))
            yield pa.RecordBatch.from_arrays([part["rest"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                                             ["row", "n_bytes", "spans", "kept"])

    rest = texts.schema["rest"].dataType.simpleString()
    size = F.octet_length("text").cast("long")
    copies = rows.where("again").select(F.col("rest").alias("row"), size.alias("n_bytes"), F.array(F.array(F.lit(0).cast("long"), size)).alias("spans"),
                                        F.lit(b"").alias("kept"))
    return texts.join(places, at, "left").select("text", "rest", "places").mapInArrow(
        remove, f"row {rest}, n_bytes bigint, spans array<array<bigint>>, kept binary").union(copies)


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the repeated bytes; a character cut in two goes as a whole."""
    whole = F.udf(lambda b: b.decode(errors="ignore"), "string", useArrow=True)
    found = find_repeats(docs, key, text)
    return found.select(*(whole("kept").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))
