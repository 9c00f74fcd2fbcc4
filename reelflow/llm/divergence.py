"""How the sources of a language differ in the terms they use.

Each language keeps the terms that enough of its documents hold.  A group (language and source)
gives a kept term a smoothed share of its occurrences, a whole number of billionths.  Two sources
differ by the sum over all kept terms of the distance between their shares.

Terms are numbered within blocks of bounded size, so that a group is a row of sorted (term id, count)
arrays, one for each block.  A task of the comparison takes one block of two groups: it finds the
terms that both have, and prices these, those of one side alone, and those that neither has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.common import stored

SCALE, SMOOTHING = 1_000_000_000, 5
MIN_DOCUMENTS, TOP_TERMS = 30, 50
# Kept terms to a block: the arrays of a comparison hold no more.
BLOCK_TERMS = 1 << 16
# Counts that a task gathers before it hands them on.
GATHERED = 200_000

# Bytes below 0x80 that aren't letters separate terms; A-Z become lower-case.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of a term in a group, and documents of the group that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: dict[tuple[str, str], Counter] = {}
        held: dict[tuple[str, str], Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in n.items():
                terms = pa.array(list(counts), pa.binary()).cast(pa.string())
                found = held[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), terms,
                     pa.array(list(counts.values()), pa.int64()), pa.array([found[t] for t in counts], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            n.clear()
            held.clear()

        for part in slices(batches, "text"):
            for lang, source, text in zip(*(part[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = text.encode().translate(FOLD).split(b" ")
                n.setdefault((lang, source), Counter()).update(terms)
                held.setdefault((lang, source), Counter()).update(set(terms))
            if sum(map(len, n.values())) > GATHERED:
                yield from flush()
        yield from flush()

    counted = for_python(docs).mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.where("term != ''").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column | str, total: str, size: str) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * size)), exactly; null without kept terms."""
    count = F.col(count) if isinstance(count, str) else count
    amount = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", amount, F.nullif(F.col(total) + SMOOTHING * F.col(size), F.lit(0)).cast("decimal(19,0)")) + 1


def shares(counts: np.ndarray, total: int, size: int) -> np.ndarray:
    """As `share`, for an array; three steps of long division keep within 64 bits."""
    whole, rest, parts = np.zeros(len(counts), np.int64), counts + SMOOTHING, total + SMOOTHING * size
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // parts, rest * 1000 % parts
    return whole + 1


def distance(ids: np.ndarray, p: np.ndarray, other_ids: np.ndarray, q: np.ndarray, p0: int, q0: int) -> tuple[int, int]:
    """Summed distance of two sparse groups over the terms that either has, and the number of these terms.

    `p0` and `q0` are the shares of terms that a group lacks.  The shorter array is looked up in the longer one.
    """
    if len(ids) > len(other_ids):
        ids, p, other_ids, q, p0, q0 = other_ids, q, ids, p, q0, p0
    at = np.searchsorted(other_ids, ids)
    both = at < len(other_ids)
    both[both] = other_ids[at[both]] == ids[both]
    alone = np.ones(len(other_ids), bool)
    alone[at[both]] = False
    total = np.abs(p[both] - q[at[both]]).sum() + np.abs(p[~both] - q0).sum() + np.abs(q[alone] - p0).sum()
    return int(total), len(ids) + int(alone.sum())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for r in range(len(batch)):
            total, other_total, size = (batch[c][r].as_py() for c in ("total", "other_total", "size"))
            terms, other = batch["terms"][r].values, batch["other_terms"][r].values
            (ids, counts), (other_ids, other_counts) = ([t.field(i).to_numpy() for i in (0, 1)] for t in (terms, other))
            absent = np.zeros(1, np.int64)
            found.append(distance(ids, shares(counts, total, size), other_ids, shares(other_counts, other_total, size),
                                  int(shares(absent, total, size)[0]), int(shares(absent, other_total, size)[0])) if size else (0, 0))
        yield pa.RecordBatch.from_arrays(
            [batch["lang"], batch["source"], batch["other"], *(pa.array(list(x), pa.int64()) for x in (zip(*found, strict=True)))],
            ["lang", "source", "other", "value", "seen"])


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
               block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) of documents with `text`, `lang` and `source`; nulls count as ''.

    Part `pair` has the distance to every other source of the language, the farthest first.  Part `term` has
    the `top_terms` terms whose share in the group exceeds that in the language most.  Ties go by item.  A
    language without kept terms has distances of 0 and no terms; a source alone in its language has no pairs.
    Repeated rows count as documents of their own; no documents give no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    term, group = Window.partitionBy("lang", "term"), Window.partitionBy("lang", "source")
    kept = stored(term_counts(docs).withColumns({
        "held": F.sum("docs").over(term), "everywhere": F.sum("n").over(term), "first": F.row_number().over(term.orderBy("source")) == 1,
    }).where(F.col("held") >= min_documents).drop("docs", "held"))

    langs = kept.groupBy("lang").agg(F.count_if("first").alias("size"), F.sum("n").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0))
    groups = stored(groups)

    own = kept.join(groups, ["lang", "source"])
    marks = (own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        (share("n", "total", "size") - share("everywhere", "lang_total", "size")).alias("value"))
             .where("value > 0"))

    # each lang spreads its terms evenly over blocks; a term's id is its place in the block
    blocks = F.greatest(F.lit(1), F.ceil(F.col("size") / block_terms))
    numbered = own.withColumn("block", F.pmod(F.xxhash64("term"), blocks))
    numbered = numbered.withColumn("id", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")))
    arrays = numbered.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", F.col("n").alias("count")))).alias("terms"))
    every = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    sides = every.join(arrays, ["lang", "source", "block"], "left").select(
        "lang", "source", "block", "total", "size", F.coalesce("terms", F.array().cast("array<struct<id:int,count:bigint>>")).alias("terms"))
    others = sides.select("lang", "block", F.col("source").alias("other"), F.col("total").alias("other_total"), F.col("terms").alias("other_terms"))
    tasks = sides.join(others, ["lang", "block"]).where("source < other")
    priced = (tasks.select("lang", "source", "other", "total", "other_total", "size", "terms", "other_terms")
              .mapInArrow(_compare, "lang string, source string, other string, value long, seen long")
              .groupBy("lang", "source", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    absent = groups.select("lang", "source", "size", F.coalesce(share(F.lit(0), "total", "size"), F.lit(0)).alias("p0"))
    pairs = (priced.join(absent, ["lang", "source"])
             .join(absent.select("lang", F.col("source").alias("other"), F.col("p0").alias("q0")), ["lang", "other"])
             .withColumn("value", F.col("value") + (F.col("size") - F.col("seen")) * F.abs(F.col("p0") - F.col("q0"))))
    both = pairs.select("lang", "value", F.explode(F.array(F.struct("source", F.col("other").alias("item")),
                                                           F.struct(F.col("other").alias("source"), F.col("source").alias("item")))).alias("way"))
    apart = both.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item")))

    return ranked(apart).union(ranked(marks).where(F.col("rank") <= top_terms))


# The same for whole tables, in DuckDB's SQL: every pair of sources is compared term by term.
DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS k, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
kept AS (SELECT lang, term, count(*) AS n FROM docs WHERE term <> '' GROUP BY ALL HAVING count(DISTINCT k) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
counts AS (SELECT lang, source, term, count(*) AS n FROM docs SEMI JOIN kept USING (lang, term) GROUP BY ALL),
filled AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n, l.v, l.total AS lang_total,
    sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
  FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // (total + 5 * v)::HUGEINT AS p,
    1 + 1000000000::HUGEINT * (lang_n + 5) // (lang_total + 5 * v)::HUGEINT AS q
  FROM filled),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
             FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL) s
    ON s.lang = a.lang AND s.source = a.source AND s.other = b.source),
parts AS (SELECT * FROM pairs UNION ALL
          SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
  FROM parts)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 50
"""
