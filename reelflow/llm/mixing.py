"""Mix sources to target weights by repeating documents.

Every source gets a target number of words.  A document of a source with target / size = 1.3
enters the mix once, and once more with probability 0.3, drawn from a hash of its key, so
every run takes the same documents and no document waits for another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.common import WORD, broadcast_small, same, stored

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source of `sizes(source, size)`: source_size and target words.

    Sources in code-point order, null last, take the weights in turn and share `budget` times
    all words.  No target exceeds `max_repeats` times its source; the excess goes to the others
    by weight.  That is a water level: each source gets `level * weight` or its cap, and with the
    sources in order of cap / weight the level is the largest one that any of them would set.
    The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "place")
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        per_source
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.col("place") - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(budget)) - capped) / sharing)
        .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def copies(rate: Column, key: Column, seed: int = 0) -> Column:
    """floor(rate) copies, and one more with probability frac(rate), drawn from a hash of `key`."""
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def repetition(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
               seed: int = 0, **targets) -> DataFrame:
    """Every row of `docs` as struct `row`, with size, source_size, target and `copies` to take.

    Null or wordless texts have size 0; a source without words takes no copies.  Null is a source
    of its own.  Rows that repeat a key get the same draw.  Only the table of sources moves.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    rates = broadcast_small(stored(source_targets(sized.select("source", "size"), **targets))
                            .withColumnRenamed("source", "rated"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (sized.join(rates, same(F.col("source"), F.col("rated")), "left")
            .select("row", "size", "source_size", "target", copies(rate, F.col(f"row.{key}"), seed).alias("copies")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """`docs` with each row as often as the mix takes it, with the columns of `docs`."""
    taken = repetition(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
