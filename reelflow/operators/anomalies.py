"""Unusual jumps of counters and unusual sizes of landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.functions.text import signed_integer
from reelflow.operators.sequence import with_neighbours

COUNTERS = ["view_count", "like_count", "comment_count"]
MAX_SCORE = 6.0      # robust deviations from the median that are still usual
LEAST_SPREAD = 0.05  # of a median deviation, so that groups of all but equal values don't flag trifles
ROBUST = 1.4826      # makes the median deviation of normal values their standard deviation


def counter_steps(records: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Every valid counter of a video beside the valid one before it, with its growth.

    `records` are distinct parsed feed records and are read more than once.  growth is the logarithm of the ratio of both.
    """
    counters = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), signed_integer(F.col(c)).alias("value")) for c in COUNTERS]))
    rows = records.where("video_id != ''").select("video_id", F.lower("channel_handle").alias("channel"), "load_id", "pos", "extracted_at", counters)
    series = rows.where("value >= 0").withColumn("series", F.concat_ws(":", "field", "video_id"))
    steps = with_neighbours(series, "series", ["extracted_at", "load_id", "pos"], ["value"], -1, "previous_", hot_key_rows)
    growth = F.log((F.col("value") + 1.0) / (F.col("previous_value") + 1.0))
    return steps.where("previous_value is not null").withColumn("growth", growth).drop("series", "pos")


def scored(rows: DataFrame, groups: list[str], measure: str) -> DataFrame:
    """`rows` with `usual`, the median of `measure` in their group, and `score`, how many robust deviations they are from it."""
    def median(c: Column) -> Column:
        return F.percentile_approx(c, 0.5, 10_000)

    medians = rows.groupBy(*groups).agg(median(F.col(measure)).alias("usual"))
    rows = rows.join(medians, groups)
    spreads = rows.groupBy(*groups).agg(median(F.abs(F.col(measure) - F.col("usual"))).alias("spread"))
    return rows.join(spreads, groups).withColumn(
        "score", (F.col(measure) - F.col("usual")) / F.greatest(F.col("spread") * ROBUST, F.lit(LEAST_SPREAD))).drop("spread")


def detect_anomalies(records: DataFrame, steps: DataFrame, max_score: float = MAX_SCORE) -> DataFrame:
    """One row per anomaly, of these kinds:

    - counter_fell: a counter is below the one before it, which a total can't be.
    - counter_jumped: it grew far more than the channel's counters of that kind usually do from one record to the next.
    - load_size: a file brought far more or fewer records of a channel than its files usually do, as a ratio.

    `steps` are the `counter_steps` of `records`.  expected is the counter before, or the usual number of records.
    """
    grown = scored(steps, ["channel", "field"], "growth")
    kind = F.when(F.col("value") < F.col("previous_value"), "counter_fell").when(F.col("score") > max_score, "counter_jumped")
    counters = grown.select(kind.alias("kind"), "channel", "load_id", "video_id", "field", "extracted_at", "value",
                            F.col("previous_value").cast("double").alias("expected"), "score").where("kind is not null")
    loads = records.groupBy(F.lower("channel_handle").alias("channel"), "load_id").agg(
        F.count(F.lit(1)).alias("value"), F.max("extracted_at").alias("extracted_at")).withColumn("size", F.log("value"))
    sizes = scored(loads, ["channel"], "size").where(F.abs("score") > max_score).select(
        F.lit("load_size").alias("kind"), "channel", "load_id", F.lit(None).cast("string").alias("video_id"), F.lit("records").alias("field"),
        "extracted_at", "value", F.exp("usual").alias("expected"), "score")
    return counters.unionByName(sizes)
