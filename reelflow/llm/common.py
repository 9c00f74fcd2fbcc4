"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import ensure_checkpoint_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# A table of at most this many rows of a few scalars (some tens of MB) may be broadcast.
BROADCAST_ROWS = 500_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows of `df`, written once to the shared checkpoint folder.

    Later steps read the files, so a lost executor costs one re-read and no recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` with a broadcast hint if it has at most `max_rows` rows; else as it is, for a shuffled join.

    `df` should be stored or cheap to count.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` evaluated once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)
