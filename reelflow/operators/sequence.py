"""Neighbours in a key's time order without putting a hot key in one task.

A window partitioned by key sends all of a key's rows to one task.  For keys
holding a large share of the rows, the neighbours come instead from a global
row index: rows are range-partitioned on (key, order), numbered within each
partition, and offset by the sizes of the partitions before them (one small
table per partition, broadcast).  The previous and next rows are then plain
equi-joins on index - 1 and index + 1, which spread evenly whatever the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.session import ensure_checkpoint_dir

# A key with more rows than this takes the index path.
HOT_KEY_ROWS = 5_000_000
SAMPLED_ROWS_AT_THRESHOLD = 10_000  # expected sampled rows of a key at the threshold
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def sample_fraction(threshold: int = HOT_KEY_ROWS) -> float:
    """Sampling rate at which a key at the threshold shows ~10,000 sampled rows."""
    return min(1.0, SAMPLED_ROWS_AT_THRESHOLD / threshold)


def split_hot_keys(df: DataFrame, key: str, threshold: int = HOT_KEY_ROWS,
                   key_sample: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """(rows of ordinary keys, rows of hot keys or None when no key is hot).

    Both paths are exact, so the split only routes keys and may be found from
    a sample: a fixed-seed Bernoulli sample at `sample_fraction(threshold)`,
    flagging keys at half the expected sampled count.  `key_sample` is such a
    sample drawn by the caller where drawing it from `df` would compute
    expensive columns for every row (Spark samples above a projection).
    Only whether any key is hot reaches the driver.  The hot-key table holds
    at most 2 * rows / threshold keys, so it is broadcast.
    """
    fraction = sample_fraction(threshold)
    if key_sample is None:
        key_sample = df.select(key) if fraction >= 1.0 else df.select(key).sample(fraction=fraction, seed=17)
    cutoff = threshold if fraction >= 1.0 else threshold * fraction / 2
    # written once: a sample drawn again could differ, and a key near the cutoff fall on both sides or none
    ensure_checkpoint_dir(df.sparkSession)
    hot = (key_sample.groupBy(F.col(key).alias("_hot")).count().where(F.col("count") > cutoff)
           .select("_hot").checkpoint(eager=True))
    if hot.isEmpty():
        return df, None
    same = df[key].eqNullSafe(F.col("_hot"))
    return df.join(F.broadcast(hot), same, "left_anti"), df.join(F.broadcast(hot), same, "left_semi")


def draw_sample(df: DataFrame, threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """`df` sampled at the hot-key rate, for building a cheap `key_sample`."""
    fraction = sample_fraction(threshold)
    return df if fraction >= 1.0 else df.sample(fraction=fraction, seed=17)


def global_index(df: DataFrame, order: list[str], name: str = "_g") -> DataFrame:
    """Number rows 0, 1, 2, ... in `order` (which must be unique up to identical rows).

    The numbered rows are checkpointed, so the numbering survives recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in order]).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("_mid", mid).withColumns({
        "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    }).checkpoint(eager=True)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a bounded table, ordered without a partition key
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_local")).alias(name))


def running_totals(df: DataFrame, group: str, order: list[str], columns: list[str], prefix: str) -> DataFrame:
    """Add `prefix + column`: the sum of each column over the group's rows up to this one, in `order`.

    The rows are dealt by range, so a large group spreads over many tasks.  Each task sums its own stretch, and the sums
    of the group's earlier stretches, one row for each group and task, are added.  `order` must be unique up to identical rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(n, group, *order).withColumn("_stretch", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(group, "_stretch").agg(*[F.sum(c).alias(c) for c in columns]).select(
        F.col(group).alias("_group"), F.col("_stretch").alias("_at"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    own = Window.partitionBy(group, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = dealt.select("*", *[F.coalesce(F.sum(c).over(own), F.lit(0)).alias(f"{prefix}{c}") for c in columns])
    return summed.join(before, (F.col("_stretch") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group"))).select(
        *df.columns, *[(F.col(f"{prefix}{c}") + F.col(f"_{c}")).alias(f"{prefix}{c}") for c in columns])


def neighbour(indexed: DataFrame, key: str, cols: list[str], step: int, prefix: str, index: str = "_g") -> DataFrame:
    """Add `prefix + col` holding the value of the row `step` places away with the same key, else null."""
    other = indexed.select((F.col(index) - step).alias(index), F.col(key).alias("_nkey"),
                           *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    j = indexed.join(other, index, "left")
    same = F.col("_nkey").eqNullSafe(F.col(key))
    return j.select(*[F.col(c) for c in indexed.columns],
                    *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in cols])


def tracked_changed(cur: Column, prev: Column) -> Column:
    """A row opens a version when it has no predecessor or differs from it, null-safe."""
    return prev.isNull() | ~cur.eqNullSafe(prev)


def with_neighbours(df: DataFrame, key: str, order: list[str], cols: list[str], step: int, prefix: str,
                    hot_key_rows: int | None = None) -> DataFrame:
    """Add `prefix + col`: the value `step` rows away in the key's `order` (ascending), else null.

    Ordinary keys use a window per key; hot keys the global row index.
    """
    ordinary, hot = split_hot_keys(df, key, hot_key_rows or HOT_KEY_ROWS)
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    fn = F.lag if step < 0 else F.lead
    by_window = ordinary.select("*", *[fn(c, abs(step)).over(w).alias(f"{prefix}{c}") for c in cols])
    if hot is None:
        return by_window
    by_index = neighbour(global_index(hot, [key] + order), key, cols, step, prefix).drop("_g")
    return by_window.unionByName(by_index)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank rows 1, 2, ... by `order` across the whole table without a single-partition window."""
    keys = [f"_rk{i}" for i in range(len(order))]
    keyed = df.select("*", *[o.alias(k) for o, k in zip(order, keys)])
    ranked = global_index(keyed, keys)
    return ranked.select(*df.columns, (F.col("_g") + 1).cast("int").alias(name))
