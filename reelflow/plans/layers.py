"""Jobs that refresh the staging, core and history layers.

Each job reads its inputs, computes the next state of each layer it owns and
writes it to a new folder; inputs are never overwritten.  Merge counts are
collected with `observe` during the writes, so no table is computed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from reelflow.operators.merges import (
    MAX_BROADCAST_KEYS, scd2_merge_labeled, staging_batch, upsert_core_labeled, upsert_staging,
)
from reelflow.operators.quality import validate_staging
from reelflow.schemas import HISTORY_COLUMNS, VIDEO_HISTORY
from reelflow.sources.sinks import write_table
from reelflow.streaming.state import newest_parts, read_parts, version_parts, write_parts

MERGE_COUNT_SCHEMA = "merge STRING, inserted BIGINT, modified BIGINT, total BIGINT"


@dataclass
class MergeCounts:
    """Inserted and modified rows of one merge."""
    merge: str
    inserted: int
    modified: int

    @property
    def total(self) -> int:
        return self.inserted + self.modified


def _observed(labeled: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    df = labeled.observe(obs, F.count_if(F.col("_action") == "insert").alias("inserted"),
                         F.count_if(F.col("_action") == "update").alias("modified"))
    return df, obs


def write_merged(labeled: DataFrame, path: str, name: str) -> MergeCounts:
    """Write a labeled merge result without its labels; return its counts."""
    df, obs = _observed(labeled, name)
    df.drop("_action").write.mode("overwrite").parquet(path)
    m = obs.get
    return MergeCounts(name, int(m.get("inserted") or 0), int(m.get("modified") or 0))


def counts_frame(spark: SparkSession, counts: list[MergeCounts]) -> DataFrame:
    return spark.createDataFrame([(c.merge, c.inserted, c.modified, c.total) for c in counts], MERGE_COUNT_SCHEMA)


def build_staging(feed: DataFrame, path: str) -> DataFrame:
    """Patch every landed record into a new staging table at `path`."""
    return write_table(upsert_staging(feed), path)


def persist_batch(staging: DataFrame, path: str) -> DataFrame:
    """Standardize staging once and keep it as a table, cutting its lineage."""
    return write_table(staging_batch(staging), path)


def _by_state(history: DataFrame) -> DataFrame:
    return history.withColumn("state", F.when(F.col("valid_to").isNull(), "open").otherwise("closed"))


def import_history(history: DataFrame, path: str) -> None:
    """Start a history table at `path` whose closed versions are kept apart from the open ones.

    A table that has been refreshed since is never started anew.
    """
    if any(version for version, _, _ in version_parts(history.sparkSession, path, "state")):
        raise ValueError(f"{path} already holds a history table with later versions")
    write_parts(_by_state(history.select(*HISTORY_COLUMNS)), path, 0, "state")


def read_history(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """The history table at `path`: the newest open versions and all closed ones, or only those of one `state`."""
    parts = version_parts(spark, path, "state")
    newest = newest_parts(parts)
    folders = [folder for _, value, folder in parts if state in (None, value) and (value == "closed" or folder == newest[value])]
    return read_parts(spark, folders, VIDEO_HISTORY).select(*HISTORY_COLUMNS)


def refresh_history(spark: SparkSession, path: str, batch: DataFrame, now, broadcast_keys: bool = False) -> MergeCounts:
    """Type-2 merge of a batch into the history table at `path`.

    Reads the open versions alone, and writes them anew beside the versions that this merge closes.  What earlier
    merges closed is neither read nor written.  Both are one version of the table, which counts once it's complete.
    """
    version = 1 + max((v for v, _, _ in version_parts(spark, path, "state")), default=0)
    labeled = scd2_merge_labeled(read_history(spark, path, "open"), batch, now, broadcast_keys=broadcast_keys)
    df, obs = _observed(labeled, "scd2_history")
    write_parts(_by_state(df.drop("_action")), path, version, "state")
    m = obs.get
    return MergeCounts("scd2_history", int(m.get("inserted") or 0), int(m.get("modified") or 0))


def refresh_layers(spark: SparkSession, staging: DataFrame, core: DataFrame, history: DataFrame | None,
                   now, out_dir: str, history_dir: str | None = None) -> DataFrame:
    """Daily refresh: one standardized batch merged into core (type 1) and history (type 2).

    Writes `out_dir/core` and the next version of the history table at `history_dir` (default: `out_dir/history`), and
    returns the merge counts.  `history` starts that table; pass None to go on with the one that is there.
    An empty staging table writes nothing and returns zeros.  The batch is
    counted from its written table; a batch within MAX_BROADCAST_KEYS has its
    keys broadcast, so neither core nor history is shuffled.
    """
    batch = persist_batch(staging, f"{out_dir}/batch")
    rows = batch.count()
    if rows == 0:
        return counts_frame(spark, [MergeCounts("upsert_core", 0, 0), MergeCounts("scd2_history", 0, 0)])
    small = rows <= MAX_BROADCAST_KEYS
    core_counts = write_merged(upsert_core_labeled(core, batch, now, small), f"{out_dir}/core", "upsert_core")
    history_dir = history_dir or f"{out_dir}/history"
    if history is not None:
        import_history(history, history_dir)
    hist_counts = refresh_history(spark, history_dir, batch, now, small)
    return counts_frame(spark, [core_counts, hist_counts])


REPORT_SCHEMA = ("status STRING, failed_step STRING, rows_validated BIGINT, rows_processed BIGINT, "
                 "rows_saved BIGINT, core_rows BIGINT, failed_rules ARRAY<STRING>")


def gated_promotion(spark: SparkSession, staging: DataFrame, core: DataFrame, now, out_dir: str) -> DataFrame:
    """Validate staging and promote it into core only if every rule holds.

    All or nothing: on failure no core is written and the prior core stays the
    current one.  History is not touched.  The run report is written to
    `out_dir/report` and returned.
    """
    verdict = validate_staging(staging).first()
    rows = int(verdict["total_rows"])
    failed_rules = list(verdict["failed_rules"])
    if verdict["status"] == "PASSED":
        batch = persist_batch(staging, f"{out_dir}/batch")
        small = batch.count() <= MAX_BROADCAST_KEYS
        counts = write_merged(upsert_core_labeled(core, batch, now, small), f"{out_dir}/core", "upsert_core")
        core_rows = spark.read.parquet(f"{out_dir}/core").count()
        report = ("SUCCESS", None, rows, rows, counts.total, core_rows, failed_rules)
    else:
        report = ("FAILED", "validate", rows, 0, 0, core.count(), failed_rules)
    df = spark.createDataFrame([report], REPORT_SCHEMA)
    return write_table(df.coalesce(1), f"{out_dir}/report")
