"""Refresh core and history by landed files, without those that break the quality thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.operators.merges import flag_batch_keys, upsert_staging
from reelflow.schemas import CORE_COLUMNS, HISTORY_COLUMNS
from reelflow.sources.feed import feed_records
from reelflow.sources.sinks import write_table
from reelflow.streaming.jobs import apply_files

REQUIRED = ["video_id", "title", "published_at", "view_count"]
MAX_NULL_PERCENTAGE, MAX_DUPLICATE_PERCENTAGE, MAX_DELAY_HOURS = 5, 0, 24


def judge_files(feed: DataFrame) -> DataFrame:
    """Per landed file: its records, missing values, repeated videos, delay, and whether it may be published."""
    missing = sum((F.coalesce(F.col(c) == "", F.lit(True)).cast("bigint") for c in REQUIRED), F.lit(0))
    delay = F.unix_micros("landed_at") - F.unix_micros("extracted_at")
    videos = feed_records(feed).groupBy("load_id", "video_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum(missing).alias("missing"), F.max(delay).alias("delay"))
    repeated = F.when(F.col("video_id").isNotNull(), F.col("records") - 1).otherwise(0)
    files = videos.groupBy("load_id").agg(
        F.sum("records").alias("records"), F.sum("missing").alias("missing"), F.sum(repeated).alias("repeated"), F.max("delay").alias("delay"))

    def percentage(part: str, of: Column) -> Column:
        return F.col(part) * 100.0 / of

    judged = files.select("load_id", "records", percentage("missing", F.col("records") * len(REQUIRED)).alias("null_percentage"),
                          percentage("repeated", F.col("records")).alias("duplicate_percentage"),
                          (F.col("delay") / F.lit(3_600_000_000.0)).alias("delay_hours"))
    broken = ((F.col("null_percentage") > MAX_NULL_PERCENTAGE) | (F.col("duplicate_percentage") > MAX_DUPLICATE_PERCENTAGE)
              | (F.col("delay_hours") > MAX_DELAY_HOURS))
    return judged.withColumn("status", F.when(broken, "rolled back").otherwise("published"))


def guarded_refresh(feed: DataFrame, core: DataFrame, history: DataFrame, out_dir: str) -> DataFrame:
    """Apply the landed files that keep the thresholds, one after the other; return a report with a row per file.

    Whether a file may be published depends on the file alone.  So rolling back the others equals never applying them,
    and all remaining files are applied in one pass.  Writes the next `staging`, `core` and `history` (with the file that
    opened a version as `opened_by`) and the `report` below `out_dir`.
    """
    files = write_table(judge_files(feed), f"{out_dir}/files")
    published = feed.join(files.where("status = 'published'").select("load_id"), "load_id", "left_semi").select(*feed.columns)
    write_table(upsert_staging(published), f"{out_dir}/staging")
    next_core, next_history, merges = apply_files(published, core, history, opened_by="_opener")
    changed = write_table(next_core, f"{out_dir}/changed")
    write_table(flag_batch_keys(core, changed).where("_hit is null").select(*CORE_COLUMNS).unionByName(changed), f"{out_dir}/core")
    versions = write_table(next_history.select(*HISTORY_COLUMNS, F.col("_opener.load_id").alias("opened_by")), f"{out_dir}/history")

    first = F.row_number().over(Window.partitionBy("video_id").orderBy("_row_order")) == 1
    keys = merges.select("video_id", F.col("_row_order.load_id").alias("load_id"), first.alias("first"))
    is_new = F.col("first") & F.col("_hit").isNull()
    merged = flag_batch_keys(keys, core.select("video_id").distinct()).groupBy("load_id").agg(
        F.count_if(is_new).alias("core_inserted"), F.count_if(~is_new).alias("core_modified"))
    opened = versions.where("opened_by is not null").groupBy(F.col("opened_by").alias("load_id")).agg(F.count(F.lit(1)).alias("new_versions"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("core_inserted", "core_modified", "new_versions")]
    report = write_table(files.join(merged, "load_id", "left").join(opened, "load_id", "left").select(*files.columns, *counts), f"{out_dir}/report")
    merges.unpersist()
    return report
