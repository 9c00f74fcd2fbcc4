"""Snapshot jobs: archive, raw landing, extraction log, retention and the service ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.operators.archive import (
    JSON_OPTIONS, daily_snapshot, day_summaries, extraction_log, land_raw_snapshots, log_retention, snapshot_archive_rows,
)
from reelflow.operators.fetch import (
    build_snapshots, fetch_status, matched_details, playlist_first_n, resolve_uploads_playlist,
)
from reelflow.operators.history import scd2_history_metrics
from reelflow.operators.merges import patch_staging, replace_core
from reelflow.operators.standardize import project_service_rows
from reelflow.operators.usage import fetch_cost
from reelflow.schemas import RAW_VIDEO_FIELDS, RAW_VIDEO_STRUCT
from reelflow.sources.sinks import (
    append_new, overwrite_partitions, read_back, remove_own_partitions, write_table,
)
from reelflow.sources.snapshots import read_snapshots, saved_object, snapshot_file_records, with_archive_columns
from reelflow.sources.tables import distinct_rows

ARCHIVE_COLUMNS = ["snapshot_id", "channel", "save_day", "archive_key", "data_type", "videos_count",
                   "total_views", "average_views", "most_viewed_video"]


def write_snapshot_archive(snapshots: DataFrame, archive_path: str, quarantine_path: str, now) -> DataFrame:
    """Append distinct snapshots to the archive, partitioned by save day.

    Snapshots without an extraction date go to the quarantine table instead.
    Snapshots already archived are skipped, so a rerun adds nothing.  Each
    archive row keeps the whole snapshot payload as JSON.
    """
    distinct = with_archive_columns(distinct_rows(snapshots, "snapshots"))
    rejected = distinct.where(F.col("extraction_date").isNull())
    append_new(rejected.select("snapshot_id", "channel_handle", "saved_at",
                               F.to_json(F.struct(*[F.col(c) for c in snapshots.columns]), JSON_OPTIONS).alias("payload")),
               quarantine_path, "snapshot_id")
    rows = snapshot_archive_rows(distinct.where(F.col("extraction_date").isNotNull()), now)
    append_new(rows, archive_path, "snapshot_id", ["save_day"])
    return read_back(rows, archive_path).select(*ARCHIVE_COLUMNS)


def append_landing(snapshots: DataFrame, landing_path: str) -> DataFrame:
    """Append one raw landing row per new distinct snapshot to a table kept apart from staging."""
    rows = land_raw_snapshots(distinct_rows(snapshots, "snapshots"))
    append_new(rows, landing_path, "snapshot_id")
    return read_back(rows, landing_path)


def append_extraction_log(archived: DataFrame, log_path: str) -> DataFrame:
    """Append log entries of new archived saves, partitioned by log day."""
    entries = extraction_log(archived)
    append_new(entries, log_path, "snapshot_id", ["log_day"])
    return read_back(entries, log_path)


def retain_log(log: DataFrame, log_path: str, now, days: int) -> DataFrame:
    """Remove the log days last written before the cutoff from a log this run wrote.

    The snapshot archive is never expired.
    """
    spark = log.sparkSession
    kept = log_retention(log, now, days)
    dropped = log.select("log_day").distinct().join(kept.select("log_day").distinct(), "log_day", "left_anti")
    remove_own_partitions(spark, log_path, "log_day", [r["log_day"] for r in dropped.collect()])
    return read_back(log, log_path)


def write_daily_snapshot(archived: DataFrame, path: str) -> DataFrame:
    """Write the last snapshot per channel and save day, overwriting only the days present."""
    rows = daily_snapshot(archived)
    overwrite_partitions(rows, path, ["save_day"])
    return read_back(rows, path)


def summarize_days(archived: DataFrame, path: str) -> DataFrame:
    """Store the summaries of the save days in `archived`, and return those of all days stored so far.

    `archived` holds whole days, such as yesterday's.  Other days are neither read nor written, and doing a day again
    replaces its summaries.
    """
    rows = day_summaries(archived)
    overwrite_partitions(rows, path, ["save_day"])
    return read_back(rows, path)


def ingest_channel_snapshots(snapshots: DataFrame, core: DataFrame, out_dir: str, now,
                             save_files: bool = True, save_to_db: bool = True) -> DataFrame:
    """Service ingest: fan snapshots out to the archive, raw landing, core and metrics history.

    Core gets a whole-row replace and history a metrics-tracking type-2 build
    from the videos of non-empty snapshots, when `save_to_db` is on.  Returns
    one row per distinct snapshot with what was written for it.
    """
    distinct = write_table(distinct_rows(snapshots, "snapshots"), f"{out_dir}/snapshots")
    if save_files:
        write_snapshot_archive(distinct, f"{out_dir}/archive", f"{out_dir}/quarantine", now)
    if save_to_db:
        append_landing(distinct, f"{out_dir}/landing")
        rows = project_service_rows(read_snapshots(distinct), keep_saved_at=True)
        write_table(replace_core(core, rows), f"{out_dir}/core")
        hist = write_table(scd2_history_metrics(rows), f"{out_dir}/history")
        opened = hist.groupBy(F.col("opened_by").alias("snapshot_id")).agg(F.count(F.lit(1)).alias("_v"))
    videos = F.coalesce(F.size("videos"), F.lit(0)).cast("bigint")
    out = distinct.select(
        "snapshot_id",
        (F.lit(save_files) & F.col("extraction_date").isNotNull()).alias("archived"),
        F.lit(save_to_db).alias("landed"),
        (F.when(F.lit(save_to_db), videos).otherwise(F.lit(0))).cast("bigint").alias("core_rows"))
    if save_to_db:
        out = out.join(opened, "snapshot_id", "left").withColumn(
            "new_versions", F.coalesce("_v", F.lit(0)).cast("bigint")).drop("_v")
    else:
        out = out.withColumn("new_versions", F.lit(0).cast("bigint"))
    return out


def _as_snapshots(built: DataFrame, requests: DataFrame) -> DataFrame:
    """Shape built snapshots like landed ones, so that the archive jobs take them."""
    fields = {f for f in RAW_VIDEO_FIELDS}
    raw_video = F.transform("videos", lambda v: F.struct(*[
        (v[f] if f in ("video_id", "title", "description", "published_at", "duration", "view_count",
                        "like_count", "comment_count", "thumbnail_url", "tags")
         else F.lit(None).cast("string")).alias(f) for f in RAW_VIDEO_FIELDS if f in fields]))
    j = built.join(requests.select("request_id", "mode", "save_files", "save_to_db"), "request_id")
    return j.select(
        F.col("request_id").alias("snapshot_id"), "channel_handle",
        F.date_format("extraction_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("extraction_date"),
        F.col("extraction_time").alias("saved_at"), F.col("mode").alias("data_source"),
        "total_videos_requested", F.col("total_videos_retrieved").alias("total_videos"),
        "total_videos_retrieved", F.lit(None).cast(
            "struct<date:string,daily_usage:bigint,daily_limit:bigint,remaining:bigint,"
            "percentage_used:double,total_usage:bigint,status:string>").alias("quota_status"),
        raw_video.cast(f"array<{RAW_VIDEO_STRUCT}>").alias("videos"), "save_files", "save_to_db")


def extract_channel_snapshots(requests: DataFrame, responses: DataFrame, pages: DataFrame,
                              video_pages: DataFrame, out_dir: str, now) -> DataFrame:
    """Turn planned fetches and their landed responses into saved channel snapshots.

    Writes one snapshot per resolved request with entries, archives those with
    `save_files`, lands those with `save_to_db`, logs each archived save, and
    returns one status row per request with its counts and quota cost.
    """
    resolved = resolve_uploads_playlist(requests, responses)
    entries = playlist_first_n(requests, pages)
    matched = write_table(matched_details(entries, video_pages), f"{out_dir}/matched")
    retrieved = matched.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    status_rows = (fetch_status(resolved, entries).join(retrieved, "request_id", "left")
                   .join(requests.select("request_id", "max_videos"), "request_id"))
    result = status_rows.select(
        "request_id", "channel_handle", "status",
        F.col("max_videos").alias("total_videos_requested"),
        F.when(F.col("status") == "ok", F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("total_videos_retrieved"),
        fetch_cost(F.col("max_videos")).cast("bigint").alias("cost"))
    result = write_table(result, f"{out_dir}/requests")
    ok_ids = result.where(F.col("status") == "ok").select("request_id")
    built = build_snapshots(requests.join(ok_ids, "request_id", "left_semi"), resolved, matched)
    snaps = write_table(_as_snapshots(built, requests), f"{out_dir}/snapshots")
    to_archive = snaps.where("save_files").drop("save_files", "save_to_db")
    to_land = snaps.where("save_to_db").drop("save_files", "save_to_db")
    archived = write_snapshot_archive(to_archive, f"{out_dir}/archive", f"{out_dir}/quarantine", now)
    append_landing(to_land, f"{out_dir}/landing")
    logged = with_archive_columns(to_archive.join(archived.select("snapshot_id"), "snapshot_id", "left_semi"))
    append_extraction_log(logged, f"{out_dir}/extraction_log")
    return result


def load_snapshot_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Load saved snapshot files into a new staging table, and set unreadable files aside.

    Files apply in the order they were saved and their videos in list order, like landed records.
    A file that isn't one complete JSON object goes to the quarantine as a whole.
    """
    write_table(files.where(saved_object(F.col("content")).isNull()), f"{out_dir}/quarantine")
    return write_table(patch_staging(snapshot_file_records(files)), f"{out_dir}/staging")
