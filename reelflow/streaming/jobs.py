"""Structured Streaming jobs over landed tables read as streams of files.

Every job keeps its progress in a checkpoint below the shared folder, so a
stopped job resumes where it left off, and each landed row is merged once.

- Staging is partitioned by a hash of video_id.  The per-field patch fold is an
  aggregate (`max_by` on each field's landing order), so a micro-batch folds its
  records into the stored rows of the partitions it touches, and writes only these.
- Saved snapshot files (JSON text) load into the same kind of staging table, with a
  log of the files and a quarantine for unreadable ones.
- The refresh applies each batch of files to staging, core and history with
  the one-pass merge-sequence operators, writing versioned state.
- The daily snapshot and the quota state are streaming aggregations whose
  changed rows overwrite only the day partitions they touch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelflow.operators.history import apply_merge_sequence
from reelflow.operators.merges import PATCHED_FIELDS, flag_batch_keys
from reelflow.operators.standardize import standardize
from reelflow.operators.usage import quota_status, request_units
from reelflow.schemas import (
    CORE_COLUMNS, CORE_VIDEOS, STAGING_COLUMNS, TABLE_SCHEMAS, VIDEO_HISTORY,
)
from reelflow.session import ensure_checkpoint_dir, run_dir, use_utc
from reelflow.sources.feed import parse_feed
from reelflow.sources.sinks import overwrite_partitions, read_back, table_exists
from reelflow.sources.snapshots import saved_object, snapshot_file_records, with_archive_columns
from reelflow.sources.tables import read_table
from reelflow.streaming.state import (
    expire_parts, latest_version, newest_parts, read_latest, read_parts, read_versions, version_parts, version_path, write_parts, write_version,
)

ORDER_TYPE = "struct<landed_at:timestamp,load_id:bigint,pos:int>"
FILES_PER_BATCH = 1000  # landed files per micro-batch; bounds each batch, and a key's rows in the refresh


def _order() -> F.Column:
    return F.struct("landed_at", "load_id", "pos")


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a stream of its files, with the declared schema.

    `path` is a folder of landed files, or a single file, which is then read
    from its folder through a file-name filter.
    """
    r = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


def patch_rows(feed: DataFrame) -> DataFrame:
    """Each landed record as a patch: per field its value and, when present, its landing order."""
    recs = parse_feed(feed, with_presence=True)
    cols = [F.col("video_id"), _order().alias("_order"), "channel_handle", F.col("landed_at").alias("_ingested_at")]
    for f in PATCHED_FIELDS:
        cols += [F.col(f), F.when(F.array_contains("_keys", f), _order()).alias(f"_o_{f}")]
    return recs.select(*cols)


def patch_fold() -> list[tuple[str, F.Column]]:
    """The patch fold as (name, aggregate) pairs: each field takes its latest present value."""
    aggs = []
    for f in PATCHED_FIELDS:
        aggs += [(f, F.max_by(f, f"_o_{f}")), (f"_o_{f}", F.max(f"_o_{f}"))]
    aggs += [("channel_handle", F.max_by("channel_handle", "_order")),
             ("_ingested_at", F.max_by("_ingested_at", "_order")), ("_order", F.max("_order"))]
    return aggs


def patch_aggregates() -> list:
    """The patch fold as aliased aggregates for a groupBy."""
    return [agg.alias(name) for name, agg in patch_fold()]


# Hash partitions of the staging table: what one changed key costs a micro-batch.
STAGING_PARTITIONS = 32


def merge_patches(patches: DataFrame, staging_path: str, batch_id: int, partitions: int = STAGING_PARTITIONS) -> None:
    """Fold patches into the staging table, reading and writing only the partitions of their keys.

    The fold takes each field's latest value by landing order, so copies, replays and late records give the same rows.
    A table keeps its number of partitions for good.
    """
    spark = patches.sparkSession
    part = F.pmod(F.xxhash64("video_id"), F.lit(partitions))
    new = patches.groupBy("video_id").agg(*patch_aggregates()).withColumn("part", part).persist(StorageLevel.MEMORY_AND_DISK)
    touched = {str(r["part"]) for r in new.select("part").distinct().collect()}  # at most `partitions` numbers
    if touched:
        stored = newest_parts(version_parts(spark, staging_path, "part", before=batch_id))
        prior = read_parts(spark, [folder for value, folder in stored.items() if value in touched], _staging_state_schema(spark))
        merged = prior.unionByName(new.drop("part")).groupBy("video_id").agg(*patch_aggregates())
        write_parts(merged.withColumn("part", part), staging_path, batch_id, "part")
    new.unpersist()


def staging_stream(feed_stream: DataFrame, staging_path: str, checkpoint: str, partitions: int = STAGING_PARTITIONS):
    """Start the incremental staging ingest; returns the running query.

    Each micro-batch patches its records into the staging table.  Folders that two later batches have replaced
    are deleted, if this run wrote them.
    """
    spark, own = feed_stream.sparkSession, set()

    def merge(feed: DataFrame, batch_id: int) -> None:
        merge_patches(patch_rows(feed), staging_path, batch_id, partitions)
        own.add(batch_id)
        expire_parts(spark, version_parts(spark, staging_path, "part"), own)

    return (feed_stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _staging_state_schema(spark: SparkSession) -> str:
    text = ", ".join(f"{c} STRING" for c in STAGING_COLUMNS if c not in ("tags", "_ingested_at"))
    stamps = ", ".join(f"_o_{f} {ORDER_TYPE}" for f in PATCHED_FIELDS)
    return f"{text}, tags ARRAY<STRING>, _ingested_at TIMESTAMP, _order {ORDER_TYPE}, {stamps}"


def staging_table(spark: SparkSession, staging_path: str) -> DataFrame:
    """The current staging table kept by the streaming ingest."""
    folders = newest_parts(version_parts(spark, staging_path, "part")).values()
    return read_parts(spark, list(folders), _staging_state_schema(spark)).select(*STAGING_COLUMNS)


def incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed record feed into staging, each file merged once."""
    use_utc(spark)
    out = run_dir(spark, "incremental_ingest")
    q = staging_stream(read_stream(spark, f"{base_dir}/staging_feed.parquet", "staging_feed", FILES_PER_BATCH),
                       f"{out}/staging", f"{out}/checkpoint")
    q.awaitTermination()
    return staging_table(spark, f"{out}/staging")


# ---- saved snapshot files ----------------------------------------------------

FILE_LOG_SCHEMA = "file_id BIGINT, request_id BIGINT, saved_at TIMESTAMP, status STRING, records BIGINT, ids ARRAY<STRING>"


def read_text_files(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A folder of saved snapshot files, pretty-printed or not, as a stream of whole texts.

    A file's id is a hash of its path, and its save time that of its last change; no request is known.
    Spark passes over files of no length at all.
    """
    raw = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder, wholetext=True)
    return raw.select(F.xxhash64("_metadata.file_path").alias("file_id"), F.lit(None).cast("bigint").alias("request_id"),
                      F.col("_metadata.file_modification_time").alias("saved_at"), F.col("value").alias("content"))


def snapshot_files_stream(files: DataFrame, out_dir: str, checkpoint: str, partitions: int = STAGING_PARTITIONS):
    """Start loading saved snapshot files into staging as they arrive; returns the running query.

    Writes `staging`, `quarantine` (files that aren't one JSON object, whole) and `files`, the log, below `out_dir`.
    A replayed batch rewrites its own part of each.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        texts = batch.persist(StorageLevel.MEMORY_AND_DISK)
        readable = F.from_json(saved_object(F.col("content")), "videos ARRAY<STRUCT<video_id: STRING>>")
        logged = texts.select("file_id", "request_id", "saved_at", readable.alias("file")).select(
            "file_id", "request_id", "saved_at", F.when(F.col("file").isNull(), "quarantined").otherwise("loaded").alias("status"),
            F.coalesce(F.size("file.videos"), F.lit(0)).cast("bigint").alias("records"),
            F.array_distinct("file.videos.video_id").alias("ids"))
        write_version(logged, f"{out_dir}/files", batch_id)
        write_version(texts.where(saved_object(F.col("content")).isNull()), f"{out_dir}/quarantine", batch_id)
        merge_patches(patch_rows(snapshot_file_records(texts)), f"{out_dir}/staging", batch_id, partitions)
        texts.unpersist()

    return files.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def file_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per loaded or quarantined file: its records, and the video ids that it brought first or that an earlier file had.

    Files count in the order they were saved, however they arrived.
    """
    files = read_versions(spark, f"{out_dir}/files", FILE_LOG_SCHEMA, before=1 << 62)
    held = files.select("file_id", F.struct("saved_at", "file_id").alias("at"), F.explode("ids").alias("video_id"))
    first = held.groupBy("video_id").agg(F.min("at").getField("file_id").alias("file_id"))
    brought = first.groupBy("file_id").agg(F.count(F.lit(1)).alias("inserted"))
    inserted = F.coalesce("inserted", F.lit(0))
    return files.join(brought, "file_id", "left").select(
        "file_id", "request_id", "saved_at", "status", "records", inserted.alias("inserted"),
        (F.coalesce(F.size("ids"), F.lit(0)) - inserted).alias("updated"))


def stream_snapshot_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the saved snapshot files into staging; return the load log."""
    use_utc(spark)
    out = run_dir(spark, "stream_snapshot_files")
    snapshot_files_stream(read_stream(spark, f"{base_dir}/snapshot_files.parquet", "snapshot_files", FILES_PER_BATCH),
                          out, f"{out}/checkpoint").awaitTermination()
    return file_log(spark, out)


# ---- incremental refresh of core and history --------------------------------

def apply_files(records: DataFrame, core: DataFrame, history: DataFrame, opened_by: str | None = None):
    """Apply landed files, in order of landed_at then load_id, to core and history.

    Per file: its records patch staging; the touched keys' staging rows,
    standardized, are merged into core (type 1) and history (type 2) with
    now = the file's landed_at.  Computed in one pass: a running patch fold per
    key gives the staging row after each file, and the merge-sequence
    operator applies all of a key's merges at once.  `core` and `history` hold
    the rows of the records' keys before any file.  Returns the next (core,
    history) and the persisted fold they share, to be released once they are
    written.  `opened_by` names a further column of history for the file that opened a version.
    """
    # one patch per key and file, folded map-side: the window below holds one row per file
    patches = patch_rows(records).groupBy("video_id", F.col("_order.landed_at").alias("_f_at"),
                                          F.col("_order.load_id").alias("_f_id")).agg(*patch_aggregates())
    running = Window.partitionBy("video_id").orderBy("_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # core and history both derive from this fold: compute it once per batch
    per_file = patches.select("video_id", F.col("_order").alias("_row_order"), *[
        agg.over(running).alias(name) for name, agg in patch_fold()]).persist(StorageLevel.MEMORY_AND_DISK)
    seq = standardize(per_file, keep=["channel_handle", "_row_order"]).withColumns(
        {"_seq": F.col("_row_order"), "_now": F.col("_row_order.landed_at")}).drop("_row_order")
    next_history = apply_merge_sequence(history, seq, opened_by=opened_by)
    data = [c for c in CORE_COLUMNS if c not in ("video_id", "created_at", "updated_at")]
    last = seq.groupBy("video_id").agg(
        F.max_by(F.struct(*data), "_seq").alias("l"), F.min("_now").alias("_first"), F.max("_now").alias("_last"))
    prior = core.select(F.col("video_id").alias("_prior_id"), F.col("created_at").alias("_prior_created"),
                        F.lit(True).alias("_matched"))
    j = last.join(prior, last["video_id"].eqNullSafe(prior["_prior_id"]), "left")
    next_core = j.select(
        "video_id", *[F.col(f"l.{c}").alias(c) for c in data],
        F.when(F.col("_matched").isNotNull(), F.col("_prior_created")).otherwise(F.col("_first")).alias("created_at"),
        F.col("_last").alias("updated_at"))
    return next_core.select(*CORE_COLUMNS), next_history, per_file


def refresh_stream(feed_stream: DataFrame, core0: DataFrame, history0: DataFrame, out_dir: str, checkpoint: str):
    """Start the incremental refresh; returns the running query.

    Each micro-batch keeps its new records, and the keys they touch are merged
    anew from the starting tables and all of their records so far.  So the result
    is that of applying file after file, however the records of a file are
    spread over batches and in whatever order files arrive.  Records seen before,
    by file and position, change nothing.
    """
    spark = feed_stream.sparkSession
    record_schema = f"{TABLE_SCHEMAS['staging_feed']}, video_id STRING"

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = read_versions(spark, f"{out_dir}/records", record_schema, before=batch_id)
        new = parse_feed(batch.join(seen.select("load_id", "pos"), ["load_id", "pos"], "left_anti")
                         .dropDuplicates(["load_id", "pos"]).withColumn("_doc_text", F.col("doc")))
        write_version(new.withColumn("doc", F.col("_doc_text")).select(*seen.columns), f"{out_dir}/records", batch_id)
        keys = (spark.read.schema(record_schema).parquet(version_path(f"{out_dir}/records", batch_id))
                .select("video_id").distinct())
        known = read_versions(spark, f"{out_dir}/records", record_schema, before=batch_id + 1)

        def touched(table: DataFrame) -> DataFrame:
            return flag_batch_keys(table, keys).where("_hit").select(*table.columns)

        def untouched(table: DataFrame) -> DataFrame:
            return flag_batch_keys(table, keys).where("_hit IS NULL").select(*table.columns)

        core = _latest_or(spark, f"{out_dir}/core", core0, CORE_VIDEOS, batch_id)
        history = _latest_or(spark, f"{out_dir}/history", history0, VIDEO_HISTORY, batch_id)
        next_core, next_history, shared = apply_files(touched(known).drop("video_id"), touched(core0), touched(history0))
        write_version(untouched(core).unionByName(next_core), f"{out_dir}/core", batch_id)
        write_version(untouched(history).unionByName(next_history.select(*history.columns)), f"{out_dir}/history", batch_id)
        shared.unpersist()

    return (feed_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _latest_or(spark: SparkSession, path: str, initial: DataFrame, schema: str, batch_id: int) -> DataFrame:
    """The newest version written before this batch, or the starting table."""
    found = latest_version(spark, path, before=batch_id)
    return initial if found is None else spark.read.schema(schema).parquet(found)


def incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream landed files through staging into core and history; return the final core."""
    use_utc(spark)
    out = run_dir(spark, "incremental_refresh")
    q = refresh_stream(read_stream(spark, f"{base_dir}/staging_feed.parquet", "staging_feed", FILES_PER_BATCH),
                       read_table(spark, base_dir, "core_videos"), read_table(spark, base_dir, "video_history"),
                       out, f"{out}/checkpoint")
    q.awaitTermination()
    return read_latest(spark, f"{out}/core", CORE_VIDEOS)


# ---- daily snapshot and quota state ----------------------------------------

DAILY_SCHEMA = ("channel STRING, save_day DATE, snapshot_id BIGINT, saved_at TIMESTAMP, extraction_date STRING, "
                "videos_count BIGINT")
DAILY_COLUMNS = ["channel", "save_day", "snapshot_id", "saved_at", "extraction_date", "videos_count"]


def upsert_day_partitions(updates: DataFrame, path: str, keys: list[str], day_col: str) -> None:
    """Replace the rows of `updates`' keys, rewriting only the day partitions they fall in."""
    spark = updates.sparkSession
    ensure_checkpoint_dir(spark)
    updates = updates.checkpoint(eager=True)
    if table_exists(spark, path):
        days = updates.select(day_col).distinct()
        prior = read_back(updates, path).join(F.broadcast(days), day_col, "left_semi")
        kept = prior.join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates.select(*prior.columns)).checkpoint(eager=True)
    else:
        merged = updates
    overwrite_partitions(merged, path, [day_col])


def daily_snapshot_stream(snapshot_stream: DataFrame, path: str, checkpoint: str):
    """Keep the last snapshot per channel and save day current as snapshots arrive."""
    archived = with_archive_columns(snapshot_stream.where(F.col("extraction_date").isNotNull()))
    agg = archived.groupBy("channel", "save_day").agg(
        F.max_by(F.struct("snapshot_id", "saved_at", "extraction_date", "videos_count"),
                 F.struct("saved_at", "snapshot_id")).alias("l"))
    rows = agg.select("channel", "save_day", "l.snapshot_id", "l.saved_at", "l.extraction_date", "l.videos_count")

    def merge(updates: DataFrame, batch_id: int) -> None:
        upsert_day_partitions(updates, path, ["channel", "save_day"], "save_day")

    return (rows.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def streaming_daily_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-channel, per-save-day latest snapshot, maintained from the snapshot stream."""
    use_utc(spark)
    out = run_dir(spark, "streaming_daily_snapshot")
    daily_snapshot_stream(read_stream(spark, f"{base_dir}/snapshots.parquet", "snapshots", FILES_PER_BATCH),
                          f"{out}/daily", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{out}/daily").select(*DAILY_COLUMNS)


QUOTA_SCHEMA = ("account STRING, day DATE, usage BIGINT, daily_limit BIGINT, remaining BIGINT, percentage_used DOUBLE, "
                "status STRING")
QUOTA_COLUMNS = ["account", "day", "usage", "daily_limit", "remaining", "percentage_used", "status"]


def quota_stream(log_stream: DataFrame, path: str, checkpoint: str):
    """Keep each account's daily quota state current as logged calls arrive.

    Repeated calls are dropped by call_id in the state store, so a row seen in
    an earlier batch, or before a restart, is not counted again.
    """
    units = request_units(log_stream.dropDuplicates(["call_id"]))
    daily = units.groupBy("account", "day").agg(F.sum("units").cast("bigint").alias("units"))

    def merge(updates: DataFrame, batch_id: int) -> None:
        upsert_day_partitions(quota_status(updates), path, ["account", "day"], "day")

    return (daily.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def streaming_quota_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-account daily quota state, maintained from the request-log stream."""
    use_utc(spark)
    out = run_dir(spark, "streaming_quota_usage")
    quota_stream(read_stream(spark, f"{base_dir}/request_log.parquet", "request_log", FILES_PER_BATCH),
                 f"{out}/quota", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(QUOTA_SCHEMA).parquet(f"{out}/quota").select(*QUOTA_COLUMNS)
