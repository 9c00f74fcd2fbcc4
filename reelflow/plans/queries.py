"""One runner per named query: read the tables below `base_dir`, run the job, return its result.

Runners take `(spark, base_dir)`.  Jobs that write tables write them below a
fresh folder of the shared folder named by `spark.checkpoint.dir`, and return
what they wrote.  Parameters default to the presets below.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.operators import analytics, anomalies, archive, best_record, fetch, history, merges, quality, usage
from reelflow.operators import standardize as std_ops
from reelflow.operators.sequence import draw_sample
from reelflow.plans import audit, forget, guarded, layers, reports, snapshots as snapjobs
from reelflow.session import run_dir, use_utc
from reelflow.sources.feed import feed_records, parse_feed
from reelflow.sources.responses import flatten_items_compact as _compact
from reelflow.sources.responses import flatten_items_full as _full
from reelflow.sources.responses import flatten_items_minimal as _minimal
from reelflow.sources.sinks import write_table
from reelflow.sources.snapshots import archived_snapshots, read_snapshots as _read_snapshots
from reelflow.sources.snapshots import with_archive_columns
from reelflow.sources.tables import distinct_rows, read_table

# Presets of the named queries.
MERGE_NOW = datetime(2026, 1, 1)           # merge time of the refresh, promotion and merges
ARCHIVE_NOW = datetime(2026, 1, 1)         # fallback time of archive keys
RETENTION_NOW = datetime(2025, 12, 15)     # retention reference time
RETENTION_DAYS = 30
AS_OF = datetime(2025, 8, 1)
LIST_HANDLE = "QuillAndKettle"
LIST_DAY = date(2025, 11, 15)
QUOTA_ACCOUNT = "acct-primary"
RECENT_N = 10
FRESHNESS_NOW = datetime(2026, 1, 1)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


def _staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return merges.upsert_staging(_t(spark, base_dir, "staging_feed"))


def _standardized_feed(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Standardized feed records.  Per-key windows ordered by (time, load_id, pos) meet
    exact copies side by side and keep one, so they may skip the deduplicating shuffle."""
    feed = _t(spark, base_dir, "staging_feed")
    recs = feed_records(feed) if distinct else parse_feed(feed)
    return merges.standardize(recs, keep=["load_id", "pos", "channel_handle", "extracted_at", "landed_at"])


def _archived(spark: SparkSession, base_dir: str) -> DataFrame:
    return archived_snapshots(_t(spark, base_dir, "snapshots"))


# ---- sources ---------------------------------------------------------------

def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read_snapshots(_t(spark, base_dir, "snapshots"))


def flatten_items_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return _full(_t(spark, base_dir, "video_pages"))


def flatten_items_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    return _compact(_t(spark, base_dir, "video_pages"))


def flatten_items_minimal(spark: SparkSession, base_dir: str) -> DataFrame:
    return _minimal(_t(spark, base_dir, "video_pages"))


# ---- scalar transforms -----------------------------------------------------

def duration_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    from reelflow.functions import duration_seconds as seconds
    recs = feed_records(_t(spark, base_dir, "staging_feed"))
    return recs.select("load_id", "pos", "duration", seconds(F.col("duration")).alias("seconds"))


def normalize_published_at(spark: SparkSession, base_dir: str) -> DataFrame:
    from reelflow.functions import normalize_published_at as normalize
    recs = feed_records(_t(spark, base_dir, "staging_feed"))
    return recs.select("load_id", "pos", "published_at", normalize(F.col("published_at")).alias("normalized"))


def classify_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return std_ops.standardize_videos(feed_records(_t(spark, base_dir, "staging_feed"))).select(
        "load_id", "pos", "duration_seconds", "content_type")


def standardize_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return std_ops.standardize_videos(feed_records(_t(spark, base_dir, "staging_feed")))


def project_service_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return std_ops.project_service_rows(_read_snapshots(_t(spark, base_dir, "snapshots")))


def archive_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    s = distinct_rows(_t(spark, base_dir, "snapshots"), "snapshots")
    return s.select("snapshot_id", archive.archive_key(F.col("channel_handle"), F.col("extraction_date"),
                                                       ARCHIVE_NOW).alias("archive_key"))


# ---- merges ----------------------------------------------------------------

def upsert_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return layers.build_staging(_t(spark, base_dir, "staging_feed"), f"{run_dir(spark, 'upsert_staging')}/staging")


def _persisted_batch(spark: SparkSession, base_dir: str, out: str) -> tuple[DataFrame, bool]:
    """The standardized staging batch written once, and whether its keys are few enough to broadcast."""
    batch = layers.persist_batch(_staging(spark, base_dir), f"{out}/batch")
    return batch, batch.count() <= merges.MAX_BROADCAST_KEYS


def upsert_core(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "upsert_core")
    batch, small = _persisted_batch(spark, base_dir, out)
    nxt = merges.upsert_core(_t(spark, base_dir, "core_videos"), batch, MERGE_NOW, small)
    return write_table(nxt, f"{out}/core")


def scd2_history(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "scd2_history")
    batch, small = _persisted_batch(spark, base_dir, out)
    nxt = merges.scd2_merge(_t(spark, base_dir, "video_history"), batch, MERGE_NOW, broadcast_keys=small)
    return write_table(nxt, f"{out}/history")


def merge_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = layers.persist_batch(_staging(spark, base_dir), f"{run_dir(spark, 'merge_counts')}/batch")
    core = merges.count_actions(merges.upsert_core_labeled(_t(spark, base_dir, "core_videos"), batch, MERGE_NOW))
    hist = merges.count_actions(merges.scd2_merge_labeled(_t(spark, base_dir, "video_history"), batch, MERGE_NOW))
    return (core.select(F.lit("upsert_core").alias("merge"), "*")
            .unionByName(hist.select(F.lit("scd2_history").alias("merge"), "*")))


def reconcile_staging_core(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = layers.persist_batch(_staging(spark, base_dir), f"{run_dir(spark, 'reconcile')}/batch")
    return merges.reconcile(_t(spark, base_dir, "core_videos"), batch)


def replace_core(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = std_ops.project_service_rows(_read_snapshots(_t(spark, base_dir, "snapshots")), keep_saved_at=True)
    return merges.replace_core(_t(spark, base_dir, "core_videos"), rows)


def scd2_history_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshots = _t(spark, base_dir, "snapshots")
    rows = std_ops.project_service_rows(_read_snapshots(snapshots), keep_saved_at=True)
    key_sample = draw_sample(snapshots).select(F.explode("videos.video_id").alias("video_id"))
    return history.scd2_history_metrics(rows, key_sample=key_sample).drop("opened_by")


def scd2_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    # hot keys are sought in a sample of the landed rows, parsed alone
    key_sample = parse_feed(draw_sample(_t(spark, base_dir, "staging_feed"))).select("video_id")
    return history.scd2_backfill(_standardized_feed(spark, base_dir, distinct=False), key_sample=key_sample)


def scd2_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.scd2_replay(_t(spark, base_dir, "video_history"), _standardized_feed(spark, base_dir, distinct=False))


# ---- history inspection ------------------------------------------------------

def current_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.current_versions(_t(spark, base_dir, "video_history"))


def history_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.history_as_of(_t(spark, base_dir, "video_history"), AS_OF)


def history_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.history_changes(_t(spark, base_dir, "video_history"))


def history_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.history_integrity(_t(spark, base_dir, "video_history"))


def version_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.version_summary(_t(spark, base_dir, "video_history"))


def cross_layer_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.cross_layer_consistency(_t(spark, base_dir, "core_videos"), _t(spark, base_dir, "video_history"))


# ---- quality ---------------------------------------------------------------

def check_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_completeness(_t(spark, base_dir, "core_videos"))


def check_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_duplicate_keys(_t(spark, base_dir, "core_videos"), _t(spark, base_dir, "video_history"))


def check_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_consistency(_t(spark, base_dir, "core_videos"))


def check_rule_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_rule_suite(_staging(spark, base_dir), _t(spark, base_dir, "core_videos"),
                                    _t(spark, base_dir, "video_history"))


def validate_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_staging(_staging(spark, base_dir))


def invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_rows(_staging(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    def core() -> DataFrame:
        return _t(spark, base_dir, "core_videos")

    return quality.quality_report(
        spark, audit.result_or_none(lambda: quality.check_completeness(core())),
        audit.result_or_none(lambda: quality.check_consistency(core())),
        audit.result_or_none(lambda: quality.check_rule_suite(_staging(spark, base_dir), core(),
                                                              _t(spark, base_dir, "video_history"))))


def layer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.layer_counts(_staging(spark, base_dir), _t(spark, base_dir, "core_videos"),
                                _t(spark, base_dir, "video_history"))


def freshness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.freshness_check(_staging(spark, base_dir), _t(spark, base_dir, "core_videos"),
                                   _t(spark, base_dir, "video_history"), FRESHNESS_NOW)


# ---- archive and snapshots ---------------------------------------------------

def snapshot_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.snapshot_statistics(_t(spark, base_dir, "snapshots"))


def channel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    archived = archived_snapshots(_t(spark, base_dir, "snapshots"),
                                  {"total_views": archive.total_views_of(F.col("videos"))})
    return archive.channel_summary(archived)


def summarize_archive_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel summary, from summaries stored for each save day."""
    archived = archived_snapshots(_t(spark, base_dir, "snapshots"), {"total_views": archive.total_views_of(F.col("videos"))})
    return archive.channel_summary_of_days(snapjobs.summarize_days(archived, f"{run_dir(spark, 'archive_days')}/days"))


def extraction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'extraction_log')}/log"
    return snapjobs.append_extraction_log(_archived(spark, base_dir), path).select(
        "log_day", "snapshot_id", "saved_at", "channel_handle", "extraction_date", "videos_count",
        "quota_used", "status")


def archive_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.archive_stats(_archived(spark, base_dir))


def daily_extraction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.daily_extraction_counts(_archived(spark, base_dir))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    s = with_archive_columns(_t(spark, base_dir, "snapshots")).select(
        "snapshot_id", "channel", "saved_at", "extraction_date", "videos_count")
    return archive.latest_snapshot(distinct_rows(s, "snapshots"))


def daily_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'daily_snapshot')}/daily"
    return snapjobs.write_daily_snapshot(_archived(spark, base_dir), path).select(
        "channel", "save_day", "snapshot_id", "saved_at", "extraction_date", "videos_count")


def extraction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.extraction_history(_archived(spark, base_dir), ARCHIVE_NOW)


def list_extractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two listings: the extractions of one channel, and the daily snapshots of one day."""
    archived = _archived(spark, base_dir)
    return (archive.list_extractions(archived, LIST_HANDLE, None).select(F.lit("channel").alias("listing"), "*")
            .unionByName(archive.list_extractions(archived, None, LIST_DAY).select(F.lit("day").alias("listing"), "*")))


def list_extractions_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.list_extractions(_archived(spark, base_dir), None, LIST_DAY)


def log_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'log_retention')}/log"
    log = snapjobs.append_extraction_log(_archived(spark, base_dir), path)
    return snapjobs.retain_log(log, path, RETENTION_NOW, RETENTION_DAYS).select(
        "log_day", "snapshot_id", "saved_at", "channel_handle", "extraction_date", "videos_count",
        "quota_used", "status")


def land_raw_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'land_raw_snapshots')}/landing"
    return snapjobs.append_landing(_t(spark, base_dir, "snapshots"), path)


def write_snapshot_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "write_snapshot_archive")
    return snapjobs.write_snapshot_archive(_t(spark, base_dir, "snapshots"), f"{out}/archive",
                                           f"{out}/quarantine", ARCHIVE_NOW)


# ---- fetch assembly ----------------------------------------------------------

def resolve_uploads_playlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.resolve_uploads_playlist(_t(spark, base_dir, "fetch_requests"), _t(spark, base_dir, "channel_responses"))


def playlist_first_n(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.playlist_first_n(_t(spark, base_dir, "fetch_requests"), _t(spark, base_dir, "playlist_pages"))


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.playlist_first_n(_t(spark, base_dir, "fetch_requests"), _t(spark, base_dir, "playlist_pages"))


def assemble_channel_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.assemble_channel_videos(_entries(spark, base_dir), _t(spark, base_dir, "video_pages"))


def videos_without_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.videos_without_details(_entries(spark, base_dir), _t(spark, base_dir, "video_pages"))


def build_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = _t(spark, base_dir, "fetch_requests")
    resolved = fetch.resolve_uploads_playlist(requests, _t(spark, base_dir, "channel_responses"))
    matched = fetch.matched_details(_entries(spark, base_dir), _t(spark, base_dir, "video_pages"))
    return fetch.build_snapshots(requests, resolved, matched)


def extract_channel_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapjobs.extract_channel_snapshots(
        _t(spark, base_dir, "fetch_requests"), _t(spark, base_dir, "channel_responses"),
        _t(spark, base_dir, "playlist_pages"), _t(spark, base_dir, "video_pages"),
        run_dir(spark, "extract_channel_snapshots"), ARCHIVE_NOW)


def ingest_channel_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapjobs.ingest_channel_snapshots(_t(spark, base_dir, "snapshots"), _t(spark, base_dir, "core_videos"),
                                             run_dir(spark, "ingest_channel_snapshots"), ARCHIVE_NOW)


# ---- end-to-end layer jobs ---------------------------------------------------

def refresh_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "refresh_layers")
    staging = layers.build_staging(_t(spark, base_dir, "staging_feed"), f"{out}/staging")
    return layers.refresh_layers(spark, staging, _t(spark, base_dir, "core_videos"),
                                 _t(spark, base_dir, "video_history"), MERGE_NOW, out)


def gated_promotion(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "gated_promotion")
    staging = layers.build_staging(_t(spark, base_dir, "staging_feed"), f"{out}/staging")
    return layers.gated_promotion(spark, staging, _t(spark, base_dir, "core_videos"), MERGE_NOW, out)


def quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "quality_audit")
    return audit.quality_audit(spark, lambda: layers.build_staging(_t(spark, base_dir, "staging_feed"), f"{out}/staging"), lambda: _t(spark, base_dir, "core_videos"),
                               lambda: _t(spark, base_dir, "video_history"), out)


# ---- analytics and usage -----------------------------------------------------

def channel_content_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.channel_content_mix(_t(spark, base_dir, "core_videos"))


def recent_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.recent_videos(_t(spark, base_dir, "core_videos"), RECENT_N)


def view_growth_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.view_growth_daily(_standardized_feed(spark, base_dir, distinct=False))


def approx_distinct_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = parse_feed(_t(spark, base_dir, "staging_feed").select("channel_handle", "extracted_at", "doc"))
    return analytics.approx_distinct_videos(feed)


def _quota_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.quota_usage(distinct_rows(_t(spark, base_dir, "request_log"), "request_log"))


def quota_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _quota_usage(spark, base_dir)


def quota_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.quota_status(_quota_usage(spark, base_dir))


def quota_headroom(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.quota_headroom(usage.quota_status(_quota_usage(spark, base_dir)))


def fetch_cost_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.fetch_cost_estimate(_t(spark, base_dir, "fetch_requests"),
                                     usage.quota_status(_quota_usage(spark, base_dir)), QUOTA_ACCOUNT)


def quota_admission_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.quota_admission_replay(_t(spark, base_dir, "fetch_requests"),
                                        distinct_rows(_t(spark, base_dir, "request_log"), "request_log"),
                                        QUOTA_ACCOUNT)


def channel_growth_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.channel_growth_weekly(parse_feed(_t(spark, base_dir, "staging_feed")))


def title_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    records = analytics.titled_views(parse_feed(_t(spark, base_dir, "staging_feed")))
    return analytics.title_performance(write_table(records, f"{run_dir(spark, 'title_performance')}/records"))


# ---- extraction follow-up and monitoring ---------------------------------------

def compare_extractions(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.compare_extractions(_t(spark, base_dir, "snapshots"))


def snapshot_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.snapshot_coverage(*[_t(spark, base_dir, name) for name in (
        "fetch_requests", "playlist_pages", "video_pages", "snapshot_files")])


def load_snapshot_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapjobs.load_snapshot_files(_t(spark, base_dir, "snapshot_files"), run_dir(spark, "load_snapshot_files"))


def repair_history(spark: SparkSession, base_dir: str) -> DataFrame:
    repaired = history.repair_history(_t(spark, base_dir, "video_history"))
    return write_table(repaired, f"{run_dir(spark, 'repair_history')}/history")


def daily_operations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    report = reports.daily_operations_report(*[_t(spark, base_dir, name) for name in (
        "staging_feed", "fetch_requests", "channel_responses", "playlist_pages", "request_log")])
    return write_table(report, f"{run_dir(spark, 'daily_operations_report')}/report")


def landed_field_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.landed_field_types(_t(spark, base_dir, "staging_feed"))


def guarded_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return guarded.guarded_refresh(_t(spark, base_dir, "staging_feed"), _t(spark, base_dir, "core_videos"),
                                   _t(spark, base_dir, "video_history"), run_dir(spark, "guarded_refresh"))


def merge_video_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    mentions = best_record.observations(*(_t(spark, base_dir, name) for name in ("staging_feed", "snapshots", "video_pages")))
    return write_table(best_record.best_known(mentions), f"{run_dir(spark, 'merge_video_sources')}/videos")


def forget_channel(spark: SparkSession, base_dir: str, handle: str = LIST_HANDLE) -> DataFrame:
    return forget.forget_channel(lambda name: _t(spark, base_dir, name), handle, run_dir(spark, "forget_channel"))


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    records = feed_records(_t(spark, base_dir, "staging_feed"))
    steps = write_table(anomalies.counter_steps(records), f"{run_dir(spark, 'detect_anomalies')}/steps")
    return anomalies.detect_anomalies(records, steps)
