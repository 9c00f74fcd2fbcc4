"""Reference SQL (DuckDB dialect) of the queries whose result SQL can state, keyed by query name.

Each statement reads the landed tables as views under their own names.
"""

from reelflow.operators import analytics_sql as an
from reelflow.operators import archive_sql as ar
from reelflow.operators import fetch_sql as fe
from reelflow.operators import history_sql as hs
from reelflow.operators import merges_sql as mg
from reelflow.operators import quality_sql as qs
from reelflow.operators import standardize_sql as std
from reelflow.operators import usage_sql as us
from reelflow.plans.forget_sql import FORGET_CHANNEL_SQL

ORACLE_SQL: dict[str, str] = {
    "forget_channel": FORGET_CHANNEL_SQL,
    "duration_seconds": std.DURATION_SECONDS_SQL,
    "normalize_published_at": std.NORMALIZE_PUBLISHED_AT_SQL,
    "classify_content": std.CLASSIFY_CONTENT_SQL,
    "standardize_videos": std.STANDARDIZE_VIDEOS_SQL,
    "upsert_staging": std.UPSERT_STAGING_SQL,
    "incremental_ingest": std.UPSERT_STAGING_SQL,
    "read_snapshots": std.READ_SNAPSHOTS_SQL,
    "project_service_rows": std.PROJECT_SERVICE_ROWS_SQL,
    "upsert_core": mg.UPSERT_CORE_SQL,
    "scd2_history": mg.SCD2_HISTORY_SQL,
    "merge_counts": mg.MERGE_COUNTS_SQL,
    "reconcile_staging_core": mg.RECONCILE_STAGING_CORE_SQL,
    "refresh_layers": mg.MERGE_COUNTS_SQL,
    "replace_core": mg.REPLACE_CORE_SQL,
    "incremental_refresh": mg.INCREMENTAL_REFRESH_SQL,
    "scd2_backfill": hs.SCD2_BACKFILL_SQL,
    "scd2_history_metrics": hs.SCD2_HISTORY_METRICS_SQL,
    "current_versions": hs.CURRENT_VERSIONS_SQL,
    "history_as_of": hs.HISTORY_AS_OF_SQL,
    "history_changes": hs.HISTORY_CHANGES_SQL,
    "history_integrity": hs.HISTORY_INTEGRITY_SQL,
    "version_summary": hs.VERSION_SUMMARY_SQL,
    "cross_layer_consistency": hs.CROSS_LAYER_CONSISTENCY_SQL,
    "view_growth_daily": hs.VIEW_GROWTH_DAILY_SQL,
    "check_completeness": qs.CHECK_COMPLETENESS_SQL,
    "check_duplicate_keys": qs.CHECK_DUPLICATE_KEYS_SQL,
    "check_consistency": qs.CHECK_CONSISTENCY_SQL,
    "check_rule_suite": qs.CHECK_RULE_SUITE_SQL,
    "validate_staging": qs.VALIDATE_STAGING_SQL,
    "invalid_rows": qs.INVALID_ROWS_SQL,
    "landed_field_types": qs.LANDED_FIELD_TYPES_SQL,
    "layer_counts": qs.LAYER_COUNTS_SQL,
    "quality_report": qs.QUALITY_REPORT_SQL,
    "quality_audit": qs.QUALITY_REPORT_SQL,
    "freshness_check": qs.FRESHNESS_CHECK_SQL,
    "snapshot_statistics": ar.SNAPSHOT_STATISTICS_SQL,
    "channel_summary": ar.CHANNEL_SUMMARY_SQL,
    "summarize_archive_days": ar.CHANNEL_SUMMARY_SQL,
    "extraction_log": ar.EXTRACTION_LOG_SQL,
    "archive_stats": ar.ARCHIVE_STATS_SQL,
    "daily_extraction_counts": ar.DAILY_EXTRACTION_COUNTS_SQL,
    "latest_snapshot": ar.LATEST_SNAPSHOT_SQL,
    "daily_snapshot": ar.DAILY_SNAPSHOT_SQL,
    "streaming_daily_snapshot": ar.DAILY_SNAPSHOT_SQL,
    "archive_keys": ar.ARCHIVE_KEYS_SQL,
    "extraction_history": ar.EXTRACTION_HISTORY_SQL,
    "list_extractions": ar.LIST_EXTRACTIONS_SQL,
    "list_extractions_by_day": ar.LIST_EXTRACTIONS_BY_DAY_SQL,
    "log_retention": ar.LOG_RETENTION_SQL,
    "write_snapshot_archive": ar.WRITE_SNAPSHOT_ARCHIVE_SQL,
    "quota_usage": us.QUOTA_USAGE_SQL,
    "quota_status": us.QUOTA_STATUS_SQL,
    "streaming_quota_usage": us.QUOTA_STATUS_SQL,
    "quota_headroom": us.QUOTA_HEADROOM_SQL,
    "fetch_cost_estimate": us.FETCH_COST_ESTIMATE_SQL,
    "flatten_items_full": fe.FLATTEN_ITEMS_FULL_SQL,
    "flatten_items_compact": fe.FLATTEN_ITEMS_COMPACT_SQL,
    "flatten_items_minimal": fe.FLATTEN_ITEMS_MINIMAL_SQL,
    "resolve_uploads_playlist": fe.RESOLVE_UPLOADS_PLAYLIST_SQL,
    "playlist_first_n": fe.PLAYLIST_FIRST_N_SQL,
    "assemble_channel_videos": fe.ASSEMBLE_CHANNEL_VIDEOS_SQL,
    "videos_without_details": fe.VIDEOS_WITHOUT_DETAILS_SQL,
    "channel_content_mix": an.CHANNEL_CONTENT_MIX_SQL,
    "recent_videos": an.RECENT_VIDEOS_SQL,
    "title_performance": an.TITLE_PERFORMANCE_SQL,
    "quota_admission_replay": us.QUOTA_ADMISSION_REPLAY_SQL,
    "extract_channel_snapshots": fe.EXTRACT_CHANNEL_SNAPSHOTS_SQL,
    "build_snapshots": fe.BUILD_SNAPSHOTS_SQL,
    "ingest_channel_snapshots": hs.INGEST_CHANNEL_SNAPSHOTS_SQL,
    "gated_promotion": qs.GATED_PROMOTION_SQL.replace("{merge_counts}", mg.MERGE_COUNTS_SQL),
}
