"""Declared schemas and column presets of every table the engine reads or writes.

Tables are always read with these schemas, never inferred.
"""

from __future__ import annotations

# The fifteen fields of a raw video record, in record order.
RAW_VIDEO_FIELDS = [
    "video_id", "title", "description", "published_at", "duration",
    "view_count", "like_count", "comment_count", "thumbnail_url",
    "channel_id", "channel_title", "tags", "category_id",
    "default_language", "default_audio_language",
]
RAW_TEXT_FIELDS = [f for f in RAW_VIDEO_FIELDS if f != "tags"]

# A landed record parsed with every field as text; tags keep their raw JSON text.
RAW_DOC_SCHEMA = ", ".join(f"{f} STRING" for f in RAW_VIDEO_FIELDS)

RAW_VIDEO_STRUCT = (
    "STRUCT<video_id: STRING, title: STRING, description: STRING, published_at: STRING, "
    "duration: STRING, view_count: STRING, like_count: STRING, comment_count: STRING, "
    "thumbnail_url: STRING, channel_id: STRING, channel_title: STRING, tags: ARRAY<STRING>, "
    "category_id: STRING, default_language: STRING, default_audio_language: STRING>"
)

QUOTA_STATUS_STRUCT = (
    "STRUCT<date: STRING, daily_usage: BIGINT, daily_limit: BIGINT, remaining: BIGINT, "
    "percentage_used: DOUBLE, total_usage: BIGINT, status: STRING>"
)

STAGING_FEED = (
    "load_id BIGINT, pos INT, channel_handle STRING, extracted_at TIMESTAMP, "
    "landed_at TIMESTAMP, doc STRING"
)

SNAPSHOTS = (
    "snapshot_id BIGINT, channel_handle STRING, extraction_date STRING, saved_at TIMESTAMP, "
    "data_source STRING, total_videos_requested BIGINT, total_videos BIGINT, "
    f"total_videos_retrieved BIGINT, quota_status {QUOTA_STATUS_STRUCT}, "
    f"videos ARRAY<{RAW_VIDEO_STRUCT}>"
)

FETCH_REQUESTS = (
    "request_id BIGINT, channel_handle STRING, mode STRING, max_videos BIGINT, "
    "requested_at TIMESTAMP, save_files BOOLEAN, save_to_db BOOLEAN"
)

CHANNEL_RESPONSES = (
    "response_id BIGINT, request_id BIGINT, channel_handle STRING, fetched_at TIMESTAMP, "
    "items ARRAY<STRUCT<id: STRING, contentDetails: STRUCT<relatedPlaylists: "
    "STRUCT<uploads: STRING>>>>"
)

PLAYLIST_PAGES = (
    "page_id BIGINT, request_id BIGINT, playlist_id STRING, page_no INT, page_token STRING, "
    "next_page_token STRING, fetched_at TIMESTAMP, "
    "items ARRAY<STRUCT<contentDetails: STRUCT<videoId: STRING>>>"
)

_THUMB = "STRUCT<url: STRING>"
VIDEO_PAGES = (
    "page_id BIGINT, request_id BIGINT, page_no INT, fetched_at TIMESTAMP, "
    "items ARRAY<STRUCT<id: STRING, snippet: STRUCT<title: STRING, description: STRING, "
    "publishedAt: STRING, channelId: STRING, channelTitle: STRING, tags: ARRAY<STRING>, "
    "categoryId: STRING, defaultLanguage: STRING, defaultAudioLanguage: STRING, "
    f"thumbnails: STRUCT<default: {_THUMB}, medium: {_THUMB}, high: {_THUMB}>>, "
    "contentDetails: STRUCT<duration: STRING>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>>>"
)

SNAPSHOT_FILES = "file_id BIGINT, request_id BIGINT, saved_at TIMESTAMP, content STRING"

REQUEST_LOG = "call_id BIGINT, account STRING, ts TIMESTAMP, endpoint STRING, requests BIGINT"

# Typed current-state (core) row: the 16 standardized columns plus handle and audit times.
CORE_COLUMNS = [
    "video_id", "channel_handle", "title", "description", "published_at",
    "duration_seconds", "view_count", "like_count", "comment_count", "thumbnail_url",
    "channel_id", "channel_title", "tags", "category_id", "default_language",
    "default_audio_language", "content_type", "created_at", "updated_at",
]
CORE_VIDEOS = (
    "video_id STRING, channel_handle STRING, title STRING, description STRING, "
    "published_at STRING, duration_seconds BIGINT, view_count BIGINT, like_count BIGINT, "
    "comment_count BIGINT, thumbnail_url STRING, channel_id STRING, channel_title STRING, "
    "tags ARRAY<STRING>, category_id STRING, default_language STRING, "
    "default_audio_language STRING, content_type STRING, created_at TIMESTAMP, "
    "updated_at TIMESTAMP"
)

# Type-2 history row: the first 17 core columns, the validity interval, audit times.
HISTORY_COLUMNS = CORE_COLUMNS[:17] + ["valid_from", "valid_to", "created_at", "updated_at"]
VIDEO_HISTORY = (
    "video_id STRING, channel_handle STRING, title STRING, description STRING, "
    "published_at STRING, duration_seconds BIGINT, view_count BIGINT, like_count BIGINT, "
    "comment_count BIGINT, thumbnail_url STRING, channel_id STRING, channel_title STRING, "
    "tags ARRAY<STRING>, category_id STRING, default_language STRING, "
    "default_audio_language STRING, content_type STRING, valid_from TIMESTAMP, "
    "valid_to TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"
)

# Staging keeps the raw record as text, keyed by video_id.
STAGING_COLUMNS = [
    "video_id", "title", "description", "published_at", "duration", "view_count",
    "like_count", "comment_count", "thumbnail_url", "channel_id", "channel_title",
    "category_id", "default_language", "default_audio_language", "tags",
    "channel_handle", "_ingested_at",
]

# The 16 standardized columns of a core record, in core order (without the handle).
STANDARD_COLUMNS = [c for c in CORE_COLUMNS if c not in ("channel_handle", "created_at", "updated_at")]

# Fields whose change opens a new history version on the batch path.
TRACKED_FIELDS = [
    "title", "description", "duration_seconds", "view_count", "like_count",
    "comment_count", "thumbnail_url", "content_type",
]
# Fields whose change opens a new version on the service path.
TRACKED_METRIC_FIELDS = ["title", "view_count", "like_count", "comment_count"]

TABLE_SCHEMAS = {
    "staging_feed": STAGING_FEED,
    "snapshots": SNAPSHOTS,
    "fetch_requests": FETCH_REQUESTS,
    "channel_responses": CHANNEL_RESPONSES,
    "playlist_pages": PLAYLIST_PAGES,
    "video_pages": VIDEO_PAGES,
    "snapshot_files": SNAPSHOT_FILES,
    "request_log": REQUEST_LOG,
    "core_videos": CORE_VIDEOS,
    "video_history": VIDEO_HISTORY,
}

# Columns whose equal values mark exact copies of a row in the landed tables.
COPY_KEYS = {
    "staging_feed": ["load_id", "pos"],
    "snapshots": ["snapshot_id"],
    "request_log": ["call_id"],
}

# A landed snapshot file: one JSON object, as the extraction saves it.  Counters may be JSON
# numbers or text; both read as text.  `_metadata` is the file's own save block.
SNAPSHOT_METADATA_STRUCT = ("STRUCT<saved_at: STRING, saved_by: STRING, version: STRING, data_type: STRING, "
                            "file_format: STRING, encoding: STRING>")
SNAPSHOT_STATISTICS_STRUCT = ("STRUCT<total_videos: BIGINT, total_views: BIGINT, total_likes: BIGINT, "
                              "total_comments: BIGINT, average_views: BIGINT, most_viewed_video: STRING, "
                              "date_range: STRUCT<oldest: STRING, newest: STRING>>")
SNAPSHOT_FILE = (
    "snapshot_id BIGINT, channel_handle STRING, extraction_date STRING, saved_at STRING, data_source STRING, "
    "total_videos BIGINT, quota_used BIGINT, total_videos_requested BIGINT, total_videos_retrieved BIGINT, "
    f"videos ARRAY<{RAW_VIDEO_STRUCT}>, quota_status {QUOTA_STATUS_STRUCT}, "
    f"_metadata {SNAPSHOT_METADATA_STRUCT}, _statistics {SNAPSHOT_STATISTICS_STRUCT}"
)
