"""Reference SQL (DuckDB) of the snapshot statistics, archive listings and extraction log."""

from __future__ import annotations

from reelflow.operators.standardize_sql import SIGNED_INT, utc_day

DISTINCT = "(SELECT DISTINCT ON (snapshot_id) * FROM snapshots)"
ARCHIVED = (f"(SELECT *, lower(channel_handle) AS channel, {utc_day('saved_at')} AS save_day, "
            f"CAST(coalesce(len(videos), 0) AS BIGINT) AS videos_count FROM {DISTINCT} WHERE extraction_date IS NOT NULL)")
WITH_CHANNEL = (f"(SELECT *, lower(channel_handle) AS channel, {utc_day('saved_at')} AS save_day, "
                f"CAST(coalesce(len(videos), 0) AS BIGINT) AS videos_count FROM {DISTINCT})")


def _num(c: str) -> str:
    return (f"coalesce(CASE WHEN regexp_matches({c}, '{SIGNED_INT}') "
            f"THEN TRY_CAST(regexp_extract({c}, '{SIGNED_INT}', 1) AS BIGINT) END, 0)")


STATS = (
    f"(SELECT snapshot_id, CAST(count(*) AS BIGINT) AS total_videos, CAST(sum(views) AS BIGINT) AS total_views, "
    "CAST(sum(likes) AS BIGINT) AS total_likes, CAST(sum(comments) AS BIGINT) AS total_comments, "
    "CAST(floor(sum(views) / count(*)) AS BIGINT) AS average_views, "
    "arg_max_null(title, struct_pack(a := views, b := -pos)) AS most_viewed_video, "
    "min(coalesce(published_at, '')) AS oldest, max(coalesce(published_at, '')) AS newest FROM "
    f"(SELECT snapshot_id, pos, v.title AS title, v.published_at AS published_at, {_num('v.view_count')} AS views, "
    f"{_num('v.like_count')} AS likes, {_num('v.comment_count')} AS comments FROM (SELECT snapshot_id, "
    f"unnest(range(len(videos))) AS pos, unnest(videos) AS v FROM {DISTINCT} WHERE len(videos) > 0)) GROUP BY snapshot_id)"
)
SNAPSHOT_STATISTICS_SQL = f"SELECT * FROM {STATS}"

CHANNEL_SUMMARY_SQL = (
    f"SELECT channel, count(*) AS extractions, arg_max(snapshot_id, struct_pack(a := saved_at, b := snapshot_id)) AS last_snapshot_id, "
    "max(saved_at) AS last_saved_at, arg_max_null(extraction_date, struct_pack(a := saved_at, b := snapshot_id)) AS last_extraction_date, "
    "arg_max(videos_count, struct_pack(a := saved_at, b := snapshot_id)) AS last_videos_count, "
    "arg_max_null(total_views, struct_pack(a := saved_at, b := snapshot_id)) AS last_total_views, "
    "arg_max_null(quota_status.status, struct_pack(a := saved_at, b := snapshot_id)) AS last_quota_status "
    f"FROM (SELECT a.*, s.total_views FROM {ARCHIVED} a LEFT JOIN {STATS} s USING (snapshot_id)) GROUP BY channel"
)

EXTRACTION_LOG_SQL = (
    "SELECT save_day AS log_day, snapshot_id, saved_at, channel_handle, extraction_date, videos_count, "
    f"CAST(coalesce(quota_status.daily_usage, 0) AS BIGINT) AS quota_used, 'success' AS status FROM {ARCHIVED}"
)

ARCHIVE_STATS_SQL = (
    f"SELECT channel, count(*) AS extractions, max(saved_at) AS last_saved_at, CAST(NULL AS BIGINT) AS channels, "
    f"CAST(NULL AS BIGINT) AS files FROM {ARCHIVED} GROUP BY channel UNION ALL "
    f"SELECT NULL, count(*), max(saved_at), count(DISTINCT channel), count(*) FROM {ARCHIVED}"
)

DAILY_EXTRACTION_COUNTS_SQL = f"SELECT save_day, count(DISTINCT channel) AS files FROM {ARCHIVED} GROUP BY save_day"

LATEST_SNAPSHOT_SQL = (
    "SELECT channel, x.snapshot_id, x.saved_at, x.extraction_date, x.videos_count FROM (SELECT channel, "
    "arg_max(struct_pack(snapshot_id, saved_at, extraction_date, videos_count), struct_pack(a := saved_at, b := snapshot_id)) AS x "
    f"FROM {WITH_CHANNEL} GROUP BY channel)"
)

DAILY_SNAPSHOT_SQL = (
    "SELECT channel, save_day, x.snapshot_id, x.saved_at, x.extraction_date, x.videos_count FROM (SELECT channel, save_day, "
    "arg_max(struct_pack(snapshot_id, saved_at, extraction_date, videos_count), struct_pack(a := saved_at, b := snapshot_id)) AS x "
    f"FROM {ARCHIVED} GROUP BY channel, save_day)"
)

_ISO = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?"
        r"(?:Z|[+-][0-9]{2}:[0-9]{2})?$")


def archive_key(handle: str, date: str, now: str = "TIMESTAMP '2026-01-01 00:00:00'") -> str:
    g = f"regexp_extract({date}, '{_ISO}', ['y', 'mo', 'd', 'h', 'mi', 's'])"
    sec = f"coalesce(nullif({g}.s, ''), '00')"
    ok = (f"(regexp_matches({date}, '{_ISO}') AND try_strptime({g}.y || {g}.mo || {g}.d || {g}.h || {g}.mi || {sec}, "
          f"'%Y%m%d%H%M%S') IS NOT NULL)")
    stamp = (f"(CASE WHEN coalesce({ok}, false) THEN {g}.y || {g}.mo || {g}.d || '_' || {g}.h || {g}.mi || {sec} "
             f"ELSE strftime({now}, '%Y%m%d_%H%M%S') END)")
    return f"(lower(regexp_replace({handle}, '[^\\p{{L}}\\p{{Nd}}_-]', '', 'g')) || '_' || {stamp} || '_data')"


ARCHIVE_KEYS_SQL = f"SELECT snapshot_id, {archive_key('channel_handle', 'extraction_date')} AS archive_key FROM {DISTINCT}"

EXTRACTION_HISTORY_SQL = (
    "SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY saved_at, snapshot_id) AS INT) AS seq, snapshot_id, "
    f"extraction_date, videos_count, {archive_key('channel_handle', 'extraction_date')} AS archive_key FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY channel ORDER BY saved_at DESC, snapshot_id DESC) AS rn FROM {ARCHIVED}) "
    "WHERE rn <= 50"
)

_RANKED = ("CAST(row_number() OVER (ORDER BY saved_at DESC, snapshot_id DESC) AS INT) AS rank, snapshot_id, channel, "
           "saved_at, extraction_date, videos_count")

LIST_EXTRACTIONS_BY_DAY_SQL = f"SELECT {_RANKED} FROM ({DAILY_SNAPSHOT_SQL}) WHERE save_day = DATE '2025-11-15'"

LIST_EXTRACTIONS_SQL = (
    f"SELECT 'channel' AS listing, {_RANKED} FROM {ARCHIVED} WHERE channel = lower('QuillAndKettle') "
    f"UNION ALL SELECT 'day' AS listing, * FROM ({LIST_EXTRACTIONS_BY_DAY_SQL})"
)

LOG_RETENTION_SQL = (
    f"WITH l AS ({EXTRACTION_LOG_SQL}), k AS (SELECT log_day FROM l GROUP BY log_day "
    "HAVING max(saved_at) >= TIMESTAMPTZ '2025-12-15 00:00:00+00' - INTERVAL 30 DAY) "
    "SELECT l.* FROM l WHERE log_day IN (SELECT log_day FROM k)"
)

WRITE_SNAPSHOT_ARCHIVE_SQL = (
    f"SELECT a.snapshot_id, a.channel, a.save_day, {archive_key('a.channel_handle', 'a.extraction_date')} AS archive_key, "
    "'data' AS data_type, a.videos_count, s.total_views, s.average_views, s.most_viewed_video "
    f"FROM {ARCHIVED} a LEFT JOIN {STATS} s USING (snapshot_id)"
)
