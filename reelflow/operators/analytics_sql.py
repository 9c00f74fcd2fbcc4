"""Reference SQL (DuckDB) of the channel analytics."""

from reelflow.operators.standardize_sql import FEED_RECORDS, SIGNED_INT, WS

CHANNEL_CONTENT_MIX_SQL = (
    "SELECT channel_id, content_type, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views, "
    "max(view_count) AS max_views FROM core_videos GROUP BY channel_id, content_type"
)

RECENT_VIDEOS_SQL = (
    "SELECT channel_handle, CAST(rank AS INT) AS rank, video_id, title, created_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY channel_handle ORDER BY created_at DESC, video_id ASC) AS rank FROM core_videos WHERE channel_handle "
    "IS NOT NULL) WHERE rank <= 10"
)

TITLE_PERFORMANCE_SQL = (
    f"WITH f AS (SELECT DISTINCT r.video_id, s.extracted_at, r.load_id, r.pos, regexp_replace(r.title, '^{WS}+|{WS}+$', '', 'g') AS title, "
    f"TRY_CAST(regexp_extract(r.view_count, '{SIGNED_INT}', 1) AS BIGINT) AS views FROM ({FEED_RECORDS}) r "
    "JOIN (SELECT DISTINCT load_id, pos, extracted_at FROM staging_feed) s USING (load_id, pos)), "
    "r AS (SELECT *, lag(title) OVER w AS before, last_value(extracted_at) OVER a AS last_at, last_value(views) OVER a AS last_views "
    "FROM f WHERE video_id <> '' AND title <> '' AND views >= 0 WINDOW w AS (PARTITION BY video_id ORDER BY extracted_at, load_id, pos), "
    "a AS (PARTITION BY video_id ORDER BY extracted_at, load_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)), "
    "p AS (SELECT video_id, CAST(row_number() OVER w AS INT) AS period, title, extracted_at AS started_at, "
    "coalesce(lead(extracted_at) OVER w, last_at) AS ended_at, coalesce(lead(views) OVER w, last_views) - views AS views_gained "
    "FROM r WHERE title IS DISTINCT FROM before WINDOW w AS (PARTITION BY video_id ORDER BY extracted_at, load_id, pos)) "
    "SELECT *, CASE WHEN ended_at > started_at THEN views_gained / ((epoch_us(ended_at) - epoch_us(started_at)) / 86400000000.0) END "
    "AS views_per_day FROM p"
)
