"""Reference SQL (DuckDB) of the response flattening and fetch assembly."""

from __future__ import annotations

ITEMS = ("(SELECT page_id, request_id, page_no, CAST(unnest(range(len(items))) AS INT) AS pos, unnest(items) AS it "
         "FROM video_pages WHERE len(items) > 0)")

FLATTEN_ITEMS_FULL_SQL = (
    "SELECT page_id, pos, coalesce(it.id, '') AS video_id, coalesce(it.snippet.title, '') AS title, "
    "coalesce(it.snippet.description, '') AS description, coalesce(it.snippet.publishedAt, '') AS published_at, "
    "coalesce(it.contentDetails.duration, '') AS duration, coalesce(it.snippet.thumbnails.high.url, '') AS thumbnail_url, "
    "coalesce(it.snippet.channelId, '') AS channel_id, coalesce(it.snippet.channelTitle, '') AS channel_title, "
    "coalesce(it.snippet.categoryId, '') AS category_id, coalesce(it.snippet.defaultLanguage, '') AS default_language, "
    "coalesce(it.snippet.defaultAudioLanguage, '') AS default_audio_language, "
    "coalesce(it.snippet.tags, CAST([] AS VARCHAR[])) AS tags, "
    + ", ".join(f"CASE WHEN it.statistics.{s} IS NULL THEN 0 WHEN regexp_matches(it.statistics.{s}, '^[+-]?[0-9]+$') "
                f"THEN TRY_CAST(it.statistics.{s} AS BIGINT) END AS {c}"
                for s, c in (("viewCount", "view_count"), ("likeCount", "like_count"), ("commentCount", "comment_count")))
    + f" FROM {ITEMS}"
)

FLATTEN_ITEMS_COMPACT_SQL = (
    "SELECT page_id, pos, it.id AS video_id, it.snippet.title AS title, coalesce(left(it.snippet.description, 500), '') "
    "AS description, it.snippet.publishedAt AS published_at, it.contentDetails.duration AS duration, "
    "coalesce(it.statistics.viewCount, '0') AS view_count, coalesce(it.statistics.likeCount, '0') AS like_count, "
    "coalesce(it.statistics.commentCount, '0') AS comment_count, coalesce(it.snippet.thumbnails.medium.url, '') AS thumbnail_url, "
    f"coalesce(it.snippet.tags[1:10], CAST([] AS VARCHAR[])) AS tags FROM {ITEMS}"
)

FLATTEN_ITEMS_MINIMAL_SQL = (
    "SELECT page_id, pos, it.id AS video_id, it.snippet.title AS title, it.contentDetails.duration AS duration, "
    "it.snippet.publishedAt AS published_at, coalesce(it.statistics.viewCount, '0') AS view_count, "
    "coalesce(it.statistics.likeCount, '0') AS like_count, coalesce(it.statistics.commentCount, '0') AS comment_count "
    f"FROM {ITEMS}"
)

RESOLVE_UPLOADS_PLAYLIST_SQL = (
    "WITH l AS (SELECT request_id, arg_max(items, struct_pack(a := fetched_at, b := response_id)) AS items FROM channel_responses "
    "GROUP BY request_id) SELECT f.request_id, f.channel_handle, l.items[1].contentDetails.relatedPlaylists.uploads AS "
    "uploads_playlist_id, l.items[1].id AS channel_id, CASE WHEN l.items[1].contentDetails.relatedPlaylists.uploads IS NOT NULL "
    "THEN 'ok' ELSE 'channel not found' END AS status FROM fetch_requests f LEFT JOIN l USING (request_id)"
)

PLAYLIST_FIRST_N_SQL = (
    "WITH e AS (SELECT request_id, page_no, page_id, unnest(range(len(items))) AS ipos, unnest(items) AS it "
    "FROM playlist_pages WHERE len(items) > 0), o AS (SELECT e.request_id, "
    "row_number() OVER (PARTITION BY e.request_id ORDER BY page_no, page_id, ipos) - 1 AS pos, it.contentDetails.videoId "
    "AS video_id, f.max_videos FROM e JOIN fetch_requests f USING (request_id)) "
    "SELECT request_id, CAST(pos AS INT) AS pos, video_id FROM o WHERE pos < max_videos"
)

_FIRST = (f"(SELECT request_id, video_id, min(pos) AS first_pos FROM ({PLAYLIST_FIRST_N_SQL}) WHERE video_id IS NOT NULL "
          "GROUP BY request_id, video_id)")
_DETAILS = (f"(SELECT request_id, it.id AS video_id, arg_min(it, struct_pack(a := page_no, b := pos)) AS it FROM {ITEMS} "
            "WHERE it.id IS NOT NULL GROUP BY request_id, it.id)")

ASSEMBLE_CHANNEL_VIDEOS_SQL = (
    "SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY first_pos) AS INT) AS rank, video_id, "
    "it.snippet.title AS title, it.snippet.publishedAt AS published_at, it.contentDetails.duration AS duration, "
    f"coalesce(it.statistics.viewCount, '0') AS view_count FROM {_FIRST} JOIN {_DETAILS} USING (request_id, video_id)"
)

VIDEOS_WITHOUT_DETAILS_SQL = f"SELECT request_id, video_id FROM {_FIRST} ANTI JOIN {_DETAILS} USING (request_id, video_id)"

_RETRIEVED = (f"(SELECT request_id, count(*) AS n FROM ({ASSEMBLE_CHANNEL_VIDEOS_SQL}) GROUP BY request_id)")
_HAS_ENTRIES = f"(SELECT DISTINCT request_id FROM ({PLAYLIST_FIRST_N_SQL}))"

EXTRACT_CHANNEL_SNAPSHOTS_SQL = (
    "SELECT f.request_id, f.channel_handle, CASE WHEN r.status <> 'ok' THEN 'channel not found' "
    "WHEN e.request_id IS NULL THEN 'no videos' ELSE 'ok' END AS status, f.max_videos AS total_videos_requested, "
    "CAST(CASE WHEN r.status = 'ok' AND e.request_id IS NOT NULL THEN coalesce(n.n, 0) ELSE 0 END AS BIGINT) "
    "AS total_videos_retrieved, CAST(1 + 2 * ceil(f.max_videos / 50) AS BIGINT) AS cost "
    f"FROM fetch_requests f JOIN ({RESOLVE_UPLOADS_PLAYLIST_SQL}) r USING (request_id) "
    f"LEFT JOIN {_HAS_ENTRIES} e USING (request_id) LEFT JOIN {_RETRIEVED} n USING (request_id)"
)

BUILD_SNAPSHOTS_SQL = (
    "WITH m AS (SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY first_pos) AS INT) AS rank, "
    f"video_id, it FROM {_FIRST} JOIN {_DETAILS} USING (request_id, video_id)), "
    "v AS (SELECT m.request_id, list(struct_pack(video_id := m.video_id, title := it.snippet.title, "
    "description := CASE WHEN f.mode = 'legacy' THEN NULL ELSE coalesce(left(it.snippet.description, 500), '') END, "
    "published_at := it.snippet.publishedAt, duration := it.contentDetails.duration, "
    "view_count := coalesce(it.statistics.viewCount, '0'), like_count := coalesce(it.statistics.likeCount, '0'), "
    "comment_count := coalesce(it.statistics.commentCount, '0'), "
    "thumbnail_url := CASE WHEN f.mode = 'legacy' THEN NULL ELSE coalesce(it.snippet.thumbnails.medium.url, '') END, "
    "tags := CASE WHEN f.mode = 'legacy' THEN NULL ELSE coalesce(it.snippet.tags[1:10], CAST([] AS VARCHAR[])) END) "
    "ORDER BY m.rank) AS videos FROM m JOIN fetch_requests f USING (request_id) GROUP BY m.request_id) "
    "SELECT f.request_id, f.channel_handle, f.requested_at AS extraction_time, f.max_videos AS total_videos_requested, "
    "CAST(coalesce(len(v.videos), 0) AS BIGINT) AS total_videos_retrieved, coalesce(v.videos, []) AS videos "
    f"FROM fetch_requests f JOIN ({RESOLVE_UPLOADS_PLAYLIST_SQL}) r USING (request_id) LEFT JOIN v USING (request_id) "
    "WHERE r.status = 'ok'"
)
