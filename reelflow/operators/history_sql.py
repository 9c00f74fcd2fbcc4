"""Reference SQL (DuckDB) of the one-pass history builds and the history inspections."""

from __future__ import annotations

from reelflow.operators.standardize_sql import FEED_RECORDS, SERVICE_ROWS, standardized

TRACKED = ["title", "description", "duration_seconds", "view_count", "like_count", "comment_count",
           "thumbnail_url", "content_type"]
METRICS = ["title", "view_count", "like_count", "comment_count"]


def _row(cols: list[str], fn: str = "") -> str:
    return "row(" + ", ".join(f"{fn}({c}) OVER w" if fn else c for c in cols) + ")"


_FEED = standardized(FEED_RECORDS, ["load_id", "pos", "channel_handle", "extracted_at"])

SCD2_BACKFILL_SQL = (
    f"WITH r AS (SELECT * FROM ({_FEED}) WHERE video_id IS NOT NULL AND video_id <> ''), "
    "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, load_id ORDER BY pos DESC) AS rn FROM r) WHERE rn = 1), "
    f"c AS (SELECT *, {_row(TRACKED, 'lag')} AS prev, row_number() OVER w AS k FROM l "
    "WINDOW w AS (PARTITION BY video_id ORDER BY extracted_at, load_id)), "
    f"v AS (SELECT * FROM c WHERE k = 1 OR prev IS DISTINCT FROM {_row(TRACKED)}) "
    "SELECT video_id, CAST(row_number() OVER w AS INT) AS version, channel_handle, title, description, published_at, "
    "duration_seconds, view_count, like_count, comment_count, thumbnail_url, content_type, extracted_at AS valid_from, "
    "lead(extracted_at) OVER w AS valid_to FROM v WINDOW w AS (PARTITION BY video_id ORDER BY extracted_at, load_id)"
)

SCD2_HISTORY_METRICS_SQL = (
    f"WITH r AS (SELECT * FROM ({SERVICE_ROWS}) WHERE video_id IS NOT NULL), "
    "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, snapshot_id ORDER BY pos DESC) AS rn FROM r) WHERE rn = 1), "
    f"c AS (SELECT *, {_row(METRICS, 'lag')} AS prev, row_number() OVER w AS k FROM l "
    "WINDOW w AS (PARTITION BY video_id ORDER BY saved_at, snapshot_id)), "
    f"v AS (SELECT * FROM c WHERE k = 1 OR prev IS DISTINCT FROM {_row(METRICS)}) "
    "SELECT video_id, CAST(row_number() OVER w AS INT) AS version, channel_handle, title, published_at, duration, "
    "view_count, like_count, comment_count, description, thumbnail_url, tags, saved_at AS valid_from, "
    "lead(saved_at) OVER w AS valid_to FROM v WINDOW w AS (PARTITION BY video_id ORDER BY saved_at, snapshot_id)"
)

# Per distinct snapshot, what the service ingest writes: archive and landing flags, core rows, new versions.
INGEST_CHANNEL_SNAPSHOTS_SQL = (
    f"WITH r AS (SELECT * FROM ({SERVICE_ROWS}) WHERE video_id IS NOT NULL), "
    "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, snapshot_id ORDER BY pos DESC) AS rn FROM r) WHERE rn = 1), "
    f"c AS (SELECT *, {_row(METRICS, 'lag')} AS prev, row_number() OVER w AS k FROM l "
    "WINDOW w AS (PARTITION BY video_id ORDER BY saved_at, snapshot_id)), "
    f"v AS (SELECT snapshot_id, count(*) AS n FROM c WHERE k = 1 OR prev IS DISTINCT FROM {_row(METRICS)} GROUP BY snapshot_id) "
    "SELECT s.snapshot_id, s.extraction_date IS NOT NULL AS archived, true AS landed, "
    "CAST(coalesce(len(s.videos), 0) AS BIGINT) AS core_rows, CAST(coalesce(v.n, 0) AS BIGINT) AS new_versions "
    "FROM (SELECT DISTINCT ON (snapshot_id) * FROM snapshots) s LEFT JOIN v USING (snapshot_id)"
)

CURRENT_VERSIONS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC NULLS LAST) "
    "AS rn FROM video_history WHERE valid_to IS NULL) WHERE rn = 1"
)

_AT = "TIMESTAMPTZ '2025-08-01 00:00:00+00'"
HISTORY_AS_OF_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC) AS rn "
    f"FROM video_history WHERE valid_from <= {_AT} AND (valid_to IS NULL OR {_AT} < valid_to)) WHERE rn = 1"
)

HISTORY_CHANGES_SQL = (
    "WITH o AS (SELECT video_id, valid_from, lag(valid_from) OVER w AS prev_from, row_number() OVER w AS rn, "
    + ", ".join(f"{t} IS DISTINCT FROM lag({t}) OVER w AS d_{t}" for t in TRACKED)
    + " FROM video_history WHERE valid_from IS NOT NULL WINDOW w AS (PARTITION BY video_id ORDER BY valid_from, valid_to NULLS LAST)) "
    "SELECT video_id, prev_from AS from_valid_from, valid_from AS to_valid_from, list_filter(["
    + ", ".join(f"CASE WHEN d_{t} THEN '{t}' END" for t in TRACKED)
    + "], lambda x: x IS NOT NULL) AS changed FROM o WHERE rn > 1"
)

HISTORY_INTEGRITY_SQL = (
    "WITH o AS (SELECT video_id, valid_to, lead(valid_from) OVER (PARTITION BY video_id ORDER BY valid_from, valid_to NULLS LAST) AS nxt "
    "FROM video_history WHERE valid_from IS NOT NULL), "
    "p AS (SELECT video_id, count(*) FILTER (WHERE nxt IS NOT NULL AND (valid_to IS NULL OR valid_to > nxt)) AS \"overlaps\", "
    "count(*) FILTER (WHERE nxt IS NOT NULL AND valid_to < nxt) AS gaps FROM o GROUP BY video_id), "
    "k AS (SELECT video_id, count(*) AS versions, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions, "
    "count(*) FILTER (WHERE valid_from IS NULL) AS null_valid_from, count(*) FILTER (WHERE valid_to < valid_from) AS inverted "
    "FROM video_history GROUP BY video_id) "
    "SELECT k.video_id, versions, open_versions, null_valid_from, inverted, coalesce(\"overlaps\", 0) AS \"overlaps\", "
    "coalesce(gaps, 0) AS gaps FROM k LEFT JOIN p ON k.video_id IS NOT DISTINCT FROM p.video_id "
    "WHERE open_versions > 1 OR null_valid_from > 0 OR inverted > 0 OR coalesce(\"overlaps\", 0) > 0 OR coalesce(gaps, 0) > 0"
)

VERSION_SUMMARY_SQL = (
    "SELECT video_id, count(*) AS versions, min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from, "
    "count(*) FILTER (WHERE valid_to IS NULL) AS open_versions, count(DISTINCT content_type) AS content_types, "
    "count(DISTINCT title) - 1 AS title_changes FROM video_history GROUP BY video_id"
)

CROSS_LAYER_CONSISTENCY_SQL = (
    f"WITH cur AS ({CURRENT_VERSIONS_SQL}) "
    "SELECT * FROM (SELECT coalesce(c.video_id, h.video_id) AS video_id, CASE WHEN h.video_id IS NULL THEN 'missing_in_history' "
    "WHEN c.video_id IS NULL THEN 'missing_in_core' WHEN row(" + ", ".join(f"c.{t}" for t in TRACKED)
    + ") IS DISTINCT FROM row(" + ", ".join(f"h.{t}" for t in TRACKED)
    + ") THEN 'tracked_mismatch' END AS issue FROM core_videos c FULL OUTER JOIN cur h ON c.video_id = h.video_id) "
    "WHERE issue IS NOT NULL"
)

VIEW_GROWTH_DAILY_SQL = (
    "WITH r AS (SELECT video_id, extracted_at, load_id, pos, view_count, CAST(timezone('UTC', extracted_at) AS DATE) AS day "
    f"FROM ({_FEED}) WHERE video_id IS NOT NULL AND video_id <> ''), "
    "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, day ORDER BY extracted_at DESC, load_id DESC, "
    "pos DESC) AS rn FROM r) WHERE rn = 1) "
    "SELECT video_id, day, view_count, view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY day) AS views_delta FROM l"
)
