"""Reference SQL (DuckDB) of the type-1, whole-row and type-2 merges and their counts."""

from __future__ import annotations

from reelflow.operators.standardize_sql import SERVICE_ROWS, STAGING, standardized

NOW = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
STD = ["video_id", "title", "description", "published_at", "duration_seconds", "view_count", "like_count",
       "comment_count", "thumbnail_url", "channel_id", "channel_title", "tags", "category_id", "default_language",
       "default_audio_language", "content_type"]
TRACKED = ["title", "description", "duration_seconds", "view_count", "like_count", "comment_count",
           "thumbnail_url", "content_type"]
CORE = ["video_id", "channel_handle"] + STD[1:] + ["created_at", "updated_at"]
HIST = CORE[:17] + ["valid_from", "valid_to", "created_at", "updated_at"]

BATCH = standardized(STAGING, ["channel_handle"])

UPSERT_CORE_SQL = (
    f"WITH b AS ({BATCH}) SELECT "
    + ", ".join(f"CASE WHEN b._in THEN b.{c} ELSE c.{c} END AS {c}"
                for c in CORE if c not in ("created_at", "updated_at"))
    + f", CASE WHEN b._in THEN coalesce(c.created_at, {NOW}) ELSE c.created_at END AS created_at"
    + f", CASE WHEN b._in THEN {NOW} ELSE c.updated_at END AS updated_at"
    " FROM core_videos c FULL OUTER JOIN (SELECT *, true AS _in FROM b) b ON c.video_id IS NOT DISTINCT FROM b.video_id"
)

def _row(alias: str) -> str:
    return "row(" + ", ".join(f"{alias}.{t}" for t in TRACKED) + ")"

SCD2_HISTORY_SQL = (
    f"WITH b AS ({BATCH}), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC NULLS LAST, "
    "updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn FROM video_history WHERE valid_to IS NULL), "
    "cur AS (SELECT * FROM o WHERE rn = 1), "
    f"chg AS (SELECT cur.video_id FROM cur JOIN b ON cur.video_id IS NOT DISTINCT FROM b.video_id "
    f"WHERE {_row('cur')} IS DISTINCT FROM {_row('b')}), "
    "ins AS (SELECT b.* FROM b LEFT JOIN cur ON cur.video_id IS NOT DISTINCT FROM b.video_id "
    "WHERE cur.video_id IS NULL OR b.video_id IN (SELECT video_id FROM chg)) "
    "SELECT " + ", ".join(HIST) + " FROM video_history WHERE valid_to IS NOT NULL "
    "UNION ALL SELECT " + ", ".join(HIST) + " FROM o WHERE rn > 1 "
    "UNION ALL SELECT " + ", ".join(c for c in HIST if c not in ("valid_to", "updated_at")).replace(
        "valid_from, created_at", f"valid_from, CASE WHEN video_id IN (SELECT video_id FROM chg) THEN {NOW} ELSE valid_to END AS valid_to, created_at")
    + f", CASE WHEN video_id IN (SELECT video_id FROM chg) THEN {NOW} ELSE updated_at END AS updated_at FROM cur "
    "UNION ALL SELECT " + ", ".join(c for c in HIST[:17])
    + f", {NOW} AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to, {NOW} AS created_at, {NOW} AS updated_at FROM ins"
)

MERGE_COUNTS_SQL = (
    f"WITH b AS ({BATCH}), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY valid_from DESC NULLS LAST, "
    "updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn FROM video_history WHERE valid_to IS NULL), "
    "cur AS (SELECT * FROM o WHERE rn = 1), "
    "uc AS (SELECT count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM core_videos c WHERE c.video_id IS NOT DISTINCT FROM b.video_id)) AS ins, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM core_videos c WHERE c.video_id IS NOT DISTINCT FROM b.video_id)) AS mods FROM b), "
    f"hs AS (SELECT count(*) FILTER (WHERE cur.video_id IS NULL) AS ins, count(*) FILTER (WHERE cur.video_id IS NOT NULL AND "
    f"{_row('cur')} IS DISTINCT FROM {_row('b')}) AS mods FROM b LEFT JOIN cur ON cur.video_id IS NOT DISTINCT FROM b.video_id) "
    "SELECT 'upsert_core' AS merge, ins AS inserted, mods AS modified, ins + mods AS total FROM uc "
    "UNION ALL SELECT 'scd2_history', ins, mods, ins + mods FROM hs"
)

REPLACE_CORE_SQL = (
    f"WITH r AS ({SERVICE_ROWS}), "
    "w AS (SELECT video_id, arg_max(r, struct_pack(a := saved_at, b := snapshot_id, c := pos)) AS x FROM r GROUP BY video_id) "
    "SELECT " + ", ".join(c for c in CORE) + ", CAST(NULL AS VARCHAR) AS duration FROM core_videos c "
    "WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.video_id IS NOT DISTINCT FROM c.video_id) "
    "UNION ALL SELECT w.video_id, x.channel_handle, x.title, x.description, x.published_at, CAST(NULL AS BIGINT), "
    "x.view_count, x.like_count, x.comment_count, x.thumbnail_url, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), x.tags, "
    "CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), x.saved_at, x.saved_at, "
    "x.duration FROM w"
)

# Core after applying every landed file in landing order: each key ends in its final staging state,
# created when its first file landed (unless already in core) and updated when its last one did.
INCREMENTAL_REFRESH_SQL = (
    f"WITH b AS ({BATCH}), f AS (SELECT video_id, min(landed_at) AS first_at, max(landed_at) AS last_at "
    "FROM (SELECT DISTINCT ON (load_id, pos) * FROM staging_feed) s "
    "LEFT JOIN LATERAL (SELECT json_extract_string(s.doc, '$.video_id') AS video_id) k ON true GROUP BY video_id), "
    "bf AS (SELECT b.*, f.first_at, f.last_at, true AS _in FROM b LEFT JOIN f ON b.video_id IS NOT DISTINCT FROM f.video_id) "
    "SELECT " + ", ".join(f"CASE WHEN bf._in THEN bf.{c} ELSE c.{c} END AS {c}" for c in CORE if c not in ("created_at", "updated_at"))
    + ", CASE WHEN bf._in THEN coalesce(c.created_at, bf.first_at) ELSE c.created_at END AS created_at"
    ", CASE WHEN bf._in THEN bf.last_at ELSE c.updated_at END AS updated_at"
    " FROM core_videos c FULL OUTER JOIN bf ON c.video_id IS NOT DISTINCT FROM bf.video_id"
)

RECONCILE_STAGING_CORE_SQL = (
    f"WITH b AS (SELECT *, true AS there FROM ({BATCH})), c AS (SELECT *, true AS there FROM core_videos), "
    "j AS (SELECT coalesce(c.video_id, b.video_id) AS video_id, CASE WHEN c.there IS NULL THEN 'missing_in_core' "
    "WHEN b.there IS NULL THEN 'missing_in_staging' ELSE 'changed' END AS issue, list_filter(["
    + ", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM b.{x} THEN '{x}' END" for x in sorted(STD[1:]))
    + "], lambda x: x IS NOT NULL) AS differing FROM c FULL OUTER JOIN b ON c.video_id IS NOT DISTINCT FROM b.video_id) "
    "SELECT video_id, issue, CASE WHEN issue = 'changed' THEN differing ELSE CAST([] AS VARCHAR[]) END AS changed_columns "
    "FROM j WHERE issue <> 'changed' OR len(differing) > 0"
)
