"""Reference SQL (DuckDB) of the quality checks, the staging verdict and the layer counts."""

from __future__ import annotations

from reelflow.operators.standardize_sql import SIGNED_INT, STAGING

CHECK_COMPLETENESS_SQL = (
    "WITH t AS (SELECT count(*) AS total, count(*) FILTER (WHERE video_id IS NULL OR video_id = '') AS video_id, "
    "count(*) FILTER (WHERE title IS NULL OR title = '') AS title, "
    "count(*) FILTER (WHERE published_at IS NULL OR published_at = '') AS published_at, "
    "count(*) FILTER (WHERE view_count IS NULL) AS view_count FROM core_videos), "
    "d AS (SELECT count(*) AS dup FROM (SELECT video_id FROM core_videos GROUP BY video_id HAVING count(*) > 1)), "
    "f AS (SELECT 'video_id' AS field, video_id AS missing, total FROM t UNION ALL SELECT 'title', title, total FROM t "
    "UNION ALL SELECT 'published_at', published_at, total FROM t UNION ALL SELECT 'view_count', view_count, total FROM t "
    "UNION ALL SELECT 'duplicate_video_id', d.dup, t.total FROM t, d) "
    "SELECT field, missing, total, CASE WHEN missing = 0 THEN 'PASSED' ELSE 'FAILED' END AS status FROM f"
)

CHECK_DUPLICATE_KEYS_SQL = (
    "SELECT 'core_videos' AS source, video_id AS key_value, count(*) AS occurrences FROM core_videos GROUP BY video_id "
    "HAVING count(*) > 1 UNION ALL SELECT 'video_history_open', video_id, count(*) FROM video_history "
    "WHERE valid_to IS NULL GROUP BY video_id HAVING count(*) > 1"
)

_PREFIX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
CHECK_CONSISTENCY_SQL = (
    "WITH t AS (SELECT count(*) FILTER (WHERE view_count < 0) AS a, "
    f"count(*) FILTER (WHERE published_at IS NULL OR NOT regexp_matches(published_at, '{_PREFIX}')) AS b, "
    "count(*) FILTER (WHERE duration_seconds < 0) AS c FROM core_videos), "
    "f AS (SELECT 'negative_view_count' AS \"check\", a AS failures FROM t UNION ALL SELECT 'invalid_published_at', b FROM t "
    "UNION ALL SELECT 'negative_duration', c FROM t) "
    "SELECT \"check\", failures, CASE WHEN failures = 0 THEN 'PASSED' ELSE 'FAILED' END AS status FROM f"
)


def _suite() -> str:
    def rc(src: str) -> str:
        return f"(SELECT count(*) FROM {src})"

    def mc(src: str, c: str) -> str:
        return f"(SELECT count(*) FROM {src} WHERE {c} IS NULL)"

    def dc(src: str, c: str) -> str:
        return f"(SELECT count(*) FROM (SELECT {c} FROM {src} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"

    def ic(src: str, c: str) -> str:
        return f"(SELECT count(*) FROM {src} WHERE {c} < 0)"

    rows = [
        ("staging", "row_count", rc("s"), "> 0"), ("staging", "missing_count(video_id)", mc("s", "video_id"), "= 0"),
        ("staging", "duplicate_count(video_id)", dc("s", "video_id"), "= 0"),
        ("core", "row_count", rc("core_videos"), "> 0"), ("core", "missing_count(video_id)", mc("core_videos", "video_id"), "= 0"),
        ("core", "missing_count(title)", mc("core_videos", "title"), "= 0"),
        ("core", "duplicate_count(video_id)", dc("core_videos", "video_id"), "= 0"),
        ("core", "invalid_count(view_count)", ic("core_videos", "view_count"), "= 0"),
        ("core", "invalid_count(like_count)", ic("core_videos", "like_count"), "= 0"),
        ("core", "invalid_count(comment_count)", ic("core_videos", "comment_count"), "= 0"),
        ("history", "row_count", rc("video_history"), "> 0"),
        ("history", "missing_count(video_id)", mc("video_history", "video_id"), "= 0"),
        ("history", "missing_count(valid_from)", mc("video_history", "valid_from"), "= 0"),
    ]
    body = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{n}' AS rule, CAST({e} AS BIGINT) AS value, {e} {c} AS passed" for t, n, e, c in rows)
    return f"WITH s AS ({STAGING}) {body}"


CHECK_RULE_SUITE_SQL = _suite()



def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _negative(c: str) -> str:
    return (f"coalesce(regexp_matches({c}, '{SIGNED_INT}') AND "
            f"TRY_CAST(regexp_extract({c}, '{SIGNED_INT}', 1) AS BIGINT) < 0, false)")


ROW_RULES = [("missing_video_id", _missing("video_id")), ("missing_title", _missing("title")),
             ("missing_view_count", _missing("view_count")), ("missing_like_count", _missing("like_count")),
             ("negative_view_count", _negative("view_count")), ("negative_like_count", _negative("like_count"))]

VALIDATE_STAGING_SQL = (
    f"WITH s AS ({STAGING}), a AS (SELECT count(*) AS total_rows, "
    + ", ".join(f"bool_or({e}) AS {n}" for n, e in ROW_RULES)
    + " FROM s), f AS (SELECT total_rows, list_filter([CASE WHEN total_rows = 0 THEN 'empty_table' END, "
    + ", ".join(f"CASE WHEN coalesce({n}, false) THEN '{n}' END" for n, _ in ROW_RULES)
    + "], lambda x: x IS NOT NULL) AS failed_rules FROM a) "
    "SELECT CASE WHEN len(failed_rules) > 0 THEN 'FAILED' ELSE 'PASSED' END AS status, total_rows, failed_rules, "
    "CAST(len(failed_rules) AS BIGINT) AS total_issues FROM f"
)

INVALID_ROWS_SQL = (
    f"WITH s AS ({STAGING}) "
    + " UNION ALL ".join(f"SELECT video_id, '{n}' AS rule, view_count, like_count FROM s WHERE {e}" for n, e in ROW_RULES)
)

LAYER_COUNTS_SQL = (
    f"WITH s AS ({STAGING}) SELECT 'staging' AS layer, count(*) AS rows FROM s "
    "UNION ALL SELECT 'core', count(*) FROM core_videos UNION ALL SELECT 'history', count(*) FROM video_history"
)

QUALITY_REPORT_SQL = (
    f"WITH c AS ({CHECK_COMPLETENESS_SQL}), k AS ({CHECK_CONSISTENCY_SQL}), r AS ({CHECK_RULE_SUITE_SQL}), "
    "g AS (SELECT 0 AS o, 'completeness' AS group_name, CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED' ELSE 'PASSED' END AS status FROM c "
    "UNION ALL SELECT 1, 'consistency', CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED' ELSE 'PASSED' END FROM k "
    "UNION ALL SELECT 2, 'rule_suite', CASE WHEN bool_or(NOT passed) THEN 'FAILED' ELSE 'PASSED' END FROM r) "
    "SELECT group_name, status, CAST(NULL AS VARCHAR[]) AS failed_groups FROM g UNION ALL "
    "SELECT 'overall', CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'FAILED' ELSE 'PASSED' END, "
    "coalesce(list(group_name ORDER BY o) FILTER (WHERE status = 'FAILED'), CAST([] AS VARCHAR[])) FROM g"
)

# The run report of the gated promotion: a passing verdict promotes staging as the type-1 merge would.
GATED_PROMOTION_SQL = (
    f"WITH v AS ({VALIDATE_STAGING_SQL}), m AS (SELECT * FROM ({{merge_counts}}) WHERE merge = 'upsert_core'), "
    "c AS (SELECT count(*) AS n FROM core_videos) "
    "SELECT CASE WHEN v.status = 'PASSED' THEN 'SUCCESS' ELSE 'FAILED' END AS status, "
    "CASE WHEN v.status = 'PASSED' THEN NULL ELSE 'validate' END AS failed_step, v.total_rows AS rows_validated, "
    "CASE WHEN v.status = 'PASSED' THEN v.total_rows ELSE 0 END AS rows_processed, "
    "CASE WHEN v.status = 'PASSED' THEN m.total ELSE 0 END AS rows_saved, "
    "CASE WHEN v.status = 'PASSED' THEN c.n + m.inserted ELSE c.n END AS core_rows, v.failed_rules FROM v, m, c"
)


def _freshness(layer: str, src: str, col: str) -> str:
    now = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
    return (
        f"SELECT '{layer}' AS layer, max({col}) AS last_refresh, "
        f"round((epoch_us({now}) - epoch_us(max({col}))) / 3600000000.0, 2) AS age_hours, count(*) AS rows, "
        f"count(*) FILTER (WHERE {col} >= {now} - INTERVAL 30 DAY AND {col} <= {now}) AS recent_rows, "
        f"CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE {col} >= {now} - INTERVAL 30 DAY AND {col} <= {now}) "
        f"* 100.0 / count(*), 2) END AS recent_pct, "
        f"coalesce((epoch_us({now}) - epoch_us(max({col}))) / 3600000000.0 <= 24, false) AS fresh FROM {src}"
    )


# Freshness per layer: last write, age at the reference time, share of rows written in the last 30 days.
FRESHNESS_CHECK_SQL = (
    f"WITH s AS ({STAGING}), f AS ({_freshness('staging', 's', '_ingested_at')} UNION ALL "
    f"{_freshness('core', 'core_videos', 'updated_at')} UNION ALL {_freshness('history', 'video_history', 'updated_at')}) "
    "SELECT *, coalesce(recent_pct >= 10, false) AS enough_recent, "
    "CASE WHEN fresh AND coalesce(recent_pct >= 10, false) THEN 'PASSED' ELSE 'FAILED' END AS status FROM f"
)

LANDED_FIELD_TYPES_SQL = """
WITH recs AS (SELECT load_id, pos, any_value(doc)::JSON AS doc, any_value(landed_at) AS landed_at FROM staging_feed GROUP BY ALL),
fields AS (SELECT load_id, pos, landed_at, unnest(json_keys(doc)) AS field, doc FROM recs),
typed AS (SELECT load_id, pos, landed_at, field, json_type(doc, '$."' || field || '"') AS t FROM fields),
missing AS (SELECT r.load_id, r.pos, r.landed_at, n.field, 'absent' AS t FROM recs r, (SELECT DISTINCT field FROM fields) n
            WHERE NOT list_contains(json_keys(r.doc), n.field)),
named AS (SELECT landed_at, field, CASE WHEN t = 'absent' THEN t WHEN t = 'VARCHAR' THEN 'string'
            WHEN t IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(t) ELSE 'number' END AS json_type
          FROM (SELECT * FROM typed UNION ALL SELECT * FROM missing))
SELECT field, json_type, count(*) AS records, min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM named GROUP BY ALL
"""
