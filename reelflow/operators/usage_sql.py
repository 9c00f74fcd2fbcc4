"""Reference SQL (DuckDB) of the quota accounting."""

from __future__ import annotations

from reelflow.operators.standardize_sql import utc_day

QUOTA_USAGE_SQL = (
    "WITH d AS (SELECT DISTINCT ON (call_id) * FROM request_log), "
    f"u AS (SELECT account, {utc_day('ts')} AS day, (CASE WHEN endpoint = 'search' THEN 100 ELSE 1 END) * "
    "coalesce(requests, 0) AS units FROM d), g AS (SELECT account, day, CAST(sum(units) AS BIGINT) AS units FROM u GROUP BY ALL) "
    "SELECT account, day, units, CAST(sum(units) OVER (PARTITION BY account ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW) AS BIGINT) AS total_units FROM g"
)

QUOTA_STATUS_SQL = (
    f"SELECT account, day, units AS usage, CAST(10000 AS BIGINT) AS daily_limit, 10000 - units AS remaining, "
    "round(units / 10000 * 100, 2) AS percentage_used, CASE WHEN 10000 - units > 0 THEN 'OK' ELSE 'LIMIT_REACHED' END AS status "
    f"FROM ({QUOTA_USAGE_SQL})"
)

QUOTA_HEADROOM_SQL = (
    "SELECT account, day, remaining, usage + 3 <= 10000 AS can_fetch, CAST(CASE WHEN remaining < 3 THEN 0 ELSE "
    f"least(50, remaining - 3) END AS BIGINT) AS max_videos FROM ({QUOTA_STATUS_SQL})"
)

FETCH_COST_ESTIMATE_SQL = (
    f"WITH s AS (SELECT day, remaining FROM ({QUOTA_STATUS_SQL}) WHERE account = 'acct-primary'), "
    "r AS (SELECT request_id, max_videos, CAST(ceil(max_videos / 50) AS BIGINT) AS pages, "
    f"{utc_day('requested_at')} AS day FROM fetch_requests) "
    "SELECT request_id, max_videos, CAST(1 AS BIGINT) AS channel_calls, pages AS playlist_calls, pages AS video_calls, "
    "1 + 2 * pages AS cost, coalesce(s.remaining, 10000) AS remaining, 1 + 2 * pages <= coalesce(s.remaining, 10000) AS fits "
    "FROM r LEFT JOIN s USING (day)"
)

# The gate walked request by request with a recursive query, independent of any prefix argument.
QUOTA_ADMISSION_REPLAY_SQL = (
    "WITH RECURSIVE d AS (SELECT DISTINCT ON (call_id) * FROM request_log WHERE account = 'acct-primary'), "
    f"u AS (SELECT ts, {utc_day('ts')} AS day, (CASE WHEN endpoint = 'search' THEN 100 ELSE 1 END) * coalesce(requests, 0) "
    "AS units FROM d), "
    f"q AS (SELECT request_id, requested_at, {utc_day('requested_at')} AS day, CAST(1 + 2 * ceil(max_videos / 50) AS BIGINT) AS cost "
    "FROM fetch_requests), "
    "r AS (SELECT q.*, row_number() OVER (PARTITION BY q.day ORDER BY requested_at, request_id) AS rn, "
    "CAST(coalesce((SELECT sum(units) FROM u WHERE u.day = q.day AND u.ts < q.requested_at), 0) AS BIGINT) AS logged FROM q), "
    "walk AS (SELECT day, rn, request_id, logged AS usage_before, cost, logged + 3 <= 10000 AS admitted, "
    "CAST(CASE WHEN logged + 3 <= 10000 THEN cost ELSE 0 END AS BIGINT) AS acc FROM r WHERE rn = 1 "
    "UNION ALL SELECT r.day, r.rn, r.request_id, r.logged + w.acc, r.cost, r.logged + w.acc + 3 <= 10000, "
    "CAST(w.acc + CASE WHEN r.logged + w.acc + 3 <= 10000 THEN r.cost ELSE 0 END AS BIGINT) "
    "FROM walk w JOIN r ON r.day = w.day AND r.rn = w.rn + 1) "
    "SELECT request_id, usage_before, cost, admitted FROM walk"
)
