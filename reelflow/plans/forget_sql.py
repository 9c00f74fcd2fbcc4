"""Reference SQL of the removal of a channel, for the default channel."""

MINE = "coalesce(lower(channel_handle) = 'quillandkettle', false)"
ASKED = "coalesce(request_id IN (SELECT request_id FROM asked), false)"
NAMED = "coalesce(channel_id IN (SELECT id FROM named), false)"

FORGET_CHANNEL_SQL = (
    f"WITH asked AS (SELECT request_id FROM fetch_requests WHERE {MINE}), "
    f"named AS (SELECT i.id FROM (SELECT unnest(items) AS i FROM channel_responses WHERE {MINE} OR {ASKED}) WHERE i.id <> '') "
    + " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {gone}) AS removed, count(*) FILTER (WHERE NOT ({gone})) AS kept FROM {table}"
        for table, gone in {
            "staging_feed": MINE, "snapshots": MINE, "fetch_requests": MINE, "channel_responses": f"{MINE} OR {ASKED}",
            "playlist_pages": ASKED, "video_pages": ASKED, "snapshot_files": ASKED,
            "core_videos": f"{MINE} OR {NAMED}", "video_history": f"{MINE} OR {NAMED}"}.items())
)
