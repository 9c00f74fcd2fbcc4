"""Reference SQL (DuckDB) for parsing and standardizing landed records.

These fragments restate the standardization rules in another engine's SQL;
tests compare the Spark jobs with the queries built from them.
"""

from __future__ import annotations

# Unicode white space (the White_Space property), as an RE2 character class.
WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SIGNED_INT = rf"^{WS}*([+-]?[0-9]+){WS}*$"
_NUM = r"([0-9]+(?:[.,][0-9]+)?)"
DURATION = (r"^([+-])?P(?:" + _NUM + "Y)?(?:" + _NUM + "M)?(?:" + _NUM + "W)?(?:" + _NUM + "D)?"
            r"(?:T(?:" + _NUM + "H)?(?:" + _NUM + "M)?(?:" + _NUM + "S)?)?$")
PUBLISHED = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
             r"(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$")


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def counter(c: str) -> str:
    """Core counter: null or '' is 0, signed digits their value, other text null."""
    return (f"(CASE WHEN {c} IS NULL OR {c} = '' THEN 0 WHEN regexp_matches({c}, '{SIGNED_INT}') "
            f"THEN TRY_CAST(regexp_extract({c}, '{SIGNED_INT}', 1) AS BIGINT) END)")


def service_counter(c: str) -> str:
    """Service counter: null is 0, signed digits their value, other text null."""
    return (f"(CASE WHEN {c} IS NULL THEN 0 WHEN regexp_matches({c}, '{SIGNED_INT}') "
            f"THEN TRY_CAST(regexp_extract({c}, '{SIGNED_INT}', 1) AS BIGINT) END)")


def duration(d: str) -> str:
    t = f"coalesce({d}, '')"
    parts = " + ".join(
        f"coalesce(TRY_CAST(replace(regexp_extract({t}, '{DURATION}', {g}), ',', '.') AS DECIMAL(30,9)), 0) * {u}"
        for g, u in ((4, 604800), (5, 86400), (6, 3600), (7, 60), (8, 1)))
    ok = f"regexp_matches({t}, '{DURATION}') AND regexp_matches({t}, '[0-9]') AND NOT regexp_matches({t}, 'T$')"
    sign = f"(CASE WHEN regexp_extract({t}, '{DURATION}', 1) = '-' THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {ok} THEN coalesce(TRY_CAST(trunc({sign} * ({parts})) AS BIGINT), 0) ELSE 0 END)"


def normalized(p: str) -> str:
    """UTC ISO text ending in Z, or the input unchanged."""
    g = f"regexp_extract({p}, '{PUBLISHED}', ['d', 'hm', 's', 'f', 'z'])"
    local = (f"try_strptime({g}.d || ' ' || coalesce(nullif({g}.hm, ''), '00:00') || ':' || "
             f"coalesce(nullif({g}.s, ''), '00') || '.' || rpad({g}.f, 6, '0'), '%Y-%m-%d %H:%M:%S.%f')")
    z = f"{g}.z"
    offset = (f"(CASE WHEN {z} IN ('', 'Z') THEN 0 ELSE (CASE WHEN left({z}, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({z}, 2, 2) AS INT) * 60 + CAST(substr({z}, 5, 2) AS INT)) END)")
    utc = f"({local} - to_minutes({offset}))"
    text = (f"strftime({utc}, '%Y-%m-%dT%H:%M:%S') || (CASE WHEN microsecond({utc}) % 1000000 <> 0 THEN '.' || "
            f"lpad(CAST(microsecond({utc}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END) || 'Z'")
    return f"(CASE WHEN regexp_matches({p}, '{PUBLISHED}') AND {local} IS NOT NULL THEN {text} ELSE {p} END)"


def trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def content_type(title: str, seconds: str) -> str:
    t = f"lower({title})"
    return (f"(CASE WHEN contains({t}, 'live') OR contains({t}, 'premiere') THEN 'live_or_premiere' "
            f"WHEN contains({t}, '#short') OR {seconds} < 60 THEN 'short' "
            f"WHEN {seconds} >= 1200 THEN 'longform' ELSE 'standard' END)")


TEXT_FIELDS = ["video_id", "title", "description", "published_at", "duration", "view_count", "like_count",
               "comment_count", "thumbnail_url", "channel_id", "channel_title", "category_id",
               "default_language", "default_audio_language"]

# Distinct landed rows with their record fields; JSON numbers as text.
FEED_RECORDS = (
    "SELECT load_id, pos, channel_handle, extracted_at, landed_at, json_keys(doc) AS _keys, "
    + ", ".join(f"json_extract_string(doc, '$.{f}') AS {f}" for f in TEXT_FIELDS)
    + ", TRY_CAST(json_extract(doc, '$.tags') AS VARCHAR[]) AS tags "
    "FROM (SELECT DISTINCT ON (load_id, pos) * FROM staging_feed)"
)


def standardized(src: str, keep: list[str]) -> str:
    """The 16 standardized columns over a relation of raw record fields."""
    k = "".join(f"{c}, " for c in keep)
    title = trimmed("coalesce(title, '')")
    published = normalized("coalesce(published_at, '')")
    inner = (
        f"SELECT {k}video_id, {title} AS title, coalesce(description, '') AS description, "
        f"{published} AS published_at, {duration('duration')} AS duration_seconds, "
        f"{counter('view_count')} AS view_count, {counter('like_count')} AS like_count, "
        f"{counter('comment_count')} AS comment_count, coalesce(thumbnail_url, '') AS thumbnail_url, "
        f"coalesce(channel_id, '') AS channel_id, coalesce(channel_title, '') AS channel_title, "
        f"coalesce(tags, CAST([] AS VARCHAR[])) AS tags, coalesce(category_id, '') AS category_id, "
        f"coalesce(default_language, '') AS default_language, "
        f"coalesce(default_audio_language, '') AS default_audio_language FROM ({src})"
    )
    return f"SELECT *, {content_type('title', 'duration_seconds')} AS content_type FROM ({inner})"


# The staging table: every landed record patched in landing order by video_id.
_ORDER = "struct_pack(a := landed_at, b := load_id, c := pos)"
STAGING = (
    "SELECT video_id, "
    + ", ".join(f"(arg_max(struct_pack(v := {f}), {_ORDER}) FILTER (WHERE list_contains(_keys, '{f}'))).v AS {f}"
                for f in TEXT_FIELDS if f != "video_id")
    + f", (arg_max(struct_pack(v := tags), {_ORDER}) FILTER (WHERE list_contains(_keys, 'tags'))).v AS tags"
    + f", arg_max(channel_handle, {_ORDER}) AS channel_handle, max(landed_at) AS _ingested_at"
    f" FROM ({FEED_RECORDS}) GROUP BY video_id"
)

STANDARDIZE_VIDEOS_SQL = standardized(FEED_RECORDS, ["load_id", "pos"])
DURATION_SECONDS_SQL = f"SELECT load_id, pos, duration, {duration('duration')} AS seconds FROM ({FEED_RECORDS})"
NORMALIZE_PUBLISHED_AT_SQL = (f"SELECT load_id, pos, published_at, {normalized('published_at')} AS normalized "
                              f"FROM ({FEED_RECORDS})")
CLASSIFY_CONTENT_SQL = f"SELECT load_id, pos, duration_seconds, content_type FROM ({STANDARDIZE_VIDEOS_SQL})"
UPSERT_STAGING_SQL = STAGING

# Snapshot video rows, 0-based positions.
SNAPSHOT_ROWS = (
    "SELECT snapshot_id, pos, channel_handle, extraction_date, saved_at, "
    "v.video_id, v.title, v.description, v.published_at, v.duration, v.view_count, v.like_count, "
    "v.comment_count, v.thumbnail_url, v.channel_id, v.channel_title, v.category_id, v.default_language, "
    "v.default_audio_language, v.tags FROM (SELECT snapshot_id, channel_handle, extraction_date, saved_at, "
    "unnest(range(len(videos))) AS pos, unnest(videos) AS v FROM (SELECT DISTINCT ON (snapshot_id) * FROM snapshots) "
    "WHERE len(videos) > 0)"
)
READ_SNAPSHOTS_SQL = SNAPSHOT_ROWS
SERVICE_ROWS = (
    "SELECT snapshot_id, pos, video_id, channel_handle, title, published_at, duration, "
    f"{service_counter('view_count')} AS view_count, {service_counter('like_count')} AS like_count, "
    f"{service_counter('comment_count')} AS comment_count, coalesce(description, '') AS description, "
    "coalesce(thumbnail_url, '') AS thumbnail_url, coalesce(tags, CAST([] AS VARCHAR[])) AS tags, saved_at "
    f"FROM ({SNAPSHOT_ROWS})"
)
PROJECT_SERVICE_ROWS_SQL = f"SELECT * EXCLUDE (saved_at) FROM ({SERVICE_ROWS})"
