"""Results written out by hand for small made-up tables, one ordinary and one odd case or more for each operator."""

from __future__ import annotations

import datetime as dt

from reelflow.operators import analytics, archive, fetch, history, quality, usage
from reelflow.schemas import (
    CHANNEL_RESPONSES, CORE_VIDEOS, FETCH_REQUESTS, PLAYLIST_PAGES, SNAPSHOTS, STAGING_COLUMNS, VIDEO_HISTORY, VIDEO_PAGES,
)
from reelflow.sources import responses
from reelflow.sources.snapshots import archived_snapshots, with_archive_columns

NOON = dt.datetime(2025, 9, 1, 12)


def at(hours: float) -> dt.datetime:
    return NOON + dt.timedelta(hours=hours)


def table(spark, schema: str, *records: dict):
    """Rows of `schema` from the values given; the others are null."""
    kind = spark.createDataFrame([], schema).schema
    return spark.createDataFrame([tuple(r.get(c) for c in kind.names) for r in records], kind)


def found(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


ITEM = {"id": "v1", "snippet": {"title": "One", "description": "d" * 600, "publishedAt": "2025-01-01", "channelId": "c1", "tags": list("abcdefghijkl"),
                                "thumbnails": {"high": {"url": "high"}, "medium": {"url": "medium"}}},
        "contentDetails": {"duration": "PT5S"}, "statistics": {"viewCount": "12", "likeCount": "many"}}


def pages(spark):
    return table(spark, VIDEO_PAGES, {"page_id": 1, "request_id": 1, "page_no": 1, "items": [ITEM, {"id": None}]},
                 {"page_id": 2, "request_id": 1, "page_no": 2, "items": None},
                 {"page_id": 3, "request_id": 1, "page_no": 3, "items": [{"id": "v1", "snippet": {"title": "later"}}, {"id": "v2"}]})


def test_flattened_responses(spark):
    items = pages(spark).where("page_id < 3")
    full = responses.flatten_items_full(items).orderBy("pos").collect()
    assert [(r["video_id"], r["title"], len(r["description"]), len(r["tags"]), r["thumbnail_url"]) for r in full] == [
        ("v1", "One", 600, 12, "high"), ("", "", 0, 0, "")]
    assert [(r["view_count"], r["like_count"], r["comment_count"]) for r in full] == [(12, None, 0), (0, 0, 0)]
    compact = responses.flatten_items_compact(items).orderBy("pos").collect()
    assert [(r["video_id"], r["title"], len(r["description"]), r["tags"], r["thumbnail_url"]) for r in compact] == [
        ("v1", "One", 500, list("abcdefghij"), "medium"), (None, None, 0, [], "")]
    assert [(r["view_count"], r["like_count"], r["comment_count"]) for r in compact] == [("12", "many", "0"), ("0", "0", "0")]
    assert found(responses.flatten_items_minimal(items)) == [
        (1, 0, "v1", "One", "PT5S", "2025-01-01", "12", "many", "0"), (1, 1, None, None, None, None, "0", "0", "0")]


def test_uploads_playlists(spark):
    requests = table(spark, FETCH_REQUESTS, *({"request_id": i, "channel_handle": f"H{i}"} for i in (1, 2, 3)))
    item = lambda name: [{"id": f"c{name}", "contentDetails": {"relatedPlaylists": {"uploads": f"u{name}"}}}]
    answers = table(spark, CHANNEL_RESPONSES, {"response_id": 1, "request_id": 1, "fetched_at": NOON, "items": item("old")},
                    {"response_id": 2, "request_id": 1, "fetched_at": NOON, "items": item("new")},
                    {"response_id": 3, "request_id": 2, "fetched_at": NOON, "items": []})
    assert found(fetch.resolve_uploads_playlist(requests, answers)) == [
        (1, "H1", "unew", "cnew", "ok"), (2, "H2", None, None, "channel not found"), (3, "H3", None, None, "channel not found")]


def test_assembled_videos_and_those_without_details(spark):
    requests = table(spark, FETCH_REQUESTS, {"request_id": 1, "max_videos": 5})
    entry = lambda video: {"contentDetails": {"videoId": video}}
    listed = table(spark, PLAYLIST_PAGES, {"page_id": 1, "request_id": 1, "page_no": 1, "items": [entry("v2"), entry("gone"), entry("v1")]},
                   {"page_id": 2, "request_id": 1, "page_no": 2, "items": [entry("v2"), entry(None), entry("beyond")]})
    entries = fetch.playlist_first_n(requests, listed)
    assert found(fetch.assemble_channel_videos(entries, pages(spark))) == [
        (1, 1, "v2", None, None, None, "0"), (1, 2, "v1", "One", "2025-01-01", "PT5S", "12")]
    assert found(fetch.videos_without_details(entries, pages(spark))) == [(1, "gone")]


def saves(spark):
    save = lambda key, handle, hours, date="2025-09-01T10:00:00": {"snapshot_id": key, "channel_handle": handle, "saved_at": at(hours), "extraction_date": date,
                                                                   "videos": [{"video_id": "v"}] * key}
    return table(spark, SNAPSHOTS, save(1, "Straße", 0), save(1, "Straße", 0), save(2, "STRAßE", 1), save(3, "b", 1), save(4, "b", 13), save(5, "b", 14, None))


def test_archive_listings(spark):
    archived = archived_snapshots(saves(spark))
    assert found(archive.archive_stats(archived)) == [
        ("b", 2, at(13), None, None), ("straße", 2, at(1), None, None), (None, 4, at(13), 2, 4)]
    assert found(archive.daily_extraction_counts(archived)) == [(dt.date(2025, 9, 1), 2), (dt.date(2025, 9, 2), 1)]
    assert found(archive.latest_snapshot(with_archive_columns(saves(spark))), "channel", "snapshot_id", "videos_count") == [("b", 5, 5), ("straße", 2, 2)]
    assert found(archive.extraction_history(archived, NOON, depth=1), "channel", "seq", "snapshot_id", "archive_key") == [
        ("b", 1, 4, "b_20250901_100000_data"), ("straße", 1, 2, "straße_20250901_100000_data")]
    assert found(archive.list_extractions(archived, "strAßE", None), "rank", "snapshot_id") == [(1, 2), (2, 1)]
    assert found(archive.list_extractions(archived, None, dt.date(2025, 9, 1)), "rank", "snapshot_id") == [(1, 3), (2, 2)]
    assert found(archive.list_extractions(archived, "nobody", None)) == []


def test_current_state_reports(spark):
    core = table(spark, CORE_VIDEOS, *(
        {"video_id": v, "channel_handle": h, "channel_id": "c", "content_type": kind, "view_count": views, "created_at": at(hours), "updated_at": at(hours)}
        for v, h, kind, views, hours in (("a", "h", "short", 5, 0), ("b", "h", "short", None, 0), ("c", "h", "video", 7, 1), ("d", None, "video", 1, 2))))
    assert found(analytics.channel_content_mix(core)) == [("c", "short", 2, 5, 5), ("c", "video", 2, 8, 7)]
    assert found(analytics.recent_videos(core, 2), "channel_handle", "rank", "video_id") == [("h", 1, "c"), ("h", 2, "a")]
    staging = table(spark, ", ".join(f"{c} {'timestamp' if c == '_ingested_at' else 'string'}" for c in STAGING_COLUMNS), {"_ingested_at": at(-24 * 40)})
    none = core.limit(0)
    assert found(quality.layer_counts(staging, core, none)) == [("core", 4), ("history", 0), ("staging", 1)]
    fresh = quality.freshness_check(staging, core, none, at(25), max_age_hours=24)
    assert found(fresh, "layer", "rows", "recent_rows", "age_hours", "fresh", "enough_recent") == [
        ("core", 4, 4, 23.0, True, True), ("history", 0, 0, None, False, False), ("staging", 1, 0, 985.0, False, False)]


def test_versions(spark):
    version = lambda video, title, start, end: {"video_id": video, "title": title, "content_type": "video" if title else None,
                                                "valid_from": None if start is None else at(start), "valid_to": None if end is None else at(end)}
    versions = table(spark, VIDEO_HISTORY, version("a", "one", 0, 2), version("a", "two", 2, None), version("a", "stray", None, None),
                     version(None, None, 1, None), version("b", "gone", 0, 1))
    assert found(history.current_versions(versions), "video_id", "title") == [("a", "two"), (None, None)]
    assert found(history.history_as_of(versions, at(1)), "video_id", "title") == [("a", "one"), (None, None)]
    assert found(history.history_as_of(versions, at(2)), "video_id", "title") == [("a", "two"), (None, None)]
    assert found(history.history_as_of(versions, at(-1))) == []
    assert found(history.version_summary(versions)) == [
        ("a", 3, at(0), at(2), 2, 1, 2), ("b", 1, at(0), at(0), 0, 1, 0), (None, 1, at(1), at(1), 1, 0, 0)]


def test_fetch_costs(spark):
    requests = table(spark, FETCH_REQUESTS, *({"request_id": i, "max_videos": n, "requested_at": at(h)} for i, n, h in ((1, 50, 0), (2, 51, 0), (3, 0, 24))))
    used = spark.createDataFrame([("mine", NOON.date(), 9997), ("other", NOON.date(), 1)], "account string, day date, units long")
    assert found(usage.fetch_cost_estimate(requests, usage.quota_status(used), "mine")) == [
        (1, 50, 1, 1, 1, 3, 3, True), (2, 51, 1, 2, 2, 5, 3, False), (3, 0, 1, 0, 0, 1, 10_000, True)]
