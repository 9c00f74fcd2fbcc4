"""Weekly growth, extraction comparison, fetch coverage, saved files, history repair and the daily report.

All rows are made up for the tests; expected values are written out.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from reelflow.operators import analytics, archive, fetch, history, merges
from reelflow.plans import reports, snapshots
from reelflow.schemas import (
    CHANNEL_RESPONSES, CORE_VIDEOS, FETCH_REQUESTS, HISTORY_COLUMNS, PLAYLIST_PAGES, REQUEST_LOG, SNAPSHOT_FILES, SNAPSHOTS, STAGING_FEED,
    TRACKED_FIELDS, VIDEO_HISTORY, VIDEO_PAGES,
)
from reelflow.sources.feed import parse_feed


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 9, n, hour)


def rows(df, *key):
    return [tuple(r) for r in df.orderBy(*key).collect()]


def partial(spark, schema: str, records: list[dict]):
    """Rows of a table of which only some columns matter."""
    names = spark.createDataFrame([], schema).columns
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in records], schema)


def feed(spark, *records):
    return spark.createDataFrame([(i, 0, handle, at, at + dt.timedelta(hours=3), json.dumps(doc))
                                  for i, (handle, at, doc) in enumerate(records)], STAGING_FEED)


def test_weekly_growth(spark):
    landed = feed(
        spark,
        ("Ann", day(1), {"video_id": "a", "view_count": 10, "like_count": "x"}),   # a Monday
        ("ANN", day(7), {"video_id": "a", "view_count": " +15 ", "like_count": 4}),
        ("ann", day(9), {"video_id": "a", "view_count": -1, "like_count": 5}),
        ("ann", day(16), {"video_id": "a", "view_count": 12, "like_count": None}),
        ("ann", day(16), {"video_id": "b", "view_count": 7}),
        ("bob", day(16), {"video_id": "a", "view_count": 99}),
        ("bob", day(16), {"video_id": "", "view_count": 1}), ("bob", day(16), {"view_count": 1}))
    got = rows(analytics.channel_growth_weekly(parse_feed(landed.union(landed))), "channel", "week_start")
    assert got == [("ann", dt.date(2025, 9, 1), 1, 5, 0), ("ann", dt.date(2025, 9, 8), 1, 0, 1),
                   ("ann", dt.date(2025, 9, 15), 2, -3, 0), ("bob", dt.date(2025, 9, 15), 1, 0, 0)]


def test_views_gained_under_each_title(spark):
    def seen(at, title, views, video="a"):
        return "Ann", at, {"video_id": video, "title": title, "view_count": views}

    landed = feed(spark, seen(day(1), " Old\u00a0", 10), seen(day(2), "Old", "15"), seen(day(3), "New", 20), seen(day(4), "New", "many"),
                  seen(day(4), "", 1), seen(day(5), "Old", 60), seen(day(7), "Old", 50), seen(day(1), "Once", 3, "b"), seen(day(1), "x", 3, ""),
                  seen(day(1), None, 3, "c"))
    records = analytics.titled_views(parse_feed(landed.union(landed))).cache()
    want = [("a", 1, "Old", day(1), day(3), 10, 5.0), ("a", 2, "New", day(3), day(5), 40, 20.0), ("a", 3, "Old", day(5), day(7), -10, -5.0),
            ("b", 1, "Once", day(1), day(1), 0, None)]
    assert rows(analytics.title_performance(records), "video_id", "period") == want
    assert rows(analytics.title_performance(records, hot_key_rows=3), "video_id", "period") == want


def test_staging_and_core_reconciled(spark):
    def videos(*given):
        return partial(spark, CORE_VIDEOS, [dict(zip(("video_id", "title", "tags", "view_count", "channel_handle"), v)) for v in given])

    core = videos(("same", "t", ["x"], 1, "Ann"), ("changed", "t", ["x", "y"], None, "Ann"), ("old", "t", None, 1, "Ann"), (None, "t", None, 1, "Ann"))
    batch = videos(("same", "t", ["x"], 1, "Bob"), ("changed", "t", ["y", "x"], 0, "Ann"), ("new", "t", None, 1, "Ann"), (None, "T", None, 1, "Ann"))
    assert rows(merges.reconcile(core, batch), "video_id") == [
        (None, "changed", ["title"]), ("changed", "changed", ["tags", "view_count"]), ("new", "missing_in_core", []), ("old", "missing_in_staging", [])]
    assert rows(merges.reconcile(merges.upsert_core(core, batch, day(1)), batch), "video_id") == [("old", "missing_in_staging", [])]


def test_compare_extractions(spark):
    def snap(i, date, *videos):
        return {"snapshot_id": i, "channel_handle": "Ann" if i % 2 else "ann", "extraction_date": date,
                "videos": [dict(video_id=v, title=t, view_count=n) for v, t, n in videos]}

    def build(records):
        flat = spark.createDataFrame(
            [(r["snapshot_id"], r["channel_handle"], r["extraction_date"], json.dumps(r["videos"])) for r in records],
            "snapshot_id BIGINT, channel_handle STRING, extraction_date STRING, v STRING")
        kind = spark.createDataFrame([], SNAPSHOTS).schema["videos"].dataType
        return flat.withColumn("videos", F.from_json("v", kind)).drop("v")

    table = build([
        snap(4, "2025-09-01T10:00:00+02:00", ("a", "A", "1"), ("b", "B", "5"), ("c", None, "n/a")),
        snap(1, "2025-09-01T09:00", ("a", "old", "9"), ("a", "A2", "4"), ("c", None, "3"), ("d", "D", "1"), (None, "N", "1")),
        snap(2, "2025-09-02 00:00:00.5", ("", "x", "1")),
        snap(3, "yesterday", ("a", "A", "1")), snap(5, "2025-09-03T00:00:00"), snap(6, None, ("a", "A", "1"))])
    got = rows(archive.compare_extractions(table.union(table)), "snapshot_id")
    assert got == [(1, "ann", 4, 1, 1, 2, 1, 3), (2, "ann", 1, 0, 3, 0, 0, 0)]


def fetched(spark):
    requests = partial(spark, FETCH_REQUESTS, [
        dict(request_id=i, channel_handle="ann", mode="paged", max_videos=3, requested_at=day(i), save_files=True, save_to_db=True)
        for i in (1, 2, 3)])
    pages = spark.createDataFrame(
        [(1, 1, "p", 0, None, None, day(1), [((v,),) for v in ("a", "a", "b", "late")])], PLAYLIST_PAGES)
    return requests, pages


def test_snapshot_coverage(spark):
    requests, pages = fetched(spark)
    details = spark.createDataFrame([(1, 1, 0, day(1), [("a", None, None, None), ("late", None, None, None)])], VIDEO_PAGES)
    files = spark.createDataFrame([
        (1, 1, day(1), '{"videos": [{"video_id": "a"}]}'), (2, 1, day(2), '{"videos": [{"video_id": "z"}, {"video_id": "z"}, {}]}'),
        (3, 1, day(3), '{"videos": [{"video_id": "a"}'), (4, 2, day(1), '{"videos": null}'), (5, 3, day(1), "")], SNAPSHOT_FILES)
    got = rows(fetch.snapshot_coverage(requests, pages, details, files), "request_id")
    assert got == [(1, 3, 2, 1, 1, True, 2, 1, 1), (2, 3, 0, 0, 0, True, 4, 0, 0), (3, 3, 0, 0, 0, True, None, None, None)]


def test_load_snapshot_files(spark, tmp_path):
    def content(handle, *videos):
        return json.dumps({"channel_handle": handle, "videos": list(videos)}, indent=2)

    broken = [content("x", {"video_id": "a", "title": "cut"})[:-3], "", None, "[{}]", '{"videos": []} more', '{"videos": []}{}']
    whole = [(1, content("Ann", {"video_id": "a", "title": "T", "view_count": 5, "tags": ["t"]}, {"title": "no id"})),
             (2, content("ann", {"video_id": "a", "title": None}, {"video_id": "a", "duration": "PT1S"}, {"video_id": None, "title": "x"})),
             (3, '{"videos": null}'), (4, "{}")]
    files = spark.createDataFrame([(i, 1, day(i), c) for i, c in whole] + [(10 + i, 1, day(9), c) for i, c in enumerate(broken)], SNAPSHOT_FILES)
    staging = snapshots.load_snapshot_files(files, str(tmp_path))
    got = rows(staging.select("video_id", "title", "duration", "view_count", "tags", "channel_handle", "_ingested_at"), "video_id")
    assert got == [(None, "x", None, None, None, "ann", day(2)), ("a", None, "PT1S", "5", ["t"], "ann", day(2))]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(broken)


def test_repair_history(spark):
    def version(video, start, end, created, updated, title):
        return dict(video_id=video, valid_from=start, valid_to=end, created_at=created, updated_at=updated, title=title)

    damaged = partial(spark, VIDEO_HISTORY, [
        version("a", None, None, day(1), day(1), "one"), version("a", day(3), None, day(3), day(3), "stale"),
        version("a", day(3), day(9), day(3), day(4), "two"), version("a", day(5), day(4), day(5), day(5), "two"),
        version("a", day(7), day(8), day(7), day(8), "one"), version(None, day(2), day(3), day(2), day(3), "x")])
    for hot in (None, 1):  # also with every key dealt over all tasks
        fixed = history.repair_history(damaged, hot_key_rows=hot)
        assert fixed.columns == HISTORY_COLUMNS and "title" in TRACKED_FIELDS
        got = rows(fixed.select("video_id", "title", "valid_from", "valid_to", "created_at", "updated_at"), "video_id", "valid_from")
        assert got == [(None, "x", day(2), None, day(2), day(2)), ("a", "one", day(1), day(3), day(1), day(3)),
                       ("a", "two", day(3), day(7), day(3), day(7)), ("a", "one", day(7), None, day(7), day(7))]
        assert history.history_integrity(fixed).count() == 0
        assert rows(history.repair_history(fixed), "video_id", "valid_from") == rows(fixed, "video_id", "valid_from")


def test_daily_report(spark):
    requests, pages = fetched(spark)
    responses = spark.createDataFrame([(i, i, "ann", day(i), [("c", (("up",),))]) for i in (1, 2)], CHANNEL_RESPONSES)
    good = {"video_id": "a", "title": "T", "view_count": 1, "like_count": "2"}
    landed = feed(spark, ("ann", day(1), good), ("ann", day(1), good | {"view_count": "-1"}), ("ann", day(1), good | {"title": ""}),
                  ("ann", day(1), {"video_id": "a"}))
    log = spark.createDataFrame([(1, "x", day(4), "search", 100), (1, "x", day(4), "search", 100), (2, "y", day(4), "videos", 5)], REQUEST_LOG)
    got = rows(reports.daily_operations_report(landed.union(landed), requests, responses, pages, log), "day")
    assert got == [(dt.date(2025, 9, 1), 4, 1, 25.0, 3.0, 1, 0, 100.0, 0, 0), (dt.date(2025, 9, 2), 0, 0, None, None, 1, 1, 0.0, 0, 0),
                   (dt.date(2025, 9, 3), 0, 0, None, None, 1, 1, 0.0, 0, 0), (dt.date(2025, 9, 4), 0, 0, None, None, 0, 0, None, 10005, 1)]
