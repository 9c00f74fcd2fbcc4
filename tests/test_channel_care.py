"""Guarded refreshes, best-known records, anomalies and the removal of a channel.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from reelflow.operators import anomalies, best_record, merges
from reelflow.plans import forget, guarded
from reelflow.schemas import CORE_COLUMNS, CORE_VIDEOS, HISTORY_COLUMNS, SNAPSHOTS, STAGING_FEED, TABLE_SCHEMAS, VIDEO_HISTORY, VIDEO_PAGES
from reelflow.sources.feed import feed_records
from reelflow.sources.tables import read_table
from tests.test_streaming import rows

NOON = dt.datetime(2025, 9, 1, 12)


def record(load: int, pos: int, video: str | None, title: str = "t", views=5, late: float = 1, **more):
    """A landed record that is `late` hours behind; file `load` lands `load` hours after noon."""
    landed = NOON + dt.timedelta(hours=load)
    doc = {"video_id": video, "title": title, "published_at": "2025-01-01", "view_count": views, **more}
    return load, pos, "Made Up", landed - dt.timedelta(hours=late), landed, json.dumps(doc)


FILES = [
    [record(1, i, f"v{i}") for i in range(4)],
    [record(2, 0, "v0", "changed"), record(2, 1, "v0", "again")],                     # repeats a video
    [record(3, 0, "v1", "changed", likes=1), record(3, 1, "v9")],
    [record(4, 0, "v2", "late", late=24.5), record(4, 1, "v3")],                      # a day late
    [record(5, 0, None, "a"), *[record(5, i, f"w{i}") for i in range(1, 6)]],         # one value of 24 is missing
    [record(6, 0, "v3", "", 7)],                                                      # one value of 4 is missing
    [record(7, 0, "v1", "changed"), record(7, 1, "v3", "t", 9, late=24), record(7, 2, None, "b", description="d"), *[record(7, i, f"x{i}") for i in range(3, 6)]],
]


def test_guarded_refresh_equals_merging_the_good_files_one_by_one(spark, tmp_path):
    first = spark.createDataFrame([record(0, 0, "v1"), record(0, 1, "old")], STAGING_FEED)
    start = merges.staging_batch(merges.upsert_staging(first))
    core = merges.upsert_core(spark.createDataFrame([], CORE_VIDEOS), start, NOON).checkpoint()
    history = merges.scd2_merge(spark.createDataFrame([], VIDEO_HISTORY), start, NOON).checkpoint()
    feed = spark.createDataFrame([r for f in FILES for r in f] + FILES[0][:2], STAGING_FEED)
    report = {r["load_id"]: r for r in guarded.guarded_refresh(feed, core, history, str(tmp_path)).collect()}
    assert [n for n, r in sorted(report.items()) if r["status"] == "published"] == [1, 3, 5, 7]
    assert (report[2]["duplicate_percentage"], report[4]["delay_hours"], report[6]["null_percentage"]) == (50, 24.5, 25)
    assert all(report[n]["core_inserted"] == report[n]["core_modified"] == report[n]["new_versions"] == 0 for n in (2, 4, 6))

    applied = []
    for load in (1, 3, 5, 7):
        applied += FILES[load - 1]
        keys = [json.loads(r[5])["video_id"] for r in FILES[load - 1]]
        staged = merges.upsert_staging(spark.createDataFrame(applied, STAGING_FEED))
        batch = merges.staging_batch(staged.where(F.col("video_id").isin([k for k in keys if k]) | (F.lit(None in keys) & F.col("video_id").isNull()))).checkpoint()
        now = NOON + dt.timedelta(hours=load)
        counts = merges.count_actions(merges.upsert_core_labeled(core, batch, now)).first()
        before = history.count()
        core, history = merges.upsert_core(core, batch, now).checkpoint(), merges.scd2_merge(history, batch, now).checkpoint()
        r = report[load]
        assert (r["core_inserted"], r["core_modified"], r["new_versions"]) == (counts["inserted"], counts["modified"], history.count() - before)
    assert rows(spark.read.parquet(f"{tmp_path}/core"), CORE_COLUMNS) == rows(core, CORE_COLUMNS)
    assert rows(spark.read.parquet(f"{tmp_path}/history"), HISTORY_COLUMNS) == rows(history, HISTORY_COLUMNS)


def test_best_known_record_takes_the_latest_value_of_each_field(spark):
    hour = lambda h: NOON + dt.timedelta(hours=h)
    feed = spark.createDataFrame([
        record(1, 0, "v", "first", "12", description="long text", duration="PT5S", tags=["a"]),
        record(1, 0, "v", "first", "12", description="long text", duration="PT5S", tags=["a"]),
        record(3, 0, "v", "", "many", duration="P0D", published_at="2025-13-45"),
        record(3, 1, "", "no id"), record(3, 2, None, "no id")], STAGING_FEED)
    video = {"video_id": "v", "title": "listed", "description": "cut", "tags": [], "like_count": "3", "channel_id": "c"}
    listed = lambda key, at, source: (key, "Made Up", at, hour(9), source, 1, 1, 1, None, [video])
    snapshots = spark.createDataFrame([listed(1, "2025-09-01T13:00:00", "paged"), listed(1, "2025-09-01T13:00:00", "paged"),
                                       listed(2, "unknown", "batch")], SNAPSHOTS)
    item = {"id": "v", "snippet": {"title": "fetched"}, "statistics": {"likeCount": "-4", "viewCount": "20"}}
    pages = spark.createDataFrame([(1, 1, 1, hour(9), [item, {"id": "other"}]), (2, 1, 2, hour(9), None)], VIDEO_PAGES)
    known = {r["video_id"]: r for r in best_record.best_known(best_record.observations(feed, snapshots, pages)).collect()}
    v, other = known["v"], known["other"]
    assert len(known) == 2 and (v["title"], v["description"], v["tags"]) == ("fetched", "cut", [])
    assert (v["view_count"], v["like_count"], v["comment_count"], v["duration_seconds"]) == (20, 3, None, 5)
    assert (v["published_at"], v["channel_id"], v["observations"]) == ("2025-01-01T00:00:00Z", "c", 5)
    assert (v["sources"], v["first_seen"], v["last_seen"]) == (["snapshots", "staging_feed", "video_pages"], hour(0), hour(9))
    assert (other["title"], other["tags"], other["observations"], other["sources"]) == (None, None, 1, ["video_pages"])
    without_batch = best_record.best_known(best_record.observations(feed, snapshots.where("snapshot_id = 1"), pages)).where("video_id = 'v'").first()
    assert (without_batch["description"], without_batch["tags"]) == ("long text", ["a"])


def test_a_forgotten_channel_leaves_nothing_and_others_stay(spark, odd, tmp_path):
    table = lambda name: read_table(spark, odd, name)
    first = {r["table_name"]: r for r in forget.forget_channel(table, "qUILLaNDkETTLE", str(tmp_path / "1")).collect()}
    assert set(first) == set(forget.TIES) and all(r["removed"] > 0 for r in first.values())
    assert all(r["removed"] + r["kept"] == table(name).count() for name, r in first.items())
    left = lambda name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(os.path.join(tmp_path, "1", f"{name}.parquet"))
    assert left("staging_feed").exceptAll(table("staging_feed")).isEmpty()
    again = forget.forget_channel(left, "QuillAndKettle", str(tmp_path / "2")).collect()
    assert [(r["removed"], r["kept"]) for r in again] == [(0, first[r["table_name"]]["kept"]) for r in again]


def test_jumps_falls_and_odd_sizes_are_anomalies(spark):
    feed = [record(n, i, f"v{i}", views=1000 + 10 * n + i) for n in range(12) for i in range(5)]
    feed[22] = record(4, 2, "v2", views=900_000)     # far too many, and fewer again in the next file
    feed += [record(12, i, f"y{i}") for i in range(200)]
    records = feed_records(spark.createDataFrame(feed + feed[:3], STAGING_FEED))
    found = {(r["kind"], r["load_id"], r["video_id"], r["value"]) for r in anomalies.detect_anomalies(records, anomalies.counter_steps(records)).collect()}
    assert found == {("counter_jumped", 4, "v2", 900_000), ("counter_fell", 5, "v2", 1052), ("load_size", 12, None, 200)}
    assert anomalies.detect_anomalies(records.limit(0), anomalies.counter_steps(records.limit(0))).count() == 0
