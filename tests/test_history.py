"""History builds in one pass equal the run-by-run merges they replace, and keep the history laws."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelflow.operators import history, merges
from reelflow.operators.standardize import project_service_rows
from reelflow.schemas import HISTORY_COLUMNS, TRACKED_FIELDS, TRACKED_METRIC_FIELDS
from reelflow.sources.feed import feed_records
from reelflow.sources.snapshots import read_snapshots
from reelflow.sources.tables import read_table
from tests.brute import rows_key, scd2_merge


def standardized_feed(spark, base):
    recs = feed_records(read_table(spark, base, "staging_feed"))
    return merges.standardize(recs, keep=["load_id", "pos", "channel_handle", "extracted_at", "landed_at"])


@pytest.mark.parametrize("hot_key_rows", [None, 2])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_backfill_equals_repeated_merges(spark, request, dataset, hot_key_rows):
    base = request.getfixturevalue(dataset)
    std = standardized_feed(spark, base)
    recs = [r.asDict() for r in std.where("video_id IS NOT NULL AND video_id <> ''").collect()]
    loads = defaultdict(dict)
    for r in sorted(recs, key=lambda r: r["pos"]):
        loads[(r["extracted_at"], r["load_id"])][r["video_id"]] = r
    hist: list[dict] = []
    for (ts, _), batch in sorted(loads.items()):
        hist = scd2_merge(hist, list(batch.values()), ts)
    got = [r.asDict() for r in history.scd2_backfill(std, hot_key_rows).collect()]
    cols = ["video_id", "channel_handle", "title", "description", "published_at", "duration_seconds", "view_count",
            "like_count", "comment_count", "thumbnail_url", "content_type", "valid_from", "valid_to"]
    assert rows_key(got, cols) == rows_key(hist, cols)
    per_key = defaultdict(list)
    for r in got:
        per_key[r["video_id"]].append(r)
    for rows in per_key.values():
        rows.sort(key=lambda r: r["version"])
        assert [r["version"] for r in rows] == list(range(1, len(rows) + 1))
        assert sum(r["valid_to"] is None for r in rows) == 1
        assert all(a["valid_to"] == b["valid_from"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_replay_equals_daily_merges(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    prior = read_table(spark, base, "video_history")
    std = standardized_feed(spark, base)
    recs = [r.asDict() for r in std.where("video_id IS NOT NULL AND video_id <> ''").collect()]
    days = defaultdict(dict)
    for r in sorted(recs, key=lambda r: (r["extracted_at"], r["load_id"], r["pos"])):
        days[r["extracted_at"].date()][r["video_id"]] = r
    hist = [r.asDict() for r in prior.collect()]
    for day, batch in sorted(days.items()):
        now = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        hist = scd2_merge(hist, list(batch.values()), now)
    got = [r.asDict() for r in history.scd2_replay(prior, std).collect()]
    assert rows_key(got, HISTORY_COLUMNS) == rows_key(hist, HISTORY_COLUMNS)


@pytest.mark.parametrize("hot_key_rows", [None, 2])
def test_metrics_history_equals_repeated_merges(spark, odd, hot_key_rows):
    rows = project_service_rows(read_snapshots(read_table(spark, odd, "snapshots")), keep_saved_at=True)
    recs = [r.asDict() for r in rows.where("video_id IS NOT NULL").collect()]
    snaps = defaultdict(dict)
    for r in sorted(recs, key=lambda r: r["pos"]):
        snaps[(r["saved_at"], r["snapshot_id"])][r["video_id"]] = r
    hist: list[dict] = []
    for (ts, _), batch in sorted(snaps.items()):
        for b in batch.values():
            b.update({c: None for c in HISTORY_COLUMNS[:17] if c not in b})
        hist = scd2_merge(hist, list(batch.values()), ts, TRACKED_METRIC_FIELDS)
    got = [r.asDict() for r in history.scd2_history_metrics(rows, hot_key_rows).collect()]
    cols = ["video_id", "title", "view_count", "like_count", "comment_count", "channel_handle", "description",
            "valid_from", "valid_to"]
    assert rows_key(got, cols) == rows_key(hist, cols)


def test_a_b_a_gives_three_versions(spark):
    # made-up records of one video whose title goes A -> B -> A, and one unchanged key
    rows = []
    for i, title in enumerate(["A", "B", "B", "A"]):
        for key in ("v1", "v2"):
            rows.append((key, i, title if key == "v1" else "same", dt.datetime(2025, 9, 1 + i)))
    df = spark.createDataFrame(rows, "video_id STRING, load_id BIGINT, title STRING, extracted_at TIMESTAMP")
    df = df.select("*", F.lit(0).alias("pos"), F.lit("chan").alias("channel_handle"),
                   *[F.lit(None).cast("bigint" if t.endswith("count") or t == "duration_seconds" else "string").alias(t)
                     for t in TRACKED_FIELDS if t != "title"], F.lit("").alias("published_at"))
    got = {(r["video_id"], r["version"]): r for r in history.scd2_backfill(df).collect()}
    assert sorted(k for k in got if k[0] == "v1") == [("v1", 1), ("v1", 2), ("v1", 3)]
    assert [got[("v1", v)]["title"] for v in (1, 2, 3)] == ["A", "B", "A"]
    assert got[("v1", 3)]["valid_to"] is None and got[("v1", 1)]["valid_to"] == dt.datetime(2025, 9, 2)
    assert [k for k in got if k[0] == "v2"] == [("v2", 1)]


def test_merge_twice_changes_only_updated_at(spark, sf001):
    staging = merges.upsert_staging(read_table(spark, sf001, "staging_feed"))
    batch = merges.staging_batch(staging)
    core = read_table(spark, sf001, "core_videos")
    once = merges.upsert_core(core, batch, "2026-01-01 00:00:00")
    twice = merges.upsert_core(once, batch, "2026-01-02 00:00:00")
    cols = [c for c in once.columns if c != "updated_at"]
    a = rows_key([r.asDict() for r in once.collect()], cols)
    b = rows_key([r.asDict() for r in twice.collect()], cols)
    assert a == b
    hist1 = merges.scd2_merge(read_table(spark, sf001, "video_history"), batch, "2026-01-01 00:00:00")
    hist2 = merges.scd2_merge(hist1, batch, "2026-01-02 00:00:00")
    assert hist1.count() == hist2.count()


def test_merge_counts_of_empty_batch(spark, sf001):
    core = read_table(spark, sf001, "core_videos")
    empty = merges.staging_batch(merges.upsert_staging(read_table(spark, sf001, "staging_feed").limit(0)))
    counts = merges.count_actions(merges.upsert_core_labeled(core, empty, "2026-01-01 00:00:00")).first()
    assert (counts["inserted"], counts["modified"], counts["total"]) == (0, 0, 0)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_hot_key_paths_agree(spark, request, dataset):
    hist = read_table(spark, request.getfixturevalue(dataset), "video_history")
    for build in (history.history_changes, history.history_integrity):
        plain = [r.asDict() for r in build(hist).collect()]
        split = [r.asDict() for r in build(hist, hot_key_rows=1).collect()]
        cols = list(plain[0]) if plain else []
        assert rows_key(split, cols) == rows_key(plain, cols)


def test_global_rank_equals_sorted_order(spark):
    from reelflow.operators.sequence import global_rank
    # made-up rows: repeated first keys, unique second keys, spread over many partitions
    rows = [(i % 37, (i * 7919) % 1000, f"r{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "a INT, b INT, name STRING").repartition(9)
    got = {r["name"]: r["rank"] for r in global_rank(df, [F.col("a"), -F.col("b")]).collect()}
    expected = {name: i + 1 for i, (a, b, name) in enumerate(sorted(rows, key=lambda r: (r[0], -r[1])))}
    assert got == expected
