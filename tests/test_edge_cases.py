"""Empty results, missing tables, split files, hot null keys and texts that end in a newline."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelflow.functions.durations import duration_seconds
from reelflow.functions.timestamps import normalize_published_at
from reelflow.operators import analytics, sequence
from reelflow.plans import queries, snapshots as snapjobs
from reelflow.schemas import CORE_COLUMNS, CORE_VIDEOS, HISTORY_COLUMNS, VIDEO_HISTORY
from reelflow.sources.snapshots import archived_snapshots
from reelflow.sources.tables import read_table
from reelflow.streaming import jobs
from reelflow.streaming.state import read_latest
from tests.brute import rows_key
from tests.test_streaming import brute_refresh, rows

NOW = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("files_per_batch", [1, 5])
def test_refresh_with_loads_split_over_files_out_of_order(spark, sf001, tmp_path, files_per_batch):
    feed = pq.read_table(os.path.join(sf001, "staging_feed.parquet")).sort_by([("landed_at", "descending"), ("pos", "ascending")])
    landed = tmp_path / "landed"
    landed.mkdir()
    for i in range(4):  # every file holds some rows of every load
        path = landed / f"part-{i}.parquet"
        pq.write_table(feed.take(list(range(i, len(feed), 4))), path)
        os.utime(path, (1_700_000_000 + i,) * 2)
    out = str(tmp_path / "layers")
    jobs.refresh_stream(jobs.read_stream(spark, str(landed), "staging_feed", files_per_batch), read_table(spark, sf001, "core_videos"),
                        read_table(spark, sf001, "video_history"), out, str(tmp_path / "ckpt")).awaitTermination()
    core, hist = brute_refresh(spark, sf001)
    assert rows(read_latest(spark, f"{out}/core", CORE_VIDEOS), CORE_COLUMNS) == rows_key(core, CORE_COLUMNS)
    assert rows(read_latest(spark, f"{out}/history", VIDEO_HISTORY), HISTORY_COLUMNS) == rows_key(hist, HISTORY_COLUMNS)


def test_snapshot_jobs_without_anything_to_archive(spark, sf001, tmp_path):
    snaps = read_table(spark, sf001, "snapshots").withColumn("extraction_date", F.lit(None).cast("string"))
    assert snapjobs.write_snapshot_archive(snaps, str(tmp_path / "a"), str(tmp_path / "q"), NOW).count() == 0
    none = archived_snapshots(snaps)
    log = snapjobs.append_extraction_log(none, str(tmp_path / "log"))
    assert log.count() == 0 and snapjobs.retain_log(log, str(tmp_path / "log"), NOW, 30).count() == 0
    assert snapjobs.write_daily_snapshot(none, str(tmp_path / "daily")).count() == 0
    status = snapjobs.ingest_channel_snapshots(snaps, read_table(spark, sf001, "core_videos"), str(tmp_path / "ingest"), NOW)
    assert {r["archived"] for r in status.collect()} == {False}


def test_log_retention_of_expired_days_only(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    log = snapjobs.append_extraction_log(archived_snapshots(read_table(spark, sf001, "snapshots")), path)
    assert log.count() > 0
    assert snapjobs.retain_log(log, path, dt.datetime(2030, 1, 1), 30).count() == 0


def test_day_partitions_after_an_empty_first_batch(spark, tmp_path):
    updates = spark.createDataFrame([("a", dt.date(2025, 9, 1), 1)], "k STRING, day DATE, v INT")
    path = str(tmp_path / "days")
    jobs.upsert_day_partitions(updates.where("false"), path, ["k", "day"], "day")
    jobs.upsert_day_partitions(updates, path, ["k", "day"], "day")
    assert [tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()] == [("a", 1)]


@pytest.mark.parametrize("missing, failed", [("video_history", {"rule_suite"}), ("staging_feed", {"rule_suite"}),
                                             ("core_videos", {"completeness", "consistency", "rule_suite"})])
def test_missing_table_gives_error(spark, sf001, tmp_path, missing, failed):
    for name in ("staging_feed", "core_videos", "video_history"):
        if name != missing:
            (tmp_path / f"{name}.parquet").symlink_to(os.path.join(sf001, f"{name}.parquet"))
    for query in (queries.quality_report, queries.quality_audit):
        report = {r["group_name"]: r["status"] for r in query(spark, str(tmp_path)).collect()}
        assert {g for g, s in report.items() if s == "ERROR"} == failed


def test_trailing_newline_is_not_a_match(spark):
    row = spark.range(1).select(duration_seconds(F.lit("PT45S\n")).alias("d"), duration_seconds(F.lit("PT45S")).alias("ok"),
                                normalize_published_at(F.lit("2025-09-01T10:00:00Z\n")).alias("p")).first()
    assert (row["d"], row["ok"], row["p"]) == (0, 45, "2025-09-01T10:00:00Z\n")


def test_hot_key_split_keeps_every_row(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 3 > 0, (F.col("id") % 7)).alias("k"), "id").repartition(7)
    ordinary, hot = sequence.split_hot_keys(df, "k", threshold=600)
    assert {r["k"] for r in hot.select("k").distinct().collect()} == {None}
    assert sorted(r["id"] for r in ordinary.union(hot).collect()) == list(range(5000))


def test_distinct_estimates_of_many_small_groups(spark):
    feed = spark.range(200_000).select(F.concat(F.lit("C"), F.floor(F.col("id") / 10).cast("string")).alias("channel_handle"),
                                       F.lit(NOW).alias("extracted_at"), F.col("id").cast("string").alias("video_id"))
    estimates = analytics.approx_distinct_videos(feed.union(feed))
    assert estimates.where("abs(approx_videos - 10) > 0.5").count() == 0 and estimates.count() == 20_000
