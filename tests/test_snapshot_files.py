"""Landed snapshot files: the three saved shapes read with a declared schema, and a JSON round trip."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelflow.operators.archive import snapshot_statistics
from reelflow.sources.sinks import write_json_lines
from reelflow.sources.snapshots import SNAPSHOT_COLUMNS, read_snapshot_files, read_snapshots
from reelflow.sources.tables import distinct_rows, read_table
from tests.brute import rows_key

# made-up snapshot files of the batch, paged and legacy shapes, plus empty and list-less ones
VIDEO = {"video_id": "v1", "title": "First", "published_at": "2025-09-01T00:00:00Z", "duration": "PT1M",
         "view_count": 120, "like_count": "7", "comment_count": "2"}
FILES = {
    "batch": {"channel_handle": "Alpha", "extraction_date": "2025-10-02T00:55:53.100000", "total_videos": 2,
              "videos": [dict(VIDEO, description="d", tags=["a"], channel_id="c", category_id="10"),
                         dict(VIDEO, video_id="v2", view_count=80, title="Second")]},
    "paged": {"channel_handle": "Beta", "extraction_date": "2025-10-03T10:00:00.000000", "total_videos_requested": 50,
              "total_videos": 1, "total_videos_retrieved": 1, "videos": [dict(VIDEO, view_count="5")],
              "quota_status": {"date": "2025-10-03", "daily_usage": 6, "daily_limit": 10000, "remaining": 9994,
                               "percentage_used": 0.06, "total_usage": 6, "status": "OK"},
              "_metadata": {"saved_at": "2025-10-03T10:00:05", "version": "1"}},
    "legacy": {"channel_handle": "Gamma", "extraction_date": "2025-10-04T08:00:00.000000", "total_videos_requested": 5,
               "total_videos": 1, "videos": [{"video_id": "v9", "title": "T", "view_count": "1"}]},
    "empty": {"channel_handle": "Delta", "extraction_date": "2025-10-05T08:00:00.000000",
              "total_videos_requested": 5, "total_videos_retrieved": 0, "videos": []},
    "nolist": {"channel_handle": "Eps", "extraction_date": None, "total_videos_requested": 5,
               "total_videos_retrieved": 0},
}


@pytest.fixture
def landed(tmp_path):
    for name, body in FILES.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(body, indent=2))
    return str(tmp_path)


def test_read_pretty_printed_shapes(spark, landed):
    snaps = {r["channel_handle"]: r for r in read_snapshot_files(spark, landed).collect()}
    assert {h: r["data_source"] for h, r in snaps.items()} == {
        "Alpha": "batch", "Beta": "paged", "Gamma": "legacy", "Delta": "paged", "Eps": "paged"}
    assert snaps["Beta"]["quota_status"]["status"] == "OK"
    assert str(snaps["Beta"]["saved_at"]) == "2025-10-03 10:00:05"
    assert len({r["snapshot_id"] for r in snaps.values()}) == 5
    rows = read_snapshots(read_snapshot_files(spark, landed)).collect()
    assert sorted((r["channel_handle"], r["pos"], r["view_count"]) for r in rows) == [
        ("Alpha", 0, "120"), ("Alpha", 1, "80"), ("Beta", 0, "5"), ("Gamma", 0, "1")]
    stats = {r["snapshot_id"]: r for r in snapshot_statistics(read_snapshot_files(spark, landed)).collect()}
    alpha = stats[snaps["Alpha"]["snapshot_id"]]
    assert (alpha["total_views"], alpha["average_views"], alpha["most_viewed_video"]) == (200, 100, "First")


def test_missing_path_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_snapshot_files(spark, str(tmp_path / "absent")).collect()


def test_json_round_trip(spark, sf01, tmp_path):
    snaps = distinct_rows(read_table(spark, sf01, "snapshots"), "snapshots")
    out = str(tmp_path / "json")
    write_json_lines(snaps.withColumn("saved_at", F.date_format("saved_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")), out)
    back = read_snapshot_files(spark, out, multiline=False).drop("source_file")
    cols = SNAPSHOT_COLUMNS
    assert rows_key([r.asDict(recursive=True) for r in back.collect()], cols) == rows_key(
        [r.asDict(recursive=True) for r in snaps.collect()], cols)
