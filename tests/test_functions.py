"""Scalar column functions on small rows built here, odd values included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reelflow.functions import content_type, duration_seconds, normalize_published_at
from reelflow.functions.text import clean_handle, counter_or_default, strip_unicode
from reelflow.operators.archive import archive_key
from reelflow.operators.standardize import standardize_videos
from reelflow.sources.feed import feed_records

DURATIONS = [
    ("PT45S", 45), ("PT1M30S", 90), ("PT2M", 120), ("PT3M33S", 213), ("PT1H", 3600), ("PT1H2M10S", 3730),
    ("invalid", 0), ("", 0), ("PT", 0), ("123", 0), (None, 0), ("P1DT2H", 93600), ("P1W", 604800),
    ("P0D", 0), ("PT1.9S", 1), ("-PT5S", -5), ("P1Y2M", 0), ("P1DT", 0), ("P", 0), ("+PT10S", 10),
    ("PT0.5M", 30), ("pt5s", 0),
]


def test_duration_seconds(spark):
    df = spark.createDataFrame(DURATIONS, "d STRING, expected BIGINT")
    got = df.select("expected", duration_seconds(F.col("d")).alias("s")).collect()
    assert [(r["s"]) for r in got] == [e for _, e in DURATIONS]


PUBLISHED = [
    ("2023-01-01T12:00:00+00:00", "2023-01-01T12:00:00Z"),
    ("2023-01-01T14:00:00+02:00", "2023-01-01T12:00:00Z"),
    ("2023-01-01T12:00:00Z", "2023-01-01T12:00:00Z"),
    ("2023-01-01T12:00:00.5Z", "2023-01-01T12:00:00.500000Z"),
    ("2023-01-01T12:00:00.000000Z", "2023-01-01T12:00:00Z"),
    ("2025-09-15T22:35:06.092709-05:00", "2025-09-16T03:35:06.092709Z"),
    ("2023-01-01T12:00:00", "2023-01-01T12:00:00Z"),
    ("2023-01-01 12:00", "2023-01-01T12:00:00Z"),
    ("2025-07-22", "2025-07-22T00:00:00Z"),
    ("2023-02-30", "2023-02-30"),
    ("2023-01-01T25:00:00Z", "2023-01-01T25:00:00Z"),
    ("invalid", "invalid"), ("", ""), ("unknown", "unknown"), (None, None),
]


def test_normalize_published_at(spark):
    df = spark.createDataFrame(PUBLISHED, "p STRING, expected STRING")
    once = normalize_published_at(F.col("p"))
    got = df.select("expected", once.alias("n"), normalize_published_at(once).alias("twice")).collect()
    for (raw, expected), row in zip(PUBLISHED, got):
        assert row["n"] == expected, raw
        assert row["twice"] == row["n"], raw


CLASSES = [
    ("Plain", 45, "short"), ("Plain", 300, "standard"), ("Plain", 1500, "longform"),
    ("Live now", 600, "live_or_premiere"), ("The premiere", 600, "live_or_premiere"),
    ("Plain", 59, "short"), ("Plain", 60, "standard"), ("Plain", 1199, "standard"), ("Plain", 1200, "longform"),
    ("Delivered", 600, "live_or_premiere"), ("Long one #shorts", 3000, "short"), ("Plain", 0, "short"),
    (None, None, "short"), ("  LIVE\t", 900, "live_or_premiere"),
]


def test_content_type(spark):
    df = spark.createDataFrame(CLASSES, "t STRING, s BIGINT, expected STRING")
    got = [r["c"] for r in df.select(content_type(F.col("t"), F.col("s")).alias("c")).collect()]
    assert got == [c for _, _, c in CLASSES]


def test_strip_and_counters(spark):
    rows = [("\t Title 　", "12", "Title"), ("x", " 7 ", "x"), ("y", "", "y"), ("z", None, "z"),
            ("w", "12abc", "w"), ("v", "-3", "v")]
    df = spark.createDataFrame(rows, "t STRING, c STRING, expected STRING")
    got = df.select(strip_unicode(F.col("t")).alias("t"), counter_or_default(F.col("c")).alias("c")).collect()
    assert [r["t"] for r in got] == [e for _, _, e in rows]
    assert [r["c"] for r in got] == [12, 7, 0, 0, None, -3]


def test_archive_key(spark):
    rows = [("Léa.Vlogs", "2025-10-02T00:55:53.1"), ("Bob_Smith-1", "2025-10-02T00:55:53Z"),
            ("ÑuTu", None), ("x y", "not-a-date"), ("q", "2025-13-40T00:00:00")]
    df = spark.createDataFrame(rows, "h STRING, d STRING")
    got = [r["k"] for r in df.select(archive_key(F.col("h"), F.col("d"), "2026-01-01 00:00:00").alias("k")).collect()]
    assert got == ["léavlogs_20251002_005553_data", "bob_smith-1_20251002_005553_data",
                   "ñutu_20260101_000000_data", "xy_20260101_000000_data", "q_20260101_000000_data"]
    assert [r["c"] for r in df.select(clean_handle(F.col("h")).alias("c")).collect()][0] == "léavlogs"


def _feed(spark, docs):
    """Landed rows around the given documents (one made-up file)."""
    rows = [(1, i, "chan", "2025-09-01 00:00:00", "2025-09-01 01:00:00", d if isinstance(d, str) else json.dumps(d))
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "load_id BIGINT, pos INT, channel_handle STRING, extracted_at STRING, "
                                       "landed_at STRING, doc STRING").select(
        "load_id", "pos", "channel_handle", F.to_timestamp("extracted_at").alias("extracted_at"),
        F.to_timestamp("landed_at").alias("landed_at"), "doc")


def test_standardize_defaults(spark):
    # made-up landed records, some with missing, null, padded or non-numeric fields
    docs = [
        {"video_id": "a", "title": "  Padded \t", "view_count": "12", "like_count": 5, "duration": "PT20M"},
        {"video_id": "b"},
        {"video_id": "c", "title": None, "view_count": None, "tags": None, "category_id": 24},
        {"video_id": "d", "title": "ok", "view_count": "lots", "comment_count": "", "etag": "x"},
        "{\"video_id\": \"e\", \"title\": \"caf\\u00e9 #Shorts\"}",
    ]
    out = {r["video_id"]: r for r in standardize_videos(feed_records(_feed(spark, docs))).collect()}
    assert out["a"]["title"] == "Padded" and out["a"]["view_count"] == 12 and out["a"]["like_count"] == 5
    assert out["a"]["duration_seconds"] == 1200 and out["a"]["content_type"] == "longform"
    assert out["b"]["title"] == "" and out["b"]["view_count"] == 0 and out["b"]["tags"] == []
    assert out["b"]["published_at"] == "" and out["b"]["content_type"] == "short"
    assert out["c"]["category_id"] == "24" and out["c"]["tags"] == [] and out["c"]["view_count"] == 0
    assert out["d"]["view_count"] is None and out["d"]["comment_count"] == 0
    assert out["e"]["title"] == "café #Shorts" and out["e"]["content_type"] == "short"


@pytest.mark.parametrize("doc", ["not json", "[]", "{}"])
def test_standardize_junk_docs(spark, doc):
    rows = standardize_videos(feed_records(_feed(spark, [doc]))).collect()
    assert len(rows) == 1 and rows[0]["video_id"] is None and rows[0]["view_count"] == 0
