"""One best-known record per video from everything that was landed about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.functions.durations import with_duration_seconds
from reelflow.functions.text import signed_integer
from reelflow.functions.timestamps import format_instant, published_instant
from reelflow.operators.archive import extraction_instant
from reelflow.sources.feed import feed_records
from reelflow.sources.responses import video_items

TEXTS = ["title", "description", "channel_id", "channel_title", "default_language", "default_audio_language"]
COUNTERS = ["view_count", "like_count", "comment_count"]
FIELDS = ["title", "description", "published_at", "duration_seconds", *COUNTERS, *TEXTS[2:], "tags"]
RAW = ["video_id", "published_at", "duration", "tags", *TEXTS, *COUNTERS]
# At equal times a source beats those before it.
SOURCES = ["staging_feed", "snapshots", "video_pages"]


def _place(source: str, at: Column, row: str) -> Column:
    """When a source saw a video, and where it says so; later and greater places win."""
    return F.struct(at.alias("at"), F.lit(SOURCES.index(source)).alias("source"), F.col(row).alias("row"), F.col("pos").cast("int").alias("pos"))


def observations(feed: DataFrame, snapshots: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Every landed mention of a video, with its raw fields as text and its `place`.

    Copies of a row count once.  Saved lists are expanded before copies are dropped, so whole
    lists aren't shuffled.  Paged snapshots have cut descriptions and tags, which are left out.
    """
    landed = feed_records(feed).select(*RAW, _place("staging_feed", F.col("extracted_at"), "load_id").alias("place"))
    at = F.coalesce(extraction_instant(F.col("extraction_date")), "saved_at")
    listed = snapshots.select("snapshot_id", at.alias("at"), (F.col("data_source") == "paged").alias("cut"),
                              F.posexplode("videos").alias("pos", "v")).dropDuplicates(["snapshot_id", "pos"])
    saved = listed.select(*[F.when(~F.col("cut"), F.col(f"v.{c}")).alias(c) if c in ("description", "tags") else F.col(f"v.{c}").alias(c) for c in RAW],
                          _place("snapshots", F.col("at"), "snapshot_id").alias("place"))
    paths = {"video_id": "id", "duration": "contentDetails.duration", "view_count": "statistics.viewCount",
             "like_count": "statistics.likeCount", "comment_count": "statistics.commentCount", "published_at": "snippet.publishedAt",
             "title": "snippet.title", "description": "snippet.description", "tags": "snippet.tags", "channel_id": "snippet.channelId",
             "channel_title": "snippet.channelTitle", "default_language": "snippet.defaultLanguage",
             "default_audio_language": "snippet.defaultAudioLanguage"}
    times = video_pages.select("page_id", "request_id", "page_no", F.transform("items", lambda i: F.struct(
        F.col("fetched_at").alias("at"), i.alias("said"))).alias("items"))
    fetched = video_items(times).select(*[F.col(f"item.said.{paths[c]}").alias(c) for c in RAW],
                                        _place("video_pages", F.col("item.at"), "page_id").alias("place"))
    return landed.unionByName(saved).unionByName(fetched).where("video_id != ''")


def best_known(mentions: DataFrame) -> DataFrame:
    """One row per video: each field from the latest mention that has a value for it, and where the record comes from.

    Counters must be whole numbers from 0, durations other than 0 seconds and publication times readable; any list is
    a value for `tags`, and anything but '' for other text.  A field that no mention has is null.  Mentions of a video
    are folded before the shuffle, so one that is mentioned very often costs no more than others.
    """
    dated = with_duration_seconds(mentions, "duration", "duration_seconds").withColumn("published", published_instant(F.col("published_at")))
    values = {"published_at": format_instant(F.col("published"), F.lit(None)),
              "duration_seconds": F.nullif("duration_seconds", F.lit(0)), "tags": F.col("tags"),
              **{c: F.when(signed_integer(F.col(c)) >= 0, signed_integer(F.col(c))) for c in COUNTERS},
              **{c: F.nullif(c, F.lit("")) for c in TEXTS}}
    rows = dated.select("video_id", "place", *[values[c].alias(c) for c in FIELDS])
    names = F.array(*[F.lit(s) for s in SOURCES])
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("place"))).alias(c) for c in FIELDS]
    return rows.groupBy("video_id").agg(
        *latest, F.count(F.lit(1)).alias("observations"),
        F.array_sort(F.transform(F.collect_set("place.source"), lambda s: F.get(names, s))).alias("sources"),
        F.min("place.at").alias("first_seen"), F.max("place.at").alias("last_seen"))
