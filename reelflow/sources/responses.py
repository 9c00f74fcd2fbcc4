"""Flattening landed video-detail responses into the three record shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelflow.functions.text import try_cast

COMPACT_DESCRIPTION_CHARS = 500  # the paged service path keeps this many description characters
COMPACT_TAGS = 10                # and this many tags


def video_items(video_pages: DataFrame) -> DataFrame:
    """One row per item of a details page, with page_id, request_id, page_no and 0-based pos."""
    return video_pages.select(
        "page_id", "request_id", "page_no", F.posexplode("items").alias("pos", "item")
    ).withColumn("pos", F.col("pos").cast("int"))


def _text_counter(c: str) -> F.Column:
    return F.coalesce(F.col(f"item.statistics.{c}"), F.lit("0"))


def flatten_items_full(video_pages: DataFrame) -> DataFrame:
    """The 15-field batch-path record: text defaults '', tags [], integer counters."""
    it = video_items(video_pages)

    def txt(path: str) -> F.Column:
        return F.coalesce(F.col(path), F.lit(""))

    def counter(c: str) -> F.Column:
        raw = F.col(f"item.statistics.{c}")
        return F.when(raw.isNull(), F.lit(0).cast("bigint")).otherwise(
            try_cast(F.regexp_extract(raw, r"^([+-]?[0-9]+)\z", 1), "bigint"))

    return it.select(
        "page_id", "pos",
        txt("item.id").alias("video_id"),
        txt("item.snippet.title").alias("title"),
        txt("item.snippet.description").alias("description"),
        txt("item.snippet.publishedAt").alias("published_at"),
        txt("item.contentDetails.duration").alias("duration"),
        txt("item.snippet.thumbnails.high.url").alias("thumbnail_url"),
        txt("item.snippet.channelId").alias("channel_id"),
        txt("item.snippet.channelTitle").alias("channel_title"),
        txt("item.snippet.categoryId").alias("category_id"),
        txt("item.snippet.defaultLanguage").alias("default_language"),
        txt("item.snippet.defaultAudioLanguage").alias("default_audio_language"),
        F.coalesce(F.col("item.snippet.tags"), F.array().cast("array<string>")).alias("tags"),
        counter("viewCount").alias("view_count"),
        counter("likeCount").alias("like_count"),
        counter("commentCount").alias("comment_count"),
    )


def compact_columns(item: str = "item") -> list:
    """The ten compact fields of the paged service path, from a details item column."""
    return [
        F.col(f"{item}.id").alias("video_id"),
        F.col(f"{item}.snippet.title").alias("title"),
        F.coalesce(F.substring(F.col(f"{item}.snippet.description"), 1, COMPACT_DESCRIPTION_CHARS),
                   F.lit("")).alias("description"),
        F.col(f"{item}.snippet.publishedAt").alias("published_at"),
        F.col(f"{item}.contentDetails.duration").alias("duration"),
        F.coalesce(F.col(f"{item}.statistics.viewCount"), F.lit("0")).alias("view_count"),
        F.coalesce(F.col(f"{item}.statistics.likeCount"), F.lit("0")).alias("like_count"),
        F.coalesce(F.col(f"{item}.statistics.commentCount"), F.lit("0")).alias("comment_count"),
        F.coalesce(F.col(f"{item}.snippet.thumbnails.medium.url"), F.lit("")).alias("thumbnail_url"),
        F.coalesce(F.slice(F.col(f"{item}.snippet.tags"), 1, COMPACT_TAGS),
                   F.array().cast("array<string>")).alias("tags"),
    ]


def flatten_items_compact(video_pages: DataFrame) -> DataFrame:
    """The ten-field paged record: text counters ('0' if null), cut description and tags."""
    return video_items(video_pages).select("page_id", "pos", *compact_columns())


def flatten_items_minimal(video_pages: DataFrame) -> DataFrame:
    """The seven-field legacy record: id, title, duration, publication text, text counters."""
    it = video_items(video_pages)
    return it.select(
        "page_id", "pos",
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.contentDetails.duration").alias("duration"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        _text_counter("viewCount").alias("view_count"),
        _text_counter("likeCount").alias("like_count"),
        _text_counter("commentCount").alias("comment_count"),
    )
