"""Standardizing raw records into typed core rows (batch and service paths)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelflow.functions import (
    content_type, counter_or_default, signed_integer, strip_unicode, with_duration_seconds,
    with_normalized_published_at,
)
from reelflow.schemas import STANDARD_COLUMNS



def _empty_tags() -> F.Column:
    return F.array().cast("array<string>")


def standardize(raw: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Raw records (text fields, tags array) to the 16 core columns, keeping `keep` in front.

    Trims the title, normalizes the publication time, parses the duration,
    casts the counters, defaults text to '' and tags to [], and classifies.
    No filtering and no deduplication: one output row per input row.  Values
    used twice (trimmed title, seconds, parsed instant) are materialized in an
    earlier projection so that each is computed once per row.
    """
    def txt(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(""))

    staged = raw.select(
        *[F.col(k) for k in keep], "video_id", strip_unicode(txt("title")).alias("title"),
        txt("description").alias("description"), txt("published_at").alias("_published_raw"),
        F.col("duration"),
        *[counter_or_default(F.col(c)).alias(c) for c in ("view_count", "like_count", "comment_count")],
        *[txt(c).alias(c) for c in ("thumbnail_url", "channel_id", "channel_title")],
        F.coalesce(F.col("tags"), _empty_tags()).alias("tags"),
        *[txt(c).alias(c) for c in ("category_id", "default_language", "default_audio_language")],
    )
    staged = with_duration_seconds(staged, "duration", "duration_seconds")
    staged = with_normalized_published_at(staged, "_published_raw", "published_at")
    staged = staged.withColumn("content_type", content_type(F.col("title"), F.col("duration_seconds"), trimmed=True))
    return staged.select(*[F.col(k) for k in keep], *STANDARD_COLUMNS)


def standardize_videos(records: DataFrame) -> DataFrame:
    """Parsed feed records to typed core records keyed by load_id and pos."""
    return standardize(records, keep=["load_id", "pos"])


def project_service_rows(snapshot_rows: DataFrame, keep_saved_at: bool = False) -> DataFrame:
    """Snapshot video rows to service-path core rows.

    Adds the snapshot's handle, casts counters (null is 0, non-integer text null),
    keeps the raw duration, defaults description and thumbnail to '' and tags to [].
    Nothing is trimmed, re-cased or classified.  With `keep_saved_at` the
    snapshot's save time is kept, for ordering rows across snapshots.
    """
    def counter(c: str) -> F.Column:
        return F.when(F.col(c).isNull(), F.lit(0).cast("bigint")).otherwise(signed_integer(F.col(c)))

    return snapshot_rows.select(
        "snapshot_id", "pos", "video_id", "channel_handle", "title", "published_at", "duration",
        counter("view_count").alias("view_count"),
        counter("like_count").alias("like_count"),
        counter("comment_count").alias("comment_count"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("thumbnail_url", F.lit("")).alias("thumbnail_url"),
        F.coalesce("tags", _empty_tags()).alias("tags"),
        *([F.col("saved_at")] if keep_saved_at else []),
    )
