"""Assembling channel fetches from landed API responses.

A fetch resolves the channel's uploads playlist, takes the first n ids of the
playlist pages and joins them to the landed video details of the same
request.  Every step is keyed by request_id and bounded by n per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reelflow.sources.responses import compact_columns, video_items
from reelflow.sources.snapshots import saved_object


def resolve_uploads_playlist(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each request's uploads playlist from its latest channel response, or 'channel not found'."""
    latest = responses.groupBy("request_id").agg(
        F.max_by("items", F.struct("fetched_at", "response_id")).alias("items"))
    first = F.get(F.col("items"), 0)
    j = requests.select("request_id", "channel_handle").join(latest, "request_id", "left")
    uploads = first["contentDetails"]["relatedPlaylists"]["uploads"]
    return j.select("request_id", "channel_handle", uploads.alias("uploads_playlist_id"),
                    first["id"].alias("channel_id"),
                    F.when(uploads.isNotNull(), "ok").otherwise("channel not found").alias("status"))


def playlist_first_n(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """The first max_videos playlist entries per request, in page then item order.

    Each page's offset is the item count of the request's earlier pages (a
    window over pages, not items); pages are cut to what is still needed
    before they are exploded.
    """
    w = Window.partitionBy("request_id").orderBy("page_no", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    p = pages.select("request_id", "page_no", "page_id", "items").withColumn(
        "_offset", F.coalesce(F.sum(F.size("items")).over(w), F.lit(0)))
    p = p.join(requests.select("request_id", "max_videos"), "request_id")
    need = F.greatest(F.lit(0), F.col("max_videos") - F.col("_offset")).cast("int")
    p = p.where(need > 0).select("request_id", "_offset", F.slice("items", 1, need).alias("items"))
    e = p.select("request_id", "_offset", F.posexplode("items").alias("ipos", "item"))
    return e.select("request_id", (F.col("_offset") + F.col("ipos")).cast("int").alias("pos"),
                    F.col("item.contentDetails.videoId").alias("video_id"))


def _first_entries(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("video_id").isNotNull()).groupBy("request_id", "video_id").agg(
        F.min("pos").alias("first_pos"))


def _details(video_pages: DataFrame) -> DataFrame:
    """Per request and video id, the first details item by page_no and position."""
    items = video_items(video_pages).where(F.col("item.id").isNotNull())
    return items.groupBy("request_id", F.col("item.id").alias("video_id")).agg(
        F.min_by("item", F.struct("page_no", "pos")).alias("item"))


def matched_details(entries: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Distinct entry ids with a details item of the same request, ranked by first occurrence."""
    j = _first_entries(entries).join(_details(video_pages), ["request_id", "video_id"])
    w = Window.partitionBy("request_id").orderBy("first_pos")
    return j.select("request_id", F.row_number().over(w).cast("int").alias("rank"), "video_id", "item")


def assemble_channel_videos(entries: DataFrame, video_pages: DataFrame) -> DataFrame:
    """The videos actually retrieved per request, in playlist order."""
    m = matched_details(entries, video_pages)
    return m.select("request_id", "rank", "video_id", F.col("item.snippet.title").alias("title"),
                    F.col("item.snippet.publishedAt").alias("published_at"),
                    F.col("item.contentDetails.duration").alias("duration"),
                    F.coalesce(F.col("item.statistics.viewCount"), F.lit("0")).alias("view_count"))


def videos_without_details(entries: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Distinct entry ids per request without a details item in that request's pages."""
    return _first_entries(entries).join(_details(video_pages).select("request_id", "video_id"),
                                        ["request_id", "video_id"], "left_anti").select("request_id", "video_id")


SNAPSHOT_VIDEO = (
    "STRUCT<video_id: STRING, title: STRING, description: STRING, published_at: STRING, duration: STRING, "
    "view_count: STRING, like_count: STRING, comment_count: STRING, thumbnail_url: STRING, tags: ARRAY<STRING>>"
)


def build_snapshots(requests: DataFrame, resolved: DataFrame, matched: DataFrame) -> DataFrame:
    """One snapshot per resolved request: its retrieved videos nested in playlist order.

    Paged requests carry the compact record; legacy ones leave description,
    thumbnail and tags null.  A request with no videos keeps an empty list.
    The nested list is bounded by the request's max_videos.
    """
    ok = requests.join(resolved.where(F.col("status") == "ok").select("request_id"), "request_id", "left_semi")
    shaped = matched.join(requests.select("request_id", "mode"), "request_id").select(
        "request_id", "rank", "mode", *compact_columns("item"))
    legacy = F.col("mode") == "legacy"
    video = F.struct(
        "video_id", "title",
        F.when(legacy, F.lit(None).cast("string")).otherwise(F.col("description")).alias("description"),
        "published_at", "duration", "view_count", "like_count", "comment_count",
        F.when(legacy, F.lit(None).cast("string")).otherwise(F.col("thumbnail_url")).alias("thumbnail_url"),
        F.when(legacy, F.lit(None).cast("array<string>")).otherwise(F.col("tags")).alias("tags"))
    nested = shaped.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", video.alias("v")))).alias("_vs"))
    j = ok.join(nested, "request_id", "left")
    videos = F.coalesce(F.transform("_vs", lambda x: x["v"]), F.array().cast(f"array<{SNAPSHOT_VIDEO}>"))
    return j.select("request_id", "channel_handle", F.col("requested_at").alias("extraction_time"),
                    F.col("max_videos").alias("total_videos_requested"),
                    F.size(videos).cast("bigint").alias("total_videos_retrieved"), videos.alias("videos"))


def fetch_status(resolved: DataFrame, entries: DataFrame) -> DataFrame:
    """The resolved requests with their outcome: ok, 'channel not found' or 'no videos'."""
    listed = entries.select("request_id").distinct().withColumn("_listed", F.lit(True))
    outcome = (F.when(F.col("status") != "ok", "channel not found")
               .when(F.col("_listed").isNull(), "no videos").otherwise("ok"))
    return resolved.join(listed, "request_id", "left").withColumn("status", outcome).drop("_listed")


def snapshot_coverage(requests: DataFrame, pages: DataFrame, video_pages: DataFrame, files: DataFrame) -> DataFrame:
    """Per request: videos requested, listed, retrieved, without details, saved and left out of its saved file.

    The saved file is the request's last readable one; without one its three columns are null.  The
    lists of ids are as long as one request's videos.
    """
    details = video_items(video_pages).select("request_id", F.col("item.id").alias("video_id"), F.lit(True).alias("found"))
    listed = _first_entries(playlist_first_n(requests, pages)).join(details.distinct(), ["request_id", "video_id"], "left")
    counts = listed.groupBy("request_id").agg(F.count(F.lit(1)).alias("listed"),
                                              F.collect_list(F.when(F.col("found"), F.col("video_id"))).alias("retrieved_ids"))
    videos = F.from_json(saved_object(F.col("content")), "videos ARRAY<STRUCT<video_id: STRING>>")
    saved = files.select("request_id", "saved_at", "file_id", videos.alias("file")).where("file is not null").select(
        "request_id", "saved_at", "file_id", F.coalesce("file.videos.video_id", F.array().cast("array<string>")).alias("ids"))
    saved = saved.groupBy("request_id").agg(F.max_by(F.struct("file_id", F.array_distinct(F.array_compact("ids")).alias("ids")),
                                                     F.struct("saved_at", "file_id")).alias("saved"))
    retrieved = F.coalesce("retrieved_ids", F.array().cast("array<string>"))
    n_listed = F.coalesce("listed", F.lit(0))
    has_file = F.col("saved").isNotNull()
    return requests.join(counts, "request_id", "left").join(saved, "request_id", "left").select(
        "request_id", F.col("max_videos").alias("requested"), n_listed.cast("bigint").alias("listed"),
        F.size(retrieved).cast("bigint").alias("retrieved"), (n_listed - F.size(retrieved)).cast("bigint").alias("missing_details"),
        "save_files", F.col("saved.file_id").alias("saved_file_id"),
        F.when(has_file, F.size("saved.ids")).cast("bigint").alias("saved_videos"),
        F.when(has_file, F.size(F.array_except(retrieved, F.col("saved.ids")))).cast("bigint").alias("unsaved_videos"))
