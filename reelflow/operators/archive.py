"""Snapshot archive: per-snapshot statistics, channel summaries, logs and listings.

Per-snapshot statistics fold the bounded `videos` list with higher-order array
functions, so they need no explode and no shuffle.  Per-channel results are
grouped `max_by` aggregates (partial aggregation absorbs a hot channel) or
windows with a row limit, which Spark plans as a per-partition top-k before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.functions.text import SIGNED_INTEGER_PATTERN, clean_handle, signed_integer, try_cast
from reelflow.operators.sequence import global_rank, with_neighbours


HISTORY_DEPTH = 50  # extractions kept per channel in its extraction history
# Payload JSON keeps timestamps to the microsecond (the default format stops at milliseconds).
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# ISO date-time text: date, 'T' or space, HH:MM[:SS[.fraction]], optional Z or offset
ISO_DATETIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def _counter(v: Column) -> Column:
    digits = F.regexp_extract(v, SIGNED_INTEGER_PATTERN, 1)
    return F.coalesce(F.when(v.rlike(SIGNED_INTEGER_PATTERN), try_cast(digits, "bigint")), F.lit(0).cast("bigint"))


def snapshot_statistics_columns(videos: Column) -> dict:
    """Statistics of one snapshot's video list, as column expressions."""
    views = F.transform(videos, lambda v: _counter(v["view_count"]))
    n = F.size(videos).cast("bigint")

    def total(field: str) -> Column:
        return F.aggregate(F.transform(videos, lambda v: _counter(v[field])), F.lit(0).cast("bigint"),
                           lambda acc, x: acc + x)

    total_views = F.aggregate(views, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    # first element with the greatest view count: replace the best only on a strictly greater count
    best = F.aggregate(
        F.arrays_zip(views.alias("views"), F.transform(videos, lambda v: v["title"]).alias("title")),
        F.struct(F.lit(None).cast("bigint").alias("views"), F.lit(None).cast("string").alias("title")),
        lambda acc, x: F.when(acc["views"].isNull() | (x["views"] > acc["views"]),
                              F.struct(x["views"].alias("views"), x["title"].alias("title"))).otherwise(acc),
    )
    published = F.transform(videos, lambda v: F.coalesce(v["published_at"], F.lit("")))
    return {
        "total_videos": n,
        "total_views": total_views,
        "total_likes": total("like_count"),
        "total_comments": total("comment_count"),
        "average_views": (total_views - F.pmod(total_views, n)).cast("decimal(38,0)") / n,
        "most_viewed_video": best["title"],
        "oldest": F.array_min(published),
        "newest": F.array_max(published),
    }


def snapshot_statistics(snapshots: DataFrame) -> DataFrame:
    """Per distinct snapshot with videos: count, counter sums, floored mean views, most-viewed
    title, oldest and newest publication text.

    Statistics are folded from each row's own list before copies are dropped,
    so only the statistics are shuffled.
    """
    rows = snapshots.where(F.size("videos") > 0)
    stats = snapshot_statistics_columns(F.col("videos"))
    stats["average_views"] = F.floor(stats["average_views"]).cast("bigint")
    return rows.select("snapshot_id", *[v.alias(k) for k, v in stats.items()]).dropDuplicates(["snapshot_id"])


def total_views_of(videos: Column) -> Column:
    """Summed view counters of a video list; null for a null or empty list."""
    views = snapshot_statistics_columns(videos)["total_views"]
    return F.when(F.size(videos) > 0, views)


def channel_summary(archived: DataFrame) -> DataFrame:
    """Per channel: extractions and the last saved extraction's id, date, size, views, quota state.

    `archived` carries `total_views` (see `total_views_of`), derived before deduplication.
    """
    rows = archived.select("channel", "snapshot_id", "saved_at", "extraction_date", "videos_count",
                           "total_views", F.col("quota_status.status").alias("quota_state"))
    order = F.struct("saved_at", "snapshot_id")
    agg = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.max_by(F.struct("snapshot_id", "saved_at", "extraction_date", "videos_count", "total_views",
                          "quota_state"), order).alias("l"))
    return _last_extractions(agg)


def _last_extractions(agg: DataFrame) -> DataFrame:
    """Spread each channel's last extraction `l` over columns."""
    return agg.select(
        "channel", "extractions", F.col("l.snapshot_id").alias("last_snapshot_id"),
        F.col("l.saved_at").alias("last_saved_at"), F.col("l.extraction_date").alias("last_extraction_date"),
        F.col("l.videos_count").alias("last_videos_count"), F.col("l.total_views").alias("last_total_views"),
        F.col("l.quota_state").alias("last_quota_status"))


def extraction_log(archived: DataFrame) -> DataFrame:
    """One log entry per archived save: day, counts, the day's running quota usage, status."""
    return archived.select(
        F.col("save_day").alias("log_day"), "snapshot_id", "saved_at", "channel_handle", "extraction_date",
        "videos_count", F.coalesce(F.col("quota_status.daily_usage"), F.lit(0)).cast("bigint").alias("quota_used"),
        F.lit("success").alias("status"))


def archive_stats(archived: DataFrame) -> DataFrame:
    """Per channel: extractions and last save; plus an overall row with channel null."""
    per = archived.groupBy("channel").agg(
        F.count(F.lit(1)).alias("extractions"), F.max("saved_at").alias("last_saved_at"))
    return _with_overall(per)


def _with_overall(per: DataFrame) -> DataFrame:
    overall = per.agg(
        F.sum("extractions").cast("bigint").alias("extractions"), F.max("last_saved_at").alias("last_saved_at"),
        F.count(F.lit(1)).alias("channels"))
    return per.select("channel", "extractions", "last_saved_at", F.lit(None).cast("bigint").alias("channels"),
                      F.lit(None).cast("bigint").alias("files")).unionByName(
        overall.select(F.lit(None).cast("string").alias("channel"), "extractions", "last_saved_at", "channels",
                       F.col("extractions").alias("files")))


def daily_extraction_counts(archived: DataFrame) -> DataFrame:
    """Per save day, the number of distinct channels saved (one daily file each)."""
    return archived.groupBy("save_day").agg(F.countDistinct("channel").alias("files"))


def day_summaries(archived: DataFrame) -> DataFrame:
    """Per save day and channel: extractions and the last one.  Summaries of days add up to those of the archive.

    `archived` carries `total_views`, like that of `channel_summary`.
    """
    last = F.struct("snapshot_id", "saved_at", "extraction_date", "videos_count", "total_views", F.col("quota_status.status").alias("quota_state"))
    return archived.groupBy("save_day", "channel").agg(
        F.count(F.lit(1)).alias("extractions"), F.max_by(last, F.struct("saved_at", "snapshot_id")).alias("l"))


def channel_summary_of_days(days: DataFrame) -> DataFrame:
    """The `channel_summary` of all archived extractions, from `day_summaries`."""
    return _last_extractions(days.groupBy("channel").agg(
        F.sum("extractions").alias("extractions"), F.max_by("l", F.struct("l.saved_at", "l.snapshot_id")).alias("l")))


def archive_stats_of_days(days: DataFrame) -> DataFrame:
    """The `archive_stats` of all archived extractions, from `day_summaries`."""
    return _with_overall(days.groupBy("channel").agg(F.sum("extractions").alias("extractions"), F.max("l.saved_at").alias("last_saved_at")))


def daily_counts_of_days(days: DataFrame) -> DataFrame:
    """The `daily_extraction_counts` of all archived extractions, from `day_summaries`."""
    return days.groupBy("save_day").agg(F.count("channel").alias("files"))


def latest_per(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest saved_at, then snapshot_id."""
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("saved_at", "snapshot_id")).alias("l"))
    return agg.select(*keys, *[F.col(f"l.{c}").alias(c) for c in cols])


def latest_snapshot(snapshots_with_channel: DataFrame) -> DataFrame:
    """The newest snapshot of each lower-cased channel."""
    return latest_per(snapshots_with_channel, ["channel"],
                      ["snapshot_id", "saved_at", "extraction_date", "videos_count"])


def daily_snapshot(archived: DataFrame) -> DataFrame:
    """The last archived snapshot per channel and UTC save day."""
    return latest_per(archived, ["channel", "save_day"],
                      ["snapshot_id", "saved_at", "extraction_date", "videos_count"])


def archive_stamp(extraction_date: Column, now) -> Column:
    """yyyyMMdd_HHmmss of ISO date-time text in its own wall-clock time, else of `now`."""
    def g(i: int) -> Column:
        return F.regexp_extract(extraction_date, ISO_DATETIME_PATTERN, i)

    sec = F.when(g(6) == "", F.lit("00")).otherwise(g(6))
    local = F.try_to_timestamp(F.concat(g(1), g(2), g(3), g(4), g(5), sec), F.lit("yyyyMMddHHmmss"))
    ok = extraction_date.rlike(ISO_DATETIME_PATTERN) & local.isNotNull()
    now_ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return F.when(ok, F.concat(g(1), g(2), g(3), F.lit("_"), g(4), g(5), sec)).otherwise(
        F.date_format(now_ts, "yyyyMMdd_HHmmss"))


def archive_key(handle: Column, extraction_date: Column, now, file_type: str = "data") -> Column:
    """Archive file key: cleaned handle, extraction stamp and file type joined by '_'."""
    return F.concat_ws("_", clean_handle(handle), archive_stamp(extraction_date, now), F.lit(file_type))


def extraction_history(archived: DataFrame, now, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Each channel's last `depth` archived extractions, oldest first."""
    newest_first = Window.partitionBy("channel").orderBy(F.col("saved_at").desc(), F.col("snapshot_id").desc())
    top = archived.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= depth)
    oldest_first = Window.partitionBy("channel").orderBy("saved_at", "snapshot_id")
    return top.select(
        "channel", F.row_number().over(oldest_first).cast("int").alias("seq"), "snapshot_id",
        "extraction_date", "videos_count", archive_key(F.col("channel_handle"), F.col("extraction_date"), now).alias("archive_key"))


def list_extractions(archived: DataFrame, handle: str | None, day) -> DataFrame:
    """Archived extractions of one channel (case-insensitive), or the daily snapshots of one day.

    The channel filter wins when both are given.  Ranked newest first.
    """
    if handle is not None:
        rows = archived.where(F.col("channel") == F.lower(F.lit(handle))).select(
            "snapshot_id", "channel", "saved_at", "extraction_date", "videos_count")
    else:
        rows = daily_snapshot(archived).where(F.col("save_day") == F.lit(day).cast("date")).select(
            "snapshot_id", "channel", "saved_at", "extraction_date", "videos_count")
    ranked = global_rank(rows, [-F.unix_micros("saved_at"), -F.col("snapshot_id")])
    return ranked.select("rank", "snapshot_id", "channel", "saved_at", "extraction_date", "videos_count")


def log_retention(log: DataFrame, now, days: int = 30) -> DataFrame:
    """Log entries of the days whose last write is not before `now - days`."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(days))
    last = log.groupBy("log_day").agg(F.max("saved_at").alias("_last"))
    keep = last.where(F.col("_last") >= cutoff).select("log_day")
    return log.join(F.broadcast(keep), "log_day", "left_semi")


def land_raw_snapshots(distinct_snapshots: DataFrame) -> DataFrame:
    """One raw landing row per snapshot: extraction id, counts, source, quota state, payload."""
    s = distinct_snapshots
    return s.select(
        "snapshot_id",
        F.concat(F.coalesce("channel_handle", F.lit("unknown")), F.lit("_"),
                 F.date_format("saved_at", "yyyyMMdd_HHmmss")).alias("extraction_id"),
        "channel_handle", F.col("saved_at").alias("extraction_time"),
        F.coalesce("total_videos_requested", F.lit(0)).cast("bigint").alias("total_videos_requested"),
        F.coalesce(F.size("videos"), F.lit(0)).cast("bigint").alias("total_videos_retrieved"),
        "data_source", F.col("quota_status.status").alias("quota_state"),
        F.to_json(F.struct(*[F.col(c) for c in s.columns]), JSON_OPTIONS).alias("raw_data"))


def snapshot_archive_rows(archived: DataFrame, now) -> DataFrame:
    """Archive rows: keys, counts and statistics, with the whole snapshot payload kept."""
    stats = snapshot_statistics_columns(F.col("videos"))
    has = F.coalesce(F.size("videos") > 0, F.lit(False))
    return archived.select(
        "snapshot_id", "channel", "save_day",
        archive_key(F.col("channel_handle"), F.col("extraction_date"), now).alias("archive_key"),
        F.lit("data").alias("data_type"), "videos_count",
        F.when(has, stats["total_views"]).alias("total_views"),
        F.when(has, F.floor(stats["average_views"]).cast("bigint")).alias("average_views"),
        F.when(has, stats["most_viewed_video"]).alias("most_viewed_video"),
        F.to_json(F.struct(*[F.col(c) for c in ("snapshot_id", "channel_handle", "extraction_date", "saved_at",
                                                 "data_source", "total_videos_requested", "total_videos",
                                                 "total_videos_retrieved", "quota_status", "videos")]),
                  JSON_OPTIONS).alias("payload"),
    )


def extraction_instant(extraction_date: Column) -> Column:
    """The instant of ISO date-time text, in UTC where it names no zone; null for other text."""
    whole = F.regexp_replace(extraction_date, r"^([^T ]+[T ][0-9]{2}:[0-9]{2})(?!:[0-9]{2}(?:[.Z+-]|\z))", "$1:00")
    return F.when(extraction_date.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(whole))


def compare_extractions(snapshots: DataFrame) -> DataFrame:
    """Each channel extraction against the one before it: new, gone, common and retitled videos, and views gained.

    Extractions without videos or without a valid time take no part.  Every video meets its
    counterpart in a group of its own, so lists of any length are compared in parallel.
    """
    valid = snapshots.withColumn("at", extraction_instant(F.col("extraction_date"))).where(
        F.col("at").isNotNull() & (F.size("videos.video_id") > 0))
    heads = valid.select("snapshot_id", F.lower("channel_handle").alias("channel"), "at").dropDuplicates(["snapshot_id"])
    steps = with_neighbours(heads, "channel", ["at", "snapshot_id"], ["snapshot_id"], -1, "previous_").where(
        "previous_snapshot_id is not null").select("snapshot_id", "channel", "previous_snapshot_id")
    roles = steps.select(F.col("snapshot_id").alias("step"), F.inline(F.array(
        F.struct(F.col("snapshot_id").alias("member"), F.lit(True).alias("current")),
        F.struct(F.col("previous_snapshot_id").alias("member"), F.lit(False).alias("current")))))
    videos = valid.select("snapshot_id", F.posexplode(F.arrays_zip("videos.video_id", "videos.title", "videos.view_count"))
                          ).select("snapshot_id", "pos", "col.*").where("video_id != ''")
    seen = F.struct("title", signed_integer(F.col("view_count")).alias("views"))
    pairs = videos.join(roles, F.col("snapshot_id") == F.col("member")).groupBy("step", "video_id").agg(
        F.max_by(seen, F.when(F.col("current"), F.col("pos"))).alias("now"),
        F.max_by(seen, F.when(~F.col("current"), F.col("pos"))).alias("before"))
    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    counts = pairs.groupBy("step").agg(
        F.count_if(F.col("before").isNull()).alias("new_videos"), F.count_if(F.col("now").isNull()).alias("gone_videos"),
        F.count_if(both).alias("common_videos"),
        F.count_if(both & ~F.col("now.title").eqNullSafe(F.col("before.title"))).alias("retitled_videos"),
        F.sum(F.col("now.views") - F.col("before.views")).alias("views_gained"))
    numbers = ["new_videos", "gone_videos", "common_videos", "retitled_videos", "views_gained"]
    return steps.join(counts, F.col("snapshot_id") == F.col("step"), "left").select(
        "snapshot_id", "channel", "previous_snapshot_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers])
