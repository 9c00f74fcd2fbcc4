"""Channel and video analytics over the current-state table and the record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reelflow.functions.text import signed_integer, strip_unicode
from reelflow.operators.sequence import with_neighbours

SKETCH_BITS = 14  # log2 of the sketch buckets: 0.8% standard error, near exact for small groups


def channel_content_mix(core: DataFrame) -> DataFrame:
    """Per channel id and content type: videos, total and largest view count."""
    return core.groupBy("channel_id", "content_type").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("view_count").cast("bigint").alias("total_views"),
        F.max("view_count").alias("max_views"))


def recent_videos(core: DataFrame, n: int = 10) -> DataFrame:
    """Each channel's n most recently created core rows (by created_at, then video_id)."""
    w = Window.partitionBy("channel_handle").orderBy(F.col("created_at").desc(), F.col("video_id").asc())
    rows = core.where(F.col("channel_handle").isNotNull()).withColumn("rank", F.row_number().over(w))
    return rows.where(F.col("rank") <= n).select(
        "channel_handle", F.col("rank").cast("int").alias("rank"), "video_id", "title", "created_at")


def view_growth_daily(standardized_feed: DataFrame) -> DataFrame:
    """Each video's view count on each observed UTC day and its change from the previous one."""
    recs = standardized_feed.where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    # the day's last record per video, aggregated map-side: the window below holds one row per day
    last = recs.groupBy("video_id", F.to_date("extracted_at").alias("day")).agg(
        F.max_by("view_count", F.struct("extracted_at", "load_id", "pos")).alias("view_count"))
    wd = Window.partitionBy("video_id").orderBy("day")
    return last.select("video_id", "day", "view_count",
                       (F.col("view_count") - F.lag("view_count").over(wd)).alias("views_delta"))


def approx_distinct_videos(feed_ids: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct video ids per lower-cased channel and UTC extraction day.

    A sketch per group merges map-side, so neither copies nor a hot channel need a
    shuffle of ids.  It starts as a list of hashes and grows with its group.
    """
    ids = feed_ids.where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    return ids.groupBy(F.lower("channel_handle").alias("channel"), F.to_date("extracted_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("video_id", F.lit(sketch_bits))).cast("double").alias("approx_videos"))


def channel_growth_weekly(feed: DataFrame) -> DataFrame:
    """Growth in views and likes per lower-cased channel and UTC week, summed over its videos.

    A video grows from its last valid counter before the week, or else its first one in the week, to
    its last one in the week.  Only non-negative integers are valid; a video without any that week
    adds 0.  Copies of a record change nothing.  The window holds one row per video and week.
    """
    at = F.struct("extracted_at", "load_id", "pos")
    counters = {"view": "view_count", "like": "like_count"}
    recs = feed.where("video_id != ''").select(
        F.lower("channel_handle").alias("channel"), F.to_date(F.date_trunc("week", "extracted_at")).alias("week_start"),
        "video_id", at.alias("at"), *[signed_integer(F.col(c)).alias(n) for n, c in counters.items()])
    weekly = recs.groupBy("channel", "week_start", "video_id").agg(
        *[pick(n, F.when(F.col(n) >= 0, F.col("at"))).alias(f"{name}_{n}")
          for n in counters for name, pick in (("first", F.min_by), ("last", F.max_by))])
    earlier = Window.partitionBy("channel", "video_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    grown = weekly.select("channel", "week_start", *[
        (F.col(f"last_{n}") - F.coalesce(F.last(f"last_{n}", ignorenulls=True).over(earlier), f"first_{n}")).alias(n)
        for n in counters])
    return grown.groupBy("channel", "week_start").agg(
        F.count(F.lit(1)).alias("videos"), *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(f"{n}_growth") for n in counters])


def titled_views(feed: DataFrame) -> DataFrame:
    """Feed records that have a video id, a title and a valid view count: their place in time, trimmed title and views."""
    return feed.select("video_id", "extracted_at", "load_id", "pos", strip_unicode(F.col("title")).alias("title"),
                       signed_integer(F.col("view_count")).alias("views")).where("video_id != '' and title != '' and views >= 0")


def title_performance(records: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Views that each video gained, in all and per day, in every period under one title.

    `records` come from `titled_views` and are read more than once.  A period ends when the next
    begins, the last one with the video's last record; a title that comes back starts a new period.
    Copies of a record change nothing.  Videos with very many records are compared by a global row
    index; the window that numbers the periods holds a row for each change of title only.
    """
    order = ["extracted_at", "load_id", "pos"]
    before = with_neighbours(records, "video_id", order, ["title"], -1, "prev_", hot_key_rows)
    starts = before.where(~F.col("title").eqNullSafe(F.col("prev_title")))
    ends = records.groupBy("video_id").agg(F.max_by(F.struct("extracted_at", "views"), F.struct(*order)).alias("final"))
    w = Window.partitionBy("video_id").orderBy(*order)
    days = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(86_400_000_000.0)
    return (starts.withColumns({"period": F.row_number().over(w), "next": F.lead(F.struct("extracted_at", "views")).over(w)})
            .join(ends, "video_id").withColumn("end", F.coalesce("next", "final"))
            .select("video_id", "period", "title", F.col("extracted_at").alias("started_at"), F.col("end.extracted_at").alias("ended_at"),
                    (F.col("end.views") - F.col("views")).alias("views_gained"))
            .withColumn("views_per_day", F.when(days > 0, F.col("views_gained") / days)))
