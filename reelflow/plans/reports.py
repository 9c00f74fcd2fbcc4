"""Daily monitoring report over the feed, the channel fetches and the API quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelflow.operators.fetch import fetch_status, playlist_first_n, resolve_uploads_playlist
from reelflow.operators.quality import staging_row_rules
from reelflow.operators.usage import quota_status, quota_usage
from reelflow.sources.feed import parse_feed
from reelflow.sources.tables import distinct_rows


def feed_days(feed: DataFrame) -> DataFrame:
    """Per landing day: records, those that break no staging rule, and the longest landing delay in hours."""
    broken = F.array(*[rule for _, rule in staging_row_rules()])
    delay = (F.unix_micros("landed_at") - F.unix_micros("extracted_at")) / F.lit(3_600_000_000)
    judged = parse_feed(feed).select("load_id", "pos", F.to_date("landed_at").alias("day"), delay.alias("delay"),
                                     (~F.array_contains(broken, True)).alias("valid"))
    return distinct_rows(judged, "staging_feed").groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid_records"),
        (F.count_if("valid") * 100.0 / F.count(F.lit(1))).cast("double").alias("valid_percentage"),
        F.max("delay").alias("max_delay_hours"))


def fetch_days(requests: DataFrame, responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Per day: channel fetches, those that failed, and the percentage of the others."""
    outcome = fetch_status(resolve_uploads_playlist(requests, responses), playlist_first_n(requests, pages))
    dated = requests.select("request_id", F.to_date("requested_at").alias("day")).join(
        outcome.select("request_id", (F.col("status") == "ok").alias("ok")), "request_id")
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(~F.col("ok")).alias("failed_fetches"),
        (F.count_if("ok") * 100.0 / F.count(F.lit(1))).cast("double").alias("success_percentage"))


def quota_days(request_log: DataFrame) -> DataFrame:
    """Per day: quota units of all accounts, and the accounts that reached their limit."""
    status = quota_status(quota_usage(distinct_rows(request_log, "request_log")))
    return status.groupBy("day").agg(F.sum("usage").alias("quota_units"),
                                     F.count_if(F.col("status") == "LIMIT_REACHED").alias("exhausted_accounts"))


def daily_operations_report(feed: DataFrame, requests: DataFrame, responses: DataFrame, pages: DataFrame,
                            request_log: DataFrame) -> DataFrame:
    """One row per day with a landed record, a fetch or a logged call.

    Counts are 0, and percentages and the delay null, where the day has nothing to measure.
    """
    days = (feed_days(feed).join(fetch_days(requests, responses, pages), "day", "full")
            .join(quota_days(request_log), "day", "full"))
    counts = ["records", "valid_records", "fetches", "failed_fetches", "quota_units", "exhausted_accounts"]
    return days.withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts}).select(
        "day", "records", "valid_records", "valid_percentage", "max_delay_hours", "fetches", "failed_fetches",
        "success_percentage", "quota_units", "exhausted_accounts")
