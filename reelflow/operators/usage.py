"""API quota accounting over a request log of (account, ts, endpoint, requests)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.operators.sequence import running_totals

# Units per request by endpoint name (exact match); every other name costs the default.
ENDPOINT_COSTS = {"search": 100}
DEFAULT_ENDPOINT_COST = 1
DAILY_LIMIT = 10_000         # units per account and UTC day
FETCH_MIN_UNITS = 3          # a channel fetch needs this many units whatever its size
MAX_VIDEOS_PER_FETCH = 50    # videos one fetch returns at most
VIDEOS_PER_PAGE = 50         # items per playlist or details page


def endpoint_cost(endpoint: Column) -> Column:
    expr = None
    for name, cost in ENDPOINT_COSTS.items():
        expr = (F.when(endpoint == name, F.lit(cost)) if expr is None else expr.when(endpoint == name, F.lit(cost)))
    return expr.otherwise(F.lit(DEFAULT_ENDPOINT_COST)) if expr is not None else F.lit(DEFAULT_ENDPOINT_COST)


def request_units(distinct_log: DataFrame) -> DataFrame:
    """Units of each logged call: cost times requests, null requests giving 0."""
    return distinct_log.select(
        "call_id", "account", "ts", F.to_date("ts").alias("day"),
        (endpoint_cost(F.col("endpoint")) * F.coalesce(F.col("requests"), F.lit(0))).cast("bigint").alias("units"))


def quota_usage(distinct_log: DataFrame) -> DataFrame:
    """Units per account and UTC day, with the account's running lifetime total."""
    daily = request_units(distinct_log).groupBy("account", "day").agg(F.sum("units").cast("bigint").alias("units"))
    w = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_units", F.sum("units").over(w).cast("bigint"))


def quota_status(usage: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Daily usage, limit, remaining (may be negative), percent used and OK or LIMIT_REACHED."""
    lim = F.lit(limit).cast("bigint")
    remaining = lim - F.col("units")
    return usage.select(
        "account", "day", F.col("units").alias("usage"), lim.alias("daily_limit"), remaining.alias("remaining"),
        F.round(F.col("units") / lim * 100, 2).alias("percentage_used"),
        F.when(remaining > 0, "OK").otherwise("LIMIT_REACHED").alias("status"))


def quota_headroom(status: DataFrame) -> DataFrame:
    """Whether a fetch fits in the day's quota and how many videos it could fetch."""
    rem = F.col("remaining")
    return status.select(
        "account", "day", "remaining",
        (F.col("usage") + FETCH_MIN_UNITS <= F.col("daily_limit")).alias("can_fetch"),
        F.when(rem < FETCH_MIN_UNITS, F.lit(0).cast("bigint"))
         .otherwise(F.least(F.lit(MAX_VIDEOS_PER_FETCH).cast("bigint"), rem - FETCH_MIN_UNITS)).alias("max_videos"))


def fetch_pages(max_videos: Column) -> Column:
    """Pages of a fetch: max_videos divided by the page size, rounded up."""
    return ((max_videos + (VIDEOS_PER_PAGE - 1)) / VIDEOS_PER_PAGE).cast("bigint")


def fetch_cost(max_videos: Column) -> Column:
    """Units of a channel fetch: one channel call plus a playlist and a details call per page."""
    return F.lit(1) + F.lit(2) * fetch_pages(max_videos)


def fetch_cost_estimate(requests: DataFrame, status: DataFrame, account: str) -> DataFrame:
    """Cost and call breakdown of each planned fetch, and whether it fits the day's remainder."""
    st = status.where(F.col("account") == account).select(F.col("day").alias("_day"), "remaining")
    r = requests.select("request_id", "max_videos", F.to_date("requested_at").alias("_day"))
    j = r.join(st, "_day", "left")
    pages = fetch_pages(F.col("max_videos"))
    cost = fetch_cost(F.col("max_videos")).cast("bigint")
    remaining = F.coalesce(F.col("remaining"), F.lit(DAILY_LIMIT).cast("bigint"))
    return j.select("request_id", "max_videos", F.lit(1).cast("bigint").alias("channel_calls"),
                    pages.alias("playlist_calls"), pages.alias("video_calls"), cost.alias("cost"),
                    remaining.alias("remaining"), (cost <= remaining).alias("fits"))


def quota_admission_replay(requests: DataFrame, distinct_log: DataFrame, account: str,
                           limit: int = DAILY_LIMIT) -> DataFrame:
    """Replay each day's fetch requests in time order against the quota gate.

    usage_before is the day's logged units before the request plus the costs of
    the day's earlier admitted requests; a request is admitted while 3 units
    remain.  Logged usage and earlier costs only grow through a day, so the
    admitted requests are a prefix of the day and `logged + all earlier costs`
    decides admission; running totals replace the sequential gate, and after the
    prefix the admitted costs stay those of the whole day.  The log is pre-aggregated
    per timestamp first, and a busy day is spread over many tasks.
    """
    log = request_units(distinct_log.where(F.col("account") == account)).groupBy("day", "ts").agg(
        F.sum("units").alias("units"))
    reqs = requests.select("request_id", F.to_date("requested_at").alias("day"), F.col("requested_at").alias("ts"),
                           fetch_cost(F.col("max_videos")).cast("bigint").alias("cost"))
    events = reqs.select("day", "ts", F.lit(0).alias("_kind"), "request_id", "cost",
                         F.lit(0).cast("bigint").alias("units")).unionByName(
        log.select("day", "ts", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("request_id"),
                   F.lit(0).cast("bigint").alias("cost"), F.col("units").cast("bigint")))
    # at equal times requests sort before log rows, so only strictly earlier calls count
    ev = running_totals(events, "day", ["ts", "_kind", "request_id"], ["units", "cost"], "_total_").where("_kind = 0")
    earlier = F.col("_total_cost") - F.coalesce("cost", F.lit(0))
    ev = ev.withColumn("admitted", F.col("_total_units") + earlier + FETCH_MIN_UNITS <= limit)
    days = ev.where("admitted").groupBy(F.col("day").alias("_day")).agg(F.sum("cost").alias("_admitted_costs"))
    ev = ev.join(days, F.col("day").eqNullSafe(F.col("_day")), "left")
    before = F.col("_total_units") + F.when(F.col("admitted"), earlier).otherwise(F.coalesce("_admitted_costs", F.lit(0)))
    return ev.select("request_id", before.cast("bigint").alias("usage_before"), "cost", "admitted")
