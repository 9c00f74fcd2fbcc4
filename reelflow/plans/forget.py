"""Remove everything that is stored about one channel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, functions as F

from reelflow.sources.sinks import read_back

REPORT_SCHEMA = "table_name STRING, removed BIGINT, kept BIGINT"
# How the rows of each table are tied to a channel: by its handle, by a request for it, or by its id.
TIES = {
    "staging_feed": ["handle"],
    "snapshots": ["handle"],
    "fetch_requests": ["handle"],
    "channel_responses": ["handle", "request_id"],
    "playlist_pages": ["request_id"],
    "video_pages": ["request_id"],
    "snapshot_files": ["request_id"],
    "core_videos": ["handle", "channel_id"],
    "video_history": ["handle", "channel_id"],
}


def forget_channel(table: Callable[[str], DataFrame], handle: str, out_dir: str) -> DataFrame:
    """Write every table to `out_dir` without the rows about a channel; return how many rows each lost and kept.

    `table` reads a table by name.  Handles match whatever their case.  What was fetched for the channel goes with its
    requests, and merged videos also by the channel ids that its responses name.  All other rows stay as they are,
    repeated ones included.  Rows are counted while they are written.
    """
    mine = F.coalesce(F.lower("channel_handle") == F.lower(F.lit(handle)), F.lit(False))
    requests = table("fetch_requests").where(mine).select("request_id").dropna().distinct()
    responses = table("channel_responses").join(requests.withColumn("asked", F.lit(True)), "request_id", "left").where(mine | F.col("asked"))
    ids = {"request_id": requests,
           "channel_id": responses.select(F.explode("items.id").alias("channel_id")).where("channel_id != ''").distinct()}

    report = []
    for name, ties in TIES.items():
        rows = table(name)
        columns, gone = rows.columns, F.lit(False)
        for tie in ties:
            if tie == "handle":
                gone = gone | mine
            else:
                rows = rows.join(ids[tie].withColumn(f"_{tie}", F.lit(True)), tie, "left")
                gone = gone | F.col(f"_{tie}").isNotNull()
        counted = Observation(f"forget {name}")
        (rows.select(*columns, gone.alias("_gone"))
         .observe(counted, F.count_if("_gone").alias("removed"), F.count_if(~F.col("_gone")).alias("kept"))
         .where("not _gone").drop("_gone").write.parquet(f"{out_dir}/{name}.parquet"))
        report.append((name, counted.get["removed"], counted.get["kept"]))
    written = table("fetch_requests").sparkSession.createDataFrame(report, REPORT_SCHEMA).coalesce(1)
    written.write.parquet(f"{out_dir}/report")
    return read_back(written, f"{out_dir}/report")
