"""Landed channel snapshots: expansion to video rows and the archived subset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.schemas import RAW_VIDEO_FIELDS
from reelflow.sources.tables import distinct_rows


SNAPSHOT_COLUMNS = ["snapshot_id", "channel_handle", "extraction_date", "saved_at", "data_source",
                    "total_videos_requested", "total_videos", "total_videos_retrieved", "quota_status", "videos"]


def read_snapshots(snapshots: DataFrame) -> DataFrame:
    """One raw row per element of `videos` of each distinct snapshot.

    Keeps the snapshot id, handle, extraction text and save time, and the 0-based
    list position `pos`.  Null or empty lists give no rows; values are untouched.
    """
    base = distinct_rows(snapshots, "snapshots")
    exploded = base.select(
        "snapshot_id", "channel_handle", "extraction_date", "saved_at",
        F.posexplode("videos").alias("pos", "v"),
    )
    return exploded.select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), "channel_handle",
        "extraction_date", "saved_at", *[F.col(f"v.{f}").alias(f) for f in RAW_VIDEO_FIELDS if f != "tags"],
        F.col("v.tags").alias("tags"),
    )


def videos_count() -> Column:
    """Size of the video list, 0 when null.  Counting one leaf lets Parquet skip the rest."""
    return F.coalesce(F.size(F.col("videos.video_id")), F.lit(0)).cast("bigint")


def with_archive_columns(snapshots: DataFrame) -> DataFrame:
    """Add the lower-cased channel, the UTC save day and the video count."""
    return snapshots.withColumns({
        "channel": F.lower("channel_handle"),
        "save_day": F.to_date("saved_at"),
        "videos_count": videos_count(),
    })


HEADER_COLUMNS = ["snapshot_id", "channel_handle", "extraction_date", "saved_at", "data_source",
                  "total_videos_requested", "total_videos", "total_videos_retrieved", "quota_status"]


def archived_snapshots(snapshots: DataFrame, derived: dict | None = None,
                       keep_videos: bool = False) -> DataFrame:
    """Distinct snapshots that carry an extraction date, with archive columns.

    Snapshots without an extraction date are never archived.  Values derived
    from the video list (`derived`) are computed before copies are dropped, so
    the deduplicating shuffle moves scalars, not lists; the list itself is
    kept only with `keep_videos`.
    """
    base = with_archive_columns(snapshots.where(F.col("extraction_date").isNotNull()))
    cols = [F.col(c) for c in HEADER_COLUMNS + ["channel", "save_day", "videos_count"]]
    cols += [expr.alias(name) for name, expr in (derived or {}).items()]
    if keep_videos:
        cols.append(F.col("videos"))
    return distinct_rows(base.select(*cols), "snapshots")


def read_snapshot_files(spark, path: str, multiline: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """Landed snapshot files in the shape of the snapshots table, with the declared file schema.

    Each file holds one pretty-printed object (`multiline`), or JSON lines.
    A missing path or, with FAILFAST, a malformed file is an error.  Files
    without an id take a hash of their path; the save time falls back to the
    file's own save block, then to its modification time.  The shape names
    the source when the file does not: no requested count means the batch
    path, no retrieved count the legacy path.  Multi-line files are not
    splittable, so land them once and keep the result as Parquet.
    """
    from reelflow.schemas import SNAPSHOT_FILE

    raw = (spark.read.schema(SNAPSHOT_FILE).option("multiLine", multiline).option("mode", mode)
           .json(path))
    meta = raw.metadataColumn("_metadata")
    saved = F.coalesce(F.try_to_timestamp(F.col("saved_at")), F.try_to_timestamp(F.col("_metadata.saved_at")),
                       meta["file_modification_time"])
    source = F.coalesce(F.col("data_source"),
                        F.when(F.col("total_videos_requested").isNull(), "batch")
                        .when(F.col("total_videos_retrieved").isNull(), "legacy").otherwise("paged"))
    out = raw.select(
        F.coalesce(F.col("snapshot_id"), F.xxhash64(meta["file_path"])).alias("snapshot_id"),
        "channel_handle", "extraction_date", saved.alias("saved_at"), source.alias("data_source"),
        "total_videos_requested", F.coalesce(F.col("total_videos"), F.size("videos").cast("bigint")).alias("total_videos"),
        "total_videos_retrieved", "quota_status", "videos", meta["file_path"].alias("source_file"))
    return out.select(*SNAPSHOT_COLUMNS, "source_file")


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def saved_object(content: Column) -> Column:
    """The text of a saved file if it is one complete JSON object, else null.

    Read as the only element of a list and as a member of an object, so that anything missing or following the
    text's own object shows: what closes the one too early doesn't close the other.
    """
    elements = F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<string>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"file":'), content, F.lit(',"end":1}')), "file string, end int", STRICT_JSON)
    return F.when(content.rlike(r"^\s*\{") & (F.size(elements) == 1) & (member["end"] == 1), content)


def snapshot_file_records(files: DataFrame) -> DataFrame:
    """The videos of readable snapshot files as landed records: one JSON object each, in list order."""
    parsed = files.select("file_id", "saved_at", F.from_json(
        saved_object(F.col("content")), "channel_handle STRING, videos ARRAY<STRING>").alias("file"))
    return parsed.select(F.col("file_id").alias("load_id"), F.col("saved_at").alias("landed_at"),
                         F.col("file.channel_handle").alias("channel_handle"),
                         F.posexplode("file.videos").alias("pos", "doc")).where("doc is not null")
