"""Keyed merges: staging patch, type-1 upsert, whole-row replace and the type-2 merge.

Parquet has no MERGE, so each merge returns the next state of its table; jobs
write it to a new location.  Every merge also labels rows with an `_action`
('insert', 'update', 'close', 'keep'), from which merge counts are derived in
the same pass that writes the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.schemas import (
    CORE_COLUMNS, HISTORY_COLUMNS, RAW_TEXT_FIELDS, STANDARD_COLUMNS, STAGING_COLUMNS,
    TRACKED_FIELDS,
)
from reelflow.operators.standardize import standardize
from reelflow.sources.feed import parse_feed

PATCHED_FIELDS = [c for c in RAW_TEXT_FIELDS if c != "video_id"] + ["tags"]


def patch_staging(feed: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Patch landed records into staging by video_id, in landing order.

    Records apply in order of landed_at, load_id, pos.  A field present in a
    record overwrites the stored value, even with null; an absent field keeps
    it.  Records without a video_id all patch the one null-key row.  The
    handle and `_ingested_at` come from the key's last applied record.  Exact
    copies of a record apply identically, so no deduplication is needed.  The
    fold is a grouped `max_by` per field, ordered by the landing position of
    the records holding that field, so it aggregates map-side before the
    shuffle on video_id.  A `prior` staging table is applied first.
    """
    recs = parse_feed(feed, with_presence=True)
    order = F.struct(F.lit(1).alias("batch"), "landed_at", "load_id", "pos")
    cols = [F.col("video_id"), order.alias("_order")]
    for f in PATCHED_FIELDS:
        cols.append(F.when(F.array_contains("_keys", f), F.lit(True)).alias(f"_has_{f}"))
        cols.append(F.col(f))
    cols += [F.col("channel_handle"), F.col("landed_at").alias("_ingested_at")]
    patches = recs.select(*cols)
    if prior is not None:
        pcols = [F.col("video_id"),
                 F.struct(F.lit(0).alias("batch"), F.col("_ingested_at").alias("landed_at"),
                          F.lit(None).cast("bigint").alias("load_id"),
                          F.lit(None).cast("int").alias("pos")).alias("_order")]
        for f in PATCHED_FIELDS:
            pcols += [F.lit(True).alias(f"_has_{f}"), F.col(f)]
        pcols += [F.col("channel_handle"), F.col("_ingested_at")]
        patches = prior.select(*pcols).unionByName(patches)
    aggs = [F.max_by(F.col(f), F.when(F.col(f"_has_{f}"), F.col("_order"))).alias(f) for f in PATCHED_FIELDS]
    aggs += [F.max_by("channel_handle", "_order").alias("channel_handle"),
             F.max_by("_ingested_at", "_order").alias("_ingested_at")]
    return patches.groupBy("video_id").agg(*aggs).select(*STAGING_COLUMNS)


def upsert_staging(feed: DataFrame) -> DataFrame:
    """The staging table built from an empty one by patching every landed record."""
    return patch_staging(feed)


def staging_batch(staging: DataFrame) -> DataFrame:
    """Standardize staging rows (their text read like a landed record), keeping the handle."""
    return standardize(staging, keep=["channel_handle"])


def _ts(now) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


# Batch key sets up to this many rows may be broadcast to flag a large table (~50 bytes a key).
MAX_BROADCAST_KEYS = 2_000_000


def flag_batch_keys(table: DataFrame, batch: DataFrame, broadcast_keys: bool = False) -> DataFrame:
    """`table` with `_hit` true on rows whose video_id (null-safe) is a batch key.

    The batch's key set is the small side of a left join.  With
    `broadcast_keys` (for callers that counted the batch against
    MAX_BROADCAST_KEYS) it is broadcast and the large table is not shuffled;
    otherwise AQE decides at runtime between broadcast and sort-merge join.
    """
    keys = batch.select(F.col("video_id").alias("_key"), F.lit(True).alias("_hit"))
    if broadcast_keys:
        keys = F.broadcast(keys)
    return table.join(keys, table["video_id"].eqNullSafe(keys["_key"]), "left").drop("_key")


def upsert_core_labeled(core: DataFrame, batch: DataFrame, now, broadcast_keys: bool = False) -> DataFrame:
    """Type-1 merge of a keyed standardized batch into core, rows labeled by `_action`.

    Batch keys overwrite the 16 standardized columns and the handle; created_at
    is kept for a matched key and is `now` for a new one; updated_at is `now`.
    Other core rows stay as they are.  A null video_id is a key like any other.
    Only batch-sized data is joined: core rows are flagged against the batch
    keys, and the matched rows' created_at is looked up for the batch.
    """
    now = _ts(now)
    flagged = flag_batch_keys(core, batch, broadcast_keys)
    kept = flagged.where(F.col("_hit").isNull()).select(*CORE_COLUMNS, F.lit("keep").alias("_action"))
    prior = flagged.where(F.col("_hit")).select(F.col("video_id").alias("_prior_id"),
                                               F.col("created_at").alias("_prior_created"),
                                               F.lit(True).alias("_matched"))
    b = batch.join(prior, batch["video_id"].eqNullSafe(prior["_prior_id"]), "left")
    matched = F.col("_matched").isNotNull()
    merged = b.select(
        *[F.col(x) for x in CORE_COLUMNS if x not in ("created_at", "updated_at")],
        F.when(matched, F.col("_prior_created")).otherwise(now).alias("created_at"), now.alias("updated_at"),
        F.when(matched, "update").otherwise("insert").alias("_action"))
    return kept.unionByName(merged)


def upsert_core(core: DataFrame, batch: DataFrame, now, broadcast_keys: bool = False) -> DataFrame:
    """The next core table after a type-1 merge of `batch`."""
    return upsert_core_labeled(core, batch, now, broadcast_keys).drop("_action")


def scd2_merge_labeled(history: DataFrame, batch: DataFrame, now,
                       tracked: list[str] | None = None, broadcast_keys: bool = False) -> DataFrame:
    """Type-2 merge of a keyed batch into history, rows labeled by `_action`.

    A key's current version is its open row (null valid_to) with the greatest
    valid_from.  A batch key without one opens a version ('insert'); one whose
    tracked fields differ, null-safe, closes the current version at `now`
    ('close') and opens a new one ('update'); otherwise nothing changes.
    Closed rows and the open rows of untouched keys never move: only the
    batch and its keys' open rows are shuffled by key.
    """
    now = _ts(now)
    tracked = tracked or TRACKED_FIELDS
    closed = history.where(F.col("valid_to").isNotNull()).withColumn("_action", F.lit("keep"))
    flagged = flag_batch_keys(history.where(F.col("valid_to").isNull()), batch, broadcast_keys)
    untouched = flagged.where(F.col("_hit").isNull()).select(*HISTORY_COLUMNS, F.lit("keep").alias("_action"))
    open_rows = flagged.where(F.col("_hit")).select(*HISTORY_COLUMNS).withColumn("_kind", F.lit(0))
    new_rows = batch.select(
        *[F.col(x) if x in batch.columns else F.lit(None).cast(history.schema[x].dataType).alias(x)
          for x in HISTORY_COLUMNS if x not in ("valid_from", "valid_to", "created_at", "updated_at")],
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(1).alias("_kind"),
    )
    u = open_rows.select(*HISTORY_COLUMNS, "_kind").unionByName(new_rows)
    rank_w = Window.partitionBy("video_id").orderBy(
        F.col("_kind"), F.col("valid_from").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
        F.col("created_at").desc_nulls_last())
    key_w = Window.partitionBy("video_id")
    tracked_struct = F.struct(*[F.col(t) for t in tracked])
    u = u.withColumn("_rank", F.row_number().over(rank_w))
    is_current = (F.col("_kind") == 0) & (F.col("_rank") == 1)
    is_batch = F.col("_kind") == 1
    u = u.withColumns({
        "_cur": F.max(F.when(is_current, tracked_struct)).over(key_w),
        "_has_cur": F.max(is_current.cast("int")).over(key_w) == 1,
        "_new": F.max(F.when(is_batch, tracked_struct)).over(key_w),
        "_has_new": F.max(is_batch.cast("int")).over(key_w) == 1,
    })
    changed = F.col("_has_cur") & F.col("_has_new") & ~F.col("_cur").eqNullSafe(F.col("_new"))
    close = is_current & changed
    opens = is_batch & (~F.col("_has_cur") | changed)
    out = u.where((F.col("_kind") == 0) | opens).select(
        *[x for x in HISTORY_COLUMNS if x not in ("valid_from", "valid_to", "created_at", "updated_at")],
        F.when(is_batch, now).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(close, now).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(is_batch, now).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_batch | close, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(is_batch & F.col("_has_cur"), "update").when(is_batch, "insert")
         .when(close, "close").otherwise("keep").alias("_action"),
    )
    return closed.select(*HISTORY_COLUMNS, "_action").unionByName(untouched).unionByName(out)


def scd2_merge(history: DataFrame, batch: DataFrame, now, tracked: list[str] | None = None,
               broadcast_keys: bool = False) -> DataFrame:
    """The next history table after a type-2 merge of `batch`."""
    return scd2_merge_labeled(history, batch, now, tracked, broadcast_keys).drop("_action")


def count_actions(labeled: DataFrame) -> DataFrame:
    """Inserted, modified and total rows of a labeled merge result."""
    ins = F.count_if(F.col("_action") == "insert")
    mod = F.count_if(F.col("_action") == "update")
    return labeled.agg(ins.alias("inserted"), mod.alias("modified")).withColumn(
        "total", F.col("inserted") + F.col("modified"))


def replace_core(core: DataFrame, service_rows: DataFrame) -> DataFrame:
    """Whole-row replace of core rows by video_id from service-path rows.

    Rows apply in order of the snapshot's saved_at, snapshot_id, pos; the last
    per key wins and replaces the core row whole: its own fields, created_at
    and updated_at set to the save time, every other column null.  Core rows
    of untouched keys keep their values, with a null raw duration.  The winner
    per key is a grouped `max_by`, so hot keys collapse map-side.
    """
    kept = ["channel_handle", "title", "published_at", "duration", "view_count", "like_count",
            "comment_count", "description", "thumbnail_url", "tags", "saved_at"]
    winners = service_rows.groupBy("video_id").agg(
        F.max_by(F.struct(*kept), F.struct("saved_at", "snapshot_id", "pos")).alias("w"))
    replaced = winners.select(
        "video_id", *[F.col(f"w.{k}").alias(k) for k in kept]
    ).withColumns({"created_at": F.col("saved_at"), "updated_at": F.col("saved_at")})
    replaced = replaced.select(
        *[F.col(x) if x in replaced.columns else F.lit(None).cast(core.schema[x].dataType).alias(x)
          for x in CORE_COLUMNS], F.col("duration"))
    untouched = flag_batch_keys(core, winners).where(F.col("_hit").isNull()).select(*CORE_COLUMNS)
    return untouched.select(*CORE_COLUMNS, F.lit(None).cast("string").alias("duration")).unionByName(replaced)


def reconcile(core: DataFrame, batch: DataFrame) -> DataFrame:
    """Videos on which a standardized batch and core disagree, and in which columns.

    issue is missing_in_core, missing_in_staging or changed.  Handles and merge times aren't compared.
    Keys and values compare null-safe, so a null video_id is a key like any other.
    """
    compared = sorted(c for c in STANDARD_COLUMNS if c != "video_id")
    c, b = (df.select(F.struct(*STANDARD_COLUMNS).alias(name), F.col("video_id").alias(f"{name}_id")) for df, name in ((core, "c"), (batch, "b")))
    missing = F.when(F.col("c").isNull(), "missing_in_core").when(F.col("b").isNull(), "missing_in_staging")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"c.{x}").eqNullSafe(F.col(f"b.{x}")), x) for x in compared]))
    return (c.join(b, F.col("c_id").eqNullSafe(F.col("b_id")), "full_outer")
            .select(F.coalesce("c_id", "b_id").alias("video_id"), F.coalesce(missing, F.lit("changed")).alias("issue"),
                    F.when(missing.isNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where("issue != 'changed' or size(changed_columns) > 0"))
