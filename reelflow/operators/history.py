"""Type-2 history built in one pass, and inspections of an existing history.

Run-by-run merges only ever compare a record with the key's open version,
and a record that opens nothing equals it.  So the versions a sequence of
merges would open are exactly the records whose tracked fields differ,
null-safe, from the key's previous record: `lag` over a window per key,
a filter, and `lead` for the closing time.  One shuffle by key replaces
any number of merge runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.operators.merges import flag_batch_keys
from reelflow.operators.sequence import (
    HOT_KEY_ROWS, draw_sample, global_index, neighbour, split_hot_keys, tracked_changed, with_neighbours,
)
from reelflow.schemas import HISTORY_COLUMNS, TRACKED_FIELDS, TRACKED_METRIC_FIELDS


def _changed_from_previous(tracked: list[str], w: Window) -> Column:
    cur = F.struct(*[F.col(t) for t in tracked])
    prev = F.lag(cur).over(w)
    return prev.isNull() | ~cur.eqNullSafe(prev)


def versions_from_records(records: DataFrame, key: str, order: list[str], time_col: str,
                          tracked: list[str], group_col: str | None, columns: list[str],
                          opened_by: str | None = None, hot_key_rows: int | None = None,
                          key_sample: DataFrame | None = None) -> DataFrame:
    """Versions opened by a time-ordered record sequence per key.

    `order` sorts a key's records; when `group_col` is given, only the last
    record of each run of equal `group_col` values (one landed file or one
    snapshot) takes part.  A record opens a version when it is the key's first
    or its tracked fields differ from the previous record's.  valid_from is its
    `time_col`; valid_to the next version's valid_from, null for the last one.
    `opened_by` names a column kept as `opened_by`, identifying the opener.
    Keys with more than `hot_key_rows` records are split off and sequenced
    through a global row index, so no key lands in one task; `key_sample`
    (see `split_hot_keys`) spares computing `records` twice to find them.
    """
    ordinary, hot = split_hot_keys(records, key, hot_key_rows or HOT_KEY_ROWS, key_sample)
    out = [F.col(c) for c in columns if c != key] + [F.col(time_col).alias("valid_from")]
    extra = [F.col(opened_by).alias("opened_by")] if opened_by else []

    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    rows = ordinary
    if group_col is not None:
        rows = rows.withColumn("_next_group", F.lead(group_col).over(w)).where(
            F.col("_next_group").isNull() | (F.col("_next_group") != F.col(group_col)))
    rows = rows.withColumn("_opens", _changed_from_previous(tracked, w)).where("_opens")
    by_window = rows.select(key, F.row_number().over(w).cast("int").alias("version"), *out,
                            F.lead(time_col).over(w).alias("valid_to"), *extra)
    if hot is None:
        return by_window

    seq_order = [key] + order
    h = global_index(hot, seq_order)
    if group_col is not None:
        h = neighbour(h, key, [group_col], 1, "_next_").where(
            F.col(f"_next_{group_col}").isNull() | (F.col(f"_next_{group_col}") != F.col(group_col)))
        h = global_index(h.drop("_g", f"_next_{group_col}"), seq_order)
    h = h.withColumn("_t", F.struct(*[F.col(t) for t in tracked]))
    h = neighbour(h, key, ["_t"], -1, "_prev_").where(tracked_changed(F.col("_t"), F.col("_prev__t")))
    h = global_index(h.drop("_g", "_t", "_prev__t"), seq_order)
    h = neighbour(h, key, [time_col], 1, "_next_")
    first = h.groupBy(key).agg(F.min("_g").alias("_first"))
    h = h.join(F.broadcast(first), key)
    by_index = h.select(key, (F.col("_g") - F.col("_first") + 1).cast("int").alias("version"), *out,
                        F.col(f"_next_{time_col}").alias("valid_to"), *extra)
    return by_window.unionByName(by_index)


def scd2_backfill(standardized_feed: DataFrame, hot_key_rows: int | None = None,
                  key_sample: DataFrame | None = None) -> DataFrame:
    """The history repeated batch merges would build from every landed record.

    Input: standardized distinct feed rows with load_id, pos, extracted_at and
    channel_handle.  Records without a video_id are skipped; per file only the
    last record of a key counts; files apply in extraction order.
    """
    recs = standardized_feed.where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    cols = ["video_id", "channel_handle", "title", "description", "published_at", "duration_seconds",
            "view_count", "like_count", "comment_count", "thumbnail_url", "content_type"]
    return versions_from_records(recs, "video_id", ["extracted_at", "load_id", "pos"], "extracted_at",
                                 TRACKED_FIELDS, "load_id", cols, hot_key_rows=hot_key_rows, key_sample=key_sample)


def scd2_history_metrics(service_rows: DataFrame, hot_key_rows: int | None = None,
                         key_sample: DataFrame | None = None) -> DataFrame:
    """Service-path history over all snapshots, tracking title and the three counters.

    Input: service rows with snapshot_id, pos and the snapshot's saved_at.
    Each version carries the snapshot that opened it as `opened_by`.
    """
    rows = service_rows.where(F.col("video_id").isNotNull())
    cols = ["video_id", "channel_handle", "title", "published_at", "duration", "view_count",
            "like_count", "comment_count", "description", "thumbnail_url", "tags"]
    return versions_from_records(rows, "video_id", ["saved_at", "snapshot_id", "pos"], "saved_at",
                                 TRACKED_METRIC_FIELDS, "snapshot_id", cols, opened_by="snapshot_id",
                                 hot_key_rows=hot_key_rows, key_sample=key_sample)


def apply_merge_sequence(history: DataFrame, seq: DataFrame, tracked: list[str] | None = None,
                         only_touched: bool = False, opened_by: str | None = None) -> DataFrame:
    """History after a sequence of type-2 merges, computed in one pass.

    `seq` holds one row per key and merge: the standardized batch row with
    `_seq` (orderable merge position) and `_now` (that merge's time).  The
    key's current version (open, greatest valid_from) heads its sequence; a
    merge row opens a version when it differs from the previous element, and
    the current version is closed by the first one that does.  Other rows of
    the prior history are untouched, so closed rows are never shuffled.  With
    `only_touched` (for sequences covering few keys), open rows of keys outside
    `seq` are flagged off against its key set and pass through unshuffled.
    `opened_by` names a further column for the `_seq` of the merge that opened a
    version, null for versions that were there before.
    """
    tracked = tracked or TRACKED_FIELDS
    data_cols = [c for c in HISTORY_COLUMNS if c not in ("valid_from", "valid_to", "created_at", "updated_at")]
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    if only_touched:
        flagged = flag_batch_keys(open_rows, seq.select("video_id").distinct())
        closed = closed.unionByName(flagged.where(F.col("_hit").isNull()).select(*HISTORY_COLUMNS))
        open_rows = flagged.where(F.col("_hit")).select(*HISTORY_COLUMNS)
    rank_w = Window.partitionBy("video_id").orderBy(
        F.col("valid_from").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
        F.col("created_at").desc_nulls_last())
    open_rows = open_rows.withColumn("_rank", F.row_number().over(rank_w))
    others = open_rows.where("_rank > 1").drop("_rank")
    current = open_rows.where("_rank = 1").drop("_rank")
    seq_type = seq.schema["_seq"].dataType.simpleString()
    merged = current.select(*HISTORY_COLUMNS, F.lit(0).alias("_kind"), F.lit(None).cast(seq_type).alias("_seq"),
                            F.lit(None).cast("timestamp").alias("_now")).unionByName(
        seq.select(*[F.col(c) if c in seq.columns else F.lit(None).cast(history.schema[c].dataType).alias(c)
                     for c in data_cols],
                   *[F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to", "created_at", "updated_at")],
                   F.lit(1).alias("_kind"), F.col("_seq"), F.col("_now")))
    w = Window.partitionBy("video_id").orderBy("_kind", "_seq")
    merged = merged.withColumn("_opens", (F.col("_kind") == 0) | _changed_from_previous(tracked, w))
    versions = merged.where("_opens").withColumn("_close_at", F.lead("_now").over(w))
    is_new = F.col("_kind") == 1
    result = versions.select(
        *data_cols,
        F.when(is_new, F.col("_now")).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(F.col("_close_at").isNotNull(), F.col("_close_at")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(is_new, F.col("_now")).otherwise(F.col("created_at")).alias("created_at"),
        F.coalesce(F.col("_close_at"), F.when(is_new, F.col("_now")).otherwise(F.col("updated_at"))).alias("updated_at"),
        *([F.when(is_new, F.col("_seq")).alias(opened_by)] if opened_by else []),
    )
    before = closed.select(*HISTORY_COLUMNS).unionByName(others.select(*HISTORY_COLUMNS))
    return before.unionByName(result, allowMissingColumns=opened_by is not None)


def last_per_day(recs: DataFrame, day_col: str) -> DataFrame:
    """Each video's last record (by extracted_at, load_id, pos) per value of `day_col`.

    A grouped `max_by`, aggregated map-side, so a key's later window holds at
    most one row per day whatever its number of observations.
    """
    cols = [c for c in recs.columns if c not in ("video_id", day_col)]
    agg = recs.groupBy("video_id", day_col).agg(
        F.max_by(F.struct(*cols), F.struct("extracted_at", "load_id", "pos")).alias("_r"))
    return agg.select("video_id", day_col, *[F.col(f"_r.{c}").alias(c) for c in cols])


def scd2_replay(history: DataFrame, standardized_feed: DataFrame) -> DataFrame:
    """History after one daily type-2 merge per UTC extraction day, from a prior history.

    Day d merges, per key, the day's last record (by extracted_at, load_id,
    pos) with now = the next midnight.  Equivalent to running the daily merge
    day after day, in one shuffle by key.
    """
    day_end = F.to_timestamp(F.date_add(F.to_date("extracted_at"), 1))
    recs = standardized_feed.where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    recs = last_per_day(recs.withColumn("_now", day_end), "_now")
    return apply_merge_sequence(history, recs.withColumn("_seq", F.col("_now")))


def _latest(rows: DataFrame, order: list[str]) -> DataFrame:
    """Per key, the row greatest in `order` (nulls lowest); a grouped max_by, aggregated map-side."""
    cols = [c for c in rows.columns if c != "video_id"]
    agg = rows.groupBy("video_id").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return agg.select("video_id", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*rows.columns)


def current_versions(history: DataFrame) -> DataFrame:
    """Each key's open version: null valid_to, greatest valid_from (null lowest)."""
    return _latest(history.where(F.col("valid_to").isNull()), ["valid_from", "updated_at", "created_at"])


def history_as_of(history: DataFrame, at) -> DataFrame:
    """Each key's version valid at `at`: valid_from <= at < valid_to (open when null)."""
    at = F.lit(at).cast("timestamp")
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    return _latest(valid, ["valid_from", "updated_at", "created_at"])


def _dated(history: DataFrame, cols: list[str]) -> DataFrame:
    return history.where(F.col("valid_from").isNotNull()).select(
        "video_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("_open"), *cols)


HISTORY_ORDER = ["valid_from", "_open", "valid_to"]  # valid_from, then valid_to with null last


def history_changes(history: DataFrame, tracked: list[str] | None = None,
                    hot_key_rows: int | None = None) -> DataFrame:
    """Per consecutive pair of a key's versions, the tracked fields that changed, in field order."""
    tracked = tracked or TRACKED_FIELDS
    rows = with_neighbours(_dated(history, tracked), "video_id", HISTORY_ORDER, ["valid_from", *tracked], -1,
                           "_p_", hot_key_rows)
    changed = F.filter(F.array(*[F.when(~F.col(t).eqNullSafe(F.col(f"_p_{t}")), F.lit(t)) for t in tracked]),
                       lambda x: x.isNotNull())
    return rows.where(F.col("_p_valid_from").isNotNull()).select(
        "video_id", F.col("_p_valid_from").alias("from_valid_from"), F.col("valid_from").alias("to_valid_from"),
        changed.alias("changed"))


def history_integrity(history: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Keys breaking the history laws: several open versions, null starts, inverted,
    overlapping or gapped intervals."""
    pairs = with_neighbours(_dated(history, []), "video_id", HISTORY_ORDER, ["valid_from"], 1, "_n_", hot_key_rows)
    nxt = F.col("_n_valid_from")
    pairs = pairs.where(nxt.isNotNull()).groupBy("video_id").agg(
        F.count_if(F.col("valid_to").isNull() | (F.col("valid_to") > nxt)).alias("overlaps"),
        F.count_if(F.col("valid_to") < nxt).alias("gaps"))
    per_key = history.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.count_if(F.col("valid_from").isNull()).alias("null_valid_from"),
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("inverted"))
    joined = per_key.join(pairs, per_key["video_id"].eqNullSafe(pairs["video_id"]), "left").select(
        per_key["video_id"], "versions", "open_versions", "null_valid_from", "inverted",
        F.coalesce("overlaps", F.lit(0)).cast("bigint").alias("overlaps"),
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"))
    return joined.where((F.col("open_versions") > 1) | (F.col("null_valid_from") > 0) | (F.col("inverted") > 0)
                        | (F.col("overlaps") > 0) | (F.col("gaps") > 0))


def version_summary(history: DataFrame) -> DataFrame:
    """Per key: versions, first and last start, open versions, content classes, title changes."""
    return history.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.countDistinct("content_type").alias("content_types"),
        F.greatest(F.count_distinct(F.col("title")) - 1, F.lit(0)).alias("title_changes"),
    )


def cross_layer_consistency(core: DataFrame, history: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """Keys missing from core or history, or whose current version disagrees with core."""
    tracked = tracked or TRACKED_FIELDS
    cur = current_versions(history).select(
        F.col("video_id").alias("h_id"), F.struct(*tracked).alias("h"), F.lit(True).alias("_in_h"))
    c = core.select(F.col("video_id").alias("c_id"), F.struct(*tracked).alias("c"), F.lit(True).alias("_in_c"))
    j = c.join(cur, F.col("c_id") == F.col("h_id"), "full_outer")
    issue = (F.when(F.col("_in_h").isNull(), "missing_in_history")
             .when(F.col("_in_c").isNull(), "missing_in_core")
             .when(~F.col("c").eqNullSafe(F.col("h")), "tracked_mismatch"))
    return j.select(F.coalesce("c_id", "h_id").alias("video_id"), issue.alias("issue")).where(F.col("issue").isNotNull())


def repair_history(history: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """A sound history from a damaged one: per video one open version, without gaps, overlaps or empty steps.

    Rows start at valid_from, or created_at without one; of rows with the same start the last updated
    counts.  A row opens a version if it is the video's first or changes a tracked field, and the
    version lasts until the next one starts.
    """
    rows = history.withColumn("start", F.coalesce("valid_from", "created_at"))
    kept = rows.groupBy("video_id", "start").agg(
        F.max_by(F.struct(*HISTORY_COLUMNS[1:17]), F.struct("updated_at")).alias("row")).select("video_id", "start", "row.*")
    versions = versions_from_records(kept, "video_id", ["start"], "start", TRACKED_FIELDS, None, HISTORY_COLUMNS[:17],
                                     hot_key_rows=hot_key_rows, key_sample=draw_sample(history, hot_key_rows or HOT_KEY_ROWS).select("video_id"))
    return versions.withColumns({"created_at": F.col("valid_from"), "updated_at": F.coalesce("valid_to", "valid_from")}).select(*HISTORY_COLUMNS)
