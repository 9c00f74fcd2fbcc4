"""Staging, history and saved-file jobs write only what a batch touches, and give the batch jobs' results."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from reelflow.operators import archive, merges, quality
from reelflow.operators.sequence import running_totals
from reelflow.plans import layers, snapshots as snapjobs
from reelflow.schemas import HISTORY_COLUMNS, STAGING_COLUMNS
from reelflow.sources import sinks
from reelflow.sources.snapshots import archived_snapshots, saved_object
from reelflow.sources.tables import read_table
from reelflow.streaming import jobs
from tests.test_streaming import rows

FEED = "load_id long, pos int, channel_handle string, extracted_at timestamp, landed_at timestamp, doc string"
NOON = dt.datetime(2025, 9, 1, 12)


def written(folder) -> dict[str, int]:
    """Data files below a folder and when they were written."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def record(load: int, video: str | None, **fields):
    return load, 0, "Made Up", NOON, NOON + dt.timedelta(hours=load), json.dumps({"video_id": video, **fields})


def test_a_batch_of_one_key_rewrites_one_partition(spark, tmp_path):
    folder = str(tmp_path / "staging")
    first = [record(1, f"v{i}", title=f"t{i}", tags=["a"]) for i in range(60)] + [record(1, None, title="none")]
    late, new = record(0, "v7", title="late", view_count=5), record(2, "v7", title="new")
    feed = lambda *records: spark.createDataFrame(list(records), FEED)
    jobs.merge_patches(jobs.patch_rows(feed(*first)), folder, 0, partitions=8)
    before = written(folder)
    assert len({os.path.dirname(f) for f in before}) == 8
    jobs.merge_patches(jobs.patch_rows(feed(new, late)), folder, 1, partitions=8)
    after = written(folder)
    assert before.items() <= after.items() and len({os.path.dirname(f) for f in after.keys() - before.keys()}) == 1
    expected = rows(merges.upsert_staging(feed(*first, late, new)), STAGING_COLUMNS)
    assert rows(jobs.staging_table(spark, folder), STAGING_COLUMNS) == expected
    jobs.merge_patches(jobs.patch_rows(feed(new, late)), folder, 1, partitions=8)  # the batch is replayed
    assert rows(jobs.staging_table(spark, folder), STAGING_COLUMNS) == expected
    jobs.merge_patches(jobs.patch_rows(feed()), folder, 2, partitions=8)
    assert rows(jobs.staging_table(spark, folder), STAGING_COLUMNS) == expected


def test_replaced_partitions_of_the_same_run_are_deleted(spark, tmp_path):
    landed, folder = str(tmp_path / "landed"), str(tmp_path / "staging")
    for load in range(5):
        spark.createDataFrame([record(load, "v1", title=f"t{load}")], FEED).coalesce(1).write.mode("append").parquet(landed)
    jobs.staging_stream(jobs.read_stream(spark, landed, "staging_feed", 1), folder, str(tmp_path / "ckpt"), partitions=4).awaitTermination()
    assert [r["title"] for r in jobs.staging_table(spark, folder).collect()] == ["t4"]
    assert len({os.path.dirname(f) for f in written(folder)}) == 2  # the newest, and the one that a replay would start from


def test_refreshes_never_rewrite_closed_history(spark, sf001, tmp_path):
    history, core = read_table(spark, sf001, "video_history"), read_table(spark, sf001, "core_videos")
    staging = merges.upsert_staging(read_table(spark, sf001, "staging_feed"))
    path, now = str(tmp_path / "history"), dt.datetime(2026, 1, 1)
    layers.refresh_layers(spark, staging, core, history, now, str(tmp_path / "day1"), path)
    expected = merges.scd2_merge(history, merges.staging_batch(staging), now)
    assert rows(layers.read_history(spark, path), HISTORY_COLUMNS) == rows(expected, HISTORY_COLUMNS)
    closed = {f: t for f, t in written(path).items() if "state=closed" in f}
    renamed, later = staging.withColumn("title", F.concat(F.coalesce("title", F.lit("")), F.lit("!"))), dt.datetime(2026, 1, 2)
    counts = layers.refresh_layers(spark, renamed, core, None, later, str(tmp_path / "day2"), path).collect()
    expected = merges.scd2_merge(expected, merges.staging_batch(renamed), later)
    assert rows(layers.read_history(spark, path), HISTORY_COLUMNS) == rows(expected, HISTORY_COLUMNS)
    assert closed and closed.items() < {f: t for f, t in written(path).items() if "state=closed" in f}.items()
    assert {r["merge"]: r["modified"] for r in counts}["scd2_history"] == renamed.count()
    with pytest.raises(ValueError, match="later versions"):
        layers.import_history(history, path)


def made_up_files() -> dict[str, str]:
    """Invented saved files: pretty-printed, compact, without a list, and damaged in several ways."""
    video = lambda name, **more: {"video_id": name, "title": f"Title of {name}", **more}
    full = {"channel_handle": "Made Up", "videos": [video("a", view_count=3), video("b"), video("a", view_count=4)]}
    return {"0": json.dumps(full, indent=2), "1": json.dumps({"channel_handle": "Made Up", "videos": [video("b", tags=["x"]), video(None), video("c")]}),
            "2": '{"channel_handle": "Made Up"}', "3": json.dumps(full)[:60], "4": " \n", "5": '{"videos": []}]', "6": '{"videos": []}] trailing',
            "7": '{"videos": []} {"videos": []}', "8": '{"videos": []}, "end": 1} x', "9": '{"videos": []} \n'}


def test_only_whole_objects_are_readable(spark):
    files = spark.createDataFrame(list(made_up_files().items()), "name string, content string")
    assert {r["name"] for r in files.where(saved_object(F.col("content")).isNotNull()).collect()} == {"0", "1", "2", "9"}


def test_saved_text_files_load_once_each(spark, tmp_path):
    landed, out, checkpoint = tmp_path / "landed", str(tmp_path / "out"), str(tmp_path / "ckpt")
    landed.mkdir()

    def land(names: str) -> None:
        for name in names:
            (landed / f"{name}.json").write_text(made_up_files()[name])
            os.utime(landed / f"{name}.json", (1_700_000_000 + int(name), 1_700_000_000 + int(name)))

    for names in ("1345", "026789"):  # the oldest file comes late, after a restart
        land(names)
        jobs.snapshot_files_stream(jobs.read_text_files(spark, str(landed), 2), out, checkpoint, partitions=3).awaitTermination()
    log = {int(r["saved_at"].timestamp()) - 1_700_000_000: tuple(r)[3:] for r in jobs.file_log(spark, out).collect()}
    assert log == {0: ("loaded", 3, 2, 0), 1: ("loaded", 3, 2, 1), 2: ("loaded", 0, 0, 0), 9: ("loaded", 0, 0, 0),
                   **{i: ("quarantined", 0, 0, 0) for i in range(3, 9)}}
    staged = {r["video_id"]: (r["view_count"], r["tags"]) for r in jobs.staging_table(spark, f"{out}/staging").collect()}
    assert staged == {"a": ("4", None), "b": (None, ["x"]), "c": (None, None), None: (None, None)}


def test_streamed_snapshot_files_equal_the_batch_load(spark, sf01, tmp_path):
    files = read_table(spark, sf01, "snapshot_files")
    expected = snapjobs.load_snapshot_files(files, str(tmp_path / "batch"))
    stream = jobs.read_stream(spark, os.path.join(sf01, "snapshot_files.parquet"), "snapshot_files")
    jobs.snapshot_files_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert rows(jobs.staging_table(spark, str(tmp_path / "out/staging")), STAGING_COLUMNS) == rows(expected, STAGING_COLUMNS)
    total = jobs.file_log(spark, str(tmp_path / "out")).agg(F.sum("inserted"), F.count(F.lit(1))).first()
    assert tuple(total) == (expected.count(), files.count())


def test_field_types_of_mixed_records(spark):
    # made-up records whose counters change type
    docs = ['{"views": 1, "title": "x", "tags": []}', '{"views": "1", "title": null}', '{"views": 1.5, "views": "", "a.b": {"c": 1}, "live": true}', "{}"]
    feed = spark.createDataFrame([(1, i, "h", NOON, NOON + dt.timedelta(hours=i), d) for i, d in enumerate([*docs, docs[0]])], FEED)
    feed = feed.union(feed)  # landed twice
    got = {(r["field"], r["json_type"]): (r["records"], r["first_landed"].hour - 12, r["last_landed"].hour - 12)
           for r in quality.landed_field_types(feed).collect()}
    assert got == {("views", "number"): (2, 0, 4), ("views", "string"): (2, 1, 2), ("views", "absent"): (1, 3, 3),
                   ("title", "string"): (2, 0, 4), ("title", "null"): (1, 1, 1), ("title", "absent"): (2, 2, 3),
                   ("tags", "array"): (2, 0, 4), ("tags", "absent"): (3, 1, 3), ("a.b", "object"): (1, 2, 2), ("a.b", "absent"): (4, 0, 4),
                   ("live", "boolean"): (1, 2, 2), ("live", "absent"): (4, 0, 4)}


def test_an_append_reads_only_the_days_of_its_batch(spark, tmp_path):
    path, schema = str(tmp_path / "log"), "snapshot_id long, log_day date, note string"
    day = lambda n: dt.date(2025, 9, n)
    entries = lambda *found: spark.createDataFrame(list(found), schema)
    assert sinks.append_new(entries(*[(n, day(n), "") for n in range(1, 9)], (9, None, "")), path, "snapshot_id", ["log_day"]) == 9
    batch = entries((3, day(3), "again"), (10, day(3), "new"), (9, None, "again"), (11, None, "new"))
    table = sinks.own_partitions(sinks.read_back(batch, path), batch, ["log_day"])
    assert sorted(r["snapshot_id"] for r in table.collect()) == [3, 9] and len(table.inputFiles()) >= 2
    scan = table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in scan and "PartitionFilters" in scan
    assert sinks.append_new(batch, path, "snapshot_id", ["log_day"]) == 2
    assert sinks.append_new(batch, path, "snapshot_id", ["log_day"]) == 0
    assert sinks.append_new(entries(), path, "snapshot_id", ["log_day"]) == 0


def test_running_totals_of_a_large_group_spread_over_tasks(spark):
    found = [(g, n * 7919 % 5000, n % 11 if n % 5 else None) for g, size in (("busy", 5000), ("quiet", 3), (None, 40)) for n in range(size)]
    events = spark.createDataFrame(found, "day string, at int, units long")
    got = {(r["day"], r["at"]): r["sum_units"] for r in running_totals(events, "day", ["at"], ["units"], "sum_").collect()}
    for group in ("busy", "quiet", None):
        total = 0
        for _, at, units in sorted((r for r in found if r[0] == group), key=lambda r: r[1]):
            total += units or 0
            assert got[group, at] == total
    stretches = events.repartitionByRange(8, "day", "at").where("day = 'busy'").select(F.spark_partition_id()).distinct().count()
    assert len(got) == len(found) and stretches == 8


def test_a_new_day_of_summaries_leaves_the_others_and_totals_are_whole(spark, sf01, tmp_path):
    archived = archived_snapshots(read_table(spark, sf01, "snapshots"), {"total_views": archive.total_views_of(F.col("videos"))}).cache()
    path, last = str(tmp_path / "days"), archived.agg(F.max("save_day")).first()[0]
    snapjobs.summarize_days(archived.where(F.col("save_day") < last), path)
    before = written(path)
    for _ in range(2):  # the day is done again
        days = snapjobs.summarize_days(archived.where(F.col("save_day") == last), path)
        after = written(path)
        assert before.items() <= after.items() and {os.path.basename(os.path.dirname(f)) for f in after.keys() - before.keys()} == {f"save_day={last}"}
    for whole, added in ((archive.channel_summary(archived), archive.channel_summary_of_days(days)),
                         (archive.archive_stats(archived), archive.archive_stats_of_days(days)),
                         (archive.daily_extraction_counts(archived), archive.daily_counts_of_days(days))):
        assert rows(whole, whole.columns) == rows(added, whole.columns)
    archived.unpersist()
