"""Streaming jobs over landed files equal their batch results, across batches, restarts and re-landed copies."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelflow.operators import merges
from reelflow.operators.archive import daily_snapshot
from reelflow.operators.standardize import standardize
from reelflow.operators.usage import quota_status, quota_usage
from reelflow.schemas import CORE_COLUMNS, CORE_VIDEOS, HISTORY_COLUMNS, STAGING_COLUMNS, VIDEO_HISTORY
from reelflow.sources.feed import parse_feed
from reelflow.sources.snapshots import archived_snapshots
from reelflow.sources.tables import distinct_rows, read_table
from reelflow.streaming import jobs
from reelflow.streaming.state import read_latest
from tests.brute import rows_key, scd2_merge


def land_files(src: str, folder: str, key: str, order: str | None, groups: int | None = None) -> list[str]:
    """Split a table into landed files, one per key value (or per group of rows), in `order`."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by([(order, "ascending"), (key, "ascending")])
    values = []
    for v in table.column(key).to_pylist():
        if v not in values:
            values.append(v)
    if groups:
        size = max(1, len(values) // groups + 1)
        chunks = [values[i:i + size] for i in range(0, len(values), size)]
    else:
        chunks = [[v] for v in values]
    paths = []
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        part = table.filter(pc.is_in(table.column(key), value_set=pa.array(chunk)))
        paths.append(os.path.join(folder, f"part-{i:05d}.parquet"))
        pq.write_table(part, paths[-1])
        mtime = 1_700_000_000 + i
        os.utime(paths[-1], (mtime, mtime))
    return paths


def hide(paths: list[str], hidden: str) -> None:
    """Move landed files aside, so that they land later."""
    os.makedirs(hidden, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(hidden, os.path.basename(p)))


def reland(paths: list[str], hidden: str, start_mtime: int) -> None:
    for i, p in enumerate(paths):
        os.rename(os.path.join(hidden, os.path.basename(p)), p)
        os.utime(p, (start_mtime + i, start_mtime + i))


def copy_file(src: str, dst: str, mtime: int) -> None:
    pq.write_table(pq.read_table(src), dst)
    os.utime(dst, (mtime, mtime))


def rows(df, cols):
    return rows_key([r.asDict() for r in df.collect()], cols)


def test_incremental_ingest_survives_restart(spark, sf01, tmp_path):
    landed = str(tmp_path / "landed")
    paths = land_files(os.path.join(sf01, "staging_feed.parquet"), landed, "load_id", "landed_at")
    later = paths[len(paths) // 2:]
    hide(later, str(tmp_path / "later"))
    out, ckpt = str(tmp_path / "staging"), str(tmp_path / "ckpt")
    jobs.staging_stream(jobs.read_stream(spark, landed, "staging_feed", files_per_batch=5), out, ckpt).awaitTermination()
    reland(later, str(tmp_path / "later"), 1_800_000_000)
    copy_file(paths[0], os.path.join(landed, "part-copy.parquet"), 1_900_000_000)
    jobs.staging_stream(jobs.read_stream(spark, landed, "staging_feed", files_per_batch=7), out, ckpt).awaitTermination()
    expected = merges.upsert_staging(read_table(spark, sf01, "staging_feed"))
    assert rows(jobs.staging_table(spark, out), STAGING_COLUMNS) == rows(expected, STAGING_COLUMNS)


def brute_refresh(spark, base):
    """Apply landed files one at a time, in landing order, as the daily jobs would."""
    feed = distinct_rows(read_table(spark, base, "staging_feed"), "staging_feed")
    recs = [r.asDict() for r in parse_feed(feed, with_presence=True).collect()]
    files = defaultdict(list)
    for r in recs:
        files[(r["landed_at"], r["load_id"])].append(r)
    fields = [c for c in STAGING_COLUMNS if c not in ("video_id", "channel_handle", "_ingested_at")]
    staging: dict = {}
    states = []
    for i, (key, file_recs) in enumerate(sorted(files.items())):
        touched = []
        for r in sorted(file_recs, key=lambda r: r["pos"]):
            row = staging.setdefault(r["video_id"], {"video_id": r["video_id"], **{f: None for f in fields}})
            for f in fields:
                if r["_keys"] is not None and f in r["_keys"]:
                    row[f] = r[f]
            row["channel_handle"], row["_ingested_at"] = r["channel_handle"], r["landed_at"]
            if r["video_id"] not in touched:
                touched.append(r["video_id"])
        states += [{**staging[k], "_file": i, "_now": key[0]} for k in touched]
    types = {"tags": "ARRAY<STRING>", "_ingested_at": "TIMESTAMP"}
    schema = ", ".join(f"{c} {types.get(c, 'STRING')}" for c in STAGING_COLUMNS)
    std = standardize(spark.createDataFrame(
        [tuple(s[c] for c in STAGING_COLUMNS + ["_file", "_now"]) for s in states],
        f"{schema}, _file INT, _now TIMESTAMP"),
        keep=["channel_handle", "_file", "_now"])
    batches = defaultdict(list)
    for r in std.collect():
        batches[(r["_file"], r["_now"])].append(r.asDict())
    core = {r["video_id"]: r.asDict() for r in read_table(spark, base, "core_videos").collect()}
    hist = [r.asDict() for r in read_table(spark, base, "video_history").collect()]
    for (_, now), batch in sorted(batches.items()):
        for b in batch:
            prior = core.get(b["video_id"])
            core[b["video_id"]] = {**{c: b.get(c) for c in CORE_COLUMNS},
                                   "created_at": prior["created_at"] if prior else now, "updated_at": now}
        hist = scd2_merge(hist, batch, now)
    return list(core.values()), hist


def test_incremental_refresh_equals_file_by_file(spark, sf001, tmp_path):
    landed = str(tmp_path / "landed")
    paths = land_files(os.path.join(sf001, "staging_feed.parquet"), landed, "load_id", "landed_at")
    later = paths[len(paths) // 2:]
    hide(later, str(tmp_path / "later"))
    out, ckpt = str(tmp_path / "layers"), str(tmp_path / "ckpt")
    core0, hist0 = read_table(spark, sf001, "core_videos"), read_table(spark, sf001, "video_history")
    jobs.refresh_stream(jobs.read_stream(spark, landed, "staging_feed", files_per_batch=3), core0, hist0,
                        out, ckpt).awaitTermination()
    reland(later, str(tmp_path / "later"), 1_800_000_000)
    copy_file(paths[0], os.path.join(landed, "part-copy.parquet"), 1_900_000_000)
    jobs.refresh_stream(jobs.read_stream(spark, landed, "staging_feed", files_per_batch=4), core0, hist0,
                        out, ckpt).awaitTermination()
    core, hist = brute_refresh(spark, sf001)
    assert rows(read_latest(spark, f"{out}/core", CORE_VIDEOS), CORE_COLUMNS) == rows_key(core, CORE_COLUMNS)
    assert rows(read_latest(spark, f"{out}/history", VIDEO_HISTORY), HISTORY_COLUMNS) == rows_key(hist, HISTORY_COLUMNS)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_streaming_daily_snapshot(spark, request, dataset, tmp_path):
    base = request.getfixturevalue(dataset)
    landed = str(tmp_path / "landed")
    paths = land_files(os.path.join(base, "snapshots.parquet"), landed, "snapshot_id", None, groups=6)
    paths.reverse()  # late snapshots land first
    hide(paths[3:], str(tmp_path / "later"))
    out, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    jobs.daily_snapshot_stream(jobs.read_stream(spark, landed, "snapshots", 1), out, ckpt).awaitTermination()
    reland(paths[3:], str(tmp_path / "later"), 1_800_000_000)
    copy_file(paths[0], os.path.join(landed, "part-copy.parquet"), 1_900_000_000)
    jobs.daily_snapshot_stream(jobs.read_stream(spark, landed, "snapshots", 2), out, ckpt).awaitTermination()
    expected = daily_snapshot(archived_snapshots(read_table(spark, base, "snapshots")))
    assert rows(spark.read.parquet(out).select(*jobs.DAILY_COLUMNS), jobs.DAILY_COLUMNS) == rows(
        expected.select(*jobs.DAILY_COLUMNS), jobs.DAILY_COLUMNS)


def test_streaming_quota_usage(spark, sf01, tmp_path):
    landed = str(tmp_path / "landed")
    paths = land_files(os.path.join(sf01, "request_log.parquet"), landed, "call_id", "ts", groups=5)
    hide(paths[2:], str(tmp_path / "later"))
    out, ckpt = str(tmp_path / "quota"), str(tmp_path / "ckpt")
    jobs.quota_stream(jobs.read_stream(spark, landed, "request_log", 1), out, ckpt).awaitTermination()
    reland(paths[2:], str(tmp_path / "later"), 1_800_000_000)
    copy_file(paths[1], os.path.join(landed, "part-copy.parquet"), 1_900_000_000)
    jobs.quota_stream(jobs.read_stream(spark, landed, "request_log", 1), out, ckpt).awaitTermination()
    expected = quota_status(quota_usage(distinct_rows(read_table(spark, sf01, "request_log"), "request_log")))
    assert rows(spark.read.parquet(out).select(*jobs.QUOTA_COLUMNS), jobs.QUOTA_COLUMNS) == rows(
        expected, jobs.QUOTA_COLUMNS)
