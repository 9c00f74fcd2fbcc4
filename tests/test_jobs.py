"""Jobs that write tables: gating, idempotent archive, retention, quota replay, distinct estimates, plans."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelflow.operators import analytics, merges, quality, usage
from reelflow.plans import layers, queries
from reelflow.plans import snapshots as snapjobs
from reelflow.schemas import CORE_COLUMNS
from reelflow.sources.feed import parse_feed
from reelflow.sources.snapshots import archived_snapshots
from reelflow.sources.tables import distinct_rows, read_table
from tests.brute import rows_key

NOW = "2026-01-01 00:00:00"


def clean_feed(spark):
    # made-up, fully valid landed records
    docs = [{"video_id": f"v{i}", "title": f"Video {i}", "view_count": str(100 + i), "like_count": i,
             "duration": "PT5M"} for i in range(5)]
    rows = [(7, i, "chan", dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 1, 1), json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "load_id BIGINT, pos INT, channel_handle STRING, extracted_at TIMESTAMP, "
                                       "landed_at TIMESTAMP, doc STRING")


def test_gated_promotion_passes_and_writes_core(spark, sf001, tmp_path):
    staging = layers.build_staging(clean_feed(spark), str(tmp_path / "staging"))
    core = read_table(spark, sf001, "core_videos")
    report = layers.gated_promotion(spark, staging, core, NOW, str(tmp_path / "run")).first()
    assert report["status"] == "SUCCESS" and report["failed_step"] is None and report["failed_rules"] == []
    assert report["rows_validated"] == 5 and report["rows_saved"] == 5
    written = spark.read.parquet(str(tmp_path / "run" / "core"))
    expected = merges.upsert_core(core, merges.staging_batch(staging), NOW)
    assert report["core_rows"] == written.count() == core.count() + 5
    assert rows_key([r.asDict() for r in written.collect()], CORE_COLUMNS) == rows_key(
        [r.asDict() for r in expected.collect()], CORE_COLUMNS)


def test_gated_promotion_failure_leaves_core_untouched(spark, sf01, tmp_path):
    staging = layers.build_staging(read_table(spark, sf01, "staging_feed"), str(tmp_path / "staging"))
    verdict = quality.validate_staging(staging).first()
    assert verdict["status"] == "FAILED"
    core = read_table(spark, sf01, "core_videos")
    report = layers.gated_promotion(spark, staging, core, NOW, str(tmp_path / "run")).first()
    assert report["status"] == "FAILED" and report["failed_step"] == "validate"
    assert report["rows_processed"] == 0 and report["rows_saved"] == 0 and report["core_rows"] == core.count()
    assert report["failed_rules"] == verdict["failed_rules"]
    assert not os.path.exists(tmp_path / "run" / "core")


def test_validate_staging_empty_table(spark, sf001):
    empty = merges.upsert_staging(read_table(spark, sf001, "staging_feed").where("false"))
    v = quality.validate_staging(empty).first()
    assert (v["status"], v["total_rows"], v["failed_rules"], v["total_issues"]) == ("FAILED", 0, ["empty_table"], 1)


def test_refresh_of_empty_staging_writes_nothing(spark, sf001, tmp_path):
    empty = layers.build_staging(read_table(spark, sf001, "staging_feed").where("false"), str(tmp_path / "s"))
    counts = layers.refresh_layers(spark, empty, read_table(spark, sf001, "core_videos"),
                                   read_table(spark, sf001, "video_history"), NOW, str(tmp_path / "run")).collect()
    assert sorted((r["merge"], r["total"]) for r in counts) == [("scd2_history", 0), ("upsert_core", 0)]
    assert not os.path.exists(tmp_path / "run" / "core")


def test_archive_is_idempotent_and_quarantines(spark, odd, tmp_path):
    snaps = read_table(spark, odd, "snapshots")
    arch, quar = str(tmp_path / "archive"), str(tmp_path / "quarantine")
    first = snapjobs.write_snapshot_archive(snaps, arch, quar, NOW).count()
    second = snapjobs.write_snapshot_archive(snaps, arch, quar, NOW).count()
    distinct = distinct_rows(snaps, "snapshots")
    assert first == second == distinct.where("extraction_date IS NOT NULL").count()
    assert spark.read.parquet(quar).count() == distinct.where("extraction_date IS NULL").count()
    payload = json.loads(spark.read.parquet(arch).select("payload").first()["payload"])
    assert "videos" in payload and "snapshot_id" in payload


def test_log_retention_removes_old_days(spark, sf01, tmp_path):
    path = str(tmp_path / "log")
    log = snapjobs.append_extraction_log(archived_snapshots(read_table(spark, sf01, "snapshots")), path)
    days_before = {r["log_day"] for r in spark.read.parquet(path).select("log_day").distinct().collect()}
    kept = snapjobs.retain_log(log, path, dt.datetime(2025, 12, 15), 30)
    days_after = {r["log_day"] for r in kept.select("log_day").distinct().collect()}
    assert days_after < days_before
    on_disk = {d.split("=", 1)[1] for d in os.listdir(path) if d.startswith("log_day=")}
    assert on_disk == {str(d) for d in days_after}


def test_quota_admission_replay_equals_sequential_gate(spark, odd):
    requests = read_table(spark, odd, "fetch_requests")
    log = distinct_rows(read_table(spark, odd, "request_log"), "request_log")
    got = {r["request_id"]: r for r in usage.quota_admission_replay(requests, log, "acct-primary").collect()}
    units = [(r["ts"], r["units"]) for r in usage.request_units(log.where(F.col("account") == "acct-primary")).collect()]
    by_day = defaultdict(list)
    for r in requests.collect():
        by_day[r["requested_at"].date()].append(r)
    for day, reqs in by_day.items():
        admitted_costs = 0
        for r in sorted(reqs, key=lambda r: (r["requested_at"], r["request_id"])):
            logged = sum(u for ts, u in units if ts.date() == day and ts < r["requested_at"])
            before = logged + admitted_costs
            cost = 1 + 2 * -(-r["max_videos"] // 50)
            ok = before + 3 <= 10000
            admitted_costs += cost if ok else 0
            g = got[r["request_id"]]
            assert (g["usage_before"], g["cost"], g["admitted"]) == (before, cost, ok)


def test_quota_headroom_examples(spark):
    rows = [("a", dt.date(2025, 9, 1), u) for u in (10001, 10000, 9998, 9997, 9996, 9946)]
    status = usage.quota_status(spark.createDataFrame(rows, "account STRING, day DATE, units BIGINT"))
    got = [(r["remaining"], r["can_fetch"], r["max_videos"]) for r in usage.quota_headroom(status).orderBy("remaining").collect()]
    assert got == [(-1, False, 0), (0, False, 0), (2, False, 0), (3, True, 0), (4, True, 1), (54, True, 50)]
    first = usage.quota_status(spark.createDataFrame([("a", dt.date(2025, 9, 1), 6)], "account STRING, day DATE, units BIGINT")).first()
    assert (first["remaining"], first["percentage_used"], first["status"]) == (9994, 0.06, "OK")


def test_approx_distinct_within_error(spark, sf01):
    feed = parse_feed(read_table(spark, sf01, "staging_feed"))
    approx = {(r["channel"], r["day"]): r["approx_videos"] for r in analytics.approx_distinct_videos(feed).collect()}
    exact = (feed.where("video_id IS NOT NULL AND video_id <> ''")
             .groupBy(F.lower("channel_handle").alias("channel"), F.to_date("extracted_at").alias("day"))
             .agg(F.countDistinct("video_id").alias("n")).collect())
    assert set(approx) == {(r["channel"], r["day"]) for r in exact}
    for r in exact:
        assert abs(approx[(r["channel"], r["day"])] - r["n"]) <= 0.05 * r["n"]


def test_extract_channel_snapshots_writes_outputs(spark, sf01, tmp_path):
    out = str(tmp_path / "run")
    result = {r["request_id"]: r for r in queries.snapjobs.extract_channel_snapshots(
        read_table(spark, sf01, "fetch_requests"), read_table(spark, sf01, "channel_responses"),
        read_table(spark, sf01, "playlist_pages"), read_table(spark, sf01, "video_pages"), out, NOW).collect()}
    ok = {k for k, r in result.items() if r["status"] == "ok"}
    snaps = spark.read.parquet(f"{out}/snapshots")
    assert {r["snapshot_id"] for r in snaps.collect()} == ok
    assert all(r["cost"] == 1 + 2 * -(-r["total_videos_requested"] // 50) for r in result.values())
    archived = {r["snapshot_id"] for r in spark.read.parquet(f"{out}/archive").collect()}
    assert archived == {r["snapshot_id"] for r in snaps.where("save_files").collect()}


def test_ingest_channel_snapshots_counts(spark, sf01, tmp_path):
    out = str(tmp_path / "run")
    res = snapjobs.ingest_channel_snapshots(read_table(spark, sf01, "snapshots"), read_table(spark, sf01, "core_videos"),
                                            out, NOW).collect()
    hist = spark.read.parquet(f"{out}/history")
    assert sum(r["new_versions"] for r in res) == hist.count()
    sizes = {r["snapshot_id"]: r["n"] for r in distinct_rows(read_table(spark, sf01, "snapshots"), "snapshots")
             .select("snapshot_id", F.coalesce(F.size("videos"), F.lit(0)).alias("n")).collect()}
    assert {r["snapshot_id"]: r["core_rows"] for r in res} == sizes
    assert spark.read.parquet(f"{out}/landing").count() == len(res)


PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
PLAN_QUERIES = ["standardize_videos", "upsert_staging", "scd2_backfill", "scd2_replay", "snapshot_statistics",
                "channel_summary", "quota_admission_replay", "playlist_first_n", "build_snapshots", "history_integrity",
                "check_rule_suite", "cross_layer_consistency", "view_growth_daily", "replace_core"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_EVAL), plan


def test_small_batch_merges_do_not_shuffle_the_tables(spark, sf01, tmp_path):
    batch = layers.persist_batch(layers.build_staging(clean_feed(spark), str(tmp_path / "s")), str(tmp_path / "b"))
    for df in (merges.upsert_core_labeled(read_table(spark, sf01, "core_videos"), batch, NOW, True),
               merges.scd2_merge_labeled(read_table(spark, sf01, "video_history"), batch, NOW, broadcast_keys=True)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        flag = [line for line in plan.splitlines() if "LeftOuter" in line and "Join" in line]
        assert flag and all("BroadcastHashJoin" in line for line in flag), plan


def test_land_raw_snapshots_round_trip(spark, odd):
    from reelflow.operators.archive import land_raw_snapshots
    from reelflow.schemas import SNAPSHOTS
    snaps = distinct_rows(read_table(spark, odd, "snapshots"), "snapshots")
    landed = land_raw_snapshots(snaps)
    assert landed.count() == snaps.count() == landed.select("snapshot_id").distinct().count()
    back = landed.select(F.from_json("raw_data", SNAPSHOTS).alias("s")).select("s.*")
    cols = snaps.columns
    assert rows_key([r.asDict(recursive=True) for r in back.collect()], cols) == rows_key(
        [r.asDict(recursive=True) for r in snaps.collect()], cols)
    for r in landed.join(snaps, "snapshot_id").collect():
        handle = r["channel_handle"] if r["channel_handle"] is not None else "unknown"
        assert r["extraction_id"] == f"{handle}_{r['saved_at']:%Y%m%d_%H%M%S}"
        assert r["total_videos_retrieved"] == len(r["videos"] or [])
        assert r["quota_state"] == (r["quota_status"]["status"] if r["quota_status"] else None)
