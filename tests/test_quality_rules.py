"""Every quality rule has a passing and a failing input, built here; results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from reelflow.functions import duration_seconds
from reelflow.operators import merges, quality
from reelflow.schemas import CORE_VIDEOS, STAGING_COLUMNS, VIDEO_HISTORY
from reelflow.sources.tables import read_table
from tests.brute import rows_key

T0 = dt.datetime(2025, 9, 1)


def core_rows(spark, rows):
    """Core rows made up for the test: valid defaults overridden by `rows`."""
    base = {"channel_handle": "c", "title": "t", "description": "", "published_at": "2025-09-01T00:00:00Z",
            "duration_seconds": 10, "view_count": 1, "like_count": 1, "comment_count": 1, "thumbnail_url": "",
            "channel_id": "ch", "channel_title": "", "tags": [], "category_id": "", "default_language": "",
            "default_audio_language": "", "content_type": "short", "created_at": T0, "updated_at": T0}
    cols = [c.split()[0] for c in CORE_VIDEOS.split(", ")]
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in cols) for r in rows], CORE_VIDEOS)


def history_rows(spark, rows):
    cols = [c.split()[0] for c in VIDEO_HISTORY.split(", ")]
    base = {c: None for c in cols}
    base.update(title="t", view_count=1, valid_from=T0, created_at=T0, updated_at=T0)
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in cols) for r in rows], VIDEO_HISTORY)


def staging_rows(spark, rows):
    types = {"tags": "ARRAY<STRING>", "_ingested_at": "TIMESTAMP"}
    schema = ", ".join(f"{c} {types.get(c, 'STRING')}" for c in STAGING_COLUMNS)
    base = {c: None for c in STAGING_COLUMNS}
    base.update(title="t", view_count="1", like_count="1", _ingested_at=T0)
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in STAGING_COLUMNS) for r in rows], schema)


def completeness(spark, rows):
    return {r["field"]: r["status"] for r in quality.check_completeness(core_rows(spark, rows)).collect()}


def test_completeness_rules(spark):
    assert set(completeness(spark, [{"video_id": "a"}, {"video_id": "b"}]).values()) == {"PASSED"}
    bad = completeness(spark, [{"video_id": ""}, {"video_id": "b", "title": ""}, {"video_id": "c", "published_at": None},
                               {"video_id": "d", "view_count": None}, {"video_id": "e"}, {"video_id": "e"}])
    assert set(bad.values()) == {"FAILED"}
    assert completeness(spark, [{"video_id": "a", "title": " ", "view_count": 0}])["title"] == "PASSED"
    empty = quality.check_completeness(core_rows(spark, []).where("false")).collect()
    assert {(r["total"], r["status"]) for r in empty} == {(0, "PASSED")}


def test_consistency_rules(spark):
    ok = quality.check_consistency(core_rows(spark, [{"video_id": "a"}, {"video_id": "n", "view_count": None}])).collect()
    assert {r["status"] for r in ok} == {"PASSED"}
    bad = quality.check_consistency(core_rows(spark, [
        {"video_id": "a", "view_count": -1}, {"video_id": "b", "published_at": "2025-09-01"},
        {"video_id": "c", "published_at": None}, {"video_id": "d", "duration_seconds": -5},
        {"video_id": "e", "published_at": "２０２５-09-01T00:00:00Z"}])).collect()
    got = {r["check"]: r["failures"] for r in bad}
    assert got == {"negative_view_count": 1, "invalid_published_at": 3, "negative_duration": 1}


def test_duplicate_keys(spark):
    core = core_rows(spark, [{"video_id": "a"}] * 3 + [{"video_id": None}] * 2 + [{"video_id": "b"}, {"video_id": "B"}])
    hist = history_rows(spark, [{"video_id": "a"}, {"video_id": "a", "valid_to": T0}])
    got = {(r["source"], r["key_value"]): r["occurrences"] for r in quality.check_duplicate_keys(core, hist).collect()}
    assert got == {("core_videos", "a"): 3, ("core_videos", None): 2}


def suite(spark, staging, core, history):
    return {(r["table_name"], r["rule"]): r["passed"]
            for r in quality.check_rule_suite(staging, core, history).collect()}


def test_rule_suite_pass_and_fail(spark):
    good = suite(spark, staging_rows(spark, [{"video_id": "a"}]), core_rows(spark, [{"video_id": "a"}]),
                 history_rows(spark, [{"video_id": "a"}]))
    assert len(good) == 13 and all(good.values())
    bad = suite(spark,
                staging_rows(spark, [{"video_id": None}, {"video_id": "x"}, {"video_id": "x"}]),
                core_rows(spark, [{"video_id": None, "title": None, "view_count": -1, "like_count": -1, "comment_count": -1},
                                  {"video_id": "d"}, {"video_id": "d"}]),
                history_rows(spark, [{"video_id": None, "valid_from": None}]))
    assert not any(v for k, v in bad.items() if k[1] != "row_count")
    empty = suite(spark, staging_rows(spark, [{}]).where("false"), core_rows(spark, [{}]).where("false"),
                  history_rows(spark, [{}]).where("false"))
    assert not any(v for k, v in empty.items() if k[1] == "row_count")


@pytest.mark.parametrize("rule,row", [
    ("missing_video_id", {"video_id": ""}), ("missing_title", {"video_id": "a", "title": None}),
    ("missing_view_count", {"video_id": "a", "view_count": ""}), ("missing_like_count", {"video_id": "a", "like_count": None}),
    ("negative_view_count", {"video_id": "a", "view_count": " -3 "}), ("negative_like_count", {"video_id": "a", "like_count": "-1"}),
])
def test_validate_staging_rules(spark, rule, row):
    clean = quality.validate_staging(staging_rows(spark, [{"video_id": "z", "title": " "}])).first()
    assert clean["status"] == "PASSED" and clean["failed_rules"] == []
    broken = quality.validate_staging(staging_rows(spark, [{"video_id": "z"}, row])).first()
    assert broken["failed_rules"] == [rule] and broken["total_issues"] == 1
    rows = quality.invalid_rows(staging_rows(spark, [{"video_id": "z"}, row])).collect()
    assert [r["rule"] for r in rows] == [rule]


def test_quality_report_error_group(spark):
    core = core_rows(spark, [{"video_id": "a", "view_count": -1}])
    report = {r["group_name"]: (r["status"], r["failed_groups"]) for r in quality.quality_report(
        spark, quality.check_completeness(core), quality.check_consistency(core), None).collect()}
    assert report == {"completeness": ("PASSED", None), "consistency": ("FAILED", None),
                      "rule_suite": ("ERROR", None), "overall": ("FAILED", ["consistency"])}


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf01, partitions):
    feed = read_table(spark, sf01, "staging_feed")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base = rows_key([r.asDict() for r in merges.upsert_staging(feed).collect()], STAGING_COLUMNS)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = rows_key([r.asDict() for r in merges.upsert_staging(feed.repartition(7)).collect()], STAGING_COLUMNS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert again == base


def python_duration(text):
    """Plain-Python reading of an ISO 8601 duration, for comparison."""
    import re
    from decimal import Decimal
    if text is None:
        return 0
    num = r"([0-9]+(?:[.,][0-9]+)?)"
    m = re.fullmatch(rf"([+-])?P(?:{num}Y)?(?:{num}M)?(?:{num}W)?(?:{num}D)?(?:T(?:{num}H)?(?:{num}M)?(?:{num}S)?)?", text)
    if not m or not re.search("[0-9]", text) or text.endswith("T"):
        return 0
    units = {4: 604800, 5: 86400, 6: 3600, 7: 60, 8: 1}
    total = sum(Decimal(m.group(g).replace(",", ".")) * u for g, u in units.items() if m.group(g))
    return int(-total if m.group(1) == "-" else total)


PART = st.one_of(st.none(), st.integers(0, 999).map(str), st.decimals(0, 99, places=2).map(str))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["", "-", "+"]), PART, PART, PART, PART, PART, st.booleans()), min_size=1, max_size=20))
def test_duration_matches_python(spark, parts):
    texts = []
    for sign, w, d, h, m, s, junk in parts:
        t = f"{sign}P" + (f"{w}W" if w else "") + (f"{d}D" if d else "")
        if h or m or s:
            t += "T" + (f"{h}H" if h else "") + (f"{m}M" if m else "") + (f"{s}S" if s else "")
        texts.append(t + ("x" if junk else ""))
    df = spark.createDataFrame([(t,) for t in texts], "d STRING")
    got = [r["s"] for r in df.select(duration_seconds(F.col("d")).alias("s")).collect()]
    assert got == [python_duration(t) for t in texts]


def python_normalized(text):
    """Plain-Python normalization through datetime, for comparison."""
    import re
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?"
                     r"(Z|[+-][0-9]{2}:[0-9]{2})?)?", text)
    if not m:
        return text
    d, hm, s, f, z = m.groups()
    try:
        year, month, day = map(int, d.split("-"))
        hour, minute = map(int, (hm or "00:00").split(":"))
        zone = dt.timezone.utc
        if z and z != "Z":
            sign = -1 if z[0] == "-" else 1
            zone = dt.timezone(sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6])))
        value = dt.datetime(year, month, day, hour, minute, int(s or 0), int((f or "0").ljust(6, "0")), zone)
    except ValueError:
        return text
    utc = value.astimezone(dt.timezone.utc)
    frac = f".{utc.microsecond:06d}" if utc.microsecond else ""
    return utc.strftime("%Y-%m-%dT%H:%M:%S") + frac + "Z"


STAMP = st.tuples(
    st.integers(1990, 2030), st.integers(1, 12), st.integers(1, 31), st.sampled_from(["T", " ", None]),
    st.integers(0, 23), st.integers(0, 59), st.one_of(st.none(), st.integers(0, 59)),
    st.one_of(st.none(), st.integers(0, 999999).map(lambda n: str(n).rjust(6, "0")[: 1 + n % 6])),
    st.sampled_from([None, "Z", "+00:00", "+05:30", "-05:00", "+09:00", "-11:45"]))


@settings(max_examples=20, deadline=None)
@given(st.lists(STAMP, min_size=1, max_size=30))
def test_normalized_matches_python(spark, stamps):
    from reelflow.functions import normalize_published_at
    texts = []
    for y, mo, d, sep, h, mi, s, f, z in stamps:
        t = f"{y:04d}-{mo:02d}-{d:02d}"
        if sep:
            t += f"{sep}{h:02d}:{mi:02d}"
            if s is not None:
                t += f":{s:02d}" + (f".{f}" if f else "")
            t += z or ""
        texts.append(t)
    df = spark.createDataFrame([(t,) for t in texts], "p STRING")
    got = [r["n"] for r in df.select(normalize_published_at(F.col("p")).alias("n")).collect()]
    assert got == [python_normalized(t) for t in texts]
