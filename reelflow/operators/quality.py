"""Data-quality checks: completeness, duplicates, consistency, the rule suite,
staging validation and the rolled-up report.

Each table is scanned once per check: per-key counts are a partial aggregate
on the key, and everything else folds into one global aggregate.  Only
verdict rows reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.functions.text import signed_integer
from reelflow.sources.tables import distinct_rows

PUBLISHED_AT_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _status(failed: Column) -> Column:
    return F.when(failed, "FAILED").otherwise("PASSED")


def _rows(df: DataFrame, rows: list[tuple[str, Column]], name_col: str, value_col: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias(name_col), v.cast("bigint").alias(value_col)) for n, v in rows])
    return df.select(F.inline(arr))


def _missing_text(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def check_completeness(core: DataFrame) -> DataFrame:
    """Missing values of video_id, title, published_at, view_count and duplicated ids."""
    per_key = core.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("title").isNull() | (F.col("title") == "")).alias("title"),
        F.count_if(F.col("published_at").isNull() | (F.col("published_at") == "")).alias("published_at"),
        F.count_if(F.col("view_count").isNull()).alias("view_count"))
    tot = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("video_id").isNull() | (F.col("video_id") == ""), F.col("n"))), F.lit(0)).alias("video_id"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("title", "published_at", "view_count")],
        F.count_if(F.col("n") > 1).alias("duplicate_video_id"))
    fields = ["video_id", "title", "published_at", "view_count", "duplicate_video_id"]
    arr = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("bigint").alias("missing")) for f in fields])
    out = tot.select(F.col("total").cast("bigint").alias("total"), F.inline(arr))
    return out.select("field", "missing", "total", _status(F.col("missing") > 0).alias("status"))


def duplicate_keys(df: DataFrame, key: str, source: str) -> DataFrame:
    """Key values seen more than once (null is a value), with their occurrences."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
            .select(F.lit(source).alias("source"), F.col(key).cast("string").alias("key_value"), "occurrences"))


def check_duplicate_keys(core: DataFrame, history: DataFrame) -> DataFrame:
    """Duplicated video ids in core and among the open rows of history."""
    return duplicate_keys(core, "video_id", "core_videos").unionByName(
        duplicate_keys(history.where(F.col("valid_to").isNull()), "video_id", "video_history_open"))


def check_consistency(core: DataFrame) -> DataFrame:
    """Negative views, malformed publication times and negative durations."""
    agg = core.agg(
        F.count_if(F.col("view_count") < 0).alias("negative_view_count"),
        F.count_if(F.col("published_at").isNull() | ~F.col("published_at").rlike(PUBLISHED_AT_PREFIX)).alias("invalid_published_at"),
        F.count_if(F.col("duration_seconds") < 0).alias("negative_duration"))
    out = _rows(agg, [(c, F.col(c)) for c in ("negative_view_count", "invalid_published_at", "negative_duration")],
                "check", "failures")
    return out.select("check", "failures", _status(F.col("failures") > 0).alias("status"))


@dataclass(frozen=True)
class Rule:
    """One suite rule: a metric over a column with its pass condition."""
    metric: str          # row_count, missing_count, duplicate_count or invalid_count
    column: str | None = None

    @property
    def name(self) -> str:
        return self.metric if self.column is None else f"{self.metric}({self.column})"


# The fixed rule suite, by table.
RULE_SUITE = {
    "staging": [Rule("row_count"), Rule("missing_count", "video_id"), Rule("duplicate_count", "video_id")],
    "core": [Rule("row_count"), Rule("missing_count", "video_id"), Rule("missing_count", "title"),
             Rule("duplicate_count", "video_id"), Rule("invalid_count", "view_count"),
             Rule("invalid_count", "like_count"), Rule("invalid_count", "comment_count")],
    "history": [Rule("row_count"), Rule("missing_count", "video_id"), Rule("missing_count", "valid_from")],
}
VALID_MIN = 0  # invalid_count: non-null values below this minimum


def evaluate_rules(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Evaluate rules over one table in one pass: per-key partial counts, then a global fold."""
    dup_cols = sorted({r.column for r in rules if r.metric == "duplicate_count"})
    per_row = []
    for r in rules:
        if r.metric == "missing_count":
            per_row.append(F.count_if(F.col(r.column).isNull()).alias(r.name))
        elif r.metric == "invalid_count":
            per_row.append(F.count_if(F.col(r.column) < VALID_MIN).alias(r.name))
    key = dup_cols[0] if dup_cols else None
    if key is not None:
        grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *per_row)
        folds = [F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count")]
        folds += [F.coalesce(F.sum(r.name), F.lit(0)).alias(r.name) for r in rules
                  if r.metric in ("missing_count", "invalid_count")]
        folds += [F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias(f"duplicate_count({key})")]
        totals = grouped.agg(*folds)
    else:
        totals = df.agg(F.count(F.lit(1)).alias("row_count"), *per_row)
    arr = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(r.name).alias("rule"),
                             F.col(f"`{r.name}`").cast("bigint").alias("value"),
                             (F.col(f"`{r.name}`") > 0 if r.metric == "row_count" else F.col(f"`{r.name}`") == 0).alias("passed"))
                    for r in rules])
    return totals.select(F.inline(arr))


def check_rule_suite(staging: DataFrame, core: DataFrame, history: DataFrame) -> DataFrame:
    """The 13-rule suite over staging, core and history, one verdict per rule."""
    tables = {"staging": staging, "core": core, "history": history}
    out = None
    for name, rules in RULE_SUITE.items():
        part = evaluate_rules(tables[name], name, rules)
        out = part if out is None else out.unionByName(part)
    return out


STAGING_RULES = ["empty_table", "missing_video_id", "missing_title", "missing_view_count",
                 "missing_like_count", "negative_view_count", "negative_like_count"]


def staging_row_rules() -> list[tuple[str, Column]]:
    """Row-level staging rules as (name, broken) pairs, in report order."""
    return [
        ("missing_video_id", _missing_text("video_id")),
        ("missing_title", _missing_text("title")),
        ("missing_view_count", _missing_text("view_count")),
        ("missing_like_count", _missing_text("like_count")),
        ("negative_view_count", F.coalesce(signed_integer(F.col("view_count")) < 0, F.lit(False))),
        ("negative_like_count", F.coalesce(signed_integer(F.col("like_count")) < 0, F.lit(False))),
    ]


def validate_staging(staging: DataFrame) -> DataFrame:
    """One verdict row: status, total_rows, the broken rules in order, their number."""
    rules = staging_row_rules()
    agg = staging.agg(F.count(F.lit(1)).alias("total_rows"),
                      *[F.bool_or(broken).alias(name) for name, broken in rules])
    flags = [F.when(F.col("total_rows") == 0, F.lit("empty_table"))]
    flags += [F.when(F.coalesce(F.col(name), F.lit(False)), F.lit(name)) for name, _ in rules]
    failed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return agg.select(F.col("total_rows").cast("bigint").alias("total_rows"), failed.alias("failed_rules")).select(
        _status(F.size("failed_rules") > 0).alias("status"), "total_rows", "failed_rules",
        F.size("failed_rules").cast("bigint").alias("total_issues"))


def invalid_rows(staging: DataFrame) -> DataFrame:
    """Each staging row with every row rule it breaks."""
    arr = F.filter(F.array(*[F.when(broken, F.lit(name)) for name, broken in staging_row_rules()]),
                   lambda x: x.isNotNull())
    return staging.select("video_id", F.explode(arr).alias("rule"), "view_count", "like_count")


REPORT_GROUPS = ["completeness", "consistency", "rule_suite"]


def group_status(result: DataFrame | None, group: str, failed: Column) -> DataFrame | None:
    """One (group, status) row: FAILED if any result row failed, PASSED otherwise."""
    if result is None:
        return None
    return result.agg(F.bool_or(failed).alias("_f")).select(
        F.lit(group).alias("group_name"), _status(F.coalesce(F.col("_f"), F.lit(False))).alias("status"))


def quality_report(spark, completeness: DataFrame | None, consistency: DataFrame | None,
                   suite: DataFrame | None) -> DataFrame:
    """Roll group results into four rows; a group that could not be computed is ERROR.

    Overall is FAILED when any group FAILED; ERROR does not fail it.  The
    overall row lists the FAILED groups in group order.
    """
    parts = [
        group_status(completeness, "completeness", F.col("status") == "FAILED"),
        group_status(consistency, "consistency", F.col("status") == "FAILED"),
        group_status(suite, "rule_suite", ~F.col("passed")),
    ]
    groups = None
    for name, part in zip(REPORT_GROUPS, parts):
        if part is None:
            part = spark.createDataFrame([(name, "ERROR")], "group_name STRING, status STRING")
        part = part.withColumn("_order", F.lit(REPORT_GROUPS.index(name)))
        groups = part if groups is None else groups.unionByName(part)
    overall = groups.agg(F.sort_array(F.collect_list(F.when(F.col("status") == "FAILED",
                                                             F.struct("_order", "group_name")))).alias("_f"))
    overall = overall.select(
        F.lit("overall").alias("group_name"),
        _status(F.size("_f") > 0).alias("status"),
        F.transform("_f", lambda x: x["group_name"]).alias("failed_groups"))
    return groups.select("group_name", "status", F.lit(None).cast("array<string>").alias("failed_groups")).unionByName(overall)


def layer_counts(staging: DataFrame, core: DataFrame, history: DataFrame) -> DataFrame:
    """Row counts of the staging, core and history layers."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
    return one(staging, "staging").unionByName(one(core, "core")).unionByName(one(history, "history"))


def freshness_check(staging: DataFrame, core: DataFrame, history: DataFrame, now,
                    max_age_hours: float = 24.0, recent_days: int = 30,
                    min_recent_pct: float = 10.0) -> DataFrame:
    """Freshness of each layer against an age and a percentage threshold.

    A layer's last refresh is its latest write time (staging `_ingested_at`,
    core and history `updated_at`).  It is stale when older than
    `max_age_hours` at `now`; recent_pct is the share of rows written within
    `recent_days`, which must reach `min_recent_pct`.  An empty layer fails.
    """
    now_ts = F.lit(now).cast("timestamp")
    since = now_ts - F.make_dt_interval(F.lit(recent_days))

    def one(df: DataFrame, name: str, col: str) -> DataFrame:
        agg = df.agg(F.max(col).alias("last_refresh"), F.count(F.lit(1)).alias("rows"),
                     F.count_if((F.col(col) >= since) & (F.col(col) <= now_ts)).alias("recent_rows"))
        age = (F.unix_micros(now_ts) - F.unix_micros(F.col("last_refresh"))) / F.lit(3_600_000_000)
        pct = F.when(F.col("rows") > 0, F.round(F.col("recent_rows") * 100.0 / F.col("rows"), 2))
        return agg.select(
            F.lit(name).alias("layer"), "last_refresh", F.round(age, 2).alias("age_hours"), "rows",
            "recent_rows", pct.alias("recent_pct"),
            F.coalesce(age <= max_age_hours, F.lit(False)).alias("fresh"),
            F.coalesce(pct >= min_recent_pct, F.lit(False)).alias("enough_recent"),
        ).withColumn("status", _status(~(F.col("fresh") & F.col("enough_recent"))))
    return (one(staging, "staging", "_ingested_at").unionByName(one(core, "core", "updated_at"))
            .unionByName(one(history, "history", "updated_at")))


def landed_field_types(feed: DataFrame) -> DataFrame:
    """Per field of the landed records and JSON type: records, and when the first and the last of them landed.

    Records without the field count as 'absent'.  Records are first counted by shape, the types of all their
    fields, so the fields that are missing are worked out for each shape and not for each record.  Of a name
    repeated within a record the last value counts.  Text that isn't a JSON object has no fields.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = F.map_entries(F.expr("try_cast(try_parse_json(doc) AS MAP<STRING, VARIANT>)"))

    def typed(entry: Column) -> Column:
        root = F.regexp_extract(F.schema_of_variant(entry["value"]), "^[A-Z]+", 0)
        return F.struct(entry["key"].alias("field"), F.when(root == "VOID", "null").when(
            root.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(root)).otherwise("number").alias("json_type"))

    shape = F.array_sort(F.coalesce(F.transform(fields, typed), F.array().cast("array<struct<field:string,json_type:string>>")))
    records = distinct_rows(feed.select("load_id", "pos", "landed_at", shape.alias("shape")), "staging_feed")
    shapes = records.groupBy("shape").agg(F.count(F.lit(1)).alias("records"), F.min("landed_at").alias("first_landed"),
                                          F.max("landed_at").alias("last_landed"))
    known = shapes.agg(F.array_distinct(F.flatten(F.collect_set("shape.field"))).alias("known"))  # one row
    absent = F.transform(F.array_except("known", "shape.field"), lambda f: F.struct(f.alias("field"), F.lit("absent").alias("json_type")))
    return (shapes.crossJoin(F.broadcast(known)).select(F.inline(F.concat("shape", absent)), "records", "first_landed", "last_landed")
            .groupBy("field", "json_type").agg(F.sum("records").alias("records"), F.min("first_landed").alias("first_landed"),
                                               F.max("last_landed").alias("last_landed")))
