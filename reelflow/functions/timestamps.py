"""Publication-time normalization and UTC day helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# date, optional 'T' or space and HH:MM[:SS[.ffffff]], optional Z or +-HH:MM after a time
PUBLISHED_AT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def published_instant(text: Column) -> Column:
    """The UTC instant of accepted publication text, else null.

    A time without zone is UTC and a date alone is midnight UTC; impossible
    dates or times give null.
    """
    def g(idx: int) -> Column:
        return F.regexp_extract(text, PUBLISHED_AT_PATTERN, idx)

    hhmm = F.when(g(2) == "", F.lit("00:00")).otherwise(g(2))
    ss = F.when(g(3) == "", F.lit("00")).otherwise(g(3))
    zone = F.when(g(5).isin("", "Z"), F.lit("+00:00")).otherwise(g(5))
    canonical = F.concat(g(1), F.lit(" "), hhmm, F.lit(":"), ss, F.lit("."), F.rpad(g(4), 6, "0"), zone)
    ts = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(PUBLISHED_AT_PATTERN), ts)


def format_instant(ts: Column, original: Column) -> Column:
    """UTC ISO text ending in Z, six fraction digits only when non-zero; `original` when ts is null.

    Relies on a UTC session time zone for formatting.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    formatted = F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("Z"),
    )
    return F.when(ts.isNotNull(), formatted).otherwise(original)


def normalize_published_at(text: Column) -> Column:
    """UTC ISO text ending in Z, six fraction digits only when non-zero.

    Text of any other shape, and impossible dates or times, pass through unchanged.
    """
    return format_instant(published_instant(text), text)


def with_normalized_published_at(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add `target`, the normalized text of column `source`, parsing each value once."""
    return df.withColumn("_pub_ts", published_instant(F.col(source))).withColumn(
        target, format_instant(F.col("_pub_ts"), F.col(source))).drop("_pub_ts")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp (session zone pinned to UTC)."""
    return F.to_date(ts)
