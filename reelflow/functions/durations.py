"""ISO 8601 duration text to whole seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.functions.text import try_cast

_NUM = r"([0-9]+(?:[.,][0-9]+)?)"
# sign, P, years, months, weeks, days, then T with hours, minutes, seconds
DURATION_PATTERN = (
    r"^([+-])?P(?:" + _NUM + "Y)?(?:" + _NUM + "M)?(?:" + _NUM + "W)?(?:" + _NUM + "D)?"
    r"(?:T(?:" + _NUM + "H)?(?:" + _NUM + "M)?(?:" + _NUM + r"S)?)?\z"
)
# seconds per unit, by designator and side of the 'T'; years and months add nothing
_DATE_UNITS = {"W": 604800, "D": 86400}
_TIME_UNITS = {"H": 3600, "M": 60, "S": 1}


def duration_parts(text: Column) -> Column:
    """Validity, sign and the second-bearing components of a duration.

    The full pattern runs once, to validate; components of a valid value are
    then read with one small pattern each from the date or the time half.
    """
    t = F.coalesce(text, F.lit(""))
    ok = t.rlike(DURATION_PATTERN) & t.rlike(r"[0-9]") & ~t.endswith("T")
    body = F.substring_index(t, "P", -1)
    halves = {"date": F.substring_index(body, "T", 1),
              "time": F.when(body.contains("T"), F.substring_index(body, "T", -1)).otherwise(F.lit(""))}
    fields = [ok.alias("ok"), t.startswith("-").alias("neg")]
    for half, units in (("date", _DATE_UNITS), ("time", _TIME_UNITS)):
        for unit in units:
            part = F.regexp_replace(F.regexp_extract(halves[half], r"([0-9]+(?:[.,][0-9]+)?)" + unit, 1), ",", ".")
            fields.append(try_cast(part, "decimal(30,9)").alias(f"u{unit}"))
    return F.struct(*fields)


def seconds_from_parts(parts: Column) -> Column:
    """Seconds from `duration_parts`: summed exactly as decimals, truncated toward zero; invalid is 0."""
    total = F.lit(0).cast("decimal(38,9)")
    for unit, seconds in {**_DATE_UNITS, **_TIME_UNITS}.items():
        total = total + F.coalesce(parts[f"u{unit}"], F.lit(0)) * F.lit(seconds)
    signed = F.when(parts["neg"], -total).otherwise(total)
    return F.when(parts["ok"], F.coalesce(try_cast(signed, "bigint"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")


def duration_seconds(text: Column) -> Column:
    """Seconds of an ISO 8601 duration, truncated toward zero; anything invalid gives 0.

    A valid value has at least one component, and a 'T' must be followed by one.
    """
    return seconds_from_parts(duration_parts(text))


def with_duration_seconds(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add `target`, the seconds of duration column `source`, parsing each value once."""
    return df.withColumn("_dur_parts", duration_parts(F.col(source))).withColumn(
        target, seconds_from_parts(F.col("_dur_parts"))).drop("_dur_parts")
