"""Text helpers: Unicode trimming, case mapping, counters and archive handles."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space at either end (Java's \s in Unicode mode).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
SIGNED_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def try_cast(c: Column, data_type: str) -> Column:
    """Cast that gives null instead of failing on bad input."""
    return c.try_cast(data_type)


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def unicode_lower(text: Column) -> Column:
    """Lower-case with full Unicode case mapping."""
    return F.lower(text)


def signed_integer(text: Column) -> Column:
    """Text of an optional sign and digits (white space around allowed) as BIGINT, else null."""
    digits = F.regexp_extract(text, SIGNED_INTEGER_PATTERN, 1)
    return F.when(text.rlike(SIGNED_INTEGER_PATTERN), try_cast(digits, "bigint"))


def counter_or_default(text: Column) -> Column:
    """A counter read from text: null or '' is 0, an integer text its value, other text null."""
    return F.when(text.isNull() | (text == ""), F.lit(0).cast("bigint")).otherwise(signed_integer(text))


def clean_handle(handle: Column) -> Column:
    """Keep Unicode letters, digits, '-' and '_' of a handle, in order, lower-cased."""
    return F.lower(F.regexp_replace(handle, r"[^\p{L}\p{Nd}_-]", ""))
