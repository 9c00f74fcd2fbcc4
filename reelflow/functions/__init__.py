"""Column expressions: all built-in Spark functions, evaluated inside whole-stage codegen."""

from reelflow.functions.durations import duration_seconds, with_duration_seconds
from reelflow.functions.timestamps import normalize_published_at, utc_date, with_normalized_published_at
from reelflow.functions.text import (
    clean_handle, counter_or_default, signed_integer, strip_unicode, unicode_lower,
)
from reelflow.functions.classify import content_type

__all__ = [
    "duration_seconds", "normalize_published_at", "utc_date", "with_duration_seconds",
    "with_normalized_published_at", "clean_handle",
    "counter_or_default", "signed_integer", "strip_unicode", "unicode_lower", "content_type",
]
