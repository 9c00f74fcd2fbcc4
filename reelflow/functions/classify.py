"""Content classification from the title and duration."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from reelflow.functions.text import strip_unicode

LIVE_WORDS = ["live", "premiere"]  # a title holding any of these is a live stream or premiere
SHORT_TAG = "#short"               # hashtag marking a short
SHORT_MAX_SECONDS = 60             # under this many seconds a video is a short
LONGFORM_MIN_SECONDS = 1200        # from this many seconds a video is longform


def content_type(title: Column, seconds: Column, trimmed: bool = False) -> Column:
    """First match wins: live_or_premiere, short, longform, else standard.

    With `trimmed`, `title` is already stripped of white space (and not null).
    """
    t = F.lower(title if trimmed else strip_unicode(F.coalesce(title, F.lit(""))))
    s = F.coalesce(seconds, F.lit(0))
    live = t.contains(LIVE_WORDS[0]) | t.contains(LIVE_WORDS[1])
    return (
        F.when(live, "live_or_premiere")
        .when(t.contains(SHORT_TAG) | (s < SHORT_MAX_SECONDS), "short")
        .when(s >= LONGFORM_MIN_SECONDS, "longform")
        .otherwise("standard")
    )
