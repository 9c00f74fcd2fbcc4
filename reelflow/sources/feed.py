"""Parsing the landed record feed: one JSON object per row in `doc`."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelflow.schemas import RAW_DOC_SCHEMA, RAW_TEXT_FIELDS, RAW_VIDEO_FIELDS
from reelflow.sources.tables import distinct_rows


def parse_feed(feed: DataFrame, with_presence: bool = False) -> DataFrame:
    """Add the 15 raw record fields, as text, parsed from `doc`.

    JSON numbers become their decimal text and `tags` an array of strings.
    With `with_presence`, a column `_keys` lists the keys the object holds, so
    that an absent field can be told from an explicit null.
    """
    cols = [c for c in feed.columns if c != "doc"]
    extra = [F.expr("json_object_keys(doc)").alias("_keys")] if with_presence else []
    # parse once into a struct, then expand it: reading fields straight off from_json would
    # let the optimizer split it into one parse per field
    parsed = feed.select(*cols, F.from_json("doc", RAW_DOC_SCHEMA).alias("_doc"), *extra)
    fields = [F.col(f"_doc.{f}").alias(f) for f in RAW_TEXT_FIELDS]
    tags = F.from_json(F.col("_doc.tags"), "ARRAY<STRING>").alias("tags")
    out = parsed.select(*cols, *fields, tags, *(["_keys"] if with_presence else []))
    return out.select(*cols, *RAW_VIDEO_FIELDS, *(["_keys"] if with_presence else []))


def feed_records(feed: DataFrame) -> DataFrame:
    """Distinct landed rows with their parsed record fields.

    Records are parsed before copies are dropped, so only the fields that are used are shuffled.
    """
    return distinct_rows(parse_feed(feed), "staging_feed")
