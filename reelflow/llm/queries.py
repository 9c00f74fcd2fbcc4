"""Named jobs over a folder of corpus tables; each takes (spark, base_dir)."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelflow.llm import (
    bpe, classifier, divergence, fingerprints, html, mixing, near_duplicates, passages, pieces, spelling, substrings, warc,
)
from reelflow.llm.common import table


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, to meet the targets of the sources."""
    return (mixing.repetition(table(spark, base_dir, "documents"))
            .select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is good; a quarter of the keys is held out from the fit."""
    docs, held_out = table(spark, base_dir, "documents"), F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = classifier.fit(docs, table(spark, base_dir, "labels").where(~held_out))
    return (classifier.statistics(docs).select("row.doc_id", model.score().alias("score"))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near it stays to an edited text and to the next document."""
    found = fingerprints.compare_with_edits(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def encode_documents(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = bpe.decode(bpe.encode(table(spark, base_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.main_text(table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from WARC archives: size and digest of its payload, and whose payload it shares."""
    return (warc.archive(table(spark, base_dir, "pages"), with_data=False).where("last")
            .select(F.col("key").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
                    F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest one that links of similarity 0.85 lead to."""
    found = near_duplicates.near_duplicates(table(spark, base_dir, "documents"), size=3, percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    found = substrings.find_repeats(table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def find_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    found = passages.shared_passages(table(spark, base_dir, "documents"))
    return found.withColumnsRenamed({"doc": "doc_id", "other": "other_doc_id", "group": "group_id", "links": "n_links", "other_links": "other_n_links"})


@F.pandas_udf(StringType())
def _packed_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of ids as little-endian 32-bit integers."""
    return ids.map(lambda a: hashlib.sha256(a.astype("<u4").tobytes()).hexdigest())


def encode_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece counts of every document, and digests of its piece ids and of the text decoded from them."""
    model = pieces.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = pieces.decode(pieces.encode(table(spark, base_dir, "documents"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _packed_digest("ids").alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def audit_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart, and the terms that mark each source."""
    return divergence.divergence(table(spark, base_dir, "documents"))


def group_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words with the far more frequent word that is one edit away, and where such steps lead."""
    return spelling.variants(spelling.word_counts(table(spark, base_dir, "documents")))
