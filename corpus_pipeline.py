"""Turn a folder of raw documents into training tokens.

The stages run in order.  Each takes the rows that the one before has kept, and its result is
written as Parquet in the shared folder before the next reads it, so a lost executor or a failed
stage never costs more than that stage.

    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import bpe, mixing, near_duplicates, quality_rules, substrings
from reelflow.llm.common import table
from reelflow.session import run_dir

RANKS = "byte_bpe_multi_50k.tiktoken"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules; documents labelled as good are the trusted ones."""
    return quality_rules.keep_good(docs, table(spark, sf_dir, "labels").where("quality = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove what earlier documents have word for word, and documents of which nothing is left."""
    left = substrings.drop_repeats(docs).where(F.length(F.trim("text")) > 0)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source meets its target."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the offsets that decode them."""
    return bpe.encode(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of `sf_dir`."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
