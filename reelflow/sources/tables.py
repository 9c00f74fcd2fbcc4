"""Reading the landed and prior-state tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.schemas import COPY_KEYS, TABLE_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` below `base_dir` as Parquet with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop exact copies of rows.

    Copies of a landed row share its identifying columns, so deduplicating on
    those is exact and shuffles far less than comparing whole rows.
    """
    return df.dropDuplicates(COPY_KEYS[table])
