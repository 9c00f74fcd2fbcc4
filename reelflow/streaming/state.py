"""Versioned state tables for foreachBatch jobs.

A micro-batch writes the next state of each table to a folder named by its
batch id and never touches older versions, so a replayed batch (foreachBatch
is at-least-once) rewrites the same folder from the same prior state.  A version
may also hold just the partitions that the batch touched; a reader then takes the
newest folder of each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.sources.sinks import by_partition

VERSION_PREFIX = "_v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_path(table_path: str, batch_id: int) -> str:
    return f"{table_path}/{VERSION_PREFIX}{batch_id:012d}"


def latest_version(spark: SparkSession, table_path: str, before: int | None = None) -> str | None:
    """The newest complete version folder of a table, optionally older than batch `before`."""
    p, fs = _fs(spark, table_path)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(VERSION_PREFIX):
            continue
        vid = int(name[len(VERSION_PREFIX):])
        if before is not None and vid >= before:
            continue
        marker = status.getPath().suffix("/_SUCCESS")
        if fs.exists(marker) and (best is None or vid > best[0]):
            best = (vid, status.getPath().toString())
    return best[1] if best else None


def read_latest(spark: SparkSession, table_path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version of a table, or an empty table of `schema`."""
    path = latest_version(spark, table_path, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_versions(spark: SparkSession, table_path: str, schema: str, before: int) -> DataFrame:
    """All rows of a table whose versions add to each other, up to batch `before`."""
    p, fs = _fs(spark, table_path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    ids = sorted(int(n[len(VERSION_PREFIX):]) for n in names if n.startswith(VERSION_PREFIX))
    paths = [version_path(table_path, i) for i in ids if i < before]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_version(df: DataFrame, table_path: str, batch_id: int) -> str:
    path = version_path(table_path, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def write_parts(df: DataFrame, table_path: str, batch_id: int, column: str) -> str:
    """Write a version that holds only some partitions of a table; the others stay in older versions."""
    path = version_path(table_path, batch_id)
    by_partition(df, [column]).write.mode("overwrite").partitionBy(column).parquet(path)
    return path


def version_parts(spark: SparkSession, table_path: str, column: str, before: int | None = None) -> list[tuple[int, str, str]]:
    """(version, value, folder) of every partition in every complete version, the oldest first."""
    p, fs = _fs(spark, table_path)
    found = []
    for status in fs.listStatus(p) if fs.exists(p) else []:
        name = status.getPath().getName()
        if not name.startswith(VERSION_PREFIX) or not fs.exists(status.getPath().suffix("/_SUCCESS")):
            continue
        version = int(name[len(VERSION_PREFIX):])
        if before is None or version < before:
            for part in fs.listStatus(status.getPath()):
                if part.getPath().getName().startswith(f"{column}="):
                    found.append((version, part.getPath().getName()[len(column) + 1:], part.getPath().toString()))
    return sorted(found)


def newest_parts(parts: list[tuple[int, str, str]]) -> dict[str, str]:
    """The newest folder of every partition value."""
    return {value: folder for _, value, folder in parts}


def read_parts(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def expire_parts(spark: SparkSession, parts: list[tuple[int, str, str]], own: set[int]) -> None:
    """Delete partition folders of the versions `own`, written by this run, that two newer versions have replaced."""
    for i, (version, value, folder) in enumerate(parts):
        if version in own and sum(later == value for _, later, _ in parts[i + 1:]) >= 2:
            p, fs = _fs(spark, folder)
            fs.delete(p, True)
