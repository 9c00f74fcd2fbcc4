"""Writing tables: whole-table writes, dynamic partition overwrite and idempotent appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F


def by_partition(df: DataFrame, columns: list[str]) -> DataFrame:
    """`df` with the rows of each partition folder brought together, so that few files are written.

    Spark sizes the tasks at run time and splits a large folder over several.
    """
    return df.hint("rebalance", *(F.col(c) for c in columns))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet at `path` and return the written table."""
    if partition_by:
        w = by_partition(df, partition_by).write.mode(mode).partitionBy(*partition_by)
    else:
        w = df.write.mode(mode)
    w.parquet(path)
    return read_back(df, path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table at `path`, with the columns of `df`, whose rows were written there.

    The schema is declared, since a table without rows has no file that could tell it.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as JSON lines (one object per row), splittable for later reads.

    Timestamps keep microseconds (the default format stops at milliseconds).
    """
    w = df.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of `path` that `df` holds rows for."""
    (by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists at `path` on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def own_partitions(table: DataFrame, df: DataFrame, partition_by: list[str]) -> DataFrame:
    """The rows of a partitioned table in the partitions that `df` has rows for; no other folder is read.

    The partition values reach the Spark driver, which keeps a list of the table's folders anyway.
    """
    if not partition_by:
        return table
    wanted = F.lit(False)
    for values in df.select(*partition_by).distinct().collect():
        same = F.lit(True)
        for column, value in zip(partition_by, values, strict=True):
            same = same & (F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
        wanted = wanted | same
    return table.where(wanted)


def append_new(df: DataFrame, path: str, key: str, partition_by: list[str] | None = None) -> int:
    """Append the rows of `df` whose `key` is not yet in the table at `path`.

    Rerunning with the same input adds nothing.  In a partitioned table a key must always fall in the same partition:
    only the partitions that `df` has rows for are read.  Returns the rows appended.
    """
    spark = df.sparkSession
    new = df
    if table_exists(spark, path):
        existing = own_partitions(read_back(df.select(key, *(partition_by or [])), path), df, partition_by or [])
        new = df.join(existing.select(key).distinct(), key, "left_anti")
    if partition_by:
        new = by_partition(new, partition_by)
    obs = Observation("appended")
    w = new.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get.get("rows") or 0)


def remove_own_partitions(spark: SparkSession, table_path: str, column: str, values: list) -> None:
    """Delete partition folders `column=value` of a table this run wrote itself."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for v in values:
        p = jvm.org.apache.hadoop.fs.Path(f"{table_path}/{column}={v}")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)


__all__ = ["by_partition", "write_table", "read_back", "write_json_lines", "overwrite_partitions", "table_exists", "own_partitions", "append_new",
           "remove_own_partitions"]
