"""Parquet tables: the columnar store for inputs and every stage result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.session import join_path, path_exists


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replacing) a Parquet table; Spark's commit protocol writes ``_SUCCESS``
    only when every task has committed."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table counts as complete only when its commit marker exists."""
    return path_exists(spark, join_path(path, "_SUCCESS"))


def table_version(spark: SparkSession, path: str) -> str:
    """Folder time, file count and bytes of a table, which change when it is written again."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(jpath)
    return f"{fs.getFileStatus(jpath).getModificationTime()}-{size.getFileCount()}-{size.getLength()}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table and continue from the written copy (cuts the lineage)."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
