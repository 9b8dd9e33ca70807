"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.session import join_path, work_dir

#: Rows of a two- or three-column table that are still broadcast: about 50 MB once hashed.
BROADCAST_ROWS = 1_000_000
#: Text that a Python worker gets at a time; it holds several copies of it, and Spark's default is 64 MB.
BATCH_BYTES = "4m"


def small_batches(spark: SparkSession) -> None:
    """From now on, Python workers of this session get texts in batches of ``BATCH_BYTES``.

    The jobs call it by reading a table or taking a run folder; other callers
    of the operators may, if texts are long and executors small.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front as long as ``df`` has such a column (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as the Parquet table ``name`` of a run's folder, and read again.

    It cuts the lineage: a lost executor costs no more than the tasks it ran.
    """
    path = join_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_size(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str) -> DataFrame:
    """Join a wide table with a narrow written one, without moving the wide one if the other is small.

    ``right`` is counted first.  Up to ``BROADCAST_ROWS`` rows it is broadcast;
    beyond, both sides are shuffled and Spark splits keys that are too frequent.
    """
    small = right.count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right, on, how)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    small_batches(spark)
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, on storage that all executors share."""
    small_batches(spark)
    return work_dir(spark, name)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id's text, modulo ``divisor``; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
