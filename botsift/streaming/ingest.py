"""Ingest raw dump files as they land: validate, type, append, quarantine.

The file source hands each new CSV file to exactly one micro-batch (files
with quoted newlines are read whole, so a file never straddles batches).
Each batch numbers its records per file, splits valid from invalid records
and writes both outputs into folders named by the batch id, replacing any
earlier attempt of that batch; the final tables are the union of all batch
folders, so a restart never loses or duplicates a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsift.operators.dump import NORMALIZED_COLUMNS, QUARANTINE_COLUMNS, split_dump
from botsift.schemas import DUMP_COLUMNS, DUMP_SCHEMA
from botsift.session import join_path
from botsift.sources.files import NO_NULL_TEXT


def start_dump_ingest(spark: SparkSession, source: str, out: str, files_per_batch: int = 1,
                      encoding: str = "UTF-8") -> StreamingQuery:
    """Start (or resume) ingesting dump CSV files arriving in ``source``."""
    raw = (spark.readStream.schema(DUMP_SCHEMA)
           .options(header=False, multiLine=True, quote='"', escape='"', encoding=encoding,
                    nullValue=NO_NULL_TEXT, ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False, maxFilesPerTrigger=files_per_batch)
           .csv(source)
           .select(*DUMP_COLUMNS, F.col("_metadata.file_name").alias("source_file"),
                   F.col("_metadata.file_path").alias("_file")))

    def step(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("_mid", F.monotonically_increasing_id()).persist()
        firsts = numbered.groupBy("_file").agg(F.min("_mid").alias("_first"))
        # One row per file of the batch: bounded, so it is broadcast.
        records = (numbered.join(F.broadcast(firsts), "_file")
                   .withColumn("line_no", F.col("_mid") - F.col("_first") + 1)
                   .drop("_mid", "_first", "_file"))
        valid, rejects = split_dump(records)
        valid.write.mode("overwrite").parquet(join_path(out, "posts", f"batch={batch_id}"))
        rejects.write.mode("overwrite").parquet(join_path(out, "quarantine", f"batch={batch_id}"))
        numbered.unpersist()

    return (raw.writeStream.option("checkpointLocation", join_path(out, "checkpoint"))
            .foreachBatch(step).start())


def ingested_posts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(join_path(out, "posts")).select(*NORMALIZED_COLUMNS)


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(join_path(out, "quarantine")).select(*QUARANTINE_COLUMNS)
