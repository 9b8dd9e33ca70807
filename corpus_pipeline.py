"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder with the other tables.  ``run`` applies
them all; between steps the documents are written as Parquet under the
session's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import decontaminate, lines, near_documents, quality, subwords
from botsift.llm.common import free_name, run_dir, table, written


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = free_name(docs, "verdict")
    trusted = quality.trusted_sample(docs, table(spark, folder, "labels"))
    return quality.judged(docs, trusted, verdict).where(F.col(verdict)["kept"]).select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; a document with nothing new goes whole."""
    repeats = free_name(docs, "repeats")
    left = lines.deduplicated(docs, run_dir(spark, "pipeline-lines"), repeats, keep_copies=False)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(repeats).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return left.select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_documents.one_of_each(docs, run_dir(spark, "pipeline-near"))


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a substantial part of benchmark text."""
    found = free_name(docs, "found")
    marked = decontaminate.find_contamination(docs, table(spark, folder, "benchmark"), found)
    return marked.where(~decontaminate.is_contaminated(F.col(found))).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    found = docs.select("doc_id", "text", subwords.round_trip(F.col("text"), subwords.shipped_encoding(spark, subwords.default_tokenizer())).alias("found"))
    return found.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"), F.col("found.ids").alias("ids"),
        (F.col("found.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate documents", near_dedup),
    ("benchmark decontamination", decontamination),
    ("token encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, out = table(spark, folder, "documents"), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), out, f"stage-{number}")
    return docs
