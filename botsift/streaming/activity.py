"""Posting features kept current while crawled posts stream in.

One streaming aggregation on ``user_id`` keeps, per author, the mergeable
parts of every feature (counts, sums, sums of squares through Spark's
``avg``/``stddev_pop`` buffers, maxima, and the small sets of distinct clients
and languages) in the state store under the query's checkpoint.  In update
mode each micro-batch emits only the authors it touched; they replace their
old rows in a versioned feature table (one version per batch id), so a
restart from the checkpoint replays a batch onto the same earlier version and
nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsift.schemas import ACTIVITY_FEATURES, POST_SCHEMA
from botsift.session import join_path
from botsift.sources.versioned import VersionedTable


def _distinct_with_null(c: str) -> Column:
    # Client and language sets per author are small; exact distinct counts
    # are not available in streaming aggregations.
    return (F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))).cast("long")


def streaming_activity_aggregates(posts: DataFrame) -> DataFrame:
    """The 18 posting features as a streaming aggregation."""
    def share(c: str) -> Column:
        return F.avg(F.col(c).cast("double"))

    aggs = {
        "unique_sources": _distinct_with_null("source"),
        "replies_mean": share("is_reply"),
        "quotes_mean": share("is_quote"),
    }
    for name, col in [("hashtags", "hashtags_count"), ("mentions", "mentions_count"),
                      ("urls", "urls_count"), ("symbols", "symbols_count")]:
        aggs[f"{name}_mean"] = F.avg(F.col(col).cast("double"))
        aggs[f"{name}_std"] = F.stddev_pop(F.col(col).cast("double"))
    aggs.update({
        "sensitive_mean": share("sensitive"),
        "truncated_mean": share("truncated"),
        "langs_nunique": _distinct_with_null("lang"),
        "is_retweet_mean": share("is_retweet"),
        "media_mean": F.avg(F.col("media_count").cast("double")),
        "media_max": F.max("media_count"),
        "media_std": F.stddev_pop(F.col("media_count").cast("double")),
    })
    return (posts.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(*[c.alias(n) for n, c in aggs.items()])
            .select("user_id", *ACTIVITY_FEATURES))


def start_activity_stream(spark: SparkSession, source: str, out: str,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Start (or resume) the feature stream over Parquet post files arriving in ``source``.

    Progress and aggregation state live in ``out``/checkpoint; the feature table
    versions in ``out``/features.
    """
    table = VersionedTable(spark, join_path(out, "features"))
    posts = (spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))

    def merge(changed: DataFrame, batch_id: int) -> None:
        previous = table.read_before(batch_id)
        merged = changed if previous is None else (
            previous.join(changed.select("user_id"), "user_id", "left_anti").unionByName(changed))
        table.write(merged, batch_id)

    return (streaming_activity_aggregates(posts).writeStream.outputMode("update")
            .option("checkpointLocation", join_path(out, "checkpoint"))
            .foreachBatch(merge).start())


def current_features(spark: SparkSession, out: str) -> DataFrame | None:
    """The feature table after the last committed batch."""
    return VersionedTable(spark, join_path(out, "features")).read_latest()
