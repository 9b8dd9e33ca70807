"""Automation signals in posting behaviour: repeated texts and regular posting gaps.

Both work on the latest version of each post (re-crawls of one post count once).

Repeated texts: posts are grouped by (author, text key), then by author.  The
text key is a pair of independent 64- and 32-bit hashes, so the shuffle moves
12 bytes per distinct text instead of the text itself.

Posting gaps: consecutive-post gaps need posts in time order per author, and a
window partitioned by author alone would put the busiest author in one task.
Posts are therefore range-partitioned on (author, time) — a heavy author is
cut into several ranges — gaps are taken inside each (range, author) piece,
and the one gap between neighbouring pieces of an author is added from a
small per-piece table.  The sum of gaps telescopes to last minus first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.operators.activity import latest_post_versions


def duplicate_text_share(posts: DataFrame) -> DataFrame:
    """Per author: posts, distinct texts, posts repeating an earlier text, and their share."""
    hashed = posts.select("id", "user_id", "collected_at",
                          F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("k1"),
                          F.when(F.col("text").isNotNull(), F.hash("text")).alias("k2"))
    keyed = latest_post_versions(hashed).filter(F.col("user_id").isNotNull())
    per_text = keyed.groupBy("user_id", "k1", "k2").agg(F.count(F.lit(1)).alias("n"))
    per_author = per_text.groupBy("user_id").agg(
        F.sum("n").alias("posts"),
        F.count(F.when(F.col("k1").isNotNull(), 1)).alias("distinct_texts"),
        F.sum(F.when(F.col("k1").isNotNull(), F.col("n"))).alias("_with_text"))
    dup = F.coalesce(F.col("_with_text"), F.lit(0)) - F.col("distinct_texts")
    return per_author.select("user_id", F.col("posts").cast("long"), F.col("distinct_texts").cast("long"),
                             dup.cast("long").alias("duplicate_posts"),
                             (dup / F.col("posts")).alias("duplicate_share"))


def posting_gap_stats(posts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per author with at least one timed post: posts, and over the gaps between
    consecutive posting times (seconds) their mean, population deviation and
    coefficient of variation (null with fewer than two posts)."""
    spark = posts.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    narrow = posts.select("id", "user_id", "created_at", "collected_at")
    timed = (latest_post_versions(narrow).filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
             .select("user_id", (F.unix_micros("created_at") / 1e6).alias("t")))
    ranged = timed.repartitionByRange(n, "user_id", "t").withColumn("_range", F.spark_partition_id())
    gap = F.col("t") - F.lag("t").over(Window.partitionBy("_range", "user_id").orderBy("t"))
    inside = (ranged.withColumn("g", gap)
              .groupBy("_range", "user_id")
              .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"),
                   F.coalesce(F.sum(F.col("g") * F.col("g")), F.lit(0.0)).alias("sq")))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("user_id").orderBy("_range"))
    pieces = inside.withColumn("b", between)
    per_author = pieces.groupBy("user_id").agg(
        F.sum("n").alias("posts"), F.min("first").alias("first"), F.max("last").alias("last"),
        (F.sum("sq") + F.coalesce(F.sum(F.col("b") * F.col("b")), F.lit(0.0))).alias("sq"))
    k = F.col("posts") - 1
    mean = F.when(k > 0, (F.col("last") - F.col("first")) / k)
    var = F.greatest(F.col("sq") / k - mean * mean, F.lit(0.0))
    std = F.when(k > 0, F.sqrt(var))
    return per_author.select("user_id", F.col("posts").cast("long"), mean.alias("mean_gap_seconds"),
                             std.alias("std_gap_seconds"),
                             F.when(mean > 0, std / mean).alias("gap_cv"))


DUPLICATE_TEXT_SHARE_SQL = """
WITH latest AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1)
SELECT user_id, count(*) AS posts, count(DISTINCT text) AS distinct_texts,
       count(text) - count(DISTINCT text) AS duplicate_posts,
       (count(text) - count(DISTINCT text)) / count(*) AS duplicate_share
FROM latest WHERE user_id IS NOT NULL GROUP BY user_id
"""

POSTING_GAP_STATS_SQL = """
WITH latest AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1),
g AS (SELECT user_id, epoch_us(created_at) / 1e6 AS t,
             epoch_us(created_at) / 1e6 - lag(epoch_us(created_at) / 1e6) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
      FROM latest WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT user_id, count(*) AS posts, avg(gap) AS mean_gap_seconds, stddev_pop(gap) AS std_gap_seconds,
       CASE WHEN avg(gap) > 0 THEN stddev_pop(gap) / avg(gap) END AS gap_cv
FROM g GROUP BY user_id
"""
