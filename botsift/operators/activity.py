"""Posting-behaviour features and post-table reports.

Every per-author feature set is ONE grouped aggregation over the post table:
Spark plans a partial aggregate in each scan task (map-side combine), an
exchange on ``user_id`` and a final aggregate; the exact distinct counts of
clients and languages add Catalyst's distinct rewrite (an expand and one more
exchange on author and value, itself combined map-side).  A very active
author — one account may own a third of all posts — therefore costs a few
partial rows per task, not one hot task.  Busiest hour and weekday come from
24 + 7 conditional counts inside that same aggregation, so they add no shuffle
and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions import hour_of, weekday_monday0
from botsift.schemas import ACTIVITY_FEATURES

COUNT_STATS = [("hashtags", "hashtags_count"), ("mentions", "mentions_count"),
               ("urls", "urls_count"), ("symbols", "symbols_count")]


def _share(flag: str) -> Column:
    """Share of true among non-null values; null when all are null."""
    return F.avg(F.col(flag).cast("double"))


def _distinct_with_null(c: str) -> Column:
    """Exact distinct values, a null counting as one more value when present."""
    return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("long"))).cast("long")


def _base_aggregates() -> dict[str, Column]:
    aggs = {
        "unique_sources": _distinct_with_null("source"),
        "replies_mean": _share("is_reply"),
        "quotes_mean": _share("is_quote"),
    }
    for name, col in COUNT_STATS:
        aggs[f"{name}_mean"] = F.avg(F.col(col).cast("double"))
        aggs[f"{name}_std"] = F.stddev_pop(F.col(col).cast("double"))
    aggs.update({
        "sensitive_mean": _share("sensitive"),
        "truncated_mean": _share("truncated"),
        "langs_nunique": _distinct_with_null("lang"),
        "is_retweet_mean": _share("is_retweet"),
        "media_mean": F.avg(F.col("media_count").cast("double")),
        "media_max": F.max("media_count"),
        "media_std": F.stddev_pop(F.col("media_count").cast("double")),
    })
    return aggs


def _authored(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("user_id").isNotNull())


def activity_features(posts: DataFrame) -> DataFrame:
    """The 18 posting features per author; every stored row counts."""
    aggs = _base_aggregates()
    return (_authored(posts).groupBy("user_id")
            .agg(*[c.alias(n) for n, c in aggs.items()])
            .select("user_id", *ACTIVITY_FEATURES))


NOTEBOOK_MAXIMA = ["hashtags_max", "mentions_max", "urls_max", "symbols_max"]


def activity_features_notebook(posts: DataFrame) -> DataFrame:
    """The 18 features plus the largest hashtag, mention, link and symbol counts."""
    aggs = _base_aggregates()
    for name, col in COUNT_STATS:
        aggs[f"{name}_max"] = F.max(col)
    return (_authored(posts).groupBy("user_id")
            .agg(*[c.alias(n) for n, c in aggs.items()])
            .select("user_id", *ACTIVITY_FEATURES, *NOTEBOOK_MAXIMA))


EXTENDED_COLUMNS = [
    "retweeted_by_mean", "retweeted_by_max", "retweeted_by_std", "favorited_by_mean",
    "favorited_by_max", "favorited_by_std", "reply_to_tweet_ratio", "reply_to_unique",
    "quotes_count", "dominating_hour", "dominating_day_of_week", "dominating_hour_share",
    "dominating_dayofweek_share", "tweets_per_lang",
]


def _argmax_first(counts: Column) -> Column:
    """0-based position of the largest count, the smallest position on ties."""
    return (F.array_position(counts, F.array_max(counts)) - 1).cast("int")


def activity_features_extended(posts: DataFrame) -> DataFrame:
    """The 18 features plus engagement, reply, busiest-time and per-language features.

    Busiest hour and weekday: the value with most rows (smallest on ties) and its
    share of all the author's rows; null for authors without timed rows.
    """
    hour = hour_of(F.col("created_at"))
    wday = weekday_monday0(F.col("created_at"))
    aggs = _base_aggregates()
    aggs.update({
        "retweeted_by_mean": F.avg(F.col("retweet_count").cast("double")),
        "retweeted_by_max": F.max("retweet_count"),
        "retweeted_by_std": F.stddev_pop(F.col("retweet_count").cast("double")),
        "favorited_by_mean": F.avg(F.col("favorite_count").cast("double")),
        "favorited_by_max": F.max("favorite_count"),
        "favorited_by_std": F.stddev_pop(F.col("favorite_count").cast("double")),
        "reply_to_tweet_ratio": _share("is_reply"),
        "reply_to_unique": F.count_distinct("reply_to"),
        "quotes_count": F.count(F.when(F.col("is_quote"), 1)),
        "_rows": F.count(F.lit(1)),
        "_timed": F.count("created_at"),
        "_hours": F.array(*[F.count(F.when(hour == h, 1)) for h in range(24)]),
        "_days": F.array(*[F.count(F.when(wday == d, 1)) for d in range(7)]),
    })
    grouped = (_authored(posts).groupBy("user_id")
               .agg(*[c.alias(n) for n, c in aggs.items()]))
    timed = F.col("_timed") > 0
    return grouped.select(
        "user_id", *ACTIVITY_FEATURES, *EXTENDED_COLUMNS[:9],
        F.when(timed, _argmax_first(F.col("_hours"))).alias("dominating_hour"),
        F.when(timed, _argmax_first(F.col("_days"))).alias("dominating_day_of_week"),
        F.when(timed, F.array_max("_hours") / F.col("_rows")).alias("dominating_hour_share"),
        F.when(timed, F.array_max("_days") / F.col("_rows")).alias("dominating_dayofweek_share"),
        F.try_divide(F.col("_rows").cast("double"), F.col("langs_nunique")).alias("tweets_per_lang"),
    )


def hour_weekday_histogram(posts: DataFrame) -> DataFrame:
    """Posts per (author, unit, value): unit ``hour`` (0-23) or ``weekday`` (0 = Monday)."""
    timed = posts.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    cells = F.array(
        F.struct(F.lit("hour").alias("unit"), hour_of(F.col("created_at")).alias("value")),
        F.struct(F.lit("weekday").alias("unit"), weekday_monday0(F.col("created_at")).alias("value")),
    )
    return (timed.select("user_id", F.inline(cells))
            .groupBy("user_id", "unit", "value").agg(F.count(F.lit(1)).alias("posts")))


def weekly_activity(posts: DataFrame) -> DataFrame:
    """Posts and distinct authors per calendar week starting Monday 00:00 UTC."""
    return (posts.filter(F.col("created_at").isNotNull())
            .groupBy(F.date_trunc("week", F.col("created_at")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors")))


def daily_active_accounts(posts: DataFrame) -> DataFrame:
    """Posts and distinct authors per UTC calendar day."""
    return (posts.filter(F.col("created_at").isNotNull())
            .groupBy(F.to_date(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors")))


# Sketches have 2**14 registers: a standard error of 0.8%, and exact counts for small groups.
SKETCH_BITS = 14


def approx_daily_active_accounts(posts: DataFrame) -> DataFrame:
    """Posts per day and an estimate of distinct authors within 5%, in one pass over the posts."""
    return (posts.filter(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)), F.lit(0)).alias("authors_estimate")))


def approx_reply_targets_per_account(posts: DataFrame) -> DataFrame:
    """Replies per author and an estimate of distinct reply targets; a sketch grows
    with an author's targets up to a fixed size."""
    return (_authored(posts).groupBy("user_id")
            .agg(F.count("reply_to").alias("replies"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("reply_to", SKETCH_BITS)), F.lit(0)).alias("targets_estimate")))


def distinct_accounts_count(posts: DataFrame) -> DataFrame:
    """Rows, distinct post ids and distinct authors of the post table."""
    return posts.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("posts"),
                     F.count_distinct("user_id").alias("authors"))


def busiest_author(posts: DataFrame) -> str | None:
    """The author with most rows (smallest id on ties): a top-1 over per-author counts.

    Spark runs it as a partial count, one exchange and a per-task top-1; only
    one id reaches the driver.
    """
    row = (_authored(posts).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("user_id")).select("user_id").first())
    return None if row is None else row[0]


def reply_flag_value_counts(posts: DataFrame, user_id: str) -> DataFrame:
    """Frequency of each ``is_reply`` value among one author's rows, most frequent first."""
    return (posts.filter(F.col("user_id") == F.lit(user_id))
            .groupBy("is_reply").agg(F.count(F.lit(1)).alias("posts"))
            .orderBy(F.desc("posts"), F.asc_nulls_last("is_reply")))


def lookup_account_posts(posts: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Every stored post of the given authors (exact text match, repeats kept)."""
    return posts.filter(F.col("user_id").isin(list(ids)))


def preview_posts(posts: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` posts by posting time (nulls last), post id and crawl time."""
    return posts.orderBy(F.asc_nulls_last("created_at"), F.asc("id"), F.asc("collected_at")).limit(n)


def top_reply_targets(posts: DataFrame, k: int = 100) -> DataFrame:
    """Accounts receiving the most replies, ranked 1..k (replies desc, id asc).

    The ranking is a distributed top-k (per-task top-k, then a merge of k rows
    per task); only the k winners get their rank numbers.
    """
    per_target = (posts.filter(F.col("is_reply") & F.col("reply_to").isNotNull())
                  .groupBy("reply_to")
                  .agg(F.count(F.lit(1)).alias("replies"),
                       F.count_distinct("user_id").alias("repliers")))
    top = per_target.orderBy(F.desc("replies"), F.asc("reply_to")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("replies"), F.asc("reply_to")))
    return top.select(rank.cast("int").alias("rank"), "reply_to", "replies", "repliers")


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """One row per post id: its most recent crawl (exact repeats collapse).

    ``max_by`` over the whole row aggregates partially in each task, so a post
    crawled many times never gathers its versions in one place.
    """
    cols = list(posts.columns)
    latest = (posts.groupBy("id")
              .agg(F.max_by(F.struct(*cols), F.col("collected_at")).alias("row")))
    return latest.select("row.*")


ACTIVITY_FEATURES_SQL = """
SELECT user_id,
  CAST(count(DISTINCT source) + max(CASE WHEN source IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unique_sources,
  avg(CAST(is_reply AS DOUBLE)) AS replies_mean,
  avg(CAST(is_quote AS DOUBLE)) AS quotes_mean,
  avg(CAST(hashtags_count AS DOUBLE)) AS hashtags_mean, stddev_pop(hashtags_count) AS hashtags_std,
  avg(CAST(mentions_count AS DOUBLE)) AS mentions_mean, stddev_pop(mentions_count) AS mentions_std,
  avg(CAST(urls_count AS DOUBLE)) AS urls_mean, stddev_pop(urls_count) AS urls_std,
  avg(CAST(symbols_count AS DOUBLE)) AS symbols_mean, stddev_pop(symbols_count) AS symbols_std,
  avg(CAST(sensitive AS DOUBLE)) AS sensitive_mean,
  avg(CAST(truncated AS DOUBLE)) AS truncated_mean,
  CAST(count(DISTINCT lang) + max(CASE WHEN lang IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS langs_nunique,
  avg(CAST(is_retweet AS DOUBLE)) AS is_retweet_mean,
  avg(CAST(media_count AS DOUBLE)) AS media_mean, max(media_count) AS media_max,
  stddev_pop(media_count) AS media_std
FROM posts WHERE user_id IS NOT NULL GROUP BY user_id
"""

HOUR_WEEKDAY_HISTOGRAM_SQL = """
SELECT user_id, 'hour' AS unit, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS value,
       count(*) AS posts
FROM posts WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
UNION ALL
SELECT user_id, 'weekday' AS unit, CAST(isodow(created_at AT TIME ZONE 'UTC') - 1 AS INTEGER) AS value,
       count(*) AS posts
FROM posts WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""

WEEKLY_ACTIVITY_SQL = """
SELECT date_trunc('week', created_at AT TIME ZONE 'UTC') AS week_start,
       count(*) AS posts, count(DISTINCT user_id) AS authors
FROM posts WHERE created_at IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_ACCOUNTS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
       count(DISTINCT user_id) AS authors
FROM posts WHERE created_at IS NOT NULL GROUP BY 1
"""

DISTINCT_ACCOUNTS_COUNT_SQL = """
SELECT count(*) AS rows, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS authors FROM posts
"""

TOP_REPLY_TARGETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, reply_to) AS INTEGER) AS rank,
       reply_to, count(*) AS replies, count(DISTINCT user_id) AS repliers
FROM posts WHERE is_reply AND reply_to IS NOT NULL
GROUP BY reply_to QUALIFY rank <= 100
"""

LATEST_POST_VERSIONS_SQL = """
SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1
"""

PREVIEW_POSTS_SQL = """
SELECT * FROM posts ORDER BY created_at ASC NULLS LAST, id, collected_at LIMIT 20
"""

BUSIEST_AUTHOR_SQL = """
SELECT user_id FROM posts WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY count(*) DESC, user_id LIMIT 1
"""

LOOKUP_ACCOUNT_POSTS_SQL = f"""
SELECT * FROM posts WHERE user_id IN (({BUSIEST_AUTHOR_SQL}), '0')
"""

REPLY_FLAG_VALUE_COUNTS_SQL = f"""
SELECT is_reply, count(*) AS posts FROM posts WHERE user_id = ({BUSIEST_AUTHOR_SQL})
GROUP BY is_reply ORDER BY posts DESC, is_reply ASC NULLS LAST
"""

_BASE_SELECT = ACTIVITY_FEATURES_SQL.split("FROM posts")[0].replace("SELECT user_id,", "", 1)

ACTIVITY_FEATURES_NOTEBOOK_SQL = f"""
SELECT user_id, {_BASE_SELECT.strip().rstrip(',')},
  max(hashtags_count) AS hashtags_max, max(mentions_count) AS mentions_max,
  max(urls_count) AS urls_max, max(symbols_count) AS symbols_max
FROM posts WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACTIVITY_FEATURES_EXTENDED_SQL = f"""
WITH base AS (
  SELECT user_id, {_BASE_SELECT.strip().rstrip(',')},
    avg(CAST(retweet_count AS DOUBLE)) AS retweeted_by_mean, max(retweet_count) AS retweeted_by_max,
    stddev_pop(retweet_count) AS retweeted_by_std,
    avg(CAST(favorite_count AS DOUBLE)) AS favorited_by_mean, max(favorite_count) AS favorited_by_max,
    stddev_pop(favorite_count) AS favorited_by_std,
    avg(CAST(is_reply AS DOUBLE)) AS reply_to_tweet_ratio,
    count(DISTINCT reply_to) AS reply_to_unique,
    count(*) FILTER (WHERE is_quote) AS quotes_count,
    count(*) AS total_rows
  FROM posts WHERE user_id IS NOT NULL GROUP BY user_id),
h AS (SELECT user_id, hour(created_at AT TIME ZONE 'UTC') AS v, count(*) AS n FROM posts
      WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, v) = 1),
d AS (SELECT user_id, isodow(created_at AT TIME ZONE 'UTC') - 1 AS v, count(*) AS n FROM posts
      WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, v) = 1)
SELECT b.* EXCLUDE (total_rows),
  CAST(h.v AS INTEGER) AS dominating_hour, CAST(d.v AS INTEGER) AS dominating_day_of_week,
  h.n / b.total_rows AS dominating_hour_share, d.n / b.total_rows AS dominating_dayofweek_share,
  b.total_rows / b.langs_nunique AS tweets_per_lang
FROM base b LEFT JOIN h USING (user_id) LEFT JOIN d USING (user_id)
"""
