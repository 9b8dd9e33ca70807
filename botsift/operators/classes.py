"""Reports that compare bot and other accounts.

Posts are pre-aggregated per author (and hour or client) before they meet the
labels, so the join sees one row per author and key instead of every post, and
a hot author is reduced map-side.  The labels side is never broadcast blindly;
adaptive execution switches to a broadcast join only when the runtime size is
under Spark's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions import hour_of, is_bot, listed_count_band, parse_profile_time
from botsift.operators.activity import ACTIVITY_FEATURES_SQL, activity_features
from botsift.operators.labels import labelled_classes
from botsift.session import checkpointed

CLASS_MEANS = ["replies_mean", "is_retweet_mean", "hashtags_mean", "hashtags_std", "unique_sources"]


def bot_vs_human_activity(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Accounts and mean posting features per class (1 = first label exactly ``bot``)."""
    feats = activity_features(posts)
    classes = labelled_classes(labels).withColumnRenamed("id", "user_id")
    joined = feats.join(classes, "user_id", "inner")
    return (joined.groupBy("class")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 *[F.avg(F.col(c).cast("double")).alias(c) for c in CLASS_MEANS]))


def _with_class_share(per_class: DataFrame) -> DataFrame:
    """Add ``share`` = posts / all posts of the class.

    ``per_class`` is already aggregated to at most 24 hours per class, so the
    per-class window runs on that small table and the post-side plan is not
    evaluated twice.
    """
    total = F.sum("posts").over(Window.partitionBy("class"))
    return per_class.withColumn("share", F.col("posts") / total)


def hourly_profile_by_class(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Posts per (class, UTC hour) and the share of the class's posts."""
    per_author_hour = (posts.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
                       .groupBy("user_id", hour_of(F.col("created_at")).alias("hour"))
                       .agg(F.count(F.lit(1)).alias("n")))
    classes = labelled_classes(labels).withColumnRenamed("id", "user_id")
    joined = per_author_hour.join(classes, "user_id", "inner")
    per_hour = joined.groupBy("class", "hour").agg(F.sum("n").alias("posts"))
    return _with_class_share(per_hour).select("class", "hour", "posts", "share")


def source_mix_by_class(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Posts, authors and post share per (class, posting client); null is a client value."""
    per_author_source = (posts.filter(F.col("user_id").isNotNull())
                         .groupBy("user_id", "source").agg(F.count(F.lit(1)).alias("n")))
    classes = labelled_classes(labels).withColumnRenamed("id", "user_id")
    joined = per_author_source.join(classes, "user_id", "inner")
    per_source = checkpointed(joined.groupBy("class", "source")
                              .agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors")))
    # Clients can be many, so a window over a class would be one huge task; the totals are one row per class.
    totals = per_source.groupBy("class").agg(F.sum("posts").alias("total"))
    return (per_source.join(F.broadcast(totals), "class")
            .select("class", "source", "posts", "authors", (F.col("posts") / F.col("total")).alias("share")))


def source_switching_by_class(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Authors per class, and those who posted from more than one client within a UTC day.

    Two different clients show as a least and a greatest one, so a day keeps
    two values however many posts it has.
    """
    days = (posts.dropna(subset=["user_id", "created_at", "source"]).groupBy("user_id", F.to_date("created_at").alias("day"))
            .agg((F.min("source") != F.max("source")).alias("switched")))
    authors = days.groupBy("user_id").agg(F.max("switched").alias("switched"))
    classes = labelled_classes(labels).withColumnRenamed("id", "user_id")
    counts = authors.join(classes, "user_id").groupBy("class").agg(F.count("*").alias("authors"), F.count_if("switched").alias("switchers"))
    return counts.withColumn("share", F.col("switchers") / F.col("authors"))


def _bot_share(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum(is_bot(F.col("label"))).cast("long").alias("bots"))
            .withColumn("bot_share", F.col("bots") / F.col("accounts")))


def listed_count_bands(prepared: DataFrame) -> DataFrame:
    """Accounts, bots and bot share per list-count band (null band included)."""
    return _bot_share(prepared.withColumn("band", listed_count_band(F.col("listed_count"))), "band")


def bot_share_by_signup_year(prepared: DataFrame) -> DataFrame:
    """Accounts, bots and bot share per UTC creation year (null when unreadable)."""
    year = F.year(parse_profile_time(F.col("created_at"))).cast("int")
    return _bot_share(prepared.withColumn("year", year), "year")


QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_follower_quantiles_by_class(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate follower-count quantiles per class from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and task; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    agg = (prepared.filter(F.col("followers_count").isNotNull())
           .groupBy(is_bot(F.col("label")).alias("class"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("followers_count", QUANTILES, accuracy).alias("values")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (agg.select("class", "n", F.arrays_zip(qs.alias("q"), F.col("values").alias("value")).alias("z"))
            .select("class", F.inline("z"), "n")
            .select("class", F.col("q").cast("double").alias("q"), "n", F.col("value").cast("long").alias("value")))


FIRST_CLASSES_SQL = """
SELECT id, CAST(CASE WHEN label = 'bot' THEN 1 ELSE 0 END AS INTEGER) AS class FROM account_labels
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
"""

BOT_VS_HUMAN_ACTIVITY_SQL = """
WITH f AS ({activity}), c AS ({classes})
SELECT c.class, count(*) AS accounts, avg(replies_mean) AS replies_mean,
       avg(is_retweet_mean) AS is_retweet_mean, avg(hashtags_mean) AS hashtags_mean,
       avg(hashtags_std) AS hashtags_std, avg(CAST(unique_sources AS DOUBLE)) AS unique_sources
FROM f JOIN c ON c.id = f.user_id GROUP BY c.class
""".format(activity=ACTIVITY_FEATURES_SQL, classes=FIRST_CLASSES_SQL)

HOURLY_PROFILE_BY_CLASS_SQL = """
WITH c AS ({classes}),
h AS (SELECT c.class, CAST(hour(p.created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS posts
      FROM posts p JOIN c ON c.id = p.user_id WHERE p.created_at IS NOT NULL GROUP BY ALL)
SELECT class, hour, posts, posts / sum(posts) OVER (PARTITION BY class) AS share FROM h
""".format(classes=FIRST_CLASSES_SQL)

SOURCE_MIX_BY_CLASS_SQL = """
WITH c AS ({classes}),
s AS (SELECT c.class, p.source, count(*) AS posts, count(DISTINCT p.user_id) AS authors
      FROM posts p JOIN c ON c.id = p.user_id GROUP BY ALL)
SELECT class, source, posts, authors, posts / sum(posts) OVER (PARTITION BY class) AS share FROM s
""".format(classes=FIRST_CLASSES_SQL)

SOURCE_SWITCHING_BY_CLASS_SQL = """
WITH c AS ({classes}),
d AS (SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT source) > 1 AS switched
      FROM posts WHERE created_at IS NOT NULL AND source IS NOT NULL GROUP BY ALL),
a AS (SELECT user_id, bool_or(switched) AS switched FROM d GROUP BY user_id)
SELECT class, count(*) AS authors, count(*) FILTER (WHERE switched) AS switchers, count(*) FILTER (WHERE switched) / count(*) AS share
FROM a JOIN c ON c.id = a.user_id GROUP BY class
""".format(classes=FIRST_CLASSES_SQL)


def _duck_profile_time(col: str) -> str:
    """DuckDB text-to-timestamp for platform or ISO time text (UTC)."""
    return (f"CASE WHEN regexp_full_match({col}, '[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}') "
            f"THEN try_strptime(substr({col}, 5), '%b %d %H:%M:%S %z %Y') "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END")


PREPARED_ACCOUNTS_SQL = f"""
SELECT a.*, f.label, {_duck_profile_time('a.status.created_at')} AS last_status_date
FROM accounts a JOIN (SELECT id, label FROM account_labels
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1) f ON f.id = a.id_str
WHERE {_duck_profile_time('a.status.created_at')} IS NOT NULL
"""

LISTED_COUNT_BANDS_SQL = f"""
SELECT CASE WHEN listed_count < 0 THEN NULL WHEN listed_count <= 100 THEN '100'
            WHEN listed_count <= 500 THEN '500' WHEN listed_count <= 2000 THEN '2000'
            WHEN listed_count <= 5000 THEN '5000' WHEN listed_count <= 10000 THEN '10000'
            WHEN listed_count IS NOT NULL THEN 'inf' END AS band,
       count(*) AS accounts, CAST(count(*) FILTER (WHERE label = 'bot') AS BIGINT) AS bots,
       count(*) FILTER (WHERE label = 'bot') / count(*) AS bot_share
FROM ({PREPARED_ACCOUNTS_SQL}) GROUP BY 1
"""

BOT_SHARE_BY_SIGNUP_YEAR_SQL = f"""
SELECT CAST(year({_duck_profile_time('created_at')} AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(*) AS accounts, CAST(count(*) FILTER (WHERE label = 'bot') AS BIGINT) AS bots,
       count(*) FILTER (WHERE label = 'bot') / count(*) AS bot_share
FROM ({PREPARED_ACCOUNTS_SQL}) GROUP BY 1
"""
