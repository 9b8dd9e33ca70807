"""Weekly hashtag trends with and without the posts of likely bots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.operators.activity import latest_post_versions
from botsift.operators.ordered import running_totals
from botsift.operators.scores import LATEST_SCORES_SQL, latest_scores


def trends_without_bots(posts: DataFrame, scores: DataFrame, model: str = "boosted", top: int = 10) -> DataFrame:
    """Each week's ``top`` hashtags by posts, and those by posts of authors whom ``model`` doesn't take for bots.

    Hashtags have exact ranks in both orders, however far down, so a trend that
    bots made shows where it would stand without them.
    """
    latest = latest_post_versions(posts.select("id", "user_id", "created_at", "hashtags", "collected_at")).where("created_at is not null")
    # An author's posts become one row per week and hashtag before they meet the scores.
    tags = latest.select("user_id", F.date_trunc("week", "created_at").alias("week_start"), F.explode(F.array_distinct("hashtags")).alias("hashtag"))
    counts = tags.where("hashtag is not null").groupBy("user_id", "week_start", "hashtag").agg(F.count("*").alias("posts"))
    bots = latest_scores(scores.where(F.col("model") == model)).where("probability > 0.5").select(F.col("id_str").alias("user_id"), F.lit(1).alias("bot"))
    weekly = counts.join(bots, "user_id", "left").groupBy("week_start", "hashtag").agg(
        F.sum("posts").alias("posts"), F.coalesce(F.sum(F.when(F.col("bot") == 1, F.col("posts"))), F.lit(0)).alias("bot_posts"))
    others = F.col("posts") - F.col("bot_posts")
    ranked = running_totals(weekly.withColumn("_one", F.lit(1)), ["week_start"], [F.desc("posts"), F.asc("hashtag")], {"rank": "_one"})
    ranked = running_totals(ranked.withColumn("_others", others), ["week_start"], [F.desc("_others"), F.asc("hashtag")], {"rank_without_bots": "_one"})
    without = F.when(F.col("_others") > 0, F.col("rank_without_bots"))
    return ranked.where((F.col("rank") <= top) | (without <= top)).select(
        "week_start", "hashtag", "posts", "bot_posts", F.col("rank").cast("int"), without.cast("int").alias("rank_without_bots"))


TRENDS_WITHOUT_BOTS_SQL = f"""
WITH latest AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1),
tags AS (SELECT DISTINCT id, user_id, date_trunc('week', created_at) AS week_start, unnest(hashtags) AS hashtag FROM latest WHERE created_at IS NOT NULL),
bots AS (SELECT id_str FROM ({LATEST_SCORES_SQL}) WHERE model = 'boosted' AND probability > 0.5),
weekly AS (SELECT week_start, hashtag, count(*) AS posts, count(b.id_str) AS bot_posts
           FROM tags LEFT JOIN bots b ON b.id_str = user_id WHERE hashtag IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY posts DESC, hashtag) AS rank,
                  row_number() OVER (PARTITION BY week_start ORDER BY posts - bot_posts DESC, hashtag) AS other FROM weekly)
SELECT week_start, hashtag, posts, bot_posts, rank, CASE WHEN posts > bot_posts THEN other END AS rank_without_bots
FROM ranked WHERE rank <= 10 OR (posts > bot_posts AND other <= 10)
"""
