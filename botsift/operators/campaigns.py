"""Copy-paste campaigns: texts that several accounts post, and accounts that post the same texts together."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.operators.activity import latest_post_versions
from botsift.operators.classes import FIRST_CLASSES_SQL
from botsift.operators.labels import labelled_classes
from botsift.session import checkpointed

#: Accounts are partners if they post this many texts together, each within so many seconds of the other.
SHARED_TEXTS, SECONDS = 3, 60


def clean_text(text: Column) -> Column:
    """The text without links, with single spaces between words; null if nothing is left."""
    clean = F.trim(F.regexp_replace(F.regexp_replace(text, r"https?://[^ \t\n\r]*", ""), r"[ \t\n\r]+", " "))
    return F.when(clean != "", clean)


def texts_shared_by_accounts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean texts that at least two accounts posted as their own, with posts, ``authors``, ``bots`` and time span.

    Posts are reduced to one row per text and author before they meet the
    labels, so neither a busy author nor a common text fills a task.
    """
    latest = latest_post_versions(posts.select("id", "user_id", "created_at", "text", "is_retweet", "collected_at"))
    own = latest.where(~F.coalesce("is_retweet", F.lit(False)) & F.col("user_id").isNotNull())
    per_author = own.select("user_id", "created_at", clean_text(F.col("text")).alias("text")).where("text is not null").groupBy("text", "user_id").agg(
        F.count("*").alias("posts"), F.min("created_at").alias("first_posted"), F.max("created_at").alias("last_posted"))
    bots = labelled_classes(labels).where("class = 1").select(F.col("id").alias("user_id"), "class")
    return per_author.join(bots, "user_id", "left").groupBy("text").agg(
        F.sum("posts").alias("posts"), F.count("*").alias("authors"), F.count("class").alias("bots"),
        F.min("first_posted").alias("first_posted"), F.max("last_posted").alias("last_posted")).where("authors > 1")


def _timed_texts(posts: DataFrame) -> DataFrame:
    """``account``, ``text`` (a 128-bit hash of the clean text) and ``time`` in microseconds of each post, without repeats."""
    latest = latest_post_versions(posts.select("id", "user_id", "created_at", "text", "collected_at"))
    rows = latest.select(F.col("user_id").alias("account"), F.unhex(F.md5(clean_text(F.col("text")))).alias("text"), F.unix_micros("created_at").alias("time"))
    return rows.dropna().distinct()


def partners(posts: DataFrame, shared_texts: int = SHARED_TEXTS, seconds: int = SECONDS) -> DataFrame:
    """Pairs of accounts ``a`` < ``b`` with at least ``shared_texts`` texts that both posted within ``seconds`` of each other.

    Time is cut into steps of ``seconds``: posts that are near enough share a
    text and one of two overlapping double steps.  One aggregation finds the
    double steps with company; accounts that have it on too few texts can have
    no partner and leave before posts are paired.
    """
    step = seconds * 1_000_000
    own = F.floor(F.col("time") / step)
    rows = checkpointed(_timed_texts(posts).withColumn("step", own))
    doubled = rows.select("account", "text", F.explode(F.array("step", F.col("step") + 1)).alias("step"))
    company = doubled.groupBy("text", "step").agg(F.min("account").alias("least"), F.max("account").alias("most")).where("least < most")
    often = doubled.join(company.select("text", "step"), ["text", "step"], "left_semi").groupBy("account").agg(
        F.count_distinct("text").alias("texts")).where(F.col("texts") >= shared_texts)
    left = rows.join(often.select("account"), "account", "left_semi")
    later = left.select("text", F.explode(F.array("step", F.col("step") - 1)).alias("step"), F.col("account").alias("other"), F.col("time").alias("after"))
    met = left.join(later, ["text", "step"]).where((F.col("after") - F.col("time")).between(0, step) & (F.col("account") != F.col("other")))
    texts = met.select(F.least("account", "other").alias("a"), F.greatest("account", "other").alias("b"), "text").distinct()
    return texts.groupBy("a", "b").agg(F.count("*").alias("texts")).where(F.col("texts") >= shared_texts).select("a", "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) of all nodes that links ``a``, ``b`` join, directly or through others.

    In each turn a node merges into the neighbour that a new random order puts
    first.  This takes away a good part of the nodes each time, so even a long
    chain needs few turns.
    """
    links = checkpointed(links.select("a", "b").where("a != b").distinct())
    merged = checkpointed(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    for turn in count():
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a")).toDF("node", "next")
        place = {c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("node")) for c in ("node", "next")}
        first = both.groupBy("node").agg(F.min(place["next"]).alias("first"))
        moved = checkpointed(first.select(F.col("node").alias("root"), F.least("first", place["node"])["node"].alias("to")))
        merged = checkpointed(merged.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        ends = links.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b")
        links = checkpointed(ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a != b").distinct())
    names = merged.groupBy("root").agg(F.min("node").alias("group"))
    return merged.join(names, "root").select("node", "group")


def coordinated_groups(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Accounts with partners, the group that chains of partners form, its size and its number of labelled bots."""
    pairs = checkpointed(partners(posts))
    own = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("partners"))
    bots = labelled_classes(labels).where("class = 1").select(F.col("id").alias("node"), "class")
    rows = checkpointed(connected_groups(pairs).join(own, "node").join(bots, "node", "left"))
    sizes = rows.groupBy("group").agg(F.count("*").alias("group_size"), F.count("class").alias("bots"))
    return rows.join(sizes, "group").select(F.col("node").alias("id_str"), F.col("group").alias("group_id"), "group_size", "partners", "bots")


_CLEAN_SQL = r"trim(regexp_replace(regexp_replace(text, 'https?://[^ \t\n\r]*', '', 'g'), '[ \t\n\r]+', ' ', 'g'), ' ')"

TEXTS_SHARED_BY_ACCOUNTS_SQL = f"""
WITH latest AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1),
own AS (SELECT user_id, created_at, {_CLEAN_SQL} AS text FROM latest WHERE is_retweet IS DISTINCT FROM true AND user_id IS NOT NULL)
SELECT text, count(*) AS posts, count(DISTINCT user_id) AS authors, count(DISTINCT user_id) FILTER (WHERE class = 1) AS bots,
       min(created_at) AS first_posted, max(created_at) AS last_posted
FROM own LEFT JOIN ({FIRST_CLASSES_SQL}) c ON c.id = user_id
WHERE text != '' GROUP BY text HAVING count(DISTINCT user_id) > 1
"""

COORDINATED_GROUPS_SQL = f"""
WITH RECURSIVE latest AS (SELECT * FROM timelines QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1),
own AS (SELECT DISTINCT user_id, created_at, {_CLEAN_SQL} AS text FROM latest WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
pairs AS (SELECT x.user_id AS a, y.user_id AS b FROM own x JOIN own y ON x.text = y.text AND x.user_id != y.user_id
          AND abs(epoch_us(x.created_at) - epoch_us(y.created_at)) <= 60000000
          WHERE x.text != '' GROUP BY ALL HAVING count(DISTINCT x.text) >= 3),
reach AS (SELECT a, a AS b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b),
grouped AS (SELECT a, min(b) AS group_id, count(DISTINCT b) AS group_size, count(DISTINCT b) FILTER (WHERE class = 1) AS bots
            FROM reach LEFT JOIN ({FIRST_CLASSES_SQL}) c ON c.id = b GROUP BY a)
SELECT g.a AS id_str, group_id, group_size, (SELECT count(*) FROM pairs p WHERE p.a = g.a) AS partners, bots FROM grouped g
"""
