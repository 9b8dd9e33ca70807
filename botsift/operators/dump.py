"""Raw crawl dumps: validation, typing, quarantine and merge into the post table.

Validation is a row-local projection (no shuffle).  The merge drops the stored
posts that the batch has anew and adds the batch, so its cost beyond reading and
writing the table grows with the batch alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions.dump import first_failure, typed_columns
from botsift.schemas import POST_COLUMNS
from botsift.sources.versioned import VersionedTable

NORMALIZED_COLUMNS = [
    "source_file", "line_no", "id", "user_id", "created_at", "source", "lang", "text", "is_reply",
    "is_quote", "is_retweet", "sensitive", "truncated", "hashtags", "hashtags_count", "mentions",
    "mentions_count", "urls", "urls_count", "symbols_count", "media_count", "polls_count",
    "reply_to", "quote_of", "retweeted_author", "retweet_count", "favorite_count", "reply_count",
    "quote_count", "symbols",
]

QUARANTINE_COLUMNS = ["source_file", "line_no", "raw_id", "reason"]

DEFAULT_BATCH_TIME = dt.datetime(2020, 7, 15, tzinfo=dt.timezone.utc)


def check_dump(dump: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing column in dump order, null for a valid record."""
    return dump.withColumn("reason", first_failure())


def normalize(checked: DataFrame) -> DataFrame:
    """Typed, snake-case post rows of the valid records, keyed by file and line."""
    return (checked.filter(F.col("reason").isNull())
            .select("source_file", "line_no", *typed_columns())
            .select(*NORMALIZED_COLUMNS))


def quarantine(checked: DataFrame) -> DataFrame:
    """Invalid records with their raw id text and reason."""
    return (checked.filter(F.col("reason").isNotNull())
            .select("source_file", "line_no", F.col("ID").alias("raw_id"), "reason"))


def split_dump(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantine rows): together they cover every record once."""
    checked = check_dump(dump)
    return normalize(checked), quarantine(checked)


def merge_batch(target: DataFrame, valid: DataFrame,
                batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The post table, of one row per id, after a batch.

    A batch row (the last by file and line) replaces the stored row and is
    stamped ``batch_time``; other stored rows stay as they are.  Only the
    batch's ids meet the stored posts, so a small batch doesn't move those.
    """
    stamped = valid.withColumn("collected_at", F.lit(batch_time).cast("timestamp"))
    last = F.max_by(F.struct(*POST_COLUMNS), F.struct("source_file", "line_no"))
    batch = stamped.groupBy("id").agg(last.alias("row")).select("row.*")
    return target.select(*POST_COLUMNS).join(valid.select("id"), "id", "left_anti").select(*POST_COLUMNS).unionByName(batch)


def upsert_into_table(dump: DataFrame, posts: VersionedTable, quarantine_path: str,
                      batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Merge a dump batch into a post table that has a version already.

    The merged table is written once, as the next version, which readers see
    when it is complete: a run that stops halfway loses no post and can be
    started again.  Invalid records are written to ``quarantine_path``.
    Re-running with the same batch yields the same table.
    """
    valid, rejects = split_dump(dump)
    rejects.write.mode("overwrite").parquet(quarantine_path)
    posts.append(merge_batch(posts.read_latest(), valid, batch_time))
    return posts.read_latest()


def _duckdb_check(name: str) -> str:
    from botsift.functions.dump import COUNT_COLUMNS, FLAG_COLUMNS, OPTIONAL_ID_COLUMNS
    q = f'"{name}"'
    if name in ("ID", "userID"):
        return f"coalesce(regexp_full_match({q}, '[0-9]{{1,19}}'), false)"
    if name == "createdAt":
        return (f"coalesce(regexp_full_match({q}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
                f" AND try_strptime({q}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)")
    if name in FLAG_COLUMNS:
        return f"coalesce({q} IN ('True', 'False'), false)"
    if name == "sensitive":
        return f"({q} IS NULL OR {q} IN ('True', 'False'))"
    if name in OPTIONAL_ID_COLUMNS:
        return f"({q} IS NULL OR regexp_full_match({q}, '[0-9]{{1,19}}'))"
    if name in COUNT_COLUMNS:
        return f"({q} IS NULL OR regexp_full_match({q}, '[0-9]{{1,18}}'))"
    return "true"


def _duckdb_reason() -> str:
    from botsift.schemas import DUMP_COLUMNS
    cases = " ".join(f"WHEN NOT {_duckdb_check(c)} THEN '{c}'" for c in DUMP_COLUMNS
                     if _duckdb_check(c) != "true")
    return f"CASE {cases} END"


QUARANTINE_POST_DUMP_SQL = f"""
SELECT source_file, line_no, "ID" AS raw_id, reason FROM (
  SELECT *, {_duckdb_reason()} AS reason FROM post_dump) WHERE reason IS NOT NULL
"""


def _duckdb_list(name: str) -> str:
    q = f'"{name}"'
    return (f"CASE WHEN {q} = '[]' THEN CAST([] AS VARCHAR[]) "
            f"WHEN regexp_full_match({q}, '\\[''[^'']*''(, ''[^'']*'')*\\]') "
            f"THEN string_split({q}[3:-3], ''', ''') END")


def _duckdb_count(name: str) -> str:
    return f'CAST("{name}" AS BIGINT)'


NORMALIZE_POST_DUMP_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, {_duckdb_reason()} AS reason FROM post_dump) WHERE reason IS NULL)
SELECT source_file, line_no, "ID" AS id, "userID" AS user_id,
  CAST(strptime("createdAt", '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS created_at, source,
  trim(lang, ' ') AS lang, text, "isReply" = 'True' AS is_reply, "isQuote" = 'True' AS is_quote,
  "isRetweet" = 'True' AS is_retweet,
  CASE sensitive WHEN 'True' THEN true WHEN 'False' THEN false END AS sensitive,
  truncated = 'True' AS truncated,
  {_duckdb_list('hashtags')} AS hashtags, {_duckdb_count('hashtagsCount')} AS hashtags_count,
  {_duckdb_list('mentions')} AS mentions, {_duckdb_count('mentionsCount')} AS mentions_count,
  {_duckdb_list('urls')} AS urls, {_duckdb_count('urlsCount')} AS urls_count,
  {_duckdb_count('symbolsCount')} AS symbols_count, {_duckdb_count('mediaCount')} AS media_count,
  {_duckdb_count('pollsCount')} AS polls_count, "replyTo" AS reply_to, "quoteOf" AS quote_of,
  "retweetedAuthor" AS retweeted_author, {_duckdb_count('retweetCount')} AS retweet_count,
  {_duckdb_count('favoriteCount')} AS favorite_count, {_duckdb_count('replyCount')} AS reply_count,
  {_duckdb_count('quoteCount')} AS quote_count, {_duckdb_list('symbols')} AS symbols
FROM v
"""

UPSERT_DUMP_INTO_POSTS_SQL = f"""
WITH t AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1),
s AS (SELECT * FROM ({NORMALIZE_POST_DUMP_SQL})
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) = 1)
SELECT id, user_id, created_at, source, lang, text, is_reply, is_quote, is_retweet, sensitive, truncated,
  hashtags, hashtags_count, mentions, mentions_count, urls, urls_count, symbols_count, media_count,
  polls_count, reply_to, quote_of, retweeted_author, retweet_count, favorite_count, reply_count,
  quote_count, TIMESTAMPTZ '2020-07-15 00:00:00+00' AS collected_at FROM s
UNION ALL
SELECT * FROM t WHERE id NOT IN (SELECT id FROM s)
"""
