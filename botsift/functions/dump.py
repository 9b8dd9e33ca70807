"""Validation and typing of raw crawl-dump records (all 28 fields arrive as text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsift.schemas import DUMP_COLUMNS

ID_RE = r"^[0-9]{1,19}\z"
COUNT_RE = r"^[0-9]{1,18}\z"
DUMP_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DUMP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A list written as Python-style text: [] or ['a', 'b'] with items free of quotes.
LIST_RE = r"^\['[^']*'(, '[^']*')*\]\z"

FLAG_COLUMNS = ["isReply", "isQuote", "isRetweet", "truncated"]
OPTIONAL_ID_COLUMNS = ["replyTo", "quoteOf", "retweetedAuthor"]
COUNT_COLUMNS = [
    "hashtagsCount", "mentionsCount", "urlsCount", "symbolsCount", "mediaCount", "pollsCount",
    "quoteCount", "replyCount", "retweetCount", "favoriteCount",
]

# Dump column -> typed post column.
SNAKE_NAMES = {
    "ID": "id", "userID": "user_id", "createdAt": "created_at", "source": "source",
    "isReply": "is_reply", "isQuote": "is_quote", "hashtags": "hashtags",
    "hashtagsCount": "hashtags_count", "mentions": "mentions", "mentionsCount": "mentions_count",
    "urls": "urls", "urlsCount": "urls_count", "symbols": "symbols", "symbolsCount": "symbols_count",
    "sensitive": "sensitive", "truncated": "truncated", "lang": "lang", "isRetweet": "is_retweet",
    "text": "text", "retweetedAuthor": "retweeted_author", "mediaCount": "media_count",
    "pollsCount": "polls_count", "replyTo": "reply_to", "quoteOf": "quote_of",
    "quoteCount": "quote_count", "replyCount": "reply_count", "retweetCount": "retweet_count",
    "favoriteCount": "favorite_count",
}


def dump_time(text: Column) -> Column:
    """UTC timestamp of ``yyyy-MM-dd HH:mm:ss`` text naming a real time, else null."""
    return F.when(text.rlike(DUMP_TIME_RE),
                  F.try_to_timestamp(text, F.lit(DUMP_TIME_FORMAT)))


def column_ok(name: str) -> Column:
    """Whether one dump field passes its check; never null."""
    c = F.col(name)
    if name in ("ID", "userID"):
        ok = c.rlike(ID_RE)
    elif name == "createdAt":
        ok = dump_time(c).isNotNull()
    elif name in FLAG_COLUMNS:
        ok = c.isin("True", "False")
    elif name == "sensitive":
        ok = c.isNull() | c.isin("True", "False")
    elif name in OPTIONAL_ID_COLUMNS:
        ok = c.isNull() | c.rlike(ID_RE)
    elif name in COUNT_COLUMNS:
        ok = c.isNull() | c.rlike(COUNT_RE)
    else:
        return F.lit(True)
    return F.coalesce(ok, F.lit(False))


def first_failure() -> Column:
    """Name of the first failing field in the dump's positional order, null when valid."""
    checked = [c for c in DUMP_COLUMNS if c in CHECKED_COLUMNS]
    expr = F.lit(None).cast("string")
    for name in reversed(checked):
        expr = F.when(~column_ok(name), F.lit(name)).otherwise(expr)
    return expr


CHECKED_COLUMNS = {"ID", "userID", "createdAt", "sensitive", *FLAG_COLUMNS,
                   *OPTIONAL_ID_COLUMNS, *COUNT_COLUMNS}


def parse_list(text: Column) -> Column:
    """``[]`` -> empty list, ``['a', 'b']`` -> [a, b], anything else -> null."""
    inner = F.substring(text, F.lit(3), F.length(text) - F.lit(4))
    return (F.when(text == "[]", F.array().cast("array<string>"))
            .when(text.rlike(LIST_RE), F.split(inner, "', '")))


def flag(text: Column) -> Column:
    return F.when(text == "True", True).when(text == "False", False)


def typed_columns() -> list[Column]:
    """Snake-case, typed post columns of a valid dump record, plus ``symbols``."""
    out = []
    for name in DUMP_COLUMNS:
        c = F.col(name)
        target = SNAKE_NAMES[name]
        if name == "createdAt":
            value = dump_time(c)
        elif name in FLAG_COLUMNS or name == "sensitive":
            value = flag(c)
        elif name in COUNT_COLUMNS:
            value = c.try_cast("long")
        elif name in ("hashtags", "mentions", "urls", "symbols"):
            value = parse_list(c)
        elif name == "lang":
            value = F.trim(c)
        else:
            value = c
        out.append(value.alias(target))
    return out
