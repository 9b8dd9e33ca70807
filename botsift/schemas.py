"""Explicit schemas and ordered feature lists.

Ids are decimal digit strings of up to 19 digits and stay ``string`` end to
end; they never pass through a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("listed_count", T.LongType()),
    T.StructField("favourites_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("protected", T.BooleanType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("default_profile", T.BooleanType()),
    T.StructField("default_profile_image", T.BooleanType()),
    T.StructField("profile_banner_url", T.StringType()),
    T.StructField("status", T.StructType([
        T.StructField("created_at", T.StringType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("lang", T.StringType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("url", T.StructType([
            T.StructField("urls", T.ArrayType(T.StructType([
                T.StructField("url", T.StringType()),
                T.StructField("expanded_url", T.StringType()),
                T.StructField("display_url", T.StringType()),
            ]))),
        ])),
        T.StructField("description", T.StructType([
            T.StructField("urls", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        ])),
    ])),
    T.StructField("lang", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("utc_offset", T.LongType()),
    T.StructField("geo_enabled", T.BooleanType()),
    T.StructField("profile_image_url", T.StringType()),
    T.StructField("profile_link_color", T.StringType()),
    T.StructField("translator_type", T.StringType()),
    T.StructField("is_translator", T.BooleanType()),
])

# Profile fields that the feature jobs never read; dropped after labelling.
OBSOLETE_ACCOUNT_FIELDS = [
    "id", "url", "status", "entities", "lang", "time_zone", "utc_offset", "geo_enabled",
    "profile_image_url", "profile_link_color", "translator_type", "is_translator",
]

LABEL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_reply", T.BooleanType()),
    T.StructField("is_quote", T.BooleanType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("sensitive", T.BooleanType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("hashtags_count", T.LongType()),
    T.StructField("mentions", T.ArrayType(T.StringType())),
    T.StructField("mentions_count", T.LongType()),
    T.StructField("urls", T.ArrayType(T.StringType())),
    T.StructField("urls_count", T.LongType()),
    T.StructField("symbols_count", T.LongType()),
    T.StructField("media_count", T.LongType()),
    T.StructField("polls_count", T.LongType()),
    T.StructField("reply_to", T.StringType()),
    T.StructField("quote_of", T.StringType()),
    T.StructField("retweeted_author", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
])

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# The raw crawl dump's 28 columns, in the dump's positional order and naming.
DUMP_COLUMNS = [
    "ID", "userID", "createdAt", "source", "isReply", "isQuote", "hashtags", "hashtagsCount",
    "mentions", "mentionsCount", "urls", "urlsCount", "symbols", "symbolsCount", "sensitive",
    "truncated", "lang", "isRetweet", "text", "retweetedAuthor", "mediaCount", "pollsCount",
    "replyTo", "quoteOf", "quoteCount", "replyCount", "retweetCount", "favoriteCount",
]

DUMP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DUMP_COLUMNS])

MODEL_SCORE_SCHEMA = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

# The 25 profile features, in table order.
PROFILE_FEATURES = [
    "protected", "followers_count", "friends_count", "listed_count", "favourites_count",
    "statuses_count", "verified", "default_profile", "default_profile_image", "char_types",
    "has_location", "has_description", "account_active_for_days", "has_banner",
    "has_profile_url", "description_urls_count", "tweets_per_day", "favourites_per_day",
    "fr_to_flw_ratio", "faw_to_tweets_ratio", "tweets_to_faw_ratio", "created_at_time_night",
    "created_at_time_morning", "created_at_time_day", "created_at_time_evening",
]

# The 18 posting-behaviour features, in table order.
ACTIVITY_FEATURES = [
    "unique_sources", "replies_mean", "quotes_mean", "hashtags_mean", "hashtags_std",
    "mentions_mean", "mentions_std", "urls_mean", "urls_std", "symbols_mean", "symbols_std",
    "sensitive_mean", "truncated_mean", "langs_nunique", "is_retweet_mean", "media_mean",
    "media_max", "media_std",
]

# All 43 learner inputs.
MODEL_FEATURES = PROFILE_FEATURES + ACTIVITY_FEATURES

# Day parts of the account creation hour, in order.
DAY_PARTS = ["night", "morning", "day", "evening"]
