"""Account preparation, validation and the profile feature tables.

All of it is row-local (one ``select`` per table, no shuffle) except the
labelling join, which shuffles accounts and first labels once on the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions import (
    active_days,
    char_types,
    day_part,
    description_urls,
    guarded_ratio,
    has_text,
    has_value,
    is_bot,
    parse_profile_time,
    profile_url,
    smoothed_ratio,
)
from botsift.operators.labels import label_accounts
from botsift.schemas import DAY_PARTS, OBSOLETE_ACCOUNT_FIELDS

COUNTERS = ["followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count"]
FLAGS = ["protected", "verified", "default_profile", "default_profile_image"]

PREPARED_COLUMNS = [
    "id_str", "label", "name", "screen_name", "location", "description", "created_at",
    *COUNTERS, *FLAGS, "profile_banner_url", "last_status_date", "profile_url", "description_urls",
]


def prepare_accounts(labelled: DataFrame) -> DataFrame:
    """Extract last-post time and profile links, drop accounts without a readable
    last post, and drop obsolete fields."""
    out = (labelled
           .withColumn("last_status_date", parse_profile_time(F.col("status.created_at")))
           .withColumn("profile_url", profile_url(F.col("entities")))
           .withColumn("description_urls", description_urls(F.col("entities")))
           .filter(F.col("last_status_date").isNotNull())
           .drop(*OBSOLETE_ACCOUNT_FIELDS))
    return out.select(*PREPARED_COLUMNS)


def prepare_labelled_accounts(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """First label per account (exact id text), then :func:`prepare_accounts`."""
    return prepare_accounts(label_accounts(accounts, labels))


def _ratios(ratio, active: Column) -> list[Column]:
    s, f = F.col("statuses_count"), F.col("favourites_count")
    return [
        ratio(s, active).alias("tweets_per_day"),
        ratio(f, active).alias("favourites_per_day"),
        ratio(F.col("friends_count"), F.col("followers_count")).alias("fr_to_flw_ratio"),
        ratio(f, s).alias("faw_to_tweets_ratio"),
        ratio(s, f).alias("tweets_to_faw_ratio"),
    ]


def profile_features(prepared: DataFrame, legacy_flags: bool = False) -> DataFrame:
    """The 25 profile features and the 0/1 label, one row per prepared account.

    ``legacy_flags=True`` reproduces an old encoding of ``has_banner`` and
    ``has_profile_url`` as -1 (present) and -2 (missing).
    """
    created = parse_profile_time(F.col("created_at"))
    active = active_days(created, F.col("last_status_date"))
    part = day_part(created)
    banner = has_value(F.col("profile_banner_url")).cast("int")
    link = has_value(F.col("profile_url")).cast("int")
    if legacy_flags:
        banner, link = banner - 2, link - 2
    base = prepared.select(
        "id_str",
        is_bot(F.col("label")).alias("label"),
        F.col("protected").cast("int").alias("protected"),
        *COUNTERS,
        *[F.col(c).cast("int").alias(c) for c in FLAGS[1:]],
        char_types(F.col("screen_name")).alias("char_types"),
        has_text(F.col("location")).cast("int").alias("has_location"),
        has_text(F.col("description")).cast("int").alias("has_description"),
        active.alias("account_active_for_days"),
        banner.alias("has_banner"),
        link.alias("has_profile_url"),
        F.size(F.col("description_urls")).alias("_n_urls"),
        F.col("description_urls").isNull().alias("_no_urls"),
        part.alias("_part"),
    )
    return base.select(
        "id_str", "label", "protected", *COUNTERS, *FLAGS[1:], "char_types", "has_location",
        "has_description", "account_active_for_days", "has_banner", "has_profile_url",
        F.when(~F.col("_no_urls"), F.col("_n_urls")).cast("int").alias("description_urls_count"),
        *_ratios(smoothed_ratio, F.col("account_active_for_days")),
        *[F.col("_part").eqNullSafe(p).cast("int").alias(f"created_at_time_{p}") for p in DAY_PARTS],
    )


def profile_features_notebook(prepared: DataFrame) -> DataFrame:
    """Exploratory variant: 21 features, true/false flags, one day-part column,
    ratios ``a / (b + 1e-7)``, and no ``protected``."""
    created = parse_profile_time(F.col("created_at"))
    base = prepared.select(
        "id_str",
        is_bot(F.col("label")).alias("label"),
        *COUNTERS,
        *FLAGS[1:],
        char_types(F.col("screen_name")).alias("char_types"),
        has_text(F.col("location")).alias("has_location"),
        has_text(F.col("description")).alias("has_description"),
        day_part(created).alias("created_at_time"),
        active_days(created, F.col("last_status_date")).alias("account_active_for_days"),
        has_value(F.col("profile_banner_url")).alias("has_banner"),
        has_value(F.col("profile_url")).alias("has_profile_url"),
        F.when(F.col("description_urls").isNotNull(), F.size("description_urls"))
        .cast("int").alias("description_urls_count"),
    )
    return base.select("*", *_ratios(guarded_ratio, F.col("account_active_for_days")))


ACCOUNT_PROBLEMS = [
    "created_at_unreadable", "no_status", "status_date_unreadable", "screen_name_null",
    "profile_link_list_empty", "description_entity_missing", "counter_null", "flag_null",
]


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """One row per (account, problem) for records that would break or distort features."""
    status_time = parse_profile_time(F.col("status.created_at"))
    checks = {
        "created_at_unreadable": parse_profile_time(F.col("created_at")).isNull(),
        "no_status": F.col("status").isNull(),
        "status_date_unreadable": F.col("status").isNotNull() & status_time.isNull(),
        "screen_name_null": F.col("screen_name").isNull(),
        "profile_link_list_empty": F.col("entities.url").isNotNull()
        & (F.size(F.col("entities.url.urls")) == 0),
        "description_entity_missing": F.col("entities").isNull()
        | F.col("entities.description").isNull(),
        "counter_null": F.greatest(*[F.col(c).isNull() for c in COUNTERS]),
        "flag_null": F.greatest(*[F.col(c).isNull() for c in FLAGS]),
    }
    problems = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                         for name, cond in checks.items()])
    return (accounts.select("id_str", F.explode(F.array_compact(problems)).alias("problem")))


def _duck_time(col: str) -> str:
    """DuckDB text-to-timestamp for platform or ISO time text (UTC)."""
    return (f"(CASE WHEN regexp_full_match({col}, '[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}') "
            f"THEN try_strptime(substr({col}, 5), '%b %d %H:%M:%S %z %Y') "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END)")


_DUCK_PREPARED = f"""
SELECT a.*, f.label, {_duck_time('a.status.created_at')} AS last_status_date,
  coalesce(nullif(a.entities.url.urls[1].expanded_url, ''), a.entities.url.urls[1].url) AS profile_url,
  CASE WHEN a.entities.description IS NOT NULL THEN
    len(list_filter(a.entities.description.urls, lambda x: x IS NOT NULL AND cardinality(x) > 0)) END AS n_urls,
  {_duck_time('a.created_at')} AS created
FROM accounts a JOIN (SELECT id, label FROM account_labels
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1) f ON f.id = a.id_str
WHERE {_duck_time('a.status.created_at')} IS NOT NULL
"""

_DUCK_DAYS = "floor((epoch_us(last_status_date) - epoch_us(created)) / 86400000000.0)"

PROFILE_FEATURES_SQL = f"""
SELECT id_str, CAST(coalesce(label = 'bot', false) AS INTEGER) AS label,
  CAST(protected AS INTEGER) AS protected, followers_count, friends_count, listed_count,
  favourites_count, statuses_count, CAST(verified AS INTEGER) AS verified,
  CAST(default_profile AS INTEGER) AS default_profile,
  CAST(default_profile_image AS INTEGER) AS default_profile_image,
  CAST(regexp_matches(screen_name, '\\p{{Ll}}') AS INTEGER) + CAST(regexp_matches(screen_name, '\\p{{Lu}}') AS INTEGER)
    + CAST(regexp_matches(screen_name, '\\p{{Nd}}') AS INTEGER)
    + CAST(regexp_matches(screen_name, '[^\\p{{Ll}}\\p{{Lu}}\\p{{Nd}}]') AS INTEGER) AS char_types,
  CAST(location IS DISTINCT FROM '' AS INTEGER) AS has_location,
  CAST(description IS DISTINCT FROM '' AS INTEGER) AS has_description,
  CAST({_DUCK_DAYS} AS BIGINT) AS account_active_for_days,
  CAST(profile_banner_url IS NOT NULL AS INTEGER) AS has_banner,
  CAST(profile_url IS NOT NULL AS INTEGER) AS has_profile_url,
  CAST(n_urls AS INTEGER) AS description_urls_count,
  (statuses_count + 0.001::DOUBLE) / ({_DUCK_DAYS} + 0.001::DOUBLE) AS tweets_per_day,
  (favourites_count + 0.001::DOUBLE) / ({_DUCK_DAYS} + 0.001::DOUBLE) AS favourites_per_day,
  (friends_count + 0.001::DOUBLE) / (followers_count + 0.001::DOUBLE) AS fr_to_flw_ratio,
  (favourites_count + 0.001::DOUBLE) / (statuses_count + 0.001::DOUBLE) AS faw_to_tweets_ratio,
  (statuses_count + 0.001::DOUBLE) / (favourites_count + 0.001::DOUBLE) AS tweets_to_faw_ratio,
  CAST(coalesce(hour(created AT TIME ZONE 'UTC') BETWEEN 0 AND 6, false) AS INTEGER) AS created_at_time_night,
  CAST(coalesce(hour(created AT TIME ZONE 'UTC') BETWEEN 7 AND 11, false) AS INTEGER) AS created_at_time_morning,
  CAST(coalesce(hour(created AT TIME ZONE 'UTC') BETWEEN 12 AND 18, false) AS INTEGER) AS created_at_time_day,
  CAST(coalesce(hour(created AT TIME ZONE 'UTC') BETWEEN 19 AND 23, false) AS INTEGER) AS created_at_time_evening
FROM ({_DUCK_PREPARED})
"""

VALIDATE_ACCOUNTS_SQL = f"""
SELECT id_str, problem FROM (
  SELECT id_str, 'created_at_unreadable' AS problem FROM accounts WHERE {_duck_time('created_at')} IS NULL
  UNION ALL SELECT id_str, 'no_status' FROM accounts WHERE status IS NULL
  UNION ALL SELECT id_str, 'status_date_unreadable' FROM accounts
    WHERE status IS NOT NULL AND {_duck_time('status.created_at')} IS NULL
  UNION ALL SELECT id_str, 'screen_name_null' FROM accounts WHERE screen_name IS NULL
  UNION ALL SELECT id_str, 'profile_link_list_empty' FROM accounts
    WHERE entities.url IS NOT NULL AND len(entities.url.urls) = 0
  UNION ALL SELECT id_str, 'description_entity_missing' FROM accounts
    WHERE entities IS NULL OR entities.description IS NULL
  UNION ALL SELECT id_str, 'counter_null' FROM accounts
    WHERE followers_count IS NULL OR friends_count IS NULL OR listed_count IS NULL
       OR favourites_count IS NULL OR statuses_count IS NULL
  UNION ALL SELECT id_str, 'flag_null' FROM accounts
    WHERE protected IS NULL OR verified IS NULL OR default_profile IS NULL OR default_profile_image IS NULL)
"""

PROFILE_FEATURES_NOTEBOOK_SQL = f"""
SELECT id_str, CAST(coalesce(label = 'bot', false) AS INTEGER) AS label,
  followers_count, friends_count, listed_count, favourites_count, statuses_count,
  verified, default_profile, default_profile_image,
  CAST(regexp_matches(screen_name, '\\p{{Ll}}') AS INTEGER) + CAST(regexp_matches(screen_name, '\\p{{Lu}}') AS INTEGER)
    + CAST(regexp_matches(screen_name, '\\p{{Nd}}') AS INTEGER)
    + CAST(regexp_matches(screen_name, '[^\\p{{Ll}}\\p{{Lu}}\\p{{Nd}}]') AS INTEGER) AS char_types,
  location IS DISTINCT FROM '' AS has_location, description IS DISTINCT FROM '' AS has_description,
  CASE WHEN hour(created AT TIME ZONE 'UTC') <= 6 THEN 'night' WHEN hour(created AT TIME ZONE 'UTC') <= 11 THEN 'morning'
       WHEN hour(created AT TIME ZONE 'UTC') <= 18 THEN 'day' WHEN hour(created AT TIME ZONE 'UTC') <= 23 THEN 'evening'
  END AS created_at_time,
  CAST({_DUCK_DAYS} AS BIGINT) AS account_active_for_days,
  profile_banner_url IS NOT NULL AS has_banner, profile_url IS NOT NULL AS has_profile_url,
  CAST(n_urls AS INTEGER) AS description_urls_count,
  statuses_count / ({_DUCK_DAYS} + 1e-7::DOUBLE) AS tweets_per_day,
  favourites_count / ({_DUCK_DAYS} + 1e-7::DOUBLE) AS favourites_per_day,
  friends_count / (followers_count + 1e-7::DOUBLE) AS fr_to_flw_ratio,
  favourites_count / (statuses_count + 1e-7::DOUBLE) AS faw_to_tweets_ratio,
  statuses_count / (favourites_count + 1e-7::DOUBLE) AS tweets_to_faw_ratio
FROM ({_DUCK_PREPARED})
"""

PREPARE_LABELLED_ACCOUNTS_SQL = f"""
SELECT id_str, label, name, screen_name, location, description, created_at, followers_count,
  friends_count, listed_count, favourites_count, statuses_count, protected, verified,
  default_profile, default_profile_image, profile_banner_url, last_status_date, profile_url,
  list_transform(list_filter(entities.description.urls, lambda x: x IS NOT NULL AND cardinality(x) > 0),
                 lambda x: x['expanded_url']) AS description_urls
FROM ({_DUCK_PREPARED})
"""
