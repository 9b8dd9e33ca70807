"""Per-account expressions behind the profile features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Character classes counted by char_types: lower case, upper case, decimal digit, other.
LOWER_RE = r"\p{IsLowercase}"
UPPER_RE = r"\p{IsUppercase}"
DIGIT_RE = r"\p{Nd}"
OTHER_RE = r"[^\p{IsLowercase}\p{IsUppercase}\p{Nd}]"


def is_bot(label: Column) -> Column:
    """1 for exactly ``bot``; any other text, and null, is 0."""
    return label.eqNullSafe(F.lit("bot")).cast("int")


def char_types(text: Column) -> Column:
    """How many of lower, upper, digit and other characters occur (0-4); null for null."""
    present = [text.rlike(p).cast("int") for p in (LOWER_RE, UPPER_RE, DIGIT_RE, OTHER_RE)]
    return (present[0] + present[1] + present[2] + present[3]).cast("int")


def has_text(text: Column) -> Column:
    """False only for the empty string; null and blanks count as present."""
    return ~text.eqNullSafe(F.lit(""))


def has_value(value: Column) -> Column:
    """True when the value is present."""
    return value.isNotNull()


def day_part(ts: Column) -> Column:
    """Right-closed hour bins: 0-6 night, 7-11 morning, 12-18 day, 19-23 evening."""
    h = F.hour(ts)
    return (F.when(h <= 6, "night").when(h <= 11, "morning")
            .when(h <= 18, "day").when(h <= 23, "evening"))


def active_days(created: Column, last: Column) -> Column:
    """Whole elapsed 24-hour periods from ``created`` to ``last``, floored (may be negative)."""
    return F.floor((F.unix_micros(last) - F.unix_micros(created)) / F.lit(MICROS_PER_DAY))


def smoothed_ratio(a: Column, b: Column) -> Column:
    """``(a + 0.001) / (b + 0.001)``; 0 over 0 is 1, null if an input is null."""
    return F.try_divide(a.cast("double") + F.lit(0.001), b.cast("double") + F.lit(0.001))


def guarded_ratio(a: Column, b: Column) -> Column:
    """``a / (b + 1e-7)``; 0 over 0 is 0, null if an input is null."""
    return F.try_divide(a.cast("double"), b.cast("double") + F.lit(1e-7))


def listed_count_band(n: Column) -> Column:
    """Right-closed list-count bands named by their upper edge; null for null or negative."""
    return (F.when(n < 0, None).when(n <= 100, "100").when(n <= 500, "500")
            .when(n <= 2000, "2000").when(n <= 5000, "5000").when(n <= 10000, "10000")
            .when(n.isNotNull(), "inf"))


def profile_url(entities: Column) -> Column:
    """First profile link: its ``expanded_url`` unless null or empty, else its ``url``."""
    first = F.get(entities["url"]["urls"], 0)
    return F.coalesce(F.nullif(first["expanded_url"], F.lit("")), first["url"])


def description_urls(entities: Column) -> Column:
    """``expanded_url`` of each non-null, non-empty link entry of the description, in order."""
    urls = entities["description"]["urls"]
    kept = F.filter(urls, lambda m: m.isNotNull() & (F.size(m) > 0))
    return F.transform(kept, lambda m: F.try_element_at(m, F.lit("expanded_url")))
