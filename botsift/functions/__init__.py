"""Column expressions: parsing, profile flags and ratios, dump validation.

Every function maps ``Column -> Column`` and stays inside Spark's built-in
expressions, so it fuses into whole-stage code generation; none is a Python UDF.
"""

from botsift.functions.time import (
    hour_of,
    parse_profile_time,
    weekday_monday0,
)
from botsift.functions.profile import (
    active_days,
    char_types,
    day_part,
    description_urls,
    guarded_ratio,
    has_text,
    has_value,
    is_bot,
    listed_count_band,
    profile_url,
    smoothed_ratio,
)

__all__ = [
    "active_days", "char_types", "day_part", "description_urls", "guarded_ratio", "has_text",
    "has_value", "hour_of", "is_bot", "listed_count_band", "parse_profile_time", "profile_url",
    "smoothed_ratio", "weekday_monday0",
]
