"""Time parsing and calendar parts (session zone must be UTC, see ``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Profile and status times come as the platform's text, e.g. "Wed Oct 10 20:19:24 +0000 2018",
# or as ISO text "2018-10-10T20:19:24Z".
PLATFORM_TIME_RE = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
PLATFORM_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"
ISO_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_profile_time(text: Column) -> Column:
    """Timestamp of platform or ISO time text; null for anything else.

    The leading weekday name is skipped (Spark rejects ``EEE`` when parsing), the
    offset is applied, and impossible dates give null rather than an error.
    """
    platform = F.try_to_timestamp(F.substring(text, 5, 64), F.lit(PLATFORM_TIME_FORMAT))
    iso = F.try_to_timestamp(text, F.lit(ISO_TIME_FORMAT))
    return (F.when(text.rlike(PLATFORM_TIME_RE), platform)
            .when(text.rlike(ISO_TIME_RE), iso))


def hour_of(ts: Column) -> Column:
    """UTC hour 0-23."""
    return F.hour(ts)


def weekday_monday0(ts: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6 (Spark's ``dayofweek`` has Sunday = 1)."""
    return F.weekday(ts)
