"""Streaming jobs on small post files the tests land one by one, with a restart."""

import datetime as dt

from pyspark.sql import functions as F

from botsift.operators import activity as act
from botsift.schemas import POST_SCHEMA
from botsift.session import join_path, work_dir
from botsift.streaming import activity, hourly

UTC = dt.timezone.utc
T0 = dt.datetime(2020, 3, 1, tzinfo=UTC)


def post(i, user, created_h, collected_h, source="web", lang="en", media=1):
    """A made-up post for these tests."""
    row = {f.name: None for f in POST_SCHEMA.fields}
    row.update({"id": f"{i}", "user_id": user, "source": source, "lang": lang, "is_reply": i % 2 == 0,
                "is_quote": False, "is_retweet": i % 3 == 0, "truncated": False, "hashtags_count": i % 4,
                "mentions_count": 1, "urls_count": 0, "symbols_count": 0, "media_count": media,
                "created_at": None if created_h is None else T0 + dt.timedelta(hours=created_h),
                "collected_at": T0 + dt.timedelta(hours=collected_h)})
    return tuple(row[f.name] for f in POST_SCHEMA.fields)


def batches():
    """Four landing files in crawl order; odd rows: null author, null time, null
    client, a repeated row and rows more than a day late."""
    return [
        [post(1, "a", 0, 1), post(2, "a", 1, 1, source=None), post(3, "b", 2, 2)],
        [post(4, "a", 50, 51), post(5, None, 51, 52), post(5, None, 51, 52)],
        [post(6, "b", 10, 60), post(7, "c", None, 61, lang=None), post(8, "a", 27, 62)],
        [post(9, "c", 26, 70, media=None), post(10, "a", 80, 80)],
    ]


def land(spark, landing, rows):
    spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def run_in_two_parts(spark, start, landing, parts):
    for rows in parts[:2]:
        land(spark, landing, rows)
    q = start()
    q.processAllAvailable()
    q.stop()
    for rows in parts[2:]:
        land(spark, landing, rows)
    q = start()
    q.processAllAvailable()
    q.stop()


def test_stream_features_equal_batch_features(spark):
    out = work_dir(spark, "stream-features-test")
    landing = join_path(out, "landing")
    run_in_two_parts(spark, lambda: activity.start_activity_stream(spark, landing, out), landing, batches())
    got = activity.current_features(spark, out)
    every = [r for b in batches() for r in b]
    want = act.activity_features(spark.createDataFrame(every, POST_SCHEMA))
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    assert got.select(*rounded).exceptAll(want.select(*rounded)).count() == 0
    assert got.count() == want.count() == 3


def test_hourly_late_rule_is_per_row(spark):
    out = work_dir(spark, "stream-hourly-test")
    landing = join_path(out, "landing")
    run_in_two_parts(spark, lambda: hourly.start_hourly_stream(spark, landing, out), landing, batches())
    got = {r["window_start"]: r["posts"] for r in hourly.hourly_counts(spark, out).collect()}
    # Crawl order: 1,2,3 | 4,5,5 | 6,7,8 | 9,10.  Running max of created hours before
    # each row: row 6 (hour 10) follows hour 51 -> late; row 8 (hour 27) is exactly
    # 24 hours earlier -> kept; row 9 (hour 26) -> late; row 7 has no time and is ignored.
    want_hours = [0, 1, 2, 50, 51, 51, 27, 80]
    want = {}
    for h in want_hours:
        key = (T0 + dt.timedelta(hours=h)).replace(tzinfo=None)
        want[key] = want.get(key, 0) + 1
    assert got == want
    assert hourly.dropped_rows(spark, out) == 2
