"""Edge cases of the column expressions, worked out by hand."""

import datetime as dt

import pytest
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
    listed_count_band,
    parse_profile_time,
    profile_url,
    smoothed_ratio,
    weekday_monday0,
)
from botsift.functions.dump import first_failure, parse_list, typed_columns
from botsift.schemas import ACCOUNT_SCHEMA, DUMP_COLUMNS

UTC = dt.timezone.utc


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_profile_time(spark):
    got = one_column(spark, ["Wed Oct 10 20:19:24 +0200 2018", "2018-10-10T20:19:24Z", "junk", "",
                             None, "Wed Feb 30 20:19:24 +0000 2018"], "string", parse_profile_time)
    assert got[0] == dt.datetime(2018, 10, 10, 18, 19, 24)
    assert got[1] == dt.datetime(2018, 10, 10, 20, 19, 24)
    assert got[2:] == [None, None, None, None]


def test_char_types(spark):
    got = one_column(spark, ["", "abc", "Abc", "Abc1", "Abc_1", "éÉ", None], "string", char_types)
    assert got == [0, 1, 2, 3, 4, 2, None]


def test_has_text_and_value(spark):
    assert one_column(spark, ["", " ", None], "string", lambda c: has_text(c).cast("int")) == [0, 1, 1]
    assert one_column(spark, ["x", None], "string", lambda c: has_value(c).cast("int")) == [1, 0]


def test_is_bot(spark):
    assert one_column(spark, ["bot", "Bot", "human", None, "bot "], "string", is_bot) == [1, 0, 0, 0, 0]


def test_day_part(spark):
    hours = [0, 6, 7, 11, 12, 18, 19, 23]
    ts = [dt.datetime(2020, 1, 1, h, tzinfo=UTC) for h in hours]
    got = one_column(spark, ts, "timestamp", day_part)
    assert got == ["night", "night", "morning", "morning", "day", "day", "evening", "evening"]


def test_active_days_floors(spark):
    df = spark.createDataFrame([
        (dt.datetime(2020, 1, 1, 23, tzinfo=UTC), dt.datetime(2020, 1, 2, 1, tzinfo=UTC)),
        (dt.datetime(2020, 1, 1, 1, tzinfo=UTC), dt.datetime(2020, 1, 1, 0, tzinfo=UTC)),
        (dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2020, 1, 3, 0, 0, 1, tzinfo=UTC)),
    ], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(active_days(F.col("a"), F.col("b"))).collect()] == [0, -1, 2]


def test_ratios(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (None, 3)], "a long, b long")
    smooth = [r[0] for r in df.select(smoothed_ratio(F.col("a"), F.col("b"))).collect()]
    guard = [r[0] for r in df.select(guarded_ratio(F.col("a"), F.col("b"))).collect()]
    assert smooth[0] == pytest.approx(1.0) and smooth[1] == pytest.approx(1001.0) and smooth[2] is None
    assert guard[0] == 0.0 and guard[1] == pytest.approx(1e7) and guard[2] is None


def test_listed_count_band(spark):
    got = one_column(spark, [0, 100, 101, 500, 501, 10000, 10001, -1, None], "long", listed_count_band)
    assert got == ["100", "100", "500", "500", "2000", "10000", "inf", None, None]


def test_weekday_monday_zero(spark):
    # 2020-01-06 was a Monday, 2020-01-12 a Sunday.
    ts = [dt.datetime(2020, 1, 6, 5, tzinfo=UTC), dt.datetime(2020, 1, 12, 23, tzinfo=UTC)]
    assert one_column(spark, ts, "timestamp", weekday_monday0) == [0, 6]


def test_profile_links(spark):
    ent = ACCOUNT_SCHEMA["entities"].dataType
    rows = [
        ({"url": {"urls": [{"url": "s", "expanded_url": None, "display_url": None}]},
          "description": {"urls": [{"expanded_url": "a"}, {}, None, {"expanded_url": None}, {"url": "x"}]}},),
        ({"url": {"urls": [{"url": "s", "expanded_url": "", "display_url": None}]}, "description": None},),
        ({"url": {"urls": []}, "description": {"urls": []}},),
        ({"url": None, "description": {"urls": [{"expanded_url": "e", "url": "u"}]}},),
    ]
    df = spark.createDataFrame(rows, f"entities {ent.simpleString()}")
    got = df.select(profile_url(F.col("entities")), description_urls(F.col("entities"))).collect()
    assert [r[0] for r in got] == ["s", "s", None, None]
    assert [r[1] for r in got] == [["a", None, None], None, [], ["e"]]


def test_parse_list(spark):
    got = one_column(spark, ["[]", "['a', 'b']", "['x']", "[a]", "", None, "['it''s']"], "string", parse_list)
    assert got == [[], ["a", "b"], ["x"], None, None, None, None]


def dump_row(**over):
    """A dump record made up for these tests; ``over`` replaces fields with broken values."""
    base = {c: None for c in DUMP_COLUMNS}
    base.update({"ID": "1", "userID": "22", "createdAt": "2020-06-01 10:00:00", "isReply": "False",
                 "isQuote": "False", "isRetweet": "True", "truncated": "False", "hashtags": "[]",
                 "lang": " en ", "hashtagsCount": "0"})
    base.update(over)
    return tuple(base[c] for c in DUMP_COLUMNS)


def test_dump_first_failure(spark):
    cases = [
        ({}, None),
        ({"ID": "12a"}, "ID"),
        ({"ID": "1" * 20}, "ID"),
        ({"userID": None}, "userID"),
        ({"createdAt": "2020-02-30 10:00:00"}, "createdAt"),
        ({"createdAt": "2020-06-01T10:00:00"}, "createdAt"),
        ({"isReply": "yes"}, "isReply"),
        ({"sensitive": "1"}, "sensitive"),
        ({"sensitive": "True"}, None),
        ({"hashtagsCount": "1.5"}, "hashtagsCount"),
        ({"favoriteCount": "12k", "ID": "x"}, "ID"),
        ({"replyTo": "abc"}, "replyTo"),
        ({"quoteCount": "1" * 19}, "quoteCount"),
    ]
    schema = ", ".join(f"`{c}` string" for c in DUMP_COLUMNS)
    df = spark.createDataFrame([dump_row(**o) for o, _ in cases], schema)
    assert [r[0] for r in df.select(first_failure()).collect()] == [want for _, want in cases]


def test_dump_typing(spark):
    schema = ", ".join(f"`{c}` string" for c in DUMP_COLUMNS)
    df = spark.createDataFrame([dump_row(hashtags="['a', 'b']", sensitive="False", mediaCount="3")], schema)
    row = df.select(*typed_columns()).first()
    assert row["created_at"] == dt.datetime(2020, 6, 1, 10)
    assert row["is_retweet"] is True and row["sensitive"] is False and row["lang"] == "en"
    assert row["hashtags"] == ["a", "b"] and row["media_count"] == 3 and row["id"] == "1"


def test_values_that_end_in_a_newline_are_invalid(spark):
    from botsift.functions import dump

    rows = spark.createDataFrame([("123", "['a']"), ("123\n", "['a']\n")], "number string, list string")
    found = rows.select(*(F.col(c).rlike(p) for c, p in (("number", dump.ID_RE), ("number", dump.COUNT_RE), ("list", dump.LIST_RE)))).collect()
    assert [tuple(r) for r in found] == [(True, True, True), (False, False, False)]


def test_model_names_with_a_dot(spark):
    from botsift.operators import scores

    rows = [(str(n), m, int(n % 2 == 0) ^ int(m == "b" and n == 0), n % 2) for n in range(8) for m in ("m.1", "b")]
    preds = spark.createDataFrame(rows, "id_str string, model string, prediction int, truth int")
    assert scores.prediction_correlation(preds).first().accounts == 8
    assert scores.model_agreement(preds).first().agree == 7
