"""Groups and shared texts on small made-up posts."""

import datetime as dt
import random

from botsift.operators import campaigns

START = dt.datetime(2020, 8, 1, tzinfo=dt.timezone.utc)
POSTS = "id string, user_id string, created_at timestamp, text string, is_retweet boolean, collected_at timestamp"


def _posts(spark, rows):
    """Made-up posts of (author, seconds after the start, text)."""
    return spark.createDataFrame([(str(i), who, None if at is None else START + dt.timedelta(seconds=at), text, False, START) for i, (who, at, text) in enumerate(rows)], POSTS)


def test_groups_of_long_chains_and_random_links(spark):
    draw = random.Random(5)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(300)] + [(f"r{draw.randrange(60)}", f"r{draw.randrange(60)}") for _ in range(40)]
    group = {n: {n} for a, b in links if a != b for n in (a, b)}
    for a, b in links:
        if a != b and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    found = campaigns.connected_groups(spark.createDataFrame([*links, *links[:5]], "a string, b string")).collect()
    assert {r["node"]: r["group"] for r in found} == {n: min(g) for n, g in group.items()} and len(found) == len(group)


def test_partners_need_three_texts_within_a_minute(spark):
    rows = []
    for i in range(3):
        start = 1000 * i + 59
        rows += [("a", start, f"text {i} https://x.y/{i}"), ("b", start + 60, f" text\n{i}"), ("c", start + 121, f"text {i}")]  # c is 61 s after b
    rows += [("d", 59, "text 0"), ("d", 1059, "text 1"), ("d", 1060, "text 1"), (None, 2059, "text 2"), ("d", None, "text 2"), ("d", 2059, None), ("d", 2059, "Text 2")]
    found = campaigns.partners(_posts(spark, rows)).collect()
    assert [(r["a"], r["b"]) for r in found] == [("a", "b")]
    labels = spark.createDataFrame([("b", "bot", 1), ("a", "Bot", 2)], "id string, label string, line_no long")
    groups = campaigns.coordinated_groups(_posts(spark, rows), labels).collect()
    assert sorted(tuple(r) for r in groups) == [("a", "a", 2, 1, 1), ("b", "a", 2, 1, 1)]
    assert campaigns.coordinated_groups(_posts(spark, rows).limit(0), labels).count() == 0


def test_links_and_white_space_do_not_matter_in_shared_texts(spark):
    rows = [("a", 5, "Buy now http://a.b/c"), ("b", None, "\tBuy \r\n now"), ("c", 1, "buy now"), ("a", 9, "https://only.link"), ("b", 9, "http://other.link"), ("a", 2, "Buy now")]
    labels = spark.createDataFrame([("a", "bot", 1)], "id string, label string, line_no long")
    (row,) = campaigns.texts_shared_by_accounts(_posts(spark, rows), labels).collect()
    assert (row["text"], row["posts"], row["authors"], row["bots"]) == ("Buy now", 3, 2, 1)
    assert (row["last_posted"] - row["first_posted"]).total_seconds() == 3
