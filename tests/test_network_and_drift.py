"""Repost network, drift, running totals and label doubts against plain versions."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.operators import drift, labels, network
from botsift.operators.activity import activity_features
from botsift.operators.ordered import running_totals
from botsift.plans import scoring
from botsift.schemas import ACTIVITY_FEATURES, MODEL_FEATURES, POST_SCHEMA, PROFILE_FEATURES


def _dense(links, classes):
    """Scores by a dense solver, and null where no label can be reached."""
    weights = {}
    for post, a, b in set(links):
        if a and b and a != b:
            weights.setdefault(frozenset((a, b)), set()).add(post)
    free = sorted({n for pair in weights for n in pair} - classes.keys())
    place = {n: i for i, n in enumerate(free)}
    matrix, right, reached = np.zeros((len(free), len(free))), np.zeros(len(free)), {n for n in classes}
    for pair, posts in weights.items():
        for a, b in (tuple(pair), tuple(pair)[::-1]):
            if a in place:
                matrix[place[a], place[a]] += len(posts)
                if b in place:
                    matrix[place[a], place[b]] -= len(posts)
                else:
                    right[place[a]] += len(posts) * classes[b]
    while True:
        more = {n for pair in weights if pair & reached for n in pair} - reached
        if not more:
            break
        reached |= more
    own = [place[n] for n in free if n in reached]
    solved = dict(zip(own, np.linalg.solve(matrix[np.ix_(own, own)], right[own]), strict=True)) if own else {}
    return {n: (sum(n in pair for pair in weights), solved.get(place[n])) for n in free}


def test_spread_labels_equal_a_dense_solution(spark):
    draw = random.Random(2)
    links = [(str(i), f"a{draw.randrange(40)}", f"a{draw.randrange(40)}") for i in range(70)]
    links += [(f"c{i}", f"c{i}", f"c{i + 1}") for i in range(40)]  # a long chain between a bot and another account
    links += [("x", "lonely", "pair"), ("n", None, "a1"), ("m", "a1", None), links[0], links[0]]
    rows = [("a0", "bot", 1), ("a0", "human", 2), ("a1", "Bot", 1), ("a2", "bot", 3), ("a3", None, 4), ("c0", "bot", 5), ("c40", "human", 6), ("else", "bot", 7)]
    posts = spark.createDataFrame(links, "id string, user_id string, retweeted_author string")
    found = network.propagated_scores(posts, spark.createDataFrame(rows, "id string, label string, line_no long")).collect()
    expected = _dense(links, {"a0": 1, "a1": 0, "a2": 1, "a3": 0, "c0": 1, "c40": 0, "else": 1})
    assert {r["id_str"] for r in found} == expected.keys()
    for row in found:
        neighbours, value = expected[row["id_str"]]
        assert row["neighbours"] == neighbours
        assert row["score"] == (None if value is None else pytest.approx(value, abs=1e-4))
    assert expected["lonely"] == (1, None)


def test_no_links_give_no_scores(spark):
    posts = spark.createDataFrame([("1", "a", None)], "id string, user_id string, retweeted_author string")
    assert network.propagated_scores(posts, spark.createDataFrame([], "id string, label string, line_no long")).count() == 0


def _posts(spark, rows):
    return spark.createDataFrame([{"id": str(i), **r} for i, r in enumerate(rows)], POST_SCHEMA)


def test_drift_equals_a_plain_version(spark):
    draw = random.Random(4)
    start = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [{"user_id": f"u{draw.randrange(25)}", "created_at": start + dt.timedelta(days=draw.randrange(200)), "is_reply": draw.random() < 0.4,
             "hashtags_count": draw.randrange(4), "source": draw.choice("abc")} for _ in range(400)] + [{"user_id": "u1", "created_at": None}]
    posts = _posts(spark, rows)
    old, new = ((start + dt.timedelta(days=a), start + dt.timedelta(days=b)) for a, b in ((0, 90), (90, 180)))
    found = {r["feature"]: r for r in drift.feature_drift(posts, old, new).collect()}
    assert found.keys() == set(ACTIVITY_FEATURES)
    sides = [activity_features(posts.where((F.col("created_at") >= a) & (F.col("created_at") < b))).toPandas() for a, b in (old, new)]
    for name in ACTIVITY_FEATURES:
        a, b = (np.array([round(float(v), 6) for v in side[name] if v is not None and v == v]) for side in sides)
        assert (found[name]["authors_old"], found[name]["authors_new"]) == (len(a), len(b))
        expected = max(abs((a <= x).mean() - (b <= x).mean()) for x in {*a, *b}) if len(a) and len(b) else None
        assert found[name]["distance"] == (None if expected is None else pytest.approx(expected))
    back = {r["feature"]: r["distance"] for r in drift.feature_drift(posts, new, old).collect()}
    assert back == {name: row["distance"] for name, row in found.items()}


def test_running_totals_cross_ranges(spark):
    rows = [(i % 3 or None, i, 1) for i in range(500)]
    table = spark.createDataFrame(rows, "g int, v int, one int").repartition(7)
    for row in running_totals(table, ["g"], [F.desc("v")], {"place": "one"}).collect():
        assert row["place"] == sum(1 for g, v, _ in rows if g == row["g"] and v >= row["v"])


def test_doubts_rank_without_gaps_and_ties_go_by_id(spark):
    scored = spark.createDataFrame([("b", 1, 0.25), ("a", 0, 0.75), ("c", 1, 1.0), ("d", 0, 0.9)], "id_str string, label int, probability double")
    rows = spark.createDataFrame([("a", "bot", 1), ("a", "Bot", 2), ("b", "bot", 3), ("b", None, 4), ("d", "bot", 5)], "id string, label string, line_no long")
    found = sorted(labels.doubted_labels(scored, rows).collect(), key=lambda r: r["rank"])
    assert [(r["id_str"], r["rank"], r["other_labels"]) for r in found] == [("d", 1, 1), ("a", 2, 1), ("b", 3, 1), ("c", 4, 0)]


def test_accounts_without_posts_keep_their_features(spark):
    profile = spark.createDataFrame([("1", None, *[1.0] * len(PROFILE_FEATURES)), ("2", None, *[2.0] * len(PROFILE_FEATURES))],
                                    "id_str string, label int, " + ", ".join(f"{c} double" for c in PROFILE_FEATURES))
    posts = _posts(spark, [{"user_id": "1", "is_reply": True}, {"user_id": "1", "is_reply": False}, {"user_id": "3"}])
    found = {r["id_str"]: r for r in scoring.account_features(profile, posts).collect()}
    assert found.keys() == {"1", "2"}
    assert (found["1"]["posts"], found["1"]["replies_mean"], found["2"]["posts"], found["2"]["replies_mean"]) == (2, 0.5, 0, 0.0)
    assert all(found["2"][c] is not None for c in MODEL_FEATURES)
