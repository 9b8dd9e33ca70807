"""Ranked search against a plain version that scores every document."""

import collections
import math
import random
import re

import pytest

from botsift.llm import ranked_search
from botsift.session import work_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, questions, k):
    counts = [(i, collections.Counter(_terms(t))) for i, t in docs]
    texts, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    found = []
    for key, text in {(q, tuple(sorted(set(_terms(t))))) for q, t in questions}:
        scores = []
        for i, own in counts:
            score = 0
            for term in text:
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[term] + 1)))
                    length = 10 + 90 * sum(own.values()) * texts // words
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * length))
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        found += [(key, rank + 1, i if there else None, -s) for rank, (s, there, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def _texts(n):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice([3, 20, 200]))) for _ in range(n)]
    return texts + texts[:50]  # copies have equal scores


@pytest.mark.parametrize("segment_words", [500, 1 << 21])
def test_best_documents_equal_a_plain_version(spark, segment_words, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUESTIONS", 10)
    texts = _texts(1500)
    docs = [*enumerate(texts), (None, texts[7]), (5000, None), (5001, ""), (5002, "É é W1-w2"), (5003, "w250 " * 70_000)]
    questions = [(i, texts[i * 9]) for i in range(25)] + [(99, None), (98, "never"), (97, "w250"), (97, "w251"), (97, "w250"), (96, "w0 w1 w2 É")]
    # Small segments come from small input partitions.
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(40 if segment_words == 500 else 2)
    out = work_dir(spark, "test")
    index = ranked_search.build_index(table, out)
    found = ranked_search.ranked(index, spark.createDataFrame(questions, "item_id int, text string"), out)
    assert sorted(map(tuple, found.collect()), key=str) == _brute_force(docs, questions, 10)


def test_no_documents_have_no_matches(spark):
    out = work_dir(spark, "test")
    index = ranked_search.build_index(spark.createDataFrame([], "doc_id long, text string"), out)
    assert ranked_search.ranked(index, spark.createDataFrame([("a", "b")], "item_id string, text string"), out).count() == 0
