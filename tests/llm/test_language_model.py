"""Language-model scores: counts against a plain version, probabilities that add up, and a gain on held-out text."""

import collections
import math

import numpy as np
import pyarrow as pa
import pytest

from botsift.llm import language_model as lm
from botsift.llm.words import word_blocks
from botsift.session import work_dir


def _tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def _sentences(n, seed):
    """Made-up texts in which the word after each word is nearly certain."""
    draw = np.random.default_rng(seed)
    texts = []
    for _ in range(n):
        at, words = draw.integers(40), []
        for _ in range(60):
            words.append(f"w{at}")
            at = (at * 7 + 3) % 40 if draw.random() < 0.95 else draw.integers(40)
        texts.append(" ".join(words))
    return texts


ODD = ["A b  a\n", None, "", "  ", "A b  a\n", "new é", "x" * 5000, "w290 w3 w150 w150 w999"]


@pytest.mark.parametrize("held", [lm.OWN_CLASSES, 1 << 20])  # counts of few words, and of all words, held by the tasks
def test_counts_and_base_scores_equal_a_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(lm, "HELD_WORDS", held)
    training = ["a b a c", "A é", None, "a b a c", *(" ".join(f"w{i}" for i in range(n)) for n in range(0, 300, 20))]
    docs = spark.createDataFrame(list(enumerate(ODD)), "id int, text string")
    found = lm.scored(docs, spark.createDataFrame([(t,) for t in training], "text string"), work_dir(spark, "test"), ["id"])
    counts = collections.Counter(w for t in training for w in _tokens(t))
    total = sum(counts.values())
    for row in found.collect():
        tokens = _tokens(ODD[row["id"]])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0


def test_model_predicts_held_out_text_better_than_counts(spark):
    training = spark.createDataFrame([(t,) for t in _sentences(2000, 1)], "text string").repartition(2)
    held_out = spark.createDataFrame([(t,) for t in _sentences(50, 2)], "text string")
    row = lm.scored(held_out, training, work_dir(spark, "test"), []).selectExpr("sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()
    assert row[0] > row[1] + 0.3


def test_class_probabilities_add_up_to_one():
    noise = np.full(lm.OWN_CLASSES + 1 + lm.SHARED_CLASSES, 1.0)
    model = lm.LogBilinear.untrained(noise / noise.sum())
    model.values *= 3
    context = np.tile([[1, 2, 3]], (len(noise), 1))
    assert np.exp(model.log_probabilities(context, np.arange(len(noise)))).sum() == pytest.approx(1, abs=1e-4)


def test_no_training_text_makes_all_classes_equally_likely(spark):
    docs = spark.createDataFrame([("a",)], "text string")
    row = lm.scored(docs, docs.limit(0), work_dir(spark, "test"), []).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, pytest.approx(0))
    assert row["score"] == pytest.approx(-2 * math.log10(lm.OWN_CLASSES + 1 + lm.SHARED_CLASSES), abs=0.2)


def test_words_are_found_across_blocks_and_texts(monkeypatch):
    texts = ["ab cd", "cd", None, "x" * (3 << 20) + " ab", "é É"]
    found = [(int(r), int(h)) for rows, hashes, _ in word_blocks(pa.array(texts, pa.string()), lm._LETTERS) for r, h in zip(rows, hashes, strict=True)]
    words = [(i, w) for i, t in enumerate(texts) for w in (t or "").encode().lower().split()]
    assert [r for r, _ in found] == [r for r, _ in words]
    assert len({h for _, h in found}) == len({w for _, w in words})
    assert len({(w, h) for (_, w), (_, h) in zip(words, found, strict=True)}) == len({w for _, w in words})
