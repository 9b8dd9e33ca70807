"""Operators that judge each text by itself."""

import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from botsift.llm import decontaminate, language, quality, subwords, toxicity

DOCS = "doc_id long, text string, found string"


def test_contamination_equals_brute_force(spark):
    random.seed(1)
    letters = ["a", "B", "ça", "d1"]
    items = [(n, " ".join(random.choices(letters, k=random.randint(0, 18)))) for n in range(12)] + [(None, "a a"), (5, None)]
    texts = [random.choice([" ", ", "]).join(random.choices(letters, k=random.randint(0, 90))) for _ in range(60)] + [None, "", "--", "a b"]
    docs = spark.createDataFrame([(n, t, "old") for n, t in enumerate(texts + texts[:3])], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def expected(text):
        own, hit, ids = words(text), set(), set()
        for item, source in items:
            w = words(source)
            for window in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids |= {str(item)} if item is not None else set()
        return len(own), hit, sorted(ids)

    for per_pass in (20_000, 5):
        result = decontaminate.find_contamination(docs, bench, "found", windows_per_pass=per_pass)
        assert result.columns == docs.columns
        rows = result.collect()
        assert len(rows) == len(texts) + 3
        for row in rows:
            n_words, hit, ids = expected(row.text)
            found = row.found
            assert (found.n_words, found["items"]) == (n_words, ids)
            assert {i for h in found.hits for i in range(h.first, h.last + 1)} == hit
            assert all(len(words(row.text[h.start:h.end])) == h.last - h.first + 1 for h in found.hits)


def test_contamination_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(docs, none, "f").first().f.n_words == 2
    assert decontaminate.find_contamination(docs.limit(0), none, "f").count() == 0


def test_repeated_words_equal_brute_force():
    random.seed(2)
    for _ in range(300):
        words = random.choices([b"a", b"b", b"c"], k=random.randint(0, 60))
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality.repeated_words(words) == len(inside)


def test_rule_counts():
    counts = quality.rule_counts("a b#\n\n a b#\na b#\n \n \n<é>")
    assert counts == {"n_words": 7, "word_chars": 12, "n_symbols": 5, "n_dup_lines": 1, "n_repeat_words": 0}
    assert not any(quality.rule_counts(None).values())


def test_quality_rejects_text_unlike_trusted_one(spark):
    random.seed(3)
    prose = [" ".join(random.choices("the and river stone walked under bridge evening slowly green".split(), k=40)) for _ in range(60)]
    junk = [re.sub(" ", "%%% ", p) for p in prose[:6]]  # invented junk
    rows = [(n, t, "x") for n, t in enumerate(prose + junk + [None, "", "the end"])] + [(0, prose[0], "x"), (None, prose[1], None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(n, 1) for n in range(40)] + [(None, 1), (3, 1), (50, None)], "doc_id long, quality int")
    found = quality.judged(docs, quality.trusted_sample(docs, labels), "found").collect()
    assert len(found) == len(rows)
    assert all(r.found.kept == (r.text in prose) for r in found)
    assert all(r.found.base_failed for r in found if not r.text or r.text == "the end")
    untaught = quality.judged(docs, docs.limit(0), "found").where("found.kept").count()
    assert untaught == len(prose) + len(junk) + 2
    assert quality.judged(docs.limit(0), docs.limit(0), "found").count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chunked_encoding_equals_whole_encoding(spark, tokenizer_file):
    random.seed(4)
    parts = ["'", "s", "re", " ", "  ", "\n", "<|endoftext|>", "a", "Zoë", "漢字", "12", "!", "ll", "\t", "½", "\x1c", "　", "<|end", "🙂", " the cat"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 900))) for _ in range(200)]
    texts += [None, "", "a" * 5000, " " * 3000, "x y " * 300_000, texts[0] + texts[1], texts[1] + texts[0]]
    whole = Tokenizer.from_file(tokenizer_file)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.select("text", subwords.round_trip(F.col("text"), subwords.shipped_encoding(spark, tokenizer_file)).alias("r")).collect()
    assert len(rows) == len(texts)
    for text, found in rows:
        assert found.ids == whole.encode(text or "", add_special_tokens=False).ids
        assert found.decoded == (text or "")


def test_chunks_are_reused(tokenizer_file):
    random.seed(5)
    encoder = subwords.Encoder(subwords.load_encoding(tokenizer_file))
    passage = " ".join(str(random.random()) for _ in range(400))
    encoder.encode([passage])
    before = encoder.size
    encoder.encode(["another start " + passage])
    assert encoder.size - before < len(passage) / 2


def test_other_tokenizers_are_refused(tmp_path, tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "t.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        subwords.load_encoding(str(tmp_path / "t.json"))


def test_language_of_unseen_texts(spark):
    random.seed(6)
    words = {"en": "the river and stone walked under that bridge", "de": "der fluss und steine gingen unter jener brücke", None: "lorem ipsum"}
    rows = [(lang, " ".join(random.choices(w.split(), k=12))) for lang, w in words.items() for _ in range(40)]
    docs = spark.createDataFrame(rows + [("en", None), ("en", "")], "lang string, text string")
    model = language.fit(docs)
    assert model.languages == ["de", "en"]
    new = spark.createDataFrame([("en", "under the stone"), ("de", "unter der brücke"), ("und", None), ("und", "12 ²!"), ("und", "")], "want string, text string")
    found = new.select("want", language.predicted(new, model).alias("p")).collect()
    assert all(r.p.lang == r.want and 0 <= r.p.score <= 1 for r in found)
    untaught = language.fit(docs.limit(0))
    assert {r.p.lang for r in new.select(language.predicted(new, untaught).alias("p")).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark, tmp_path):
    random.seed(7)
    plain = "the river and stone walked under that bridge slowly you were there".split()

    def text(toxic):  # invented insults, one of them known from labels only
        return " ".join(random.choices(plain, k=40) + random.choices(["idiot", "Zorkling", "l0ser"], k=4) * toxic)

    rows = [(n, text(n % 3 == 0), int(n % 3 == 0)) for n in range(600)]
    docs = spark.createDataFrame([(n, t, "x") for n, t, _ in rows] + [(None, None, None), (0, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, x) for n, _, x in rows if n % 2] + [(None, 1), (1, None)], "doc_id long, toxic int")
    found = toxicity.toxicity(docs, toxicity.labelled_sample(docs, labels), str(tmp_path / "a"), "score")
    assert found.columns == ["doc_id", "text", "score"]
    scores = [(r.score >= toxicity.THRESHOLD) == (r.doc_id % 3 == 0) for r in found.collect() if r.text]
    assert sum(scores) / len(scores) > 0.95
    assert found.count() == len(rows) + 2
    untaught = toxicity.toxicity(docs, toxicity.labelled_sample(docs, labels.limit(0)), str(tmp_path / "b"), "score")
    assert {r.score for r in untaught.collect()} == {0.0}


def test_few_toxic_labels_still_teach(spark, tmp_path):
    random.seed(12)
    plain = [f"w{i}" for i in range(60)]
    rows = [(n, " ".join(random.choices(plain, k=40) + ["idiot", "you", "idiot"] * (n < 35)), int(n < 35)) for n in range(400)]  # invented insults
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = toxicity.labelled_sample(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert {(r.part, r.toxic) for r in sample.select("part", "toxic").distinct().collect()} == {(p, t) for p in range(4) for t in range(2)}
    found = toxicity.toxicity(docs, sample, str(tmp_path), "score").collect()
    assert min(r.score for r in found if r.toxic) > max(r.score for r in found if not r.toxic)
