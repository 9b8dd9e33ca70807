"""Infilling texts: cuts against plain slices, and an exact way back."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.llm import infilling

TEXTS = ["a b  cé\nd\n\n e", "", None, " x y", "é\n", "holds <S> itself", "日本語 テキスト\n" * 40, "<" * 9, "word " * 3000]
PIECES = {"character": r"(?s).", "word": r"(?s)^\s+|[^\s]+[^\S\n]*\n?|[^\S\n]+\n?|\n", "line": r"[^\n]*\n|[^\n]+"}


def _plain(key, text, units, style):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - style.plain:
        return n, "plain", None, None, text
    if h[3] % 100 < style.suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "line"])
def test_parts_equal_plain_slices_and_texts_come_back(spark, unit):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string")
    style = infilling.Format(suffix_first=50)
    found = infilling.infilled(docs, "new", unit=unit, style=style)
    assert found.columns == ["doc_id", "text", "cuts", "new"]
    back = infilling.restored(F.col("new.output"), F.col("new.form"), style)
    for row in found.withColumn("back", back).collect():
        assert tuple(row["new"]) == _plain(row["doc_id"], row["text"], re.findall(PIECES[unit], row["text"] or ""), style)
        assert row["back"] == (row["text"] or "")


def test_words_keep_their_blanks(spark):
    docs = spark.createDataFrame([(i, "one two  three\nfour") for i in range(60)], "doc_id long, text string")
    found = infilling.infilled(docs, "new", unit="word", style=infilling.Format(plain=0)).select("new.*").collect()
    assert {r["n"] for r in found} == {4}
    assert {r["prefix_chars"] for r in found} <= {0, 4, 9, 15, 19}


def test_ranks_equal_counts():
    symbols = np.random.default_rng(5).integers(0, 4, 1000).astype(np.uint8)
    matrix = infilling.WaveletMatrix(symbols)
    start, end = np.array([0, 3, 64, 500, 1000]), np.array([1000, 3, 128, 777, 1000])
    for least in range(4):
        assert matrix.count(least, start, end).tolist() == [int((symbols[a:b] >= least).sum()) for a, b in zip(start, end, strict=True)]
    assert matrix.locate(2, np.array([0]), np.array([1000]), np.array([10]))[0] == np.flatnonzero(symbols >= 2)[10]
