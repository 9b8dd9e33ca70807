"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every language; the matrix of log probabilities is
broadcast, and texts are scored by adding up the matrix rows of their n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.common import id_remainder, table
from botsift.llm.grams import gram_buckets, gram_sums

GRAM = 3
BITS = 15
#: Added to every n-gram count of every language.
SMOOTHING = 0.5
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


class Model:
    """Languages in order, their log priors, and a log probability per n-gram bucket and language."""

    def __init__(self, languages: list[str], texts: np.ndarray, counts: np.ndarray):
        self.languages = languages
        self.priors = np.log(texts / max(1, texts.sum()))
        smooth = counts + SMOOTHING
        self.logs = np.log(smooth / smooth.sum(axis=0))

    def predict(self, texts: list[str | None]) -> list[dict]:
        """The likeliest language of each text and its probability; ``und`` and 0 without a letter or a model."""
        if not self.languages:
            return [{"lang": UNKNOWN, "score": 0.0}] * len(texts)
        logs = gram_sums(texts, GRAM, BITS, self.logs) + self.priors
        best = logs.argmax(axis=1)
        shares = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return [{"lang": self.languages[b], "score": float(s)} if t and _has_letter(t) else {"lang": UNKNOWN, "score": 0.0}
                for t, b, s in zip(texts, best, shares, strict=True)]


def _has_letter(text: str) -> bool:
    """Whether any character is a letter in Unicode's sense (not a digit-like or numeral sign)."""
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """A model of all texts with a language; rows without text or language teach nothing.

    Each task counts its own texts, at most 2**BITS numbers a language.  The
    driver gets their sums: languages x 2**BITS numbers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in set(langs):
                own = [t for t, x in zip(texts, langs, strict=True) if x == name]
                total = totals.setdefault(name, np.zeros((1 << BITS) + 1, np.int64))
                total[-1] += len(own)
                for _, _, buckets in gram_buckets(own, GRAM, BITS):
                    total[:-1] += np.bincount(buckets, minlength=1 << BITS)
        for name, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "bucket", "n"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    rows = (known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("bucket"), F.collect_list("n")).orderBy("lang").collect())
    counts = np.zeros(((1 << BITS) + 1, len(rows)))
    for column, (_, buckets, numbers) in enumerate(rows):
        counts[buckets, column] = numbers
    return Model([r[0] for r in rows], counts[-1], counts[:-1])


def predicted(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A struct column of the likeliest ``lang`` and its ``score`` between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.predict(texts.to_pylist()), _RESULT)

    return predict(F.col(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = fit(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
