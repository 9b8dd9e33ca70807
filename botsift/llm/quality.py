"""Quality rules: repetition and length rules, then a likelihood ratio against trusted text.

The ratio compares two multinomial models over hashed character n-grams: one of
trusted documents, one of the whole corpus.  A text's score is the mean log
ratio of its n-grams, so it doesn't depend on length.  Ordinary prose scores
about zero, also in rare languages, as unseen n-grams are neutral; text made of
n-grams that trusted documents lack scores far below.  Every document meets the
same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.common import table
from botsift.llm.grams import gram_buckets, gram_sums, rolling_hash

GRAM = 3
BITS = 15
#: Trusted documents that the target model is fitted on, chosen by a hash of their id.
TRUSTED_ROWS = 20_000
#: Lowest mean log ratio (nats per n-gram) of a kept text.
LEAST_RATIO = -0.5
#: Added to each bucket's count, as a share of the mean count.
SMOOTHING = 0.01

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_RULES = pa.struct([(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
_RULES_DDL = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside any window of ``window`` words (a power of two) that occurs twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint32)
    hashes = np.sort(rolling_hash(ids, window))
    if (hashes[1:] != hashes[:-1]).all():  # equal windows have equal hashes, so none repeats
        return 0
    width, ids = 1, ids.astype(np.int64)
    while width < window:  # exactly: windows of twice the width, numbered by their two halves
        pairs = ids[:-width] * (len(words) + 1) + ids[width:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        width *= 2
    starts = np.flatnonzero(counts[ids] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def rule_counts(text: str | None) -> dict[str, int]:
    """Counts that the rules look at; all zero for a null or empty text."""
    text = text or ""
    words = text.encode().split()
    lines, seen = text.split("\n"), set()
    repeats = 0
    for line in lines:
        if line.strip(SPACES):
            repeats += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeats,
        "n_repeat_words": repeated_words(words),
    }


def rules(text: Column) -> Column:
    """``rule_counts`` of a text column, as a struct."""

    @F.arrow_udf(_RULES_DDL)
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(map(rule_counts, texts.to_pylist()), _RULES)

    return count(text)


def breaks_rules(counts: Column) -> Column:
    """Too few words, or too large a share of them in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def gram_counts(docs: DataFrame, text: str, n: int = GRAM, bits: int = BITS) -> np.ndarray:
    """How often each n-gram bucket occurs in all texts; tasks count their part, Spark adds up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, _, buckets in gram_buckets(batch.column(0).to_pylist(), n, bits):
                total += np.bincount(buckets, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(1 << bits)
    parts = docs.select(text).mapInArrow(count, "bucket long, n long")
    for bucket, n_grams in parts.groupBy("bucket").agg(F.sum("n")).collect():  # 2**bits rows at most
        counts[bucket] = n_grams
    return counts


def log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Each bucket's log probability in the target less that in the corpus; zeros without any target text."""
    if not target.sum() or not corpus.sum():
        return np.zeros(len(corpus))
    shares = [counts / counts.sum() for counts in (target, corpus)]
    floor = SMOOTHING / len(corpus)
    return np.log((shares[0] + floor) / (shares[1] + floor))


def trusted_sample(docs: DataFrame, labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Documents labelled as good, ``rows`` ids of them at most, the same ones on every run."""
    ids = (labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")


def likelihood_ratio(docs: DataFrame, trusted: DataFrame, text: str = "text") -> Column:
    """A column with the mean log ratio of a text's n-grams; 0 for null and empty texts.

    Both models are fitted here: on all texts of ``docs``, and on those of ``trusted``.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(gram_counts(trusted, text), gram_counts(docs, text)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        sizes = np.array([max(1, len(t or "")) for t in rows])
        return pa.array(gram_sums(rows, GRAM, BITS, ratios.value) / sizes if rows else [], pa.float64())

    return score(F.col(text))


def judged(docs: DataFrame, trusted: DataFrame, out: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``out``: the rule counts, ``base_failed``, ``ratio`` and ``kept``.

    Every row stays, in place, and gets the verdict that its text alone calls
    for.  ``out`` replaces a column of that name.  A null or empty text has no
    words and so fails the rules.
    """
    counts, ratio = rules(F.col(text)), likelihood_ratio(docs, trusted, text)
    docs = docs.drop(out).withColumn(out, F.struct(counts.alias("counts"), ratio.alias("ratio")))
    result = F.col(out)
    failed = breaks_rules(result["counts"])
    return docs.withColumn(out, F.struct(
        result["counts"].alias("counts"),
        failed.alias("base_failed"),
        result["ratio"].alias("ratio"),
        (~failed & (result["ratio"] >= LEAST_RATIO)).alias("kept"),
    ))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its rule counts, whether it breaks a rule, its likelihood ratio and the verdict."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = judged(docs, trusted_sample(docs, table(spark, folder, "labels")), "found")
    return found.select("doc_id", "found.counts.*", "found.base_failed", "found.kept", "found.ratio")
