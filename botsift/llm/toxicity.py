"""Toxicity scores: boosted trees over a few dense features, calibrated to probabilities.

The features are densities of insulting words, whether these stand near a
word for "you", and rates of capitals, punctuation and disguised words.  The
lexicon holds common insults, and words and stems that labelled toxic texts use
far more often than others.  Lexicon, trees and calibration each learn from
labelled rows of their own, so none is judged by rows that it has seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.llm.common import id_remainder, run_dir, table, written

#: Labelled documents that everything is learned from, chosen by a hash of their id.
LABELLED_ROWS = 20_000
#: Learned words and stems, the most telling ones.
LEARNED_TERMS = 2_000
#: Letters of a stem, and how many more of the toxic than of the other texts must have a term.
STEM, LEAST_TIMES = 4, 8
THRESHOLD = 0.7

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot idiots moron morons stupid loser losers scum trash clown worthless pathetic disgusting dumb imbecile
    fool ugly vermin degenerate dummkopf idioten arschloch abschaum trottel widerlich versager imbécile crétin
    débile ordure salaud connard abruti estúpido estúpida imbécil basura asqueroso inútil payaso idiota
""".split())
#: Words for the person spoken to, in the same languages.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú usted ustedes vosotros".split())
NEAR = 5

FEATURES = ("insults", "stems", "any", "near_you", "disguised", "odd_words", "capitals", "exclaims", "symbols")

_WORD = re.compile(r"[^\W\d_]+")
_ODD = re.compile(r"[^\W\d_]+(?:[0-9@$!|*.\-]+[^\W\d_]+)+")
_PLAIN = str.maketrans("01345@$!|", "oieasasil", "*.-")
_CAPITALS = bytes(range(65, 91))


class Lexicon(NamedTuple):
    words: frozenset[str] = INSULTS
    stems: frozenset[str] = frozenset()


def terms_of(text: str) -> set[str]:
    """The different words of a text, and stems of the longer ones (with a hyphen)."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The dense features of a text; all zero for a null or empty one."""
    text = text or ""
    words = _WORD.findall(text.lower())
    whole = [i for i, w in enumerate(words) if w in lexicon.words]
    stems = [i for i, w in enumerate(words) if w[:STEM] in lexicon.stems] if lexicon.stems else []
    near = sum(not YOU.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in whole)
    odd = _ODD.findall(text.lower())
    hidden = sum(w.translate(_PLAIN) in lexicon.words for w in odd)
    per_word, per_character = 100 / max(20, len(words)), 100 / max(100, len(text))
    data = text.encode()
    return [
        len(whole) * per_word, len(stems) * per_word, float(bool(whole) + bool(stems) + bool(hidden)), near * per_word,
        hidden * per_word, len(odd) * per_word, (len(data) - len(data.translate(None, _CAPITALS))) * per_character,
        (text.count("!") + text.count("?")) * per_character, sum(map(text.count, "#@$%&*")) * per_character,
    ]


def with_features(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> Column:
    """The features of a text column, as a vector."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([features(t, shared.value) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return array_to_vector(compute(F.col(text)))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The common insults, and terms that toxic texts (``toxic`` = 1) have far more often than others.

    Tasks count in how many of their texts a term occurs; ``LEARNED_TERMS`` terms reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[toxic].update(terms_of(text or ""))
        terms = list(seen[1])  # a term of no toxic text can't be learned
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([seen[1][t] for t in terms], pa.int64())], ["term", "n"])
        others = [t for t in seen[0] if seen[0][t]]
        yield pa.RecordBatch.from_arrays([pa.array(others, pa.string()), pa.array([-seen[0][t] for t in others], pa.int64())], ["term", "n"])

    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    times = ((F.col("bad") + 0.5) / toxic) / ((F.col("good") + 0.5) / clean)
    found = (labelled.select("text", "toxic").mapInArrow(count, "term string, n long").groupBy("term")
             .agg(F.sum(F.greatest("n", F.lit(0))).alias("bad"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("good"))
             .where((F.col("bad") >= max(3, toxic // 200)) & (times >= LEAST_TIMES))
             .orderBy(F.desc("bad"), "term").limit(LEARNED_TERMS).collect())
    terms = [r["term"] for r in found]
    return Lexicon(INSULTS | {t for t in terms if t[-1] != "-"}, frozenset(t[:-1] for t in terms if t[-1] == "-"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of up to ``rows`` labelled documents, and ``part``, from 0 to 3.

    Each class is dealt to the parts in turn, in the order of a hash of the id,
    so that few labels of a class still reach every part.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    dealt = known.withColumn("part", (place + 1) % 4)  # the trees' part comes first
    return docs.join(F.broadcast(dealt), "doc_id").select("text", "toxic", "part")


def toxicity(docs: DataFrame, labelled: DataFrame, folder: str, out: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``out``: the probability that a text is toxic, learned from ``labelled``.

    Every row stays and is scored by its text alone; null counts as an empty
    text.  ``out`` replaces a column of that name.  Without both toxic and other
    labelled texts, all get the share of toxic ones (0 without any).
    """
    labelled = written(labelled, folder, "labelled")
    lexicon = learn_lexicon(labelled.where("part < 2"))
    rest = written(labelled.where("part >= 2").select(with_features(labelled, lexicon).alias("features"), "toxic", "part"), folder, "features").coalesce(8)
    seen = {tuple(r) for r in rest.select("part", "toxic").distinct().collect()}
    docs = docs.drop(out)
    if not {(2, 0), (2, 1)} <= seen:
        return docs.withColumn(out, F.lit(float(labelled.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0])))
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(rest.where("part = 2"))
    judged = trees.transform(rest.where("part = 3") if {(3, 0), (3, 1)} <= seen else rest)
    steps = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="toxic", predictionCol=out).fit(
        judged.select("probability", F.col("toxic").cast("double").alias("toxic")))
    row = docs.select(F.struct("*").alias("row"), with_features(docs, lexicon, text).alias("features"))
    return steps.transform(trees.transform(row).select("row", "probability")).select("row.*", out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    sample = labelled_sample(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity(docs, sample, run_dir(spark, "toxicity"), "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
