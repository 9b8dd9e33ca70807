"""Language-model scores: a log-bilinear neural model over word classes, trained with noise-contrastive estimation.

Every distinct word of the training texts is counted.  The most frequent words
are classes of their own; the others share classes by their last letters, which
tell much about language and grammar.  The model predicts the class of a word
from the three before it: their vectors, each weighted by its place, add up to
a prediction that is compared with every class (Mnih and Teh, 2012).  Within its
class, a word is as likely as its count says, and each class keeps some
probability for words never seen.  So the probabilities of all possible next
words add up to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.common import id_remainder, run_dir, table, written
from botsift.llm.words import byte_table, word_blocks

SPACES = b" \t\n\x0b\x0c\r"
#: Most words that are classes of their own, and the number of classes that the others share.
OWN_CLASSES, SHARED_CLASSES = 127, 128
#: Most words whose counts every task holds, those with own classes included; the counts of rarer ones are joined.
HELD_WORDS = 1 << 20
#: Words before a word that its prediction sees, and numbers in a class's vector.
CONTEXT, WIDTH = 3, 16
#: Words per training step, and noise words that they are told apart from.
STEP, NOISE = 2048, 32
#: Parts of the training texts; the tasks' parameters are averaged after each.
ROUNDS = 4
RATE = 0.15
#: Added to every word's count.
SMOOTHING = 0.5
#: Classes predicted at a time.
CHUNK = 512

_LETTERS = byte_table(SPACES)
_TEXT_END, _END_CLASS = 0, 0
#: Band of a count; eight to each doubling.
_BAND = "floor(log2(n) * 8)"


def _shared_class(endings: np.ndarray) -> np.ndarray:
    """The shared class of words with these last letters, from 0."""
    return ((endings.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % SHARED_CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``text``: columns ``word`` (its hash), ``shared`` (class) and ``n``; word 0 counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _counted(np.array([_TEXT_END]), np.array([0]), np.array([batch.num_rows]))
            for _, words, endings in word_blocks(batch.column(0), _LETTERS):
                found, first, n = np.unique(words.view(np.int64), return_index=True, return_counts=True)
                yield _counted(found, _shared_class(endings[first]), n)

    found = docs.select("text").mapInArrow(count, "word long, shared int, n long")
    return found.groupBy("word").agg(F.min("shared").alias("shared"), F.sum("n").alias("n"))


def _counted(words: np.ndarray, shared: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(shared, pa.int32()), pa.array(n, pa.int64())], ["word", "shared", "n"])


@dataclass
class Vocabulary:
    """Counts of the more frequent words by hash, in order, their classes, and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    types: int
    texts: int
    class_tokens: np.ndarray
    class_types: np.ndarray

    @property
    def noise(self) -> np.ndarray:
        """Share of each class among all words, slightly smoothed."""
        smooth = self.class_tokens + 0.1
        return smooth / smooth.sum()

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; -1 is the count of a word that is rare or was never seen."""
        classes = OWN_CLASSES + 1 + _shared_class(endings)
        counts = np.full(len(words), -1, np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[at] == words
            counts[known] = self.counts[at[known]]
            classes[known] = self.classes[at[known]]
        return classes, counts


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a written table of word counts.

    Words are chosen by bands of similar counts, so the driver gets a few
    hundred rows and then at most ``HELD_WORDS`` words.
    """
    bands = counts.where(F.col("word") != _TEXT_END).groupBy(F.expr(_BAND).alias("band")).agg(F.count("*").alias("types")).orderBy(F.desc("band")).collect()

    def lowest(most: int) -> int:
        total, least = 0, 1 << 20
        for band, types in bands:
            total += types
            if total > most:
                break
            least = band
        return least

    own = F.when((F.col("word") == _TEXT_END) | (F.expr(_BAND) >= lowest(OWN_CLASSES)), F.lit(-1)).otherwise(F.col("shared"))
    texts = sum(r["n"] for r in counts.where(F.col("word") == _TEXT_END).collect())
    held = counts.where((F.col("word") != _TEXT_END) & (F.expr(_BAND) >= lowest(HELD_WORDS))).select("word", "n", own.alias("shared")).toArrow()
    words, n, shared = (held.column(c).to_numpy() for c in range(3))
    order = np.argsort(words)
    words, n, shared = words[order], n[order], shared[order]
    classes = np.where(shared < 0, 0, OWN_CLASSES + 1 + shared).astype(np.int64)
    classes[shared < 0] = 1 + np.arange(np.sum(shared < 0))
    class_tokens, class_types = (np.zeros(OWN_CLASSES + 1 + SHARED_CLASSES, np.int64) for _ in range(2))
    for name, types, tokens in counts.groupBy(own.alias("shared")).agg(F.count("*"), F.sum("n")).where("shared >= 0").collect():
        class_types[OWN_CLASSES + 1 + name], class_tokens[OWN_CLASSES + 1 + name] = types, tokens
    class_tokens[classes[shared < 0]], class_types[classes[shared < 0]] = n[shared < 0], 1
    class_tokens[_END_CLASS], class_types[_END_CLASS] = texts, 1
    return Vocabulary(words, n, classes, int(class_tokens.sum()), int(class_types.sum()) if texts else 0, texts, class_tokens, class_types)


class LogBilinear:
    """Vectors of classes as context and as prediction, weights of places, and biases, all in one array ``values``."""

    def __init__(self, values: np.ndarray, classes: int):
        self.values = values
        at = 0
        parts = []
        for shape in self.shapes(classes):
            size = math.prod(shape)
            parts.append(values[at:at + size].reshape(shape))
            at += size
        self.context, self.places, self.target, self.bias = parts

    @staticmethod
    def shapes(classes: int) -> list[tuple[int, ...]]:
        return [(classes + 1, WIDTH), (CONTEXT, WIDTH), (classes, WIDTH), (classes,)]  # the last context stands for the text's start

    @classmethod
    def untrained(cls, noise: np.ndarray) -> LogBilinear:
        """Small random vectors; the biases alone predict each class by its share."""
        values = np.random.default_rng(1).normal(0, 0.1, sum(math.prod(s) for s in cls.shapes(len(noise)))).astype(np.float32)
        model = cls(values, len(noise))
        model.places[:] = 1
        model.bias[:] = np.log(noise)
        return model

    def expected(self, context: np.ndarray) -> np.ndarray:
        """The vector that is expected after each row of context classes."""
        total = (self.context * self.places[0])[context[:, 0]]
        for i in range(1, CONTEXT):
            total += (self.context * self.places[i])[context[:, i]]
        return total

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural logarithm of each target class's probability among all classes.

        Exponents are taken relative to a bound above all of a row's values, so none overflows.
        """
        longest, highest = np.linalg.norm(self.target, axis=1).max(), self.bias.max()
        columns = np.column_stack([self.target, self.bias, np.ones(len(self.bias), np.float32)]).T
        every, found = np.ones(len(self.bias), np.float32), np.zeros(len(target), np.float32)
        for at in range(0, len(target), CHUNK):
            expected = self.expected(context[at:at + CHUNK])
            reach = np.minimum(np.sqrt(np.einsum("ij,ij->i", expected, expected)) * longest + highest, 60)
            logs = np.column_stack([expected, np.ones(len(expected), np.float32), -reach]) @ columns
            own = logs[np.arange(len(logs)), target[at:at + CHUNK]]
            found[at:at + CHUNK] = own - np.log(np.exp(logs, out=logs) @ every)
        return found


class Trainer:
    """Steps of noise-contrastive estimation, each scaled by earlier gradients (AdaGrad)."""

    def __init__(self, model: LogBilinear, noise: np.ndarray, seed: int):
        self.model, self.noise, self.random = model, noise, np.random.default_rng(seed)
        self.odds = np.log(NOISE * noise).astype(np.float32)
        self.drawn = np.cumsum(noise)
        self.squares = np.full(len(model.values), 1e-2, np.float32)

    def step(self, context: np.ndarray, target: np.ndarray) -> None:
        """Tell ``target`` apart from noise words that all rows share."""
        model, change = self.model, LogBilinear(np.zeros_like(self.model.values), len(self.noise))
        other = np.minimum(np.searchsorted(self.drawn, self.random.random(NOISE)), len(self.noise) - 1)
        expected, own, others = model.expected(context), model.target[target], model.target[other]
        push = 1 / (1 + np.exp(np.einsum("ij,ij->i", expected, own) + model.bias[target] - self.odds[target]))
        pull = -1 / (1 + np.exp(-(expected @ others.T + model.bias[other] - self.odds[other])))
        wanted = push[:, None] * own + pull @ others
        _add_rows(change.target, target, push[:, None] * expected)
        np.add.at(change.target, other, pull.T @ expected)
        change.bias += np.bincount(target, push, len(self.noise))
        np.add.at(change.bias, other, pull.sum(axis=0))
        for i in range(CONTEXT):
            _add_rows(change.context, context[:, i], wanted * model.places[i])
            change.places[i] = np.einsum("ij,ij->j", wanted, model.context[context[:, i]])
        change.values /= len(target)
        self.squares += change.values ** 2
        model.values += RATE * change.values / np.sqrt(self.squares)


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row of ``total``."""
    cells = rows[:, None] * total.shape[1] + np.arange(total.shape[1])
    total += np.bincount(cells.ravel(), values.ravel(), total.size).reshape(total.shape)


def _sequences(texts: pa.Array, known: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (rows, words, classes, counts) of all tokens; a block may hold part of a text, and text ends are left out."""
    for rows, words, endings in word_blocks(texts, _LETTERS):
        found, first, back = np.unique(words.view(np.int64), return_index=True, return_inverse=True)
        classes, counts = known.look_up(found, endings[first])
        yield rows, words.view(np.int64), classes[back], counts[back]


def _contexts(rows: np.ndarray, classes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, classes, contexts) with each text's end added; ``rows`` must ascend."""
    sizes = np.bincount(rows, minlength=texts) + 1
    ends = np.cumsum(sizes) - 1
    every = np.full(ends[-1] + 1 if texts else 0, _END_CLASS, np.int16)
    inner = np.ones(len(every), bool)
    inner[ends] = False
    every[inner] = classes
    place = np.arange(len(every)) - np.repeat(ends - sizes + 1, sizes)
    start = OWN_CLASSES + 1 + SHARED_CLASSES
    context = np.full((len(every), CONTEXT), start, np.int16)
    for back in range(1, CONTEXT + 1):
        inside = place >= back
        context[inside, back - 1] = every[np.flatnonzero(inside) - back]
    return np.repeat(np.arange(texts), sizes), every, context


def _classes_of(texts: pa.Array, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blocks = [(rows, classes.astype(np.int16)) for rows, _, classes, _ in _sequences(texts, known)]
    rows = np.concatenate([np.zeros(0, np.int64), *(b[0] for b in blocks)])
    return _contexts(rows, np.concatenate([np.zeros(0, np.int16), *(b[1] for b in blocks)]), len(texts))


def train(docs: DataFrame, known: Vocabulary, shared: Broadcast) -> LogBilinear:
    """A model of all ``docs``; ``shared`` is the broadcast vocabulary ``known``.

    Each text belongs to one of ``ROUNDS`` rounds.  In a round, each task trains on its own texts, starting from the same
    parameters.  Their average, by number of words, starts the next round.
    """
    model = LogBilinear.untrained(known.noise)
    context = docs.sparkSession.sparkContext
    for turn in range(ROUNDS):
        start = context.broadcast(model.values)

        def fit(batches: Iterator[pa.RecordBatch], start: Broadcast = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            noise = shared.value.noise
            own = LogBilinear(start.value.copy(), len(noise))
            trainer, seen = Trainer(own, noise, turn), 0
            for batch in batches:
                _, classes, contexts = _classes_of(batch.column(0), shared.value)
                order = trainer.random.permutation(len(classes))
                for at in range(0, len(order), STEP):
                    chosen = order[at:at + STEP]
                    trainer.step(contexts[chosen], classes[chosen])
                seen += len(classes)
            if seen:
                moved = pa.array((own.values - start.value).astype(np.float64) * seen)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own.values), dtype=np.int32)), moved, pa.array(np.full(len(own.values), seen))],
                                                 ["place", "moved", "seen"])

        moved = (docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text").mapInArrow(fit, "place int, moved double, seen long")
                 .groupBy("place").agg((F.sum("moved") / F.sum("seen")).alias("moved")).toArrow())
        values = model.values.copy()
        values[moved.column(0).to_numpy()] += moved.column(1).to_numpy().astype(np.float32)
        model = LogBilinear(values, len(known.noise))
        start.unpersist()
    return model


_SCORES = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
                     ("rare", pa.list_(pa.int64()))])
_SCORES_DDL = "n_tokens long, n_known long, base_score double, score double, rare array<long>"


def _scores(texts: pa.Array, known: Vocabulary, model: LogBilinear) -> pa.Array:
    """Scores of texts that lack only the counts of their ``rare`` words, which both scores need alike."""
    size = len(texts)
    whole = math.log10(known.tokens + SMOOTHING * (known.types + 1))
    in_class = np.log10(known.class_tokens + SMOOTHING * (known.class_types + 1))
    base = np.full(size, math.log10(known.texts + SMOOTHING) - whole)
    score, n_known = np.zeros(size), np.full(size, int(known.texts > 0))
    every_row, every_class, rare_rows, rare_words = ([np.zeros(0, t)] for t in (np.int64, np.int16, np.int64, np.int64))
    for rows, words, classes, counts in _sequences(texts, known):
        held = counts >= 0
        own = np.where(held, np.log10(np.maximum(counts, 0) + SMOOTHING), 0)
        base += np.bincount(rows, own - whole, size)
        score += np.bincount(rows, np.where(classes > OWN_CLASSES, own - in_class[classes], 0), size)
        n_known += np.bincount(rows, held, size).astype(np.int64)
        for parts, new in ((every_row, rows), (every_class, classes.astype(np.int16)), (rare_rows, rows[~held]), (rare_words, words[~held])):
            parts.append(new)
    rows, classes, context = _contexts(np.concatenate(every_row), np.concatenate(every_class), size)
    score += np.bincount(rows, model.log_probabilities(context, classes), size) / math.log(10)
    offsets = np.searchsorted(np.concatenate(rare_rows), np.arange(size + 1)).astype(np.int32)
    rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare_words)))
    n_tokens = np.bincount(rows, minlength=size)
    return pa.StructArray.from_arrays([*(pa.array(c) for c in (n_tokens, n_known, base, score)), rare], fields=list(_SCORES))


def scored(docs: DataFrame, training: DataFrame, folder: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, and the scores of its ``text`` by a model of ``training``'s texts.

    A text is its words, split at ASCII white space, with A-Z as a-z, and one
    end.  New columns: ``n_tokens``; ``n_known``, those that occur in training;
    ``train_tokens``; ``base_score``, the text's log10 probability by word
    counts alone; ``score``, that of the model.  A null text is empty, and has
    an end only.  Repeated rows each count.  If ``training`` is empty, all
    classes are equally likely.  Columns in ``keep`` must have other names.
    """
    counts = written(count_words(training), folder, "counts")
    known = vocabulary(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(known)
    values = context.broadcast(train(training, known, shared).values)

    @F.arrow_udf(_SCORES_DDL)
    def score(texts: pa.Array) -> pa.Array:
        return _scores(texts, shared.value, LogBilinear(values.value, len(shared.value.class_tokens)))

    first = written(docs.select(*keep, score("text").alias("_found"), F.monotonically_increasing_id().alias("_row")), folder, "held-words")
    rare = first.select("_row", F.explode("_found.rare").alias("word"))
    missing = (rare.join(counts.select("word", "n"), "word", "left").groupBy("_row")
               .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_more"), F.count("n").alias("_rare_known")))
    more = F.coalesce("_more", F.lit(0.0))
    return first.join(missing, "_row", "left").select(
        *keep, "_found.n_tokens", (F.col("_found.n_known") + F.coalesce("_rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("_found.base_score") + more).alias("base_score"),
        (F.col("_found.score") + more).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out") & F.col("doc_id").isNotNull())
    return scored(docs, training, run_dir(spark, "likelihoods"), ["doc_id", "held_out"])
