"""Ranked search: the best documents for each of many questions, through a block index and Block-Max MaxScore.

The index consists of segments of documents.  In a segment, each term has blocks
of postings that are packed as bytes; beside each block stand the greatest
frequency and the shortest document in it, which bound what it can add to a
score whatever the corpus statistics are.  A search takes the terms of a question
from the most to the least promising until the others together can't lift a new
document among the best.  For those others, it unpacks only blocks that could
still save a candidate.  Each task keeps the best of its segments, and their best
are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.llm.common import run_dir, table, written
from botsift.llm.words import byte_table, word_blocks

#: Words of a segment; one more text may take it beyond.
SEGMENT_WORDS = 1 << 21
#: Documents of a segment: places in it have 16 bits.
SEGMENT_TEXTS = 1 << 16
#: Postings of a block.
BLOCK = 128
#: Segments that one task searches in turn.
TASK_SEGMENTS = 4
#: Questions that are searched in one pass over the index, on average.
QUESTIONS = 2_000

_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Stands for a null id; such documents come before others.
_NO_ID = -1 << 63
#: The term of the row that lists a segment's documents.
_TEXTS = 0
_INDEX = "segment long, term long, first int, n int, most int, shortest long, words long, postings binary"


class _Segment:
    """Postings of the documents of a segment, while it is built."""

    def __init__(self):
        self.ids: list[np.ndarray] = []
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.texts = self.words = 0

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        for rows, words, _ in word_blocks(texts, _LETTERS):
            order = np.argsort(words.view(np.int64), kind="stable")  # rows ascend, so they do within each word
            self.parts.append(_summed(words.view(np.int64)[order], rows[order] + self.texts, np.ones(len(order), np.int64)))
            self.words += len(words)
        self.ids.append(ids)
        self.texts += len(ids)

    def blocks(self, number: int) -> Iterator[pa.RecordBatch]:
        """The segment's part of the index: its documents by id, then blocks by term and document."""
        ids = np.concatenate(self.ids)
        by_id = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        terms, docs, n = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*self.parts, strict=True)) if self.parts else [np.zeros(0, np.int64)] * 3
        order = np.lexsort((place[docs], terms))
        terms, docs, n = _summed(terms[order], place[docs][order], n[order])
        lengths = np.bincount(docs, n, len(ids)).astype(np.int64)
        yield _rows(number, [_TEXTS], [0], [np.count_nonzero(lengths)], [0], [0], [lengths.sum()],
                    pa.array([np.concatenate([ids[by_id], lengths]).tobytes()], pa.binary()))
        if not len(terms):
            return
        starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
        within = np.arange(len(terms)) - np.repeat(starts, np.diff(starts, append=len(terms)))
        starts = np.flatnonzero(within % BLOCK == 0)
        packed = np.empty(len(terms), _posting(n.max() >> 16 > 0))
        packed["text"], packed["n"] = docs, n
        offsets = np.append(starts, len(terms)) * packed.itemsize
        postings = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(packed.tobytes())])
        yield _rows(number, terms[starts], docs[starts], np.diff(starts, append=len(terms)), np.maximum.reduceat(n, starts),
                    np.minimum.reduceat(lengths[docs], starts), np.zeros(len(starts)), postings.cast(pa.binary()))


def _posting(wide: bool) -> np.dtype:
    return np.dtype([("text", "<u2"), ("n", "<u4" if wide else "<u2")])


def _summed(terms: np.ndarray, docs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted postings with those of the same term and document added up."""
    new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])])[:len(terms)])
    return terms[new], docs[new], np.add.reduceat(n, new) if len(new) else n


def _rows(segment: int, *columns) -> pa.RecordBatch:
    types = pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()
    arrays = [pa.array(np.asarray(c).astype(np.int64), pa.int64()).cast(t) for c, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(arrays[0]), segment)), *arrays, columns[-1]],
                                      ["segment", "term", "first", "n", "most", "shortest", "words", "postings"])


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Index every row of ``docs`` (a whole-number ``doc_id`` and ``text``) in a table of ``folder``; returns that table."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, segment = TaskContext.get().partitionId() << 32, _Segment()
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for at in range(0, len(ids), 256):
                segment.add(ids[at:at + 256], batch.column(1).slice(at, 256))
                if segment.words >= SEGMENT_WORDS or segment.texts + 256 > SEGMENT_TEXTS:
                    yield from segment.blocks(number)
                    number, segment = number + 1, _Segment()
        if segment.texts:
            yield from segment.blocks(number)

    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, _INDEX), folder, "index")


def impact(n: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; it grows with its frequency ``n`` and falls with ``length``."""
    return 1_000_000_000 * n // (1000 * n + 8 * length)


class _Terms:
    """A segment's blocks of the terms that are asked for."""

    def __init__(self, rows: pa.Table, texts: int, words: int):
        columns = {c: rows.column(c).to_numpy() for c in ("term", "first", "n", "most", "shortest")}
        self.postings = rows.column("postings").combine_chunks()
        header = int(np.flatnonzero(columns["term"] == _TEXTS)[0])
        self.ids, lengths = np.frombuffer(self.postings[header].as_buffer(), np.int64).reshape(2, -1)
        self.texts, self.words = texts, max(words, 1)
        self.relative = self.relative_length(lengths)
        self.first, self.n = columns["first"], columns["n"]
        self.bound = impact(columns["most"].astype(np.int64), self.relative_length(columns["shortest"]))
        terms = columns["term"]
        starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
        self.blocks = {int(terms[a]): (int(a), int(b)) for a, b in zip(starts, np.append(starts[1:], len(terms)), strict=True)}
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def relative_length(self, words: np.ndarray) -> np.ndarray:
        """Length in percent of the average, of which a tenth is the same for all documents."""
        return 10 + 90 * words * self.texts // self.words

    def unpack(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, and the term's impact on each."""
        if block not in self.unpacked:
            data = self.postings[block].as_buffer()
            found = np.frombuffer(data, _posting(data.size == 6 * self.n[block]))
            docs = found["text"].astype(np.int64)
            self.unpacked[block] = docs, impact(found["n"].astype(np.int64), self.relative[docs])
        return self.unpacked[block]


def best_of(segment: _Terms, question: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of all documents of a segment that may belong to the ``k`` best, if the k-th so far scores ``least``.

    ``question`` lists terms and weights.
    """
    lists = [(weight * int(segment.bound[slice(*segment.blocks[term])].max()), weight, *segment.blocks[term])
             for term, weight in question if term in segment.blocks and weight > 0]
    lists.sort(reverse=True)
    rest = sum(bound for bound, *_ in lists)
    scores = np.zeros(len(segment.ids), np.int64)
    done = 0
    for bound, weight, start, stop in lists:  # the essential lists
        if rest < least:
            break
        for block in range(start, stop):
            docs, impacts = segment.unpack(block)
            scores[docs] += weight * impacts
        rest -= bound
        done += 1
        if len(scores) >= k and rest < scores.max():
            least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero((scores > 0) & (scores + rest >= least))
    for bound, weight, start, stop in lists[done:]:
        if not len(found):
            break
        rest -= bound
        block = start + np.searchsorted(segment.first[start:stop], found, "right") - 1
        could = np.where(block >= start, weight * segment.bound[block], 0)
        hopeful = scores[found] + could + rest >= least
        found, block = found[hopeful], block[hopeful]
        for one in np.unique(block[block >= start]):
            docs, impacts = segment.unpack(one)
            own = found[block == one]
            at = np.minimum(np.searchsorted(docs, own), len(docs) - 1)
            scores[own] += np.where(docs[at] == own, weight * impacts[at], 0)
    found = found[scores[found] >= max(least, 1)]
    return segment.ids[found], scores[found]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one segment at a time; rows must come in order of segments."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        numbers = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1), len(numbers)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and stop > start and waiting[0].column(0)[0].as_py() != numbers[start]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if stop > start:
                waiting.append(batch.slice(start, stop - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _search(index: DataFrame, questions: DataFrame, texts: int, words: int, tasks: int, k: int) -> DataFrame:
    """The best documents of each task for one part of the questions: ``question``, ``doc_id`` and ``score``."""
    terms = questions.select(F.explode("terms").alias("term")).distinct()
    counts = {term: n for term, n in index.join(terms, "term").groupBy("term").agg(F.sum("n")).collect()}
    weights = {term: math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for term, n in counts.items()}
    asked = [(number, [(t, weights[t]) for t in own if t in weights]) for number, own in questions.select("question", "terms").collect()]
    shared = index.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number, _ in shared.value}
        for rows in _segments(batches):
            segment = _Terms(rows, texts, words)
            for number, question in shared.value:
                ids, scores = best[number]
                new = best_of(segment, question, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, new[0]]), np.concatenate([scores, new[1]])
                order = np.lexsort((ids, -scores))[:k]
                best[number] = ids[order], scores[order]
        for number, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], ["question", "doc_id", "score"])

    every = terms.union(index.sparkSession.range(1).select(F.lit(_TEXTS).cast("long")))
    rows = index.join(every, "term").select(index.columns)
    return rows.repartition(tasks, "segment").sortWithinPartitions("segment", "term", "first").mapInArrow(search, "question long, doc_id long, score long")


def ranked(index: DataFrame, questions: DataFrame, folder: str, k: int = 10, key: str = "item_id") -> DataFrame:
    """The ``k`` best documents of an index for each row of ``questions``: ``key``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z as a-z; a question's terms count once each.  Scores
    are whole numbers in the manner of BM25: rare terms weigh more, and
    repetition and length matter less and less.  Equal scores go by ascending
    id, null first.  Documents that score 0 are left out, so a null or empty
    question, or an empty index, has no rows.  Equal questions with one key
    count once; different ones with one key are ranked separately.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms: list[set[int]] = [set() for _ in range(batch.num_rows)]
            for rows, words, _ in word_blocks(batch.column(1), _LETTERS):
                for row, word in zip(rows.tolist(), words.view(np.int64).tolist(), strict=True):
                    terms[row].add(word)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([sorted(t) for t in terms], pa.list_(pa.int64()))], [key, "terms"])

    schema = f"`{key}` {questions.schema[key].dataType.simpleString()}, terms array<long>"
    parsed = questions.select(key, "text").mapInArrow(parse, schema).distinct().select("*", F.monotonically_increasing_id().alias("question"))
    parsed = written(parsed, folder, "questions")
    size = index.where(F.col("term") == _TEXTS).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    tasks, passes = -(-size[0] // TASK_SEGMENTS) or 1, -(-parsed.count() // QUESTIONS) or 1
    found = None
    for one in range(passes):
        part = parsed.where(F.pmod(F.xxhash64("question"), F.lit(passes)) == one)
        new = _search(index, part, size[1], size[2], tasks, k)
        found = new if found is None else found.union(new)
    order = Window.partitionBy("question").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(parsed, "question").select(key, F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    out = run_dir(spark, "search")
    index = build_index(table(spark, folder, "documents"), out)
    return ranked(index, table(spark, folder, "benchmark"), out)
