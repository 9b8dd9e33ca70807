"""Benchmark decontamination: find passages of test questions and answers in documents.

Benchmark items are normalised to lower-case words and cut into windows of 13
words; an item with fewer words is one window.  All windows form one
Aho-Corasick automaton over word numbers, and each text runs through it once,
however many items there are.  Hits are reported as word ranges and as offsets
in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.automaton import PatternSet
from botsift.llm.common import free_name, table
from botsift.session import checkpointed

WINDOW = 13
#: Windows in one automaton (some 200 MB in a Python worker), several times those of all common benchmarks together.
#: It bounds what is broadcast: still more windows are scanned for in further passes.
WINDOWS_PER_PASS = 1_000_000

#: Digits, letters and everything beyond ASCII belong to words; A-Z becomes a-z, all else a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])
_RESULT_DDL = "n_words long, hits array<struct<first int, last int, start int, end int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Inclusive word ranges in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


class Scanner:
    """The windows of benchmark items, and the items' ids."""

    def __init__(self, patterns: PatternSet, ids: list[str | None]):
        self.automaton, self.ids = patterns.automaton(), ids

    def scan(self, texts: list[str | None], before: list[dict | None]) -> Iterator[dict]:
        """Word count, merged hits and item ids of each text, joined with what an earlier pass found."""
        numbered = [self.automaton.numbered(words_of(t)) for t in texts]
        gap = np.zeros(1, np.int32)  # no window goes on from one text to the next
        places, states = self.automaton.find(np.concatenate([part for n in numbered for part in (n, gap)]) if numbered else gap)
        order = np.argsort(places, kind="stable")
        places, states = places[order], states[order]
        starts = np.cumsum([0, *(len(n) + 1 for n in numbered)])
        bounds = np.searchsorted(places, starts)
        for n, (text, words, earlier) in enumerate(zip(texts, numbered, before, strict=True)):
            own = slice(bounds[n], bounds[n + 1])
            if own.start == own.stop:
                yield earlier or {"n_words": len(words), "hits": [], "items": []}
                continue
            last = places[own] - starts[n]
            ranges = list(zip((last - self.automaton.sizes(states[own]) + 1).tolist(), last.tolist(), strict=True))
            items = {self.ids[i] for i in self.automaton.owners_of(states[own])} - {None}
            if earlier:
                ranges += [(h["first"], h["last"]) for h in earlier["hits"]]
                items |= set(earlier["items"])
            yield {"n_words": len(words), "hits": list(located(text, merged(ranges))), "items": sorted(items)}


def located(text: str, runs: list[tuple[int, int]]) -> Iterator[dict]:
    """Word ranges with their character offsets in the original text (end exclusive)."""
    matches, at = _WORD.finditer(text), 0
    for first, last in runs:
        head = next(islice(matches, first - at, None))
        tail = next(islice(matches, last - first - 1, None)) if last > first else head
        at = last + 1
        yield {"first": first, "last": last, "start": head.start(), "end": tail.end()}


def _passes(items: DataFrame, item_id: str, text: str, length: int, size: int) -> Iterator[Scanner]:
    """Scanners for about ``size`` windows each; one that finds nothing without items."""
    patterns, ids, begun = PatternSet(length), [], False
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        patterns.add(words_of(row[1]))
        ids.append(row[0])
        if patterns.windows >= size:
            yield Scanner(patterns, ids)
            patterns, ids, begun = PatternSet(length), [], True
    if ids or not begun:
        yield Scanner(patterns, ids)


def find_contamination(
    docs: DataFrame, items: DataFrame, out: str, *, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", length: int = WINDOW, windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """``docs`` with a column ``out``: words, benchmark passages and items found in each text.

    ``out`` replaces a column of that name.  It is a struct of ``n_words``, ``hits`` (word range ``first`` to
    ``last``, character offsets ``start`` to ``end``) and ``items``, the sorted
    ids of items with a window in the text.  Every row stays, repeated rows
    too, and no row is shuffled.  A null or empty text has no words and no
    hits.  An item without words is never found; one without an id marks hits
    but is not listed.  Items that share a window are all listed.

    The benchmark is a query set.  It passes through the driver in blocks of
    ``windows_per_pass`` windows; normally there is one block, and so one pass.
    """
    spark = docs.sparkSession
    result = docs.drop(out)
    previous = None
    for scanner in _passes(items, item_id, item_text, length, windows_per_pass):
        shared = spark.sparkContext.broadcast(scanner)

        @F.arrow_udf(_RESULT_DDL)
        def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, before in batches:
                yield pa.array(shared.value.scan(texts.to_pylist(), before.to_pylist()), _RESULT)

        if previous:
            result = checkpointed(result)
        name = free_name(result, out)
        earlier = F.col(previous) if previous else F.lit(None).cast(f"struct<{_RESULT_DDL}>")
        result = result.withColumn(name, scan(F.col(text), earlier))
        result = result.drop(previous) if previous else result
        previous = name
    return result.withColumnRenamed(previous, out)


def hit_words(result: Column) -> Column:
    """Words inside any benchmark passage."""
    return F.aggregate(result["hits"], F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)


def is_contaminated(result: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of the words."""
    return (hit_words(result) > 0) & (20 * hit_words(result) >= result["n_words"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, table(spark, folder, "benchmark"), "found")
    result = F.col("found")
    return found.select(
        "doc_id",
        result["n_words"].alias("n_words"),
        hit_words(result).alias("n_hit"),
        F.size(result["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(result["items"], ","), 256).alias("items_sha256"),
        is_contaminated(result).alias("contaminated"),
        result["hits"].alias("hits"),
    )
