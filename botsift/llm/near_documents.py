"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits also differ little in how many bits are
set in each short segment: the sum of those differences (their Manhattan
distance) is never larger than the number of differing bits.  So each
fingerprint becomes a point of segment counts.  If two points are at most d
apart and the segments form g groups, g - d groups or more agree in every
count; a grid over each choice of g - d groups therefore puts all near pairs
into a common cell.  Within cells, pairs are compared by their points first and
by their bits in the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.cells import compare_in_cells
from botsift.llm.common import join_by_size, run_dir, table, written
from botsift.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Bytes of a text whose shingles are hashed at a time.
BLOCK = 1_000_000
_BLANK = re.compile(rb"[\x20\x09-\x0D]")

#: Bits in a segment, and those of a 64-bit word that are the lower ones of their segment.
SEGMENT = 2
_LOW = np.uint64(0x5555555555555555)
#: Fingerprints that a cell should have on average, from which the number of groups follows.
CELL = 1_000


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of about ``BLOCK`` bytes."""
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + BLOCK)
        end = blank.start() if blank else len(text)
        yield text[at:end].split()
        at = end


def _bit_counts(words: list[bytes], size: int) -> np.ndarray:
    """How many hashes of the words' shingles have each bit set."""
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[size - 1:], strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits: each is set if it is set in over half of the shingles' hashes; 0 without words.

    Bits are counted block by block, so a long text needs little more memory than itself.
    """
    counts, shingles, held = np.zeros(64, np.int64), 0, []
    for found in _word_lists((text or "").encode().lower()):
        held += found
        if len(held) >= words:
            counts += _bit_counts(held, words)
            shingles += len(held) - words + 1
            held = held[len(held) - words + 1:]
    if not shingles:
        if not held:
            return 0
        counts, shingles = _bit_counts(held, len(held)), 1
    return int.from_bytes(np.packbits(2 * counts > shingles, bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t, words) for t in texts.to_pylist()], np.uint64)
        return pa.array(prints.view(np.int64))

    return compute(text)


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Bits set in every segment, written as so many ones from the segment's low end.

    The Manhattan distance of two points is then the number of bits in which
    these words differ.
    """
    high = prints >> np.uint64(1)
    return ((prints | high) & _LOW) | ((prints & high & _LOW) << np.uint64(1))


def group_masks(groups: int, same: int) -> list[int]:
    """Bit masks of every choice of ``same`` from ``groups`` runs of segments."""
    edges = [SEGMENT * round(i * 64 / SEGMENT / groups) for i in range(groups + 1)]
    runs = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(runs, same)]


def groups_for(rows: int, max_bits: int) -> int:
    """The fewest groups of segments whose cells are small; each segment tells about 1.4 bits."""
    return next(g for g in range(max_bits + 2, 64) if rows < CELL * 2 ** (1.4 * 64 / SEGMENT * (g - max_bits) / g) or comb(g, max_bits) > 200)


def _cells(prints: DataFrame, max_bits: int, groups: int) -> DataFrame:
    """Each fingerprint once for every grid, with its cell there."""
    masks = np.array(group_masks(groups, groups - max_bits), np.uint64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            points = segment_counts(own.view(np.uint64))
            for grid, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), grid)), pa.array((points & mask).view(np.int64)), pa.array(own)],
                    ["grid", "cell", "print"])

    return prints.mapInArrow(place, "grid long, cell long, print long")


def near_runs(prints: np.ndarray, runs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints of equal ``runs`` (sorted): each to the first of those it reaches in its run."""
    points = segment_counts(prints)
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    apart = 1
    left = np.flatnonzero(runs[1:] == runs[:-1])
    while len(left):  # all pairs of a run, by how far apart they stand
        right = left + apart
        close = np.flatnonzero(np.bitwise_count(points[left] ^ points[right]) <= max_bits)
        close = close[np.bitwise_count(prints[left[close]] ^ prints[right[close]]) <= max_bits]
        close = close[root[left[close]] != root[right[close]]]
        for a, b in zip(left[close].tolist(), right[close].tolist(), strict=True):
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
        if len(close):
            while (root != root[root]).any():
                root = root[root]
        apart += 1
        left = left[left + apart < len(prints)]
        left = left[runs[left] == runs[left + apart]]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, folder: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with ``max_bits`` differing bits or fewer.

    ``prints`` has one column of distinct fingerprints.  A cell's pairs are not
    listed: its links are as many as its fingerprints, and reach all that the
    pairs would.
    """
    cells = _cells(prints, max_bits, groups_for(prints.count(), max_bits))

    def link(rows: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
        a, b = near_runs(np.ascontiguousarray(rows[0]).view(np.uint64), runs, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return compare_in_cells(cells, ["grid", "cell"], link, "a long, b long", folder).distinct()


def near_duplicates(docs: DataFrame, folder: str, *, doc_id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``doc_id``, signed ``print`` and ``component_id``, the smallest id that it is linked to, through others too.

    ``text_hash`` tells rows of one id apart, and ``root`` names the component
    where ids repeat.

    Repeated rows stay and share a component.  Texts without words, null ones
    too, have fingerprint 0, which is linked like any other.  A null id never
    names a component; one of null ids alone is null.  Steps are written to
    ``folder``.
    """
    prints = written(docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprints(F.col(text), words).alias("print")), folder, "prints")
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("least")), folder, "distinct")
    roots = components(near_links(distinct.select("print"), folder, max_bits), folder)
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(named.select("print", "root", "component_id"), "print").select("doc_id", "text_hash", "print", "root", "component_id")


def one_of_each(docs: DataFrame, folder: str, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, one row with the smallest id."""
    own = F.struct("doc_id", "text_hash")
    rows = near_duplicates(docs, folder, words=words, max_bits=max_bits).groupBy("root", "doc_id", "text_hash").count()
    kept = written(rows.groupBy("root").agg(F.min_by(F.struct("doc_id", "text_hash", "count"), own).alias("kept")), folder, "kept")
    kept = kept.select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash"), F.col("kept.count").alias("_kept_rows"))
    found = join_by_size(docs, kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]) & (F.xxhash64(docs["text"]) == kept["_kept_hash"]), "inner")
    repeated = found.where("_kept_rows > 1").dropDuplicates(["_kept_id", "_kept_hash"])
    return found.where("_kept_rows = 1").union(repeated).select(*(docs[c] for c in docs.columns))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, folder, "documents"), run_dir(spark, "near-documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
