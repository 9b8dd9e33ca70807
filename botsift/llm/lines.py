"""Line deduplication: remove lines that an earlier line matches, up to a few edits.

Equal lines meet by their hash.  Others may differ in one character for each
``CHARS_PER_EDIT`` of the shorter line, at least one and at most ``MAX_EDITS``,
but not in their digits: dates, prices and numbers make lines of a table
different.  Each line is split into one segment more than its edits: one segment
must be left unchanged.  Every line is entered under its segments, and looked up
under the substrings that could be a segment of a line of its own length or
slightly less.  Lines that meet are compared by the parity of their letters,
then exactly by a banded bit-parallel edit distance.  A line goes only if it
matches an earlier one that stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.common import join_by_size, run_dir, table, written

#: Characters of a line for each edit that it may have.
CHARS_PER_EDIT = 50
#: Most edits, for lines of any length.  Lookup keys grow with its third power.
MAX_EDITS = 3
#: Shorter lines are no passages, and stay.
LEAST_CHARS = 16
#: Characters whose hashes are computed at a time; a longer line is taken whole.
CHARS = 1 << 17

#: Bits of the sieve that tells which lines' texts are needed.
SIEVE_BITS = 27

_DIGITS = re.compile(r"\d+")
#: A character that is not blank to ``str.isspace``.
_VISIBLE = r"[^\s\x1c-\x1f\x85\p{Z}]"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _shared_start(a: str, b: str) -> int:
    """Characters that both begin with, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def edit_distance(a: str, b: str, most: int) -> int:
    """Edits that turn ``a`` into ``b``, or ``most`` + 1 if there are more.

    Of the distance table only the band within ``most`` cells of the diagonal
    is kept: one bit a cell for a step up from the cell above, one for a step
    down.  The band moves down a row with every letter of ``b``.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    end = _shared_start(a[::-1], b[::-1])
    a, b = "\0" * most + a[:len(a) - end], "\0" * most + b[:len(b) - end]  # equal letters, so that a fills the band

    rows: dict[str, int] = {}
    for row, letter in enumerate(a):
        rows[letter] = rows.get(letter, 0) | 1 << row + most
    full = (1 << 2 * most + 1) - 1
    up, down, distance = full & full << most, 0, most
    for column, letter in enumerate(b):
        same = rows.get(letter, 0) >> column & full
        level = (((same & up) + up) ^ up | same | down) & full  # no step from the cell above and to the left
        right_up, right_down = (down | ~(level | up)) & full, level & up
        below = len(a) - 1 - column + most  # the last row's bit, once the band has reached it
        if below >= 2 * most:
            distance += not level >> 2 * most & 1
        else:
            distance += (right_up >> below & 1) - (right_down >> below & 1)
        up, down = (right_down | ~(level >> 1 | right_up)) & full, level >> 1 & right_up
    return min(distance, most + 1)


def segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and size of each of ``edits`` + 1 nearly equal segments of lines of some lengths."""
    parts = edits + 1
    size, longer = length // parts, length % parts
    return [(i * size + np.maximum(0, i - (parts - longer)), size + (i >= parts - longer)) for i in range(parts)]


def allowed_edits(length: np.ndarray | int, most: int = MAX_EDITS) -> np.ndarray:
    """Edits between two lines that still match, by the length of the shorter one."""
    return np.clip(length // CHARS_PER_EDIT, 1, most)


def lookup_keys(lines: list[str], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Parity of each line's letters, and its lookup keys (a row per kind of key; 0 where there is none).

    Two lines within ``edits`` of each other have a key in common, and their
    parities differ in at most twice as many bits.
    """
    sizes = np.array([len(t) for t in lines])
    points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    begin = np.cumsum(sizes) - sizes
    parity = np.bitwise_xor.reduceat(np.uint64(1) << (points & np.uint64(63)), begin)
    powers, inverse = (np.full(len(points) + 1, base, np.uint64) for base in (_BASE, _INVERSE))
    powers[0] = inverse[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * powers[:-1], out=sums[1:])
    keys = []
    for fewer in range(edits + 1):  # lines of this length, and of slightly less
        for i, (at, size) in enumerate(segments(sizes - fewer, edits)):
            # As far as i edits before the segment, and the others after it, can have moved it.
            for shift in range(max(-i, fewer - (edits - i)), min(i, fewer + edits - i) + 1):
                fits = (at + shift >= 0) & (at + shift + size <= sizes)
                a = begin + np.where(fits, at + shift, 0)
                part = (sums[a + np.where(fits, size, 0)] - sums[a]) * inverse[a]
                kind = ((sizes - fewer) * (edits + 1) + i + 1).astype(np.uint64)
                keys.append(np.where(fits, (part ^ part >> np.uint64(32)) * np.uint64(_BASE) ^ kind * np.uint64(_INVERSE), np.uint64(0)))
    return parity, np.array(keys)


def banded_keys(lines: list[str], most: int = MAX_EDITS) -> tuple[np.ndarray, list[np.ndarray]]:
    """Parity of each line's letters, and its lookup keys for as many edits as its length allows.

    A line slightly longer than those with fewer edits is looked up among them
    too.  The last three bits of a key are the number of edits.
    """
    sizes = np.array([len(t) for t in lines])
    parity, found = np.zeros(len(lines), np.uint64), [[] for _ in lines]
    for edits in range(1, most + 1):
        band = np.flatnonzero((allowed_edits(sizes, most) >= edits) & (allowed_edits(sizes - edits, most) <= edits))
        if len(band):
            parity[band], keys = lookup_keys([lines[i] for i in band], edits)
            for i, own in zip(band, np.where(keys != 0, keys & ~np.uint64(7) | np.uint64(edits), np.uint64(0)).T, strict=True):
                found[i].append(own[own != 0])
    return parity, [np.concatenate(k) for k in found]


def _blocks(texts: list[str | None]) -> Iterator[list[tuple[int, int, str]]]:
    """Lines long enough to be passages as (text, line number, line), in blocks of about ``CHARS`` characters."""
    block, size = [], 0
    for row, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            if len(line) >= LEAST_CHARS and not line.isspace():
                block.append((row, number, line))
                size += len(line)
                if size >= CHARS:
                    yield block
                    block, size = [], 0
    if block:
        yield block


def line_table(docs: DataFrame) -> DataFrame:
    """Every passage-like line: where it stands, and its hash."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column(2).to_pylist()):
                rows, numbers, lines = zip(*block, strict=True)
                where = pa.array(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(where), batch.column(1).take(where), pa.array(numbers, pa.int32()), _hashes(lines)],
                                                 ["doc_id", "text_hash", "number", "line"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(scan, "doc_id long, text_hash long, number int, line long")


def _hashes(lines: tuple[str, ...] | list[str]) -> pa.Array:
    return pa.array(np.array([xxhash.xxh3_64_intdigest(t.encode()) for t in lines], np.uint64).view(np.int64))


def key_table(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """The lookup keys of every line, once per task: a line that is everywhere has no more entries than there are tasks."""
    if not 1 <= edits <= 7:
        raise ValueError("between 1 and 7 edits: a key has three bits for them")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in _blocks(batch.column(0).to_pylist()):
                hashed = _hashes([line for _, _, line in block]).to_pylist()
                new = {h: line for h, (_, _, line) in zip(hashed, block, strict=True) if h not in seen}
                seen |= new.keys()
                if new:
                    keys = banded_keys(list(new.values()), edits)[1]
                    numbers = [xxhash.xxh3_64_intdigest("".join(_DIGITS.findall(t)).encode()) & ~7 for t in new.values()]
                    sizes = [len(k) for k in keys]
                    all_keys = np.concatenate(keys) ^ np.repeat(np.array(numbers, np.uint64), sizes)
                    yield pa.RecordBatch.from_arrays([pa.array(all_keys.view(np.int64)), pa.array(np.repeat(np.array(list(new)), sizes))], ["key", "line"])

    return docs.select("text").mapInArrow(scan, "key long, line long")


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, line), sorted by key, whose key belongs to different lines; of a key's rows, two at most are kept in mind."""
    open_rows, told = np.zeros((2, 0), np.int64), 0
    for batch in batches:
        rows = np.concatenate([open_rows, [c.to_numpy() for c in batch.columns]], axis=1)
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        low, high = np.minimum.reduceat(rows[1], starts), np.maximum.reduceat(rows[1], starts)
        several = np.repeat(low != high, np.diff(starts, append=rows.shape[1]))
        several[:told] = False
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, several]], ["key", "line"])
        last = [low[-1]] if low[-1] == high[-1] else [low[-1], high[-1]]
        open_rows, told = np.array([[rows[0, -1]] * len(last), last]), len(last) if len(last) > 1 else 0


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and ``text`` of the wanted lines, and of few others.

    A sieve of fixed size goes to all tasks, so that only these lines are moved.
    """
    word = F.shiftrightunsigned("line", 6).bitwiseAND(F.lit((1 << SIEVE_BITS - 6) - 1))
    bits = wanted.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(line & 63 as int)))").alias("bits")).toArrow()
    sieve = np.zeros(1 << SIEVE_BITS - 6, np.int64)
    sieve[bits.column(0).to_numpy()] = bits.column(1).to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(sieve)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in _blocks(batch.column(0).to_pylist()):
                hashed = _hashes([line for _, _, line in block]).to_numpy()
                held = shared.value[hashed >> 6 & (1 << SIEVE_BITS - 6) - 1] >> (hashed & 63) & 1
                new = {int(hashed[i]): block[i][2] for i in np.flatnonzero(held) if int(hashed[i]) not in seen}
                seen |= new.keys()
                yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.int64()), pa.array(list(new.values()), pa.string())], ["line", "text"])

    return docs.select("text").mapInArrow(scan, "line long, text string").groupBy("line").agg(F.first("text").alias("text"))


def _leaders(edits: int):
    """A function that links each line of a key to those earlier ones that it matches, if they match none before them.

    So a group of near copies has about as many links as lines.  The price: of
    two lines that match, both may stay if the earlier one itself matched a
    line that then went.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, leaders = None, []
        for batch in batches:
            links = []
            for own_key, line, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own_key != key:
                    key, leaders = own_key, []
                points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) & np.uint64(63)
                parity = int(np.bitwise_xor.reduce(np.uint64(1) << points))
                found = []
                for other, other_parity, other_text in leaders:
                    if other == line:
                        break  # the same line from another task
                    most = min(edits, max(1, min(len(text), len(other_text)) // CHARS_PER_EDIT))
                    if (parity ^ other_parity).bit_count() <= 2 * most and edit_distance(text, other_text, most) <= most:
                        found.append((line, other))
                else:
                    if not found:
                        leaders.append((line, parity, text))
                    links += found
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in range(2)], ["line", "leader"])

    return link


def near_lines(docs: DataFrame, first: DataFrame, folder: str, edits: int = MAX_EDITS) -> DataFrame:
    """Verified links from lines to earlier ones: columns ``line`` and ``leader``.

    ``first`` tells where each line stands first.  Keys are shuffled once; most
    belong to one line only and end there.
    """
    met = written(key_table(docs, edits).repartition("key").sortWithinPartitions("key").mapInArrow(_in_company, "key long, line long"), folder, "meeting")
    texts = _line_texts(docs, met.select("line"))
    rows = met.distinct().join(texts, "line").join(first.select("line", "first"), "line")
    ordered = rows.repartition("key").sortWithinPartitions("key", "first", "line").select("key", "line", "text")
    return written(ordered.mapInArrow(_leaders(edits), "line long, leader long").distinct(), folder, "near-lines")


def replaced_lines(links: DataFrame, folder: str) -> DataFrame:
    """Lines that go, each with one ``leader`` that stays.

    A line without links stays, and those that it matches go; without them,
    others may stay.  Each turn settles at least the earliest lines left.
    """
    found = None
    for turn in range(1 << 30):
        if links.isEmpty():
            return links if found is None else found
        staying = links.select("leader").distinct().join(links.select(F.col("line").alias("leader")), "leader", "left_anti")
        gone = written(links.join(staying, "leader").groupBy("line").agg(F.min("leader").alias("leader")), folder, f"gone-{turn}")
        found = gone if found is None else found.union(gone)
        left = links.join(gone.select("line"), "line", "left_anti").join(gone.select(F.col("line").alias("leader")), "leader", "left_anti")
        links = written(left.select("line", "leader"), folder, f"undecided-{turn}")


def repeated_lines(docs: DataFrame, folder: str, edits: int = MAX_EDITS) -> DataFrame:
    """Per document with repeats (``doc_id``, ``text_hash``): its lines that match an earlier one.

    ``repeats`` lists each such line's ``number`` from 0 and the ``first_id``
    and ``first_number`` of the line that stays for it.  Lines match if they
    are equal, or have equal digits and lie within the edits that their length
    allows, up to ``edits``.  The earliest line is that in the document with
    the smallest id.
    """
    docs = docs.select("doc_id", "text")
    lines = written(line_table(docs), folder, "lines")
    at = F.struct("doc_id", "text_hash", "number")
    first = written(lines.groupBy("line").agg(F.count("*").alias("n"), F.min(at).alias("first")), folder, "first-lines")
    gone = replaced_lines(near_lines(docs, first, folder, edits), folder)
    kept = first.select(F.col("line").alias("leader"), F.col("first").alias("kept"))
    classes = first.join(gone.join(kept, "leader"), "line", "left").where("n > 1 or kept is not null").select("line", F.coalesce("kept", "first").alias("first"))
    later = lines.select("line", at.alias("at")).join(classes, "line").where("at != first")
    return later.groupBy("at.doc_id", "at.text_hash").agg(F.array_sort(F.collect_set(F.struct(
        F.col("at.number").alias("number"), F.col("first.doc_id").alias("first_id"), F.col("first.number").alias("first_number")))).alias("repeats"))


def copies(docs: DataFrame, repeats: DataFrame, folder: str) -> DataFrame:
    """Documents (``doc_id``, ``text_hash``) with nothing new: each line stands in an earlier document.

    ``repeats`` tells this of passages.  Shorter lines count if they are equal;
    a document may have them all and still be a copy.  Blank lines don't count,
    and a document of blank lines alone is no copy.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(_VISIBLE))
    hashes = F.transform(F.filter("lines", lambda line: F.length(line) < LEAST_CHARS), lambda line: F.xxhash64(line))
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines")).where(F.size("lines") > 0).select(
        "doc_id", "text_hash", F.size("lines").alias("n"), hashes.alias("short"))
    gone = repeats.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"), F.size("repeats").alias("gone"))
    same = F.expr("doc_id <=> gone_id and text_hash = gone_hash")
    left = join_by_size(own, gone, same, "left").where(F.col("n") - F.size("short") == F.coalesce("gone", F.lit(0)))
    doubtful = written(left.select("doc_id", "text_hash", F.explode_outer("short").alias("short_line")), folder, "doubtful")
    wanted = written(doubtful.select("short_line").where("short_line is not null").distinct(), folder, "short-lines")
    everywhere = own.select(F.explode("short").alias("short_line"), F.struct("doc_id", "text_hash").alias("at"))
    first = written(join_by_size(everywhere, wanted, "short_line", "left_semi").groupBy("short_line").agg(F.min("at").alias("first")), folder, "first-short-lines")
    new = F.coalesce(F.col("first").eqNullSafe(F.struct("doc_id", "text_hash")) & F.col("short_line").isNotNull(), F.lit(False))
    return written(join_by_size(doubtful, first, "short_line", "left").groupBy("doc_id", "text_hash").agg(F.bool_or(new).alias("new"))
                   .where("not new").select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")), folder, "copies")


def without_lines(text: Column, numbers: Column) -> Column:
    """A text column without the lines of the given numbers; a text without such lines stays as it is."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        return pa.array([
            "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text
            for text, gone in ((t, set(d or ())) for t, d in zip(texts.to_pylist(), dropped.to_pylist(), strict=True))
        ], pa.string())

    return cut(text, numbers)


def deduplicated(docs: DataFrame, folder: str, out: str, edits: int = MAX_EDITS, keep_copies: bool = True) -> DataFrame:
    """``docs`` without repeated lines in ``text``, and a column ``out`` that lists what was removed.

    Every row stays, with the text that is left, perhaps an empty one.  A null
    text stays null.  Lines under ``LEAST_CHARS`` characters and blank ones
    stay.  Rows equal in id and text count as one document, so both keep the
    same lines.  Null ids come before others.  ``out`` replaces a column of that
    name; it is null where nothing was removed.  Without ``keep_copies``,
    documents with nothing new go, short lines and all.
    """
    found = written(repeated_lines(docs, folder, edits), folder, "repeats")
    if not keep_copies:
        gone = copies(docs, found, folder)
        docs = join_by_size(docs, gone, docs["doc_id"].eqNullSafe(gone["copy_id"]) & (F.xxhash64(docs["text"]) == gone["copy_hash"]), "left_anti")
    repeats = found.select(
        F.col("doc_id").alias("_repeat_id"), F.col("text_hash").alias("_repeat_hash"), F.col("repeats").alias("_repeats"))
    kept = docs.drop(out)
    found = join_by_size(kept, repeats, kept["doc_id"].eqNullSafe(repeats["_repeat_id"]) & (F.xxhash64(kept["text"]) == repeats["_repeat_hash"]), "left")
    return found.select(
        *(without_lines(kept["text"], F.col("_repeats.number")).alias("text") if c == "text" else kept[c] for c in kept.columns),
        F.col("_repeats").alias(out))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that stand in an earlier one, and which lines these were."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = deduplicated(docs, run_dir(spark, "lines"), "repeats")
    return found.select("doc_id", F.coalesce(F.size("repeats"), F.lit(0)).cast("long").alias("n_removed"), "repeats", "text")
