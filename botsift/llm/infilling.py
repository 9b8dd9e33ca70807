"""Fill-in-the-middle training texts: each document is cut in three, and its parts are reordered between markers.

Cuts fall between units: characters, words or lines.  A batch of texts becomes
one wavelet matrix over the classes of its bytes, which tell what starts there.
Ranks in it count the units before any place, and bisection on ranks finds the
place of a cut without a list of all units.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.common import free_name, table
from botsift.llm.words import byte_table, utf8

#: What starts at a byte; 0 is a byte inside a character.  Each starts all units of lower classes too.
UNITS = {"character": 1, "word": 2, "line": 3}
_BITS = 2
_VISIBLE = byte_table(b" \t\n\x0b\x0c\r")


@dataclass(frozen=True)
class Format:
    """Markers before each part, percent of texts left plain, and percent of the others whose suffix comes first."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain: int = 10
    suffix_first: int = 20


class Bits:
    """Packed bits that know the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers, stored bit by bit; after each bit, those with a one go behind the others."""

    def __init__(self, symbols: np.ndarray, bits: int = _BITS):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append((level, Bits(ones), len(ones) - int(ones.sum())))
            if level:
                symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, least: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Symbols of ``least`` or more in each range: the ranks of all such symbols, added up."""
        total = np.zeros(len(start), np.int64)
        for level, bits, zeros in self.levels:
            first, last = bits.rank(start), bits.rank(end)
            if least >> level & 1:
                start, end = zeros + first, zeros + last
            else:
                total += last - first
                start, end = start - first, end - last
        return total + end - start

    def locate(self, least: int, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The last place in each range with ``before`` such symbols between the range's start and it."""
        low, high = start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.count(least, start, middle) <= before
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that begin at ``starts``.

    A word is a run of visible characters and the blanks after it; a line ends
    with its line feed, and also starts a word.
    """
    classes = ((data & 0xC0) != 0x80).astype(np.uint8)
    visible = _VISIBLE[data]
    classes[1:][visible[1:] & ~visible[:-1]] = UNITS["word"]
    classes[1:][data[:-1] == 10] = UNITS["line"]
    classes[starts[:-1][starts[:-1] < starts[1:]]] = UNITS["line"]
    return classes


_CUTS = pa.struct([(name, pa.int64()) for name in ("n", "prefix_chars", "middle_chars")])


def find_cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> pa.Array:
    """Units ``n`` of each text, and characters before its first and between its two cuts.

    The cuts come after ``first`` and ``second`` modulo ``n`` + 1 units, the smaller first.
    """
    data, starts = utf8(texts)
    matrix, least = WaveletMatrix(byte_classes(data, starts)), UNITS[unit]
    start, end = starts[:-1], starts[1:]
    n = matrix.count(least, start, end)
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    begin, stop = (matrix.locate(least, start, end, c) for c in cuts)
    character = UNITS["character"]
    parts = n, matrix.count(character, start, begin), matrix.count(character, begin, stop)
    return pa.StructArray.from_arrays([pa.array(p) for p in parts], fields=list(_CUTS))


def _draws(key: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 from the SHA-256 of the seed and a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def infilled(docs: DataFrame, out: str, key: str = "doc_id", unit: str = "character", style: Format = Format(), seed: int = 1) -> DataFrame:
    """``docs`` with a struct column ``out``: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the new text ``output``.

    Draws depend on ``key`` and ``seed`` alone, so a row gets the same cuts in
    every run.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain`` for a text left as it is.  Empty texts and those that
    contain a marker are always plain, which makes :func:`restored` exact.  A
    null text is empty, and a null key counts as an empty one.  Repeated rows
    get equal results.  ``out`` replaces a column of that name.
    """

    @F.arrow_udf("n long, prefix_chars long, middle_chars long")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return find_cuts(texts, first.to_numpy(), second.to_numpy(), unit)

    one, two, three, four = _draws(key, seed)
    cuts = free_name(docs, "cuts")
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(style.prefix)) | F.contains(text, F.lit(style.suffix)) | F.contains(text, F.lit(style.middle))
    plain = (text == "") | marked | (three % 100 >= 100 - style.plain)
    form = F.when(plain, "plain").when(four % 100 < style.suffix_first, "spm").otherwise("psm")
    before, between = F.col(cuts)["prefix_chars"], F.col(cuts)["middle_chars"]
    prefix = F.concat(F.lit(style.prefix), F.substring(text, F.lit(1), before))
    middle = F.concat(F.lit(style.middle), F.substring(text, before + 1, between))
    suffix = F.concat(F.lit(style.suffix), F.substring(text, before + between + 1, F.length(text)))
    output = F.when(form == "plain", text).when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    return docs.withColumn(cuts, cut(text, one, two)).select(
        *(c for c in docs.columns if c.lower() != out.lower()),
        F.struct(F.col(cuts)["n"].alias("n"), form.alias("form"), F.when(form != "plain", before).alias("prefix_chars"),
                 F.when(form != "plain", between).alias("middle_chars"), output.alias("output")).alias(out))


def restored(output: Column, form: Column, style: Format = Format()) -> Column:
    """The original text of an output, from it and its form alone."""
    parts = F.split(output, "|".join(re.escape(m) for m in (style.prefix, style.suffix, style.middle)), -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and reordered for infilling, with digests of the new text and of the text restored from it."""
    found = infilled(table(spark, folder, "documents").select("doc_id", "text"), "found")
    output = F.col("found.output")
    return found.select(
        "doc_id", "found.n", "found.form", "found.prefix_chars", "found.middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored(output, F.col("found.form")), 256).alias("restored_sha256"))
