"""Byte-pair encoding and decoding with reuse of repeated chunks.

A rolling hash cuts texts into chunks where their content says so, so copies
and shared passages give equal chunks wherever they stand.  A task encodes each
distinct chunk once.  Tokens at a chunk's edges depend on what stands beyond,
so the text around every joint is encoded again: a strip is widened until its
own tokens agree with the chunk's, then the two strips at a joint are encoded
as one.  The result equals encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.common import small_batches, table
from botsift.llm.grams import gram_buckets

#: Characters the rolling hash sees, and the share of places it cuts at (one in 2**CUT_BITS).
CUT_WINDOW, CUT_BITS = 16, 9
#: Characters of the shortest chunk, but for a text's last.
LEAST_CHUNK = 128
#: Characters of chunks that a task remembers; twice that at most.
REMEMBERED = 1_000_000

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file (``tokenizer.json``).

    Raises ``ValueError`` for a file with another kind of model, or with
    options that this encoder doesn't follow.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))
    if (model.get("type"), split.get("type"), spec["normalizer"], spec["post_processor"]) != ("BPE", "ByteLevel", None, None) \
            or split["add_prefix_space"] or not split["use_regex"] or not plain or model.get("dropout") or model.get("ignore_merges"):
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    special = {t["content"]: t["id"] for t in added}
    letters, vocabulary = _byte_letters(), model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [vocabulary[a + b] for a, b in pairs]
    if merged != sorted(set(merged)):
        raise ValueError(f"the merges of {path} aren't in the order of their ids")
    ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def chunks_of(texts: list[str | None]) -> list[list[str]]:
    """Each text cut where the rolling hash of the next characters is zero; no chunks for an empty text."""
    cuts: list[list[int]] = [[] for _ in texts]
    read = [0] * len(texts)
    for rows, starts, hashes in gram_buckets(texts, CUT_WINDOW, CUT_BITS):
        places = np.flatnonzero(hashes == 0)
        piece = np.searchsorted(starts, places, "right") - 1
        for at, where in zip(piece.tolist(), (places - starts[piece]).tolist(), strict=True):
            row = rows[at]
            place = read[row] + where
            if place - (cuts[row][-1] if cuts[row] else 0) >= LEAST_CHUNK:
                cuts[row].append(place)
        for row, size in zip(rows.tolist(), np.diff(np.append(starts, len(hashes))).tolist(), strict=True):
            read[row] += size
    return [[text[a:b] for a, b in zip([0, *own], [*own, len(text)], strict=True)] if text else []
            for text, own in zip(texts, cuts, strict=True)]


def _splits(text: str, at: int) -> bool:
    """Whether a new token always begins at the space at ``at``: one space between two letters or digits."""
    return text[at - 1:at].isalnum() and text[at + 1:at + 2].isalnum()


class Chunk(NamedTuple):
    """A chunk's own tokens, and the strips of text at both ends that are encoded with its neighbours'."""

    head: str
    ids: np.ndarray
    tail: str


class Encoder:
    """Encodes texts chunk by chunk and remembers recent chunks."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.recent: dict[str, Chunk] = {}
        self.older: dict[str, Chunk] = {}
        self.size = 0

    def ids(self, text: str) -> list[int]:
        """A text's tokens; the strings of special tokens count as these tokens."""
        if any(s in text for s in self.encoding.special_tokens_set):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        return [self._joined(chunks) for chunks in chunks_of(texts)]

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def _joined(self, chunks: list[str]) -> np.ndarray:
        parts, strip = [np.zeros(0, np.int32)], ""
        for chunk in map(self._chunk, chunks):
            parts += [np.array(self.ids(strip + chunk.head), np.int32), chunk.ids] if chunk.ids.size else []
            strip = chunk.tail if chunk.ids.size else strip + chunk.head
        return np.concatenate([*parts, np.array(self.ids(strip), np.int32)])

    def _chunk(self, text: str) -> Chunk:
        found = self.recent.get(text) or self.older.get(text)
        if found is None:
            found = self._encoded(text)
            if self.size > REMEMBERED:
                self.older, self.recent, self.size = self.recent, {}, 0
            self.recent[text] = found
            self.size += len(text)
        return found

    def _encoded(self, text: str) -> Chunk:
        """Widen the strip at each end until its tokens are the chunk's own; all text is one strip if they never are."""
        ids = self.ids(text)
        first = text.find(" ", 1)
        while first > 0 and not (_splits(text, first) and ids[:len(own := self.ids(text[:first]))] == own):
            first = text.find(" ", first + 1)
        last = text.rfind(" ")
        while last > first > 0 and not (_splits(text, last) and ids[-len(rest := self.ids(text[last:])):] == rest):
            last = text.rfind(" ", 0, last)
        if not 0 < first < last:
            return Chunk(text, np.zeros(0, np.int32), "")
        return Chunk(text[:first], np.array(ids[len(own):-len(rest)], np.int32), text[last:])


def round_trip(text: Column, load: Callable[[], tiktoken.Encoding]) -> Column:
    """A struct column: a text's token ``ids``, and the text ``decoded`` from them.

    ``load`` makes the encoding in each task.  Null counts as an empty text:
    no ids, and an empty decoded text.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(load())
        for texts in batches:
            ids = encoder.encode(texts.to_pylist())
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.StructArray.from_arrays([
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))),
                pa.array(map(encoder.decode, ids), pa.string()),
            ], ["ids", "decoded"])

    return convert(text)


def shipped_encoding(spark: SparkSession, path: str) -> Callable[[], tiktoken.Encoding]:
    """A loader for tasks: the tokenizer file is read here and sent to executors, who need no such file."""
    small_batches(spark)
    encoding = load_encoding(path)
    parts = spark.sparkContext.broadcast((encoding._mergeable_ranks, encoding._special_tokens))
    return lambda: tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=parts.value[0], special_tokens=parts.value[1])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", round_trip(F.col("text"), shipped_encoding(spark, tokenizer or default_tokenizer())).alias("found"))
    return found.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
