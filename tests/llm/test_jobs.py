"""Whole jobs over the document table, each row compared with a plain version."""

import hashlib
import os
import re
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from botsift.llm import decontaminate, language, secret_scan, shards, subwords, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    rows = duckdb.sql(f"select doc_id, text from '{folder}/documents.parquet'").fetchall()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def test_benchmark_contamination(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in duckdb.sql(f"select item_id, text from '{folder}/benchmark.parquet'").fetchall():
        own = words(text)
        for at in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[at:at + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    found = by_id(decontaminate.benchmark_contamination(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if (window := tuple(own[at:at + size])) in windows:
                    hit |= set(range(at, at + size))
                    items |= windows[window]
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(own), len(hit), len(items), sha(",".join(sorted(items))))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_document_secrets_and_their_ledger(spark, folder, texts):
    rules = {"assign": r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    found = by_id(secret_scan.document_secrets(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = sorted((m.start(), n, m.end()) for n, rule in enumerate(rules.values()) for m in re.finditer(rule, text or "")
                       if (len(m[2]) >= 8 if n == 0 else len(m[0]) >= 16 * n))
        row, kinds = found[doc_id], [kind for _, kind, _ in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, range(3)))
        assert row.base_sha256 == sha(",".join(f"{list(rules)[kind]}:{start}:{end}" for start, kind, end in spans))
    ledger = secret_scan.ledger_of(spark, folder)
    scanned = spark.read.parquet(ledger).count()
    assert by_id(secret_scan.document_secrets(spark, folder)) == found
    assert spark.read.parquet(ledger).count() == scanned == len({t or "" for t in texts.values()})


def test_tokenized_documents(spark, folder, texts):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(subwords.tokenized_documents(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids
        row = found[doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == sha(whole.decode(ids, skip_special_tokens=False))


def test_document_shards(spark, folder, texts):
    found = by_id(shards.document_shards(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        data = (text or "").encode()
        assert (found[doc_id].size, found[doc_id].text_crc32) == (len(data) + 8, zlib.crc32(data))
    slots = [sorted(r.slot for r in found.values() if r.shard == n) for n in range(24)]
    assert all(own == list(range(len(own))) for own in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_document_languages(spark, folder, texts):
    langs = dict(duckdb.sql(f"select doc_id, lang from '{folder}/documents.parquet'").fetchall())
    found = by_id(language.document_languages(spark, folder))
    assert found.keys() == texts.keys()
    assert all(r.held_out == (remainder(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in found.values())
    held = [r.lang_pred == langs[r.doc_id] for r in found.values() if r.held_out and langs[r.doc_id] and texts[r.doc_id]]
    assert sum(held) / len(held) > 0.9


def test_document_toxicity(spark, folder, texts):
    found = by_id(toxicity.document_toxicity(spark, folder))
    assert found.keys() == texts.keys()
    for row in found.values():
        assert row.held_out == (remainder(row.doc_id, 3) == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
