"""Operators that keep files or ledgers, and the pipeline."""

import random
import re

import corpus_pipeline
from pyspark.sql import functions as F

from botsift.llm import archive, secret_scan, shards


def test_findings_equal_regular_expressions(spark, tmp_path):
    random.seed(1)
    parts = ["token=", "PassWord : '", "api_key\"=\"", "abcdefgh", "x", " ", "\n", "é🙂", "AKIA", "ABCDEF012345", "0123456789abcdef", "secret=token=", "ſecret=abcdefghi"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(300)] + ["token=a " * 2000]  # invented secrets
    versions = spark.createDataFrame(list(enumerate([*texts, None, texts[0]])) + [(None, texts[1]), (1, texts[1])], "path long, text string")
    found = secret_scan.scan_versions(versions, str(tmp_path / "ledger"), str(tmp_path / "a")).collect()
    assert len(found) == versions.count()
    rules = [r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "AKIA[A-Z0-9]+", "[0-9a-f]+"]
    for row in found:
        text = ([*texts, None, texts[0]][row.path] if row.path is not None else texts[1]) or ""
        want = [(m.start(), n, m.end()) for n, rule in enumerate(rules) for m in re.finditer(rule, text)
                if (len(m[2]) >= 8 if n == 0 else len(m[0]) >= 16 * n)]
        assert [tuple(f) for f in row.findings if f.rule < 3] == sorted(want)


def test_only_new_contents_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    old = spark.createDataFrame([("a@1", "token=abcdefgh"), ("b@1", "nothing")], "path string, text string")  # invented secrets
    new = old.union(spark.createDataFrame([("a@2", "nothing"), ("a@3", "secret: 12345678"), ("c@1", "token=abcdefgh")], old.schema))
    secret_scan.scan_versions(old, ledger, str(tmp_path / "a")).collect()
    found = secret_scan.scan_versions(new, ledger, str(tmp_path / "b"))
    assert {r.path for r in found.collect() if r.findings} == {"a@1", "a@3", "c@1"}
    assert spark.read.parquet(str(tmp_path / "b" / "unseen")).count() == 1
    assert spark.read.parquet(ledger).count() == 3
    assert secret_scan.scan_versions(new.limit(0), ledger, str(tmp_path / "c")).count() == 0


def test_hypergeometric_counts():
    random_numbers = shards.np.random.default_rng(1)
    for good, bad, draws in ((30, 50, 20), (5, 3, 7), (4, 0, 2), (0, 4, 2), (4, 4, 0)):
        drawn = [shards.hypergeometric(random_numbers, good, bad, draws) for _ in range(8000)]
        share, rows = good / (good + bad), good + bad
        assert max(0, draws - bad) <= min(drawn) and max(drawn) <= min(good, draws)
        assert abs(sum(drawn) / 8000 - draws * share) < 0.1
        spread = draws * share * (1 - share) * (rows - draws) / max(1, rows - 1)
        assert abs(shards.np.var(drawn) - spread) < 0.2


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = spark.range(1003).repartition(7).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("slot"))
    found = shards.shuffled(rows, str(tmp_path / "a"), 10, seed=3).toPandas()
    assert sorted(found.doc_id.dropna()) == [n for n in range(1003) if n % 3]
    assert sorted(found.groupby("shard").size()) == [100] * 7 + [101] * 3
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard").slot)
    assert abs(found[found.shard == 0].doc_id.mean() - 501) < 150
    assert shards.shuffled(rows.limit(0), str(tmp_path / "b"), 10).count() == 0


def test_archive_round_trip(spark, tmp_path):
    url = "http://User@WWW.Example.com:80/a b?q=1"
    rows = [(n, url, f"<p>{n % 2000}é</p>") for n in range(2500)] + [(3000, None, None), (3001, "no url", ""), (None, "http://b.example/", "x"), (7, url, "again"), (7, url, "again")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, key string")
    directory = archive.write_archive(pages, str(tmp_path / "a"))
    keys = pages.select(archive.capture_key(F.col("url")).alias("key"))
    assert keys.first().key == "com,example,www:80)/ab?q=1"
    found = archive.read_captures(directory, keys.union(spark.createDataFrame([("zz",), ("",)], "key string"))).collect()
    payloads = {}
    for page_id, _, html in rows:
        payloads.setdefault(html or "", []).append(page_id)
    want = [(i, len((h or "").encode()), max(payloads[h or ""], key=lambda x: x or -1)) for i, _, h in rows]
    text = lambda values: sorted(map(str, values))
    assert text((r.page_id, r.payload_bytes, r.refers_to) for r in found) == text((i, n, None if m == i else m) for i, n, m in want)
    assert all((r.record_type == "revisit") == (r.payload is None) for r in found)
    one = archive.read_captures(directory, keys.where("key like 'example%'")).collect()
    assert [bytes(r.payload) for r in one] == [b"x"]
    empty = archive.write_archive(pages.limit(0), str(tmp_path / "b"))
    assert archive.read_captures(empty, keys).count() == 0


def test_pages_beside_frequent_urls_are_found(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK", 30)
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        site = F.concat(F.lit("http://example.com/"), F.col("id") % 4)
        url = F.when(F.col("id") % 5 == 0, F.concat(site, F.lit("/"), F.col("id"))).when(F.col("id") % 4 > 0, site)
        pages = spark.range(6000).select(F.col("id").alias("page_id"), url.alias("url"), F.col("id").cast("string").alias("html"))
        directory = archive.write_archive(pages, str(tmp_path))
        assert directory.where("first_key = 'com,example)/2'").select("index").distinct().count() > 2
        found = archive.read_captures(directory, pages.select(archive.capture_key(F.col("url")).alias("key")))
        assert sorted(r.page_id for r in found.select("page_id").collect()) == list(range(6000))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    random.seed(2)
    words = [a + b for a in "ra lo mi ten sor vel".split() for b in "ka ne pur dim os al".split()]

    def text():
        return "\n".join(" ".join(random.choices(words, k=15)) for _ in range(4))

    clean, question = [text() for _ in range(30)], text()
    clean[2] += "\nThe end."
    bad = [clean[0], clean[2], clean[1].replace("\n", " ") , question, "too short", None, "%$# " * 40]  # invented junk
    rows = [(n, t, "en", "s", len(t or ""), n) for n, t in enumerate(clean + bad)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, verdict long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(n, 1, 0) for n in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(30))
    assert all(r.lossless and len(r.ids) == r.n_tokens for r in found)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
