"""Secret scans over every version of every file, each distinct content scanned once.

A version's text is addressed by its SHA-256.  A ledger records which contents
were scanned under which rules, and what was found.  A scan reads only contents
that the ledger lacks for the present rules, adds them, and joins the findings
back to all paths that hold the content.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.llm.common import join_by_size, run_dir, table, written
from botsift.session import join_path, path_exists, shared_dir

#: What each rule matches, in order; findings at one place follow this order.
RULES = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----|(?:gh[opsu]_|xox[abp]-|AIza|sk_live_)[A-Za-z0-9_-]{16,}",
}
#: Shortest value of an assignment that counts.
LEAST_VALUE = 8
#: Rules whose findings the counts and the base digest cover.
BASE = ("assign", "access", "hex")

_LEDGER = "blob binary, rules string, findings array<struct<start: int, rule: int, end: int>>"


def rules_version() -> str:
    """A name for the present rules; any change to them gives another."""
    return hashlib.sha256(repr((RULES, LEAST_VALUE)).encode()).hexdigest()[:16]


def content_address(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, null counting as an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def findings(blobs: DataFrame) -> DataFrame:
    """All findings in ``text``, a row for each: ``blob``, ``rule`` (its number), ``start`` and ``end`` in characters.

    The text between matches, by splitting at them, tells where each stands.
    """
    matched = [F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in RULES.values()]
    some = blobs.select("blob", "text", F.array(*matched).alias("matched")).where(F.exists("matched", lambda m: F.size(m) > 0))
    between = [F.when(F.size(F.get("matched", F.lit(n))) > 0, F.transform(F.split("text", p, -1), F.length)) for n, p in enumerate(RULES.values())]
    by_rule = some.select("blob", F.posexplode(F.arrays_zip("matched", F.array(*between).alias("between"))).alias("rule", "found"))
    value = F.regexp_extract("match.matched", RULES["assign"], 2)
    rows = (
        by_rule.where(F.size("found.matched") > 0)
        .select("blob", "rule", F.posexplode(F.arrays_zip("found.matched", "found.between")).alias("n", "match"))
        .where("match.matched is not null")
        .select("blob", "rule", "n", F.length("match.matched").alias("size"), F.col("match.between").alias("gap"),
                ((F.col("rule") > 0) | (F.length(value) >= LEAST_VALUE)).alias("counts"))
        .dropDuplicates(["blob", "rule", "n"])
    )
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "rule").orderBy("n")).cast("int")
    return rows.withColumn("end", end).where("counts").select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end")


def scan_versions(versions: DataFrame, ledger: str, folder: str) -> DataFrame:
    """``path`` and ``findings`` of every row of ``versions`` (``path``, ``text``), from the ledger in the folder ``ledger``.

    Contents new to the ledger are scanned and added first.  Each is read from
    the row with the smallest path.  Null text counts as empty.  Repeated rows
    and null paths stay.  ``findings`` are sorted by start, then rule, and empty
    if there are none.
    """
    spark, version = versions.sparkSession, rules_version()
    address = content_address(F.col("text"))
    paths = written(versions.select("path", address.alias("blob")), folder, "paths")
    known = path_exists(spark, join_path(ledger, "_SUCCESS"))
    seen = (spark.read.schema(_LEDGER).parquet(ledger) if known else spark.createDataFrame([], _LEDGER)).where(F.col("rules") == version)
    unseen = written(
        paths.groupBy("blob").agg(F.min("path").alias("least")).join(seen, "blob", "left_anti"), folder, "unseen")
    texts = join_by_size(
        versions.select("path", "text", address.alias("content")), unseen,
        F.expr("content = blob and path <=> least"), "inner").select("blob", "text")
    found = findings(texts).groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "rule", "end"))).alias("findings"))
    none = F.array().cast("array<struct<start: int, rule: int, end: int>>")
    new = unseen.join(found, "blob", "left").select("blob", F.lit(version).alias("rules"), F.coalesce("findings", none).alias("findings"))
    new.write.mode("append").parquet(ledger)
    record = spark.read.schema(_LEDGER).parquet(ledger).where((F.col("rules") == version) & (F.size("findings") > 0))
    record = written(record.dropDuplicates(["blob"]).select("blob", "findings"), folder, "record")
    return join_by_size(paths, record, "blob", "left").select("path", F.coalesce("findings", none).alias("findings"))


def listed(found: Column) -> Column:
    """Findings as text: ``rule:start:end``, joined by commas."""
    names = F.array(*map(F.lit, RULES))
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", F.get(names, f["rule"]), f["start"], f["end"])), ",")


def ledger_of(spark: SparkSession, folder: str) -> str:
    """Where the ledger of a table folder is kept from run to run: under the session's shared folder."""
    return join_path(shared_dir(spark), "botsift", "secret-ledgers", hashlib.sha256(folder.encode()).hexdigest()[:16])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts for the base rules, their digest, and all spans.

    Contents that an earlier run over the same folder scanned under the present rules are not scanned again.
    """
    run = run_dir(spark, "secrets")
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(docs, ledger_of(spark, folder), run)
    rules = F.transform("findings", lambda f: f["rule"])
    count = [(F.size(rules) - F.size(F.array_remove(rules, n))).cast("long").alias(f"n_{name}") for n, name in enumerate(BASE)]
    base = F.filter("findings", lambda f: f["rule"] < len(BASE))
    return found.select(F.col("path").alias("doc_id"), *count, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
