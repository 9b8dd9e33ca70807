"""Readers on small files the tests write, including awkward rows."""

import csv
import datetime as dt
import json
import os

from botsift.schemas import DUMP_COLUMNS
from botsift.session import work_dir

UTC = dt.timezone.utc


def write_dump(path, records, encoding):
    with open(path, "w", encoding=encoding, newline="") as fh:
        csv.writer(fh, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerows(records)


def dump_record(i, text):
    """A made-up dump record whose text carries the awkward characters under test."""
    rec = [f"v{i}_{c}" for c in DUMP_COLUMNS]
    rec[DUMP_COLUMNS.index("text")] = text
    rec[DUMP_COLUMNS.index("lang")] = None
    rec[DUMP_COLUMNS.index("source")] = ""
    return rec


def test_upsert_is_idempotent_and_survives_a_stop(spark):
    from botsift.operators import dump as dmp
    from botsift.operators.activity import latest_post_versions
    from botsift.session import join_path
    from botsift.sources.versioned import VersionedTable
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = work_dir(spark, "upsert-test")
    posts = VersionedTable(spark, join_path(out, "posts"))
    posts.append(latest_post_versions(spark.read.parquet(os.path.join(data, "posts.parquet"))))
    stored = posts.read_latest().count()
    dump = spark.read.parquet(os.path.join(data, "post_dump.parquet"))
    # A write that stopped halfway: some rows of the next version, without its commit marker.
    posts.read_latest().limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(posts.path(1))
    assert posts.read_latest().count() == stored
    once = dmp.upsert_into_table(dump, posts, join_path(out, "q1")).collect()
    twice = dmp.upsert_into_table(dump, posts, join_path(out, "q2"))
    assert posts.versions() == [2, 3]  # the older one that this object wrote is gone, the partial one is never read
    assert twice.count() == len(once) == twice.select("id").distinct().count() > stored
    assert twice.exceptAll(spark.createDataFrame(once, twice.schema)).count() == 0
    plan = dmp.merge_batch(posts.read_latest(), dmp.split_dump(dump)[0])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [id" in plan and "LeftAnti" in plan  # stored posts are not shuffled for a small batch
