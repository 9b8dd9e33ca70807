"""Session settings and shared storage used by every job.

Jobs read timestamps as UTC, so the session zone is pinned to UTC before any
time expression is planned.  Stage tables, saved models and streaming progress
live under the shared folder the cluster names in ``spark.checkpoint.dir``;
nothing is written to a machine-local temporary folder unless the session runs
in local mode and names no folder at all.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; hours, days and weeks are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh folder of its
    own, so tests and laptops work; a cluster session without the setting is an
    error, because executors would not see a machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="botsift-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` under the shared folder."""
    base = shared_dir(spark)
    return join_path(base, "botsift", f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts; works for URIs (``file:``, ``hdfs:``, ``s3a:``) and plain paths."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def local_path(path: str) -> str:
    """Plain file-system path of a ``file:`` URI, for Python-side file access."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(conf).exists(jpath))


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
