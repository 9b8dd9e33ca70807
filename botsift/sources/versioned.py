"""A table kept as numbered versions, so that a stopped write never harms what readers see.

Readers take the newest committed version (the one whose ``_SUCCESS`` marker
exists).  A batch job writes the next free number.  Streams number versions by
micro-batch: ``foreachBatch`` may replay a batch after a failure with the same batch id.
Each batch therefore writes version ``<batch id>`` from the last version
*before* it; a replay overwrites the same version from the same input, so the
result is applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.session import join_path
from botsift.sources.tables import is_complete

VERSION_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark, self.root, self.keep = spark, root, keep
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _numbers(self) -> list[int]:
        """Versions with a folder, committed or not, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(int(n[len(VERSION_PREFIX):]) for n in names if n.startswith(VERSION_PREFIX))

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v in self._numbers() if is_complete(self.spark, self.path(v))]

    def path(self, version: int) -> str:
        return join_path(self.root, f"{VERSION_PREFIX}{version:012d}")

    def latest_before(self, version: int) -> int | None:
        earlier = [v for v in self.versions() if v < version]
        return earlier[-1] if earlier else None

    def read_before(self, version: int) -> DataFrame | None:
        v = self.latest_before(version)
        return None if v is None else self.spark.read.parquet(self.path(v))

    def read_latest(self) -> DataFrame | None:
        vs = self.versions()
        return None if not vs else self.spark.read.parquet(self.path(vs[-1]))

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next version; one left by a stopped write keeps its number and is never read."""
        self.write(df, max(self._numbers(), default=-1) + 1)

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        self._written.append(version)
        self._prune()

    def _prune(self) -> None:
        """Drop old versions this object wrote itself, keeping the newest ``keep``."""
        fs, jvm = self._fs()
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(old)), True)
