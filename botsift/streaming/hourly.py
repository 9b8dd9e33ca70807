"""Posts per posting hour from the crawl stream, dropping rows that come too late.

A row is late when its posting time is more than ``delay`` earlier than the
latest posting time among all rows before it in crawl order (``collected_at``,
then post id).  That rule is per row, so it does not depend on how rows are
cut into micro-batches — unlike Spark's watermark, which only moves between
batches.  The only state it needs is one running maximum.

Per batch, the running maximum is a distributed prefix scan: the batch is
range-partitioned in crawl order, each range's maximum is taken (one number
per range), the ranges' maxima are prefix-combined with the maximum carried
from earlier batches, and each row then needs only the maximum of the rows
before it inside its own range.  Hour counts, the carried maximum and the
number of dropped rows are merged into a versioned table per batch id, so a
replayed batch is applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsift.schemas import POST_SCHEMA
from botsift.session import join_path
from botsift.sources.versioned import VersionedTable

ORDER = ["collected_at", "id"]


def mark_late(rows: DataFrame, carried_max, delay_hours: int = 24, ranges: int | None = None):
    """Add ``late`` to timed rows given the maximum posting time (microseconds) carried from before.

    Returns the marked rows, the new running maximum, and the persisted ranged
    rows (to unpersist once the marked rows are used)."""
    spark = rows.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(n, *ORDER)
              .withColumn("_range", F.spark_partition_id()).persist())
    maxima = sorted((r["_range"], r["m"]) for r in
                    ranged.groupBy("_range").agg(F.unix_micros(F.max("created_at")).alias("m")).collect())
    before, running = {}, carried_max
    for rid, m in maxima:
        before[rid] = running
        running = m if running is None else max(running, m)
    offsets = spark.createDataFrame([(rid, ts) for rid, ts in before.items()],
                                    "_range int, _carried long")
    inside = F.max("created_at").over(Window.partitionBy("_range").orderBy(*ORDER)
                                      .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.greatest(F.timestamp_micros("_carried"), F.col("_inside"))
    limit = prior - F.make_dt_interval(F.lit(0), F.lit(delay_hours))
    # One row per range: bounded by the range count, so broadcasting is safe.
    marked = (ranged.withColumn("_inside", inside).join(F.broadcast(offsets), "_range", "left")
              .withColumn("late", F.coalesce(F.col("created_at") < limit, F.lit(False))))
    return marked.drop("_range", "_carried", "_inside"), running, ranged


def start_hourly_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = 1,
                        delay_hours: int = 24) -> StreamingQuery:
    """Start (or resume) hourly counting over Parquet post files arriving in ``source``."""
    counts = VersionedTable(spark, join_path(out, "hours"))
    meta = VersionedTable(spark, join_path(out, "progress"))
    posts = (spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))

    def step(batch: DataFrame, batch_id: int) -> None:
        prev_meta = meta.read_before(batch_id)
        carried, dropped = None, 0
        if prev_meta is not None:
            row = prev_meta.first()
            carried, dropped = row["max_micros"], row["dropped"]
        timed = batch.filter(F.col("created_at").isNotNull()).select(*ORDER, "created_at")
        marked, new_max, ranged = mark_late(timed, carried, delay_hours)
        agg = (marked.groupBy(F.date_trunc("hour", "created_at").alias("window_start"))
               .agg(F.count(F.when(~F.col("late"), 1)).alias("posts"),
                    F.count(F.when(F.col("late"), 1)).alias("late_rows")))
        batch_counts = agg.filter(F.col("posts") > 0).select("window_start", "posts")
        late_now = agg.agg(F.coalesce(F.sum("late_rows"), F.lit(0))).first()[0]
        previous = counts.read_before(batch_id)
        merged = batch_counts if previous is None else (
            previous.unionByName(batch_counts).groupBy("window_start").agg(F.sum("posts").alias("posts")))
        counts.write(merged, batch_id)
        meta.write(spark.createDataFrame([(new_max, int(dropped) + int(late_now))],
                                         "max_micros long, dropped long"), batch_id)
        ranged.unpersist()

    return (posts.writeStream.option("checkpointLocation", join_path(out, "checkpoint"))
            .foreachBatch(step).start())


def hourly_counts(spark: SparkSession, out: str) -> DataFrame | None:
    return VersionedTable(spark, join_path(out, "hours")).read_latest()


def dropped_rows(spark: SparkSession, out: str) -> int:
    m = VersionedTable(spark, join_path(out, "progress")).read_latest()
    return 0 if m is None else int(m.first()["dropped"])
