"""A uniform shuffle of a table into shards whose sizes differ by one row at most.

How many rows each partition sends to each shard is drawn first, from the law
that a shuffle of all rows would give (multivariate hypergeometric).  Each
partition orders its rows at random and deals them out by these numbers; after
the exchange, each shard orders its rows at random again.
"""

from __future__ import annotations

from math import lgamma, log

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.llm.common import BROADCAST_ROWS, run_dir, table, written

SHARDS = 24
SEED = 7
#: Rows that one task numbers; larger shards are numbered in several ranges.
RANGE_ROWS = 1_000_000


def hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken from ``good`` + ``bad`` ones without putting back, are good.

    Binomial draws are accepted in proportion to how much likelier they are
    without putting back, which holds for any number of rows.
    """
    rows = good + bad
    if 2 * draws > rows:
        return good - hypergeometric(random, good, bad, rows - draws)
    if not good or not bad or not draws:
        return draws if good else 0
    share = good / rows

    def likelier(x: int) -> float:
        """Log of the hypergeometric over the binomial probability, but for a constant."""
        if x > good or draws - x > bad:
            return -np.inf
        return -lgamma(good - x + 1) - lgamma(bad - draws + x + 1) - x * log(share) - (draws - x) * log(1 - share)

    middle = int(draws * share)
    most = max(likelier(x) for x in (middle - 1, middle, middle + 1, middle + 2) if 0 <= x <= draws)
    while True:
        x = int(random.binomial(draws, share))
        if log(1 - random.random()) <= likelier(x) - most:
            return x


def communication_matrix(partitions: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shards get equal numbers, the first ones one more if need be."""
    random = np.random.default_rng(seed)
    rows = sum(partitions)
    room = [rows // shards + (n < rows % shards) for n in range(shards)]
    matrix = []
    for size in partitions:
        sent, left, others = [], size, sum(room)
        for place in room:
            others -= place
            sent.append(hypergeometric(random, place, others, left))
            left -= sent[-1]
        room = [a - b for a, b in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffled(rows: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the row's place in it, from 0 without gaps.

    Every row lands in every place with equal chance, whatever its values, so
    null and repeated rows are dealt out like all others.  An empty table stays
    empty.  Columns named ``shard`` and ``slot`` are replaced.  The order is
    drawn once and written to ``folder``, so a lost executor changes nothing.

    The driver gets one number for each partition.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    dealt = written(
        rows.select(F.struct("*").alias("row")).sortWithinPartitions(F.rand(seed)).withColumn("at", F.monotonically_increasing_id()),
        folder, "dealt")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = sorted(dealt.groupBy(part.alias("part")).count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    ends = spark.createDataFrame(
        [(p, np.cumsum(sent).tolist()) for (p, _), sent in zip(sizes, matrix, strict=True)], "part long, ends array<long>")
    ends = F.broadcast(ends) if len(sizes) * shards <= BROADCAST_ROWS else ends
    sent = dealt.withColumn("part", part).join(ends, "part").select(
        "row", F.size(F.filter("ends", lambda e: e <= place)).alias("shard"), F.xxhash64(F.lit(seed), "at").alias("order"), "at")

    ranges = max(1, -(-sum(n for _, n in sizes) // shards // RANGE_ROWS))
    sent = sent.withColumn("range", F.floor((F.col("order") / 2.0**64 + 0.5) * ranges))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "range").count().select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "range").orderBy("order", "at"))
    return sent.withColumn("number", number).join(starts, ["shard", "range"]).select(
        "row.*", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place there, with its size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled(docs, run_dir(spark, "shards")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
