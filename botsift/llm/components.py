"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.common import written


def components(links: DataFrame, folder: str) -> DataFrame:
    """Every linked node with its component's smallest node: columns ``node`` and ``root``.

    ``links`` has two columns of one type; order, repeats and links of a node
    to itself don't matter.  In turn, the neighbours above a node and then those
    below it are linked to the smallest neighbour instead.  The links never
    grow in number, paths get shorter by about half each time, and in the end
    each node is linked to its root alone.  Each round is written to
    ``folder``, so a lost executor costs one round at most.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    links = written(links, folder, "links-0")
    before = None
    for turn in range(1, 1000):
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        links = _to_smallest(both, "root > node")
        links = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()
        links = written(_to_smallest(links, "true").distinct(), folder, f"links-{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()
        if state == before:
            return links
        before = state
    raise RuntimeError("components did not settle")


def _to_smallest(links: DataFrame, which: str) -> DataFrame:
    """Links from the neighbours ``root`` (those meeting ``which``) of each node, and from itself, to the smallest of all."""
    least = links.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    moved = links.where(which).join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    own = least.select("node", F.col("least").alias("root"))
    return moved.union(own).where("node != root")
