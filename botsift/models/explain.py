"""Why an account got its score: exact Shapley values of every feature in a boosted model.

The score of an account is compared with those of background rows.  A leaf asks
for an interval in each feature on its path, so all that matters of a background
row is which of these intervals it meets: a pattern of a few bits.  One pass
over the background counts the patterns of each leaf.  The Shapley values of an
account then follow from the counts, whatever number of rows they stand for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows whose patterns are held at a time.
ROWS = 2000
_CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")
_VALUE = re.compile(r" *Predict: (\S+)")


@dataclass(frozen=True)
class Leaves:
    """The leaves of one tree: values, and for each the features on its path with the interval (low, high] that it asks for.

    NaN stands for no limit; shorter paths end in intervals without limits.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def patterns(self, rows: np.ndarray) -> np.ndarray:
        """For each row and leaf, a bit for every interval that the row meets."""
        x = rows[:, self.feature]
        met = ~(x <= self.low) & ~(x > self.high)
        return met @ (1 << np.arange(met.shape[2]))


def leaves(model: GBTClassificationModel) -> list[Leaves]:
    """The trees of a boosted model, each value scaled to what it adds to the log-odds."""
    trees, path = [], []
    for line in model.toDebugString.splitlines():
        if line.lstrip().startswith("Tree "):
            trees.append([])
        elif found := _CONDITION.match(line):
            indent, feature, side, limit = found.groups()
            path = [step for step in path if step[0] < len(indent)] + [(len(indent), int(feature), side, float(limit))]
        elif found := _VALUE.match(line):
            indent = len(line) - len(line.lstrip())
            trees[-1].append((float(found[1]), [step for step in path if step[0] < indent]))
        elif " (feature " in line:
            raise ValueError("scores of models with categories can't be explained")
    # Spark's link function doubles the sum of its trees.
    return [_packed(tree, 2 * weight) for tree, weight in zip(trees, model.treeWeights, strict=True)]


def _packed(tree: list[tuple[float, list]], weight: float) -> Leaves:
    limits = []
    for _, path in tree:
        own: dict[int, list[float]] = {}
        for _, feature, side, limit in path:
            low_high = own.setdefault(feature, [np.nan, np.nan])
            place, tighter = (1, np.fmin) if side == "<=" else (0, np.fmax)
            low_high[place] = tighter(low_high[place], limit)
        limits.append(own)
    shape = len(tree), max(1, *map(len, limits))
    feature, low, high = np.zeros(shape, np.int64), np.full(shape, np.nan), np.full(shape, np.nan)
    for i, own in enumerate(limits):
        for j, (name, (least, most)) in enumerate(own.items()):
            feature[i, j], low[i, j], high[i, j] = name, least, most
    return Leaves(weight * np.array([value for value, _ in tree]), feature, low, high)


def shares(width: int) -> np.ndarray:
    """Shapley value of each of ``width`` intervals in a leaf of value 1, by the account's and the background row's pattern.

    With a intervals met by the account alone and b by the other alone, the leaf
    counts once all of the a, and none of the b, are the account's.
    """
    own, other = np.meshgrid(np.arange(1 << width), np.arange(1 << width), indexing="ij")
    bits = 1 << np.arange(width)
    mine, theirs = ((x[..., None] & bits > 0) for x in (own & ~other, other & ~own))
    a, b = mine.sum(-1), theirs.sum(-1)
    fact = np.array([float(factorial(i)) for i in range(width + 1)])
    reached = (own | other) == (1 << width) - 1
    gain = np.where(reached & (a > 0), fact[np.maximum(a - 1, 0)] * fact[b] / fact[a + b], 0)
    loss = np.where(reached & (b > 0), fact[a] * fact[np.maximum(b - 1, 0)] / fact[a + b], 0)
    return mine * gain[..., None] - theirs * loss[..., None]


def pattern_counts(background: DataFrame, trees: list[Leaves], features: list[str]) -> list[np.ndarray]:
    """For each tree, the share of background rows with each pattern, by leaf.

    Every task adds up its own rows; what reaches the driver depends on the size of the model alone.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros((len(t.value), 1 << t.feature.shape[1]), np.int64) for t in trees]
        for part in parts:
            rows = part.to_numpy(np.float64)
            for start in range(0, len(rows), ROWS):
                for tree, total in zip(trees, totals, strict=True):
                    at = tree.patterns(rows[start:start + ROWS]) + np.arange(len(total)) * total.shape[1]
                    total += np.bincount(at.ravel(), minlength=total.size).reshape(total.shape)
        yield pd.DataFrame({"tree": np.arange(len(trees)), "counts": [total.tobytes() for total in totals]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in parts["counts"])
        return pd.DataFrame({"tree": parts["tree"][:1], "counts": [total.tobytes()]})

    counted = background.select(*[F.col(c).cast("double") for c in features]).mapInPandas(count, "tree int, counts binary")
    found = {r["tree"]: np.frombuffer(r["counts"], np.int64) for r in counted.groupBy("tree").applyInPandas(add, "tree int, counts binary").collect()}
    return [found[i].reshape(len(tree.value), -1) / max(1, found[i].sum() // len(tree.value)) for i, tree in enumerate(trees)]


def contributions(rows: DataFrame, background: DataFrame, model: GBTClassificationModel, features: list[str], key: str = "id_str") -> DataFrame:
    """One row per row and feature: ``key``, ``feature``, its ``value`` and its ``contribution`` to the log-odds.

    Contributions add up to the row's log-odds less the mean of the background's.
    """
    trees = leaves(model)
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((trees, pattern_counts(background, trees, features)))

    def explain(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, counts = shared.value
        by_width = {width: shares(width) for width in {tree.feature.shape[1] for tree in trees}}
        for part in parts:
            values = part[features].to_numpy(np.float64)
            found = np.zeros(values.shape)
            for tree, share in zip(trees, counts, strict=True):
                width = tree.feature.shape[1]
                table = np.einsum("lz,xzd->lxd", share * tree.value[:, None], by_width[width], optimize=True)
                for start in range(0, len(values), ROWS):
                    block = values[start:start + ROWS]
                    added = table[np.arange(len(tree.value)), tree.patterns(block)]
                    at = tree.feature + (np.arange(len(block)) * len(features))[:, None, None]
                    found[start:start + ROWS] += np.bincount(at.ravel(), added.ravel(), block.size).reshape(block.shape)
            yield pd.DataFrame({"key": part["key"], "value": list(values), "contribution": list(found)})

    wide = rows.select(F.col(key).alias("key"), *[F.col(c).cast("double") for c in features])
    found = wide.mapInPandas(explain, "key string, value array<double>, contribution array<double>")
    names = F.array(*[F.lit(c) for c in features])
    return found.select(F.col("key").alias(key), F.inline(F.arrays_zip(names.alias("feature"), "value", "contribution")))
