"""Boosted trees that grow in one task per fit, however many rounds they take.

A boosted tree needs the one before it, so a Spark job for every level of every
tree would spend its time on starting jobs.  Labelled accounts are few beside
their posts, so one task can hold them all.  A fit learns from every one of them;
if they are many, its trees take turns at shares of ``TRAINING_ROWS``.  Spark deals the fits (folds, learners) to
tasks, and scores all rows with the trees that come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a boosted tree learns from at most, and all of a small forest's trees together.
TRAINING_ROWS = 200_000
#: Added to a leaf's curvature, and least curvature of a leaf.
SHRINKAGE, LEAST_CURVE = 1.0, 1.0
#: Derivatives are multiples of one part in this number: their sums are exact then, in any order.
UNIT = 1 << 34
#: Nodes whose splits are compared at a time.
NODES = 64
#: Rows that go down a tree at a time: few enough for the processor's cache.
BLOCK = 1 << 14
#: Row and tree pairs that are scored at a time.
PAIRS = 1 << 20

_NODE = {"feature": np.int32, "threshold": np.float64, "categories": np.int64, "left": np.int32, "right": np.int32,
         "value": np.float64, "gain": np.float64}
_TREES_DDL = ("fit int, number int, loss double, feature array<int>, threshold array<double>, categories array<long>, "
              "left array<int>, right array<int>, value array<double>, gain array<double>")

#: One tree: an array for each entry of a node.  ``feature`` is -1 in a leaf; ``categories`` has a bit for each one on the left.
Tree = dict[str, np.ndarray]


@dataclass(frozen=True)
class Boosting:
    """How boosted trees are grown; ``dropped`` names the earlier trees left out in each round."""

    rate: float
    depth: int
    rounds: int
    patience: int | None = None
    max_bins: int = 32
    start: float = 0.0
    dropped: tuple[tuple[int, ...], ...] = ()


def reweighed(weights: list[float], dropped: tuple[int, ...], rate: float) -> list[float]:
    """Weights of all trees after a round: the new tree and those dropped share what the latter had."""
    k = len(dropped)
    changed = [w * k / (k + rate) if i in dropped else w for i, w in enumerate(weights)]
    return [*changed, rate / (k + rate) if k else rate]


def best_round(curve: list[float], patience: int) -> tuple[int, bool]:
    """The first round (from 1) that ``patience`` further ones did not better, and True; else the best so far, and False."""
    best = 0
    for i, loss in enumerate(curve):
        if loss < curve[best]:
            best = i
        if i - best >= patience:
            return best + 1, True
    return best + 1, False


def _groups(sizes: list[int], most: int) -> list[list[int]]:
    """Places of ``sizes``, put together so that no group's product is above ``most``."""
    groups: list[tuple[int, list[int]]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((j for j, (product, _) in enumerate(groups) if product * sizes[i] <= most), len(groups))
        product, group = groups[at] if at < len(groups) else (1, [])
        groups[at:at + 1] = [(product * sizes[i], [*group, i])]
    return [group for _, group in groups]


class _Grower:
    """Grows trees on the binned features of some rows."""

    def __init__(self, features: np.ndarray, max_bins: int, categories: dict[int, int]):
        self.categories = categories
        self.limits = [np.unique(np.quantile(x, np.arange(1, max_bins) / max_bins, method="lower")) if len(x) and i not in categories else np.zeros(0)
                       for i, x in enumerate(features.T)]
        self.width = max([2, *(len(x) + 1 for x in self.limits), *categories.values()])
        kind = np.min_scalar_type(self.width - 1)  # one byte as a rule, so that a feature's bins stay in the processor's cache
        self.bins = np.array([(x if i in categories else np.searchsorted(self.limits[i], x)).astype(kind) for i, x in enumerate(features.T)])
        self.flat = self.bins.ravel()
        own = [categories.get(i, len(x) + 1) for i, x in enumerate(self.limits)]
        self.groups = [(group, [own[i] for i in group], self._codes(group, own)) for group in _groups(own, self.width ** 2)]

    def _codes(self, group: list[int], own: list[int]) -> np.ndarray:
        """One number for each row's bins of all features in ``group``."""
        codes = np.zeros(self.bins.shape[1], np.min_scalar_type(self.width ** 2 - 1))
        for i in group:
            codes = codes * codes.dtype.type(own[i]) + self.bins[i]
        return codes

    def grow(self, rows: np.ndarray, others: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> tuple[np.ndarray, Tree]:
        """Each row's value in a new tree, and the tree, which learns from ``rows``; ``slope`` and ``curve`` are their derivatives of the loss."""
        weights = tuple(np.rint(x * UNIT) / UNIT for x in (slope, curve))
        values, node = np.zeros(self.bins.shape[1]), np.zeros(len(rows), np.int64)
        levels, steps, n_nodes, before, sums = [], [], 1, 0, None
        for level in range(depth + 1):
            totals = np.array([np.bincount(node, v, n_nodes) for v in weights])
            found = {name: np.full(n_nodes, -1 if name in ("feature", "left", "right") else 0, kind) for name, kind in _NODE.items()}
            found["value"] = totals[0] / (totals[1] + SHRINKAGE)
            levels.append(found)
            wide, split = totals[1] >= 2 * LEAST_CURVE, np.zeros(n_nodes, bool)  # others have no two halves that are curved enough
            if level < depth and wide.any():
                sums = self._sums(rows, node, weights, 1) if sums is None else self._halves(sums, wide, rows, node, weights)
                feature, cut, gain, on_left = self._best(sums, totals, wide)
                split = gain > 1e-9
            if not split.all():
                stays = split.take(node)
                values[rows[~stays]] = found["value"][node[~stays]]
                if not split.any():
                    break
                rows, node, *weights = (x[stays] for x in (rows, node, *weights))
            sums = sums[:, split[wide]]
            child, before = 2 * np.cumsum(split) - 2, before + n_nodes
            found["feature"][split], found["gain"][split] = feature[split], gain[split]
            found["left"][split], found["right"][split] = before + child[split], before + child[split] + 1
            for i in np.flatnonzero(split):
                if int(feature[i]) in self.categories:
                    found["categories"][i] = sum(1 << int(b) for b in np.flatnonzero(on_left[i]))
                else:
                    found["threshold"][i] = self.limits[feature[i]][cut[i]]
            first, halves = feature * self.bins.shape[1], child[:, None] + ~on_left
            steps.append((np.where(split, first, 0), np.where(split[:, None], before + halves, before - n_nodes + np.arange(n_nodes)[:, None])))
            node = halves.ravel().take(node * self.width + self.flat.take(first.take(node) + rows))
            n_nodes = 2 * int(split.sum())
        tree = {name: np.concatenate([x[name] for x in levels]) for name in _NODE}
        values[others] = tree["value"].take(self._ends(others, steps, len(tree["value"])))
        return values, tree

    def _ends(self, rows: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]], n_nodes: int) -> np.ndarray:
        """The leaf that each row reaches; ``steps`` has, by level, where the bins of a node's feature start and the next node for each bin."""
        ends = np.zeros(len(rows), np.int64)
        if not steps:
            return ends
        first, following = (np.concatenate(x) for x in zip(*steps, strict=True))
        last = np.arange(len(first), n_nodes)
        first, following = np.append(first, np.zeros(len(last), np.int64)), np.append(following.ravel(), np.repeat(last, self.width))
        for start in range(0, len(rows), BLOCK):
            own, node = rows[start:start + BLOCK], ends[start:start + BLOCK]
            for _ in steps:
                node[:] = following.take(node * self.width + self.flat.take(first.take(node) + own))
        return ends

    def _sums(self, rows: np.ndarray, node: np.ndarray, weights: tuple[np.ndarray, np.ndarray], n_nodes: int) -> np.ndarray:
        """Sums of both weights by node, feature and bin.

        Features with few bins are counted together, by all combinations of these, while the combinations are few beside the rows.
        """
        sums, width = np.zeros((2, n_nodes, len(self.bins), self.width)), self.width
        if 4 * n_nodes * width ** 2 <= len(rows):
            for group, own, codes in self.groups:
                size = int(np.prod(own))
                at = node * size + codes.take(rows)
                for total, weight in zip(sums, weights):
                    every = np.bincount(at, weight, n_nodes * size).reshape(n_nodes, *own)
                    for i, feature in enumerate(group):
                        total[:, feature, :own[i]] = every.sum(axis=tuple(j + 1 for j in range(len(own)) if j != i))
            return sums
        first = node * width
        for i, bins in enumerate(self.bins):
            at = first + bins.take(rows)
            for total, weight in zip(sums, weights):
                total[:, i] = np.bincount(at, weight, n_nodes * width).reshape(n_nodes, -1)
        return sums

    def _halves(self, above: np.ndarray, wide: np.ndarray, rows: np.ndarray, node: np.ndarray, weights: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Sums of the ``wide`` nodes, from those of the nodes ``above``: only the smaller half of each is counted, the other is the rest."""
        wanted = np.flatnonzero(wide.reshape(-1, 2).any(axis=1))
        small = np.bincount(node, minlength=len(wide)).reshape(-1, 2)[wanted].argmin(axis=1)
        place, each = np.full(len(wide), -1), np.arange(len(wanted))
        place[2 * wanted + small] = each
        own = place[node] >= 0
        counted = self._sums(rows[own], place[node[own]], tuple(w[own] for w in weights), len(wanted))
        halves = np.empty((2, len(wanted), 2, *above.shape[2:]))
        halves[:, each, small], halves[:, each, 1 - small] = counted, above[:, wanted] - counted
        return halves.reshape(2, -1, *above.shape[2:])[:, wide.reshape(-1, 2)[wanted].ravel()]

    def _best(self, sums: np.ndarray, totals: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What :meth:`_splits` finds for ``wide`` nodes, some at a time, with no gain for the others."""
        n = len(wide)
        found = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -np.inf), np.zeros((n, self.width), bool)
        nodes = np.flatnonzero(wide)
        for at in range(0, len(nodes), NODES):
            some = nodes[at:at + NODES]
            for all_nodes, own in zip(found, self._splits(sums[:, at:at + NODES], totals[:, some])):
                all_nodes[some] = own
        return found

    def _splits(self, sums: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best feature, last bin on the left, gain, and all bins on the left, for each node.

        Categories are put in the order of their own best values first: the best
        set of them is then a beginning of that order.
        """
        order = None
        if self.categories:
            order = np.broadcast_to(np.arange(self.width), sums.shape[1:]).copy()
            named = list(self.categories)
            order[:, named] = np.argsort(sums[0][:, named] / (sums[1][:, named] + SHRINKAGE), axis=2, kind="stable")
            sums = np.take_along_axis(sums, order[None], axis=3)
        slope, curve = np.cumsum(sums, axis=3)[..., :-1]
        all_slope, all_curve = totals[:, :, None, None]
        gain = slope ** 2 / (curve + SHRINKAGE) + (all_slope - slope) ** 2 / (all_curve - curve + SHRINKAGE)
        gain[(curve < LEAST_CURVE) | (all_curve - curve < LEAST_CURVE)] = -np.inf
        best = gain.reshape(len(gain), -1).argmax(axis=1)
        nodes, feature, cut = np.arange(len(gain)), best // (self.width - 1), best % (self.width - 1)
        left = np.arange(self.width) <= cut[:, None]
        if order is not None:
            in_order, left = left, np.zeros_like(left)
            np.put_along_axis(left, order[nodes, feature], in_order, axis=1)
        return feature, cut, gain[nodes, feature, cut] - totals[0] ** 2 / (totals[1] + SHRINKAGE), left


def _turns(held: np.ndarray, most: int | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Shares of at most ``most`` rows that are not ``held``, mixed and of equal size, each with all the other rows."""
    taught = np.flatnonzero(~held)
    count = max(1, -(-len(taught) // most)) if most else 1
    turn = np.full(len(held), -1)
    turn[taught] = np.random.default_rng(0).permutation(len(taught)) % count
    return [(np.flatnonzero(turn == i), np.flatnonzero(turn != i)) for i in range(count)]


def grown_trees(features: np.ndarray, labels: np.ndarray, held: np.ndarray, plan: Boosting, categories: dict[int, int],
                most: int | None = None) -> Iterator[tuple[float, Tree]]:
    """Each round's mean log loss on the rows that are ``held`` out, and its tree, fitted to the others.

    If the others are more than ``most``, the rounds take turns at shares of them.
    """
    grower, turns = _Grower(features, plan.max_bins, categories), _turns(held, most)
    margins, weights, outputs, losses = np.full(len(labels), plan.start), [], [], []
    for number in range(plan.rounds):
        dropped = plan.dropped[number] if plan.dropped else ()
        fitted = margins - sum(weights[i] * outputs[i] for i in dropped)
        rows, others = turns[number % len(turns)]
        p = 1 / (1 + np.exp(-fitted[rows]))
        values, tree = grower.grow(rows, others, labels[rows] - p, np.maximum(p * (1 - p), 1e-6), plan.depth)
        if plan.dropped:
            weights = reweighed(weights, dropped, plan.rate)
            outputs.append(values)
            margins = fitted + sum(weights[i] * outputs[i] for i in (*dropped, number))
        else:
            margins += plan.rate * values
        losses.append(float(np.logaddexp(0, np.where(labels[held] == 1, -margins[held], margins[held])).mean()) if held.any() else 0.0)
        yield losses[-1], tree
        if plan.patience and best_round(losses, plan.patience)[1]:
            return


def boost(rows: DataFrame, plans: list[Boosting], features: list[str], categories: dict[int, int] | None = None,
          most: int | None = TRAINING_ROWS) -> list[list[tuple[float, Tree]]]:
    """The rounds of every fit: ``rows`` has ``id_str``, ``label``, the features, ``fit`` (a plan's number) and ``held`` (for validation).

    ``categories`` gives the number of values, 64 at most, of features (by
    place) whose values 0, 1, ... have no order.  A fit learns from every row:
    each tree from all of them if ``most`` is None, else from shares of that size in
    turn.  Only trees reach the driver.
    """
    named = categories or {}

    def train(key: tuple, table: pa.Table) -> pa.Table:
        table, fit = table.sort_by("id_str"), key[0].as_py()
        x = np.array([np.nan_to_num(c.to_numpy()) for c in table.select([f"x{i}" for i in range(len(features))]).columns]).T
        found = list(grown_trees(x, table.column("label").to_numpy(), table.column("held").to_numpy(), plans[fit], named, most))
        return tree_table(fit, range(len(found)), found)

    return collected(_grown(rows, train, features, len(plans)), len(plans))


def tree_table(fit: int, numbers: range, found: list[tuple[float, Tree]]) -> pa.Table:
    columns = {"fit": pa.array([fit] * len(found), pa.int32()), "number": pa.array(numbers, pa.int32()), "loss": pa.array([x for x, _ in found], pa.float64())}
    return pa.table(columns | {name: pa.array([tree[name] for _, tree in found], pa.list_(pa.from_numpy_dtype(kind))) for name, kind in _NODE.items()})


def _chosen(rows: DataFrame) -> DataFrame:
    """At most about ``TRAINING_ROWS`` rows of each fit: the largest hashes are left out, if there are too many."""
    share = F.lit(1.0)
    for fit, size in rows.groupBy("fit").count().collect():
        share = F.when(F.col("fit") == fit, F.lit(min(1.0, TRAINING_ROWS / size))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("id_str"), F.lit(1 << 30)) < share * (1 << 30))


def _grown(rows: DataFrame, train: Callable[[tuple, pa.Table], pa.Table], features: list[str], fits: int) -> DataFrame:
    """Losses and trees of each fit, from one call of ``train`` for each."""
    values = rows.select("fit", "id_str", F.col("label").cast("double").alias("label"), "held", *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    return values.repartitionByRange(max(1, fits), "fit").groupBy("fit").applyInArrow(train, _TREES_DDL)


def collected(found: DataFrame, fits: int) -> list[list[tuple[float, Tree]]]:
    """The rounds of each fit, on the driver."""
    table = found.toArrow().sort_by([("fit", "ascending"), ("number", "ascending")]).combine_chunks()
    columns = {name: table.column(name) for name in _NODE}
    rounds: list[list[tuple[float, Tree]]] = [[] for _ in range(fits)]
    for i, (fit, loss) in enumerate(zip(table.column("fit").to_pylist(), table.column("loss").to_pylist(), strict=True)):
        rounds[fit].append((loss, {name: columns[name][i].values.to_numpy() for name in _NODE}))
    return rounds


def _varied(values: np.ndarray, n: int, rows: np.ndarray, node: np.ndarray, keys: np.ndarray, drawn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``drawn`` features of each node, in the order of its ``keys``, that differ among its rows, and their least and greatest values.

    ``values`` has the ``n`` values of each feature in turn; ``rows`` stand in the order of their ``node``.
    """
    tried, filled, asked = np.zeros((len(keys), drawn), np.int64), np.zeros(len(keys), np.int64), np.arange(len(keys))
    low, high = np.zeros(tried.shape), np.zeros(tried.shape)
    for feature in np.argsort(keys, axis=1).T:
        starts = np.searchsorted(node, np.arange(len(asked)))
        own = values[feature[asked][node] * n + rows]
        least, most = np.minimum.reduceat(own, starts), np.maximum.reduceat(own, starts)
        differ = most > least
        nodes = asked[differ]
        at = nodes, filled[nodes]
        tried[at], low[at], high[at] = feature[nodes], least[differ], most[differ]
        filled[nodes] += 1
        wants = filled[asked] < drawn
        if not wants.any():
            break
        if not wants.all():
            stays = wants[node]
            rows, node, asked = rows[stays], (np.cumsum(wants) - 1)[node[stays]], asked[wants]
    return tried, low, high


def random_tree(x: np.ndarray, labels: np.ndarray, depth: int, random: np.random.Generator) -> Tree:
    """An extremely randomised tree: each node draws features, and one split point within the range of each.

    The draw with the purest halves is taken (Geurts, Ernst and Wehenkel,
    2006).  Features that are constant in a node are not drawn.  ``value`` is a
    node's share of label 1, and ``gain`` its rows.
    """
    drawn, values = max(1, int(np.sqrt(x.shape[1]))), x.T.ravel()
    rows, node, n_nodes, before, levels = np.arange(len(x)), np.zeros(len(x), np.int64), 1, 0, []
    for level in range(depth + 1):
        order = np.argsort(node, kind="stable")
        rows, node = rows[order], node[order]
        size, ones = np.bincount(node, minlength=n_nodes), np.bincount(node, labels[rows], n_nodes)
        found = {name: np.full(n_nodes, -1 if name in ("feature", "left", "right") else 0, kind) for name, kind in _NODE.items()}
        found["value"], found["gain"] = ones / size, size.astype(float)
        levels.append(found)
        mixed = (ones > 0) & (ones < size) & (level < depth)
        if not mixed.any():
            break
        stays = mixed[node]
        rows, node, size, ones = rows[stays], (np.cumsum(mixed) - 1)[node[stays]], size[mixed], ones[mixed]
        starts = np.searchsorted(node, np.arange(len(size)))
        tried, low, high = _varied(values, len(x), rows, node, random.random((n_nodes, x.shape[1]))[mixed], drawn)
        split = (high > low).any(axis=1)
        if not split.any():
            break
        points = low + (high - low) * random.random((n_nodes, drawn))[mixed]
        points = np.where(points < high, points, low)  # both halves keep a row
        on_left = values[tried[node] * len(x) + rows[:, None]] <= points[node]
        left, left_ones = np.add.reduceat(on_left.astype(float), starts), np.add.reduceat(on_left * labels[rows][:, None], starts)
        right, right_ones = size[:, None] - left, ones[:, None] - left_ones
        impure = left_ones * (1 - left_ones / np.maximum(left, 1)) + right_ones * (1 - right_ones / np.maximum(right, 1))
        best = np.where(high > low, impure, np.inf).argmin(axis=1)
        nodes, parents = np.arange(len(size)), np.flatnonzero(mixed)[split]
        child, before = 2 * np.cumsum(split) - 2, before + n_nodes
        found["feature"][parents], found["threshold"][parents] = tried[nodes, best][split], points[nodes, best][split]
        found["left"][parents], found["right"][parents] = before + child[split], before + child[split] + 1
        stays = split[node]
        went_left = on_left[np.arange(len(node)), best[node]]
        rows, node, n_nodes = rows[stays], (child[node] + ~went_left)[stays], 2 * int(split.sum())
    return {name: np.concatenate([v[name] for v in levels]) for name in _NODE}


def random_trees(rows: DataFrame, trees: int, depth: int, seed: int, features: list[str], groups: int = 8) -> DataFrame:
    """Extremely randomised trees that each see all ``rows``; ``groups`` tasks share the trees out."""

    def train(key: tuple, table: pa.Table) -> pa.Table:
        table, fit = table.sort_by("id_str"), key[0].as_py()
        x = np.array([np.nan_to_num(c.to_numpy()) for c in table.select([f"x{i}" for i in range(len(features))]).columns]).T
        labels, numbers = table.column("label").to_numpy(), range(fit, trees, groups)
        return tree_table(fit, numbers, [(0.0, random_tree(x, labels, depth, np.random.default_rng([seed, i]))) for i in numbers])

    every = rows.withColumn("fit", F.explode(F.sequence(F.lit(0), F.lit(min(groups, trees) - 1)))).withColumn("held", F.lit(False))
    return _grown(every, train, features, min(groups, trees))


def random_forest(rows: DataFrame, trees: int, depth: int, seed: int, features: list[str], groups: int = 8) -> list[Tree]:
    """The trees of :func:`random_trees` on the driver, for forests that are small: they learn from at most ``TRAINING_ROWS`` rows."""
    few = _chosen(rows.withColumn("fit", F.lit(0))).drop("fit")
    return [tree for found in collected(random_trees(few, trees, depth, seed, features, groups), groups) for _, tree in found]


class TreeSum:
    """Trees as arrays of equal size, for scoring many rows with many trees at once; all features are numbers."""

    def __init__(self, trees: list[Tree], rate: float):
        size = max((len(t["value"]) for t in trees), default=1)
        self.rate, self.depth = rate, 0
        self.feature, self.left, self.right = (np.zeros((len(trees), size), np.int32) for _ in range(3))
        self.threshold, self.value = np.zeros((len(trees), size)), np.zeros((len(trees), size))
        for i, tree in enumerate(trees):
            n, leaf, own = len(tree["value"]), tree["feature"] < 0, np.arange(len(tree["value"]))
            self.feature[i, :n], self.threshold[i, :n], self.value[i, :n] = np.maximum(tree["feature"], 0), tree["threshold"], tree["value"]
            self.left[i, :n], self.right[i, :n] = np.where(leaf, own, tree["left"]), np.where(leaf, own, tree["right"])
            level, deep = own[:1], 0
            while len(level := level[~leaf[level]]):
                level, deep = np.append(tree["left"][level], tree["right"][level]), deep + 1
            self.depth = max(self.depth, deep)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The sum of all trees' values for each row of ``x``."""
        total, step = np.zeros(len(x)), max(1, PAIRS // max(1, len(self.value)))
        trees = np.arange(len(self.value))
        for at in range(0, len(x), step):
            rows = np.arange(at, min(at + step, len(x)))[:, None]
            node = np.zeros((len(rows), len(trees)), np.int32)
            for _ in range(self.depth):
                goes_left = x[rows, self.feature[trees, node]] <= self.threshold[trees, node]
                node = np.where(goes_left, self.left[trees, node], self.right[trees, node])
            total[at:at + step] = self.rate * self.value[trees, node].sum(axis=1)
        return total


def margin(df: DataFrame, trees: list[Tree], rate: float, features: list[str]) -> Column:
    """A column of boosted margins; the probability is above a half where it is positive."""
    shared = df.sparkSession.sparkContext.broadcast(TreeSum(trees, rate))

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(shared.value.margins(np.nan_to_num(np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns]))))

    return score(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])
