"""Boosted trees: log-loss boosting with patience-based early stopping, and DART.

Each round adds a tree fitted to the Newton step of the log loss, at the learning
rate (:mod:`botsift.models.growing`).  The kept trees become Spark ML's own
models, which score, save and load like any other.

DART (dropout boosting, Rashmi and Gilad-Bachrach, 2015) takes the same steps
for the ensemble with some trees left out.
"""

from __future__ import annotations

import json
import math
import random
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.models.common import KEY, LABEL, assembler
from botsift.models.growing import Boosting, Tree, best_round, boost, collected, margin, reweighed, tree_table
from botsift.operators.dataset import stratified_split
from botsift.schemas import MODEL_FEATURES
from botsift.session import join_path, work_dir
from botsift.sources.tables import write_table


@dataclass
class BoostingSettings:
    """Log-loss boosting with early stopping (defaults: the project's main model)."""
    rate: float = 0.02
    depth: int = 6
    max_rounds: int = 2500
    patience: int = 30
    seed: int = 1
    valid_share: float = 0.2
    max_bins: int = 32


# Named presets: the main model and the faster small-tree variant (at most 16 leaves).
MAIN_BOOSTER = BoostingSettings()
SMALL_BOOSTER = BoostingSettings(rate=0.1, depth=4, max_rounds=2000)


def _with_probability(df: DataFrame, margin: Column) -> DataFrame:
    """Add Spark ML's ``probability`` vector [1 - p, p] with p = sigmoid(margin)."""
    p = sigmoid(margin)
    return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def native_tree(tree: Tree, n_features: int, categories: dict[int, int]) -> DecisionTreeRegressionModel:
    """Spark's own model of a tree; ``categories`` gives the number of values of features without order."""
    context = SparkSession.active().sparkContext
    gateway, jvm = context._gateway, context._jvm
    kinds = jvm.org.apache.spark.ml.tree
    counts = gateway.new_array(jvm.double, 3)
    counts[0] = 1.0  # gains are sums already, so every node counts once
    counts = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(counts, 1)
    built: dict[int, object] = {}
    for i in reversed(range(len(tree["value"]))):  # children come after their parents
        feature, value = int(tree["feature"][i]), float(tree["value"][i])
        if feature < 0:
            built[i] = kinds.LeafNode(value, 0.0, counts)
            continue
        if feature in categories:
            left = [c for c in range(categories[feature]) if int(tree["categories"][i]) >> c & 1]
            values = gateway.new_array(jvm.double, len(left))
            for place, category in enumerate(left):
                values[place] = float(category)
            split = kinds.CategoricalSplit(feature, values, categories[feature])
        else:
            split = kinds.ContinuousSplit(feature, float(tree["threshold"][i]))
        children = (built.pop(int(tree[side][i])) for side in ("left", "right"))
        built[i] = kinds.InternalNode(value, 0.0, float(tree["gain"][i]), *children, split, counts)
    build = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    return DecisionTreeRegressionModel(build(f"tree_{random.getrandbits(48):012x}", built[0], n_features))


def native_ensemble(trees: list[DecisionTreeRegressionModel], rate: float) -> GBTClassificationModel:
    """Spark's own model of trees that each count ``rate``; its link doubles the margin, so weights are halved."""
    context = SparkSession.active().sparkContext
    gateway, jvm = context._gateway, context._jvm
    parts = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(jvm.double, len(trees))
    for i, tree in enumerate(trees):
        parts[i], weights[i] = tree._java_obj, rate / 2
    build = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    return GBTClassificationModel(build(f"boosted_{random.getrandbits(48):012x}", parts, weights, trees[0].numFeatures, 2))


def stored_ensemble(trees: list[Tree], rate: float, n_features: int, categories: dict[int, int]) -> GBTClassificationModel:
    """What :func:`native_ensemble` gives for :func:`native_tree` of all ``trees``, in a few jobs however many nodes they have.

    Asking the JVM for every node takes minutes for thousands of trees.  A model of
    as many single leaves is saved instead, gets the nodes as its table, and is loaded.
    """
    spark, path = SparkSession.active(), join_path(work_dir(SparkSession.active(), "ensemble"), "model")
    leaf = native_tree({name: x[-1:] for name, x in trees[0].items()}, n_features, {})
    native_ensemble([leaf] * len(trees), rate).write().save(path)
    write_table(_node_table(spark, trees, categories), join_path(path, "data"))
    return GBTClassificationModel.load(path)


def _node_table(spark: SparkSession, trees: list[Tree], categories: dict[int, int]) -> DataFrame:
    """The nodes of ``trees`` as Spark ML stores them."""
    sizes = [len(tree["value"]) for tree in trees]
    columns = {name: np.concatenate([tree[name] for tree in trees]) for name in trees[0]}
    columns |= {"tree": np.repeat(np.arange(len(trees), dtype=np.int32), sizes), "id": np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])}
    nodes = spark.createDataFrame(pa.table(columns))
    count = F.lit(-1)
    for feature, n in categories.items():
        count = F.when(F.col("feature") == feature, n).otherwise(count)
    on_left = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftright", F.col("categories"), i).bitwiseAND(1) == 1).cast("array<double>")
    points = F.when(F.col("feature") < 0, F.array().cast("array<double>")).when(count > 0, on_left).otherwise(F.array("threshold"))
    split = F.struct(F.col("feature").alias("featureIndex"), points.alias("leftCategoriesOrThreshold"), count.alias("numCategories"))
    gain = F.when(F.col("feature") < 0, -1.0).otherwise(F.col("gain"))
    # Gains are sums already, so every node counts once.
    return nodes.select(F.col("tree").alias("treeID"), F.struct(
        "id", F.col("value").alias("prediction"), F.lit(0.0).alias("impurity"), F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0)).alias("impurityStats"), F.lit(1).cast("long").alias("rawCount"),
        gain.alias("gain"), F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split")).alias("nodeData"))


class BoostedTrees:
    """A fitted pipeline (vector assembler and tree ensemble) with its stopping round and validation losses."""

    def __init__(self, pipeline: PipelineModel, rounds: int, curve: list[float] | None = None):
        self.pipeline, self.rounds, self.curve = pipeline, rounds, list(curve or [])

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)

    def feature_importances(self) -> np.ndarray:
        """Each feature's share of the split gain over all trees."""
        return self.pipeline.stages[-1].featureImportances.toArray()

    def save(self, path: str) -> None:
        """Save the pipeline and, beside it, the stopping round and validation curve."""
        self.pipeline.write().overwrite().save(join_path(path, "model"))
        spark = SparkSession.active()
        info = json.dumps({"rounds": self.rounds, "curve": self.curve})
        spark.createDataFrame([(info,)], "stopping string").coalesce(1).write.mode("overwrite") \
            .json(join_path(path, "stopping"))

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        spark = SparkSession.active()
        info = json.loads(spark.read.json(join_path(path, "stopping")).first()["stopping"])
        return cls(PipelineModel.load(join_path(path, "model")), info["rounds"], info["curve"])


@dataclass
class BoostedFit:
    model: BoostedTrees
    rounds: int
    curve: list[float] = field(default_factory=list)


def train_boosted(train: DataFrame, settings: BoostingSettings = MAIN_BOOSTER,
                  features: list[str] = MODEL_FEATURES, categories: dict[str, int] | None = None) -> BoostedFit:
    """Fit on ``train`` rows, stopping on a stratified validation share of them.

    ``categories`` gives the number of values of features whose values 0, 1, ... have no order.
    """
    s = settings
    carved = stratified_split(train.select(KEY, LABEL, *features), KEY, LABEL, s.valid_share, s.seed)
    named = {features.index(c): n for c, n in (categories or {}).items()}
    plan = Boosting(s.rate, s.depth, s.max_rounds, s.patience, s.max_bins)
    rows = carved.withColumn("fit", F.lit(0)).withColumn("held", F.col("split") == "test")
    rounds = boost(rows, [plan], features, named)[0]
    curve = [loss for loss, _ in rounds]
    best, _ = best_round(curve, s.patience)
    trees = stored_ensemble([tree for _, tree in rounds[:best]], s.rate, len(features), named)
    model = PipelineModel(stages=[assembler(features), trees])
    return BoostedFit(BoostedTrees(model, best, curve), best, curve)


def train_rounds(train: DataFrame, plan: Boosting, features: list[str] = MODEL_FEATURES) -> PipelineModel:
    """Fit a fixed number of rounds on every row of ``train``."""
    rows = train.select(KEY, LABEL, *features).withColumn("fit", F.lit(0)).withColumn("held", F.lit(False))
    trees = [tree for _, tree in boost(rows, [plan], features, most=None)[0]]
    return PipelineModel(stages=[assembler(features), stored_ensemble(trees, plan.rate, len(features), {})])


def save_boosted(fit: BoostedFit, path: str) -> None:
    fit.model.save(path)


def load_boosted(path: str) -> BoostedTrees:
    return BoostedTrees.load(path)


# ---- DART -------------------------------------------------------------------------------

@dataclass
class DartSettings:
    rounds: int = 50
    depth: int = 20
    rate: float = 0.02
    drop_rate: float = 0.1
    skip_drop: float = 0.5
    seed: int = 1
    max_bins: int = 32


class DartModel:
    """Trees and weights of a DART ensemble; probability = sigmoid(base + sum of weighted outputs).

    Its deep trees have as many nodes as rows, so they stay arrays and are saved as one table.
    """

    def __init__(self, trees: list[Tree], weights: list[float], features: list[str], base: float):
        self.trees, self.weights, self.features, self.base = trees, weights, features, base

    def transform(self, df: DataFrame) -> DataFrame:
        weighted = [tree | {"value": w * tree["value"]} for tree, w in zip(self.trees, self.weights, strict=True)]
        return _with_probability(df, self.base + margin(df, weighted, 1.0, self.features))

    def feature_importances(self) -> np.ndarray:
        total = np.zeros(len(self.features))
        for tree, weight in zip(self.trees, self.weights, strict=True):
            inner = tree["feature"] >= 0
            gains = np.bincount(tree["feature"][inner], tree["gain"][inner], len(total))
            total += weight * gains / (gains.sum() or 1)
        return total / (total.sum() or 1)

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        write_table(spark.createDataFrame(tree_table(0, range(len(self.trees)), [(0.0, tree) for tree in self.trees])), join_path(path, "trees"))
        meta = json.dumps({"weights": self.weights, "features": self.features, "base": self.base})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite") \
            .json(join_path(path, "ensemble"))

    @classmethod
    def load(cls, path: str) -> DartModel:
        spark = SparkSession.active()
        meta = json.loads(spark.read.json(join_path(path, "ensemble")).first()["meta"])
        trees = [tree for _, tree in collected(spark.read.parquet(join_path(path, "trees")), 1)[0]]
        return cls(trees, meta["weights"], meta["features"], meta["base"])


def train_dart(train: DataFrame, settings: DartSettings = DartSettings(),
               features: list[str] = MODEL_FEATURES) -> DartModel:
    """Boosting with tree dropout.

    Each round: with probability ``skip_drop`` no tree is dropped, otherwise
    every earlier tree is dropped with probability ``drop_rate``; a regression
    tree is fitted to the Newton step of the ensemble without the dropped
    trees, ``(y - p) / h`` with weight ``h = p (1 - p)``; with k dropped trees the new tree gets weight
    ``rate / (k + rate)`` and the dropped ones are scaled by ``k / (k + rate)``
    (plain shrinkage ``rate`` when none is dropped).
    """
    s = settings
    rng = random.Random(s.seed)
    prior = train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0] or 0.5
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    base = math.log(prior / (1 - prior))
    dropped: list[tuple[int, ...]] = []
    weights: list[float] = []
    for r in range(s.rounds):
        skips = r == 0 or rng.random() < s.skip_drop
        dropped.append(() if skips else tuple(i for i in range(r) if rng.random() < s.drop_rate))
        weights = reweighed(weights, dropped[-1], s.rate)
    plan = Boosting(s.rate, s.depth, s.rounds, max_bins=s.max_bins, start=base, dropped=tuple(dropped))
    rows = train.select(KEY, LABEL, *features).withColumn("fit", F.lit(0)).withColumn("held", F.lit(False))
    trees = [tree for _, tree in boost(rows, [plan], features)[0]]
    return DartModel(trees, weights, list(features), base)
