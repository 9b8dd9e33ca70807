"""Trees grown in tasks: splits on sets of categories, split points drawn at random, folds that stay apart."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.models import boosting, growing
from botsift.models.common import score
from botsift.session import join_path, work_dir


def test_a_split_parts_a_set_of_categories(spark):
    """Categories 1 and 3 are bots; no threshold can part them from 0, 2 and 4, but one set can."""
    rows = [(f"{i:04d}", int(i % 5 in (1, 3) and i % 5 != 4), "train", float(i % 7), i % 5) for i in range(500)]
    train = spark.createDataFrame(rows, "id_str string, label int, split string, noise double, part int")
    settings = boosting.BoostingSettings(rate=0.5, depth=1, max_rounds=10)
    model = boosting.train_boosted(train.where("part != 4"), settings, ["noise", "part"], {"part": 5}).model
    split = model.pipeline.stages[-1].trees[0]._java_obj.rootNode().split()
    assert sorted(split.leftCategories()) in ([1.0, 3.0], [0.0, 2.0], [0.0, 2.0, 4.0])
    path = join_path(work_dir(spark, "test"), "model")
    model.save(path)
    for fitted in (model, boosting.load_boosted(path)):  # part 4 was never seen, and is scored too
        found = score(fitted, train)
        assert found.where("prediction != label").join(train.where("part != 4"), "id_str").count() == 0
        assert found.count() == 500


def test_split_points_are_drawn_not_optimised():
    x = np.column_stack([np.arange(200.0), np.zeros(200)])
    labels = (x[:, 0] >= 100).astype(float)
    points = {growing.random_tree(x, labels, 20, np.random.default_rng(i))["threshold"][0] for i in range(30)}
    assert len(points) == 30 and max(points) > 130 and min(points) < 70
    tree = growing.random_tree(x, labels, 20, np.random.default_rng(1))
    assert (tree["feature"] != 1).all()  # a constant feature is never drawn
    leaves = tree["feature"] < 0
    assert set(tree["value"][leaves]) == {0.0, 1.0} and tree["gain"][leaves].sum() == 200


def test_margins_equal_the_native_model(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3)).round(1)
    held = np.zeros(200, bool)
    labels = (x[:, 0] * x[:, 1] > 0).astype(float)
    trees = [t for _, t in growing.grown_trees(x, labels, held, growing.Boosting(0.3, 4, 15), {})]
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "i int, a double, b double, c double")
    native = boosting.native_ensemble([boosting.native_tree(t, 3, {}) for t in trees], 0.3)
    scored = native.transform(boosting.assembler(["a", "b", "c"]).transform(rows)).withColumn("margin", growing.margin(rows, trees, 0.3, ["a", "b", "c"]))
    for row in scored.collect():
        assert row["probability"][1] == pytest.approx(1 / (1 + np.exp(-row["margin"])))
    assert ((growing.TreeSum(trees, 0.3).margins(x) > 0) == labels).mean() > 0.9


def test_rows_beyond_the_bound_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(growing, "TRAINING_ROWS", 100)
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id_str"), (F.col("id") % 2).alias("label"), F.rand(1).alias("x"))
    trees = growing.random_forest(rows, 4, 2, 1, ["x"])
    assert len({t["gain"][0] for t in trees}) == 1 and 50 < trees[0]["gain"][0] < 160


def test_the_rest_of_a_node_equals_what_counting_gives():
    """Only the smaller half of a node is counted, in pairs of features while its rows are many."""
    rng = np.random.default_rng(1)
    n, grower = 9000, growing._Grower(rng.normal(size=(9000, 5)), 8, {})
    weights = tuple(np.rint(rng.random(n) * growing.UNIT) / growing.UNIT for _ in range(2))
    parent = rng.integers(0, 2, n)
    node = 2 * parent + (rng.random(n) < 0.2)
    above = grower._sums(np.arange(n), parent, weights, 2)
    wide = np.array([True, False, True, True])
    halves = grower._halves(above, wide, np.arange(n), node, weights)
    plain = np.array([[[np.bincount(bins[node == i], w[node == i], grower.width) for bins in grower.bins] for i in np.flatnonzero(wide)] for w in weights])
    assert np.array_equal(halves, plain)


def test_a_fixed_number_of_rounds_learns_from_every_row(spark, monkeypatch):
    rows = spark.range(400).selectExpr("cast(id as string) id_str", "cast(id % 4 = 0 as int) label", "cast(id % 4 as double) part")
    monkeypatch.setattr(growing, "TRAINING_ROWS", 1)
    model = boosting.train_rounds(rows, growing.Boosting(1.0, 1, 1), ["part"])
    leaves = model.stages[-1].trees[0]._java_obj.rootNode()
    assert leaves.leftChild().prediction() == pytest.approx(50 / 26) and leaves.rightChild().prediction() == pytest.approx(-150 / 76)


def test_trees_take_turns_until_every_row_was_learned_from(monkeypatch):
    rng, seen, grow = np.random.default_rng(2), [], growing._Grower.grow
    monkeypatch.setattr(growing._Grower, "grow", lambda self, rows, *rest: (seen.append(rows), grow(self, rows, *rest))[1])
    x, held = rng.normal(size=(1000, 2)), np.arange(1000) % 5 == 0
    labels = (x[:, 0] > 0).astype(float)
    found = list(growing.grown_trees(x, labels, held, growing.Boosting(0.5, 3, 8), {}, most=200))
    assert [len(rows) for rows in seen] == [200] * 8
    assert np.array_equal(np.sort(np.concatenate(seen[:4])), np.flatnonzero(~held))
    margins = growing.TreeSum([tree for _, tree in found], 0.5).margins(x)
    assert found[-1][0] == pytest.approx(np.logaddexp(0, np.where(labels == 1, -margins, margins))[held].mean())


def test_a_stored_ensemble_equals_one_built_node_by_node(spark):
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.normal(size=400).round(1), rng.integers(0, 4, 400)])
    labels = ((x[:, 0] > 0) ^ (x[:, 1] == 2)).astype(float)
    trees = [t for _, t in growing.grown_trees(x, labels, np.zeros(400, bool), growing.Boosting(0.3, 3, 4), {1: 4})]
    built = boosting.native_ensemble([boosting.native_tree(t, 2, {1: 4}) for t in trees], 0.3)
    stored = boosting.stored_ensemble(trees, 0.3, 2, {1: 4})
    assert stored.toDebugString.splitlines()[1:] == built.toDebugString.splitlines()[1:] and stored.treeWeights == built.treeWeights
    assert stored.featureImportances.toArray() == pytest.approx(built.featureImportances.toArray())
