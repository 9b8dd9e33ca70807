"""Learners: linear models against numpy solutions, trees against the majority class,
and identical predictions after saving and loading."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.models import boosting
from botsift.models.common import check_features, load, save, score
from botsift.operators import dataset as ds
from botsift.session import join_path, work_dir

FEATURES = ["f0", "f1", "f2"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = rng.normal(size=(n, 3))
    logit = 1.5 * x[:, 0] - 1.0 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"{i:04d}", int(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id_str string, label int, f0 double, f1 double, f2 double")
    return ds.stratified_split(df, test_size=0.25, seed=3, buckets=4).cache()


def numpy_logistic(x, y, c=1.0, iters=50):
    """Newton's method for sum of log loss + ||w||^2 / (2C) with a free intercept."""
    xa = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(xa.shape[1])
    reg = np.eye(xa.shape[1]) / c
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + reg @ w
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def accuracy(scores):
    row = scores.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")),
                     F.avg(F.col("label").cast("double"))).first()
    return row[0], max(row[1], 1 - row[1])


def test_boosted_early_stopping_beats_majority(spark, planted):
    s = boosting.BoostingSettings(rate=0.1, depth=3, max_rounds=80, patience=5)
    fit = boosting.train_boosted(planted.filter(F.col("split") == "train"), s, FEATURES)
    assert 1 <= fit.rounds <= 80
    assert fit.rounds == boosting.best_round(fit.curve, 5)[0]
    acc, majority = accuracy(score(fit.model, planted.filter(F.col("split") == "test")))
    assert acc > majority


def test_label_and_key_are_never_features():
    with pytest.raises(ValueError):
        check_features(["f0", "label"])
    with pytest.raises(ValueError):
        check_features(["id_str"])


def test_pipeline_report_beats_majority(spark):
    from botsift.plans.pipeline import BotDetectionRun, weighted_f1
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    run = BotDetectionRun(spark, folder, work_dir(spark, "pipeline-test"),
                          booster=boosting.BoostingSettings(rate=0.1, depth=4, max_rounds=60, patience=10))
    report = run.report()
    scores = run.test_scores()
    _, majority = accuracy(scores)
    acc = report.filter(F.col("class") == "accuracy").first()["f1"]
    assert acc > majority
    assert weighted_f1(report) > 0
    support = {r["class"]: r["support"] for r in report.collect()}
    mi = run.model_input()
    assert support["accuracy"] == mi.filter(F.col("split") == "test").count()
    # Restart: every stage is reused, nothing is rewritten.
    again = BotDetectionRun(spark, folder, run.out, booster=run.booster)
    again.report()
    assert again.written == [] and "report" in again.reused


def test_patience_ends_at_the_first_long_enough_pause():
    assert boosting.best_round([5, 4, 4, 4, 1], 2) == (2, True)
    assert boosting.best_round([5, 4, 4, 3], 2) == (4, False)


def test_every_tree_counts_at_the_learning_rate(spark, planted):
    """The native ensemble scores, also after reloading, as the sum of its trees at the rate."""
    train, test = planted.filter(F.col("split") == "train"), planted.filter(F.col("split") == "test")
    model = boosting.train_boosted(train, boosting.BoostingSettings(rate=0.05, depth=3, max_rounds=12), FEATURES).model
    vec, trees = model.pipeline.stages
    rows, total = vec.transform(test), F.lit(0.0)
    for i, tree in enumerate(trees.trees):
        rows = tree.copy().setPredictionCol(f"t{i}").transform(rows)
        total = total + 0.05 * F.col(f"t{i}")
    expected = {r[0]: r[1] for r in rows.select("id_str", 1 / (1 + F.exp(-total))).collect()}
    path = join_path(work_dir(spark, "boosted-test"), "model")
    model.save(path)
    for scored in (model, boosting.load_boosted(path)):
        got = {r["id_str"]: r["probability"] for r in score(scored, test).collect()}
        assert got == pytest.approx(expected, abs=1e-12)
    assert len(model.feature_importances()) == len(FEATURES)
    assert model.feature_importances().sum() == pytest.approx(1)


def test_dropout_trees_find_bots_at_default_settings(spark, planted):
    train, test = planted.filter(F.col("split") == "train"), planted.filter(F.col("split") == "test")
    acc, majority = accuracy(score(boosting.train_dart(train, features=FEATURES), test))
    assert acc > majority


@pytest.fixture(scope="module")
def planted_input(spark, planted):
    """The planted rows with every feature of the model input; those without a signal are constant."""
    from botsift.schemas import MODEL_FEATURES
    names = dict(zip(MODEL_FEATURES, FEATURES))
    return planted.select("id_str", "label", "split", *[
        (F.col(names[c]) if c in names else F.lit(0.0)).alias(c) for c in MODEL_FEATURES]).cache()
