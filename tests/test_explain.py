"""Shapley values against the average over all orders of features."""

import itertools
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from botsift.models import explain
from botsift.models.common import assembler, bot_probability

FEATURES = ["p", "q", "r", "unused"]


@pytest.fixture(scope="module")
def fitted(spark):
    draw = random.Random(3)
    rows = [(str(i), *(float(draw.randrange(6)) for _ in range(3)), 1.0) for i in range(90)]
    table = spark.createDataFrame([(*r, float(r[1] * r[2] > 6 or r[3] == 2)) for r in rows], "id_str string, p double, q double, r double, unused double, y double")
    vec = assembler(FEATURES)
    return table, vec, GBTClassifier(labelCol="y", maxIter=4, maxDepth=4, stepSize=0.3, seed=1).fit(vec.transform(table))


def _log_odds(fitted, rows):
    table, vec, model = fitted
    frame = table.sparkSession.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], "i int, p double, q double, r double, unused double")
    p = bot_probability()
    found = model.transform(vec.transform(frame)).select("i", F.log(p / (1 - p)).alias("s")).collect()
    return np.array([s for _, s in sorted(found)])


def test_contributions_equal_the_mean_over_all_orders(spark, fitted):
    table, _, model = fitted
    background, rows = table.where("int(id_str) < 30"), table.where("int(id_str) >= 86")
    found = {(r["id_str"], r["feature"]): r["contribution"] for r in explain.contributions(rows, background, model, FEATURES).collect()}
    assert len(found) == 16
    others = np.array([r[1:5] for r in background.collect()])
    sets = [s for n in range(5) for s in itertools.combinations(range(4), n)]
    for row in rows.collect():
        mixed = np.repeat(others[None], len(sets), 0)
        for i, s in enumerate(sets):
            mixed[i][:, list(s)] = np.array(row[1:5])[list(s)]
        worth = dict(zip(sets, _log_odds(fitted, mixed.reshape(-1, 4)).reshape(len(sets), -1).mean(1), strict=True))
        orders = list(itertools.permutations(range(4)))
        for i, name in enumerate(FEATURES):
            gains = [worth[tuple(sorted(o[:o.index(i) + 1]))] - worth[tuple(sorted(o[:o.index(i)]))] for o in orders]
            assert found[row["id_str"], name] == pytest.approx(np.mean(gains), abs=1e-9)
        assert found[row["id_str"], "unused"] == 0


def test_leaves_give_the_model_score(fitted):
    table, _, model = fitted
    rows = np.array([r[1:5] for r in table.collect()])
    total = sum(((t.patterns(rows) == (1 << t.feature.shape[1]) - 1) * t.value).sum(1) for t in explain.leaves(model))
    assert total == pytest.approx(_log_odds(fitted, rows), abs=1e-9)
