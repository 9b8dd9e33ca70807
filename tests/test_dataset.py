"""Model input: exact stratified split and folds, scaling and mean filling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.operators import dataset as ds


def labelled(spark, bots, others, parts=3):
    rows = [(f"{i:05d}", 1, float(i)) for i in range(bots)] + \
           [(f"{bots + i:05d}", 0, float(-i)) for i in range(others)]
    return spark.createDataFrame(rows, "id_str string, label int, x double").repartition(parts)


def test_quota_largest_remainder():
    assert ds.class_quotas({0: 70, 1: 30}, 0.2) == {0: 14, 1: 6}
    # 10 rows -> 2 test rows; 5/5 split gives 1 each.
    assert ds.class_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    # ceil(0.2 * 7) = 2: exact 1.43 and 0.57 -> 1 and 1.
    assert ds.class_quotas({0: 5, 1: 2}, 0.2) == {0: 1, 1: 1}
    # A tie of remainders goes to the lower label: 3 rows -> 1 test row, 0.5 / 0.5.
    assert ds.class_quotas({0: 3, 1: 3}, 1 / 6) == {0: 1, 1: 0}


def test_split_sizes_and_stability(spark):
    df = labelled(spark, 30, 70)
    a = ds.stratified_split(df, test_size=0.2, seed=1, buckets=8)
    counts = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    assert counts[(0, "test")] == 14 and counts[(1, "test")] == 6
    assert counts[(0, "train")] == 56 and counts[(1, "train")] == 24
    b = ds.stratified_split(labelled(spark, 30, 70, parts=7), test_size=0.2, seed=1, buckets=8)
    assert a.select("id_str", "split").exceptAll(b.select("id_str", "split")).count() == 0
    c = ds.stratified_split(df, test_size=0.2, seed=2, buckets=8)
    assert c.select("id_str", "split").exceptAll(a.select("id_str", "split")).count() > 0


@pytest.mark.parametrize("n_bots,n_others,k", [(30, 70, 4), (7, 11, 3), (1, 2, 4)])
def test_folds_balanced(spark, n_bots, n_others, k):
    f = ds.stratified_folds(labelled(spark, n_bots, n_others), k=k, seed=1, buckets=4)
    for label, n in ((1, n_bots), (0, n_others)):
        sizes = {r["fold"]: r["count"] for r in f.filter(F.col("label") == label).groupBy("fold").count().collect()}
        want = [n // k + (1 if j < n % k else 0) for j in range(k)]
        assert [sizes.get(j, 0) for j in range(k)] == want


def test_standardize_and_fill_mean(spark):
    df = spark.createDataFrame([
        ("a", 1, "train", 0.0, None), ("b", 0, "train", 2.0, 4.0), ("c", 0, "train", 4.0, float("nan")),
        ("d", 1, "test", 100.0, None), ("e", 0, "train", 2.0, 2.0),
    ], "id_str string, label int, split string, x double, y double")
    m = ds.feature_moments(df, ["x", "y"])
    xs = np.array([0.0, 2.0, 4.0, 2.0])
    assert m["x"][0] == pytest.approx(xs.mean()) and m["x"][1] == pytest.approx(xs.std())
    assert m["y"][0] == pytest.approx(3.0)
    z = {r["id_str"]: r["x"] for r in ds.standardize(df, {"x": m["x"]}).collect()}
    assert z["b"] == pytest.approx(0.0) and z["d"] == pytest.approx((100 - 2.0) / xs.std())
    filled = {r["id_str"]: r["y"] for r in ds.fill_mean(df, {k: v[0] for k, v in m.items()}).collect()}
    assert filled["a"] == pytest.approx(3.0) and filled["c"] == pytest.approx(3.0) and filled["e"] == 2.0
    const = ds.standardize(df.withColumn("k", F.lit(5.0)), {"k": (5.0, 0.0)}, keep=("id_str",))
    assert {r["k"] for r in const.collect()} == {0.0}


def test_fill_zero_keeps_types(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "a int, b double, c long")
    row = ds.fill_zero(df, ["a", "b", "c"]).first()
    assert row == (0, 0.0, 0)
    assert dict(ds.fill_zero(df, ["a", "b", "c"]).dtypes) == {"a": "int", "b": "double", "c": "bigint"}


def test_model_input_split_counts(spark):
    import os
    from botsift.plans import jobs
    mi = jobs.model_input(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    n = mi.count()
    test = mi.filter(F.col("split") == "test").count()
    assert test == math.ceil(0.2 * n)
    assert mi.select("id_str").distinct().count() == n
    nulls = mi.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in mi.columns]).first()
    assert all(v == 0 for v in nulls)
