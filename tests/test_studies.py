"""What explanations, comparisons and backtests of the classifier promise, on the small tables."""

import pytest
from pyspark.sql import functions as F

from oracle import data_dir

from botsift.models.common import bot_probability
from botsift.plans import studies, training
from botsift.schemas import MODEL_FEATURES


def test_contributions_add_up_to_the_score(spark):
    found = studies.explain_bot_scores(spark, data_dir("sf0.01"))
    run, p = training.application_run(spark, data_dir("sf0.01")), bot_probability()
    scores = run.model().transform(run.model_input()).select("id_str", "split", F.log(p / (1 - p)).alias("score"))
    mean = scores.where("split = 'train'").agg(F.avg("score")).first()[0]
    sums = {r["id_str"]: r for r in found.groupBy("id_str").agg(F.sum("contribution").alias("sum"), F.count("*").alias("n")).collect()}
    tested = scores.where("split = 'test'").collect()
    assert sums.keys() == {r["id_str"] for r in tested}
    for r in tested:
        assert sums[r["id_str"]]["n"] == len(MODEL_FEATURES)
        assert sums[r["id_str"]]["sum"] == pytest.approx(r["score"] - mean, abs=1e-6)


def test_feature_sets_share_their_test_accounts(spark):
    rows = {r["feature_set"]: r for r in studies.compare_feature_sets(spark, data_dir("sf0.01")).collect()}
    assert {name: r["features"] for name, r in rows.items()} == {"profile": 25, "posts": 18, "all": 43}
    assert len({r["accounts"] for r in rows.values()}) == 1
    tested = training.application_run(spark, data_dir("sf0.01")).model_input().where("split = 'test'").agg(F.avg("label")).first()[0]
    common = max(tested, 1 - tested)
    assert rows["all"]["f1_weighted"] > 2 * common * common / (1 + common)  # always the commoner class


def test_one_model_is_chosen_after_a_crawl(spark):
    rows = {r["model"]: r for r in studies.retrain_after_crawl(spark, data_dir("sf0.01")).collect()}
    assert rows["champion"]["accounts"] == rows["challenger"]["accounts"]
    better = "challenger" if rows["challenger"]["f1_weighted"] > rows["champion"]["f1_weighted"] else "champion"
    assert {name: r["chosen"] for name, r in rows.items()} == {"champion": int(better == "champion"), "challenger": int(better == "challenger")}


def test_forests_learn_from_earlier_years_only(spark):
    rows = sorted(studies.backtest_by_signup_year(spark, data_dir("sf0.001")).collect(), key=lambda r: r["year"])
    for before, after in zip(rows, rows[1:]):
        assert after["train_accounts"] == before["train_accounts"] + before["accounts"]
    for r in rows:
        assert (r["recall"] is None) == (r["bots"] == 0) and 0 <= r["f1_weighted"] <= 1
