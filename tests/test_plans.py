"""Plan shape and approximation bounds: no Python in the feature plans, pruned
scans, and sketches within their stated error."""

import os

import pytest
from pyspark.sql import functions as F

from botsift.operators import accounts as acc
from botsift.operators import activity as act
from botsift.operators import classes as cls
from botsift.plans import jobs


def folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_stay_in_the_jvm(spark):
    posts = spark.read.parquet(os.path.join(folder(), "posts.parquet"))
    prepared = jobs.prepared_accounts(spark, folder())
    for df in (act.activity_features(posts), act.activity_features_extended(posts),
               acc.profile_features(prepared), jobs.model_input(spark, folder())):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_activity_scan_reads_only_needed_columns(spark):
    posts = spark.read.parquet(os.path.join(folder(), "posts.parquet"))
    text = plan(act.activity_features(posts))
    assert "ReadSchema" in text and "text:string" not in text and "hashtags:array" not in text


def test_profile_features_shuffle_only_for_labels(spark):
    text = plan(acc.profile_features(jobs.prepared_accounts(spark, folder())))
    # One exchange for the first-label aggregate; the join may add the account side.
    assert text.count("Exchange") <= 3


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, name):
    posts = spark.read.parquet(os.path.join(folder(name), "posts.parquet"))
    daily = act.approx_daily_active_accounts(posts).join(act.daily_active_accounts(posts), "day")
    bad = daily.filter(F.abs(F.col("authors_estimate") - F.col("authors")) > 0.05 * F.col("authors"))
    assert bad.count() == 0
    exact = (posts.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count_distinct("reply_to").alias("exact")))
    targets = act.approx_reply_targets_per_account(posts).join(exact, "user_id")
    off = targets.filter(F.abs(F.col("targets_estimate") - F.col("exact"))
                         > F.greatest(F.lit(1.0), 0.05 * F.col("exact")))
    assert off.count() == 0
    assert targets.filter((F.col("exact") == 0) & (F.col("targets_estimate") != 0)).count() == 0


def test_follower_quantiles_rank_bound(spark):
    prepared = jobs.prepared_accounts(spark, folder())
    got = cls.approx_follower_quantiles_by_class(prepared).collect()
    values = {}
    for r in prepared.filter(F.col("followers_count").isNotNull()).select(
            (F.col("label") == "bot").cast("int").alias("c"), "followers_count").collect():
        values.setdefault(r["c"] or 0, []).append(r["followers_count"])
    for row in got:
        xs = sorted(values[row["class"]])
        n = len(xs)
        assert row["n"] == n
        ranks = [i + 1 for i, x in enumerate(xs) if x == row["value"]]
        assert ranks and min(abs(r - row["q"] * n) for r in ranks) <= 0.01 * n + 1e-9


def test_rewritten_tables_get_a_new_run(spark):
    from botsift.plans.training import application_run
    from botsift.session import work_dir
    from botsift.sources.tables import table_path, write_table
    folder = work_dir(spark, "rewritten")
    for name in ("accounts", "account_labels", "posts"):
        write_table(spark.range(3), table_path(folder, name))
    first = application_run(spark, folder).out
    assert application_run(spark, folder).out == first
    write_table(spark.range(50), table_path(folder, "posts"))
    assert application_run(spark, folder).out != first


def test_changed_settings_redo_only_what_depends_on_them(spark):
    from botsift.plans.pipeline import BotDetectionRun
    from botsift.session import work_dir
    out = work_dir(spark, "settings")
    first = BotDetectionRun(spark, folder("sf0.001"), out).model_input()
    other = BotDetectionRun(spark, folder("sf0.001"), out, seed=2)
    changed = other.model_input()
    assert other.written == ["model_input"] and set(other.reused) == {"profile_features", "activity_features"}
    assert changed.select("id_str", "split").exceptAll(first.select("id_str", "split")).count() > 0


def test_mean_fill_and_split_scan_posts_once(spark):
    got = jobs.fill_mean_impute(spark, folder("sf0.001"))
    split = jobs.build_model_input(spark, folder("sf0.001")).select("id_str", "split")
    assert got.select("id_str", "split").exceptAll(split).count() == 0 and got.count() == split.count()


def test_auc_over_many_ranges(spark):
    """One model has nearly all scores near 0, with ties; every pair of rows is compared."""
    from botsift.operators.scores import roc_auc_by_model
    rows = [("low.1", (i * 7 % 40) / 1e6, i % 3 == 0) for i in range(200)] + [("high", i / 50, i % 2 == 0) for i in range(50)]
    df = spark.createDataFrame([(m, p, int(t)) for m, p, t in rows], "model string, probability double, truth int")
    for row in roc_auc_by_model(df, ranges=7).collect():
        good = [p for m, p, t in rows if m == row["model"] and t]
        bad = [p for m, p, t in rows if m == row["model"] and not t]
        wins = sum((a > b) + 0.5 * (a == b) for a in good for b in bad)
        assert (row["positives"], row["negatives"]) == (len(good), len(bad))
        assert row["auc"] == pytest.approx(wins / len(good) / len(bad))


def test_day_part_index_follows_frequency_then_name(spark):
    from botsift.operators.dataset import index_day_part
    parts = ["night", "night", "night", "morning", "day", "evening", "evening", None]
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(parts)], "id_str string, created_at_time string")
    got = {r["created_at_time"]: r["day_part_index"] for r in index_day_part(df).collect()}
    assert got == {"night": 0, "evening": 1, "day": 2, "morning": 3, None: None}
