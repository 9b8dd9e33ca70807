"""Jobs that question the classifier: why it scores as it does, what it needs, how it ages and when to replace it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions import parse_profile_time
from botsift.models import boosting, explain, forests
from botsift.models.common import score, test_rows, train_rows
from botsift.models.ensemble import parallel
from botsift.operators import activity as act
from botsift.operators import dataset as ds
from botsift.operators import scores as sc
from botsift.plans import jobs
from botsift.plans.training import application_run
from botsift.schemas import ACTIVITY_FEATURES, MODEL_FEATURES, PROFILE_FEATURES
from botsift.session import join_path, work_dir
from botsift.sources.tables import table_path, write_and_read

FEATURE_SETS = {"profile": PROFILE_FEATURES, "posts": ACTIVITY_FEATURES, "all": MODEL_FEATURES}


def _quality(scored: dict[str, DataFrame], path: str) -> DataFrame:
    """``model``, ``accounts``, ``f1_weighted`` and ``log_loss`` of named scores, which are written to ``path``."""
    rows = reduce(DataFrame.union, [df.withColumn("model", F.lit(name)) for name, df in scored.items()])
    rows = write_and_read(rows.withColumnRenamed("label", "truth"), path)
    return sc.weighted_f1_by_model(rows).join(sc.log_loss_by_model(rows).drop("accounts"), "model").select("model", "accounts", "f1_weighted", "log_loss")


def explain_bot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature raised or lowered the log-odds of each test account, against the training accounts."""
    run = application_run(spark, folder)
    rows, model = run.model_input(), run.model().pipeline.stages[-1]
    found = explain.contributions(test_rows(rows), train_rows(rows), model, MODEL_FEATURES)
    return write_and_read(found, table_path(run.out, "explanations"))


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The boosted classifier on profile features, posting features and both: is crawling posts worth it?"""
    run = application_run(spark, folder)
    rows = run.model_input()

    def fit(name: str) -> boosting.BoostedTrees:
        # The main model has all features; equal settings give the others the same validation rows.
        return run.model() if name == "all" else boosting.train_boosted(train_rows(rows), run.booster, FEATURE_SETS[name]).model

    models = dict(zip(FEATURE_SETS, parallel(fit, FEATURE_SETS), strict=True))
    found = _quality({name: score(model, test_rows(rows)) for name, model in models.items()}, table_path(run.out, "feature_set_scores"))
    sizes = F.create_map(*[F.lit(x) for name, features in FEATURE_SETS.items() for x in (name, len(features))])
    return found.select(F.col("model").alias("feature_set"), sizes[F.col("model")].alias("features"), "accounts", "f1_weighted", "log_loss")


def backtest_by_signup_year(spark: SparkSession, folder: str) -> DataFrame:
    """For each year, a random forest of all accounts created earlier, judged on the accounts of that year."""
    run = application_run(spark, folder)
    years = run.prepared_accounts().select("id_str", F.year(parse_profile_time(F.col("created_at"))).alias("year")).where("year is not null")
    rows = write_and_read(run.model_input().join(years, "id_str"), table_path(run.out, "model_input_by_year"))
    counts = {(r["year"], r["label"]): r["count"] for r in rows.groupBy("year", "label").count().collect()}

    def earlier(year: int) -> dict[int, int]:
        return {label: sum(n for (y, own), n in counts.items() if y < year and own == label) for label in (0, 1)}

    judged = sorted({year for year, _ in counts if all(earlier(year).values())})
    fits = parallel(lambda year: forests.train_forest(rows.where(F.col("year") < year)), judged)
    scored = [score(model, rows.where(F.col("year") == year)).select(F.lit(year).alias("model"), F.lit(sum(earlier(year).values())).cast("long").alias("train_accounts"),
                                                                    F.col("label").alias("truth"), "prediction")
              for year, model in zip(judged, fits, strict=True)]
    none = spark.createDataFrame([], "model int, train_accounts long, truth int, prediction int")
    scores = write_and_read(reduce(DataFrame.union, scored, none), table_path(run.out, "scores_by_year"))
    found = scores.groupBy("model").agg(F.max("train_accounts").alias("train_accounts"), F.count("*").alias("accounts"), F.sum("truth").alias("bots"),
                                        F.avg(F.when(F.col("truth") == 1, F.col("prediction"))).alias("recall"))
    return found.join(sc.weighted_f1_by_model(scores).select("model", "f1_weighted"), "model").withColumnRenamed("model", "year")


def retrain_after_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Train a challenger on posts that include a new crawl batch, and keep it if it beats the saved model.

    Accounts keep their part of the split and new ones are trained on, so
    neither model has seen the accounts that both are judged on.  The better
    model is saved as ``chosen_model`` beside the table of this comparison.
    """
    run, out = application_run(spark, folder), work_dir(spark, "retrain")
    old = run.model_input()
    features = ds.fill_zero(ds.join_features(run.profile_features(), act.activity_features(jobs.upsert_dump_into_posts(spark, folder))))
    split = F.coalesce("split", F.lit("train")).alias("split")
    new = features.join(old.select("id_str", "split"), "id_str", "left").select("id_str", "label", *MODEL_FEATURES, split)
    new = write_and_read(new, table_path(out, "model_input"))
    # Each grows in a task of its own, so both take no longer than one.
    fits = {"champion": run.model, "challenger": lambda: boosting.train_boosted(train_rows(new), run.booster).model}
    models = dict(zip(fits, parallel(lambda fit: fit(), fits.values()), strict=True))
    found = _quality({name: score(model, test_rows(new)) for name, model in models.items()}, table_path(out, "scores"))
    quality = {r["model"]: r["f1_weighted"] for r in found.collect()}
    chosen = "challenger" if quality["challenger"] > quality["champion"] else "champion"
    models[chosen].save(join_path(out, "chosen_model"))
    trained = F.when(F.col("model") == "champion", F.lit(train_rows(old).count())).otherwise(F.lit(train_rows(new).count()))
    rows = found.select("model", trained.cast("long").alias("train_accounts"), "accounts", "f1_weighted", "log_loss", (F.col("model") == chosen).cast("int").alias("chosen"))
    return write_and_read(rows, table_path(out, "comparison"))
