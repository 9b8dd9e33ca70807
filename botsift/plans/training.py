"""Training, scoring and ensemble jobs over the model input.

Each job builds (or reuses) the model-input table of one run folder, trains on
its 'train' rows only, saves what it fitted, and returns test-row scores or
the table the job is about.  Metrics are logged and written beside the model.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.models import boosting, ensemble, forests, linear
from botsift.models.common import bot_probability, save, score, test_rows, train_rows
from botsift.operators import dataset as ds
from botsift.operators import labels as lab
from botsift.operators import scores as sc
from botsift.plans.pipeline import BotDetectionRun, input_versions, weighted_f1
from botsift.schemas import DAY_PARTS, MODEL_FEATURES
from botsift.session import join_path, shared_dir, work_dir
from botsift.sources.tables import is_complete, read_table, table_path, write_and_read, write_table

log = logging.getLogger(__name__)


def application_run(spark: SparkSession, folder: str) -> BotDetectionRun:
    """The application's run over ``folder``.

    Jobs of one Spark application share the run's committed stage tables
    (model input, boosted model, out-of-fold predictions), the way a restarted
    run reuses them, so the boosted model is fitted once per application and
    input, not once per job.  Tables that were written again get a new run.
    """
    key = hashlib.sha1("\n".join([folder, *input_versions(spark, folder)]).encode()).hexdigest()[:16]
    out = join_path(shared_dir(spark), "botsift", "runs", spark.sparkContext.applicationId, key)
    return BotDetectionRun(spark, folder, out)


def _report(scores: DataFrame, out: str, name: str) -> DataFrame:
    """Write the per-class report of test scores and log the weighted f1."""
    report = sc.classification_report(scores, y="label", pred="prediction")
    write_table(report, table_path(out, f"{name}_report"))
    report = scores.sparkSession.read.parquet(table_path(out, f"{name}_report"))
    log.info("%s weighted f1 on test rows: %.5f", name, weighted_f1(report))
    return report


def detect_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Whole run: label, clean, featurise, split, train, score and report."""
    return application_run(spark, folder).report()


def train_and_report_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Train the early-stopped boosted model, save it, write test scores and report."""
    run = application_run(spark, folder)
    run.report()
    return run.test_scores()


def _fit_and_score(spark: SparkSession, folder: str, name: str, fit) -> DataFrame:
    run = application_run(spark, folder)
    mi = run.model_input()
    model = fit(train_rows(mi))
    save(model, join_path(run.out, f"{name}_model"))
    scores = score(model, test_rows(mi))
    write_table(scores, table_path(run.out, f"{name}_scores"))
    scores = spark.read.parquet(table_path(run.out, f"{name}_scores"))
    _report(scores, run.out, name)
    return scores


def train_boosted_small(spark: SparkSession, folder: str) -> DataFrame:
    """Small-tree boosting (rate 0.1, at most 16 leaves) with early stopping."""
    return _fit_and_score(spark, folder, "boosted_small",
                          lambda t: boosting.train_boosted(t, boosting.SMALL_BOOSTER).model)


def train_boosted_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """DART: 50 rounds of depth-20 trees with dropout of earlier trees."""
    return _fit_and_score(spark, folder, "boosted_dropout", lambda t: boosting.train_dart(t))


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """100 bootstrap trees of depth 20."""
    return _fit_and_score(spark, folder, "forest",
                          lambda t: forests.train_forest(t, forests.RANDOM_FOREST))


def train_unbagged_forest(spark: SparkSession, folder: str) -> DataFrame:
    """100 extremely randomised trees of depth 20: all rows per tree, split points drawn at random."""
    return _fit_and_score(spark, folder, "unbagged_forest", forests.train_random_splits)


def train_subspace_forest(spark: SparkSession, folder: str) -> DataFrame:
    """100 depth-20 trees, each on all training rows, with random features and the best split points."""
    return _fit_and_score(spark, folder, "subspace_forest",
                          lambda t: forests.train_forest(t, forests.SUBSPACE_FOREST))


def train_boosted_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """The boosted classifier with the day part of account creation as one category without order."""
    run = application_run(spark, folder)
    rows, features = ds.with_day_part(run.model_input())
    fit = boosting.train_boosted(train_rows(rows), run.booster, features, {"day_part_index": len(DAY_PARTS) + 1})
    boosting.save_boosted(fit, join_path(run.out, "boosted_categorical_model"))
    p = bot_probability()
    scores = fit.model.transform(test_rows(rows)).select("id_str", "label", "day_part", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))
    scores = write_and_read(scores, table_path(run.out, "boosted_categorical_scores"))
    _report(scores, run.out, "boosted_categorical")
    return scores


def find_label_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled accounts by how strongly a forest that never saw them contradicts their label."""
    run = application_run(spark, folder)
    scored = ensemble.held_out_probability(run.model_input(), forests.RANDOM_FOREST)
    found = lab.doubted_labels(scored, read_table(spark, folder, "account_labels"))
    return write_and_read(found, table_path(run.out, "label_errors"))


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression on standardised features; returns its coefficients."""
    run = application_run(spark, folder)
    mi = run.model_input()
    model, coefficients = linear.train_logistic(mi)
    save(model, join_path(run.out, "logistic_model"))
    scores = score(model, test_rows(mi))
    write_table(scores, table_path(run.out, "logistic_scores"))
    return coefficients


def train_ridge_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge classifier with leave-one-out choice of the penalty; returns its terms."""
    run = application_run(spark, folder)
    mi = run.model_input()
    moments = ds.feature_moments(mi, MODEL_FEATURES)
    ds.save_moments(spark, moments, join_path(run.out, "scaling.json"))
    standardized = ds.standardize(mi, moments)
    fitted, terms = linear.train_ridge_cv(standardized)
    write_table(linear.ridge_scores(standardized.filter(F.col("split") == "test"), fitted),
                table_path(run.out, "ridge_scores"))
    return terms


def feature_importance(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """Global feature ranking of the boosted model."""
    run = application_run(spark, folder)
    return ensemble.feature_importance(run.model().feature_importances(), MODEL_FEATURES, top)


def cross_validate_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """3-fold stratified cross-validated log loss of a 100-round depth-2 booster."""
    run = application_run(spark, folder)
    return ensemble.cross_validate_log_loss(train_rows(run.model_input()), k=3)


def out_of_fold_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold 0/1 predictions of five base learners over four folds."""
    run = application_run(spark, folder)
    path = table_path(run.out, "out_of_fold")
    if not is_complete(spark, path):
        write_table(ensemble.out_of_fold(run.model_input(), k=4, out=run.out), path)
    return spark.read.parquet(path)


def train_stack_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic meta-model on out-of-fold predictions, scored on test rows."""
    oof = out_of_fold_stack(spark, folder)
    out = work_dir(spark, "stack_meta")
    model = ensemble.train_meta(oof)
    save(model, join_path(out, "meta_model"))
    scores = score(model, oof.filter(F.col("split") == "test"))
    _report(scores, out, "stack_meta")
    return scores


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated AUC leaderboard; the leader is refitted, saved and scores the test rows."""
    run = application_run(spark, folder)
    board, leader = ensemble.select_model(run.model_input())
    save(leader, join_path(run.out, "leader_model"))
    write_table(score(leader, test_rows(run.model_input())), table_path(run.out, "leader_scores"))
    return board


def score_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Save six fitted models, load them back and add one prediction column per model."""
    run = application_run(spark, folder)
    return ensemble.score_saved(run)
