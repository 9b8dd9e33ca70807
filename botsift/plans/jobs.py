"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds ``accounts``, ``account_labels``, ``posts``,
``post_dump``, ``timelines`` and ``model_scores`` as Parquet.  Each job pins the session to
UTC, reads only the tables it needs (Catalyst prunes columns and pushes
filters into the scan) and returns a DataFrame; jobs whose purpose is to
produce a stage table also write it under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import accounts as acc
from botsift.operators import activity as act
from botsift.operators import campaigns
from botsift.operators import classes as cls
from botsift.operators import dataset as ds
from botsift.operators import drift
from botsift.operators import dump as dmp
from botsift.operators import labels as lab
from botsift.operators import network as net
from botsift.operators import regularity as reg
from botsift.operators import scores as sc
from botsift.operators import trends
from botsift.session import join_path, use_utc, work_dir
from botsift.sources.tables import read_table, table_path, write_and_read
from botsift.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


FIRST_QUARTER, SECOND_QUARTER = ((dt.datetime(2020, m, 1, tzinfo=dt.timezone.utc), dt.datetime(2020, m + 3, 1, tzinfo=dt.timezone.utc)) for m in (1, 4))


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


# ---- labels -----------------------------------------------------------------

def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids labelled more than once with disagreeing labels, and the label kept."""
    return lab.label_conflicts(_read(spark, folder, "account_labels"))


def unmatched_labels_and_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the labelling join drops: label ids without account, accounts without label."""
    return lab.unmatched_labels_and_accounts(_read(spark, folder, "accounts"),
                                             _read(spark, folder, "account_labels"))


def label_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the kept label values, exposing dirty spellings."""
    return lab.label_value_counts(_read(spark, folder, "accounts"),
                                  _read(spark, folder, "account_labels"))


# ---- accounts and profile features -------------------------------------------

def prepared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return acc.prepare_labelled_accounts(_read(spark, folder, "accounts"),
                                         _read(spark, folder, "account_labels"))


def prepare_labelled_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Label, clean and write the prepared account table."""
    out = work_dir(spark, "prepared_accounts")
    return write_and_read(prepared_accounts(spark, folder), table_path(out, "prepared_accounts"))


def profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 profile features and label; writes the profile feature table."""
    out = work_dir(spark, "profile_features")
    return write_and_read(acc.profile_features(prepared_accounts(spark, folder)),
                          table_path(out, "profile_features"))


def profile_features_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory 21-feature profile variant."""
    return acc.profile_features_notebook(prepared_accounts(spark, folder))


def validate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile records that would break or distort feature extraction; writes the
    problem table beside the accounts."""
    out = work_dir(spark, "account_problems")
    return write_and_read(acc.validate_accounts(_read(spark, folder, "accounts")),
                          table_path(out, "account_problems"))


def listed_count_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Bot share per list-count band of prepared labelled accounts."""
    return cls.listed_count_bands(prepared_accounts(spark, folder))


def bot_share_by_signup_year(spark: SparkSession, folder: str) -> DataFrame:
    """Bot share per account creation year."""
    return cls.bot_share_by_signup_year(prepared_accounts(spark, folder))


def approx_follower_quantiles_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate follower-count quantiles for bot and other accounts."""
    return cls.approx_follower_quantiles_by_class(prepared_accounts(spark, folder))


def index_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical index of the creation day part for tree learners."""
    return ds.index_day_part(profile_features_notebook(spark, folder))


# ---- posts --------------------------------------------------------------------

def activity_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 posting features per author; writes the activity feature table."""
    out = work_dir(spark, "activity_features")
    return write_and_read(act.activity_features(_read(spark, folder, "posts")),
                          table_path(out, "activity_features"))


def activity_features_extended(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 features plus engagement, reply, busiest-time and per-language features."""
    return act.activity_features_extended(_read(spark, folder, "posts"))


def activity_features_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory 22-feature posting variant."""
    return act.activity_features_notebook(_read(spark, folder, "posts"))


def hour_weekday_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per author and hour of day, and per author and weekday."""
    return act.hour_weekday_histogram(_read(spark, folder, "posts"))


def weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and active authors per Monday-based week."""
    return act.weekly_activity(_read(spark, folder, "posts"))


def daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and distinct authors per day."""
    return act.daily_active_accounts(_read(spark, folder, "posts"))


def approx_daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and estimated distinct authors per day."""
    return act.approx_daily_active_accounts(_read(spark, folder, "posts"))


def approx_reply_targets_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Replies and estimated distinct reply targets per author."""
    return act.approx_reply_targets_per_account(_read(spark, folder, "posts"))


def distinct_accounts_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct posts and distinct authors of the post table."""
    return act.distinct_accounts_count(_read(spark, folder, "posts"))


def lookup_account_posts(spark: SparkSession, folder: str,
                         ids: Sequence[str] | None = None) -> DataFrame:
    """Every post of the given accounts; by default the busiest author and '0'."""
    posts = _read(spark, folder, "posts")
    if ids is None:
        ids = [i for i in (act.busiest_author(posts), "0") if i is not None]
    return act.lookup_account_posts(posts, ids)


def preview_posts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n posts in a stable order."""
    return act.preview_posts(_read(spark, folder, "posts"), n)


def reply_flag_value_counts(spark: SparkSession, folder: str, user_id: str | None = None) -> DataFrame:
    """Reply-flag frequencies of one author (by default the busiest)."""
    posts = _read(spark, folder, "posts")
    if user_id is None:
        user_id = act.busiest_author(posts)
    return act.reply_flag_value_counts(posts, user_id)


def top_reply_targets(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k accounts receiving the most replies."""
    return act.top_reply_targets(_read(spark, folder, "posts"), k)


def latest_post_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id, its most recent crawl."""
    return act.latest_post_versions(_read(spark, folder, "posts"))


def duplicate_text_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per author, the share of posts repeating a text the author already posted."""
    return reg.duplicate_text_share(_read(spark, folder, "posts"))


def posting_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per author, regularity of the gaps between consecutive posts."""
    return reg.posting_gap_stats(_read(spark, folder, "posts"))


# ---- classes ----------------------------------------------------------------------

def bot_vs_human_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Average posting features per class."""
    return cls.bot_vs_human_activity(_read(spark, folder, "posts"), _read(spark, folder, "account_labels"))


def hourly_profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Share of posts per hour of day per class."""
    return cls.hourly_profile_by_class(_read(spark, folder, "posts"), _read(spark, folder, "account_labels"))


def source_mix_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Posting clients per class with counts and shares."""
    return cls.source_mix_by_class(_read(spark, folder, "posts"), _read(spark, folder, "account_labels"))


def source_switching_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each class's authors who post from more than one client within a day."""
    return cls.source_switching_by_class(_read(spark, folder, "posts"), _read(spark, folder, "account_labels"))


# ---- campaigns and trends ------------------------------------------------------------

def texts_shared_by_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that several accounts posted as their own, with their spread and number of bots."""
    return campaigns.texts_shared_by_accounts(_read(spark, folder, "posts"), _read(spark, folder, "account_labels"))


def find_coordinated_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts that repeatedly post the same texts at the same time."""
    return campaigns.coordinated_groups(_read(spark, folder, "timelines"), _read(spark, folder, "account_labels"))


def trends_without_bots(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Each week's top hashtags with and without the posts of likely bots."""
    return trends.trends_without_bots(_read(spark, folder, "posts"), _read(spark, folder, "model_scores"), top=top)


# ---- stored scores -------------------------------------------------------------------

def _labelled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return sc.labelled_predictions(_read(spark, folder, "model_scores"),
                                   _read(spark, folder, "account_labels"))


def latest_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent score per account and model."""
    return sc.latest_scores(_read(spark, folder, "model_scores"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-model classification report of stored scores against first labels."""
    return sc.classification_report(_labelled_predictions(spark, folder), group=["model"])


def weighted_f1_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted and bot-class f1 per model."""
    return sc.weighted_f1_by_model(_labelled_predictions(spark, folder))


def log_loss_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mean clipped log loss per model."""
    return sc.log_loss_by_model(_labelled_predictions(spark, folder))


def prediction_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlation of models' hard predictions."""
    return sc.prediction_correlation(sc.predictions(_read(spark, folder, "model_scores")))


def majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Majority vote of the models' predictions per labelled account; writes and
    logs the vote's per-class report rounded to four digits."""
    out = work_dir(spark, "majority_vote")
    votes = write_and_read(sc.majority_vote(_labelled_predictions(spark, folder)), table_path(out, "votes"))
    report = sc.classification_report(votes, y="label", pred="vote")
    rounded = report.select("class", *[F.round(c, 4).alias(c) for c in ("precision", "recall", "f1")], "support")
    rounded = write_and_read(rounded, table_path(out, "vote_report"))
    for r in rounded.orderBy("class").collect():
        log.info("vote %-12s precision %.4f recall %.4f f1 %.4f support %d", *r)
    return votes


def roc_auc_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per model."""
    return sc.roc_auc_by_model(_labelled_predictions(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per model at 19 thresholds."""
    return sc.threshold_sweep(_labelled_predictions(spark, folder))


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Mean probability against observed bot rate in ten bins per model."""
    return sc.calibration_bins(_labelled_predictions(spark, folder))


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement and joint errors per model pair."""
    return sc.model_agreement(_labelled_predictions(spark, folder))


# ---- networks and drift ------------------------------------------------------------------

def propagate_bot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """How bot-like unlabelled accounts are by the company they keep in the repost network."""
    return net.propagated_scores(_read(spark, folder, "posts"), _read(spark, folder, "account_labels"))


def posting_feature_drift(spark: SparkSession, folder: str, old: drift.Period = FIRST_QUARTER, new: drift.Period = SECOND_QUARTER) -> DataFrame:
    """How far each posting feature's distribution moved between two quarters."""
    return drift.feature_drift(_read(spark, folder, "posts"), old, new)


# ---- crawl dump ------------------------------------------------------------------------

def normalize_post_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Typed post rows of the valid dump records; writes them and the quarantine."""
    valid, rejects = dmp.split_dump(_read(spark, folder, "post_dump"))
    out = work_dir(spark, "normalized_dump")
    write_and_read(rejects, table_path(out, "quarantine"))
    return write_and_read(valid, table_path(out, "posts"))


def quarantine_post_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Dump records failing validation with the first failing column; writes the quarantine."""
    _, rejects = dmp.split_dump(_read(spark, folder, "post_dump"))
    out = work_dir(spark, "quarantine")
    return write_and_read(rejects, table_path(out, "quarantine"))


def upsert_dump_into_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the validated dump into a copy of the post table by post id."""
    out = work_dir(spark, "merged_posts")
    posts = VersionedTable(spark, join_path(out, "posts"))
    posts.append(act.latest_post_versions(_read(spark, folder, "posts")))
    return dmp.upsert_into_table(_read(spark, folder, "post_dump"), posts, table_path(out, "quarantine"))


# ---- model input --------------------------------------------------------------------------

def model_input(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 1) -> DataFrame:
    profile = acc.profile_features(prepared_accounts(spark, folder))
    activity = act.activity_features(_read(spark, folder, "posts"))
    return ds.build_model_input(profile, activity, test_size, seed)


def build_model_input(spark: SparkSession, folder: str) -> DataFrame:
    """Join, zero-fill and split; writes the model input table."""
    out = work_dir(spark, "model_input")
    return write_and_read(model_input(spark, folder), table_path(out, "model_input"))


def stratified_folds(spark: SparkSession, folder: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Stratified, seeded folds over the training rows."""
    mi = build_model_input(spark, folder)
    train = mi.filter(F.col("split") == "train").select("id_str", "label")
    return ds.stratified_folds(train, k, seed=seed).select("id_str", "label", "fold")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features scaled by training-row mean and population deviation; saves m and s."""
    from botsift.schemas import MODEL_FEATURES
    out = work_dir(spark, "standardize")
    mi = write_and_read(model_input(spark, folder), table_path(out, "model_input"))
    moments = ds.feature_moments(mi, MODEL_FEATURES)
    ds.save_moments(spark, moments, join_path(out, "scaling.json"))
    return ds.standardize(mi, moments)


def fill_mean_impute(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 1) -> DataFrame:
    """Missing features replaced by training-row means; saves the means."""
    from botsift.schemas import MODEL_FEATURES
    out = work_dir(spark, "fill_mean")
    profile = acc.profile_features(prepared_accounts(spark, folder))
    activity = act.activity_features(_read(spark, folder, "posts"))
    joined = write_and_read(ds.join_features(profile, activity), table_path(out, "joined"))
    raw = write_and_read(ds.stratified_split(joined, "id_str", "label", test_size, seed), table_path(out, "split"))
    means = {c: m for c, (m, _) in ds.feature_moments(raw, MODEL_FEATURES).items()}
    ds.save_moments(spark, means, join_path(out, "means.json"))
    return ds.fill_mean(raw, means)
