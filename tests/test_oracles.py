"""Jobs against DuckDB SQL over the same Parquet tables, on the small and the odd tables."""

import pytest

from oracle import assert_same, data_dir

from botsift.operators import accounts as accs
from botsift.operators import activity as act
from botsift.operators import campaigns
from botsift.operators import classes as cls
from botsift.operators import dump as dmp
from botsift.operators import labels as lab
from botsift.operators import regularity as reg
from botsift.operators import scores as sc
from botsift.operators import trends
from botsift.plans import jobs

CASES = {
    "label_conflicts": (jobs.label_conflicts, lab.LABEL_CONFLICTS_SQL),
    "unmatched_labels_and_accounts": (jobs.unmatched_labels_and_accounts, lab.UNMATCHED_LABELS_AND_ACCOUNTS_SQL),
    "label_value_counts": (jobs.label_value_counts, lab.LABEL_VALUE_COUNTS_SQL),
    "activity_features": (jobs.activity_features, act.ACTIVITY_FEATURES_SQL),
    "hour_weekday_histogram": (jobs.hour_weekday_histogram, act.HOUR_WEEKDAY_HISTOGRAM_SQL),
    "weekly_activity": (jobs.weekly_activity, act.WEEKLY_ACTIVITY_SQL),
    "daily_active_accounts": (jobs.daily_active_accounts, act.DAILY_ACTIVE_ACCOUNTS_SQL),
    "distinct_accounts_count": (jobs.distinct_accounts_count, act.DISTINCT_ACCOUNTS_COUNT_SQL),
    "lookup_account_posts": (jobs.lookup_account_posts, act.LOOKUP_ACCOUNT_POSTS_SQL),
    "preview_posts": (jobs.preview_posts, act.PREVIEW_POSTS_SQL),
    "reply_flag_value_counts": (jobs.reply_flag_value_counts, act.REPLY_FLAG_VALUE_COUNTS_SQL),
    "top_reply_targets": (jobs.top_reply_targets, act.TOP_REPLY_TARGETS_SQL),
    "latest_post_versions": (jobs.latest_post_versions, act.LATEST_POST_VERSIONS_SQL),
    "bot_vs_human_activity": (jobs.bot_vs_human_activity, cls.BOT_VS_HUMAN_ACTIVITY_SQL),
    "hourly_profile_by_class": (jobs.hourly_profile_by_class, cls.HOURLY_PROFILE_BY_CLASS_SQL),
    "source_mix_by_class": (jobs.source_mix_by_class, cls.SOURCE_MIX_BY_CLASS_SQL),
    "latest_model_scores": (jobs.latest_model_scores, sc.LATEST_SCORES_SQL),
    "classification_report": (jobs.classification_report, sc.CLASSIFICATION_REPORT_SQL),
    "weighted_f1_by_model": (jobs.weighted_f1_by_model, sc.WEIGHTED_F1_BY_MODEL_SQL),
    "log_loss_by_model": (jobs.log_loss_by_model, sc.LOG_LOSS_BY_MODEL_SQL),
    "majority_vote": (jobs.majority_vote, sc.MAJORITY_VOTE_SQL),
    "roc_auc_by_model": (jobs.roc_auc_by_model, sc.ROC_AUC_BY_MODEL_SQL),
    "threshold_sweep": (jobs.threshold_sweep, sc.THRESHOLD_SWEEP_SQL),
    "calibration_bins": (jobs.calibration_bins, sc.CALIBRATION_BINS_SQL),
    "quarantine_post_dump": (jobs.quarantine_post_dump, dmp.QUARANTINE_POST_DUMP_SQL),
    "prediction_correlation": (jobs.prediction_correlation, sc.PREDICTION_CORRELATION_SQL),
    "model_agreement": (jobs.model_agreement, sc.MODEL_AGREEMENT_SQL),
    "listed_count_bands": (jobs.listed_count_bands, cls.LISTED_COUNT_BANDS_SQL),
    "bot_share_by_signup_year": (jobs.bot_share_by_signup_year, cls.BOT_SHARE_BY_SIGNUP_YEAR_SQL),
    "activity_features_extended": (jobs.activity_features_extended, act.ACTIVITY_FEATURES_EXTENDED_SQL),
    "activity_features_notebook": (jobs.activity_features_notebook, act.ACTIVITY_FEATURES_NOTEBOOK_SQL),
    "validate_accounts": (jobs.validate_accounts, accs.VALIDATE_ACCOUNTS_SQL),
    "duplicate_text_share": (jobs.duplicate_text_share, reg.DUPLICATE_TEXT_SHARE_SQL),
    "posting_gap_stats": (jobs.posting_gap_stats, reg.POSTING_GAP_STATS_SQL),
    "profile_features": (jobs.profile_features, accs.PROFILE_FEATURES_SQL),
    "prepare_labelled_accounts": (jobs.prepare_labelled_accounts, accs.PREPARE_LABELLED_ACCOUNTS_SQL),
    "profile_features_notebook": (jobs.profile_features_notebook, accs.PROFILE_FEATURES_NOTEBOOK_SQL),
    "normalize_post_dump": (jobs.normalize_post_dump, dmp.NORMALIZE_POST_DUMP_SQL),
    "upsert_dump_into_posts": (jobs.upsert_dump_into_posts, dmp.UPSERT_DUMP_INTO_POSTS_SQL),
    "source_switching_by_class": (jobs.source_switching_by_class, cls.SOURCE_SWITCHING_BY_CLASS_SQL),
    "texts_shared_by_accounts": (jobs.texts_shared_by_accounts, campaigns.TEXTS_SHARED_BY_ACCOUNTS_SQL),
    "find_coordinated_groups": (jobs.find_coordinated_groups, campaigns.COORDINATED_GROUPS_SQL),
    "trends_without_bots": (jobs.trends_without_bots, trends.TRENDS_WITHOUT_BOTS_SQL),
}
ORDERED = {"preview_posts", "reply_flag_value_counts"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n, (_, sql) in CASES.items() if sql])
def test_matches_sql(spark, name, tables):
    job, sql = CASES[name]
    folder = data_dir(tables)
    assert_same(job(spark, folder), folder, sql, ordered=name in ORDERED)
