"""Jobs that use the saved classifier: new accounts, and accounts that a crawl touched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.models.common import bot_probability
from botsift.operators import accounts as acc
from botsift.operators import activity as act
from botsift.operators import dataset as ds
from botsift.operators import dump as dmp
from botsift.plans.training import application_run
from botsift.session import join_path, use_utc, work_dir
from botsift.sources.tables import read_table, table_path, write_and_read
from botsift.sources.versioned import VersionedTable


def account_features(profile: DataFrame, posts: DataFrame) -> DataFrame:
    """Model features of accounts and their number of ``posts``; only posts of these accounts are aggregated."""
    own = posts.join(profile.select(F.col("id_str").alias("user_id")), "user_id", "left_semi")
    counts = own.groupBy("user_id").agg(F.count("*").alias("posts"))
    joined = ds.attach_features(ds.attach_features(profile, act.activity_features(own)), counts)
    return ds.fill_zero(joined).withColumn("posts", F.coalesce("posts", F.lit(0)))


def score_unlabelled_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Bot probability of every account that nobody has labelled, with or without posts."""
    use_utc(spark)
    labels = read_table(spark, folder, "account_labels").select(F.col("id").alias("id_str"))
    unlabelled = read_table(spark, folder, "accounts").join(labels, "id_str", "left_anti").withColumn("label", F.lit(None).cast("string"))
    out = work_dir(spark, "unlabelled")
    profile = write_and_read(acc.profile_features(acc.prepare_accounts(unlabelled)), table_path(out, "profile_features"))
    features = account_features(profile, read_table(spark, folder, "posts"))
    p = bot_probability()
    scores = application_run(spark, folder).model().transform(features).select(
        "id_str", "posts", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))
    return write_and_read(scores, table_path(out, "scores"))


def refresh_scores_after_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a crawl batch, and score the accounts it touched by their posts before and after.

    Features are rebuilt for those accounts alone.
    """
    use_utc(spark)
    out = work_dir(spark, "refresh")
    dump = read_table(spark, folder, "post_dump")
    table = VersionedTable(spark, join_path(out, "posts"))
    table.append(act.latest_post_versions(read_table(spark, folder, "posts")))
    before = table.read_latest()
    after = dmp.upsert_into_table(dump, table, table_path(out, "quarantine"))
    valid, _ = dmp.split_dump(dump)
    accounts = read_table(spark, folder, "accounts").join(valid.select(F.col("user_id").alias("id_str")), "id_str", "left_semi")
    prepared = acc.prepare_accounts(accounts.withColumn("label", F.lit(None).cast("string")))
    profile = write_and_read(acc.profile_features(prepared), table_path(out, "profile_features"))
    model = application_run(spark, folder).model()
    sides = [model.transform(account_features(profile, posts)).select("id_str", F.col("posts").alias(f"posts_{name}"), bot_probability().alias(f"probability_{name}"))
             for name, posts in (("before", before), ("after", after))]
    changed = ((F.col("probability_before") > 0.5) != (F.col("probability_after") > 0.5)).cast("int")
    scores = sides[0].join(sides[1], "id_str").select(
        "id_str", "posts_before", "posts_after", "probability_before", "probability_after", changed.alias("changed"))
    return write_and_read(scores, table_path(out, "scores"))
