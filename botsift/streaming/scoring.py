"""Score account profiles with a saved model as they arrive.

Each arriving account is labelled (first label), prepared and featurised with
the same row-local expressions as the batch jobs, joined to the current
posting features (a stream-static join on the account id) and scored by the
model loaded once when the query starts.  The Parquet sink's commit log gives
exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botsift.models.boosting import BoostedTrees
from botsift.models.common import bot_probability
from botsift.operators import accounts as acc
from botsift.operators import dataset as ds
from botsift.schemas import ACCOUNT_SCHEMA, MODEL_FEATURES
from botsift.session import join_path


def featurise_accounts(accounts: DataFrame, labels: DataFrame, activity: DataFrame) -> DataFrame:
    """Model-input features of accounts (streaming or not), without the split."""
    profile = acc.profile_features(acc.prepare_labelled_accounts(accounts, labels))
    joined = ds.fill_zero(ds.join_features(profile, activity))
    return joined.select("id_str", "label", *MODEL_FEATURES)


def score_features(model, features: DataFrame) -> DataFrame:
    p = bot_probability("probability")
    return model.transform(features).select("id_str", p.alias("probability"),
                                            (p > 0.5).cast("int").alias("prediction"))


def start_scoring_stream(spark: SparkSession, source: str, labels: DataFrame, activity: DataFrame,
                         model_path: str, out: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start (or resume) scoring account Parquet files arriving in ``source``."""
    model = BoostedTrees.load(model_path)
    accounts = (spark.readStream.schema(ACCOUNT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                .parquet(source))
    scored = score_features(model, featurise_accounts(accounts, labels, activity))
    return (scored.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", join_path(out, "checkpoint"))
            .start(join_path(out, "scores")))


def streamed_scores(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(join_path(out, "scores")).select("id_str", "probability", "prediction")
