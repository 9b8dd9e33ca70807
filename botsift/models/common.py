"""Shared pieces of every learner: feature vectors, scoring, saving.

Training rows are never collected: every fit is a distributed Spark ML job
over the model-input table, and scores keep the account key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.schemas import MODEL_FEATURES

KEY = "id_str"
LABEL = "label"


def check_features(features: Sequence[str], key: str = KEY, label: str = LABEL) -> list[str]:
    """The predictor list; the label and the key can never be predictors."""
    bad = {key, label} & set(features)
    if bad:
        raise ValueError(f"not allowed as features: {sorted(bad)}")
    return list(features)


def assembler(features: Sequence[str] = MODEL_FEATURES, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=check_features(features), outputCol=output, handleInvalid="keep")


def with_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Spark ML wants a double label column."""
    return df.withColumn("_y", F.col(label).cast("double"))


def bot_probability(col: str = "probability"):
    """Probability of class 1 from Spark ML's probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def score(model: Transformer, df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """``key, label, probability, prediction`` with prediction 1 iff probability > 0.5."""
    out = model.transform(df)
    p = bot_probability("probability")
    return out.select(key, F.col(label).cast("int").alias(label), p.alias("probability"),
                      (p > 0.5).cast("int").alias("prediction"))


def save(model, path: str) -> None:
    """Save a Spark ML model, or one of this package's tree ensembles."""
    if hasattr(model, "write"):
        model.write().overwrite().save(path)
    else:
        model.save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_like(model, path: str):
    """Load a model saved by :func:`save` as the same kind as ``model``."""
    if hasattr(model, "write"):
        return PipelineModel.load(path)
    return type(model).load(path)


def train_rows(model_input: DataFrame) -> DataFrame:
    return model_input.filter(F.col("split") == "train")


def test_rows(model_input: DataFrame) -> DataFrame:
    return model_input.filter(F.col("split") == "test")
