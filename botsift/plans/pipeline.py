"""The whole bot-detection run as restartable stages.

Stages: prepared accounts -> profile features; posts -> activity features;
both -> model input (join, zero fill, stratified split) -> boosted model ->
test scores -> report.  Every stage writes a Parquet table (or a saved model)
under the run folder.  A stage whose output carries Spark's ``_SUCCESS``
commit marker is complete and is reused on restart; anything else is partial
and is replaced by an overwrite, so a stopped run resumes where it stopped
and reaches the same tables as an uninterrupted one.  Stages are never reused
for other input tables or settings than they were made from.
"""

from __future__ import annotations

import hashlib
import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.models import boosting
from botsift.models.common import score, test_rows, train_rows
from botsift.operators import accounts as acc
from botsift.operators import activity as act
from botsift.operators import dataset as ds
from botsift.operators import scores as sc
from botsift.session import join_path, use_utc
from botsift.sources.tables import is_complete, table_path, table_version, write_table

log = logging.getLogger(__name__)

STAGES = ["prepared_accounts", "profile_features", "activity_features", "model_input",
          "model", "test_scores", "report"]


def input_versions(spark: SparkSession, folder: str) -> list[str]:
    """The versions of the tables that a run reads; they change when a table is written again."""
    return [table_version(spark, table_path(folder, name)) for name in ("accounts", "account_labels", "posts")]


@dataclass
class BotDetectionRun:
    """One run over input tables ``accounts``, ``account_labels`` and ``posts``."""
    spark: SparkSession
    inputs: str
    out: str
    test_size: float = 0.2
    seed: int = 1
    booster: boosting.BoostingSettings = field(default_factory=boosting.BoostingSettings)
    reused: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        use_utc(self.spark)
        self._inputs = [self.inputs, *input_versions(self.spark, self.inputs)]

    def _input(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.inputs, name))

    def path(self, stage: str) -> str:
        """The stage's folder; its name changes with the input tables and the settings that the stage depends on."""
        made_from = list(self._inputs)
        if STAGES.index(stage) >= STAGES.index("model_input"):
            made_from += [self.test_size, self.seed]
        if STAGES.index(stage) >= STAGES.index("model"):
            made_from.append(self.booster)
        name = f"{stage}-{hashlib.sha1(repr(made_from).encode()).hexdigest()[:12]}"
        return table_path(self.out, name) if stage != "model" else join_path(self.out, name)

    def _stage(self, stage: str, build) -> DataFrame:
        path = self.path(stage)
        if is_complete(self.spark, path):
            self.reused.append(stage)
        else:
            started = time.time()
            write_table(build(), path)
            self.written.append(stage)
            log.info("stage %s written in %.1f s", stage, time.time() - started)
        return self.spark.read.parquet(path)

    def prepared_accounts(self) -> DataFrame:
        return self._stage("prepared_accounts", lambda: acc.prepare_labelled_accounts(
            self._input("accounts"), self._input("account_labels")))

    def profile_features(self) -> DataFrame:
        return self._stage("profile_features", lambda: acc.profile_features(self.prepared_accounts()))

    def activity_features(self) -> DataFrame:
        return self._stage("activity_features", lambda: act.activity_features(self._input("posts")))

    def model_input(self) -> DataFrame:
        return self._stage("model_input", lambda: ds.build_model_input(
            self.profile_features(), self.activity_features(), self.test_size, self.seed))

    def model(self):
        path = self.path("model")
        if is_complete(self.spark, join_path(path, "stopping")):
            self.reused.append("model")
        else:
            fit = boosting.train_boosted(train_rows(self.model_input()), self.booster)
            boosting.save_boosted(fit, path)
            self.written.append("model")
        return boosting.load_boosted(path)

    def test_scores(self) -> DataFrame:
        return self._stage("test_scores", lambda: score(self.model(), test_rows(self.model_input())))

    def report(self) -> DataFrame:
        return self._stage("report", lambda: sc.classification_report(
            self.test_scores(), y="label", pred="prediction"))


def weighted_f1(report: DataFrame) -> float:
    """The headline number: support-weighted f1 from a report table."""
    row = report.filter(F.col("class") == "weighted avg").select("f1").first()
    return float(row[0]) if row else 0.0
