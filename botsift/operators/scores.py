"""Evaluation of stored model scores against first labels.

Scores are re-crawled: each (account, model) keeps its most recent score.  All
per-model metrics are conditional counts in ONE grouped aggregation, so any
number of accounts reduces to a handful of numbers per model.  Pairwise
model comparisons pivot predictions to one row per account (one column per
model; the model list is small and read once) and sum products per pair, so
no join ever emits pairs of rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.operators.labels import labelled_classes

THRESHOLDS = [k / 20 for k in range(1, 20)]
CLIP = 1e-15


def latest_scores(scores: DataFrame) -> DataFrame:
    """Most recent score per (account, model); NaN reported as null."""
    latest = (scores.groupBy("id_str", "model")
              .agg(F.max_by("probability", "scored_at").alias("probability"),
                   F.max("scored_at").alias("scored_at")))
    p = F.col("probability")
    return latest.select("id_str", "model", F.when(~F.isnan(p), p).alias("probability"), "scored_at")


def predictions(scores: DataFrame) -> DataFrame:
    """Latest non-null probabilities with the hard prediction ``p > 0.5``."""
    return (latest_scores(scores).filter(F.col("probability").isNotNull())
            .select("id_str", "model", "probability",
                    (F.col("probability") > 0.5).cast("int").alias("prediction")))


def labelled_predictions(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Predictions of labelled accounts with ``truth`` from the first label."""
    truth = labelled_classes(labels).select(F.col("id").alias("id_str"), F.col("class").alias("truth"))
    return predictions(scores).join(truth, "id_str", "inner")


def _confusion(df: DataFrame, group: list[str], y: str, pred: str) -> DataFrame:
    yc, pc = F.col(y), F.col(pred)
    return df.groupBy(*group).agg(
        F.count(F.when((yc == 1) & (pc == 1), 1)).alias("tp"),
        F.count(F.when((yc == 0) & (pc == 1), 1)).alias("fp"),
        F.count(F.when((yc == 0) & (pc == 0), 1)).alias("tn"),
        F.count(F.when((yc == 1) & (pc == 0), 1)).alias("fn"),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _safe_div(2 * p * r, p + r)


def report_from_confusion(conf: DataFrame, group: list[str]) -> DataFrame:
    """Per-class precision, recall, f1 and support plus accuracy, macro and weighted
    averages, from confusion counts; a zero denominator gives 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    acc = _safe_div(tp + tn, total)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    def wavg(a: Column, b: Column) -> Column:
        return _safe_div(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), total),
    )
    return conf.select(*group, F.inline(rows))


def classification_report(df: DataFrame, y: str = "truth", pred: str = "prediction",
                          group: list[str] | None = None) -> DataFrame:
    group = list(group or [])
    return report_from_confusion(_confusion(df, group, y, pred), group)


def weighted_f1_by_model(lp: DataFrame) -> DataFrame:
    """Bot-class, other-class and support-weighted f1 per model."""
    conf = _confusion(lp, ["model"], "truth", "prediction")
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    f1_bot = _safe_div(2 * tp, 2 * tp + fp + fn)
    f1_human = _safe_div(2 * tn, 2 * tn + fn + fp)
    total = tp + fp + tn + fn
    return conf.select(
        "model", total.cast("long").alias("accounts"), f1_bot.alias("f1_bot"), f1_human.alias("f1_human"),
        _safe_div(f1_bot * (tp + fn) + f1_human * (tn + fp), total).alias("f1_weighted"))


def log_loss(y: Column, p: Column) -> Column:
    """Per-row log loss with the probability clipped to [1e-15, 1 - 1e-15]."""
    q = F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def log_loss_by_model(lp: DataFrame) -> DataFrame:
    return (lp.groupBy("model")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.avg(log_loss(F.col("truth").cast("double"), F.col("probability"))).alias("log_loss")))


def threshold_sweep(lp: DataFrame, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """tp, fp, tn, fn per (model, threshold): 4 x 19 conditional counts in one pass."""
    y, p = F.col("truth"), F.col("probability")
    aggs = []
    for i, t in enumerate(thresholds):
        hit = p > F.lit(t)
        aggs += [F.count(F.when(hit & (y == 1), 1)).alias(f"tp{i}"),
                 F.count(F.when(hit & (y == 0), 1)).alias(f"fp{i}"),
                 F.count(F.when(~hit & (y == 0), 1)).alias(f"tn{i}"),
                 F.count(F.when(~hit & (y == 1), 1)).alias(f"fn{i}")]
    wide = lp.groupBy("model").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                               F.col(f"fp{i}").alias("fp"), F.col(f"tn{i}").alias("tn"),
                               F.col(f"fn{i}").alias("fn"))
                      for i, t in enumerate(thresholds)])
    return wide.select("model", F.inline(cells))


def calibration_bins(lp: DataFrame, bins: int = 10) -> DataFrame:
    """Accounts, mean probability and observed bot rate per probability decile."""
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return (lp.groupBy("model", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.avg("probability").alias("mean_probability"),
                 F.avg(F.col("truth").cast("double")).alias("bot_rate")))


def majority_vote(lp: DataFrame) -> DataFrame:
    """Per labelled account: models with a prediction, bot votes, and the vote
    (1 iff more than half; a tie is 0)."""
    agg = (lp.groupBy("id_str")
           .agg(F.max("truth").alias("label"), F.count(F.lit(1)).cast("int").alias("n_models"),
                F.sum("prediction").cast("int").alias("votes")))
    return agg.withColumn("vote", (2 * F.col("votes") > F.col("n_models")).cast("int"))


def model_names(df: DataFrame) -> list[str]:
    """Distinct model names (a handful) in text order."""
    return sorted(r[0] for r in df.select("model").distinct().collect())


def _wide(df: DataFrame, models: list[str], extra: list[str]) -> DataFrame:
    """One row per account; the prediction of the i-th model is in column ``p{i}``, whatever the model's name."""
    wide = df.groupBy("id_str", *extra).pivot("model", models).agg(F.first("prediction"))
    return wide.toDF("id_str", *extra, *(f"p{i}" for i in range(len(models))))


def prediction_correlation(preds: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Pearson correlation of 0/1 predictions for every model pair, over accounts
    predicted by both; null for a constant column or fewer than two accounts."""
    models = models or model_names(preds)
    wide = _wide(preds, models, [])
    aggs, pairs = [], list(combinations(models, 2))
    for i, (a, b) in enumerate(pairs):
        pa, pb = (F.col(f"p{models.index(m)}") for m in (a, b))
        both = pa.isNotNull() & pb.isNotNull()
        x, y = F.when(both, pa.cast("double")), F.when(both, pb.cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.covar_pop(x, y).alias(f"c{i}"),
                 F.stddev_pop(x).alias(f"sx{i}"), F.stddev_pop(y).alias(f"sy{i}")]
    if not pairs:
        return preds.sparkSession.createDataFrame([], "model_a string, model_b string, accounts long, r double")
    row = wide.agg(*aggs)
    cells = []
    for i, (a, b) in enumerate(pairs):
        n, c, sx, sy = (F.col(f"{k}{i}") for k in ("n", "c", "sx", "sy"))
        r = F.when((n >= 2) & (sx > 0) & (sy > 0), c / (sx * sy))
        cells.append(F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                              n.alias("accounts"), r.alias("r")))
    return row.select(F.inline(F.array(*cells)))


def model_agreement(lp: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Per model pair: shared labelled accounts, agreements and joint errors."""
    models = models or model_names(lp)
    wide = _wide(lp, models, ["truth"])
    pairs = list(combinations(models, 2))
    if not pairs:
        return lp.sparkSession.createDataFrame(
            [], "model_a string, model_b string, accounts long, agree long, both_wrong long, agree_share double")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        pa, pb = (F.col(f"p{models.index(m)}") for m in (a, b))
        both = pa.isNotNull() & pb.isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"),
                 F.count(F.when(both & (pa == pb), 1)).alias(f"g{i}"),
                 F.count(F.when(both & (pa != F.col("truth")) & (pb != F.col("truth")), 1))
                 .alias(f"w{i}")]
    row = wide.agg(*aggs)
    cells = [F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                      F.col(f"n{i}").alias("accounts"), F.col(f"g{i}").alias("agree"),
                      F.col(f"w{i}").alias("both_wrong"),
                      F.try_divide(F.col(f"g{i}").cast("double"), F.col(f"n{i}")).alias("agree_share"))
             for i, (a, b) in enumerate(pairs)]
    return row.select(F.inline(F.array(*cells)))


def roc_auc_by_model(lp: DataFrame, ranges: int | None = None) -> DataFrame:
    """Exact ROC AUC per model with ties counted one half (Mann-Whitney form).

    Scores collapse to distinct (model, probability) cells with positive and
    negative counts, which are range-partitioned in that order, so a model with
    most scores near 0 is cut into several ranges.  Each (range, model) piece
    credits its positives with the negatives below them in the piece; those of
    earlier pieces are added from the small table of pieces.
    """
    n = ranges or int(lp.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    y = F.col("truth")
    cells = (lp.groupBy("model", "probability")
             .agg(F.count(F.when(y == 1, 1)).alias("pos"), F.count(F.when(y == 0, 1)).alias("neg"))
             .repartitionByRange(n, "model", "probability").withColumn("_range", F.spark_partition_id()))
    below = F.sum("neg").over(Window.partitionBy("_range", "model").orderBy("probability")
                              .rowsBetween(Window.unboundedPreceding, -1))
    pieces = (cells.withColumn("_below", F.coalesce(below, F.lit(0)))
              .groupBy("_range", "model")
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                   F.sum(F.col("pos") * (F.col("_below") + 0.5 * F.col("neg"))).alias("_inside")))
    earlier = F.sum("neg").over(Window.partitionBy("model").orderBy("_range")
                                .rowsBetween(Window.unboundedPreceding, -1))
    agg = (pieces.withColumn("_earlier", F.coalesce(earlier, F.lit(0)))
           .groupBy("model")
           .agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                F.sum(F.col("_inside") + F.col("pos") * F.col("_earlier")).alias("_credit")))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_credit") / (F.col("positives") * F.col("negatives")))
    return agg.select("model", F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("auc"))


LATEST_SCORES_SQL = """
SELECT id_str, model, CASE WHEN isnan(probability) THEN NULL ELSE probability END AS probability, scored_at
FROM model_scores QUALIFY row_number() OVER (PARTITION BY id_str, model ORDER BY scored_at DESC) = 1
"""

LABELLED_PREDICTIONS_SQL = f"""
SELECT s.id_str, s.model, s.probability, CAST(s.probability > 0.5 AS INTEGER) AS prediction,
       CAST(CASE WHEN l.label = 'bot' THEN 1 ELSE 0 END AS INTEGER) AS truth
FROM ({LATEST_SCORES_SQL}) s
JOIN (SELECT id, label FROM account_labels
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1) l ON l.id = s.id_str
WHERE s.probability IS NOT NULL
"""

LOG_LOSS_BY_MODEL_SQL = f"""
SELECT model, count(*) AS accounts,
       avg(-(truth * ln(least(greatest(probability, 1e-15), 1 - 1e-15))
             + (1 - truth) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS log_loss
FROM ({LABELLED_PREDICTIONS_SQL}) GROUP BY model
"""

WEIGHTED_F1_BY_MODEL_SQL = f"""
WITH c AS (
  SELECT model, count(*) FILTER (WHERE truth = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE truth = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE truth = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE truth = 1 AND prediction = 0) AS fn
  FROM ({LABELLED_PREDICTIONS_SQL}) GROUP BY model),
f AS (SELECT model, tp + fp + tn + fn AS accounts, tp, fp, tn, fn,
      coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_bot,
      coalesce(2.0 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f1_human FROM c)
SELECT model, accounts, f1_bot, f1_human,
       coalesce((f1_bot * (tp + fn) + f1_human * (tn + fp)) / nullif(accounts, 0), 0) AS f1_weighted
FROM f
"""

MAJORITY_VOTE_SQL = f"""
SELECT id_str, max(truth) AS label, CAST(count(*) AS INTEGER) AS n_models,
       CAST(sum(prediction) AS INTEGER) AS votes,
       CAST(2 * sum(prediction) > count(*) AS INTEGER) AS vote
FROM ({LABELLED_PREDICTIONS_SQL}) GROUP BY id_str
"""

CALIBRATION_BINS_SQL = f"""
SELECT model, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS accounts,
       avg(probability) AS mean_probability, avg(CAST(truth AS DOUBLE)) AS bot_rate
FROM ({LABELLED_PREDICTIONS_SQL}) GROUP BY ALL
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT model, t.k / 20.0 AS threshold,
       count(*) FILTER (WHERE probability > t.k / 20.0 AND truth = 1) AS tp,
       count(*) FILTER (WHERE probability > t.k / 20.0 AND truth = 0) AS fp,
       count(*) FILTER (WHERE NOT probability > t.k / 20.0 AND truth = 0) AS tn,
       count(*) FILTER (WHERE NOT probability > t.k / 20.0 AND truth = 1) AS fn
FROM ({LABELLED_PREDICTIONS_SQL}), (SELECT range AS k FROM range(1, 20)) t
GROUP BY model, t.k
"""

ROC_AUC_BY_MODEL_SQL = f"""
WITH lp AS ({LABELLED_PREDICTIONS_SQL}),
r AS (SELECT model, truth, rank() OVER (PARTITION BY model ORDER BY probability) AS lo,
             count(*) OVER (PARTITION BY model, probability) AS ties FROM lp)
SELECT model, count(*) FILTER (WHERE truth = 1) AS positives, count(*) FILTER (WHERE truth = 0) AS negatives,
  CASE WHEN count(*) FILTER (WHERE truth = 1) > 0 AND count(*) FILTER (WHERE truth = 0) > 0 THEN
    (sum(CASE WHEN truth = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END)
     - count(*) FILTER (WHERE truth = 1) * (count(*) FILTER (WHERE truth = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE truth = 1) * count(*) FILTER (WHERE truth = 0)) END AS auc
FROM r GROUP BY model
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (
  SELECT model, count(*) FILTER (WHERE truth = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE truth = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE truth = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE truth = 1 AND prediction = 0) AS fn
  FROM ({LABELLED_PREDICTIONS_SQL}) GROUP BY model),
m AS (SELECT model, tn + fp AS s0, tp + fn AS s1, tp + fp + tn + fn AS n,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
        coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS acc FROM c),
g AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
        coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT model, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM g
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM g
UNION ALL SELECT model, 'accuracy', acc, acc, acc, n FROM g
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM g
UNION ALL SELECT model, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM g
"""

_PREDICTIONS_SQL = f"""
SELECT id_str, model, CAST(probability > 0.5 AS INTEGER) AS prediction
FROM ({LATEST_SCORES_SQL}) WHERE probability IS NOT NULL
"""

PREDICTION_CORRELATION_SQL = f"""
WITH p AS ({_PREDICTIONS_SQL}),
pairs AS (SELECT a.model AS model_a, b.model AS model_b, CAST(a.prediction AS DOUBLE) AS x,
                 CAST(b.prediction AS DOUBLE) AS y
          FROM p a JOIN p b ON a.id_str = b.id_str AND a.model < b.model)
SELECT model_a, model_b, count(*) AS accounts,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
FROM pairs GROUP BY model_a, model_b
"""

MODEL_AGREEMENT_SQL = f"""
WITH p AS ({LABELLED_PREDICTIONS_SQL}),
pairs AS (SELECT a.model AS model_a, b.model AS model_b, a.prediction AS x, b.prediction AS y, a.truth
          FROM p a JOIN p b ON a.id_str = b.id_str AND a.model < b.model)
SELECT model_a, model_b, count(*) AS accounts, count(*) FILTER (WHERE x = y) AS agree,
       count(*) FILTER (WHERE x <> truth AND y <> truth) AS both_wrong,
       count(*) FILTER (WHERE x = y) / count(*) AS agree_share
FROM pairs GROUP BY model_a, model_b
"""
