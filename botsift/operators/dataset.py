"""Model input: feature join, missing values, exact stratified split and folds, scaling.

Exact per-class sizes need a rank of every row inside its class.  A window
partitioned by the label alone would put each class in one task, so ranks
are built in two levels instead: a seeded 64-bit hash of the key is cut into
``buckets`` ordered ranges, a small (class, bucket) count table is prefix-summed
(at most classes x buckets rows, broadcast with that bound), and rows are
numbered only inside their (class, bucket) — about n / buckets rows per window.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.schemas import DAY_PARTS, MODEL_FEATURES
from botsift.session import checkpointed

DEFAULT_BUCKETS = 4096


def join_features(profile: DataFrame, activity: DataFrame) -> DataFrame:
    """Inner join of profile and posting features; accounts without posts drop out."""
    return profile.join(activity.withColumnRenamed("user_id", "id_str"), "id_str", "inner")


def attach_features(profile: DataFrame, activity: DataFrame) -> DataFrame:
    """Profile features with the posting features of the same account; accounts without posts stay, with nulls."""
    return profile.join(activity.withColumnRenamed("user_id", "id_str"), "id_str", "left")


def _zero(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).cast(field.dataType).alias(field.name)
    return F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name)


def fill_zero(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Null and NaN features become 0; types are kept."""
    wanted = set(features)
    return df.select(*[_zero(f) if f.name in wanted else F.col(f.name) for f in df.schema.fields])


def seeded_hash(key: Column, seed: int, purpose: str) -> Column:
    """A 64-bit hash of the key, fixed by seed and purpose, independent of row order."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), key)


def rank_within_class(df: DataFrame, key: str, label: str, seed: int, purpose: str,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_rank``: 1-based position of the row in its class by seeded hash order."""
    shift = 64 - max(1, int(math.log2(buckets)))
    h = seeded_hash(F.col(key), seed, purpose)
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        label, "_b",
        (F.sum("_n").over(Window.partitionBy(label).orderBy("_b")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    within = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    ranked = hashed.withColumn("_rn", within)
    # The offsets table has at most (classes x buckets) rows, so broadcasting it is bounded.
    return (ranked.join(F.broadcast(offsets), [label, "_b"])
            .withColumn("_rank", F.col("_off") + F.col("_rn"))
            .drop("_h", "_b", "_rn", "_off"))


def class_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Split ``ceil(share * n)`` among classes by largest remainder, ties to the lower label."""
    n = sum(counts.values())
    total = math.ceil(round(share * n, 9))
    exact = {c: total * k / n for c, k in counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, key: str = "id_str", label: str = "label",
                     test_size: float = 0.2, seed: int = 1,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``split`` ('test' or 'train') with exactly ``ceil(test_size * n)`` test rows,
    shared among classes by largest remainder; a seeded choice within each class.

    Only the per-class row counts (one row per class) reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quota = class_quotas(counts, test_size)
    ranked = rank_within_class(df, key, label, seed, "split", buckets)
    limit = F.lit(0)
    for c, q in quota.items():
        limit = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(limit)
    split = F.when(F.col("_rank") <= limit, "test").otherwise("train")
    return ranked.select(*df.columns, split.alias("split"))


def stratified_folds(df: DataFrame, k: int = 4, key: str = "id_str", label: str = "label",
                     seed: int = 1, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``fold`` 0..k-1: within a class fold sizes differ by at most one, the
    larger folds first; a seeded shuffle decides membership."""
    ranked = rank_within_class(df, key, label, seed, f"folds{k}", buckets)
    return ranked.select(*df.columns, ((F.col("_rank") - 1) % k).cast("int").alias("fold"))


def build_model_input(profile: DataFrame, activity: DataFrame, test_size: float = 0.2,
                      seed: int = 1) -> DataFrame:
    """Join, zero-fill and split: the table every learner trains and tests on.

    The split reads its input three times (class counts, bucket counts, row
    ranks), so the joined features are checkpointed once to the shared folder
    instead of re-running the post aggregation for each read.
    """
    joined = fill_zero(join_features(profile, activity)).select("id_str", "label", *MODEL_FEATURES)
    return stratified_split(checkpointed(joined), "id_str", "label", test_size, seed)


def feature_moments(df: DataFrame, features: Sequence[str], train_col: str = "split",
                    train_value: str = "train") -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each feature over training rows (one
    aggregate row, 2 x features numbers, reaches the driver)."""
    train = df.filter(F.col(train_col) == train_value)
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}


def standardize(df: DataFrame, moments: dict[str, tuple[float | None, float | None]],
                keep: Sequence[str] = ("id_str", "label", "split")) -> DataFrame:
    """``(x - m) / s`` per feature as double, or 0 where ``s`` is 0 or unknown."""
    out = [F.col(c) for c in keep]
    for c, (m, s) in moments.items():
        x = F.col(c).cast("double")
        if m is None or not s:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((x - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*out)


def fill_mean(df: DataFrame, means: dict[str, float | None],
              keep: Sequence[str] = ("id_str", "label", "split")) -> DataFrame:
    """Null and NaN features become their training mean; all features as double."""
    out = [F.col(c) for c in keep]
    for c, m in means.items():
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        out.append(F.coalesce(x, F.lit(m).cast("double")).alias(c))
    return df.select(*out)


def save_moments(spark: SparkSession, moments: dict, path: str) -> None:
    """Keep fitted scaling or imputation statistics as a one-row JSON table."""
    spark.createDataFrame([(json.dumps(moments),)], "moments string").coalesce(1) \
        .write.mode("overwrite").json(path)


def load_moments(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.json(path).first()["moments"])


def with_day_part(model_input: DataFrame) -> tuple[DataFrame, list[str]]:
    """Model input with the creation day part as one column ``day_part`` and its number, and the features it leaves.

    The number is the part's place in the day, and one more for ``unknown``.
    """
    flags = [f"created_at_time_{part}" for part in DAY_PARTS]
    part = F.coalesce(*[F.when(F.col(flag) == 1, F.lit(i)) for i, flag in enumerate(flags)], F.lit(len(DAY_PARTS)))
    names = F.array(*[F.lit(name) for name in (*DAY_PARTS, "unknown")])
    rows = model_input.withColumn("day_part_index", part).withColumn("day_part", F.get(names, F.col("day_part_index")))
    return rows, [*(f for f in MODEL_FEATURES if f not in flags), "day_part_index"]


def index_day_part(df: DataFrame, col: str = "created_at_time") -> DataFrame:
    """Categorical index of the day part: 0 for the most frequent value, ties by
    name; null stays null.  ``StringIndexer`` adds the nominal metadata tree
    learners use for categorical splits."""
    from pyspark.ml.feature import StringIndexer
    indexer = StringIndexer(inputCol=col, outputCol="_idx", handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    model = indexer.fit(df.select(col))
    out = model.transform(df)
    return out.select("id_str", col,
                      F.when(F.col(col).isNotNull(), F.col("_idx")).cast("int").alias("day_part_index"))
