"""How far the distributions of posting features moved between two periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.operators.activity import activity_features
from botsift.operators.ordered import running_totals
from botsift.schemas import ACTIVITY_FEATURES

Period = tuple[dt.datetime, dt.datetime]


def feature_drift(posts: DataFrame, old: Period, new: Period, digits: int = 6) -> DataFrame:
    """Per posting feature, the greatest distance between its cumulative distributions in two periods.

    A period runs from its first time up to its second.  Features are computed
    from the posts of one period only and rounded to ``digits`` decimals;
    authors without a value don't count.  ``distance`` is null if a period has
    no value at all.
    """
    values = None
    for name, (start, end) in (("old", old), ("new", new)):
        features = activity_features(posts.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))))
        each = features.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), digits).alias("value"))
                                                   for c in ACTIVITY_FEATURES])).alias("x"))
        part = each.select("x.*", F.lit(int(name == "old")).alias("old"), F.lit(int(name == "new")).alias("new"))
        values = part if values is None else values.union(part)
    counts = values.where("value is not null").groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    totals = running_totals(counts, ["feature"], [F.asc("value")], {"old_so_far": "old", "new_so_far": "new"})
    all_of = counts.groupBy("feature").agg(F.sum("old").alias("authors_old"), F.sum("new").alias("authors_new"))
    apart = F.abs(F.try_divide("old_so_far", "authors_old") - F.try_divide("new_so_far", "authors_new"))
    found = totals.join(F.broadcast(all_of), "feature").groupBy("feature", "authors_old", "authors_new").agg(F.max(apart).alias("distance"))
    names = posts.sparkSession.createDataFrame([(c,) for c in ACTIVITY_FEATURES], "feature string")
    return names.join(found, "feature", "left").select("feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("authors_old", "authors_new")], "distance")
