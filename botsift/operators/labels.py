"""Account labels: first-row rule, labelling join and label quality reports.

The labels file repeats ids, sometimes with disagreeing labels; the first line
of an id wins.  "First" is the smallest ``line_no`` captured when the file was
read, so the rule holds however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions import is_bot
from botsift.operators.ordered import running_totals


def first_labels(labels: DataFrame, key: str = "id", order: str = "line_no") -> DataFrame:
    """One row per id: the label on its earliest line (``label`` may be null).

    A plain grouped ``min_by`` with map-side partial aggregation: each task
    reduces its ids before the shuffle, so a hot id costs one row per task.
    """
    return (labels.groupBy(key)
            .agg(F.min_by("label", order).alias("label"), F.min(order).alias("first_line")))


def label_accounts(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of accounts with their first label on exact id text."""
    first = first_labels(labels).select(F.col("id").alias("id_str"), "label")
    return accounts.join(first, "id_str", "inner")


def labelled_classes(labels: DataFrame) -> DataFrame:
    """``(id, class)`` with class 1 iff the first label is exactly ``bot``."""
    return first_labels(labels).select("id", is_bot(F.col("label")).alias("class"))


def doubted_labels(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Scored accounts ranked by ``doubt``, the distance between ``label`` and ``probability``.

    ``other_labels`` counts the account's label rows of the other class.
    """
    rows = labels.select(F.col("id").alias("id_str"), F.coalesce(is_bot(F.col("label")), F.lit(0)).alias("class"))
    classes = rows.groupBy("id_str").agg(F.count_if(F.col("class") == 1).alias("bots"), F.count_if(F.col("class") != 1).alias("others"))
    other = F.coalesce(F.when(F.col("label") == 1, F.col("others")).otherwise(F.col("bots")), F.lit(0))
    doubt = F.abs(F.col("label") - F.col("probability"))
    found = scored.join(classes, "id_str", "left").select("id_str", "label", other.alias("other_labels"), "probability", doubt.alias("doubt"))
    ranked = running_totals(found.withColumn("_one", F.lit(1)), [], [F.desc("doubt"), F.asc("id_str")], {"rank": "_one"})
    return ranked.select("id_str", "label", "other_labels", "probability", "doubt", F.col("rank").cast("int").alias("rank"))


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Ids labelled with at least two distinct values (null is a value), with the kept label."""
    agg = (labels.groupBy("id")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("label").alias("non_null_labels"),
                F.max(F.col("label").isNull().cast("int")).alias("has_null"),
                F.min("line_no").alias("first_line"),
                F.min_by("label", "line_no").alias("first_label")))
    labels_col = (F.col("non_null_labels") + F.col("has_null")).cast("long")
    return (agg.withColumn("labels", labels_col)
            .filter(F.col("labels") >= 2)
            .select("id", "rows", "labels", "first_line", "first_label"))


def unmatched_labels_and_accounts(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Label ids with no account (``label_only``) and accounts with no label (``account_only``)."""
    per_id = labels.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    ids = accounts.select(F.col("id_str").alias("id"))
    label_only = (per_id.join(ids, "id", "left_anti")
                  .select("id", F.lit("label_only").alias("side"), "lines"))
    account_only = (ids.join(per_id.select("id"), "id", "left_anti")
                    .select("id", F.lit("account_only").alias("side"), F.lit(0).cast("long").alias("lines")))
    return label_only.unionByName(account_only)


def label_value_counts(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """How many labelled accounts keep each label value (exact text, null its own value)."""
    kept = label_accounts(accounts.select("id_str"), labels)
    return (kept.groupBy("label").agg(F.count(F.lit(1)).alias("accounts"))
            .select("label", "accounts", is_bot(F.col("label")).alias("is_bot")))


FIRST_LABELS_SQL = """
SELECT id, label, line_no AS first_line FROM account_labels
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
"""

LABEL_CONFLICTS_SQL = """
SELECT id, count(*) AS rows,
       CAST(count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS labels,
       min(line_no) AS first_line, arg_min_null(label, line_no) AS first_label
FROM account_labels GROUP BY id
HAVING count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) >= 2
"""

UNMATCHED_LABELS_AND_ACCOUNTS_SQL = """
SELECT id, 'label_only' AS side, count(*) AS lines FROM account_labels
WHERE id NOT IN (SELECT id_str FROM accounts) GROUP BY id
UNION ALL
SELECT id_str AS id, 'account_only' AS side, CAST(0 AS BIGINT) AS lines FROM accounts
WHERE id_str NOT IN (SELECT id FROM account_labels)
"""

LABEL_VALUE_COUNTS_SQL = """
WITH first AS (SELECT id, arg_min_null(label, line_no) AS label FROM account_labels GROUP BY id)
SELECT f.label, count(*) AS accounts, CAST(CASE WHEN f.label = 'bot' THEN 1 ELSE 0 END AS INTEGER) AS is_bot
FROM first f JOIN accounts a ON a.id_str = f.id
GROUP BY f.label
"""
