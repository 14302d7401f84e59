"""Exact ROC AUC and average precision at scale, without a global sort on one task.

Both metrics need, for every distinct score ``s``, the positives and
negatives scoring strictly below ``s``.  The computation is:

1. reduce the scored rows to one row per distinct score (map-side combined, so
   heavily tied scores cost nothing);
2. cut the distinct scores into range buckets of roughly equal size, with
   edges from Spark's approximate quantile sketch;
3. total each bucket (a table of at most a few thousand rows) and turn the
   totals into per-bucket offsets with a window over that small table;
4. finish the running sums inside each bucket with a window partitioned by
   bucket, then add the offsets.

Every step is a DataFrame aggregation or window; the largest task holds one
bucket of distinct scores.  Ties count half in the AUC, as in the
Mann–Whitney statistic, and average precision is the step sum
``Σ (recall_k − recall_{k−1}) · precision_k`` over distinct scores taken in
descending order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize

# Distinct scores per bucket of the within-bucket window.
SCORES_PER_BUCKET = 500_000


def score_counts(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct non-null score of each group with its positive and negative counts."""
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("s"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
        )
    )


def cumulative_below(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``pos_below``, ``neg_below`` (strictly lower scores) and totals ``P``, ``N`` of each group.

    The counts are stored first, since the bucket edges and the sums both need them.
    """
    counts = materialize(counts)
    n_buckets = math.ceil(counts.count() / SCORES_PER_BUCKET)
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        edges = sorted(set(counts.approxQuantile("s", probs, 0.5 / n_buckets)))
        bucketed = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="s", outputCol="_b").transform(counts)
        bucketed = bucketed.withColumn("bucket", F.col("_b").cast("int")).drop("_b")
    else:
        bucketed = counts.withColumn("bucket", F.lit(0))
    # The windows below span the bucket totals: one row per group and bucket.
    group = Window.partitionBy(*by)
    below_bucket = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*by, "bucket")
        .agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
        .select(
            *by,
            "bucket",
            F.coalesce(F.sum("b_pos").over(below_bucket), F.lit(0)).alias("off_pos"),
            F.coalesce(F.sum("b_neg").over(below_bucket), F.lit(0)).alias("off_neg"),
            F.sum("b_pos").over(group).alias("P"),
            F.sum("b_neg").over(group).alias("N"),
        )
    )
    within = Window.partitionBy(*by, "bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(offsets, [*by, "bucket"], "inner").select(
        *by,
        "s",
        "pos",
        "neg",
        (F.col("off_pos") + F.coalesce(F.sum("pos").over(within), F.lit(0))).alias("pos_below"),
        (F.col("off_neg") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_below"),
        "P",
        "N",
    )


def ranking_metrics(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """``n_rows, n_positive, auc, average_precision`` of ``score`` against a 0/1 ``label``.

    One row, or one per group of the columns ``by``, which hold no nulls.  ``auc`` is null
    when a class is empty; ``average_precision`` is null when there is no positive.  Rows
    with a null score are ignored.
    """
    cum = cumulative_below(score_counts(scored, score, label, by), by)
    tp = (F.col("P") - F.col("pos_below")).cast("double")
    fp = (F.col("N") - F.col("neg_below")).cast("double")
    totals = cum.groupBy(*by).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
        F.sum("pos").alias("n_positive"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_auc_num"),
        F.sum(F.col("pos") * (tp / (tp + fp))).alias("_ap_num"),
    )
    n_neg = F.col("n_rows") - F.col("n_positive")
    return totals.select(
        *by,
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_positive"), F.lit(0)).cast("long").alias("n_positive"),
        F.when(
            (F.col("n_positive") > 0) & (n_neg > 0),
            F.col("_auc_num") / (F.col("n_positive").cast("double") * n_neg.cast("double")),
        ).alias("auc"),
        F.when(F.col("n_positive") > 0, F.col("_ap_num") / F.col("n_positive").cast("double")).alias(
            "average_precision"
        ),
    )


def roc_auc(scored: DataFrame, score: str, label: str) -> float | None:
    """Exact ROC AUC as a Python float (ties count half)."""
    row = ranking_metrics(scored, score, label).first()
    return None if row is None else row["auc"]


def ranking_metrics_sql(scored_sql: str, score: str, label: str) -> str:
    """Reference SQL of :func:`ranking_metrics` over a subquery of scored rows."""
    return f"""
WITH c AS (
    SELECT CAST({score} AS DOUBLE) AS s, CAST(sum(CASE WHEN {label} = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pos,
           CAST(sum(CASE WHEN {label} = 1 THEN 0 ELSE 1 END) AS BIGINT) AS neg
    FROM ({scored_sql}) WHERE {score} IS NOT NULL GROUP BY 1
),
w AS (
    SELECT s, pos, neg,
           coalesce(sum(pos) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
           coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
           sum(pos) OVER () AS P, sum(neg) OVER () AS N
    FROM c
),
t AS (
    SELECT sum(pos + neg) AS n_rows, sum(pos) AS n_positive,
           sum(pos * (neg_below + 0.5 * neg)) AS auc_num,
           sum(pos * (CAST(P - pos_below AS DOUBLE) / CAST((P - pos_below) + (N - neg_below) AS DOUBLE))) AS ap_num
    FROM w
)
SELECT CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_positive, 0) AS BIGINT) AS n_positive,
       CASE WHEN n_positive > 0 AND n_rows - n_positive > 0
            THEN auc_num / (CAST(n_positive AS DOUBLE) * CAST(n_rows - n_positive AS DOUBLE)) END AS auc,
       CASE WHEN n_positive > 0 THEN ap_num / CAST(n_positive AS DOUBLE) END AS average_precision
FROM t
"""
