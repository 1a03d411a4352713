"""Classification metrics computed as Spark aggregates.

Every metric reduces the scored rows to small tables first: a confusion
count per (true, predicted) pair, or per distinct score for the ROC area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Score buckets for the distributed prefix sum of the ROC area (scores are probabilities).
AUC_BUCKETS = 1024


def confusion_counts(scored: DataFrame, true_col: str, pred_col: str, labels: list[str]) -> DataFrame:
    """Rows per (true_label, predicted_label) over ``labels`` x ``labels``, zeros included."""
    spark: SparkSession = scored.sparkSession
    counts = scored.groupBy(F.col(true_col).alias("true_label"), F.col(pred_col).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    grid = spark.createDataFrame([(t, p) for t in labels for p in labels], "true_label string, predicted_label string")
    return grid.join(counts, ["true_label", "predicted_label"], "left").select(
        "true_label", "predicted_label", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def confusion_wide(confusion: DataFrame, labels: list[str]) -> DataFrame:
    """The confusion counts as a matrix: one row per true label, one column per predicted label."""
    return (
        confusion.groupBy("true_label").pivot("predicted_label", labels).agg(F.sum("rows"))
        .na.fill(0).orderBy("true_label")
    )


def accuracy_table(scored: DataFrame, true_col: str, pred_col: str) -> DataFrame:
    """rows, correct and accuracy (NULL without rows)."""
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(F.col(true_col) == F.col(pred_col), 1)).cast("long").alias("correct"),
    ).withColumn("accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")))


def accuracy(counts: dict[tuple[str, str], int]) -> float | None:
    """Share of right rows, from the rows of each (true, predicted) pair of labels; None without rows."""
    total = sum(counts.values())
    return sum(n for (true, said), n in counts.items() if true == said) / total if total else None


def weighted_f1_of(counts: dict[tuple[str, str], int]) -> float | None:
    """:func:`weighted_f1_table` of counts that are already gathered."""
    total = sum(counts.values())
    score = 0.0
    for label in sorted({true for true, _ in counts}):
        of_class = sum(n for (true, _), n in counts.items() if true == label)
        said = sum(n for (_, predicted), n in counts.items() if predicted == label)
        score += 2.0 * counts.get((label, label), 0) / (of_class + said) * of_class
    return score / total if total else None


def weighted_f1_table(confusion: DataFrame) -> DataFrame:
    """Per-class 2TP / (2TP + FP + FN), weighted by true class size; NULL without rows."""
    tp = F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("rows")).otherwise(0))
    by_true = confusion.groupBy(F.col("true_label").alias("c")).agg(F.sum("rows").alias("n_true"), tp.alias("tp"))
    by_pred = confusion.groupBy(F.col("predicted_label").alias("c")).agg(F.sum("rows").alias("n_pred"))
    per = by_true.join(by_pred, "c", "full").na.fill(0, ["n_true", "tp", "n_pred"])
    denom = F.col("n_true") + F.col("n_pred")  # 2TP + FP + FN
    f1 = F.when(denom > 0, F.lit(2.0) * F.col("tp") / denom).otherwise(F.lit(0.0))
    return per.agg(
        F.when(F.sum("n_true") > 0, F.sum(f1 * F.col("n_true")) / F.sum("n_true")).alias("weighted_f1")
    )


def weighted_f1_by(counts: DataFrame, group: str, true_col: str, pred_col: str) -> DataFrame:
    """:func:`weighted_f1_table` within each ``group``, from non-zero counts ``rows`` per group and label pair."""
    hit = F.when(F.col(true_col) == F.col(pred_col), F.col("rows")).otherwise(0)
    side = lambda c, true, pred, tp: F.struct(F.col(c).alias("c"), true.alias("n_true"), pred.alias("n_pred"), tp.alias("tp"))
    none, n = F.lit(0).cast("long"), F.col("rows")
    sides = F.inline(F.array(side(true_col, n, none, hit), side(pred_col, none, n, none)))
    per = counts.select(group, sides).groupBy(group, "c").agg(*[F.sum(c).alias(c) for c in ("n_true", "n_pred", "tp")])
    f1 = F.lit(2.0) * F.col("tp") / (F.col("n_true") + F.col("n_pred"))
    return per.groupBy(group).agg((F.sum(f1 * F.col("n_true")) / F.sum("n_true")).alias("weighted_f1"))


def weighted_f1(scored: DataFrame, true_col: str, pred_col: str) -> float | None:
    labels = sorted(
        {r[0] for r in scored.select(F.col(true_col).cast("string")).distinct().collect()}
        | {r[0] for r in scored.select(F.col(pred_col).cast("string")).distinct().collect()}
    )
    conf = confusion_counts(scored, true_col, pred_col, labels)
    return weighted_f1_table(conf).first()["weighted_f1"]


def roc_auc_table(scored: DataFrame, label_col: str = "is_positive",
                  score_col: str = "score") -> DataFrame:
    """Exact area under the ROC curve, tied scores counted one half.

    AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P N).
    Rows are first reduced to one row per distinct score; the running count
    of negatives below each score is a prefix sum within fixed score buckets
    plus the totals of earlier buckets, so no step sorts all rows in one task.
    Returns one row: positives, negatives, auc (NULL when a class is empty).
    """
    per_score = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.sum(F.col(label_col).cast("long")).alias("pos"),
        F.sum((~F.col(label_col)).cast("long")).alias("neg"),
    ).withColumn("bucket", F.least(F.greatest(F.floor(F.col("s") * AUC_BUCKETS), F.lit(-1)), F.lit(AUC_BUCKETS)).cast("int"))
    # At most AUC_BUCKETS + 2 bucket rows: a bounded table.
    bucket_totals = per_score.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg"))
    offsets = bucket_totals.select(
        "bucket",
        F.coalesce(
            F.sum("bucket_neg").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("neg_before_bucket"),
    )
    within = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_before_in_bucket", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(
        F.broadcast(offsets), "bucket"
    )
    below = F.col("neg_before_bucket") + F.col("neg_before_in_bucket")
    agg = ranked.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (below + F.col("neg") / F.lit(2.0))).alias("_num"),
    )
    p, n = F.coalesce("positives", F.lit(0)), F.coalesce("negatives", F.lit(0))
    return agg.select(
        p.alias("positives"), n.alias("negatives"),
        F.when((p > 0) & (n > 0), F.col("_num") / (p * n)).alias("auc"),
    )
