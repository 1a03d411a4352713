"""Jobs over the saved two-class random forest: node tables, tree export and scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.models import evaluation as ev
from wakeline.models import trees
from wakeline.session import run_dir
from wakeline.sources import sinks
from wakeline.sources.tables import current_reports, read_table

FOREST_LABELS = ["37", "51"]


def _forest(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "forest_nodes"),
        read_table(spark, data_dir, "forest_features"),
        read_table(spark, data_dir, "forest_labels"),
    )


def forest_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the saved forest, with split feature and predicted class named."""
    return trees.node_table(*_forest(spark, data_dir)).drop("_cats")


def tree_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex table of the forest's first tree."""
    return trees.tree_vertices(trees.node_table(*_forest(spark, data_dir)), 0)


def tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge table of the forest's first tree."""
    return trees.tree_edges(trees.node_table(*_forest(spark, data_dir)), 0)


def export_forest_graph(spark: SparkSession, data_dir: str, output: str | None = None, tree_id: int = 0) -> DataFrame:
    """Read the saved forest, name features and classes, and write one tree as vertex and edge tables.

    Returns the written vertex table.
    """
    output = output or run_dir(spark, "forest_graph")
    table = trees.node_table(*_forest(spark, data_dir))
    sinks.write_table(trees.tree_vertices(table, tree_id), os.path.join(output, "vertices"))
    sinks.write_table(trees.tree_edges(table, tree_id), os.path.join(output, "edges"))
    return spark.read.parquet(os.path.join(output, "vertices"))


def score_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports with all four features, scored by the saved forest."""
    nodes, features, labels = _forest(spark, data_dir)
    rows = current_reports(spark, data_dir).select("MMSI", "BaseDateTime", "VesselType", "LAT", "LON", "SOG", "Heading")
    rows = rows.where(F.col("LAT").isNotNull() & F.col("LON").isNotNull() & F.col("SOG").isNotNull() & F.col("Heading").isNotNull())
    return trees.score_forest(rows, nodes, features, labels).select(
        "MMSI", "BaseDateTime", "VesselType", "LAT", "LON", "SOG", "Heading", "prob_1", "prediction", "predicted_label"
    )


def _two_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with_saved_forest(spark, data_dir).where(F.col("VesselType").isin(37, 51)).withColumn(
        "true_label", F.col("VesselType").cast("string")
    )


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True by predicted type counts of the saved forest on pleasure-craft and rescue reports."""
    return ev.confusion_counts(_two_class_scores(spark, data_dir), "true_label", "predicted_label", FOREST_LABELS)


def forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pleasure-craft and rescue reports whose type the saved forest predicts."""
    return ev.accuracy_table(_two_class_scores(spark, data_dir), "true_label", "predicted_label")


def forest_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of the saved forest on pleasure-craft and rescue reports."""
    return ev.weighted_f1_table(forest_confusion_matrix(spark, data_dir))


def forest_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the saved forest's index-1 probability, positives being that class's type."""
    labels = read_table(spark, data_dir, "forest_labels")
    positive = labels.where(F.col("prediction") == 1.0).first()["label"]
    scored = _two_class_scores(spark, data_dir).select(
        (F.col("true_label") == F.lit(positive)).alias("is_positive"), F.col("prob_1").alias("score")
    )
    return ev.roc_auc_table(scored)
