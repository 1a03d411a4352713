"""Ship type models put to use: raw reports and unknown ships labelled, later days scored, depth chosen."""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.arith import mean
from wakeline.functions.hashing import split_hash
from wakeline.models import evaluation as ev
from wakeline.models import experiments as xp
from wakeline.operators.hot_tracks import voyage_points_balanced
from wakeline.operators.training import FIRST_DAY, FOREST_TYPES, LAST_OF_MONTH, POINT_FEATURES, VOYAGE_FEATURES
from wakeline.plans.models import FOREST_EXPERIMENT, report_rows, voyage_month_rows
from wakeline.plans.training import voyage_month
from wakeline.session import at_once, learning_rows, run_dir
from wakeline.sources.tables import current_reports

RESCUE = "51"


def raw_report_model(fitted: PipelineModel, features: list[str]) -> PipelineModel:
    """A fitted classifier as one model from raw rows to label text.

    A SQL step in front leaves out rows that lack a finite feature, a decoder at the end
    names the predicted class. The indexer of training labels has no work left and goes.
    """
    usable = " AND ".join(f"abs({c}) < double('Infinity')" for c in features)
    select = SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE {usable}")
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=fitted.stages[0].labelsArray[0])
    return PipelineModel([select, *fitted.stages[1:], decoder])


def label_raw_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current reports labelled pleasure craft (37) or search and rescue (51) by a saved model.

    The forest is that of the pleasure and rescue study. It is saved with all its steps,
    replacing an older one, and read back to label the reports as they come. Reports
    without a finite position, speed and heading get no row.
    """
    path = os.path.join(output or run_dir(spark, "raw_report_model"), "model")
    rows = report_rows(spark, data_dir).where(F.col("VesselType").isin(FOREST_TYPES)).persist()
    train, _ = xp.hash_split(rows, "row_key", test_fraction=0.25)
    train = train.persist()
    fitted = xp.build_pipeline(FOREST_EXPERIMENT.features, "forest", train.count()).fit(train)
    raw_report_model(fitted, FOREST_EXPERIMENT.features).write().overwrite().save(path)
    train.unpersist()
    rows.unpersist()
    model = PipelineModel.load(path)
    labels = model.stages[-1].getLabels()
    rescue = vector_to_array("probability")[labels.index(RESCUE)] if RESCUE in labels else F.lit(0.0)
    return model.transform(current_reports(spark, data_dir)).select(
        "MMSI", "BaseDateTime", "VesselType", *POINT_FEATURES, rescue.alias("prob_51"), "predicted_label"
    )


def predicted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_label``; their own ``label``, if any, may be one that the model never saw."""
    known = rows.withColumn("label", F.lit(model.stages[0].labelsArray[0][0]))
    return xp.decode(model, model.transform(known)).drop("label")


def infer_unknown_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of ships that never state one, by a vote of the month's decision tree over their voyages."""
    train, _ = xp.hash_split(voyage_month_rows(spark, data_dir), "row_key")
    train = train.persist()
    tree = xp.build_pipeline(VOYAGE_FEATURES, "tree", train.count()).fit(train)
    train.unpersist()
    reports = current_reports(spark, data_dir)
    stated = F.coalesce(F.col("VesselType") != 0, F.lit(False))
    unknown = reports.groupBy("MMSI").agg(F.bool_or(stated).alias("stated")).where("not stated").select("MMSI")
    # Tracks are cut ship by ship, so the other ships can go before.
    points = voyage_points_balanced(reports.join(unknown, "MMSI", "left_semi"))
    voyages = points.groupBy("MMSI", "day", "voyage_id").agg(*[mean(c).alias(c) for c in VOYAGE_FEATURES])
    labelled = predicted(tree, xp.finite_rows(voyages, VOYAGE_FEATURES))
    votes = labelled.groupBy("MMSI", "predicted_label").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("MMSI").agg(
        F.sum("votes").alias("voyages"),
        F.min_by("predicted_label", F.struct(-F.col("votes"), "predicted_label")).alias("predicted_label"),
        F.max("votes").alias("votes"),
    )


def accuracy_on_later_days(
    spark: SparkSession,
    data_dir: str,
    train_days: tuple[dt.date, dt.date] = (FIRST_DAY, dt.date(2019, 1, 21)),
    scored_days: tuple[dt.date, dt.date] = (dt.date(2019, 1, 22), LAST_OF_MONTH),
) -> DataFrame:
    """The month study's models fitted on the voyages of some days and scored on each of some later days.

    Both spans include their ends. ``baseline`` is the accuracy of always saying the
    most frequent class of the training days.
    """
    train = learning_rows(voyage_month(spark, data_dir, *train_days), "learning_rows")
    later = learning_rows(voyage_month(spark, data_dir, *scored_days).withColumnRenamed("label", "truth"), "scored_rows")
    n_train, indexer = train.count(), xp.label_indexer().fit(train)
    kinds = ("tree", "logistic", "adaboost")
    fits = [partial(xp.build_pipeline(VOYAGE_FEATURES, kind, n_train, indexer).fit, train) for kind in kinds]
    scores = None
    for kind, model in zip(kinds, at_once(spark, fits)):
        most_frequent = F.col("truth") == model.stages[0].labelsArray[0][0]
        counts = predicted(model, later).groupBy("day", "truth", "predicted_label").agg(F.count(F.lit(1)).alias("rows"))
        share = lambda right: F.sum(F.when(right, F.col("rows")).otherwise(0)) / F.sum("rows")
        by_day = counts.groupBy("day").agg(
            F.sum("rows").alias("rows"),
            share(F.col("truth") == F.col("predicted_label")).alias("accuracy"),
            share(most_frequent).alias("baseline"),
        )
        f1 = ev.weighted_f1_by(counts, "day", "truth", "predicted_label")
        scored = by_day.join(f1, "day").select(
            F.lit(kind).alias("model"), "day", "rows", "accuracy", "weighted_f1", "baseline"
        )
        scores = scored if scores is None else scores.union(scored)
    return scores


def predictions_by_depth(tree: DecisionTreeClassificationModel, depth: int) -> list[list[float]]:
    """For each leaf, left to right, what the tree would predict if it had ended at depth 1, 2, ... ``depth``."""
    leaves: list[list[float]] = []
    open_ = [(tree._call_java("rootNode"), [])]
    while open_:
        node, above = open_.pop()
        path = above + [node.prediction()]
        if node.subtreeDepth() == 0:
            leaves.append((path + path[-1:] * depth)[1:depth + 1])
        else:
            open_ += [(node.rightChild(), path), (node.leftChild(), path)]
    return leaves


def choose_tree_depth(spark: SparkSession, data_dir: str, most: int = 10, folds: int = 5, seed: int = xp.SEED) -> DataFrame:
    """Accuracy of the voyage decision tree at each depth up to ``most``, cross-validated over whole ships.

    A tree grows level by level, so the deepest tree of a fold holds all shallower ones:
    each fold needs one fit, and each voyage is scored once for all depths.
    """
    fold = F.pmod(split_hash(F.col("MMSI").cast("string"), seed), F.lit(folds))
    rows = voyage_month(spark, data_dir).withColumn("fold", fold).persist()
    scored = None
    for k in range(folds):
        train, held_out = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        pipeline = xp.build_pipeline(VOYAGE_FEATURES, "tree", 0)
        pipeline.getStages()[-1].setMaxDepth(most)
        model = pipeline.fit(train)
        tree, labels = model.stages[-1], model.stages[0].labelsArray[0]
        by_leaf = [[labels[int(p)] for p in path] for path in predictions_by_depth(tree, most)]
        table = spark.createDataFrame(list(enumerate(by_leaf)), "leaf int, by_depth array<string>")
        tree.setLeafCol("leaf_id")
        leaves = predicted(model, held_out.withColumn("truth", F.col("label"))).withColumn("leaf", F.col("leaf_id").cast("int"))
        # At most 2 ** most leaves.
        part = leaves.join(F.broadcast(table), "leaf").select("truth", F.posexplode("by_depth").alias("at", "said"))
        scored = part if scored is None else scored.union(part)
    by_depth = scored.groupBy((F.col("at") + 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("voyages"), F.avg((F.col("said") == F.col("truth")).cast("int")).alias("accuracy")
    )
    best = by_depth.agg(F.min_by("depth", F.struct(-F.col("accuracy"), "depth")).alias("best"))
    return by_depth.join(F.broadcast(best)).withColumn("is_best", F.col("depth") == F.col("best")).drop("best")
