"""Ship-type model jobs: the published studies, their comparison and model tables."""

from __future__ import annotations

import os
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.models import experiments as xp
from wakeline.models import trees
from wakeline.models.boosting import BoostedStumpsClassifier, predictions_by_round
from wakeline.operators.training import (
    FIFTH_DAY,
    FIRST_DAY,
    FOREST_TYPES,
    LAST_OF_MONTH,
    MOTION_FEATURES,
    POINT_FEATURES,
    VOYAGE_FEATURES,
    voyage_training_set,
)
from wakeline.operators.voyage_features import FEATURE_KEYS
from wakeline.plans.profiles import consolidated_reports
from wakeline.plans.training import voyage_key, voyage_month
from wakeline.plans.voyages import clean_voyage_features
from wakeline.session import at_once, learning_rows, run_dir, stored_rows
from wakeline.sources import sinks

REPORT_EXPERIMENTS = [
    xp.Experiment(1, "report", "5 days", "point", POINT_FEATURES, "tree"),
    xp.Experiment(2, "report", "5 days", "motion", MOTION_FEATURES, "tree"),
    xp.Experiment(3, "report", "5 days", "motion", MOTION_FEATURES, "logistic"),
    xp.Experiment(4, "report", "5 days", "point", POINT_FEATURES, "logistic"),
    xp.Experiment(5, "report", "5 days", "point", POINT_FEATURES, "adaboost"),
]
VOYAGE_FIVE_DAY_EXPERIMENTS = [
    xp.Experiment(6, "voyage", "5 days", "voyage", VOYAGE_FEATURES, "tree"),
    xp.Experiment(7, "voyage", "5 days", "voyage", VOYAGE_FEATURES, "logistic"),
    xp.Experiment(8, "voyage", "5 days", "voyage", VOYAGE_FEATURES, "adaboost"),
]
VOYAGE_MONTH_EXPERIMENTS = [
    xp.Experiment(9, "voyage", "month", "voyage", VOYAGE_FEATURES, "tree"),
    xp.Experiment(10, "voyage", "month", "voyage", VOYAGE_FEATURES, "logistic"),
    xp.Experiment(11, "voyage", "month", "voyage", VOYAGE_FEATURES, "adaboost"),
]
FOREST_EXPERIMENT = xp.Experiment(12, "report", "5 days", "point", POINT_FEATURES, "forest")


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day report training rows with finite point features and a row key."""
    return xp.finite_rows(consolidated_reports(spark, data_dir, keep_key=True), POINT_FEATURES)


def voyage_five_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_voyage_features(spark, data_dir).where(
        F.col("day").between(F.lit(FIRST_DAY), F.lit(FIFTH_DAY)) & F.col("VesselType").isin(30, 35, 37, 51)
    )
    return rows.withColumn("label", F.col("VesselType").cast("string")).withColumn("row_key", voyage_key())


def voyage_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return voyage_month(spark, data_dir).withColumn("row_key", voyage_key())


def month_of(clean: DataFrame) -> DataFrame:
    """:func:`voyage_month_rows` picked from clean voyage features of all days."""
    in_month = F.col("day").between(F.lit(FIRST_DAY), F.lit(LAST_OF_MONTH))
    return voyage_training_set(clean.where(in_month)).withColumn("row_key", voyage_key())


def _study(rows: DataFrame, experiments: list[xp.Experiment], output: str | None = None, test_fraction: float = 0.3) -> list[xp.Result]:
    """Results on ``rows``, which should be stored, as the models pass over them often."""
    results = xp.run(experiments, *xp.hash_split(rows, "row_key", test_fraction))
    if output:
        sinks.write_table(xp.confusion_frame(results), os.path.join(output, "confusion"))
    return results


def classify_reports_five_days(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Experiments 1-5: tree, logistic and boosted models on single reports of five days.

    Writes each experiment's test confusion counts next to the metrics.
    """
    output = output or run_dir(spark, "report_study")
    return xp.results_frame(spark, _study(stored_rows(report_rows(spark, data_dir), "learning_rows"), REPORT_EXPERIMENTS, output))


def classify_voyages_five_days(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Experiments 6-8 on voyage feature means of the first five days."""
    output = output or run_dir(spark, "voyage_five_day_study")
    return xp.results_frame(spark, _study(stored_rows(voyage_five_day_rows(spark, data_dir), "learning_rows"), VOYAGE_FIVE_DAY_EXPERIMENTS, output))


def classify_voyages_month(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Experiments 9-11 on all January voyages of the studied types; also writes the
    logistic coefficient table of experiment 10."""
    output = output or run_dir(spark, "voyage_month_study")
    results = _study(stored_rows(voyage_month_rows(spark, data_dir), "learning_rows"), VOYAGE_MONTH_EXPERIMENTS, output)
    sinks.write_table(coefficient_table(spark, results[1]), os.path.join(output, "coefficients"))
    return xp.results_frame(spark, results)


def coefficient_table(spark: SparkSession, result: xp.Result) -> DataFrame:
    """Logistic coefficients as (feature, class, coefficient), without intercepts."""
    lr = result.fitted.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    rows = [(f, result.labels[c], float(matrix[c][j]))
            for c in range(matrix.shape[0]) for j, f in enumerate(result.experiment.features)]
    return spark.createDataFrame(rows, "feature string, class string, coefficient double")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the month voyage logistic model (experiment 10)."""
    rows = learning_rows(voyage_month_rows(spark, data_dir), "learning_rows")
    train, test = xp.hash_split(rows, "row_key")
    result = xp.run(VOYAGE_MONTH_EXPERIMENTS[1:2], train, test)[0]
    return coefficient_table(spark, result)


def adaboost_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-by-round history of boosted stumps on the month voyage training rows."""
    rows = learning_rows(voyage_month_rows(spark, data_dir), "learning_rows")
    train, _ = xp.hash_split(rows, "row_key")
    indexed = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(train).transform(train)
    model = BoostedStumpsClassifier(inputCols=VOYAGE_FEATURES, labelCol="label_index", numRounds=50).fit(indexed)
    return spark.createDataFrame(
        [(h["round"], h["feature"], h["threshold"], h["weighted_error"], h["train_accuracy"]) for h in model.history],
        "round int, feature string, threshold double, weighted_error double, train_accuracy double",
    )


def boosting_test_accuracy_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the month study's boosted stumps after each round, and the first best round."""
    rows = learning_rows(voyage_month_rows(spark, data_dir), "learning_rows")
    train, test = xp.hash_split(rows, "row_key")
    fitted = xp.build_pipeline(VOYAGE_FEATURES, "adaboost", train.count()).fit(train)
    model, labels = fitted.stages[-1], fitted.stages[0].labelsArray[0]
    rounds = F.posexplode(predictions_by_round(model.stumps, VOYAGE_FEATURES, model.num_classes)).alias("at", "prediction")
    right = F.get(F.array(*map(F.lit, labels)), F.col("prediction").cast("int")) == F.col("label")
    scored = test.select("label", rounds).groupBy((F.col("at") + 1).alias("round")).agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(right.cast("int")).alias("test_accuracy")
    )
    best = scored.agg(F.min_by("round", F.struct(-F.col("test_accuracy"), "round")).alias("best"))
    return scored.join(F.broadcast(best)).withColumn("is_best", F.col("round") == F.col("best")).drop("best")


def forest_pleasure_vs_rescue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Random forest telling pleasure craft (37) from search and rescue (51) by position and motion.

    Splits 75/25 by row hash, fits 20 trees of depth at most 5, reports train
    and test ROC area, saves the fitted pipeline (replacing an older one),
    reloads it and checks it scores the test rows the same, writes the test
    predictions with their decoded label, and exports tree 0 as vertex and
    edge tables.
    """
    output = output or run_dir(spark, "forest_study")
    rows = report_rows(spark, data_dir).where(F.col("VesselType").isin(FOREST_TYPES))
    rows = learning_rows(rows, "learning_rows")
    train, test = xp.hash_split(rows, "row_key", test_fraction=0.25)
    result = xp.run([FOREST_EXPERIMENT], train, test)[0]
    model_path = os.path.join(output, "model")
    result.fitted.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    a = xp.decode(result.fitted, result.fitted.transform(test)).select("row_key", "prediction")
    b = xp.decode(reloaded, reloaded.transform(test)).select("row_key", "prediction")
    if a.exceptAll(b).count() or b.exceptAll(a).count():
        raise RuntimeError("reloaded forest scores the test rows differently")
    preds = xp.decode(reloaded, reloaded.transform(test)).select(
        "VesselType", "LAT", "LON", "SOG", "Heading", "prediction", "predicted_label"
    )
    sinks.write_table(preds, os.path.join(output, "test_predictions"))
    export_saved_tree(spark, model_path, result, os.path.join(output, "tree0"))
    rows.unpersist()
    return spark.createDataFrame(
        [(result.train_rows, result.test_rows, result.train_auc, result.test_auc)],
        "train_rows bigint, test_rows bigint, train_auc double, test_auc double",
    )


def export_saved_tree(spark: SparkSession, model_path: str, result: xp.Result, output: str, tree_id: int = 0) -> None:
    """Vertex and edge tables of one tree of a saved forest pipeline."""
    stage_dirs = sorted(os.listdir(os.path.join(model_path, "stages")))
    forest_dir = os.path.join(model_path, "stages", stage_dirs[-1], "data")
    nodes = spark.read.parquet(forest_dir)
    feats = spark.createDataFrame(list(enumerate(result.experiment.features)), "featureIndex int, name string")
    labs = spark.createDataFrame([(float(i), l) for i, l in enumerate(result.labels)], "prediction double, label string")
    table = trees.node_table(nodes, feats, labs)
    sinks.write_table(trees.tree_vertices(table, tree_id), os.path.join(output, "vertices"))
    sinks.write_table(trees.tree_edges(table, tree_id), os.path.join(output, "edges"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve experiments in one comparison table."""
    def report_studies() -> list[list[xp.Result]]:
        rows = stored_rows(report_rows(spark, data_dir), "learning_rows")
        two_classes = rows.where(F.col("VesselType").isin(FOREST_TYPES))
        return at_once(spark, [
            partial(_study, rows, REPORT_EXPERIMENTS), partial(_study, two_classes, [FOREST_EXPERIMENT], test_fraction=0.25)
        ])

    def voyage_studies() -> list[list[xp.Result]]:
        # A voyage lies inside one day, so those of the first days are among the month's.
        month = stored_rows(voyage_month_rows(spark, data_dir), "learning_rows")
        first_days = month.where(F.col("day").between(F.lit(FIRST_DAY), F.lit(FIFTH_DAY)))
        return at_once(spark, [
            partial(_study, first_days, VOYAGE_FIVE_DAY_EXPERIMENTS), partial(_study, month, VOYAGE_MONTH_EXPERIMENTS)
        ])

    (of_reports, (forest,)), (of_first_days, of_month) = at_once(spark, [report_studies, voyage_studies])
    results = of_reports + of_first_days + of_month
    rows = [(r.experiment.number, r.experiment.grain, r.experiment.span, r.experiment.feature_set, r.experiment.model,
             r.train_rows, r.test_rows, r.train_accuracy, r.test_accuracy, r.test_weighted_f1, None, None)
            for r in results]
    rows.append((12, "report", "5 days", "point", "forest", forest.train_rows, forest.test_rows, None, None, None,
                 forest.train_auc, forest.test_auc))
    return spark.createDataFrame(
        rows,
        "experiment int, grain string, span string, features string, model string, train_rows bigint, "
        "test_rows bigint, train_accuracy double, test_accuracy double, test_weighted_f1 double, "
        "train_auc double, test_auc double",
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label to index of the report training set, most frequent first, ties by label text."""
    rows = consolidated_reports(spark, data_dir).select("label")
    model = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(rows)
    lookup = spark.createDataFrame([(l, float(i)) for i, l in enumerate(model.labelsArray[0])],
                                   "label string, label_index double")
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.join(lookup, "label").select("label", "rows", "label_index")


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot names of the voyage feature vector, read back from the vector's metadata."""
    assembled = VectorAssembler(inputCols=VOYAGE_FEATURES, outputCol="features").transform(voyage_month(spark, data_dir))
    attrs = assembled.schema["features"].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    return spark.createDataFrame(slots, "featureIndex int, name string")


def predict_vessel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean voyage of the month scored by the month decision tree (experiment 9)."""
    clean = stored_rows(clean_voyage_features(spark, data_dir), "clean_voyages")
    train, test = xp.hash_split(month_of(clean), "row_key")
    result = xp.run(VOYAGE_MONTH_EXPERIMENTS[:1], train, test)[0]
    known = clean.withColumn("label", F.lit(result.labels[0]))
    scored = xp.decode(result.fitted, result.fitted.transform(known))
    return scored.select(*FEATURE_KEYS, "prediction", "predicted_label")


def score_with_saved_month_models(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every clean voyage labelled by the month study's tree, logistic and boosted models, saved and read back."""
    output = output or run_dir(spark, "month_models")
    scored = stored_rows(clean_voyage_features(spark, data_dir), "clean_voyages")
    train, _ = xp.hash_split(month_of(scored), "row_key")
    train = train.persist()
    n_train, indexer = train.count(), xp.label_indexer().fit(train)
    kinds = ("tree", "logistic", "adaboost")

    def saved(kind: str) -> PipelineModel:
        path = os.path.join(output, kind)
        xp.build_pipeline(VOYAGE_FEATURES, kind, n_train, indexer).fit(train).write().overwrite().save(path)
        return PipelineModel.load(path)

    for kind, model in zip(kinds, at_once(spark, [partial(saved, kind) for kind in kinds])):
        # The label indexer needs some label that it knows; no model looks at it.
        known = scored.withColumn("label", F.lit(model.stages[0].labelsArray[0][0]))
        labels = xp.decode(model, model.transform(known)).withColumnRenamed("predicted_label", f"{kind}_label")
        scored = labels.select(*scored.columns, f"{kind}_label")
    return scored.select(*FEATURE_KEYS, "tree_label", "logistic_label", "adaboost_label")
