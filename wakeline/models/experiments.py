"""Ship-type classification experiments as Spark ML pipelines.

An experiment indexes the text label (most frequent first, ties by text),
assembles the feature columns into a vector, fits one classifier on the
training rows, decodes predictions back to label text and scores train and
test. Splits are seeded md5 hashes of a row key, reproducible on any engine
and independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.arith import is_finite
from wakeline.functions.hashing import is_test_row
from wakeline.models import evaluation as ev
from wakeline.models.boosting import BoostedStumpsClassifier
from wakeline.session import at_once

SEED = 123
TREE_MAX_BINS = 128


@dataclass
class Experiment:
    number: int
    grain: str
    span: str
    feature_set: str
    features: list[str]
    model: str


@dataclass
class Result:
    experiment: Experiment
    train_rows: int
    test_rows: int
    train_accuracy: float | None
    test_accuracy: float | None
    test_weighted_f1: float | None
    confusion: DataFrame
    fitted: PipelineModel
    labels: list[str]
    train_auc: float | None = None
    test_auc: float | None = None


def finite_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows whose features are all present and finite (vector assembly rejects NULL)."""
    cond = F.lit(True)
    for c in features:
        cond = cond & is_finite(F.col(c))
    return df.where(cond)


def hash_split(df: DataFrame, key: str, test_fraction: float = 0.3, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Train and test parts by md5('<seed>#<key>') below the test fraction."""
    flag = is_test_row(F.col(key), seed, test_fraction)
    marked = df.withColumn("_is_test", flag)
    return marked.where(~F.col("_is_test")).drop("_is_test"), marked.where(F.col("_is_test")).drop("_is_test")


def classifier(model: str, n_train: int):
    if model == "tree":
        return DecisionTreeClassifier(featuresCol="features", labelCol="label_index", maxDepth=3, impurity="gini",
                                      seed=SEED, maxBins=TREE_MAX_BINS)
    if model == "logistic":
        # L2 penalty 1/n on the mean log-loss equals C = 1 on the summed loss; unscaled features.
        return LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                                  regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
                                  maxIter=100)
    if model == "forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label_index", numTrees=20, maxDepth=5,
                                      maxBins=32, seed=SEED)
    raise ValueError(model)


def label_indexer() -> StringIndexer:
    return StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc")


def build_pipeline(features: list[str], model: str, n_train: int, indexer: StringIndexerModel | None = None) -> Pipeline:
    """Steps of a model; ``indexer`` is one that was fitted on the same training rows before."""
    indexer = indexer or label_indexer()
    if model == "adaboost":
        clf = BoostedStumpsClassifier(inputCols=features, labelCol="label_index", predictionCol="prediction",
                                      numRounds=50, learningRate=1.0)
        return Pipeline(stages=[indexer, clf])
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return Pipeline(stages=[indexer, assembler, classifier(model, n_train)])


def decode(fitted: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = fitted.stages[0].labelsArray[0]
    return IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels).transform(scored)


def run(experiments: list[Experiment], train: DataFrame, test: DataFrame) -> list[Result]:
    """Fit each experiment on ``train`` (label text column ``label``) and score both sides.

    The experiments run at the same time: most of their passes are too short to fill a cluster.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    n_train, n_test = train.count(), test.count()
    indexer = label_indexer().fit(train)
    results = at_once(train.sparkSession, [partial(_run, e, train, test, n_train, n_test, indexer) for e in experiments])
    train.unpersist()
    test.unpersist()
    return results


def _run(exp: Experiment, train: DataFrame, test: DataFrame, n_train: int, n_test: int, indexer: StringIndexerModel) -> Result:
    fitted = build_pipeline(exp.features, exp.model, n_train, indexer).fit(train)
    labels = list(indexer.labelsArray[0])
    tr = decode(fitted, fitted.transform(train))
    te = decode(fitted, fitted.transform(test))
    # All rows are scored once: the metrics follow from the counts of each pair of labels.
    sides = [side.select(F.lit(held_out).alias("held_out"), "label", "predicted_label") for side, held_out in ((tr, False), (te, True))]
    counts = sides[0].union(sides[1]).groupBy("held_out", "label", "predicted_label").count().collect()
    learned, rows = ({(r[1], r[2]): r[3] for r in counts if r[0] == held_out} for held_out in (False, True))
    seen = sorted(set(labels) | {label for pair in rows for label in pair})
    conf = te.sparkSession.createDataFrame(
        [(t, p, rows.get((t, p), 0)) for t in seen for p in seen], "true_label string, predicted_label string, rows long"
    )
    result = Result(exp, n_train, n_test, ev.accuracy(learned), ev.accuracy(rows), ev.weighted_f1_of(rows), conf, fitted, labels)
    if exp.model == "forest":
        result.train_auc = _auc(tr, labels)
        result.test_auc = _auc(te, labels)
    return result


def _auc(scored: DataFrame, labels: list[str]) -> float | None:
    """ROC area of the index-1 class probability."""
    from pyspark.ml.functions import vector_to_array

    s = scored.select(
        (F.col("label") == F.lit(labels[1])).alias("is_positive"),
        vector_to_array("probability")[1].alias("score"),
    )
    return ev.roc_auc_table(s).first()["auc"]


RESULT_COLUMNS = ("experiment int, features string, model string, train_rows bigint, test_rows bigint, "
                  "train_accuracy double, test_accuracy double, test_weighted_f1 double")


def results_frame(spark, results: list[Result]) -> DataFrame:
    rows = [(r.experiment.number, r.experiment.feature_set, r.experiment.model, r.train_rows, r.test_rows,
             r.train_accuracy, r.test_accuracy, r.test_weighted_f1) for r in results]
    return spark.createDataFrame(rows, RESULT_COLUMNS)


def confusion_frame(results: list[Result]) -> DataFrame:
    """Test confusion counts of every experiment in long form."""
    out = None
    for r in results:
        c = r.confusion.withColumn("experiment", F.lit(r.experiment.number))
        out = c if out is None else out.unionByName(c)
    return out
