"""Ship type models at work: saved whole, by vote, on later days and at several depths."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wakeline.models import evaluation as ev
from wakeline.models import experiments as xp
from wakeline.operators.training import POINT_FEATURES, VOYAGE_FEATURES
from wakeline.plans import models, ship_types
from wakeline.plans.training import voyage_month
from wakeline.sources.tables import current_reports


def test_raw_reports_are_labelled_by_the_saved_model(spark, sf001, tmp_path):
    for _ in range(2):
        labelled = ship_types.label_raw_reports(spark, sf001, str(tmp_path)).persist()
    model = PipelineModel.load(str(tmp_path / "model"))
    raw = current_reports(spark, sf001)
    assert labelled.count() == xp.finite_rows(raw, POINT_FEATURES).count()
    assert labelled.where("(prob_51 > 0.5) <> (predicted_label = '51') and prob_51 <> 0.5").count() == 0
    retyped = model.transform(raw.withColumn("VesselType", F.lit(None).cast("int"))).groupBy("predicted_label").count()
    assert sorted(retyped.collect()) == sorted(labelled.groupBy("predicted_label").count().collect())

    study = models.forest_pleasure_vs_rescue(spark, sf001, str(tmp_path / "study")).first()
    rows = models.report_rows(spark, sf001).where("VesselType in (37, 51)")
    _, test = xp.hash_split(rows, "row_key", 0.25)
    keyed = labelled.select(*POINT_FEATURES, "prob_51").distinct()
    scores = test.join(keyed, POINT_FEATURES).select((F.col("VesselType") == 51).alias("is_positive"), F.col("prob_51").alias("score"))
    assert ev.roc_auc_table(scores).first().auc == pytest.approx(study.test_auc)


def test_unknown_ships_get_the_vote_of_their_voyages(spark, sf001):
    got = {r.MMSI: r for r in ship_types.infer_unknown_types(spark, sf001).collect()}
    stated = current_reports(spark, sf001).where("VesselType <> 0").select("MMSI").distinct()
    assert got and not {r[0] for r in stated.collect()} & got.keys()
    for r in got.values():
        assert r.predicted_label in ("30", "35", "37", "51") and r.voyages / 4 <= r.votes <= r.voyages


def test_weighted_f1_by_group_equals_that_of_each_group(spark):
    pairs = [("a", "30", "30"), ("a", "30", "37"), ("a", "37", "37"), ("a", "51", "30"), ("b", "37", "35"), ("b", "35", "35")]
    rows = spark.createDataFrame(pairs, "g string, t string, p string")
    counts = rows.groupBy("g", "t", "p").agg(F.count("*").alias("rows"))
    got = dict(map(tuple, ev.weighted_f1_by(counts, "g", "t", "p").collect()))
    assert got == {g: pytest.approx(ev.weighted_f1(rows.where(F.col("g") == g), "t", "p")) for g in "ab"}


def test_later_days_are_scored_by_models_of_earlier_days(spark, sf001):
    first, last = dt.date(2019, 1, 10), dt.date(2019, 1, 12)
    got = ship_types.accuracy_on_later_days(spark, sf001, (dt.date(2019, 1, 1), dt.date(2019, 1, 4)), (first, last)).collect()
    rows = dict(map(tuple, voyage_month(spark, sf001, first, last).groupBy("day").count().collect()))
    assert {(r.model, r.day): r.rows for r in got} == {(m, d): n for m in ("tree", "logistic", "adaboost") for d, n in rows.items()}
    assert all(0 <= v <= 1 for r in got for v in (r.accuracy, r.weighted_f1, r.baseline))


def test_deep_tree_holds_the_shallower_ones(spark, sf001):
    """Accuracy at depths 1 to 3 equals that of trees fitted to just this depth."""
    got = {r.depth: r for r in ship_types.choose_tree_depth(spark, sf001, most=5, folds=2).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5] and sum(r.is_best for r in got.values()) == 1
    fold = F.pmod(ship_types.split_hash(F.col("MMSI")), F.lit(2))
    rows = voyage_month(spark, sf001).withColumn("fold", fold).persist()
    for depth in (1, 3):
        right = 0
        for k in range(2):
            pipeline = xp.build_pipeline(VOYAGE_FEATURES, "tree", 0)
            pipeline.getStages()[-1].setMaxDepth(depth)
            model = pipeline.fit(rows.where(F.col("fold") != k))
            scored = ship_types.predicted(model, rows.where(F.col("fold") == k).withColumn("truth", F.col("label")))
            right += scored.where("truth = predicted_label").count()
        assert got[depth].voyages == rows.count() and got[depth].accuracy == pytest.approx(right / rows.count())
