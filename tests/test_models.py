"""Models and metrics against small known answers and brute-force versions."""

import math
import threading
from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wakeline import session
from wakeline.functions.hashing import split_hash
from wakeline.models import evaluation as ev
from wakeline.models import boosting, experiments, trees
from wakeline.models.boosting import EPS, BoostedStumpsClassifier
from wakeline.sources.tables import read_table


def test_split_hash_example(spark):
    row = spark.range(1).select(split_hash(F.lit("7"), 123).alias("h")).first()
    assert row.h == 698617388
    assert row.h / 2**32 < 0.3


def test_accuracy_f1_and_confusion(spark):
    pairs = [("30", "30"), ("30", "30"), ("30", "37"), ("37", "37"), ("37", "37"), ("51", "30")]
    df = spark.createDataFrame(pairs, "t string, p string")
    assert ev.accuracy_table(df, "t", "p").first().accuracy == pytest.approx(2 / 3)
    conf = ev.confusion_counts(df, "t", "p", ["30", "37", "51"])
    got = {(r.true_label, r.predicted_label): r.rows for r in conf.collect()}
    want = [[2, 1, 0], [0, 2, 0], [1, 0, 0]]
    labels = ["30", "37", "51"]
    assert all(got[(labels[i], labels[j])] == want[i][j] for i in range(3) for j in range(3))
    assert ev.weighted_f1_table(conf).first().weighted_f1 == pytest.approx(0.6)


def test_roc_auc_with_ties(spark):
    df = spark.createDataFrame([(False, 0.1), (False, 0.5), (True, 0.5), (True, 0.9)], "is_positive boolean, score double")
    row = ev.roc_auc_table(df).first()
    assert (row.positives, row.negatives, row.auc) == (2, 2, pytest.approx(0.875))


def test_roc_auc_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(bool(rng.integers(0, 2)), float(np.round(rng.random(), 2))) for _ in range(400)]
    got = ev.roc_auc_table(spark.createDataFrame(rows, "is_positive boolean, score double")).first().auc
    pos = [s for y, s in rows if y]
    neg = [s for y, s in rows if not y]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want)


def _walk(nodes, x):
    node = nodes[0]
    while node["leftChild"] != -1:
        split = node["split"]
        v = x[split["featureIndex"]]
        node = nodes[node["leftChild"]] if v <= split["leftCategoriesOrThreshold"][0] else nodes[node["rightChild"]]
    stats = node["impurityStats"]
    return stats[1] / sum(stats)


def test_forest_scoring_matches_a_tree_walk(spark, sf0001):
    forest = read_table(spark, sf0001, "forest_nodes")
    features = read_table(spark, sf0001, "forest_features")
    labels = read_table(spark, sf0001, "forest_labels")
    by_tree = {}
    for r in forest.collect():
        by_tree.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData.asDict(recursive=True)
    rows = spark.createDataFrame(
        [(10.0, -120.0, 3.0, 90.0), (40.0, -75.0, 25.0, 511.0), (30.0, -90.0, 0.0, 0.0), (47.6, -122.3, 12.5, 200.0)],
        "LAT double, LON double, SOG double, Heading double",
    )
    scored = trees.score_forest(rows, forest, features, labels).collect()
    for r in scored:
        x = [r.LAT, r.LON, r.SOG, r.Heading]
        want = sum(_walk(nodes, x) for nodes in by_tree.values()) / len(by_tree)
        assert r.prob_1 == pytest.approx(want)
        assert r.prediction == (1.0 if want > 1 - want else 0.0)


def test_forest_of_any_size_is_scored(spark, sf0001, monkeypatch):
    """Two made-up full trees with 262,142 nodes, and a small forest scored both ways."""
    inner = 2**16 - 1
    nodes = spark.range(2 * (2 * inner + 1)).selectExpr(
        f"int(id % {2 * inner + 1}) as id", f"int(id div {2 * inner + 1}) as treeID"
    ).selectExpr("treeID", f"""struct(id, 0D as prediction, 0D as impurity, array(1D, double(pmod(hash(id, treeID), 7))) as impurityStats,
        1L as rawCount, 0D as gain, if(id < {inner}, 2 * id + 1, -1) as leftChild, if(id < {inner}, 2 * id + 2, -1) as rightChild,
        struct(id % 2 as featureIndex, array(pmod(hash(id), 100) / 100D) as leftCategoriesOrThreshold, -1 as numCategories) as split) as nodeData""")
    assert nodes.count() > trees.MAX_MODEL_NODES
    rows = [(i / 20, (i * 7 % 20) / 20) for i in range(20)] * 2
    got = trees.add_forest_probabilities(spark.createDataFrame(rows, "a double, b double"), nodes, ["a", "b"]).collect()
    by_tree = [{r.nodeData.id: r.nodeData for r in nodes.where(F.col("treeID") == t).collect()} for t in (0, 1)]
    want = sorted((a, b, sum(_walk(n, [a, b]) for n in by_tree) / 2) for a, b in rows)
    assert sorted((r.a, r.b, r.prob_1) for r in got) == [pytest.approx(w) for w in want]

    forest, slots = read_table(spark, sf0001, "forest_nodes"), ["LAT", "LON", "SOG", "Heading"]
    reports = read_table(spark, sf0001, "ais_reports").select(*slots)
    score = lambda: trees.add_forest_probabilities(reports, forest, slots).selectExpr(*slots, "round(prob_0, 9)", "round(prob_1, 9)")
    plain = score()
    monkeypatch.setattr(trees, "MAX_MODEL_NODES", 10)
    joined = score()
    assert plain.exceptAll(joined).count() == joined.exceptAll(plain).count() == 0


def test_tree_rule_text(spark):
    df = spark.createDataFrame([(-1, 21.4835, []), (-1, 5.0, []), (-1, -0.0004, []), (2, None, [1.0, 3.0])],
                               "n int, t double, c array<double>")
    got = [r.rule for r in df.select(trees.rule_text(F.col("n"), F.col("t"), F.col("c")).alias("rule")).collect()]
    assert got == ["<= 21.484", "<= 5.0", "<= 0.0", "in {1.0,3.0}"]


def _numpy_boosting(X, y, k, rounds):
    """Real multi-class boosting of stumps with every split between distinct values."""
    n, d = X.shape
    w = np.full(n, 1.0 / n)
    scores = np.zeros((n, k))
    out = []
    onehot = np.eye(k)[y]
    for _ in range(rounds):
        best = None
        for j in range(d):
            values = np.unique(X[:, j])
            for v in values[:-1]:
                left = X[:, j] <= v
                ml = np.bincount(y[left], weights=w[left], minlength=k)
                mr = np.bincount(y[~left], weights=w[~left], minlength=k)
                wl, wr = ml.sum(), mr.sum()
                imp = wl * (1 - ((ml / wl) ** 2).sum()) + wr * (1 - ((mr / wr) ** 2).sum())
                if best is None or imp < best[0] - 1e-15:
                    best = (imp, j, v, ml, mr)
        _, j, v, ml, mr = best
        pl, pr = np.clip(ml / ml.sum(), EPS, None), np.clip(mr / mr.sum(), EPS, None)
        err = (ml.sum() - ml[np.argmax(pl)] + mr.sum() - mr[np.argmax(pr)]) / w.sum()
        left = X[:, j] <= v
        proba = np.where(left[:, None], pl, pr)
        lp = np.log(proba)
        scores += (k - 1) * (lp - lp.mean(axis=1, keepdims=True))
        code = np.where(onehot == 1, 1.0, -1.0 / (k - 1))
        w = w * np.exp(-(k - 1) / k * (code * lp).sum(axis=1))
        w = w / w.sum()
        acc = float((scores.argmax(axis=1) == y).mean())
        out.append((j, float(v), float(err), acc))
    return out


@pytest.mark.parametrize("few_rows", [50_000, 10])
def test_boosted_stumps_split_between_any_two_values(spark, monkeypatch, few_rows):
    """Thousands of distinct values against 16 intervals, also where intervals are narrowed in several steps."""
    monkeypatch.setattr(boosting, "FEW_ROWS", few_rows)
    rng = np.random.default_rng(9)
    y = rng.integers(0, 4, 3000)
    X = np.stack([rng.normal(y, 2.0), np.exp(rng.normal(-y, 3.0))], axis=1)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(X, y)], "a double, b double, label double")
    model = BoostedStumpsClassifier(inputCols=["a", "b"], labelCol="label", numRounds=4, maxBins=16).fit(df)
    want = _numpy_boosting(X, y, 4, 4)
    for h, (j, v, err, acc) in zip(model.history, want):
        assert (h["feature"], h["threshold"]) == (["a", "b"][j], v)
        assert h["weighted_error"] == pytest.approx(err) and h["train_accuracy"] == pytest.approx(acc)
    by_round = df.select("label", F.posexplode(boosting.predictions_by_round(model.stumps, ["a", "b"], 4)))
    right = {r["pos"]: r["right"] for r in by_round.groupBy("pos").agg(F.avg((F.col("col") == F.col("label")).cast("int")).alias("right")).collect()}
    assert [right[i] for i in range(4)] == pytest.approx([acc for *_, acc in want])


def test_boosting_counts_a_bounded_number_of_intervals(spark, monkeypatch):
    """Labels without any pattern leave most intervals open; each count still stays near ``PARTS``."""
    sizes, finer = [], boosting._finer
    monkeypatch.setattr(boosting, "FEW_ROWS", 100)
    monkeypatch.setattr(boosting, "PARTS", 64)
    monkeypatch.setattr(boosting, "_finer", lambda *args: sizes.append(finer(*args)) or sizes[-1])
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(rng.random(5000), rng.integers(0, 3, 5000))], "a double, label double")
    BoostedStumpsClassifier(inputCols=["a"], labelCol="label", numRounds=2, maxBins=16).fit(df)
    assert len(sizes) > 2 and max(len(found.rows) for found in sizes) <= 128


def test_boosting_matches_numpy(spark):
    rng = np.random.default_rng(5)
    n, k = 600, 3
    y = rng.integers(0, k, n)
    # Few distinct values, so the quantile split candidates are every distinct value.
    X = np.stack([np.clip(np.round(rng.normal(y * 1.5, 1.5)), -4, 6), np.clip(np.round(rng.normal(-y, 2.0)), -6, 4)], axis=1)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(X, y)], "a double, b double, label double")
    model = BoostedStumpsClassifier(inputCols=["a", "b"], labelCol="label", numRounds=6, maxBins=200).fit(df)
    want = _numpy_boosting(X, y, k, 6)
    for h, (j, v, err, acc) in zip(model.history, want):
        assert h["feature"] == ["a", "b"][j]
        assert h["threshold"] == pytest.approx(v)
        assert h["weighted_error"] == pytest.approx(err, rel=1e-9)
        assert h["train_accuracy"] == pytest.approx(acc)
        assert h["weighted_error"] < 1 - 1 / k
    assert not any(math.isnan(h["weighted_error"]) for h in model.history)


def test_saved_boosted_pipeline_scores_the_same(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(float(a), float(a * b), str(30 + int(a + b > 1))) for a, b in rng.normal(size=(300, 2))]
    df = spark.createDataFrame(rows, "a double, b double, label string")
    fitted = experiments.build_pipeline(["a", "b"], "adaboost", 300).fit(df)
    for _ in range(2):
        fitted.write().overwrite().save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert reloaded.stages[-1].stumps == fitted.stages[-1].stumps and len(fitted.stages[-1].stumps) > 1
    assert reloaded.transform(df).collect() == fitted.transform(df).collect()


def test_few_learning_rows_take_one_task(spark):
    rows = session.stored_rows(spark.range(1000).repartition(40), "few_rows")
    assert rows.rdd.getNumPartitions() == 1 and rows.count() == 1000
    assert session.tasks_for(0) == 1 and session.tasks_for(250_001) == 3


def test_jobs_at_once_overlap_and_keep_their_order(spark):
    together = threading.Barrier(3, timeout=60)

    def job(n):
        together.wait()  # passes only while all three run
        return spark.range(n).count()

    assert session.at_once(spark, [partial(job, n) for n in (3, 1, 2)]) == [3, 1, 2]


def test_scores_of_gathered_counts(spark):
    counts = {("a", "a"): 5, ("a", "b"): 2, ("b", "a"): 1, ("b", "b"): 3, ("c", "a"): 4}
    frame = spark.createDataFrame([(*pair, n) for pair, n in counts.items()], "true_label string, predicted_label string, rows long")
    assert ev.weighted_f1_of(counts) == pytest.approx(ev.weighted_f1_table(frame).first()[0])
    assert ev.accuracy(counts) == 8 / 15
    assert ev.accuracy({}) is None and ev.weighted_f1_of({}) is None
