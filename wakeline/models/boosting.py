"""Multi-class boosting of depth-one trees (real-valued SAMME.R variant).

Each round fits a stump that minimises weighted Gini impurity, takes the
weighted class shares of its two leaves as probabilities ``p`` (clipped above
0), adds ``(k-1) (ln p_c - mean ln p)`` to every class score, and multiplies
each row's weight by ``exp(-(k-1)/k * sum_c y_c ln p_c)`` with ``y_c`` 1 for
the row's class and ``-1/(k-1)`` otherwise (Zhu, Zou, Rosset and Hastie,
"Multi-class AdaBoost", 2009).

On Spark the rows are packed into blocks of numbers once and kept in memory. A round
first sums the weights per class, feature and bin in every block, with the training
accuracy of the ensemble so far, and then looks more closely into the few bins that may
hold a better split than their edges (:mod:`wakeline.models.best_split`), so the stump is
the best of all splits between distinct values. However many rows there are, a count has
a bounded number of intervals. Weights and scores follow from a row and the stumps, so a
lost executor's blocks are made again from the stored rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.models.best_split import Intervals, best_split
from wakeline.session import run_dir, tasks_for

EPS = float(np.finfo(np.float64).eps)
# Differences of weights that sum to one are not told from 0 below this.
ROUNDING = 1e-15
# Weights and scores are kept anew every this many rounds; between, they are brought up to date in each count.
KEEP_EVERY = 10
# Rows whose values are gathered as they are; more are first counted in about this many intervals.
FEW_ROWS = 50_000
PARTS = 8192


@dataclass
class Stump:
    """One split ``x[feature] <= threshold``; per-class score added on each side."""

    feature: str
    threshold: float
    left_scores: list[float]
    right_scores: list[float]
    left_logw: list[float] = field(default_factory=list)
    right_logw: list[float] = field(default_factory=list)
    weighted_error: float = 0.0


def _d(v: float) -> str:
    """A double as Spark SQL text."""
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{v!r}D"


def _q(name: str) -> str:
    return f"`{name}`"


def _pick(values: list[float], idx: Column) -> Column:
    """values[idx] for a small integer index column."""
    out = F.lit(values[-1])
    for i in range(len(values) - 2, -1, -1):
        out = F.when(idx == i, F.lit(values[i])).otherwise(out)
    return out


def class_scores(stumps: list[Stump], k: int, x: dict[str, Column]) -> list[Column]:
    """Per-class decision scores of the ensemble as column expressions."""
    scores = []
    for c in range(k):
        s: Column = F.lit(0.0)
        for st in stumps:
            s = s + F.when(x[st.feature] <= F.lit(st.threshold), F.lit(st.left_scores[c])).otherwise(
                F.lit(st.right_scores[c])
            )
        scores.append(s)
    return scores


def argmax(scores: list[Column]) -> Column:
    """Index of the largest score, the first on ties."""
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    out = F.lit(float(len(scores) - 1))
    for c in range(len(scores) - 2, -1, -1):
        out = F.when(scores[c] == best, F.lit(float(c))).otherwise(out)
    return out


class Block(NamedTuple):
    """Some rows: values and bins by feature, class, log weight and class scores."""

    x: np.ndarray
    bins: np.ndarray
    y: np.ndarray
    log_weight: np.ndarray
    scores: np.ndarray


def _packed(data: DataFrame) -> DataFrame:
    """The columns of ``data`` as blocks of doubles, one column after the other."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([pa.array([np.stack(columns).tobytes()], pa.binary())], ["block"])

    return data.mapInArrow(pack, "block binary")


def _block(values: bytes, cands: list[list[float]], k: int) -> Block:
    """A packed block before the first round. A value's bin is the number of split candidates below it."""
    table = np.frombuffer(values).reshape(len(cands) + 1, -1)
    bins = np.stack([np.searchsorted(c, x) for c, x in zip(cands, table)]).astype(np.int32)
    n = table.shape[1]
    return Block(table[:-1], bins, table[-1].astype(np.int64), np.zeros(n), np.zeros((n, k)))


def _advanced(block: Block, stumps: list[tuple[int, Stump]]) -> Block:
    """The block after some more stumps, each with its feature's number."""
    log_weight, scores = block.log_weight.copy(), block.scores.copy()
    for j, stump in stumps:
        left = (block.x[j] <= stump.threshold).astype(np.int64)
        log_weight += np.array([stump.right_logw, stump.left_logw])[left, block.y]
        scores += np.array([stump.right_scores, stump.left_scores])[left]
    return block._replace(log_weight=log_weight, scores=scores)


def _total(blocks: RDD, count: Callable[[Iterator[Block]], tuple], *merge: np.ufunc) -> tuple:
    """What ``count`` says of each part of the blocks, merged array by array."""
    parts = blocks.mapPartitions(lambda part: [count(part)])
    return parts.treeReduce(lambda a, b: tuple(f(x, y) for f, x, y in zip(merge, a, b)))


def _extents(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least value, greatest value and rows of ``n`` intervals without rows."""
    return np.full(n, np.inf), np.full(n, -np.inf), np.zeros(n, np.int64)


def _extend(extents: tuple[np.ndarray, np.ndarray, np.ndarray], at: np.ndarray, x: np.ndarray) -> None:
    """Adds values ``x`` of the intervals ``at``."""
    low, high, rows = extents
    np.minimum.at(low, at, x)
    np.maximum.at(high, at, x)
    rows += np.bincount(at, minlength=len(rows))


def _finer(blocks: RDD, shift: float, left: Intervals, k: int) -> Intervals:
    """Counts the rows of some intervals by value or, if they are many, by parts of each interval."""
    features = [(int(j), np.flatnonzero(left.feature == j)) for j in np.unique(left.feature)]
    features = [(j, at[np.argsort(left.low[at])]) for j, at in features]

    def inside(block: Block) -> Iterator[tuple[np.ndarray, ...]]:
        """Interval, value, class and weight of a feature's rows that lie in one of the intervals."""
        weight = np.exp(block.log_weight - shift)
        for j, at in features:
            x = block.x[j]
            place = np.searchsorted(left.low[at], x, "right") - 1
            rows = np.flatnonzero((place >= 0) & (x <= left.high[at][place]))
            yield at[place[rows]], x[rows], block.y[rows], weight[rows]

    if left.rows.sum() <= FEW_ROWS:
        found = blocks.flatMap(inside).collect()
        at, x, y, weight = (np.concatenate(values) for values in zip(*found))
        order = np.lexsort((x, at))
        at, x, y, weight = at[order], x[order], y[order], weight[order]
        new = np.append(True, (at[1:] != at[:-1]) | (x[1:] != x[:-1]))
        group, n = np.cumsum(new) - 1, int(new.sum())
        mass = np.bincount(group * k + y, weight, n * k).reshape(n, k)
        return Intervals(at[new], left.feature[at[new]], x[new], x[new], mass, np.bincount(group))

    parts = max(2, PARTS // len(left.rows))
    n = len(left.rows) * parts

    def count(some: Iterator[Block]) -> tuple:
        mass, extents = np.zeros(n * k), _extents(n)
        for block in some:
            for at, x, y, weight in inside(block):
                low, high = left.low[at], left.high[at]
                with np.errstate(all="ignore"):
                    share = np.nan_to_num((x - low) / (high - low))
                # The greatest value is never in the first part, so every interval gets smaller.
                part = np.where(x == high, parts - 1, np.minimum((share * parts).astype(np.int64), parts - 1))
                part += at * parts
                mass += np.bincount(part * k + y, weight, n * k)
                _extend(extents, part, x)
        return mass, *extents

    mass, low, high, rows = _total(blocks, count, np.add, np.minimum, np.maximum, np.add)
    within = np.repeat(np.arange(len(left.rows)), parts)
    return Intervals(within, left.feature[within], low, high, mass.reshape(n, k), rows).where(rows > 0)


class _BoostParams(HasInputCols, HasLabelCol, HasPredictionCol):
    numRounds = Param(Params._dummy(), "numRounds", "boosting rounds", typeConverter=TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "shrinkage of each round", typeConverter=TypeConverters.toFloat)
    maxBins = Param(Params._dummy(), "maxBins", "intervals per feature that a round counts first", typeConverter=TypeConverters.toInt)
    numClasses = Param(Params._dummy(), "numClasses", "number of classes (0: from the labels)", typeConverter=TypeConverters.toInt)


class BoostedStumpsClassifier(Estimator, _BoostParams):
    """Estimator for multi-class boosted stumps over plain numeric columns.

    ``labelCol`` holds class indexes 0..k-1 (for example from StringIndexer).
    """

    def __init__(self, inputCols=None, labelCol="label", predictionCol="prediction", numRounds=50,
                 learningRate=1.0, maxBins=64, numClasses=0):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction", numRounds=50, learningRate=1.0,
                         maxBins=64, numClasses=0)
        self._set(labelCol=labelCol, predictionCol=predictionCol, numRounds=numRounds,
                  learningRate=learningRate, maxBins=maxBins, numClasses=numClasses)
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> "BoostedStumpsModel":
        feats = self.getInputCols()
        label = self.getLabelCol()
        rounds = self.getOrDefault("numRounds")
        rate = self.getOrDefault("learningRate")
        k = self.getOrDefault("numClasses") or int(dataset.agg(F.max(label)).first()[0]) + 1
        data = dataset.select(*[F.col(f).cast("double").alias(f) for f in feats], F.col(label).cast("int").alias("_y"))
        cands = list(self._candidates(data, feats).values())
        path = run_dir(data.sparkSession, "boosting_rows")
        _packed(data).write.parquet(path)
        rows_again = data.sparkSession.read.schema("block binary").parquet(path)
        # A round's passes are short, so few rows are not divided among many tasks.
        blocks = rows_again.rdd.coalesce(tasks_for(data.count())).map(lambda row: _block(bytes(row[0]), cands, k)).persist(StorageLevel.MEMORY_AND_DISK)
        d, size = len(feats), max(map(len, cands)) + 1

        def measure(some: Iterator[Block]) -> tuple:
            extents = _extents(d * size)
            for block in some:
                for j in range(d):
                    _extend(extents, j * size + block.bins[j], block.x[j])
            return extents

        low, high, rows = _total(blocks, measure, np.minimum, np.maximum, np.add)
        n_rows = int(rows[:size].sum())
        feature = np.repeat(np.arange(d), size)

        def counted(state: RDD, shift: float) -> tuple[np.ndarray, float]:
            """Weights by feature, bin and class, and the share of rows that the stumps so far get right."""

            def count(some: Iterator[Block]) -> tuple:
                mass, right = np.zeros((d, size * k)), 0
                for block in some:
                    weight = np.exp(block.log_weight - shift)
                    right += int((block.scores.argmax(axis=1) == block.y).sum())
                    for j in range(d):
                        mass[j] += np.bincount(block.bins[j] * k + block.y, weight, size * k)
                return mass, right

            mass, right = _total(state, count, np.add, np.add)
            return mass.reshape(d * size, k), float(right / n_rows)

        stumps: list[Stump] = []
        history: list[dict] = []
        fresh: list[tuple[int, Stump]] = []
        state, shift, outdated = blocks, 0.0, None
        for rnd in range(1, rounds + 1):
            mass, accuracy = counted(state, shift)
            if outdated:
                outdated = outdated.unpersist() and None
            if stumps:
                history[-1]["train_accuracy"] = accuracy
            classes = mass[:size].sum(axis=0)
            # Rescale so that the weights entering this round sum to one.
            total = float(classes.sum())
            shift += math.log(total)
            first = Intervals(feature, feature, low, high, mass / total, rows).where(rows > 0)
            split = best_split(first, classes / total, lambda left: _finer(state, shift, left, k))
            stump = self._stump(split, classes / total, feats, k, rate)
            if stump is None:
                break
            stumps.append(stump)
            history.append({"round": rnd, "feature": stump.feature, "threshold": stump.threshold,
                            "weighted_error": stump.weighted_error, "train_accuracy": None})
            fresh.append((feats.index(stump.feature), stump))
            state = blocks.map(lambda block, new=tuple(fresh): _advanced(block, new))
            if rnd % KEEP_EVERY == 0:
                state = state.persist(StorageLevel.MEMORY_AND_DISK)
                blocks, outdated, fresh = state, blocks, []
            if stump.weighted_error <= 0.0:
                break
        if stumps:
            history[-1]["train_accuracy"] = counted(state, shift)[1]
        for kept in filter(None, (blocks, outdated)):
            kept.unpersist()
        model = BoostedStumpsModel(stumps=stumps, num_classes=k, history=history)
        model._set(inputCols=feats, predictionCol=self.getPredictionCol(), labelCol=label)
        return model

    def _candidates(self, data: DataFrame, feats: list[str]) -> dict[str, list[float]]:
        bins = self.getOrDefault("maxBins")
        probs = [i / bins for i in range(1, bins)]
        qs = data.approxQuantile(feats, probs, 1.0 / (4 * bins))
        return {f: sorted(set(q)) for f, q in zip(feats, qs)}

    @staticmethod
    def _stump(split, total: np.ndarray, feats: list[str], k: int, rate: float) -> Stump | None:
        """The stump of a split; without one, a stump that treats all rows alike."""
        if total.sum() <= 0:
            return None
        j, thr, left = split or (0, float("inf"), total)
        f, right = feats[j], total - left
        # A class without rows on the right must count as absent, not as what rounding leaves.
        right[right < ROUNDING] = 0.0

        def leaf(m):
            s = m.sum()
            p = m / s if s > 0 else np.full(k, 1.0 / k)
            return np.clip(p, EPS, None)

        pl, pr = leaf(left), leaf(right)
        # A leaf predicts its most probable class; the error is the mass it gets wrong.
        err = float(left.sum() - left[np.argmax(pl)] + right.sum() - right[np.argmax(pr)])

        def scores(p):
            lp = np.log(p)
            return list(rate * (k - 1) * (lp - lp.mean()))

        def logw(p):
            lp = np.log(p)
            out = []
            for y in range(k):
                code = np.full(k, -1.0 / (k - 1))
                code[y] = 1.0
                out.append(float(-rate * (k - 1) / k * (code * lp).sum()))
            return out

        return Stump(f, float(thr), scores(pl), scores(pr), logw(pl), logw(pr), err)


class BoostedStumpsModel(Model, _BoostParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted boosted stumps; scoring is one projection of ``CASE WHEN`` terms.

    The stumps are a parameter written as JSON, so the model is saved and read like any
    other stage, also inside a pipeline. The history of the fit is not saved.
    """

    ensemble = Param(Params._dummy(), "ensemble", "stumps as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, stumps=None, num_classes=2, history=None):
        super().__init__()
        self._set(ensemble=json.dumps([asdict(stump) for stump in stumps or []]), numClasses=num_classes)
        self.history: list[dict] = history or []

    @property
    def stumps(self) -> list[Stump]:
        return [Stump(**values) for values in json.loads(self.getOrDefault("ensemble"))]

    @property
    def num_classes(self) -> int:
        return self.getOrDefault("numClasses")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feats = self.getInputCols()
        stumps = self.stumps
        predicted = ensemble_prediction(stumps, feats, self.num_classes) if stumps else F.lit(0.0)
        return dataset.withColumn(self.getPredictionCol(), predicted)


def _arr(values: list[float]) -> str:
    return f"array({', '.join(_d(v) for v in values)})"


def _stumps_sql(stumps: list[Stump], feats: list[str]) -> tuple[str, str]:
    """The stumps as one literal array, and the scores that stump ``st`` adds for a row."""
    index = {f: j for j, f in enumerate(feats)}
    params = ", ".join(
        f"named_struct('j', {index[st.feature]}, 't', {_d(st.threshold)}, 'l', {_arr(st.left_scores)}, "
        f"'r', {_arr(st.right_scores)})"
        for st in stumps
    )
    xs = f"array({', '.join(f'CAST({_q(f)} AS DOUBLE)' for f in feats)})"
    return f"array({params})", f"CASE WHEN element_at({xs}, st.j + 1) <= st.t THEN st.l ELSE st.r END"


def ensemble_prediction(stumps: list[Stump], feats: list[str], k: int) -> Column:
    """Index of the largest summed class score, the first on ties.

    The stumps are one literal array folded with ``aggregate``, so the
    expression has the same size for 5 rounds or 500; it is written as SQL
    text to build it in one call.
    """
    params, added = _stumps_sql(stumps, feats)
    scores = f"aggregate({params}, {_arr([0.0] * k)}, (acc, st) -> zip_with(acc, {added}, (a, b) -> a + b))"
    return F.expr(f"CAST(array_position({scores}, array_max({scores})) - 1 AS DOUBLE)")


def predictions_by_round(stumps: list[Stump], feats: list[str], k: int) -> Column:
    """What the stumps up to each round predict, as an array over the rounds; each stump is scored once."""
    params, added = _stumps_sql(stumps, feats)
    start = f"named_struct('s', {_arr([0.0] * k)}, 'p', CAST(array() AS array<double>))"
    summed = f"zip_with(acc.s, {added}, (a, b) -> a + b)"
    # A one-element array names the new scores, so that they are summed once.
    step = (
        f"transform(array({summed}), s -> named_struct('s', s, 'p', "
        "array_append(acc.p, CAST(array_position(s, array_max(s)) - 1 AS DOUBLE))))[0]"
    )
    return F.expr(f"aggregate({params}, {start}, (acc, st) -> {step}, acc -> acc.p)")
