"""Tree models as tables, and scoring of a saved forest as one column expression.

A saved Spark forest stores one row per node: ``treeID`` and a ``nodeData``
struct (id, prediction, impurity, impurityStats, rawCount, gain, children
and split). Nodes are numbered from 0 (the root) within a tree; a leaf has
-1 for both children.

Scoring turns each tree into one ``CASE WHEN`` expression returning its
leaf, built once on the driver from the node rows, so scoring is a projection
with no Python. A model with too many nodes for that stays a table: rows go down
its trees level by level, one join each.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import broadcast_if_small, cut_lineage

# Largest model collected to the driver to build a scoring expression; larger ones are joined.
MAX_MODEL_NODES = 200_000
# Lookup tables (slot names, class labels) are broadcast up to this size.
MAX_LOOKUP_ROWS = 100_000

NODE_COLUMNS = ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"]


def flatten_nodes(forest: DataFrame) -> DataFrame:
    """One row per node: treeID and the node fields at top level.

    Accepts a forest layout (``treeID``, ``nodeData``) or a single tree with
    node fields at top level (treeID 0).
    """
    if "nodeData" in forest.columns:
        return forest.select("treeID", "nodeData.*")
    return forest.select(F.lit(0).alias("treeID"), *NODE_COLUMNS)


def node_table(forest: DataFrame, features: DataFrame, labels: DataFrame) -> DataFrame:
    """Every node with its split feature and predicted class named.

    ``threshold`` is the single threshold of a continuous split, else NULL.
    """
    nodes = flatten_nodes(forest)
    feats = broadcast_if_small(features.select("featureIndex", F.col("name").alias("feature")), MAX_LOOKUP_ROWS)
    labs = broadcast_if_small(labels.select("prediction", "label"), MAX_LOOKUP_ROWS)
    thr = F.col("split.leftCategoriesOrThreshold")
    flat = nodes.select(
        "treeID", "id", "prediction", "impurity", "gain", "rawCount", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("featureIndex"),
        F.col("split.numCategories").alias("numCategories"),
        F.when((F.col("split.numCategories") == -1) & (F.size(thr) == 1), thr[0]).alias("threshold"),
        F.col("split.leftCategoriesOrThreshold").alias("_cats"),
    )
    return (
        flat.join(feats, "featureIndex", "left")
        .join(labs, "prediction", "left")
        .select(
            "treeID", "id", "prediction", "label", "impurity", "gain", "rawCount", "leftChild", "rightChild",
            "featureIndex", "feature", "threshold", "numCategories", "_cats",
        )
    )


def rule_text(num_categories: Column, threshold: Column, categories: Column) -> Column:
    """A split as text: '<= x' (x rounded to 3 decimals, halves away from zero) or 'in {a,b}'."""
    fixed = F.round(threshold, 3).cast("decimal(38,3)").cast("string")
    trimmed = F.regexp_replace(fixed, "0+$", "")
    number = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    cats = F.concat(F.lit("in {"), F.array_join(F.transform(categories, lambda c: c.cast("string")), ","), F.lit("}"))
    return F.when(num_categories == -1, F.concat(F.lit("<= "), number)).when(num_categories > 0, cats)


def tree_vertices(table: DataFrame, tree_id: int = 0) -> DataFrame:
    """Vertex table of one tree: node id, caption, impurity, gain, children and split rule."""
    t = table.where(F.col("treeID") == tree_id)
    leaf = F.col("leftChild") == -1
    return t.select(
        F.col("id").alias("name"),
        F.when(leaf, F.col("label")).otherwise(F.col("feature")).alias("label"),
        "impurity", "gain", "leftChild", "rightChild",
        F.when(~leaf, rule_text(F.col("numCategories"), F.col("threshold"), F.col("_cats"))).alias("rule"),
    )


def tree_edges(table: DataFrame, tree_id: int = 0) -> DataFrame:
    """Edges of one tree: parent to left child labelled with the rule, parent to right child unlabelled."""
    v = tree_vertices(table, tree_id)
    left = v.where(F.col("leftChild") != -1).select(
        F.col("name").alias("from"), F.col("leftChild").alias("to"), F.col("rule").alias("label")
    )
    right = v.where(F.col("rightChild") != -1).select(
        F.col("name").alias("from"), F.col("rightChild").alias("to"), F.lit(None).cast("string").alias("label")
    )
    return left.unionByName(right)


@dataclass
class _Node:
    feature: int
    threshold: float | None
    categories: list[float]
    num_categories: int
    left: int
    right: int
    stats: list[float]


def _collect_trees(forest: DataFrame) -> dict[int, dict[int, _Node]]:
    nodes = flatten_nodes(forest)
    trees: dict[int, dict[int, _Node]] = {}
    for r in nodes.select("treeID", "id", "leftChild", "rightChild", "impurityStats", "split").collect():
        s = r["split"]
        cats = list(s["leftCategoriesOrThreshold"] or [])
        trees.setdefault(r["treeID"], {})[r["id"]] = _Node(
            feature=s["featureIndex"], threshold=cats[0] if s["numCategories"] == -1 and cats else None,
            categories=cats, num_categories=s["numCategories"], left=r["leftChild"], right=r["rightChild"],
            stats=list(r["impurityStats"] or []),
        )
    return trees


def _sql_double(v: float) -> str:
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{v!r}D"


def _leaf_sql(nodes: dict[int, _Node], node_id: int, slots: list[str]) -> str:
    """The id of the leaf a row reaches, as nested ``CASE WHEN`` text over the splits."""
    node = nodes[node_id]
    if node.left == -1:
        return str(node_id)
    x = f"`{slots[node.feature]}`"
    if node.num_categories == -1:
        cond = f"{x} <= {_sql_double(node.threshold)}"
    else:
        cond = f"{x} IN ({', '.join(_sql_double(c) for c in node.categories)})"
    return f"CASE WHEN {cond} THEN {_leaf_sql(nodes, node.left, slots)} ELSE {_leaf_sql(nodes, node.right, slots)} END"


def _double_array(values: list[float]) -> str:
    return f"array({', '.join(_sql_double(v) for v in values)})"


def _probabilities_by_level(rows: DataFrame, forest: DataFrame, slots: list[str], num_classes: int, prefix: str) -> DataFrame:
    """The probabilities of :func:`add_forest_probabilities` for models of any size.

    Every row starts at the root of every tree. A level's join finds the nodes that rows
    have reached; rows at a leaf are done, the others step to a child.
    """
    rule = F.col("split.leftCategoriesOrThreshold")
    nodes = flatten_nodes(forest).select(
        "treeID", F.col("id").alias("_node"), "leftChild", "rightChild", "impurityStats",
        F.col("split.featureIndex").alias("_slot"), F.col("split.numCategories").alias("_categories"), rule.alias("_rule"),
    )
    nodes = cut_lineage(nodes)
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    roots = nodes.where("_node = 0").select("treeID", "_node")
    trees = roots.count()
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in slots]).alias("_x")
    walk = rows.select("_row", values).crossJoin(broadcast_if_small(roots, MAX_LOOKUP_ROWS))
    x = F.get("_x", F.col("_slot"))
    goes_left = F.when(F.col("_categories") == -1, x <= F.get("_rule", F.lit(0))).otherwise(F.array_contains("_rule", x))
    child = F.when(goes_left, F.col("leftChild")).otherwise(F.col("rightChild"))
    total = F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b)
    shares = [F.when(total > 0, F.coalesce(F.get("impurityStats", F.lit(c)), F.lit(0.0)) / total).otherwise(0.0) for c in range(num_classes)]
    names = [f"{prefix}{c}" for c in range(num_classes)]
    ended = None
    while True:
        reached = cut_lineage(walk.join(nodes, ["treeID", "_node"]))
        done = reached.where("leftChild = -1").select("_row", *[s.alias(c) for s, c in zip(shares, names)])
        ended = done if ended is None else ended.union(done)
        further = reached.where("leftChild <> -1")
        if further.isEmpty():
            break
        walk = further.select("_row", "_x", "treeID", child.alias("_node"))
    means = ended.groupBy("_row").agg(*[(F.sum(c) / trees).alias(c) for c in names])
    return rows.join(means, "_row").drop("_row")


def add_forest_probabilities(rows: DataFrame, forest: DataFrame, slots: list[str], num_classes: int = 2,
                             prefix: str = "prob_") -> DataFrame:
    """Add ``prob_<c>``: the mean over trees of the leaf's class share (impurityStats normalised).

    Each tree is one ``CASE WHEN`` expression returning its leaf id, kept in
    its own column so every class probability reads it once; the leaf shares
    are literal arrays indexed by that id. Expressions are written as SQL
    text, one call per column however large the model.
    """
    if flatten_nodes(forest).count() > MAX_MODEL_NODES:
        return _probabilities_by_level(rows, forest, slots, num_classes, prefix)
    trees = _collect_trees(forest)
    tids = sorted(trees)
    node_cols = [f"_node{t}" for t in tids]
    base = [f"`{c}`" for c in rows.columns]
    walked = rows.selectExpr(*base, *[f"{_leaf_sql(trees[t], 0, slots)} AS {c}" for t, c in zip(tids, node_cols)])
    probs = []
    for c in range(num_classes):
        terms = []
        for t, col in zip(tids, node_cols):
            nodes = trees[t]
            shares = [0.0] * (max(nodes) + 1)
            for nid, n in nodes.items():
                total = sum(n.stats)
                shares[nid] = n.stats[c] / total if total > 0 and c < len(n.stats) else 0.0
            terms.append(f"element_at({_double_array(shares)}, {col} + 1)")
        probs.append(f"({' + '.join(terms)}) / {_sql_double(len(tids))} AS {prefix}{c}")
    return walked.selectExpr(*base, *probs)


def score_forest(rows: DataFrame, forest: DataFrame, features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``prob_1``, ``prediction`` (index with the larger mean probability,
    0 on a tie) and ``predicted_label`` to rows holding the named feature columns."""
    slot_names = [r["name"] for r in features.orderBy("featureIndex").select("name").collect()]
    scored = add_forest_probabilities(rows, forest, slot_names, 2).withColumn(
        "prediction", F.when(F.col("prob_1") > F.col("prob_0"), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    labs = broadcast_if_small(labels.select("prediction", F.col("label").alias("predicted_label")), MAX_LOOKUP_ROWS)
    return scored.join(labs, "prediction", "left").drop("prob_0")
