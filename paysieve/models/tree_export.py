"""Convert fitted trees to standard MLlib models by writing and loading MLlib's saved format."""

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.sql import SparkSession

from paysieve.models.binned_trees import is_majority_fraud
from paysieve.models.histograms import Node, Tree
from paysieve.runtime import new_scratch_path, create_local_table

_NODE_SCHEMA = """
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
"""


def to_mllib_gbt_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[Tree],
    weights: Sequence[float],
    bin_edges: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Convert weighted regression trees to an MLlib GBT model with the estimator's params."""
    path = new_scratch_path(spark)
    node_rows = [
        (i, row)
        for i, tree in enumerate(trees)
        for row in _tree_to_rows(tree, bin_edges, _mean_target)
    ]
    _write_parquet(
        spark, node_rows, f"treeID int, nodeData struct<{_NODE_SCHEMA}>", f"{path}/data"
    )
    tree_metadata = _build_metadata_json(
        spark, "regression.DecisionTreeRegressionModel", "dtr", {}
    )
    metadata_rows = [(i, tree_metadata, weight) for i, weight in enumerate(weights)]
    metadata_schema = "treeID int, metadata string, weights double"
    _write_parquet(spark, metadata_rows, metadata_schema, f"{path}/treesMetadata")
    sizes = {"numFeatures": len(bin_edges), "numTrees": len(trees)}
    return _load_model(spark, GBTClassificationModel, estimator, path, sizes)


def to_mllib_tree_model(
    spark: SparkSession,
    estimator: Estimator,
    tree: Tree,
    bin_edges: Sequence[np.ndarray],
) -> DecisionTreeClassificationModel:
    """Convert a classification tree to an MLlib model with the estimator's params."""
    path = new_scratch_path(spark)
    _write_parquet(
        spark,
        _tree_to_rows(tree, bin_edges, _class_counts),
        _NODE_SCHEMA,
        f"{path}/data",
    )
    sizes = {"numFeatures": len(bin_edges), "numClasses": 2}
    return _load_model(spark, DecisionTreeClassificationModel, estimator, path, sizes)


def _mean_target(node: Node) -> tuple:
    """Return node stats with NaN variance, since gains and scores don't need sums of squares."""
    return node.total / node.n_rows, math.nan, [node.n_rows, node.total, math.nan]


def _class_counts(node: Node) -> tuple:
    counts = [node.n_rows - node.total, node.total]
    return (
        float(is_majority_fraud(node)),
        1 - sum((n / node.n_rows) ** 2 for n in counts),
        counts,
    )


def _tree_to_rows(
    tree: Tree, bin_edges: Sequence[np.ndarray], stats_fn: Callable[[Node], tuple]
) -> list:
    """Convert a tree to MLlib node rows, with IDs assigned in pre-order."""
    mllib_ids = {
        node_id: mllib_id for mllib_id, node_id in enumerate(sorted(tree, key=bin))
    }
    rows = []
    for node_id, mllib_id in mllib_ids.items():
        node = tree[node_id]
        thresholds = (
            [] if node.feature < 0 else [float(bin_edges[node.feature][node.last_bin])]
        )
        children = mllib_ids.get(2 * node_id, -1), mllib_ids.get(2 * node_id + 1, -1)
        split = node.feature, thresholds, -1
        rows.append(
            (mllib_id, *stats_fn(node), node.n_rows, node.gain, *children, split)
        )
    return rows


def _write_parquet(
    spark: SparkSession, rows: Sequence[tuple], schema: str, path: str
) -> None:
    create_local_table(spark, rows, schema).coalesce(1).write.parquet(path)


def _build_metadata_json(
    spark: SparkSession, kind: str, uid: str, params: dict, **sizes: int
) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": uid,
        "sparkVersion": spark.version,
    }
    metadata |= {"timestamp": 0, "paramMap": params, "defaultParamMap": {}}
    return json.dumps(metadata | sizes)


def _load_model[M](
    spark: SparkSession, kind: type[M], estimator: Estimator, path: str, sizes: dict
) -> M:
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = _build_metadata_json(
        spark, f"classification.{kind.__name__}", estimator.uid, params, **sizes
    )
    create_local_table(spark, [[metadata]], "v string").coalesce(1).write.text(
        f"{path}/metadata"
    )
    return kind.load(path)
