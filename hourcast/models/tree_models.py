"""Regression trees as node lists, and their conversion to MLlib models for prediction and persistence."""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from hourcast.frames import create_local_df
from hourcast.sources.scratch import temporary_path

TreeEstimator = RandomForestRegressor | GBTRegressor

_TREE_SCHEMA = {"treeID": "int", "metadata": "string", "weights": "double"}
_NODE_SCHEMA = {
    "treeID": "int",
    "nodeData": """struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>""",
}


class Split(NamedTuple):
    """A split that sends rows right if ``feature > threshold``, i.e. their ``column`` bin is in ``[low, high)``."""

    feature: int
    threshold: float
    column: int
    low: int
    high: int


class Node(NamedTuple):
    """A tree node with row count ``n`` and label sum ``total``.

    The bits of ``path`` after the leading 1 encode the branches taken from the root.
    """

    path: int = 1
    n: float = 0.0
    total: float = 0.0
    split: Split | None = None
    left: int = -1
    gain: float = -1.0

    @property
    def depth(self) -> int:
        return self.path.bit_length() - 1

    @property
    def mean(self) -> float:
        return self.total / max(self.n, 1)


# The root is at index 0, children come after their parent, and a right child directly follows its left sibling.
Tree = list[Node]


def _node_data(node_id: int, node: Node) -> dict:
    feature_index, thresholds = (
        (node.split.feature, [node.split.threshold]) if node.split else (-1, [])
    )
    # Node variance is unknown: squared labels are not tracked, as predictions and feature importances don't need them.
    return {
        "id": node_id,
        "prediction": node.mean,
        "impurity": np.nan,
        "impurityStats": [node.n, node.total, np.nan],
        "rawCount": int(node.n),
        "gain": node.gain,
        "leftChild": node.left,
        "rightChild": node.left + 1 if node.split else -1,
        "split": {
            "featureIndex": feature_index,
            "leftCategoriesOrThreshold": thresholds,
            "numCategories": -1,
        },
    }


def to_mllib_model(
    spark: SparkSession,
    estimator: TreeEstimator,
    weighted_trees: Sequence[tuple[Tree, float]],
    n_features: int,
) -> Model:
    """Convert weighted trees to the estimator's model type by writing and reloading them in MLlib's format."""
    model_cls = (
        GBTRegressionModel
        if isinstance(estimator, GBTRegressor)
        else RandomForestRegressionModel
    )

    def build_metadata(name: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    metadata = {
        "value": build_metadata(
            model_cls.__name__,
            settings,
            numFeatures=n_features,
            numTrees=len(weighted_trees),
        )
    }
    tree_rows = (
        {
            "treeID": tree_id,
            "metadata": build_metadata("DecisionTreeRegressionModel", {}),
            "weights": weight,
        }
        for tree_id, (_, weight) in enumerate(weighted_trees)
    )
    node_rows = (
        {"treeID": tree_id, "nodeData": _node_data(node_id, node)}
        for tree_id, (tree, _) in enumerate(weighted_trees)
        for node_id, node in enumerate(tree)
    )
    with temporary_path(spark) as path:
        create_local_df(spark, [metadata], {"value": "string"}).coalesce(1).write.text(
            f"{path}/metadata"
        )
        create_local_df(spark, tree_rows, _TREE_SCHEMA).coalesce(1).write.parquet(
            f"{path}/treesMetadata"
        )
        create_local_df(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
            f"{path}/data"
        )
        return model_cls.load(path)
