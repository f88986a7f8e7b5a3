"""Write, inspect and truncate tree ensembles through Spark ML's Parquet model format."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.ml.tree_kernels import NODE, is_leaf, mean_from_sums
from meterwise.runtime import (
    run_concurrently,
    new_scratch_path,
    scratch_folder,
    create_small_table,
)
from meterwise.sources.files import join_path, write_text

_NODES_PER_WRITE = 100_000


def save_trees(spark: SparkSession, model: Model, path: str | None = None) -> str:
    """Save a tree model to a new directory, by default in shared scratch space, and return its path."""
    path = path or new_scratch_path(spark, "trees")
    model.write().session(spark).save(path)
    return path


def _build_node_table(
    trees: dict[int, np.ndarray], thresholds: Sequence[np.ndarray]
) -> pa.Table:
    nodes = np.concatenate(list(trees.values()))
    leaf = np.concatenate(list(map(is_leaf, trees.values())))
    sizes = list(map(len, trees.values()))
    starts = np.cumsum([0, *map(len, thresholds)])
    columns = {
        "treeID": np.repeat(np.array(list(trees), "i4"), sizes),
        "id": np.concatenate([np.arange(size, dtype="i4") for size in sizes]),
        "prediction": mean_from_sums(nodes["sums"]),
        "trips": nodes["sums"].real,
        "gain": np.where(leaf, -1, nodes["gain"]),
        "leftChild": np.where(leaf, -1, nodes["left"]),
        "featureIndex": np.where(leaf, -1, nodes["feature"]),
        "threshold": np.concatenate([*thresholds, [0]])[
            np.where(leaf, -1, starts[nodes["feature"]] + nodes["cut"])
        ],
    }
    return pa.table(columns)


def write_trees(
    spark: SparkSession,
    path: str,
    estimator: Estimator,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> str:
    """Save trees trained on binned features in the Spark model format of ``estimator``, and return the path.

    Node ``impurity`` is written as NaN, since neither predictions nor feature importances use it.
    """
    model_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        provenance = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(fields | provenance | extra_fields)

    node_expr = """struct(
        id, prediction, double('NaN') AS impurity, array(trips, trips * prediction, double('NaN')) AS impurityStats,
        bigint(trips) AS rawCount, gain, leftChild, if(leftChild < 0, -1, leftChild + 1) AS rightChild,
        struct(
            featureIndex, if(leftChild < 0, array(), array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories
        ) AS split
    ) AS nodeData"""
    batch_size = max(_NODES_PER_WRITE // max(map(len, trees)), 1)
    for start in range(0, len(trees), batch_size):
        df = spark.createDataFrame(
            _build_node_table(
                dict(enumerate(trees[start : start + batch_size], start)), thresholds
            )
        )
        df.coalesce(1).selectExpr("treeID", node_expr).write.mode("append").parquet(
            join_path(path, "data")
        )
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    create_small_table(spark, tree_rows, "_1 int, _2 string, _3 double").write.parquet(
        join_path(path, "treesMetadata")
    )
    class_name = type(estimator).__name__.replace("Regressor", "RegressionModel")
    model_metadata = build_metadata(
        class_name, model_params, numFeatures=len(thresholds), numTrees=len(trees)
    )
    write_text(spark, join_path(path, "metadata"), "part-00000", model_metadata)
    return path


def load_first_trees(
    spark: SparkSession, path: str, tree_count: int
) -> GBTRegressionModel:
    """Load a saved boosted model truncated to its first ``tree_count`` rounds, without refitting.

    No tree depends on a later one, so it is enough to filter the later trees out of the saved tables.
    """
    metadata = json.loads(spark.read.text(join_path(path, "metadata")).first()[0])
    if not 1 <= tree_count <= metadata["numTrees"]:
        raise ValueError(
            f"Cannot keep {tree_count} of the {metadata['numTrees']} trees at {path}"
        )
    metadata["numTrees"] = metadata["paramMap"]["maxIter"] = tree_count
    with scratch_folder(spark, "first-trees") as truncated_path:

        def copy_first_trees(table_name: str) -> None:
            """Copy the rows of the retained trees. The tree ID is the first column in both tables."""
            df = spark.read.parquet(join_path(path, table_name))
            df.where(df[0] < tree_count).write.parquet(
                join_path(truncated_path, table_name)
            )

        run_concurrently(spark, copy_first_trees, ["data", "treesMetadata"])
        write_text(
            spark,
            join_path(truncated_path, "metadata"),
            "part-00000",
            json.dumps(metadata),
        )
        return GBTRegressionModel.read().session(spark).load(truncated_path)


def read_tree_nodes(spark: SparkSession, model: Model | str) -> DataFrame:
    """Return one row per ``tree`` (0-based) and node ``id``, given a model or the path of a saved model.

    Every node has ``rows`` and ``prediction``. Split nodes also have ``left`` and ``right`` children, a ``feature``
    index, a ``threshold`` and a ``gain`` (variance reduction). Parents have smaller IDs than their children.
    """
    path = model if isinstance(model, str) else save_trees(spark, model)
    split_fields = {
        "left": F.col("leftChild"),
        "right": F.col("rightChild"),
        "feature": F.col("split.featureIndex"),
        "threshold": F.get("split.leftCategoriesOrThreshold", 0),
        "gain": F.col("gain"),
    }
    nodes_df = spark.read.parquet(join_path(path, "data")).select(
        F.col("treeID").alias("tree"), "nodeData.*"
    )
    split_cols = (
        F.when(F.col("leftChild") >= 0, value).alias(name)
        for name, value in split_fields.items()
    )
    return nodes_df.select(
        "tree", "id", F.col("rawCount").alias("rows"), "prediction", *split_cols
    )


def _to_level_order(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Convert one tree's ``read_tree_nodes`` rows, sorted by ID, to level-order node and prediction arrays."""
    children = nodes[["left", "right"]].fillna(-1).to_numpy(int)
    levels = [np.zeros(1, int)]
    while (child_ids := children[levels[-1]]).max() >= 0:
        levels.append(child_ids[child_ids >= 0])
    nodes, tree = nodes.iloc[np.concatenate(levels)], np.zeros(len(nodes), NODE)
    is_split = nodes["left"].notna().to_numpy()
    tree["left"] = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(tree)))
    tree["feature"], tree["cut"] = nodes["feature"].fillna(0), nodes["cut"].fillna(
        np.iinfo("i4").max
    )
    tree["depth"] = np.repeat(np.arange(len(levels)), list(map(len, levels)))
    return tree, nodes["prediction"].to_numpy()


def to_binned_trees(
    spark: SparkSession, model: Model
) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[np.ndarray]]:
    """Convert a model to trees that split on bins. Return (tree, predictions) pairs and per-feature bin thresholds."""
    with scratch_folder(spark, "trees") as path:
        nodes = (
            read_tree_nodes(spark, save_trees(spark, model, path))
            .drop("rows", "gain")
            .toArrow()
            .to_pandas()
        )
    nodes["cut"] = (
        nodes.groupby("feature", dropna=False)["threshold"].rank(method="dense") - 1
    )
    thresholds = [
        np.unique(nodes["threshold"][nodes["feature"] == feature])
        for feature in range(model.numFeatures)
    ]
    return [
        _to_level_order(tree_nodes)
        for _, tree_nodes in nodes.sort_values("id").groupby("tree")
    ], thresholds


def _tree_weight(model: GBTRegressionModel) -> Column:
    return F.when(F.col("tree") == 0, 1.0).otherwise(model.getStepSize())


def compute_feature_gains(
    spark: SparkSession, model: GBTRegressionModel
) -> list[float]:
    """Compute how much each feature's splits reduce the sum of squared errors on the training set.

    Spark's built-in importances weight all trees equally. However, each tree after the first is fitted to twice the
    residual and added with a small weight w, so it reduces the error by only w(1 - w) times its gains.
    """
    scale = F.when(F.col("tree") == 0, 1.0).otherwise(
        _tree_weight(model) * (1 - _tree_weight(model))
    )
    gains_df = (
        read_tree_nodes(spark, model)
        .groupBy("feature")
        .agg(F.sum(scale * F.col("gain") * F.col("rows")))
    )
    gain_by_feature = dict(gains_df.collect())
    return [gain_by_feature.get(feature, 0.0) for feature in range(model.numFeatures)]


def build_tree_table(
    spark: SparkSession, model: GBTRegressionModel, feature_cols: list[str]
) -> DataFrame:
    """Return one row per ``round`` and ``node`` (both 1-based), with the node's count of training ``trips``.

    A split at node k routes trips whose ``feature`` is at most ``threshold`` to node 2k and the rest to 2k + 1. For
    leaves, ``value`` is the contribution to the prediction.
    """

    def add_heap_ids(tree: pa.Table) -> pa.Table:
        heap_ids = {0: 1}
        for split in (
            tree.select(["id", "left", "right"]).drop_null().sort_by("id").to_pylist()
        ):
            heap_ids[split["left"]], heap_ids[split["right"]] = (
                2 * heap_ids[split["id"]],
                2 * heap_ids[split["id"]] + 1,
            )
        return tree.append_column(
            "node", pa.array(map(heap_ids.get, tree["id"].to_pylist()), pa.int64())
        )

    nodes_df = read_tree_nodes(spark, model)
    return (
        nodes_df.groupBy("tree")
        .applyInArrow(add_heap_ids, f"{nodes_df.schema.toDDL()}, node bigint")
        .select(
            (F.col("tree") + 1).alias("round"),
            "node",
            F.get(F.lit(feature_cols), "feature").alias("feature"),
            "threshold",
            F.col("rows").alias("trips"),
            F.when(
                F.col("left").isNull(), _tree_weight(model) * F.col("prediction")
            ).alias("value"),
        )
    )
