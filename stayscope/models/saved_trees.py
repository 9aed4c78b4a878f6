"""Read and write boosted trees in MLlib's persistence format, which holds data the Python model does not expose."""

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from stayscope.models.trees import Node
from stayscope.session import new_workspace, run_concurrently
from stayscope.sources.tables import create_small_dataframe

_TREE_SCHEMA = {"_1": "int", "_2": "string", "_3": "double"}
_NODE_SCHEMA = """struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def _serialize_node(node_id: int, node: Node) -> dict:
    """Convert a node to MLlib's format. Its variance is set to 0 because scores and importances do not use it."""
    left, right = node.children or (-1, -1)
    thresholds = [node.threshold] if node.children else []
    return {
        "id": node_id,
        "prediction": node.value,
        "impurity": 0.0,
        "impurityStats": [node.weight * node.value**power for power in range(3)],
        "rawCount": node.rows,
        "gain": node.gain,
        "leftChild": left,
        "rightChild": right,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": thresholds,
            "numCategories": -1,
        },
    }


def _build_metadata(
    spark: SparkSession, kind: str, parameters: dict, **extra_fields: int
) -> str:
    identity = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": f"trees_{uuid.uuid4().hex[:12]}",
    }
    provenance = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version}
    defaults = {"impurity": "variance"}
    return json.dumps(
        identity
        | provenance
        | {"paramMap": parameters, "defaultParamMap": defaults}
        | extra_fields
    )


@dataclass(frozen=True)
class SavedTrees:
    """A model in MLlib's persistence format: ``metadata``, one row per tree and one row per node."""

    spark: SparkSession
    model: GBTClassificationModel
    folder: str

    @classmethod
    def save(cls, spark: SparkSession, model: GBTClassificationModel) -> Self:
        """Save the model to a new workspace in shared storage."""
        path = new_workspace(spark)
        model.save(path)
        return cls(spark, model, path)

    @classmethod
    def assemble(
        cls,
        spark: SparkSession,
        trees: Sequence[Sequence[Node]],
        gbt: GBTClassifier,
        num_features: int,
    ) -> Self:
        """Build and save an MLlib model from trees trained with the parameters of ``gbt``."""
        path = new_workspace(spark)
        params = {
            param.name: gbt.getOrDefault(param)
            for param in gbt.params
            if gbt.isSet(param)
        }
        sizes = {"numFeatures": num_features, "numTrees": len(trees)}
        model_meta = _build_metadata(
            spark, "classification.GBTClassificationModel", params, **sizes
        )
        tree_meta = _build_metadata(
            spark,
            "regression.DecisionTreeRegressionModel",
            {"maxDepth": gbt.getMaxDepth()},
        )
        tree_rows = [
            (tree_id, tree_meta, float(gbt.getStepSize() if tree_id else 1))
            for tree_id in range(len(trees))
        ]
        node_rows = [
            (tree_id, _serialize_node(*entry))
            for tree_id, nodes in enumerate(trees)
            for entry in enumerate(nodes)
        ]
        create_small_dataframe(spark, [(model_meta,)], {"value": "string"}).write.text(
            f"{path}/metadata"
        )
        create_small_dataframe(spark, tree_rows, _TREE_SCHEMA).write.parquet(
            f"{path}/treesMetadata"
        )
        create_small_dataframe(
            spark, node_rows, {"treeID": "int", "nodeData": _NODE_SCHEMA}
        ).write.parquet(f"{path}/data")
        return cls(spark, GBTClassificationModel.load(path), path)

    def _table(self, name: str, num_trees: int) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{name}")
        return df.filter(df[0] < num_trees)

    def nodes(self, num_trees: int) -> list[list[Node]]:
        """Return the nodes of each of the first ``num_trees`` trees, ordered by node ID."""
        nodes_by_tree = [[] for _ in range(num_trees)]
        for tree_id, data in sorted(
            self._table("data", num_trees).collect(), key=lambda row: row.nodeData.id
        ):
            node = Node(data.prediction, data.impurityStats[0], data.rawCount)
            if data.leftChild >= 0:
                node.feature, node.threshold = (
                    data.split.featureIndex,
                    data.split.leftCategoriesOrThreshold[0],
                )
                node.gain, node.children = data.gain, (data.leftChild, data.rightChild)
            nodes_by_tree[tree_id].append(node)
        return nodes_by_tree

    def first(self, num_trees: int) -> GBTClassificationModel:
        """Return the model truncated to its first ``num_trees`` trees."""
        path = new_workspace(self.spark)

        def write_metadata() -> None:
            metadata = json.loads(
                self.spark.read.text(f"{self.folder}/metadata").first().value
            ) | {"numTrees": num_trees}
            create_small_dataframe(
                self.spark, [(json.dumps(metadata),)], {"value": "string"}
            ).write.text(f"{path}/metadata")

        run_concurrently(
            self.spark,
            write_metadata,
            lambda: self._table("treesMetadata", num_trees).write.parquet(
                f"{path}/treesMetadata"
            ),
            lambda: self._table("data", num_trees).write.parquet(f"{path}/data"),
        )
        return GBTClassificationModel.load(path)
