"""Vectorised batch scoring for large boosted tree ensembles.

MLlib evaluates all trees one row at a time. A large ensemble repeats the same few hundred split
conditions, so this module evaluates each condition once per Arrow batch and reuses it across trees.
"""

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayscope.models.saved_trees import SavedTrees
from stayscope.models.trees import Node

# Either a leaf ID or a (feature, threshold, left branch, right branch) tuple.
type Branch = np.integer | tuple[int, float, Branch, Branch]


def _build_branch(nodes: Sequence[Node], node_id: int) -> Branch:
    node = nodes[node_id]
    if not node.children:
        return np.min_scalar_type(-len(nodes)).type(node_id)
    return (
        node.feature,
        node.threshold,
        *(_build_branch(nodes, child) for child in node.children),
    )


def tree_probability(saved_trees: SavedTrees, features: Sequence[str]) -> Column:
    """Return the churn probability for preprocessed rows. Matches MLlib up to floating-point summation error."""
    weights = saved_trees.model.treeWeights
    trees = [
        (_build_branch(nodes, 0), weight * np.array([node.value for node in nodes]))
        for nodes, weight in zip(saved_trees.nodes(len(weights)), weights)
    ]

    def get_leaf_ids(
        branch: tuple | np.integer, goes_right: Callable[[int, float], np.ndarray]
    ) -> np.ndarray | np.integer:
        if not isinstance(branch, tuple):
            return branch
        feature, threshold, left, right = branch
        left = get_leaf_ids(left, goes_right)
        right = get_leaf_ids(right, goes_right)
        return left + goes_right(feature, threshold) * (right - left)

    @F.arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        @cache
        def goes_right(feature: int, threshold: float) -> np.ndarray:
            # NaN takes the right branch, as in MLlib.
            return np.logical_not(columns[feature].to_numpy() <= threshold).view("i1")

        margins = np.zeros(len(columns[0]))
        for root, values in trees:
            margins += values.take(get_leaf_ids(root, goes_right), mode="wrap")
        return pa.array(1 - 1 / (1 + np.exp(2 * margins)))

    return probability(*(F.expr(f"double({name})") for name in features))
