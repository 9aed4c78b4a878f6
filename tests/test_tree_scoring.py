"""Tests that batch scoring of large tree ensembles matches MLlib's scores."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier

from stayscope.models import inputs
from stayscope.models.inputs import predict, with_probability, with_feature_vector
from stayscope.models.saved_trees import SavedTrees
from stayscope.models.trees import Node
from tests.builders import NUMERIC_FEATURES, make_numeric_rows
from tests.comparison import get_physical_plan


def make_random_tree(rng: np.random.Generator, depth: int) -> list[Node]:
    """Build a full binary tree in which many split thresholds equal feature values in the test data."""
    nodes = [
        Node(float(value), 1.0, 1) for value in rng.normal(size=2 ** (depth + 1) - 1)
    ]
    for index, node in enumerate(nodes[: 2**depth - 1]):
        node.feature, node.threshold = (
            int(rng.integers(len(NUMERIC_FEATURES))),
            int(rng.integers(-1, 5)) / 2,
        )
        node.gain, node.children = 1.0, (2 * index + 1, 2 * index + 2)
    return nodes


@pytest.fixture(scope="module")
def saved(spark):
    rng = np.random.default_rng(5)
    trees = [make_random_tree(rng, depth) for depth in (0, 1, 6, 7, 8, *[4] * 65)]
    return SavedTrees.assemble(spark, trees, GBTClassifier(), len(NUMERIC_FEATURES))


@pytest.mark.parametrize("in_pipeline", [False, True])
def test_large_ensemble_uses_vectorized_scoring_and_matches_mllib(
    spark, saved, in_pipeline
):
    non_finite_price_expr = "CASE months WHEN 1 THEN double('nan') WHEN 2 THEN double('-inf') ELSE price END AS price"
    df = make_numeric_rows(spark, 0, 25_000).selectExpr(
        "* EXCEPT (price)", non_finite_price_expr
    )
    scored_df = predict(
        PipelineModel([saved.model]) if in_pipeline else saved.model,
        df,
        NUMERIC_FEATURES,
        "found",
    )
    assert scored_df.columns == [*df.columns, "found"]
    assert "ArrowEvalPython" in get_physical_plan(scored_df)
    comparison_df = with_probability(
        saved.model, with_feature_vector(scored_df, NUMERIC_FEATURES), "expected"
    )
    scores = comparison_df.select("found", "expected").toPandas()
    np.testing.assert_allclose(scores.found, scores.expected, rtol=0, atol=1e-14)
    assert scored_df.where("months < 0").collect() == []
