"""Tests for learning curve metrics computed in batches of iterations."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stayscope.models import inputs
from stayscope.models.inputs import predict
from stayscope.operators import stages
from tests.comparison import pairwise_auc


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("rows_per_band", [2000, 300, 20])
def test_metrics_are_exact_for_tied_and_extreme_scores_at_any_bin_count(
    spark, rows_per_band
):
    rng = np.random.default_rng(3)
    scores = rng.permutation(
        np.r_[rng.random(900).round(2), np.repeat([0, 0.5, 0.7, 1], 150)]
    )
    churn = (rng.random(1500) < 0.2 + scores / 2).astype("u1")
    blocks = [
        {
            "score": scores[part::3],
            "churn": churn[part::3],
            "split": np.zeros(500),
            "partition": part,
            "offset": 0,
        }
        for part in range(3)
    ]
    blocks_rdd = spark.sparkContext.parallelize(blocks, 2)
    actual = stages.compute_staged_metrics(
        blocks_rdd, lambda block: [block["score"]], 1, 1500, rows_per_band
    )
    true_class_probs = np.where(churn, scores, 1 - scores).clip(
        stages.PROBABILITY_CLIP, 1 - stages.PROBABILITY_CLIP
    )
    expected = {
        "auc": pairwise_auc(pd.Series(scores), pd.Series(churn)),
        "log_loss": -np.log(true_class_probs).mean(),
        "accuracy": np.mean((scores > 0.5) == churn),
        "precision": churn[scores > 0.5].mean(),
        "recall": np.mean(scores[churn == 1] > 0.5),
    }
    assert actual == {(0, "train"): pytest.approx(expected, rel=1e-9)}


def test_binning_leaves_scores_unsorted_and_reduces_edge_ties_to_a_count():
    bins = stages._bin_scores(
        np.array([0.9, 0.2, *[0.5] * 1000, 0.1, 0.6]), np.array([0.5, 0.5])
    )
    assert [(edge_count, list(scores)) for edge_count, scores in bins] == [
        (0, [0.2, 0.1]),
        (0, []),
        (1000, [0.9, 0.6]),
    ]
