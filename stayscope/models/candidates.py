"""Candidate split thresholds for trees. As in MLlib, they are computed from a sample and evaluated on all rows."""

import numpy as np
from pyspark import RDD

from stayscope.models.draws import sampled_positions
from stayscope.operators.blocks import Block

MAX_BINS = 32

_SAMPLE_ROWS = 10_000


def _compute_thresholds(
    sample: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoints that split a feature into bins of about equal weight. Remaining weight is assigned to zero."""
    values, value_indices = np.unique(sample[sample != 0], return_inverse=True)
    value_weights = np.bincount(value_indices, weights[sample != 0]).astype(float)
    if (zero_weight := expected_weight - value_weights.sum()) > 1e-12 * expected_weight:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        value_weights = np.insert(value_weights, zero_index, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= MAX_BINS:
        return midpoints
    thresholds = []
    cumulative_weights = value_weights.cumsum()
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        target = (len(thresholds) + 1) * expected_weight / MAX_BINS
        if abs(current_weight - target) < abs(next_weight - target):
            thresholds.append(midpoint)
    return np.array(thresholds)


def candidate_thresholds(
    blocks: RDD,
    class_weights: np.ndarray,
    num_rows: int,
    total_weight: float,
    seed: int,
) -> list[np.ndarray]:
    """Compute each feature's split thresholds from packed blocks whose last matrix row holds the labels.

    ``class_weights`` holds the non-churner and churner weights, in that order.
    """
    fraction = min(_SAMPLE_ROWS / num_rows, 1)

    def sample_block(block: Block) -> Block:
        values, offset = block["values"], block["offset"]
        positions = sampled_positions(
            seed, block["partition"], offset + values.shape[1], fraction
        )
        return {"values": values[:, positions[positions >= offset] - offset]}

    *samples, churn = np.hstack(
        [block["values"] for block in blocks.map(sample_block).collect()]
    )
    return [
        _compute_thresholds(
            sample, class_weights[churn.astype(int)], fraction * total_weight
        )
        for sample in samples
    ]
