"""Exact AUC and log-loss for each stage of an iteratively trained model.

A thousand stages produce a thousand scores per customer. Evaluating them as separate rows would cost more
than training the model, so tasks shuffle arrays of scores instead. Each array covers one bin of the score
range, and each bin is sorted once, on the reduce side. Shuffle files are removed as soon as they have been
read, so a caller that evaluates stages in batches only needs disk space for one batch.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import RDD

from stayscope.functions.expressions import string_literals
from stayscope.functions.metrics import PROBABILITY_CLIP
from stayscope.operators.blocks import Block, select_rows

SPLITS = ("train", "validation", "test")
SPLIT_INDEX_EXPR = (
    f"array_position(array({string_literals(SPLITS)}), data_split) - 1 AS split"
)

_SAMPLES_PER_BIN = 200
# Up to this many edges, comparing all scores with each edge is faster than a binary search per score.
_MAX_EDGES_COMPARED = 64
# This many clipped probabilities can be multiplied without risk of underflow.
_PROBABILITIES_PER_LOG = 16

# The count of scores equal to a bin's lower edge, and the bin's remaining scores.
ScoreBin = tuple[int, np.ndarray]
StageScores = Callable[[Block], Iterable[np.ndarray]]


def _compute_bin_edges(
    blocks: RDD,
    stage_scores: StageScores,
    num_stages: int,
    num_rows: int,
    num_bins: int,
) -> np.ndarray:
    """Estimate equal-frequency bin edges for each stage. The edges affect partitioning, not the metrics."""
    if num_bins == 1:
        return np.empty((num_stages, 0))

    def sample_scores(block: Block) -> np.ndarray:
        draws = np.random.default_rng([block["partition"], block["offset"]]).random(
            len(block["churn"])
        )
        return np.array(
            list(
                stage_scores(
                    select_rows(
                        block,
                        np.flatnonzero(draws < num_bins * _SAMPLES_PER_BIN / num_rows),
                    )
                )
            )
        )

    return np.quantile(
        np.hstack(blocks.map(sample_scores).collect()),
        np.arange(1, num_bins) / num_bins,
        axis=1,
    ).T


def _bin_scores(scores: np.ndarray, edges: np.ndarray) -> list[ScoreBin]:
    """Split scores into unsorted bins. Very frequent scores fall on an edge and are only counted, which limits skew."""
    if len(edges) <= _MAX_EDGES_COMPARED:
        bin_ids = np.zeros(len(scores), "u1")
        for edge in edges:
            bin_ids += (scores >= edge).view("u1")
    else:
        bin_ids = np.searchsorted(edges, scores, "right").astype(
            np.min_scalar_type(len(edges))
        )
    order = bin_ids.argsort(kind="stable")
    offsets = np.searchsorted(
        bin_ids.take(order), np.arange(len(edges), dtype=bin_ids.dtype), "right"
    )
    bins = []
    for edge, values in zip([-np.inf, *edges], np.split(scores.take(order), offsets)):
        edge_count = np.count_nonzero(values == edge)
        bins.append((int(edge_count), values[values != edge] if edge_count else values))
    return bins


def _merge_bins(parts: Iterable[ScoreBin]) -> ScoreBin:
    edge_counts, score_arrays = zip(*parts)
    scores = np.concatenate(score_arrays)
    scores.sort()
    return sum(edge_counts), scores


def _log_loss(scores: np.ndarray, label: int) -> float:
    """Return the total log-loss of one class. Probabilities are multiplied in batches to take fewer logarithms."""
    probabilities = scores.clip(PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    if not label:
        np.subtract(1, probabilities, out=probabilities)
    remainder = len(probabilities) % _PROBABILITIES_PER_LOG
    products = (
        probabilities[remainder:].reshape(_PROBABILITIES_PER_LOG, -1).prod(axis=0)
    )
    return -np.log(products).sum() - np.log(probabilities[:remainder]).sum()


def _compute_bin_stats(
    stayer_bin: ScoreBin, churner_bin: ScoreBin, edge: float, threshold: float
) -> dict[str, float]:
    """Compute the partial aggregates of one bin. Its scores above ``edge`` must be sorted."""
    (edge_stayers, stayer_scores), (edge_churners, churner_scores) = (
        stayer_bin,
        churner_bin,
    )
    twice_u_statistic = sum(
        int(np.searchsorted(stayer_scores, churner_scores, side).sum())
        for side in ("left", "right")
    )
    stats = {
        "won": twice_u_statistic / 2
        + edge_stayers * (len(churner_scores) + edge_churners / 2),
        "loss": 0.0,
    }
    for label, (count_key, flagged_key, (edge_count, scores)) in enumerate(
        [("stayers", "fp", stayer_bin), ("churners", "tp", churner_bin)]
    ):
        stats[count_key] = edge_count + len(scores)
        stats[flagged_key] = (
            edge_count * (edge > threshold)
            + len(scores)
            - np.searchsorted(scores, threshold, "right")
        )
        stats["loss"] += edge_count * _log_loss(np.array([edge]), label) + _log_loss(
            scores, label
        )
    return {name: float(value) for name, value in stats.items()}


def _compute_metrics_from_sums(sums: Counter) -> dict[str, float | None]:
    churners, stayers, tp, fp = (
        sums[name] for name in ("churners", "stayers", "tp", "fp")
    )
    return {
        "auc": sums["won"] / (churners * stayers) if churners and stayers else None,
        "log_loss": sums["loss"] / (churners + stayers),
        "accuracy": (tp + stayers - fp) / (churners + stayers),
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(churners, 1),
    }


def compute_staged_metrics(
    blocks: RDD,
    stage_scores: StageScores,
    num_stages: int,
    num_rows: int,
    rows_per_bin: int,
    threshold: float = 0.5,
) -> dict[tuple[int, str], dict[str, float | None]]:
    """Compute AUC, log-loss, accuracy, precision and recall, keyed by zero-based stage and split name.

    The blocks hold the ``churn`` label and ``split`` index of ``num_rows`` rows in total. ``stage_scores``
    returns a block's probabilities at each stage. Each task merges two bins of about ``rows_per_bin`` scores.
    """
    num_bins = max(math.ceil(num_rows / rows_per_bin), 1)
    edges = _compute_bin_edges(blocks, stage_scores, num_stages, num_rows, num_bins)

    def bin_block(block: Block) -> Iterator[tuple]:
        indices_by_split = {
            int(split): [
                np.flatnonzero((block["split"] == split) & (block["churn"] == label))
                for label in (0, 1)
            ]
            for split in np.unique(block["split"])
        }
        for stage, scores in enumerate(stage_scores(block)):
            for split, class_indices in indices_by_split.items():
                for bin_id, class_bins in enumerate(
                    zip(
                        *(
                            _bin_scores(scores.take(indices), edges[stage])
                            for indices in class_indices
                        )
                    )
                ):
                    yield (stage, bin_id, split), class_bins

    def aggregate_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        bins_by_key = defaultdict(list)
        for key, class_bins in records:
            bins_by_key[key].append(class_bins)
        for (stage, bin_id, split), parts in bins_by_key.items():
            edge = edges[stage, bin_id - 1] if bin_id else -np.inf
            yield (stage, bin_id, split), _compute_bin_stats(
                *map(_merge_bins, zip(*parts)), edge, threshold
            )

    partitioned = blocks.flatMap(bin_block).partitionBy(
        math.ceil(num_stages * num_bins / 2), lambda key: key[0] * num_bins + key[1]
    )
    bin_stats = partitioned.mapPartitions(aggregate_partition).collectAsMap()
    partitioned.cleanShuffleDependencies(blocking=True)

    totals = defaultdict(Counter)
    for (stage, _, split), stats in sorted(bin_stats.items()):
        sums = totals[stage, SPLITS[split]]
        # Churners in this bin also rank above all stayers in lower bins.
        sums["won"] += stats["churners"] * sums["stayers"]
        sums.update(stats)
    return {key: _compute_metrics_from_sums(sums) for key, sums in totals.items()}
