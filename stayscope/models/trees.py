"""Decision trees over bit-packed rows, with features binned at the candidate split thresholds."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark import RDD

from stayscope.operators.blocks import Block, replace_cached_rdd

WORD_BITS = 11

_MAX_LINEAGE_DEPTH = 12


class Bins:
    """Each feature's thresholds and the bit position of its bin in a row's ``codes``. Features can share a word."""

    def __init__(self, thresholds: Sequence[np.ndarray]) -> None:
        self.thresholds = thresholds
        self.places: dict[int, tuple[int, int, int]] = {}
        used_bits = [0]
        for feature in sorted(
            range(len(thresholds)), key=lambda feature: -len(thresholds[feature])
        ):
            num_bits = len(thresholds[feature]).bit_length()
            if min(used_bits) + num_bits > WORD_BITS:
                used_bits.append(0)
            word = next(
                word
                for word, used in enumerate(used_bits)
                if used + num_bits <= WORD_BITS
            )
            self.places[feature] = word, used_bits[word], 2**num_bits - 1
            used_bits[word] += num_bits
        self.words = len(used_bits)

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Encode a matrix of shape (features, rows) as bit-packed bin indices."""
        codes = np.zeros((self.words, values.shape[1]), "u2")
        for feature, (word, shift, _) in self.places.items():
            codes[word] |= (
                np.searchsorted(self.thresholds[feature], values[feature]).astype("u2")
                << shift
            )
        return codes

    def test(self, feature: int, threshold: float) -> tuple[int, int, int]:
        """Return the word index, bit mask and limit used to check whether a feature exceeds one of its thresholds."""
        word, shift, mask = self.places[feature]
        return (
            word,
            mask << shift,
            int(np.searchsorted(self.thresholds[feature], threshold)) << shift,
        )


@dataclass
class Node:
    """A tree node with the mean ``value``, weight and count of its training rows, and an optional split."""

    value: float
    weight: float
    rows: int
    feature: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    children: tuple[int, ...] = ()


@dataclass(frozen=True)
class Tree:
    """A tree stored as each internal node's split condition and children, plus each node's margin contribution.

    The root is node 0. ``margin`` is the key of the block's margin array, so several models can share the rows.
    """

    splits: dict[int, tuple[int, int, int, int, int]]
    values: np.ndarray
    margin: str = "margin"

    @classmethod
    def of(
        cls,
        nodes: Sequence[Node],
        bins: Bins,
        weight: float,
        margin_key: str = "margin",
    ) -> Self:
        """Build a tree from nodes, scaling their values by the tree's ensemble weight."""
        splits = {
            node_id: (*bins.test(node.feature, node.threshold), *node.children)
            for node_id, node in enumerate(nodes)
            if node.children
        }
        return cls(
            splits, weight * np.array([node.value for node in nodes]), margin_key
        )

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf ID. Evaluating every split for all rows is cheaper than per-row traversal."""
        leaf_ids = self._below(0, codes, np.min_scalar_type(-len(self.values)).type)
        return leaf_ids if self.splits else np.full(codes.shape[1], leaf_ids)

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's margin."""
        return self.values.take(self.leaves(codes), mode="wrap")

    def _below(
        self, node_id: int, codes: np.ndarray, dtype: type[np.integer]
    ) -> np.ndarray | np.integer:
        if node_id not in self.splits:
            return dtype(node_id)
        word, mask, limit, left, right = self.splits[node_id]
        return select_child_nodes(
            codes[word] & mask > limit,
            self._below(left, codes, dtype),
            self._below(right, codes, dtype),
        )


def select_child_nodes(
    goes_right: np.ndarray,
    left: np.ndarray | np.integer,
    right: np.ndarray | np.integer,
) -> np.ndarray:
    """Select each row's left or right node ID. On small integers, arithmetic is much faster than ``np.where``."""
    node_ids = goes_right.view("i1") * (right - left)
    node_ids += left
    return node_ids


def staged_probabilities(trees: Sequence[Tree], block: Block) -> Iterator[np.ndarray]:
    """Yield the churn probabilities of a block's rows after each boosting iteration."""
    margins = block["margin"]
    for tree in trees:
        margins = margins + tree.outputs(block["codes"])
        yield 1 / (1 + np.exp(-2 * margins))


def with_trees(trees: Sequence[Tree], block: Block) -> Block:
    """Return a copy of the block with each tree's output added to its margin. Missing margins start at 0."""
    block = dict(block)
    for tree in trees:
        margins = tree.outputs(block["codes"])
        margins += block.get(tree.margin, 0.0)
        block[tree.margin] = margins
    return block


class RunningMargins:
    """Caches ``blocks`` with the cumulative margins of ``trees``, so passes need not re-evaluate earlier trees."""

    def __init__(self, base_rdd: RDD) -> None:
        self._base, self._updates = base_rdd, 0
        self._anchor, self._anchored_trees = base_rdd, 0
        self.blocks = base_rdd
        self.trees: list[Tree] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._back_to(self._base, 0)

    def _back_to(self, snapshot_rdd: RDD, num_trees: int) -> None:
        for stale_rdd in {self.blocks, self._anchor} - {snapshot_rdd}:
            stale_rdd.unpersist()
        self.blocks, self._anchor, self._anchored_trees = (
            snapshot_rdd,
            snapshot_rdd,
            num_trees,
        )

    def add(
        self, trees: Sequence[Tree], postprocess: Callable[[Block], Block] = dict
    ) -> None:
        """Add the trees' outputs to the margins, then apply ``postprocess`` to each block.

        To bound the RDD lineage, each chain of updates is recomputed in one step and cached as the snapshot
        (``_anchor``) for the next chain. Only a full chain of snapshots triggers a recompute from the first tree.
        """
        self.trees, self._updates = [*self.trees, *trees], self._updates + 1
        should_snapshot = self._updates % _MAX_LINEAGE_DEPTH == 0
        if self._updates % _MAX_LINEAGE_DEPTH**2 == 0:
            self._back_to(self._base, 0)
        elif should_snapshot:
            self._back_to(self._anchor, self._anchored_trees)
        pending_trees = self.trees[self._anchored_trees :] if should_snapshot else trees
        self.blocks = replace_cached_rdd(
            self.blocks,
            self.blocks.map(partial(with_trees, pending_trees)).map(postprocess),
            self._anchor,
        )
        if should_snapshot:
            if self._anchor is not self._base:
                self._anchor.unpersist()
            self._anchor, self._anchored_trees = self.blocks, len(self.trees)
