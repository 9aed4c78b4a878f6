"""Prefix tree used by a single task to join two bounded blocks of globally ordered shingle sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stayscope.llm.arrays import (
    to_value_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    runs,
)
from stayscope.llm.shingle_sets import TOKEN_FIELDS


class PrefixTree:
    """Prefix tree over sets of weighted tokens. Sets with a common prefix share its overlap computation.

    The tree is represented implicitly by sorting the sets lexicographically: a node is a range of sets,
    and an edge is the run of tokens shared by the first and last set in that range.
    """

    def __init__(self, sets: pa.Table):
        (frequencies, self._offsets), (tokens, _), (owners, _), (weights, _) = (
            to_value_buffer(sets[name].combine_chunks()) for name in TOKEN_FIELDS
        )
        self._sizes = sets["n_shingles"].to_numpy()
        order = np.lexsort((tokens, frequencies))
        starts, lengths = runs(frequencies[order], tokens[order])
        self._ranks = np.empty_like(order)
        self._ranks[order] = lengths_to_segment_ids(lengths)
        self._weights = weights[order[starts]]
        self._owners = owners[order[starts]]

        set_ids = lengths_to_segment_ids(np.diff(self._offsets))
        self._holds = np.zeros((len(starts), (len(sets) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            self._holds,
            (self._ranks, set_ids >> 3),
            (1 << (set_ids & 7)).astype(np.uint8),
        )
        self._places = set_ids * len(starts) + self._ranks
        self._weight_before = lengths_to_offsets(weights)

    def _path(self, set_id: int) -> np.ndarray:
        return self._ranks[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _weight_from(self, set_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._weight_before[self._offsets[set_ids + 1]]
            - self._weight_before[positions]
        )

    def _children(self, node: np.ndarray, depth: int) -> list[np.ndarray]:
        node = node[self._offsets[node] + depth < self._offsets[node + 1]]
        return np.split(node, runs(self._ranks[self._offsets[node] + depth])[0])[1:]

    def _edge(self, node: np.ndarray, depth: int) -> np.ndarray:
        first = self._path(node[0])[depth:]
        last = self._path(node[-1])[depth:]
        mismatches = np.flatnonzero(first[: len(last)] != last[: len(first)])
        return first[: mismatches[0]] if len(mismatches) else first

    def join(
        self,
        indexed_ids: np.ndarray,
        probes: np.ndarray,
        threshold_pct: int,
        group_id: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets with the probes that meet the similarity threshold, including self-matches.

        All probes traverse the tree as a batch, accumulating their overlap with the current prefix.
        A probe is pruned from a subtree when that overlap, plus the smaller of its own suffix weight and
        the subtree's largest suffix weight, cannot meet the threshold. Only pairs whose first common
        token belongs to ``group_id`` are emitted, which avoids duplicate pairs across groups.
        """
        root = np.array(
            sorted(
                indexed_ids,
                key=lambda set_id: self._path(set_id).astype(">u8").tobytes(),
            ),
            np.int64,
        )
        stack = [
            (child, 0, probes, np.zeros(len(probes), np.int64))
            for child in self._children(root, 0)
        ]
        while stack:
            node, depth, probes, prev_overlap = stack.pop()
            edge = self._edge(node, depth)
            depth += len(edge)
            hits = np.unpackbits(self._holds[edge], axis=1, bitorder="little")[
                :, probes
            ]
            overlap = prev_overlap + np.einsum("t,tp->p", self._weights[edge], hits)
            in_other_group = (
                (prev_overlap == 0)
                & (overlap > 0)
                & (self._owners[edge[hits.argmax(axis=0)]] != group_id)
            )

            suffix_starts = np.searchsorted(
                self._places, probes * len(self._weights) + edge[-1], "right"
            )
            node_suffix_weights = self._weight_from(node, self._offsets[node] + depth)
            max_overlap = overlap + np.minimum(
                self._weight_from(probes, suffix_starts), node_suffix_weights.max()
            )
            mask = ~in_other_group & is_similar(
                max_overlap, self._sizes[probes], self._sizes[node].min(), threshold_pct
            )
            probes, overlap = probes[mask], overlap[mask]
            if len(probes):
                for set_id in node[node_suffix_weights == 0]:
                    yield set_id, probes[
                        is_similar(
                            overlap,
                            self._sizes[probes],
                            self._sizes[set_id],
                            threshold_pct,
                        )
                    ]
                stack += [
                    (child, depth, probes, overlap)
                    for child in self._children(node, depth)
                ]


def is_similar[Numbers](
    overlap: Numbers, size: Numbers, other_size: Numbers, threshold_pct: int
) -> Numbers:
    """Return whether Jaccard similarity is at least ``threshold_pct`` percent. Accepts arrays or columns."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)
