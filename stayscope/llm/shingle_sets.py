"""Build each document's set of word shingles, in the global order required by the prefix-tree join.

Shingles are sorted by ascending document frequency. Shingles that occur in exactly the same
documents are merged into one weighted *token*. A shingle unique to one document sorts first and
cannot match anything, so it contributes only to the set size.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    concat_ranges,
    runs,
)
from stayscope.llm.frames import Columns, text_or_empty
from stayscope.llm.postings import run_corpus_query
from stayscope.llm.words import Words

TOKEN_FIELDS = ("frequencies", "tokens", "owners", "weights")

_SET_SCHEMA = "doc_id bigint, n_shingles bigint, prefix int, " + ", ".join(
    f"{name} array<bigint>" for name in TOKEN_FIELDS
)


class _Slice(NamedTuple):
    """Per-slice state: the documents and their *groups*, the sets of documents that share a shingle.

    Group ``g`` has the global id ``first_holder + g``. The single-document groups come first.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    first_holder: int
    members: np.ndarray
    member_offsets: np.ndarray


@dataclass(frozen=True)
class _GlobalOrderQuery:
    """Corpus query that finds each document's shared shingles and orders them by document frequency."""

    width: int
    percent: int

    def ask(
        self, docs: pa.RecordBatch, slice_id: int
    ) -> tuple[np.ndarray, list[np.ndarray], tuple]:
        """Emit each distinct shingle with its document group's id, size and minimum ``doc_id``."""
        doc_ids = docs["doc_id"].to_numpy()
        num_docs = len(docs)
        doc_idx, _, fingerprints = Words(pc.ascii_lower(docs["text"])).windows(
            self.width, or_whole=True
        )
        unique_fingerprints, shingle_idx = np.unique(fingerprints, return_inverse=True)
        pairs = np.sort(shingle_idx << 32 | doc_idx)
        pairs = pairs[runs(pairs)[0]]
        shingle_idx = pairs >> 32
        doc_idx = pairs & 0xFFFFFFFF

        starts, frequencies = runs(shingle_idx)
        groups = doc_idx[starts]
        shared_idx = np.flatnonzero(frequencies > 1)
        signatures = np.add.reduceat(mix64(doc_idx), starts)[shared_idx]
        _, first_idx, signature_idx = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        groups[shared_idx], first_idx = num_docs + signature_idx, shared_idx[first_idx]
        state = _Slice(
            doc_ids=doc_ids,
            sizes=np.bincount(doc_idx, minlength=num_docs),
            first_holder=slice_id,
            members=np.concatenate(
                [
                    np.arange(num_docs),
                    doc_idx[concat_ranges(starts[first_idx], frequencies[first_idx])],
                ]
            ),
            member_offsets=lengths_to_offsets(
                np.concatenate([np.ones(num_docs, np.int64), frequencies[first_idx]])
            ),
        )
        order = np.argsort(
            groups.astype(np.min_scalar_type(num_docs + len(first_idx))), kind="stable"
        )
        attributes = [
            state.first_holder + groups,
            frequencies,
            doc_ids[doc_idx[starts]],
        ]
        return (
            unique_fingerprints[order],
            [attribute[order] for attribute in attributes],
            tuple(state),
        )

    def answer(
        self, attributes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shared shingle's document frequency, token and owner (minimum ``doc_id``) to its groups."""
        groups, counts, min_doc_ids = attributes
        frequencies = np.add.reduceat(counts, starts)
        tokens = np.add.reduceat(mix64(groups), starts).view(np.int64)
        owners = np.minimum.reduceat(min_doc_ids, starts)
        shingle_idx = lengths_to_segment_ids(lengths)
        posting_idx = np.flatnonzero(frequencies[shingle_idx] > 1)
        shingle_idx = shingle_idx[posting_idx]
        return posting_idx, np.stack(
            [
                groups[posting_idx],
                frequencies[shingle_idx],
                tokens[shingle_idx],
                owners[shingle_idx],
            ]
        )

    def conclude(self, state: tuple, responses: list[np.ndarray]) -> Columns:
        """Sort each document's tokens, keeping them only if its prefix contains at least one token."""
        state = _Slice(*state)
        responses = np.concatenate([np.zeros((4, 0), np.int64), *responses], axis=1)
        responses = responses[:, np.lexsort((responses[0], responses[2]))]
        starts, weights = runs(responses[0], responses[2])
        groups = responses[0, starts] - state.first_holder
        member_counts = np.diff(state.member_offsets)[groups]
        doc_idx = state.members[
            concat_ranges(state.member_offsets[groups], member_counts)
        ]
        fields = np.repeat(
            np.vstack([responses[1:, starts], weights]), member_counts, axis=1
        )
        order = np.lexsort((fields[1], fields[0], doc_idx))
        doc_idx, fields = doc_idx[order], fields[:, order]

        # A token is in the prefix if the suffix starting at that token has enough weight to meet the threshold.
        offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(state.sizes)))
        cumulative_weights = lengths_to_offsets(fields[-1])
        suffix_weights = (
            cumulative_weights[offsets[doc_idx + 1]] - cumulative_weights[:-1]
        )
        prefix_lengths = sum_segments(
            100 * suffix_weights >= self.percent * state.sizes[doc_idx], offsets
        )
        output_offsets = lengths_to_offsets(
            np.where(prefix_lengths, np.diff(offsets), 0)
        )
        tokens = {
            name: to_list_array(field[prefix_lengths[doc_idx] > 0], output_offsets)
            for name, field in zip(TOKEN_FIELDS, fields)
        }
        return {
            "doc_id": state.doc_ids,
            "n_shingles": state.sizes,
            "prefix": prefix_lengths,
        } | tokens


def build_ordered_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the ordered tokens for each row with a non-null id.

    Tokens are stored in the parallel arrays ``frequencies``, ``tokens``, ``owners`` and ``weights``. If
    two sets meet the similarity threshold, their first common token is among the first ``prefix``
    tokens of both. A set whose ``prefix`` is 0 cannot match any other, and its arrays are empty.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).filter("doc_id IS NOT NULL")
    return run_corpus_query(
        texts_df, _GlobalOrderQuery(shingle_size, threshold_pct), _SET_SCHEMA
    )
