"""Greedy Lempel-Ziv parsing of a slice of documents against their reference blocks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayscope.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_value_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    extract_substrings,
)
from stayscope.llm.frames import Columns
from stayscope.llm.words import Words

_FACTOR_FIELDS = ("start", "length", "source_id", "source_start")
PARSED_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    f"spans array<struct<{', '.join(f'{name}: bigint' for name in _FACTOR_FIELDS)}>>"
)


@dataclass(frozen=True)
class RelativeParser:
    """Finds LZ factors (matches with earlier text) of at least ``window`` words.

    Block ``b`` of a document contains the windows that start in its ``b``-th chunk of ``block_words`` words.
    """

    window: int
    block_words: int
    keep_layout: bool

    def cut_blocks(self, docs: pa.RecordBatch) -> Columns:
        """Extract the text of each block listed in a document's ``blocks`` column."""
        words, (blocks, offsets) = Words(docs["text"]), to_value_buffer(docs["blocks"])
        doc_idx = lengths_to_segment_ids(np.diff(offsets))
        start_word = np.minimum(
            words.first[doc_idx] + blocks * self.block_words, words.first[doc_idx + 1]
        )
        end_word = np.minimum(
            start_word + self.block_words + self.window - 1, words.first[doc_idx + 1]
        )
        byte_ends = np.append(0, words.ends)[end_word]
        byte_starts = np.minimum(
            np.append(words.starts, len(words.data))[start_word], byte_ends
        )
        return {
            "excerpts": to_list_array(
                extract_substrings(words.data, byte_starts, byte_ends), offsets
            )
        }

    def parse(self, docs: pa.RecordBatch) -> Columns:
        """Factorize each document against the slice's ``references`` and remove the matched spans."""
        words = Words(docs["text"])
        blocks = pa.Table.from_struct_array(docs["references"].flatten())
        blocks = blocks.group_by(blocks.column_names, use_threads=False).aggregate([])
        factors = self._factors(
            words, docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(), blocks
        )
        starts, lengths, *sources = (
            np.array(list(factors), np.int64).reshape(-1, len(_FACTOR_FIELDS)).T
        )

        remove_mask = np.zeros(len(words.starts), bool)
        for start, length in zip(starts, lengths):
            remove_mask[start : start + length] = True
        offsets = np.searchsorted(starts, words.first)
        starts_in_doc = starts - np.repeat(words.first[:-1], np.diff(offsets))
        deduped_text = (
            _remove_words(words, remove_mask)
            if self.keep_layout
            else words.joined(~remove_mask)
        )
        return {
            "text": pc.if_else(docs["text"].is_valid(), deduped_text, None).view(
                pa.large_string()
            ),
            "n_words": words.counts,
            "n_removed": sum_segments(remove_mask, words.first),
            "spans": to_list_array(
                pa.StructArray.from_arrays(
                    [starts_in_doc, lengths, *sources], _FACTOR_FIELDS
                ),
                offsets,
            ),
        }

    def _factors(
        self, words: Words, doc_ids: np.ndarray, blocks: pa.Table
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield all factors of at least ``window`` words in order, with start positions relative to the slice."""
        if not len(blocks):
            return
        ref_words = Words(blocks["excerpt"].combine_chunks())
        block_idx = lengths_to_segment_ids(ref_words.counts)
        source_id = blocks["source_id"].to_numpy()[block_idx]
        block_start = (
            blocks["block"].to_numpy() * self.block_words - ref_words.first[:-1]
        )
        source_start = block_start[block_idx] + np.arange(len(block_idx))

        # Sort reference windows by corpus position so that each lookup returns the earliest occurrence.
        _, ref_starts, ref_fingerprints = ref_words.windows(self.window)
        order = np.lexsort((source_start[ref_starts], source_id[ref_starts]))
        doc_idx, starts, fingerprints = words.windows(self.window)
        match_idx = (
            pc.index_in(fingerprints, pa.array(ref_fingerprints[order]))
            .fill_null(-1)
            .to_numpy()
        )
        doc_idx = doc_idx[match_idx >= 0]
        starts = starts[match_idx >= 0]
        sources = ref_starts[order[match_idx[match_idx >= 0]]]

        is_valid = np.where(
            source_id[sources] == doc_ids[doc_idx],
            source_start[sources] < starts - words.first[doc_idx],
            source_id[sources] < doc_ids[doc_idx],
        )
        codes = pc.dictionary_encode(
            pa.concat_arrays([words.strings(), ref_words.strings()])
        ).indices.to_numpy()
        doc_codes, ref_codes = np.split(codes, [len(words.starts)])
        for offset in range(self.window):
            is_valid &= doc_codes[starts + offset] == ref_codes[sources + offset]
        doc_idx = doc_idx[is_valid]
        starts = starts[is_valid]
        sources = sources[is_valid]
        max_lengths = np.minimum(
            words.first[doc_idx + 1] - starts,
            ref_words.first[block_idx[sources] + 1] - sources,
        )

        cursor = 0
        while cursor < len(starts):
            start = starts[cursor]
            source = sources[cursor]
            max_length = max_lengths[cursor]
            mismatches = np.flatnonzero(
                doc_codes[start : start + max_length]
                != ref_codes[source : source + max_length]
            )
            end = start + (mismatches[0] if len(mismatches) else max_length)
            yield start, end - start, source_id[source], source_start[source]
            # Boundary check: resume at the last match that straddles the factor's end, or else at the next match.
            cursor = np.searchsorted(starts, end, "right")
            if starts[cursor - 1] + self.window > end:
                cursor -= 1


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and their trailing whitespace from each text."""
    text_end = np.repeat(words.offsets[1:], words.counts)
    next_start = np.minimum(np.append(words.starts, len(words.data))[1:], text_end)
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts[remove_mask]] += 1
    deltas[next_start[remove_mask]] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    return to_binary_array(
        words.data[keep_mask],
        lengths_to_offsets(sum_segments(keep_mask, words.offsets)),
    )
