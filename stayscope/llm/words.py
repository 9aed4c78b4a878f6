"""Word tokenization and n-gram fingerprinting for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayscope.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Words:
    """A batch of texts tokenized on ASCII whitespace, with words indexed across the whole batch.

    ``starts`` and ``ends`` are each word's byte offsets in ``data``. Text ``t`` has ``counts[t]`` words,
    starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_byte_buffer(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._in_word[1:] & self._in_word[:-1]
        is_continuation[self.offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(self._in_word & ~is_continuation[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        return to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def joined(self, keep_mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtering them by ``keep_mask``."""
        words, word_offsets = self.strings(), self.first
        if keep_mask is not None:
            words = words.filter(keep_mask)
            word_offsets = lengths_to_offsets(keep_mask)[word_offsets]
        return pc.binary_join(
            to_list_array(words, word_offsets), pa.scalar(b" ", pa.large_binary())
        )

    def windows(
        self, width: int, or_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and 64-bit fingerprint of each ``width``-word n-gram in each text.

        With ``or_whole``, a text with at least one word but fewer than ``width`` yields one n-gram of all its words.
        """
        ngram_counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(or_whole))
        )
        starts = concat_ranges(self.first[:-1], ngram_counts)
        ends = starts + np.repeat(np.minimum(self.counts, width), ngram_counts)
        # Polynomial rolling hash over the word hashes: subtract prefix sums, then rescale to position 0.
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(
            self._hashes() * np.cumprod(np.full(len(self.starts), GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        scales = np.cumprod(np.full(len(self.starts), _GOLDEN_RATIO_64_INVERSE))
        return (
            lengths_to_segment_ids(ngram_counts),
            starts,
            (prefix_sums[ends] - prefix_sums[starts]) * scales[starts],
        )

    def _hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks = sliding_uint64(self.data)[
            np.repeat(self.starts, chunk_counts) + chunk_offsets
        ]
        chunks <<= (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining.view(np.uint64)),
            lengths_to_offsets(chunk_counts)[:-1],
        )
