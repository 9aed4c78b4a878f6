"""Vectorized BPE merges for batches of plain words.

A plain word contains only letters, with an optional leading space. Each letter's symbols are found by
probing the tokenizer, so its normalizer and split pattern are not reimplemented here. Other words are
rare enough to fall back to the tokenizer itself, which is several times slower per word.
"""

import json
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stayscope.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    sum_segments,
    concat_ranges,
)

# Code points that UTF-8 encodes in one or two bytes. No letter in this range combines with another.
_CODE_POINTS = 0x800
_MAX_WORD_BYTES = 48
_SPACE = ord(" ")
_BOUNDARY_ID = -1


def _get_context_free_symbols(tokenizer: Tokenizer, model: dict) -> dict[str, str]:
    """Return the symbols for a leading space and for each context-independent letter that does not split a word."""
    is_unsupported = model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        is_unsupported
        or tokenizer.pre_tokenizer is None
        or any(content.isalpha() or not content for content in added_tokens)
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    isolated_symbols = {
        letter: "".join(pre_tokenize(letter))
        for letter in filter(str.isalpha, map(chr, range(_CODE_POINTS)))
    }
    char_symbols = {
        letter: symbols
        for letter, symbols in isolated_symbols.items()
        if symbols and pre_tokenize(f"a{letter}a") == [f"a{symbols}a"]
    }
    if len(space_prefixed := pre_tokenize(" a")) == 1:
        char_symbols[" "] = space_prefixed[0].removesuffix("a")
    return char_symbols


class MergeTable(NamedTuple):
    """BPE merges ordered by rank, and each code point's initial token ids in word-internal and word-final position."""

    pairs: pd.Index
    merged: np.ndarray
    is_plain: np.ndarray
    symbol_offsets: np.ndarray
    inner_symbols: np.ndarray
    final_symbols: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> Self:
        """Build the table from a tokenizer's merges and per-letter symbols."""
        model = json.loads(tokenizer.to_str())["model"]
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        suffix = model.get("end_of_word_suffix") or ""
        char_symbols = {
            char: symbols
            for char, symbols in _get_context_free_symbols(tokenizer, model).items()
            if all(symbol in vocab and symbol + suffix in vocab for symbol in symbols)
        }
        merges = {
            vocab[a] << 32 | vocab[b]: vocab[a + b]
            for a, b in (model["merges"] if char_symbols else [])
        }
        chars = [chr(code_point) for code_point in range(_CODE_POINTS + 1)]
        symbols = "".join(char_symbols.get(char, "") for char in chars)
        return cls(
            pairs=pd.Index(list(merges), np.int64),
            merged=np.array(list(merges.values()), np.int32),
            is_plain=np.array([char in char_symbols for char in chars]),
            symbol_offsets=lengths_to_offsets(
                np.array([len(char_symbols.get(char, "")) for char in chars])
            ),
            inner_symbols=np.array([vocab[symbol] for symbol in symbols], np.int32),
            final_symbols=np.array(
                [vocab[symbol + suffix] for symbol in symbols], np.int32
            ),
        )

    def encode_plain(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the plain words and the token ids of each plain word. Words must be non-empty."""
        data, byte_offsets = to_byte_buffer(words)
        code_points = np.minimum(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4"),
            _CODE_POINTS,
        )
        lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        offsets = lengths_to_offsets(lengths)
        is_invalid_space = code_points == _SPACE
        is_invalid_space[offsets[:-1]] &= lengths == 1
        plain_mask = (
            sum_segments(is_invalid_space | ~self.is_plain[code_points], offsets) == 0
        )
        plain_mask &= np.diff(byte_offsets) <= _MAX_WORD_BYTES

        code_points = code_points[np.repeat(plain_mask, lengths)]
        symbol_counts = np.diff(self.symbol_offsets)[code_points]
        symbol_indices = concat_ranges(self.symbol_offsets[code_points], symbol_counts)
        symbols = self.inner_symbols[symbol_indices]
        offsets = lengths_to_offsets(symbol_counts)[
            lengths_to_offsets(lengths[plain_mask])
        ]
        symbols[offsets[1:] - 1] = self.final_symbols[symbol_indices[offsets[1:] - 1]]
        lengths = self._merge(symbols, offsets)
        return plain_mask, to_list_array(
            symbols[concat_ranges(offsets[:-1], lengths)].view(np.uint32),
            lengths_to_offsets(lengths),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge."""
        ranks = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge each word's symbols in place, lowest-ranked pair first, and return the merged lengths.

        Words of equal length are processed as a matrix. Applying one merge per row makes it one column
        narrower, and words of that shorter length are then appended for the next iteration.
        """
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=0)
        merged_lengths = np.zeros_like(lengths)
        word_ids = np.zeros(0, np.int64)
        rows, ranks = np.zeros((0, max_length + 2), np.int32), np.zeros(
            (0, max_length + 1), np.uint32
        )
        for length in range(max_length, 0, -1):
            new_word_ids = np.flatnonzero(lengths == length)
            new_rows = np.full((len(new_word_ids), length + 2), _BOUNDARY_ID, np.int32)
            new_rows[:, 1:-1] = symbols[offsets[new_word_ids, None] + np.arange(length)]
            word_ids, rows = np.concatenate([word_ids, new_word_ids]), np.concatenate(
                [rows, new_rows]
            )
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(word_ids)), merge_pos]
            done = min_rank >= len(self.merged)
            symbols[offsets[word_ids[done], None] + np.arange(length)] = rows[
                done, 1:-1
            ]
            merged_lengths[word_ids[done]] = length

            word_ids, rows, ranks, merge_pos, min_rank = (
                array[~done] for array in (word_ids, rows, ranks, merge_pos, min_rank)
            )
            row_indices = np.arange(len(word_ids))
            before_merge = np.arange(length + 1) < merge_pos[:, None]
            rows = np.where(before_merge, rows[:, :-1], rows[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows[row_indices, merge_pos] = merged_ids = self.merged[min_rank]
            ranks[row_indices, merge_pos - 1] = self._ranks(
                rows[row_indices, merge_pos - 1], merged_ids
            )
            ranks[row_indices, merge_pos] = self._ranks(
                merged_ids, rows[row_indices, merge_pos + 1]
            )
        return merged_lengths
