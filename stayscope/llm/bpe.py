"""BPE encoding and decoding with content-defined chunking and caching.

A rolling hash selects chunk boundaries, so a passage is split the same way regardless of its position.
Each task encodes a distinct chunk once and reuses it across documents. A boundary usually falls
inside a word and invalidates the adjacent tokens, so a growing window around it is re-encoded
until both ends match the chunks' own tokens. The resulting ids are identical to those the
``tokenizers`` library produces for the whole text.

Chunks are deduplicated per task to avoid a shuffle: transferring a chunk and its ids between
executors costs more than encoding it from the task's word cache.

Token ids are stored in a binary column as little-endian uint32 values, the format data loaders read.
"""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayscope.errors import ConfigurationError
from stayscope.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    to_value_buffer,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    extract_substrings,
)
from stayscope.llm.frames import Columns, valid_utf8_text, with_computed_columns
from stayscope.llm.pair_merges import MergeTable

CHUNK_BYTES = 512
ID_BYTES = 4

_MEMO_BYTES = 64 << 20
_ENTRY_BYTES = 100
_FEWEST_WORDS_PER_CHUNK = 8
_WORDS_PER_CALL = 512
# Non-ASCII whitespace, matched by the last two bytes of its UTF-8 encoding.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Punctuation that ends an alphabetic word and does not appear in common special tokens.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;?'))
_PROBE_TEXT = (
    "A (first)\nline: it's  one of the\n\n 12 tests,\tand  so on .\r\nÉté (東京) "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def load_tokenizer(path: str) -> tuple[Tokenizer, MergeTable]:
    """Load a ``tokenizers`` file with truncation and padding disabled, and build its merge table.

    The tokenizer must encode words independently when whitespace or punctuation follows them, as
    byte-level and word-level BPE do. Raises ``ConfigurationError`` if a probe text shows otherwise.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = (
        _PROBE_TEXT
        + " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        + " end"
    )
    merges = MergeTable.of(tokenizer)
    expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
    if Codec(tokenizer, merges).encode(pa.array([probe])).to_pylist() != [expected_ids]:
        raise ConfigurationError(
            f"the tokens of {path} depend on text beyond the end of a word"
        )
    return tokenizer, merges


class EncodingCache:
    """Memory-bounded cache that maps strings to their token ids."""

    def __init__(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._string_bytes = self.encoded_bytes = 0

    def ids_of(
        self, strings: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each string, calling ``encode_fn`` only on distinct cache misses."""
        while (
            self._string_bytes + self._ids.nbytes + _ENTRY_BYTES * len(self._numbers)
            > _MEMO_BYTES
        ):
            self._forget_newer_half()
        dict_array = pc.dictionary_encode(strings)
        keys = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            uncached = dict_array.dictionary.take(misses)
            cache_indices[misses] = len(self._ids) + np.arange(len(misses))
            self._numbers.update(zip(keys[misses], cache_indices[misses].tolist()))
            self._ids = pa.concat_arrays([self._ids, encode_fn(uncached)])
            self._string_bytes += uncached.total_values_length
            self.encoded_bytes += uncached.total_values_length
        return self._ids.take(cache_indices).take(dict_array.indices)

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent strings tend to be cached first."""
        self._numbers = dict(islice(self._numbers.items(), len(self._numbers) // 2))
        self._ids = self._ids[: len(self._numbers)]
        self._string_bytes = sum(map(len, self._numbers))


@dataclass
class _BoundaryPatches:
    """Corrected token ``ids`` for the byte range ``[low, high)`` around each chunk boundary.

    ``spoiled_left`` and ``spoiled_right`` count the tokens to replace in the adjacent chunks.
    """

    low: np.ndarray
    high: np.ndarray
    ids: pa.Array
    spoiled_left: np.ndarray
    spoiled_right: np.ndarray


class Codec:
    """Per-task BPE encoder and decoder with chunk and word caches."""

    def __init__(
        self, tokenizer: Tokenizer, merges: MergeTable, chunk_bytes: int = CHUNK_BYTES
    ):
        self._tokenizer = tokenizer
        self._merges = merges
        self._chunk_bytes = chunk_bytes
        self._spellings: pa.Array | None = None
        self.chunks = EncodingCache()
        self.words = EncodingCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = to_byte_buffer(texts)
        word_bounds = _find_word_boundaries(data, offsets)
        cut_points = _find_chunk_boundaries(
            data, offsets, word_bounds, self._chunk_bytes
        )
        while True:
            chunk_bounds = np.union1d(cut_points, offsets)
            encoded_chunks = self.chunks.ids_of(
                to_binary_array(data, chunk_bounds), self._encode_by_word
            )
            patches = self._repair(data, offsets, word_bounds, cut_points)
            overlapping = np.flatnonzero(patches.low[1:] < patches.high[:-1]) + 1
            if not len(overlapping):
                break
            # Overlapping patches cover the entire chunk between them, so merge it with the next chunk.
            cut_points = np.delete(cut_points, overlapping)
        ids, chunk_offsets = _splice_chunks(
            encoded_chunks, patches, np.searchsorted(chunk_bounds, cut_points)
        )
        return to_list_array(ids, chunk_offsets[np.searchsorted(chunk_bounds, offsets)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids, including special tokens. Unknown ids are skipped."""
        values, offsets = to_value_buffer(ids)
        if self._spellings is None:
            vocab_size = self._tokenizer.get_vocab_size()
            self._spellings = pa.array(
                map(self._tokenizer.id_to_token, range(vocab_size)), pa.large_string()
            )
        has_unknown = self._spellings.null_count or values.max(initial=0) >= len(
            self._spellings
        )
        if self._tokenizer.decoder is not None or has_unknown:
            return pa.array(
                self._tokenizer.decode_batch(
                    ids.to_pylist(), skip_special_tokens=False
                ),
                pa.string(),
            )
        return pc.binary_join(
            to_list_array(self._spellings.take(values), offsets),
            pa.scalar(" ", pa.large_string()),
        )

    def _repair(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        word_bounds: np.ndarray,
        cut_points: np.ndarray,
    ) -> _BoundaryPatches:
        """Re-encode a window around each cut point, doubling its radius in words until the outermost tokens match."""

        def encode_ranges(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            return self._encode_by_word(extract_substrings(data, starts, ends))

        text_end_idx = np.searchsorted(offsets, cut_points)
        text_starts = offsets[text_end_idx - 1]
        text_ends = offsets[text_end_idx]
        next_idx = np.searchsorted(word_bounds, cut_points)
        prev_idx = np.searchsorted(word_bounds, cut_points, "right") - 1
        low, high, left_counts, right_counts = np.zeros((4, len(cut_points)), np.int64)
        pending, radius = np.arange(len(cut_points)), 1
        while len(pending):
            low[pending] = np.maximum(
                word_bounds.take(next_idx[pending] - radius, mode="clip"),
                text_starts[pending],
            )
            high[pending] = np.minimum(
                word_bounds.take(prev_idx[pending] + radius, mode="clip"),
                text_ends[pending],
            )
            left_first, _, left_counts[pending] = _get_endpoints_and_lengths(
                encode_ranges(low[pending], cut_points[pending])
            )
            _, right_last, right_counts[pending] = _get_endpoints_and_lengths(
                encode_ranges(cut_points[pending], high[pending])
            )
            first, last, _ = _get_endpoints_and_lengths(
                encode_ranges(low[pending], high[pending])
            )
            left_differs = (first != left_first) & (low[pending] > text_starts[pending])
            right_differs = (last != right_last) & (high[pending] < text_ends[pending])
            pending = pending[left_differs | right_differs]
            radius = 2 * radius
        return _BoundaryPatches(
            low, high, encode_ranges(low, high), left_counts, right_counts
        )

    def _encode_by_word(self, strings: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(strings)
        word_bounds = _find_word_boundaries(data, offsets)
        ids, word_offsets = to_value_buffer(
            self.words.ids_of(to_binary_array(data, word_bounds), self._merge_pairs)
        )
        return to_list_array(ids, word_offsets[np.searchsorted(word_bounds, offsets)])

    def _merge_pairs(self, words: pa.Array) -> pa.Array:
        is_plain, ids = self._merges.encode_plain(words)
        ids = pa.concat_arrays([ids, self._ask_tokenizer(words.filter(~is_plain))])
        return ids.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        """Encode each word independently with the tokenizer's normaliser, pre-tokenizer and merges."""
        ids = []
        token_counts = np.zeros(len(words), np.int64)
        words = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return to_list_array(np.array(ids, np.uint32), lengths_to_offsets(token_counts))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: text boundaries, word ends, and the end of a single newline before a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80)) + 2
    is_boundary[multibyte_ends] = ~np.isin(
        data[multibyte_ends - 2].astype(np.int64) << 8 | data[multibyte_ends - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    newlines = np.flatnonzero(is_boundary[:-2] & (data[:-1] == 0x0A))
    is_boundary[newlines + 1] = _IS_LETTER[data[newlines + 1]]
    punct_candidates = np.flatnonzero((data[1:] > 0x20) & (data[1:] < 0x40)) + 1
    is_boundary[punct_candidates] = (
        _IS_PUNCTUATION[data[punct_candidates]] & _IS_LETTER[data[punct_candidates - 1]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, word_bounds: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return cut points: character boundaries within texts where the preceding eight bytes hash below a threshold."""
    cut_points = (
        np.flatnonzero(
            sliding_uint64(data)[:-8] * GOLDEN_RATIO_64
            <= np.iinfo(np.uint64).max // chunk_bytes
        )
        + 8
    )
    cut_points = np.setdiff1d(cut_points[data[cut_points] & 0xC0 != 0x80], offsets)
    word_counts = np.diff(
        np.searchsorted(word_bounds, cut_points), prepend=-_FEWEST_WORDS_PER_CHUNK
    )
    return cut_points[word_counts >= _FEWEST_WORDS_PER_CHUNK]


def _get_endpoints_and_lengths(
    ids: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first id, last id and length of each list. Both ids are -1 for an empty list."""
    values, offsets = to_value_buffer(ids)
    padded = np.append(values.astype(np.int64), -1)
    lengths = np.diff(offsets)
    return (
        padded[np.where(lengths, offsets[:-1], -1)],
        padded[np.where(lengths, offsets[1:] - 1, -1)],
        lengths,
    )


def _splice_chunks(
    encoded_chunks: pa.Array, patches: _BoundaryPatches, right_chunk_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate each chunk's valid token ids with those of the following patch, returning ids and chunk offsets."""
    (chunk_ids, chunk_offsets), (patch_ids, patch_offsets) = to_value_buffer(
        encoded_chunks
    ), to_value_buffer(patches.ids)
    starts, ends = np.zeros((2, len(encoded_chunks), 2), np.int64)
    starts[:, 0], ends[:, 0] = chunk_offsets[:-1], chunk_offsets[1:]
    starts[right_chunk_idx, 0] += patches.spoiled_right
    ends[right_chunk_idx - 1, 0] -= patches.spoiled_left
    starts[right_chunk_idx - 1, 1] = len(chunk_ids) + patch_offsets[:-1]
    ends[right_chunk_idx - 1, 1] = len(chunk_ids) + patch_offsets[1:]
    lengths = ends - starts
    ids = np.concatenate([chunk_ids, patch_ids])[
        concat_ranges(starts.ravel(), lengths.ravel())
    ]
    return ids, lengths_to_offsets(lengths.sum(axis=1))


def _serialize_ids(ids: pa.Array) -> Columns:
    values, offsets = to_value_buffer(ids)
    return {
        "ids": to_binary_array(values.astype("<u4", copy=False), ID_BYTES * offsets),
        "n_tokens": np.diff(offsets),
    }


def with_codec(
    df: DataFrame,
    source: Column,
    tokenizer_path: str,
    transform_fn: Callable[[Codec, pa.Array], Columns],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``transform_fn`` computes from ``source``, reusing one codec across a task's batches."""
    tokenizer, merges = load_tokenizer(tokenizer_path)
    broadcast = df.sparkSession.sparkContext.broadcast((tokenizer, *merges))
    codec = None

    def process_batch(batch: pa.RecordBatch) -> Columns:
        nonlocal codec
        codec = codec or Codec(
            broadcast.value[0], MergeTable(*broadcast.value[1:]), chunk_bytes
        )
        return transform_fn(codec, batch["text"])

    return with_computed_columns(
        df, [source.alias("text")], process_batch, output_schema
    )


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``ids`` and ``n_tokens`` columns. No special tokens are added.

    If ``decoded`` is true, the same task also decodes the ids into a ``decoded`` column.

    Null or empty text produces no ids, and invalid UTF-8 is treated as U+FFFD. Every row is encoded,
    including duplicates. Other columns are preserved, including nulls, unless an output column has the same name.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return _serialize_ids(ids) | ({"decoded": codec.decode(ids)} if decoded else {})

    output_schema = "ids binary, n_tokens bigint" + (
        ", decoded string" if decoded else ""
    )
    return with_codec(
        docs_df,
        valid_utf8_text(),
        tokenizer_path,
        encode_batch,
        output_schema,
        chunk_bytes,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, including special tokens. Null ids produce an empty string."""

    def decode_batch(codec: Codec, packed_ids: pa.Array) -> Columns:
        data, offsets = to_byte_buffer(packed_ids)
        return {
            "decoded": codec.decode(
                to_list_array(data.view("<u4"), offsets // ID_BYTES)
            )
        }

    return with_codec(
        encoded_df, F.col("ids"), tokenizer_path, decode_batch, "decoded string"
    )
