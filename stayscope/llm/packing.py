"""Best-fit bin packing of documents into fixed-capacity sequences, with large-item matching.

A piece is large if it exceeds a third of the capacity, so a sequence holds at most two. Large pieces
are paired greedily, longest first, each with the longest partner that fits. Smaller pieces are then
placed by best-fit decreasing: longest first, into the smallest gap that fits.

Pieces of equal length are interchangeable, so packing is planned from a length histogram whose size
depends only on the capacity. Each piece's position follows from its rank among pieces of the same
length. This packs the corpus globally, with no space wasted at partition boundaries.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.errors import SchemaError
from stayscope.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_value_buffer,
    lengths_to_offsets,
    concat_ranges,
)
from stayscope.llm.bpe import ID_BYTES, Codec, with_codec
from stayscope.llm.frames import Columns, valid_utf8_text, write_zstd_parquet
from stayscope.operators.ordering import with_running_totals
from stayscope.session import new_workspace
from stayscope.sources.tables import create_small_dataframe

SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)
_SLOT_SCHEMA = dict.fromkeys(
    (
        "slot_length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
        "repeat",
    ),
    "bigint",
)
_GAP_KEY = attrgetter("gap")


class Layout(NamedTuple):
    """A packing pattern shared by ``sequences`` sequences: ``runs`` of (length, repeat) and an unused ``gap``."""

    gap: int
    sequences: int
    runs: tuple[tuple[int, int], ...] = ()

    def filled(self, n_sequences: int, length: int, repeat: int = 1) -> "Layout":
        """Return the layout of ``n_sequences`` of these sequences after adding ``repeat`` pieces to each."""
        return Layout(
            self.gap - length * repeat, n_sequences, (*self.runs, (length, repeat))
        )


def _pair_large_pieces(counts: Counter, capacity: int) -> Iterator[Layout]:
    """Pair the longest remaining piece with the longest partner that fits, or place it alone if none does."""
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        layout = Layout(capacity, 0).filled(counts[longest], longest)
        n_candidates = bisect_right(
            lengths, capacity - longest, hi=len(lengths) - (counts[longest] < 2)
        )
        if n_candidates:
            partner = lengths[n_candidates - 1]
            n_pairs = (
                counts[longest] // 2
                if partner == longest
                else min(counts[longest], counts[partner])
            )
            layout = layout.filled(n_pairs, partner)
        for length, _ in layout.runs:
            counts[length] -= layout.sequences
            if not counts[length]:
                del lengths[bisect_left(lengths, length)]
        yield layout


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan the packing from a histogram of piece lengths, producing at most three layouts per length."""
    large_counts = Counter(
        {length: count for length, count in histogram.items() if 3 * length > capacity}
    )
    layouts = sorted(_pair_large_pieces(large_counts, capacity), key=_GAP_KEY)
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        remaining = histogram[length]
        while remaining:
            best_index = bisect_left(layouts, length, key=_GAP_KEY)
            best_fit = (
                layouts.pop(best_index)
                if best_index < len(layouts)
                else Layout(capacity, remaining)
            )
            # The smallest gap stays the best fit as it shrinks, so fill it until no more pieces fit.
            repeat = min(best_fit.gap // length, remaining)
            n_filled = min(best_fit.sequences, remaining // repeat)
            insort(layouts, best_fit.filled(n_filled, length, repeat), key=_GAP_KEY)
            if best_fit.runs and n_filled < best_fit.sequences:
                insort(
                    layouts,
                    best_fit._replace(sequences=best_fit.sequences - n_filled),
                    key=_GAP_KEY,
                )
            remaining -= n_filled * repeat
    return layouts


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and the starting position for each run of each layout."""
    assigned_counts, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, repeat in layout.runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeat * layout.sequences
            yield length, first_rank, assigned_counts[
                length
            ], sequence_id, offset, repeat
            offset += length * repeat
        sequence_id += layout.sequences


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``. Only a
    document's first piece may be shorter than the capacity. A null or empty text yields just ``end_id``.
    Every row is processed, including those with null or duplicate ids. Other columns are ignored.
    """

    def encode_and_split(codec: Codec, texts: pa.Array) -> Columns:
        ids, offsets = to_value_buffer(codec.encode(texts))
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = (np.diff(offsets) - 1) // capacity + 1
        bounds = np.append(
            0,
            np.repeat(offsets[1:], piece_counts)
            + capacity * concat_ranges(1 - piece_counts, piece_counts),
        )
        fields = {
            "piece": concat_ranges(0, piece_counts),
            "start": bounds[:-1] - np.repeat(offsets[:-1], piece_counts),
            "length": np.diff(bounds),
            "ids": to_binary_array(ids, ID_BYTES * bounds),
        }
        return {
            "pieces": to_list_array(
                pa.record_batch(fields).to_struct_array(),
                lengths_to_offsets(piece_counts),
            )
        }

    pieces = with_codec(
        docs.select("doc_id", "text"),
        valid_utf8_text(),
        tokenizer_path,
        encode_and_split,
        _PIECES_SCHEMA,
    )
    return pieces.select("doc_id", F.inline("pieces"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Pieces of equal ``length`` are ordered by ``doc_id`` and ``piece``, nulls first; duplicate rows are
    placed separately. Other columns are preserved unless they share a name with an output column. Empty
    input returns no rows. Raises ``SchemaError`` if a length is null or not between 1 and ``capacity``.
    """
    # Materialize the pieces so their row ids are stable and ranking only needs these few columns.
    with_row_ids = pieces.drop("sequence_id", "offset").selectExpr(
        "length",
        "doc_id",
        "piece",
        "monotonically_increasing_id() AS number",
        "struct(*) AS row",
    )
    pieces = write_zstd_parquet(with_row_ids, new_workspace(pieces.sparkSession))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise SchemaError(
            f"{histogram[None]} piece(s) have no length from 1 to {capacity}"
        )
    # The capacity bounds the broadcast size: three layouts per length, each with at most sqrt(2 * capacity) runs.
    slots = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession,
            _iter_slots(plan_layouts(histogram, capacity)),
            _SLOT_SCHEMA,
        )
    )

    piece_keys = pieces.drop("row").withColumn("pieces", F.lit(1))
    ranked = with_running_totals(
        piece_keys, ["length"], ["doc_id", "piece", "number"], ["pieces"]
    )
    in_slot = F.expr(
        "length = slot_length AND pieces_before >= first_rank AND pieces_before < end_rank"
    )
    assignments = ranked.join(slots, in_slot).selectExpr(
        "number",
        "first_sequence + (pieces_before - first_rank) div repeat AS sequence_id",
        "first_offset + (pieces_before - first_rank) % repeat * length AS offset",
    )
    return pieces.join(assignments, "number").select("row.*", "sequence_id", "offset")


def assemble(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and ``boundaries`` (piece start offsets, for attention masks)."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids",
            "pieces.offset AS boundaries",
        )
    )
