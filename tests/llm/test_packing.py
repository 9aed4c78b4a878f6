"""Tests that histogram-based packing matches sequential packing and preserves every token."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayscope.errors import SchemaError
from stayscope.llm import packing
from tests.llm.corpora import generate_text, table, with_conflicting_columns

PIECES_SCHEMA = {"doc_id": "bigint", "piece": "int", "length": "bigint"}


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted token counts of the resulting sequences."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_sizes = []
    while large_lengths:
        sequence_sizes.append(large_lengths.pop())
        if candidate_lengths := [
            length
            for length in large_lengths
            if sequence_sizes[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            sequence_sizes[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_sizes := [
            size for size in sequence_sizes if size + length <= capacity
        ]:
            sequence_sizes[sequence_sizes.index(max(candidate_sizes))] += length
        else:
            sequence_sizes.append(length)
    return sorted(sequence_sizes)


@pytest.mark.parametrize("capacity", [1, 3, 10, 64])
def test_plan_layouts_matches_sequential_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(200):
        lengths = rng.choices(
            range(1, rng.randint(1, capacity) + 1), k=rng.randrange(80)
        )
        layouts = packing.plan_layouts(Counter(lengths), capacity)
        sequences = [layout for layout in layouts for _ in range(layout.sequences)]
        assert sorted(
            capacity - layout.gap for layout in sequences
        ) == pack_sequentially(lengths, capacity)
        packed_lengths = [
            length
            for layout in sequences
            for length, repeat in layout.runs
            for _ in range(repeat)
        ]
        assert sorted(packed_lengths) == sorted(lengths)


def test_layout_count_is_bounded_for_trillions_of_pieces():
    rng = random.Random(1)
    layouts = packing.plan_layouts(
        {length: rng.randrange(1, 10**10) for length in range(1, 2049)}, 2048
    )
    assert len(layouts) <= 3 * 2048


@pytest.mark.usefixtures("many_slices")
def test_packing_preserves_all_tokens_of_edge_case_rows(spark, byte_vocabulary):
    rng, capacity = random.Random(3), 32
    rows = [(doc_id, generate_text(rng, rng.randrange(14))) for doc_id in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (202, " a" * 31),
        (203, " a" * 32),
        (204, generate_text(rng, 3000)),
        (None, "x"),
        rows[1],
    ]
    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(table(spark, rows), "piece", "ids"),
        byte_vocabulary,
        capacity,
    )
    packed = packing.pack(
        with_conflicting_columns(pieces_df, "offset", "row", "repeat", "pieces"),
        capacity,
    )
    sequences = {row.sequence_id: row for row in packing.assemble(packed).collect()}
    packed = packed.collect()

    tokenizer = Tokenizer.from_file(byte_vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for piece_index, (start, piece_tokens) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected[
                doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    assert Counter((*row[:4], bytes(row.ids)) for row in packed) == expected
    for row in packed:
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
            and row.repeat == "repeat"
        )
        assert row.offset in sequences[row.sequence_id].boundaries
    assert sorted(sequences) == list(range(len(sequences)))
    sequence_sizes = sorted(len(sequence.ids) // 4 for sequence in sequences.values())
    assert sequence_sizes == pack_sequentially([row.length for row in packed], capacity)


def test_empty_input_produces_no_pieces(spark, byte_vocabulary):
    assert (
        packing.pack(
            packing.split_into_pieces(table(spark, []), byte_vocabulary)
        ).collect()
        == []
    )


def test_pack_rejects_invalid_lengths(spark):
    with pytest.raises(SchemaError, match="3 piece"):
        packing.pack(
            table(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)], PIECES_SCHEMA
            ),
            capacity=8,
        )
