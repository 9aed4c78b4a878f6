"""Tests that branch-and-bound top-k search exactly matches brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm.top_k import VerticalBlock, quantize, top_k


def make_embeddings(spark, rows: list[tuple]):
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "vector": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        neg_scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(neg_scores)[:k], start=1)
        ]
    return sorted(results)


def search(spark, rows: list[tuple], k: int, **block_sizes) -> list:
    vectors_df = quantize(make_embeddings(spark, rows))
    return sorted(
        top_k(
            vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **block_sizes
        ).collect()
    )


@pytest.mark.parametrize(
    "spread", [0.003, 1.0, 1e5], ids=["ties", "usual", "beyond doubles"]
)
def test_blockwise_search_with_pruning_matches_brute_force(spark, spread):
    matrix = np.random.default_rng(1).normal(0, spread, (300, 21))
    rows = list(enumerate([*matrix.tolist(), *[matrix[0].tolist()] * 150], start=-20))
    assert search(
        spark, rows, 5, block_rows=64, block_dimensions=4
    ) == brute_force_top_k(rows, 5)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(0, [1.0, -0.001]), (1, []), (2, [0.5]), (5, [0.0, 1.0, 3.0])]
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf]),
        (14, [1e30]),
        (None, [1.0]),
    ]
    assert search(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (2, [0.1])], 5
    ) == brute_force_top_k(valid_rows, 5)
    assert search(spark, valid_rows[:1], 5) == search(spark, [], 5) == []


def test_pruning_skips_most_products_when_dimension_variance_is_skewed():
    vectors = np.floor(
        np.random.default_rng(2).normal(0, 200 * 0.9 ** np.arange(64)[::-1], (5000, 64))
    )
    block = VerticalBlock(np.arange(len(vectors)), vectors, 8)
    ids, _ = block.search(vectors[0], 5)
    assert list(ids) == list(np.argsort(-vectors @ vectors[0], kind="stable")[:5])
    assert block.products < vectors.size / 4
