"""Exact top-k maximum inner product search using columnar branch-and-bound.

Queries and candidates are both hash-partitioned into bounded-size blocks, and each pair of blocks is
one unit of work, so neither side is broadcast or collected. Within a block, candidates use a vertical
layout with one row per dimension. Scores are accumulated one block of dimensions at a time. The
remaining dimensions can add at most the product of the two residual norms (Cauchy-Schwarz).
Candidates whose upper bound is below the k-th best score are pruned, and the rest are compacted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.arrays import to_value_buffer, lengths_to_segment_ids, concat_ranges
from stayscope.llm.frames import arrow_schema, to_record_batch
from stayscope.session import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Relative margin applied to bounds to absorb floating-point rounding error.
_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component of ``embedding``.

    Rows are dropped if the id or embedding is null, if a component is null or non-finite, or if the
    vector's squared norm would not fit in 63 bits. Other columns are ignored.
    """
    scaled_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> {scale} * double(x)) AS v",
    )
    norm_fits_int64 = f"aggregate(v, 0D, (sum, x) -> sum + pow(abs(x) + 1, 2)) < {2.0**63 * (1 - _TOLERANCE)}D"
    valid_df = scaled_df.filter(f"vec_id IS NOT NULL AND {norm_fits_int64}")
    return valid_df.selectExpr("vec_id", "transform(v, x -> floor(x)) AS vector")


class VerticalBlock:
    """Candidate vectors in columnar layout, with dimensions sorted by descending sum of squares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_dimensions: int):
        self.ids, self._step = ids, block_dimensions
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._remaining = self._remaining_norms(self._columns)
        self._largest_norm = self._remaining[0].max(initial=0)
        self.products = 0

    def _remaining_norms(self, columns: np.ndarray) -> np.ndarray:
        """Return the residual norm at the start of each block of dimensions, followed by a trailing 0."""
        squared_norms = np.add.reduceat(
            np.square(columns, dtype=float), np.arange(0, len(columns), self._step)
        )
        return np.sqrt(
            np.concatenate(
                [
                    np.cumsum(squared_norms[::-1], axis=0)[::-1],
                    np.zeros_like(squared_norms[:1]),
                ]
            )
        )

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, ordered by descending score, then ascending id."""
        query = query[self._order]
        query_norms = self._remaining_norms(query)
        margin = _TOLERANCE * query_norms[0] * self._largest_norm
        ids = self.ids
        columns = self._columns
        norms = self._remaining[1:]
        scores = np.zeros(len(ids), query.dtype)
        threshold = -np.inf
        for query_norm in query_norms[1:]:
            scores += query[: self._step] @ columns[: self._step]
            self.products += columns[: self._step].size
            query = query[self._step :]
            columns = columns[self._step :]
            upper_bounds = scores + query_norm * norms[0]
            norms = norms[1:]
            if len(ids) > k:
                # Fully scoring the current top k gives a lower bound on the final k-th best score.
                partial_top_idx = np.argpartition(scores, -k)[-k:]
                threshold = max(
                    threshold,
                    (
                        scores[partial_top_idx] + query @ columns[:, partial_top_idx]
                    ).min(),
                )
                keep_idx = np.flatnonzero(upper_bounds >= threshold - margin)
                if 2 * len(keep_idx) <= len(ids):
                    ids = ids[keep_idx]
                    scores = scores[keep_idx]
                    columns = columns[:, keep_idx]
                    norms = norms[:, keep_idx]
        top_idx = np.lexsort((ids, -scores))[:k]
        return ids[top_idx], scores[top_idx].astype(np.int64)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as zero-padded rows, using floats if all inner products are exactly representable."""
    values, offsets = to_value_buffer(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = values
    return (
        matrix.astype(float)
        if np.square(matrix, dtype=float).sum(axis=1).max() < 2**52
        else matrix
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return materialize(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _assign_block_pairs(
    vectors: DataFrame,
    block_col: str,
    other_block_col: str,
    block_counts: dict[str, int],
) -> DataFrame:
    """Hash each vector to one block on its own side and replicate it for every block on the other side."""
    return vectors.withColumn(
        block_col,
        F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col])).cast("int"),
    ).withColumn(
        other_block_col,
        F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    block_dimensions: int = 16,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format produced by :func:`quantize`. Candidates with the query's own id
    are excluded, and ties go to the smaller ``vec_id``. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Shorter vectors, including empty ones, are zero-padded. Empty
    input returns no rows.

    Each vector is shuffled once per block of the other side, so when both sides are large, set
    ``block_rows`` as high as task memory allows.
    """
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(candidate_table)):
            return schema.empty_table()
        matrix = _to_matrix(
            pa.concat_arrays(
                query_table["vector"].chunks + candidate_table["vector"].chunks
            )
        )
        block = VerticalBlock(
            candidate_table["vec_id"].to_numpy(),
            matrix[len(query_table) :],
            block_dimensions,
        )
        query_ids = query_table["vec_id"].to_numpy()
        # Fetch k + 1 results because a query may match itself.
        ids, scores = map(
            np.stack,
            zip(*(block.search(query, k + 1) for query in matrix[: len(query_table)])),
        )
        columns = {
            "query_id": np.repeat(query_ids, ids.shape[1]),
            "vec_id": ids.ravel(),
            "score": scores.ravel(),
        }
        return pa.Table.from_batches([to_record_batch(columns, schema)])

    sides = {
        "query_block": _deduplicate_by_id(queries),
        "candidate_block": _deduplicate_by_id(candidates),
    }
    block_counts = {
        name: max(1, math.ceil(df.count() / block_rows)) for name, df in sides.items()
    }
    # Set the partition count explicitly; otherwise Spark sizes tasks by bytes rather than compute cost.
    num_partitions = min(2 * math.prod(block_counts.values()), 1 << 20)
    grouped_queries, grouped_candidates = (
        _assign_block_pairs(sides[block_col], block_col, other_block_col, block_counts)
        .repartition(num_partitions, *block_counts)
        .groupBy(*block_counts)
        for block_col, other_block_col in zip(block_counts, reversed(block_counts))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    matches_df = (
        grouped_queries.cogroup(grouped_candidates)
        .applyInArrow(search_block_pair, _MATCH_SCHEMA)
        .filter("query_id != vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
