"""Substring deduplication using relative Lempel-Ziv parsing.

A document's reference is all preceding text: documents with a smaller id, and its own earlier words.
The reference is split into blocks, and a corpus-wide index of window fingerprints identifies the
blocks that contain an earlier occurrence of any of the document's windows. No other block could
contribute a long factor, so only those are fetched.

The document is then greedily factorized against these blocks by comparing the actual words. A factor
at least one window long is a duplicate span. Plain greedy parsing would miss a repeated window that
straddles the end of a factor, so each boundary is checked, and the next factor starts at the last
such window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.arrays import lengths_to_offsets, runs
from stayscope.llm.frames import (
    Columns,
    salted_join,
    checkpoint_and_release,
    temp_column_name,
    text_or_empty,
    with_computed_columns,
)
from stayscope.llm.postings import run_corpus_query
from stayscope.llm.relative_lz import PARSED_SCHEMA, RelativeParser
from stayscope.llm.words import Words

WINDOW_WORDS = 20
BLOCK_WORDS = 128

_BLOCK_KEY = ("source_id", "block")


@dataclass(frozen=True)
class _BlockIndexQuery:
    """Corpus query that links each document to the reference blocks containing earlier occurrences of its windows."""

    window: int
    block_words: int

    def ask(
        self, docs: pa.RecordBatch, slice_id: int
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Emit the first occurrence of each window in the slice, and link later occurrences to it locally."""
        words = Words(docs["text"])
        doc_idx, starts, fingerprints = words.windows(self.window)
        doc_ids = docs["doc_id"].to_numpy()[doc_idx]
        blocks = (starts - words.first[doc_idx]) // self.block_words
        order = np.argsort(fingerprints)
        run_starts, lengths = runs(fingerprints[order])
        first_idx = np.empty_like(order)
        first_idx[order] = np.repeat(np.minimum.reduceat(order, run_starts), lengths)
        is_first = first_idx == np.arange(len(order))
        links = np.stack(
            [
                doc_ids[~is_first],
                doc_ids[first_idx[~is_first]],
                blocks[first_idx[~is_first]],
            ]
        )
        return (
            fingerprints[is_first],
            [doc_ids[is_first], blocks[is_first]],
            links[:, runs(*links)[0]],
        )

    def answer(
        self, attributes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Link every occurrence of a shared window to its first occurrence in the corpus."""
        is_shared = np.repeat(lengths > 1, lengths)
        (doc_ids, blocks), lengths = attributes[:, is_shared], lengths[lengths > 1]

        def aggregate_over_run(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
            return np.repeat(
                reducer.reduceat(values, lengths_to_offsets(lengths)[:-1]), lengths
            )

        first_doc = aggregate_over_run(np.minimum, doc_ids)
        first_block = aggregate_over_run(
            np.minimum, np.where(doc_ids == first_doc, blocks, np.iinfo(np.int64).max)
        )
        is_first = (doc_ids == first_doc) & (blocks == first_block)
        # Rows with duplicate ids can tie for the first block; the parser breaks the tie.
        is_linked = ~is_first | (
            aggregate_over_run(np.add, is_first.astype(np.int64)) > 1
        )
        return (
            np.flatnonzero(is_shared)[is_linked],
            np.stack([doc_ids, first_doc, first_block])[:, is_linked],
        )

    def conclude(self, local_links: np.ndarray, responses: list[np.ndarray]) -> Columns:
        """Merge and deduplicate the slice's local and cross-slice links."""
        links = np.concatenate([local_links, *responses], axis=1)
        links = links[:, np.lexsort(links)]
        return dict(zip(("doc_id", *_BLOCK_KEY), links[:, runs(*links)[0]]))


def _find_reference_blocks(docs: DataFrame, parser: RelativeParser) -> DataFrame:
    """Return the reference blocks for each document that contains repeated text, at most one per window."""
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).filter("doc_id IS NOT NULL")
    query = _BlockIndexQuery(parser.window, parser.block_words)
    links_df = checkpoint_and_release(
        run_corpus_query(
            texts_df, query, "doc_id bigint, source_id bigint, block bigint"
        )
    )
    required_blocks_df = links_df.groupBy("source_id").agg(
        F.collect_set("block").alias("blocks")
    )
    sources_df = texts_df.withColumnRenamed("doc_id", "source_id").join(
        required_blocks_df, "source_id"
    )
    blocks_df = with_computed_columns(
        sources_df, ["text", "blocks"], parser.cut_blocks, "excerpts array<binary>"
    ).selectExpr(
        "source_id", "inline(arrays_zip(blocks, excerpts)) AS (block, excerpt)"
    )
    joined_df = salted_join(links_df, blocks_df, _BLOCK_KEY, ["doc_id"], "inner")
    return checkpoint_and_release(
        joined_df.groupBy("doc_id").agg(
            F.collect_list(F.struct(*_BLOCK_KEY, "excerpt")).alias("references"),
            F.sum(F.octet_length("excerpt")).alias("extra_bytes"),
        )
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
    keep_layout: bool = True,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    Adds ``n_words``, ``n_removed`` and ``spans``, which lists the factors and their source positions in
    word offsets. Factors may overlap. If ``keep_layout`` is false, the remaining words are joined by
    single spaces.

    Matches are verified word by word, so there are no false positives. A duplicate can be missed only
    if its 64-bit fingerprint collides with that of a different, earlier window.

    Null text stays null and has no words. Rows with a null id are neither deduplicated nor used as
    references. Among rows with the same id, windows are ordered by start position, so duplicate rows
    all get the same result. Other columns are preserved unless their names collide with an output
    column. Empty input returns no rows.
    """
    parser = RelativeParser(window, block_words, keep_layout)
    references_col = temp_column_name()
    references_df = _find_reference_blocks(docs, parser).select(
        "doc_id", F.struct("references", "extra_bytes").alias(references_col)
    )
    input_cols = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    ]
    joined_df = docs.join(references_df, "doc_id", "left")
    return with_computed_columns(
        joined_df, [*input_cols, f"{references_col}.*"], parser.parse, PARSED_SCHEMA
    ).drop(references_col)
