"""Tests that Lempel-Ziv substring deduplication removes the same words as a sliding-window reference."""

import random
from collections import Counter

import pytest

from stayscope.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> Counter:
    first_seen, results = {}, Counter()
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]

    def iter_windows(doc_id, words):
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        return ((start, tuple(words[start : start + window])) for start in starts)

    for doc_id, words in tokenized_docs:
        for start, ngram in iter_windows(doc_id, words):
            first_seen[ngram] = min(
                first_seen.get(ngram, (doc_id, start)), (doc_id, start)
            )
    for doc_id, words in tokenized_docs:
        duplicate_starts = (
            start
            for start, ngram in iter_windows(doc_id, words)
            if first_seen[ngram] < (doc_id, start)
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return results


def count_result_rows(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    )


@pytest.mark.parametrize(
    ("window", "block_words", "letters"),
    [(1, 3, "abcdefghij"), (6, 4, "abc"), (11, 16, "ab")],
)
def test_removes_dense_overlapping_duplicates(spark, window, block_words, letters):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(letters, k=rng.randrange(60))))
        for n in rng.sample(range(-99, 99), 70)
    ]
    actual = remove_duplicate_substrings(
        table(spark, rows), window, block_words, keep_layout=False
    ).collect()
    assert count_result_rows(actual) == reference_substring_dedup(rows, window)
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    for row in actual:
        for start, length, source_id, source_start in row.spans:
            assert length >= window and (source_id, source_start) < (row.doc_id, start)
            assert (
                words_by_doc[row.doc_id][start:][:length]
                == words_by_doc[source_id][source_start:][:length]
            )


@pytest.mark.usefixtures("several_hops")
def test_removes_injected_duplicates_among_edge_case_rows(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 55)
    long_text = generate_text(rng, 30_000, "dd")
    rows = [
        (
            n,
            f"{generate_text(rng, 9)}\n{generate_text(rng, 30) if n % 3 else passage}\t{generate_text(rng, 5)}",
        )
        for n in range(150)
    ]
    rows += [
        (200, long_text),
        (201, replace_random_words(rng, long_text, 900)),
        (202, "la " * 5000),
        (203, None),
        (204, ""),
        (205, " \n"),
    ]
    rows += [(None, passage), rows[0], rows[3], (1, "same id " + rows[1][1])]
    rows += [(2**63 - 1, passage), (-(2**63), long_text[:900])]
    actual = remove_duplicate_substrings(
        with_conflicting_columns(table(spark, rows), "references", "spans", "block")
    ).collect()
    assert count_result_rows(actual) == reference_substring_dedup(rows, 20)
    assert {(row.references, row["a.b c"]) for row in actual} == {
        ("references", "a.b c")
    }
    assert {(row.doc_id, row.text) for row in actual if not row.n_removed} <= set(rows)


def test_detects_window_across_factor_boundary_and_preserves_whitespace(spark):
    rows = [(1, "a b c d"), (2, "c d e"), (3, " New\tline\na b c d e\n\nend ")]
    last_doc = (
        remove_duplicate_substrings(table(spark, rows), window=3)
        .filter("doc_id = 3")
        .first()
    )
    assert (last_doc.text, last_doc.spans) == (
        " New\tline\nend ",
        [(2, 4, 1, 0), (4, 3, 2, 0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_without_full_windows(spark, rows):
    assert count_result_rows(
        remove_duplicate_substrings(table(spark, rows)).collect()
    ) == reference_substring_dedup(rows, 20)
