"""Tests that the hash index groups exact duplicates regardless of key width and bucket size."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stayscope.errors import SchemaError
from stayscope.llm.exact_dedup import Bucket, HashIndex, plan_directory
from tests.comparison import get_physical_plan
from tests.llm.corpora import generate_text, table, with_conflicting_columns


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(rng, 6) for _ in range(150)]
    texts += [None, "", " ", "A", "a", "a ", "é", "e" + chr(0x301), "ab" * 300_000]
    rows = list(
        enumerate(
            texts + rng.choices(texts, k=100) + ["a third of all rows"] * 130, start=-5
        )
    )
    return rows + [
        rows[-1],
        rows[3],
        (None, "A"),
        (None, "no id"),
        (None, "no id"),
        (7, "same id, other text"),
    ]


def test_only_overfull_buckets_split_when_the_directory_doubles():
    directory = plan_directory(
        {0b000: 6, 0b010: 6, 0b011: 35, 0b110: 3}, max_depth=3, capacity=10
    )
    assert (
        directory
        == [Bucket(0, 2, 1)] * 2
        + [Bucket(2, 3, 1), Bucket(3, 3, 4)]
        + [Bucket(1, 1, 1)] * 4
    )
    assert plan_directory({5: 10}, max_depth=3, capacity=10) == [Bucket(0, 0, 1)]


@pytest.mark.parametrize(
    "shape", [{}, {"key_bits": 3}, {"key_bits": 9, "bucket_bytes": 3000}]
)
def test_deduplicates_by_text_despite_hash_collisions(spark, shape):
    rows = make_edge_case_rows()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append((doc_id, text))
    canonical_rows = {
        key: max(group, key=lambda row: (row[0] is not None, row[0] or 0))
        for key, group in groups.items()
    }

    docs_df = with_conflicting_columns(
        table(spark, rows), "key", "content", "row", "kept"
    )
    index = HashIndex.build(docs_df, **shape)
    decisions = index.decisions().collect()
    expected = Counter(
        (doc_id, canonical_rows[text or ""][0], len(groups[text or ""]))
        for doc_id, text in rows
    )
    assert Counter(row[:3] for row in decisions) == expected
    assert Counter(row.doc_id for row in decisions if row.kept) == Counter(
        doc_id for doc_id, _ in canonical_rows.values()
    )
    deduplicated_df = index.survivors()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, *docs_df.columns[2:]) for row in canonical_rows.values()
    )


def test_persisted_index_spreads_hot_key_and_supports_lookups(spark, output):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i}") for i in range(900)]
    HashIndex.build(table(spark, rows), output)
    index = HashIndex.open(spark, output)
    assert (
        max(
            row["count"]
            for row in index.entries.groupBy("bucket", "page").count().collect()
        )
        < 60
    )
    result_df = index.find(table(spark, [(1, "hot"), (2, "text 4"), (3, "new")]))
    assert sorted(result_df.collect()) == [
        (1, True, 897),
        (2, True, 4),
        (3, False, None),
    ]
    assert not re.search(
        "Python|Pandas|Arrow|RDD", get_physical_plan(index.decisions())
    )


def test_incremental_inserts_match_full_build(spark):
    rows = make_edge_case_rows()
    random.Random(2).shuffle(rows)
    batches = [[], rows[:100], rows[100:] + rows[:50], rows[:2], []]
    initial_df, *incremental_dfs = (
        with_conflicting_columns(table(spark, batch), "version", "row")
        for batch in batches
    )
    index = HashIndex.build(initial_df, key_bits=7)
    depths = []
    for batch_df in incremental_dfs:
        index = index.insert(batch_df, bucket_bytes=20_000)
        depths.append(index.directory.first().global_depth)
    full_index = HashIndex.build(
        with_conflicting_columns(table(spark, sum(batches, [])), "version", "row")
    )
    assert depths == sorted(depths) and depths[0] > 0
    assert Counter(index.decisions().collect()) == Counter(
        full_index.decisions().collect()
    )
    assert Counter(index.survivors().collect()) == Counter(
        full_index.survivors().collect()
    )


def test_insert_rewrites_only_affected_buckets_and_keeps_old_version_readable(
    spark, output
):
    old_index = HashIndex.build(
        table(spark, [(i, f"text {i}") for i in range(900)]), output
    )
    old_index.insert(table(spark, [(1000, "text 4")]))
    new_index = HashIndex.open(spark, output)
    (_, unchanged_count), (_, rewritten_count) = sorted(
        new_index.entries.groupBy("version").count().collect()
    )
    assert unchanged_count + rewritten_count == 901 and rewritten_count < 40
    assert [
        index.find(table(spark, [(1, "text 4")])).first().keep_id
        for index in (old_index, new_index)
    ] == [4, 1000]
    with pytest.raises(SchemaError, match="holds the columns doc_id, text"):
        new_index.insert(with_conflicting_columns(table(spark, [])))


def test_empty_input_builds_empty_index(spark):
    index = HashIndex.build(table(spark, []))
    assert index.decisions().collect() == index.survivors().collect() == []
