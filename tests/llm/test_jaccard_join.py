"""Tests that the prefix-tree join finds the same near-duplicate pairs as a brute-force comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from stayscope.llm import jaccard_join
from stayscope.llm.components import connected_components
from tests.llm.corpora import (
    ascii_lower,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components


def brute_force_jaccard_clusters(
    rows: list[tuple], threshold_pct: int = 80, shingle_size: int = 5
) -> list[tuple]:
    words_by_doc = {doc_id: split_words(ascii_lower(text)) for doc_id, text in rows}
    shingles = {
        doc_id: {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }
    pairs = combinations(filter(shingles.get, shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(list(shingles), edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def assign_random_ids(rng: random.Random, texts: list) -> list[tuple]:
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("block_sets", [512, 8])
def test_matches_brute_force_on_duplicates_chains_dense_cluster_and_edge_cases(
    spark, block_sets
):
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 20_000)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = (
        [
            replace_random_words(rng, base_text, rng.choice([0, 1, 1, 1, 2, 3, 4]))
            for _ in range(80)
        ]
        + chain
        + chain[:3]
    )
    texts += [generate_text(rng, 40) for _ in range(60)] + [
        long_text,
        replace_random_words(rng, long_text, 300),
        replace_random_words(rng, long_text, 700),
    ]
    template = generate_text(rng, 104)
    texts += [
        f"{template} {generate_text(rng, suffix_length, 'bb')}"
        for suffix_length in (3, 12, 13, 22, 23, 25) * 3
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "la " * 9,
        "la " * 5,
    ]
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j k"]
    rows = assign_random_ids(rng, texts)
    docs_df = with_conflicting_columns(table(spark, rows), "digest", "n_links")
    assert sorted(
        jaccard_join.find_near_duplicates(docs_df, block_sets=block_sets).collect()
    ) == brute_force_jaccard_clusters(rows)


@pytest.mark.usefixtures("several_hops")
@pytest.mark.parametrize(("percent", "block_sets"), [(50, 512), (65, 12), (100, 512)])
def test_matches_brute_force_with_few_distinct_shingles(spark, percent, block_sets):
    rng = random.Random(percent)
    rows = assign_random_ids(
        rng,
        [
            " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(14)))
            for _ in range(160)
        ],
    )
    result_df = jaccard_join.find_near_duplicates(
        table(spark, rows), percent, 1, block_sets
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_clusters(rows, percent, 1)


def test_skips_pairwise_comparison_for_near_identical_and_templated_texts(
    spark, monkeypatch
):
    join_inputs = []
    original_join_cells = jaccard_join._join_cells
    monkeypatch.setattr(
        jaccard_join,
        "_join_cells",
        lambda *args: join_inputs.append(args[0]) or original_join_cells(*args),
    )
    rng = random.Random(2)
    base_text = generate_text(rng, 250)
    template = generate_text(rng, 24)
    rows = [(doc_id, replace_random_words(rng, base_text, 2)) for doc_id in range(600)]
    rows += [(doc_id, template + f" {doc_id}" * 4) for doc_id in range(600, 1200)]
    result = jaccard_join.find_near_duplicates(
        table(spark, rows), block_sets=20
    ).collect()
    assert [row[2:] for row in sorted(result)] == [(0, 599)] * 600 + [
        (doc_id, 0) for doc_id in range(600, 1200)
    ]
    assert join_inputs[0].count() < 100


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (2, "same text"),
        (2, "same text"),
        (1, "same text"),
        (None, "same text"),
        (2, "another"),
    ]
    result_df = jaccard_join.find_near_duplicates(table(spark, rows))
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 2),
        (2, 1, 1, 2),
        (2, 1, 1, 2),
        (2, 1, 2, 0),
    ]
    assert jaccard_join.find_near_duplicates(table(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    expected = find_connected_components(
        [node for edge in edges for node in edge], edges
    )
    result_df = connected_components(
        table(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert dict(result_df.collect()) == {
        node: component for node, component in expected.items() if node != component
    }
