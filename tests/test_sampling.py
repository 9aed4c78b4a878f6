"""Splits, folds, samples and class balancing are exact, deterministic and independent of partitioning."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from stayscope.errors import SchemaError
from stayscope.jobs.preparation import audit_splits
from stayscope.operators.sampling import (
    oversample_minority_class,
    sample_rows,
    stratified_split_expr,
    with_folds,
)
from stayscope.plans.preparation import sample_customers, stratified_split
from stayscope.sources.tables import read_table, create_small_dataframe


def make_population(spark, non_churners, churners):
    return spark.range(non_churners + churners).selectExpr(
        "id", "string(id) AS customer_id", f"int(id >= {non_churners}) AS churn"
    )


def split(df, **options):
    return df.selectExpr("*", f"{stratified_split_expr(df, **options)} AS data_split")


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(non_churners=st.integers(0, 3000), churners=st.integers(0, 12))
@example(non_churners=100, churners=2)
def test_split_sizes_are_exact(spark, non_churners, churners):
    sizes = Counter(
        (row.churn, row.data_split)
        for row in split(make_population(spark, non_churners, churners)).collect()
    )
    for label, class_size in enumerate((non_churners, churners)):
        test_size = round(class_size / 5)
        validation_size = round((class_size - test_size) / 5)
        actual = [sizes[label, name] for name in ("test", "validation", "train")]
        assert actual == [
            test_size,
            validation_size,
            class_size - test_size - validation_size,
        ]


def test_large_split_is_exact_and_independent_of_id_order(spark):
    stats = (
        split(make_population(spark, 500_000, 0))
        .groupBy("data_split")
        .agg({"id": "avg", "*": "count"})
        .collect()
    )
    sizes = {row.data_split: row["count(1)"] for row in stats}
    assert sizes == {"train": 320_000, "validation": 80_000, "test": 100_000}
    assert [row["avg(id)"] for row in stats] == pytest.approx([250_000] * 3, rel=0.01)


def test_split_depends_on_seed_not_partitioning(spark):
    df = make_population(spark, 700, 300)
    baseline = set(split(df).collect())
    assert set(split(df.orderBy(df.id.desc()).repartition(3)).collect()) == baseline
    assert len(set(split(df, seed=1).collect()) & baseline) < 600


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(SchemaError, match="unique"):
        split(
            make_population(spark, 50, 0).selectExpr("'same' AS customer_id", "churn")
        )


def test_stored_split_contains_each_labelled_customer_once(spark, awkward_dir):
    labelled_df = read_table(spark, awkward_dir, "subscribers").filter(
        "churn IN ('Yes', 'No')"
    )
    expected = labelled_df.selectExpr("customer_id", "int(churn = 'Yes')").collect()
    assert sorted(
        stratified_split(spark, awkward_dir).drop("data_split").collect()
    ) == sorted(expected)


def test_audit_detects_duplicates_and_leakage(spark):
    rows = [
        ("a", 0, "train"),
        ("a", 0, "train"),
        ("b", 0, "train"),
        ("b", 1, "test"),
        ("c", 1, "train"),
    ]
    splits_df = create_small_dataframe(
        spark, rows, {"customer_id": "string", "churn": "int", "data_split": "string"}
    )
    assert sorted(audit_splits(splits_df).collect()) == [
        ("test", 1, 1, 1, 1.0, 1),
        ("train", 0, 3, 2, 0.75, 1),
        ("train", 1, 1, 1, 0.25, 0),
    ]


def test_folds_differ_by_at_most_one_row_per_class(spark):
    rows = with_folds(make_population(spark, 503, 3)).collect()
    sizes = Counter((row.churn, row.fold) for row in rows)
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [100, 100, 101, 101, 101]
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [0, 0, 1, 1, 1]
    assert Counter(row.fold for row in rows if row.is_validation) == dict.fromkeys(
        range(1, 6), 20
    )


@pytest.mark.parametrize("counts", [{0: 100, 1: 37}, {0: 25, 1: 100}])
def test_oversampling_balances_classes(spark, counts):
    rows = oversample_minority_class(
        make_population(spark, *counts.values()), counts
    ).collect()
    assert Counter(row.churn for row in rows) == {0: 100, 1: 100}
    for label, size in counts.items():
        copies = Counter(row.id for row in rows if row.churn == label)
        assert len(copies) == size and max(copies.values()) - min(copies.values()) <= 1


def test_sample_is_deterministic_and_has_exact_size(spark):
    df = make_population(spark, 1000, 0)
    sample = set(sample_rows(df, 10).collect())
    assert len(sample) == 10
    assert set(sample_rows(df.repartition(3), 10).collect()) == sample
    assert len(set(sample_rows(df, 10, seed=1).collect()) & sample) < 3


def test_sample_of_small_table_returns_all_rows(spark, barren_dir):
    all_rows = read_table(spark, barren_dir, "subscribers").collect()
    assert sorted(sample_customers(spark, barren_dir).collect()) == all_rows
