"""Seeded samples, stratified splits and folds with exact sizes, and weights for imbalanced classes.

Rows are ordered pseudo-randomly by a hash of their key. Results depend only on the keys and the
seed, not on row order, file layout or task retries. Keys must be unique strings.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.errors import SchemaError
from stayscope.functions.expressions import double, text, with_columns
from stayscope.operators.ordering import preceding_sum_expr

SEED = 42
HOLDOUT_FRACTION = 0.2


def _seeded_hash_expr(key: str, namespace: str, seed: int) -> str:
    return f"xxhash64({text(namespace)}, {seed}, {key})"


def sample_rows(
    df: DataFrame, n: int, key: str = "customer_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer."""
    return df.orderBy(F.expr(_seeded_hash_expr(key, "sample", seed)), key).limit(n)


def count_classes(df: DataFrame, label: str = "churn") -> dict[int, int]:
    """Count the rows in each class of a 0/1 label. Classes with no rows are omitted."""
    return dict(df.filter(f"{label} IN (0, 1)").groupBy(label).count().collect())


def _case_by_class(label: str, class_exprs: Mapping[int, str], otherwise: str) -> str:
    cases = " ".join(
        f"WHEN {class_id} THEN {expr}" for class_id, expr in class_exprs.items()
    )
    return f"CASE {label} {cases} ELSE {otherwise} END" if class_exprs else otherwise


def _get_hash_bounds(rank: int, num_rows: int) -> tuple[int, int]:
    """Return lower and upper bounds on the ``rank``-th smallest of ``num_rows`` uniform 64-bit hashes.

    By the Dvoretzky-Kiefer-Wolfowitz inequality, the bounds fail with probability below 1e-13.
    """
    margin = 4 / math.sqrt(num_rows) + 1 / num_rows
    low, high = (
        int((rank / num_rows + offset - 0.5) * 2**64) for offset in (-margin, margin)
    )
    return max(low, -(2**63)), min(high, 2**63 - 1)


def _stratified_bucket_expr(
    df: DataFrame,
    class_counts: Mapping[int, int],
    get_cutoff_ranks: Callable[[int], Sequence[int]],
    hash_expr: str,
    key: str,
    label: str,
) -> str:
    """Build a bucket index expression: the number of cutoffs in a row's class that precede it in hash order.

    ``get_cutoff_ranks`` maps a class size to the number of rows before each cutoff. Only the rows
    whose hash is near a cutoff, about 8 * sqrt(n), are sorted to find the last row before it. All
    other rows are only counted, and the full table is never shuffled.
    """
    cutoffs = {
        (class_id, rank)
        for class_id, size in class_counts.items()
        for rank in get_cutoff_ranks(size)
        if rank > 0
    }
    past_cutoff_exprs = {(class_id, 0): "1" for class_id in class_counts}
    if cutoffs:
        bounds_structs = ", ".join(
            f"struct({class_id} AS class, {rank}L AS rank, bigint('{low}') AS low, bigint('{high}') AS high)"
            for class_id, rank in sorted(cutoffs)
            for low, high in [_get_hash_bounds(rank, class_counts[class_id])]
        )
        cutoff_rows_df = (
            df.selectExpr(f"{label} AS label", f"{key} AS key", f"{hash_expr} AS hash")
            .selectExpr("*", f"inline(array({bounds_structs}))")
            .filter("label = class AND hash <= high")
            .selectExpr(
                "class",
                "rank",
                "IF(hash < low, NULL, hash) AS near",
                "IF(hash < low, NULL, key) AS id",
            )
            .groupBy("class", "rank", "near", "id")
            .count()
            .selectExpr(
                "*",
                f"count + {preceding_sum_expr('count', ['class', 'rank'], 'near, id')} AS reached",
            )
            .filter("reached = rank AND near IS NOT NULL")
        )
        for row in cutoff_rows_df.collect():
            cutoff_hash = f"bigint('{row.near}')"
            past_cutoff_exprs[row["class"], row.rank] = (
                f"int({hash_expr} > {cutoff_hash} OR {hash_expr} = {cutoff_hash} AND {key} > {text(row.id)})"
            )
    if not cutoffs <= past_cutoff_exprs.keys():
        raise SchemaError(f"{key} must be unique for the rows to be divided exactly")
    bucket_exprs = {
        class_id: " + ".join(
            past_cutoff_exprs[class_id, rank] for rank in get_cutoff_ranks(size)
        )
        for class_id, size in class_counts.items()
    }
    return _case_by_class(label, bucket_exprs, "int(NULL)")


def _round_half_up(value: float) -> int:
    return math.floor(value + 0.5)


def stratified_split_expr(
    df: DataFrame,
    test_fraction: float = HOLDOUT_FRACTION,
    validation_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    key: str = "customer_id",
    label: str = "churn",
) -> str:
    """Build an expression that assigns each row of ``df`` to 'train', 'validation' or 'test'.

    Within each class, ``test_fraction`` of the rows go to the test set and ``validation_fraction`` of
    the remainder to the validation set, both rounded to the nearest row.
    """
    if not (0 <= test_fraction <= 1 and 0 <= validation_fraction <= 1):
        raise ValueError("split shares must lie between 0 and 1")

    def get_cutoff_ranks(class_size: int) -> list[int]:
        test_size = _round_half_up(class_size * test_fraction)
        return [
            test_size,
            test_size + _round_half_up((class_size - test_size) * validation_fraction),
        ]

    bucket_expr = _stratified_bucket_expr(
        df,
        count_classes(df, label),
        get_cutoff_ranks,
        _seeded_hash_expr(key, "split", seed),
        key,
        label,
    )
    return f"array('test', 'validation', 'train')[{bucket_expr}]"


def with_folds(
    df: DataFrame,
    num_folds: int = 5,
    seed: int = SEED,
    key: str = "customer_id",
    label: str = "churn",
) -> DataFrame:
    """Add a stratified, 1-based ``fold`` column. Fold sizes differ by at most one within each class.

    ``is_validation`` marks 20% of each fold, used for early stopping by the other folds' models.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")

    def get_cutoff_ranks(class_size: int) -> list[int]:
        ranks = []
        for fold in range(num_folds):
            start = class_size * fold // num_folds
            end = class_size * (fold + 1) // num_folds
            ranks += [start + _round_half_up((end - start) * HOLDOUT_FRACTION), end]
        return ranks[:-1]

    bucket_expr = _stratified_bucket_expr(
        df,
        count_classes(df, label),
        get_cutoff_ranks,
        _seeded_hash_expr(key, "folds", seed),
        key,
        label,
    )
    bucketed_df = with_columns(df, {"_part": bucket_expr})
    return with_columns(
        bucketed_df, {"fold": "int(_part div 2) + 1", "is_validation": "_part % 2 = 0"}
    ).drop("_part")


def positive_class_weight_expr(
    class_counts: Mapping[int, int], label: str = "churn"
) -> str:
    """Build a row weight expression: the negative-to-positive class ratio for churners, otherwise 1."""
    return _case_by_class(
        label,
        (
            {1: double(class_counts.get(0, 0) / class_counts[1])}
            if 1 in class_counts
            else {}
        ),
        "1D",
    )


def balanced_weight_expr(class_counts: Mapping[int, int], label: str = "churn") -> str:
    """Build a row weight expression that gives each class the same total weight. Majority class rows get 1."""
    return _case_by_class(
        label,
        {
            class_id: double(max(class_counts.values()) / size)
            for class_id, size in class_counts.items()
        },
        "1D",
    )


def oversample_indices_expr(
    df: DataFrame,
    class_counts: Mapping[int, int],
    seed: int = SEED,
    key: str = "customer_id",
    label: str = "churn",
) -> str:
    """Build an array expression of a row's copy indices for :func:`oversample_minority_class`."""
    majority_size = max(class_counts.values())
    start_index = _stratified_bucket_expr(
        df,
        class_counts,
        lambda size: [majority_size % size],
        _seeded_hash_expr(key, "repeat", seed),
        key,
        label,
    )
    base_copies = _case_by_class(
        label,
        {
            class_id: str(majority_size // size)
            for class_id, size in class_counts.items()
        },
        "1",
    )
    return f"sequence({start_index}, {base_copies})"


def oversample_minority_class(
    df: DataFrame,
    class_counts: Mapping[int, int],
    seed: int = SEED,
    key: str = "customer_id",
    label: str = "churn",
) -> DataFrame:
    """Oversample until both classes are exactly the same size, for estimators that do not support weights.

    Every row is kept, and the number of copies per row differs by at most one within a class.
    """
    return df.selectExpr(
        "*",
        f"explode({oversample_indices_expr(df, class_counts, seed, key, label)}) AS copy",
    )
