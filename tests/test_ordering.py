"""Sliced computations match their single-task equivalents."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayscope.operators.ordering import (
    SLICE_COLUMN,
    fill_forward,
    get_latest_per_key,
    with_running_totals,
    get_top_n,
    with_slices,
)
from stayscope.operators.quantiles import (
    compute_approximate_quartiles,
    compute_exact_quantile,
)
from stayscope.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, some null keys and a sparse marker column."""
    return spark.range(4000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 7) END AS grp",
        "id % 5 AS amount",
        "IF(id % 1499 = 500, id, NULL) AS marker",
    )


def test_hot_key_is_split_into_balanced_slices(skewed):
    sizes = [
        row["count"]
        for row in with_slices(skewed, ["grp", "id"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 750


def test_running_totals(skewed):
    expected = skewed.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY grp ORDER BY id) - amount AS amount_before",
        "sum(amount) OVER (PARTITION BY grp) AS amount_total",
    )
    assert_same_rows(with_running_totals(skewed, ["grp"], ["id"], ["amount"]), expected)
    assert_same_rows(
        with_running_totals(skewed.coalesce(1), ["grp"], ["id"], ["amount"]), expected
    )


def test_fill_forward_carries_values_across_empty_slices(skewed):
    expected = skewed.withColumn(
        "marker", F.expr("last(marker, true) OVER (PARTITION BY grp ORDER BY id DESC)")
    )
    assert_same_rows(fill_forward(skewed, ["grp"], [F.desc("id")], "marker"), expected)


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("b", 1, 1, "only"),
    ]
    df = create_small_dataframe(
        spark, rows, {"key": "string", "time": "int", "id": "int", "value": "string"}
    )
    assert sorted(get_latest_per_key(df, ["key"], ["time", "id"]).collect()) == rows[2:]


def test_top_n_returns_ranked_rows(skewed):
    top_df = get_top_n(skewed, [F.desc("amount"), "id"], 3, "place").select(
        "place", "id"
    )
    assert sorted(top_df.collect()) == [(1, 4), (2, 9), (3, 14)]


def test_quantiles_are_interpolated(spark):
    df = spark.range(1, 5).selectExpr("double(id) AS x", "double(NULL) AS nothing")
    assert compute_exact_quantile(df, ["x", "nothing"], 0.5) == {"x": 2.5}
    assert compute_exact_quantile(df, ["x"], 0.75) == {"x": 3.25}


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(st.integers(-9, 9).map(float), min_size=1, max_size=60),
    fraction=st.floats(0, 1),
)
def test_exact_quantile_matches_numpy(spark, values, fraction):
    actual = compute_exact_quantile(
        create_small_dataframe(spark, zip(values), {"x": "double"}), ["x"], fraction
    )
    assert actual["x"] == pytest.approx(np.quantile(values, fraction))


def test_approximate_quartiles_stay_within_rank_error_bound(spark):
    size = 200_000
    df = spark.range(size, numPartitions=16).selectExpr(
        f"id * 7919 % {size} AS x", "double(NULL) AS nothing"
    )
    x_stats, all_null_stats = compute_approximate_quartiles(
        df, ["x", "nothing"]
    ).collect()
    assert x_stats.value_count == size
    assert (x_stats.median_estimate, x_stats.p75_estimate) == pytest.approx(
        (0.5 * size, 0.75 * size), abs=0.001 * size
    )
    assert all_null_stats == ("nothing", 0, None, None)
