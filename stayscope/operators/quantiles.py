"""Exact and approximate quantiles of numeric columns. Nulls are ignored."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.expressions import double, text
from stayscope.operators.ordering import with_running_totals
from stayscope.operators.reshape import aggregate_columns


def compute_exact_quantile(
    df: DataFrame, columns: Sequence[str], quantile: float
) -> dict[str, float]:
    """Compute each column's linearly interpolated quantile, omitting columns with no non-null values.

    Spark's ``percentile`` gathers all distinct values in one task. This counts and ranks them across
    range partitions instead, and collects only the one or two values adjacent to the target position.
    """
    counts_df = aggregate_columns(df, columns, {"n": "count(*)"}, by=["value"]).filter(
        "value IS NOT NULL"
    )
    position_expr = f"{double(quantile)} * (n_total - 1)"
    neighbours_df = (
        with_running_totals(counts_df, ["feature"], ["value"], ["n"])
        .filter(
            f"n_before <= ceil({position_expr}) AND n_before + n > floor({position_expr})"
        )
        .selectExpr("feature", f"{position_expr} AS position", "double(value) AS value")
    )
    neighbours = defaultdict(list)
    for row in neighbours_df.collect():
        neighbours[row.feature, row.position].append(row.value)
    return {
        column: min(values)
        + (max(values) - min(values)) * (position - math.floor(position))
        for (column, position), values in neighbours.items()
    }


def compute_approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each column's exact count and approximate median and upper quartile in a single scan."""
    accuracy = math.ceil(2 / rank_error)
    summary_structs = ", ".join(
        f"""struct({text(column)} AS column_name, count({column}) AS value_count,
            percentile_approx(double({column}), array(0.5, 0.75), {accuracy}) AS estimates)"""
        for column in columns
    )
    return (
        df.selectExpr(f"array({summary_structs}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            "column_name",
            "value_count",
            "estimates[0] AS median_estimate",
            "estimates[1] AS p75_estimate",
        )
    )
