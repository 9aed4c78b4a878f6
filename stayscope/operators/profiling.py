"""Column-level data profiling and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from stayscope.functions.cleaning import exact_mean
from stayscope.functions.expressions import aggregate, quoted, text, string_array
from stayscope.operators.reshape import aggregate_columns
from stayscope.sources.tables import create_small_dataframe

_SKETCH_BITS = 14


def _cell_exprs(df: DataFrame) -> dict[str, tuple[str, str]]:
    """Map each column to a (string, double) expression pair, at least one of which is null. NaN becomes null."""
    return {
        field.name: (
            ("string(NULL)", f"nanvl(double({quoted(field.name)}), NULL)")
            if isinstance(field.dataType, NumericType)
            else (f"string({quoted(field.name)})", "double(NULL)")
        )
        for field in df.schema
    }


def _is_missing(text_value: str, number_value: str) -> str:
    return f"({text_value} IS NULL AND {number_value} IS NULL)"


def _aggregate_per_column(
    df: DataFrame, aggs: Mapping[str, str], alias: str
) -> DataFrame:
    """Compute one aggregate per column in a single pass, returning a row for each with the total ``row_count``."""
    structs = ", ".join(
        f"struct({text(column)} AS column_name, {expr} AS {alias})"
        for column, expr in aggs.items()
    )
    totals_df = df.selectExpr("count(*) AS row_count", f"array({structs}) AS figures")
    return totals_df.selectExpr("row_count", "inline(figures)")


def count_value_frequencies(df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in each column. Nulls and NaN are counted together as null."""
    stack_args = ", ".join(
        f"{position}, {', '.join(exprs)}"
        for position, exprs in enumerate(_cell_exprs(df).values())
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (position, text_value, number_value)"
    )
    return aggregate(
        unpivoted_df, unpivoted_df.columns, {"frequency": "count(*)"}
    ).selectExpr(
        f"{string_array(df.columns)}[position] AS column_name",
        "text_value",
        "number_value",
        "frequency",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's data type, row count, missing values and exact distinct count in a single scan."""
    is_missing = _is_missing("text_value", "number_value")
    counts_df = aggregate(
        count_value_frequencies(df),
        ["column_name"],
        {
            "cells": "sum(frequency)",
            "gaps": f"sum(IF({is_missing}, frequency, 0))",
            "kinds": f"count_if(NOT {is_missing})",
        },
    )
    schema_df = create_small_dataframe(
        df.sparkSession, df.dtypes, {"column_name": "string", "data_type": "string"}
    )
    return schema_df.join(counts_df, "column_name", "left").selectExpr(
        "column_name",
        "data_type",
        "coalesce(cells, 0) AS row_count",
        "coalesce(gaps, 0) AS missing_count",
        "100 * gaps / cells AS missing_percent",
        "coalesce(kinds, 0) AS distinct_count",
        "kinds <=> 1 AS is_constant",
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the missing count and percentage for each column with nulls or NaN, without shuffling input rows."""
    missing_count_aggs = {
        name: f"count_if({_is_missing(*exprs)})"
        for name, exprs in _cell_exprs(df).items()
    }
    return (
        _aggregate_per_column(df, missing_count_aggs, "missing_count")
        .filter("missing_count > 0")
        .selectExpr(
            "column_name",
            "missing_count",
            "100 * missing_count / row_count AS missing_percent",
        )
    )


def describe_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, population standard deviation, min and max of each numeric column.

    A constant column gets its value as the mean and a standard deviation of exactly 0. Floating-point
    sums would otherwise introduce rounding error, which feature scaling would amplify.
    """
    return aggregate_columns(
        df,
        columns,
        {
            "row_count": "count(value)",
            "mean": exact_mean("value"),
            "std": "IF(min(value) = max(value), 0, stddev_pop(value))",
            "min": "double(min(value))",
            "max": "double(max(value))",
        },
        by,
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count to within about 1%, excluding nulls and NaN.

    Values are hashed first because the HyperLogLog sketch does not accept doubles and skips empty strings.
    """
    hashes = {
        name: f"IF({_is_missing(*exprs)}, NULL, xxhash64({', '.join(exprs)}))"
        for name, exprs in _cell_exprs(df).items()
    }
    sketches = {
        name: f"hll_sketch_estimate(hll_sketch_agg({expr}, {_SKETCH_BITS}))"
        for name, expr in hashes.items()
    }
    return _aggregate_per_column(df, sketches, "distinct_estimate").drop("row_count")
