"""Window and ordering operations that scale to groups of any size.

A window partitioned by a group key sends the whole group to one task. These operators range-partition
the rows into equally sized slices, apply the window within each slice, and pass only one summary row
per slice through the group-level window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.expressions import aggregate, with_columns
from stayscope.session import materialize

SLICE_COLUMN = "_slice"


def with_slices(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition the rows and add the partition ID as a slice number that follows the sort order.

    Spark resamples the range bounds on each evaluation, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).selectExpr(
        "*", f"spark_partition_id() AS {SLICE_COLUMN}"
    )


def over(keys: Sequence[str]) -> str:
    """Build an OVER clause spanning a whole group. Use only for groups known to be small."""
    return f"OVER (PARTITION BY {', '.join(keys)})" if keys else "OVER ()"


def preceding_sum_expr(column: str, keys: Sequence[str], order_by: str) -> str:
    """Build an expression that sums the preceding rows of a group. Each group must fit in one task."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"{partition_clause} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({column}) OVER ({window}), 0)"


def _join_summaries(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each slice's summary to its rows using null-safe key equality."""
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        summaries_df.withColumnsRenamed(key_aliases), F.expr(join_condition)
    ).drop(*key_aliases.values())


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum of the group's preceding rows, and ``<column>_total``, the group total.

    Rows that tie on ``order_by`` stay in one slice, so pre-aggregate duplicate values into counts.
    Those counts often occupy a single partition, in which case range partitioning is skipped.
    """
    df = materialize(df)
    if df.rdd.getNumPartitions() <= 1:
        preceding_sums = {
            f"{column}_before": preceding_sum_expr(column, keys, ", ".join(order_by))
            for column in columns
        }
        totals = {
            f"{column}_total": f"sum({column}) {over(keys)}" for column in columns
        }
        return with_columns(df.coalesce(1), preceding_sums | totals)

    sliced_df = materialize(with_slices(df, [*keys, *order_by]))
    slice_keys = [*keys, SLICE_COLUMN]
    summaries_df = aggregate(
        sliced_df, slice_keys, {column: f"sum({column})" for column in columns}
    ).selectExpr(
        *slice_keys,
        *(
            f"{preceding_sum_expr(column, keys, SLICE_COLUMN)} AS {column}_offset"
            for column in columns
        ),
        *(f"sum({column}) {over(keys)} AS {column}_total" for column in columns),
    )
    local_sums_df = with_columns(
        sliced_df,
        {
            f"{column}_before": preceding_sum_expr(
                column, slice_keys, ", ".join(order_by)
            )
            for column in columns
        },
    )
    return with_columns(
        _join_summaries(local_sums_df, summaries_df, slice_keys),
        {
            f"{column}_before": f"{column}_before + {column}_offset"
            for column in columns
        },
    ).drop(SLICE_COLUMN, *(f"{column}_offset" for column in columns))


def last_non_null_value(
    column: str, keys: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Return the last non-null value up to and including the current row. Each group must fit in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last(column, ignorenulls=True).over(window)


def fill_forward(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], column: str
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in its group."""
    sliced_df = materialize(
        with_slices(df, [*keys, *order_by])
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr("*", "monotonically_increasing_id() AS _position")
    )
    slice_keys = [*keys, SLICE_COLUMN]
    last_values_df = aggregate(
        sliced_df,
        slice_keys,
        {"_closing": f"max_by({column}, IF({column} IS NULL, NULL, _position))"},
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = last_values_df.select(
        *slice_keys,
        F.last("_closing", ignorenulls=True).over(preceding_slices).alias("_carried"),
    )
    local_fill_df = sliced_df.withColumn(
        column, last_non_null_value(column, slice_keys, ["_position"])
    )
    filled_df = with_columns(
        _join_summaries(local_fill_df, carryover_df, slice_keys),
        {column: f"coalesce({column}, _carried)"},
    )
    return filled_df.select(*df.columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_expr = (
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)}))"
    )
    return aggregate(df, keys, {"_latest": latest_expr}).select(*keys, "_latest.*")


def get_top_n(
    df: DataFrame, order_by: Sequence[str | Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_column``. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
    )
