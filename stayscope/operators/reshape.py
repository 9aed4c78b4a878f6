"""Helpers that unpivot columns into rows, so one aggregation covers them all in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stayscope.functions.expressions import aggregate, text, string_literals


def stack(
    df: DataFrame,
    exprs: Mapping[str, str],
    id_columns: Sequence[str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot each row into one row per ``exprs`` entry, with its key in ``name`` and its result in ``value``."""
    stack_args = ", ".join(f"{text(key)}, {expr}" for key, expr in exprs.items())
    return df.selectExpr(
        *id_columns, f"stack({len(exprs)}, {stack_args}) AS ({name}, {value})"
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggs: Mapping[str, str],
    by: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Compute the same aggregates for each of several columns of a common type.

    ``aggs`` and ``by`` can reference the unpivoted column as ``value``. Rows are grouped by column
    index, which hashes faster than the column name; the name is added afterwards in column ``name``.
    """
    unpivoted_df = df.selectExpr(
        "*", f"posexplode(array({', '.join(columns)})) AS (_column, value)"
    )
    return aggregate(unpivoted_df, ["_column", *by], aggs).selectExpr(
        f"array({string_literals(columns)})[_column] AS {name}", *by, *aggs
    )
