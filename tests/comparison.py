"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscope.schema import TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                # Load the full table: Parquet statistics omit NaN, so filter pushdown would give wrong results.
                connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    pdf = table.to_pandas(integer_object_nulls=True)
    for field in table.schema:
        if pa.types.is_timestamp(field.type):
            pdf[field.name] = pdf[field.name].dt.tz_convert("UTC")
        elif pa.types.is_floating(field.type):
            pdf[f"{field.name} is null"] = table[field.name].is_null().to_pandas()
    return pdf


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to nine digits."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-11
    )


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute AUC by brute force over every positive-negative pair."""
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
