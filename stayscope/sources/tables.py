"""Readers and writers for tables with a declared schema."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.errors import MissingArtifactError, SchemaError
from stayscope.functions.expressions import quoted, with_columns
from stayscope.schema import TABLES, Schema, to_ddl
from stayscope.sources import files

# RFC 4180 quoting, preserving surrounding whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _cast_or_null(column: str, source_type: str, target_type: str) -> str:
    """Build a SQL cast that yields null on failure. Integer casts accept ``12.0``, as exported by dataframe tools."""
    if source_type == "string" and target_type in ("int", "bigint"):
        decimal_expr = f"try_cast({column} AS decimal(38, 18))"
        return f"coalesce(try_cast({column} AS {target_type}), IF({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS {target_type}), NULL))"
    return f"try_cast({column} AS {target_type})"


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    input_name: str = "the input",
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Select ``key_columns`` unchanged, and the schema's columns cast to their declared types.

    Extra columns are dropped. A missing column raises ``SchemaError`` before any Spark job starts.
    """
    source_types = dict(df.dtypes)
    missing_columns = [
        name
        for name in dict.fromkeys([*key_columns, *schema])
        if name not in source_types
    ]
    if missing_columns:
        raise SchemaError(
            f"{input_name} lacks the column(s) {', '.join(missing_columns)}"
        )
    schema = {name: source_types[name] for name in key_columns} | dict(schema)
    if list(source_types.items()) == list(schema.items()):
        return df
    casts = {
        name: _cast_or_null(quoted(name), source_types[name], target_type)
        for name, target_type in schema.items()
        if source_types[name] != target_type
    }
    return with_columns(df.selectExpr(*map(quoted, schema)), casts)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLES[name], name
    )


def _validate_csv_field_counts(
    spark: SparkSession, path: str, field_count: int
) -> None:
    """Reject a CSV export if any line has the wrong field count, as Spark would silently pad or truncate it."""
    fields_ddl = ", ".join(
        f"field_{position} string" for position in range(field_count)
    )
    parsed = F.from_csv(
        "value",
        f"{fields_ddl}, damaged string",
        {"escape": '"', "columnNameOfCorruptRecord": "damaged"},
    )
    malformed_df = (
        spark.read.text(path)
        .filter("trim(value) != ''")
        .filter(parsed["damaged"].isNotNull())
    )
    if example := malformed_df.selectExpr(
        "_metadata.file_name", "left(value, 80)"
    ).first():
        raise SchemaError(
            f"{example[0]} has a line without the header's {field_count} fields: {example[1]!r}; "
            "the command 'ingest' loads such a file and sets those lines aside"
        )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, or a CSV export if the path ends in ``.csv``, leaving schema enforcement to the caller.

    Column names are converted to snake case, so ``customerID`` and ``MonthlyCharges`` are accepted.
    A CSV export is rejected if any line has more or fewer fields than its header.
    """
    if not files.glob_paths(spark, path):
        raise MissingArtifactError(f"there is no table at {path}")
    if path.rstrip("/").lower().endswith(".csv"):
        df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
        _validate_csv_field_counts(spark, path, len(df.columns))
    else:
        df = spark.read.parquet(path)
    return df.toDF(*(_WORD_BOUNDARY.sub("_", name).lower() for name in df.columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Export as CSV part files, each with a header and no index column."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any record that does not match the schema."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=to_ddl(schema), multiLine=True, mode="FAILFAST"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow so that it needs no Python workers."""
    rows = list(rows)
    columns = {
        name: [row[position] for row in rows] for position, name in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(columns), to_ddl(schema)).coalesce(1)
