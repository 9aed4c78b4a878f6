"""Validation and parsing of the numbered lines of uploaded CSV files against a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.cleaning import (
    has_training_label,
    is_finite,
    parse_decimal,
    parse_integer,
)
from stayscope.functions.csv_fields import (
    parse_csv_fields,
    get_field_text,
    strip_byte_order_mark,
)
from stayscope.functions.expressions import (
    aggregate,
    alias_expressions,
    text,
    string_array,
    with_columns,
)
from stayscope.operators.joins import lookup_join
from stayscope.schema import CUSTOMERS, SUBSCRIBERS, Schema

LABELLED_FOLDER = "raw/"
UNLABELLED_FOLDER = "new/"


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line, with its fields in ``header``. Invalid quoting yields an empty array."""
    max_header_line = (
        lines.groupBy("file_path")
        .agg(F.min("line_no").alias("start"))
        .agg(F.max("start"))
        .scalar()
    )
    first_lines = aggregate(
        lines.filter(F.col("line_no") <= max_header_line),
        ["file_path"],
        {"header_line": "min(line_no)", "header_text": "min_by(line_text, line_no)"},
    )
    fields = parse_csv_fields(strip_byte_order_mark("header_text"))
    return first_lines.selectExpr("*", f"coalesce({fields}, array()) AS header")


def _header_error_exprs(required_columns: str) -> dict[str, str]:
    """Build expressions listing the required columns missing or duplicated in ``header``, sorted and comma-separated."""
    return {
        name: f"array_join(array_sort(filter({required_columns}, name -> size(filter(header, h -> h = name)) {comparison})), ',')"
        for name, comparison in (("missing_columns", "= 0"), ("doubled_columns", "> 1"))
    }


def validate_files(
    lines: DataFrame, labelled_folder: str = LABELLED_FOLDER
) -> DataFrame:
    """Return one row per file with its header validation result and malformed line count.

    Lines are pre-aggregated by field count to keep the join with the headers small.
    """
    field_counts = lines.selectExpr(
        "file_path", f"array_size({parse_csv_fields('line_text')}) AS width"
    )
    required_columns = f"IF(startswith(file_path, {text(labelled_folder)}), {string_array(SUBSCRIBERS)}, {string_array(CUSTOMERS)})"
    headers = extract_file_headers(lines).selectExpr(
        "file_path",
        *alias_expressions(_header_error_exprs(required_columns)),
        f"size(filter(header, name -> NOT array_contains({required_columns}, name))) AS extra_columns",
        "size(header) AS header_width",
        # The line counts include the header, whose byte-order mark can make its quoting look invalid.
        f"int(NOT array_size({parse_csv_fields('header_text')}) <=> size(header)) AS header_counted_as_malformed",
    )
    file_stats = aggregate(
        field_counts.groupBy("file_path", "width").count().join(headers, "file_path"),
        headers.columns,
        {
            "lines": "sum(count)",
            "malformed": "sum(IF(width <=> header_width, 0, count))",
        },
    )
    return file_stats.selectExpr(
        "file_path",
        "missing_columns",
        "doubled_columns",
        "extra_columns",
        "missing_columns = '' AND doubled_columns = '' AS accepted",
        "lines - 1 AS data_lines",
        "malformed - header_counted_as_malformed AS malformed_lines",
    )


def resolve_file_layouts(lines: DataFrame, schema: Schema) -> DataFrame:
    """Resolve the positions of the schema's columns in each file, with any rejection reason in ``file_fault``."""
    error_exprs = ", ".join(
        f"concat('{name.replace('_', ' ')}: ', nullif({columns_expr}, ''))"
        for name, columns_expr in _header_error_exprs(string_array(schema)).items()
    )
    return extract_file_headers(lines).selectExpr(
        "file_path",
        "header_line",
        "header_text",
        "size(header) AS width",
        f"transform({string_array(schema)}, name -> int(array_position(header, name)) - 1) AS positions",
        f"nullif(concat_ws('; ', {error_exprs}), '') AS file_fault",
    )


def parse_lines(lines: DataFrame, layouts: DataFrame, schema: Schema) -> DataFrame:
    """Parse each data line into the schema's columns, with a rejection ``reason`` if it is invalid.

    Empty fields become null. If the schema has ``churn``, a customer ID and a valid label are also required.
    """
    tokenized = (
        lookup_join(lines, layouts.drop("header_text"), "file_path")
        .filter("line_no IS DISTINCT FROM header_line")
        .selectExpr("*", f"{parse_csv_fields('line_text')} AS fields")
        .selectExpr(
            "*",
            f"transform(positions, position -> {get_field_text('fields', 'position')}) AS cells",
        )
    )
    raw_values = with_columns(
        tokenized, {name: f"get(cells, {index})" for index, name in enumerate(schema)}
    )
    numeric_columns = [
        name for name, data_type in schema.items() if data_type != "string"
    ]
    parsed = with_columns(
        raw_values,
        {
            f"parsed_{name}": (
                parse_integer(name)
                if schema[name] == "int"
                else parse_decimal(name, padded=False)
            )
            for name in numeric_columns
        },
    )
    rejection_rules = {
        "fields IS NULL": "bad quoting",
        "size(fields) != width": "wrong number of fields",
    }
    rejection_rules |= {
        f"{name} IS NOT NULL AND {is_finite(f'parsed_{name}')} IS NOT TRUE": f"bad {name}"
        for name in numeric_columns
    }
    if "churn" in schema:
        rejection_rules |= {
            "customer_id IS NULL": "no customer_id",
            f"NOT {has_training_label('churn')}": "bad churn",
        }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in rejection_rules.items()
    )
    return parsed.selectExpr(
        "file_path",
        "line_no",
        *(
            f"parsed_{name} AS {name}" if name in numeric_columns else name
            for name in schema
        ),
        "line_text",
        f"coalesce(file_fault, CASE {when_clauses} END) AS reason",
    )
