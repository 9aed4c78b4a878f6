"""Literals for SQL expressions, and ways to apply a mapping of named expressions."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ ()-]*")


def double(value: float) -> str:
    """The exact double. A bare ``0.55`` would be a decimal and follow other arithmetic."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """A string literal that is safe for any value, including ones read from the data."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def string_literals(values: Iterable[str]) -> str:
    """Comma-separated string literals, for ``IN (...)``."""
    return ", ".join(text(value) for value in values)


def string_array(values: Iterable[str]) -> str:
    """An array of string literals, which may be empty."""
    return f"CAST(array({string_literals(values)}) AS ARRAY<STRING>)"


def quoted(name: str) -> str:
    """A column name as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """``expression AS name`` for each entry."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def with_columns(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection. Every expression sees the frame as it was."""
    columns = {name: quoted(name) for name in frame.columns}
    columns.update(zip(expressions, alias_expressions(expressions)))
    return frame.selectExpr(*columns.values())


def aggregate(
    frame: DataFrame, keys: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by the keys and compute the named aggregate expressions."""
    return frame.groupBy(*keys).agg(
        *(F.expr(expression) for expression in alias_expressions(expressions))
    )
