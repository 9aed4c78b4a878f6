"""Ordinal encoding for string columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from stayscope.functions.expressions import text, with_columns
from stayscope.operators.joins import lookup_join
from stayscope.operators.ordering import with_running_totals
from stayscope.operators.reshape import aggregate_columns, stack
from stayscope.schema import Schema
from stayscope.session import materialize

VOCABULARY_SCHEMA: Schema = {
    "column_name": "string",
    "category": "string",
    "code": "int",
    "frequency": "bigint",
}
UNSEEN_CODE = 0

MAX_INLINE_VALUES = 64
MAX_INLINE_VALUE_BYTES = 16 * 2**10


def _code_column_name(column: str) -> str:
    return f"_{column}_code"


def _code_map_expr(values: Sequence[str]) -> str:
    entries = ", ".join(f"{text(value)}, {code}" for code, value in enumerate(values))
    return f"CAST(map({entries}) AS MAP<STRING, INT>)"


@dataclass(frozen=True)
class Vocabulary:
    """Each column's distinct values, indexed from 0 in Unicode code point order, with their frequencies.

    Categorical columns may contain free text, so the vocabulary is a distributed table of unbounded
    size. Low-cardinality columns with short values are encoded with a map literal; others use a join.
    """

    table: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Build the vocabulary of the string columns in one scan. The columns must not contain nulls."""
        agg_exprs = {"values": "1", "frequency": "count(*)"}
        counts_df = aggregate_columns(
            df, columns, agg_exprs, by=["value"], name="column_name"
        )
        indexed_df = with_running_totals(
            counts_df, ["column_name"], ["value"], ["values"]
        )
        vocab_df = indexed_df.selectExpr(
            "column_name", "value", "int(values_before)", "frequency"
        ).toDF(*VOCABULARY_SCHEMA)
        return cls(materialize(vocab_df), tuple(columns))

    @cached_property
    def _inlined(self) -> dict[str, list[str]]:
        """The categories, in code order, of each column small enough to inline as a map literal."""
        candidates_df = self.table.filter(f"code <= {MAX_INLINE_VALUES}").selectExpr(
            "column_name",
            "code",
            f"IF(octet_length(category) <= {MAX_INLINE_VALUE_BYTES}, category, NULL)",
        )
        categories = {column: [] for column in self.columns}
        for column, _, value in sorted(candidates_df.collect()):
            categories.setdefault(column, []).append(value)
        return {
            name: values
            for name, values in categories.items()
            if len(values) <= MAX_INLINE_VALUES and None not in values
        }

    def _with_codes(self, df: DataFrame) -> DataFrame:
        """Add a code column for each string column, with null for unseen values."""
        encoded_df = df
        inline_cols = [column for column in self.columns if column in self._inlined]
        if inline_cols:
            # Use one lookup for all columns. Separate lookups would make the stage's generated method
            # too large for the JVM to compile, slowing the stage down several times.
            map_exprs = ", ".join(
                _code_map_expr(self._inlined[column]) for column in inline_cols
            )
            lookup = f"zip_with(array({', '.join(inline_cols)}), array({map_exprs}), (value, codes) -> codes[value])"
            encoded_df = with_columns(
                with_columns(encoded_df, {"_codes": lookup}),
                {
                    _code_column_name(column): f"get(_codes, {index})"
                    for index, column in enumerate(inline_cols)
                },
            )
        for column in self.columns:
            if column not in inline_cols:
                codes_df = self.table.filter(
                    f"column_name = {text(column)}"
                ).selectExpr(
                    f"category AS {column}",
                    f"code AS {_code_column_name(column)}",
                    "frequency AS _frequency",
                )
                encoded_df = lookup_join(
                    encoded_df, codes_df, column, source=df, frequency="_frequency"
                ).drop("_frequency")
        return encoded_df

    def encode(self, df: DataFrame, unseen_count_col: str | None = None) -> DataFrame:
        """Replace each category with its code, or 0 if unseen. Optionally add a per-row count of unseen values."""
        select_exprs = {name: name for name in df.columns}
        select_exprs |= {
            name: f"coalesce({_code_column_name(name)}, {UNSEEN_CODE}) AS {name}"
            for name in self.columns
        }
        if unseen_count_col:
            unseen_count_expr = " + ".join(
                f"int({_code_column_name(name)} IS NULL)" for name in self.columns
            )
            select_exprs[unseen_count_col] = (
                f"{unseen_count_expr} AS {unseen_count_col}"
            )
        return self._with_codes(df).selectExpr(*select_exprs.values())

    def only_unseen(self, df: DataFrame) -> DataFrame:
        """Replace known categories with null, keeping all rows."""
        select_exprs = {name: name for name in df.columns}
        select_exprs |= {
            name: f"IF({_code_column_name(name)} IS NULL, {name}, NULL) AS {name}"
            for name in self.columns
        }
        return self._with_codes(df).selectExpr(*select_exprs.values())

    def unseen_values(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot to one row per unseen value in each input row, keeping ``id_cols``."""
        value_exprs = {name: name for name in self.columns}
        return stack(
            self.only_unseen(df), value_exprs, id_cols, "column_name", "category"
        ).filter("category IS NOT NULL")
