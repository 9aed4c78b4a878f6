"""Standardisation using the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from stayscope.functions.cleaning import finite_or_zero
from stayscope.functions.expressions import double, alias_expressions, with_columns
from stayscope.operators.profiling import describe_numeric_columns

_EPSILON = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Standardises columns using their training set means and standard deviations."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the column statistics in one scan. A scaler fitted on empty input applies no scaling."""
        stats = describe_numeric_columns(df, columns).collect()
        zeros = dict.fromkeys(columns, 0.0)
        return cls(
            means=zeros | {row.feature: row.mean for row in stats},
            deviations=zeros | {row.feature: row.std for row in stats},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Convert the columns to z-scores. Columns that were constant in training are only centred."""
        return with_columns(
            df,
            {
                name: finite_or_zero(
                    f"({name} - {double(mean)}) / {double(self.deviations[name] or 1)}"
                )
                for name, mean in self.means.items()
            },
        )


def scaling_report(scaled_df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return each scaled column's mean, standard deviation and range per group, with floating-point noise set to 0."""
    stat_exprs = {
        f"scaled_{stat}": f"IF(abs({stat}) < {double(_EPSILON)}, 0, {stat})"
        for stat in ("mean", "std", "min", "max")
    }
    return describe_numeric_columns(scaled_df, columns, [by]).selectExpr(
        by, "feature", "row_count", *alias_expressions(stat_exprs)
    )
