"""Customer base statistics used as baselines for the peer comparison features."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from stayscope.functions.cleaning import exact_mean, finite_or_zero
from stayscope.functions.expressions import (
    aggregate,
    double,
    string_array,
    with_columns,
)
from stayscope.operators.quantiles import compute_exact_quantile
from stayscope.session import run_concurrently

HIGH_VALUE_QUANTILE = 0.75
NEW_CUSTOMER_MONTHS = 6


@dataclass(frozen=True)
class PeerMeans:
    """Mean monthly charges per service bundle (at most seven), and the global means of charges and tenure."""

    bundle_charges: Mapping[str, float]
    charges: float
    tenure: float

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Compute the means from a DataFrame that has the row-level features."""
        aggs = {
            "rows": "count(*)",
            "charges": exact_mean("monthly_charges"),
            "months": "sum(tenure)",
        }
        bundles = aggregate(df, ["service_bundle"], aggs).collect()
        num_rows = max(sum(bundle.rows for bundle in bundles), 1)
        return cls(
            bundle_charges={
                bundle.service_bundle: bundle.charges for bundle in sorted(bundles)
            },
            charges=sum(bundle.charges * bundle.rows for bundle in sorted(bundles))
            / num_rows,
            tenure=sum(bundle.months for bundle in bundles) / num_rows,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``spend_vs_peer`` and ``tenure_vs_peer``. Unseen bundles fall back to the global mean."""
        means = ", ".join(map(double, [self.charges, *self.bundle_charges.values()]))
        peer_charges = f"array({means})[int(array_position({string_array(self.bundle_charges)}, service_bundle))]"
        return with_columns(
            df,
            {
                "spend_vs_peer": finite_or_zero(
                    f"try_divide(monthly_charges, {peer_charges})"
                ),
                "tenure_vs_peer": finite_or_zero(
                    f"try_divide(tenure, {double(self.tenure)})"
                ),
            },
        )


@dataclass(frozen=True)
class PeerStatistics:
    """The peer means and the high-value threshold, which is the upper quartile of monthly charges."""

    means: PeerMeans
    high_value_charges: float

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Compute the statistics from a DataFrame that has the row-level features."""
        means, quartiles = run_concurrently(
            df.sparkSession,
            lambda: PeerMeans.fit(df),
            lambda: compute_exact_quantile(
                df, ["monthly_charges"], HIGH_VALUE_QUANTILE
            ),
        )
        return cls(means, quartiles.get("monthly_charges", 0.0))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the three peer features, without a shuffle or a join."""
        high_value_new = f"monthly_charges > {double(self.high_value_charges)} AND tenure < {NEW_CUSTOMER_MONTHS}"
        return self.means.transform(df).selectExpr(
            "*", f"int({high_value_new}) AS high_value_new"
        )
