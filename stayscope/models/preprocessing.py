"""Feature preprocessing pipeline shared by training, batch scoring and streaming."""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import MissingArtifactError
from stayscope.models.peers import PeerMeans, PeerStatistics
from stayscope.models.scaler import Scaler
from stayscope.models.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from stayscope.operators.cleaning import with_row_features
from stayscope.schema import SCALED_FEATURES, TEXT_FEATURES, Schema
from stayscope.session import run_concurrently
from stayscope.sources.outputs import read_parquet_table, write_tables
from stayscope.sources.tables import create_small_dataframe

STATISTICS_SCHEMA: Schema = {
    "statistic": "string",
    "item": "string",
    "figure": "double",
}


@dataclass(frozen=True)
class Encoder:
    """Converts raw attributes into numeric, unscaled model features."""

    peers: PeerStatistics
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, customers_df: DataFrame) -> Self:
        """Fit peer statistics and category codes on raw rows. Labels are not used."""
        features_df = with_row_features(customers_df)
        peers, vocabulary = run_concurrently(
            customers_df.sparkSession,
            lambda: PeerStatistics.fit(features_df),
            lambda: Vocabulary.fit(features_df, TEXT_FEATURES),
        )
        return cls(peers, vocabulary)

    def transform(self, customers_df: DataFrame) -> DataFrame:
        """Clean and encode the attributes and add the derived features. Other columns pass through."""
        return self.vocabulary.encode(
            self.peers.transform(with_row_features(customers_df))
        )


@dataclass(frozen=True)
class Preprocessor:
    """A fitted encoder and scaler, holding all state needed to preprocess new customers as in training."""

    encoder: Encoder
    scaler: Scaler

    @classmethod
    def fit(cls, customers_df: DataFrame) -> Self:
        """Fit the encoder and scaler, using all raw rows as the training set."""
        encoder = Encoder.fit(customers_df)
        unscaled_df = encoder.peers.transform(with_row_features(customers_df))
        return cls(encoder, Scaler.fit(unscaled_df, SCALED_FEATURES))

    def transform(self, customers_df: DataFrame) -> DataFrame:
        """Encode and scale raw rows. Non-attribute columns pass through."""
        return self.scaler.transform(self.encoder.transform(customers_df))

    def statistics(self) -> DataFrame:
        """Return one row per fitted statistic, excluding the vocabulary."""
        peers = self.encoder.peers
        stats = {
            "p75": {"monthly_charges": peers.high_value_charges},
            "peer_mean": peers.means.bundle_charges,
            "overall_mean": {
                "monthly_charges": peers.means.charges,
                "tenure": peers.means.tenure,
            },
            "mean": self.scaler.means,
            "std": self.scaler.deviations,
        }
        rows = [
            (name, item, value)
            for name, items in stats.items()
            for item, value in items.items()
        ]
        return create_small_dataframe(
            self.encoder.vocabulary.table.sparkSession, rows, STATISTICS_SCHEMA
        )

    def save(self, path: str) -> None:
        """Write the fitted state as two Parquet tables, ``statistics`` and ``vocabulary``."""
        write_tables(
            {
                "statistics": self.statistics(),
                "vocabulary": self.encoder.vocabulary.table,
            },
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the fitted state without the training data. Raise an error if any part is missing."""
        stats = defaultdict(dict)
        for statistic, item, value in read_parquet_table(
            spark, f"{path}/statistics", STATISTICS_SCHEMA
        ).collect():
            stats[statistic][item] = value
        try:
            overall_means = stats["overall_mean"]
            peers = PeerStatistics(
                PeerMeans(
                    stats["peer_mean"],
                    overall_means["monthly_charges"],
                    overall_means["tenure"],
                ),
                stats["p75"]["monthly_charges"],
            )
            scaler = Scaler(
                *(
                    {name: stats[stat][name] for name in SCALED_FEATURES}
                    for stat in ("mean", "std")
                )
            )
        except KeyError as exc:
            raise MissingArtifactError(
                f"the preprocessing state in {path} lacks a figure for {exc}"
            ) from None

        vocab_df = read_parquet_table(spark, f"{path}/vocabulary", VOCABULARY_SCHEMA)
        missing = set(TEXT_FEATURES) - {
            row[0]
            for row in vocab_df.filter("code = 0").select("column_name").collect()
        }
        if missing and peers.means.bundle_charges:
            raise MissingArtifactError(
                f"the preprocessing state in {path} lacks codes for {sorted(missing)}"
            )
        return cls(Encoder(peers, Vocabulary(vocab_df, TEXT_FEATURES)), scaler)
