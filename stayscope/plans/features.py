"""Queries that compute the engineered features, by feature group and as a single table."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions import features
from stayscope.jobs import preparation
from stayscope.models.peers import PeerStatistics
from stayscope.operators.cleaning import with_row_features
from stayscope.session import new_workspace
from stayscope.sources.tables import read_table

_PEER_FEATURES = ("high_value_new", "spend_vs_peer", "tenure_vs_peer")


def _read_with_row_features(
    spark: SparkSession, data_dir: str, table: str = "subscribers"
) -> DataFrame:
    return with_row_features(read_table(spark, data_dir, table))


def value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend relative to their tenure."""
    return _read_with_row_features(spark, data_dir).select(
        "customer_id", *features.VALUE_FEATURES
    )


def service_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's service bundle, number of add-ons and price per add-on."""
    return _read_with_row_features(spark, data_dir).select(
        "customer_id", "num_premium_services", *features.SERVICE_FEATURES
    )


def contract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's contract length, payment flags and whether they can cancel next month."""
    return _read_with_row_features(spark, data_dir).select(
        "customer_id",
        "contract_month",
        "auto_payment",
        "paperless_auto",
        "contract_ending_risk",
    )


def life_stage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's tenure bucket and household type."""
    return _read_with_row_features(spark, data_dir).select(
        "customer_id", *features.LIFE_STAGE_FEATURES
    )


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's count of known risk factors and their rule-based segment."""
    return _read_with_row_features(spark, data_dir).select(
        "customer_id", *features.RISK_FEATURES
    )


def peer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's charges and tenure relative to peers on the same bundle and to all customers."""
    features_df = _read_with_row_features(spark, data_dir)
    return (
        PeerStatistics.fit(features_df)
        .transform(features_df)
        .select("customer_id", *_PEER_FEATURES)
    )


def peer_features_of_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's peer features using statistics fitted on subscribers, not on the request batch."""
    peer_stats = PeerStatistics.fit(_read_with_row_features(spark, data_dir))
    requests = _read_with_row_features(spark, data_dir, "score_requests")
    return (
        peer_stats.transform(requests).select("request_id", *_PEER_FEATURES).distinct()
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of all 27 engineered features, in human-readable form."""
    return preparation.build_feature_table(
        read_table(spark, data_dir, "subscribers"), new_workspace(spark)
    )
