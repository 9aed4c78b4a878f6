"""Queries for churn analysis and retention targeting."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.models.clusters import cluster_churn_rates
from stayscope.operators import insights
from stayscope.operators.score_log import get_latest_tree_risk
from stayscope.sources.tables import read_table


def segment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rate, risk factors and spend across customer segments."""
    return insights.churn_by_segment(read_table(spark, data_dir, "subscribers"))


def churn_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift per category value to highlight churn drivers and service gaps."""
    return insights.churn_by_category(read_table(spark, data_dir, "subscribers"))


def churn_by_tenure_and_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lost monthly revenue by tenure group and contract type."""
    return insights.churn_by_tenure_and_contract(
        read_table(spark, data_dir, "subscribers")
    )


def peer_cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by household and service attributes and attach each cluster's churn rate."""
    return cluster_churn_rates(read_table(spark, data_dir, "subscribers"))


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 500 flagged customers by expected revenue loss for a retention campaign."""
    latest_risk_df = get_latest_tree_risk(read_table(spark, data_dir, "live_scores"))
    return insights.select_retention_targets(
        read_table(spark, data_dir, "subscribers"), latest_risk_df
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue and expected loss by contract type and each customer's latest risk level."""
    latest_risk_df = get_latest_tree_risk(read_table(spark, data_dir, "live_scores"))
    return insights.compute_revenue_at_risk(
        read_table(spark, data_dir, "subscribers"), latest_risk_df
    )
