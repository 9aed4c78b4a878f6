"""Queries that run a streaming job over all available input and return the contents of its sink."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.jobs.preparation import fit_vocabulary
from stayscope.plans.scoring import trained_store
from stayscope.session import new_workspace
from stayscope.sources.tables import read_table, table_path
from stayscope.streaming.customers import start_scoring, start_unseen_monitor
from stayscope.streaming.runtime import read_appended, read_summary
from stayscope.streaming.scores import (
    start_daily_risk,
    start_outcome_matching,
    start_retention_alerts,
)


def stream_score_customers(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Score each streamed request with the tree model in ``store_path``, training a new model if omitted."""
    store_path = store_path or trained_store(spark, data_dir)
    output_path = new_workspace(spark)
    start_scoring(
        spark, table_path(data_dir, "score_requests"), store_path, output_path
    ).awaitTermination()
    return read_appended(spark, output_path)


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of streamed requests with a category unseen in training, by day and column."""
    state_path = new_workspace(spark)
    output_path = new_workspace(spark)
    fit_vocabulary(read_table(spark, data_dir, "subscribers"), state_path)
    start_unseen_monitor(
        spark, table_path(data_dir, "score_requests"), state_path, output_path
    ).awaitTermination()
    return read_summary(spark, output_path)


def stream_retention_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one alert for each streamed score flagged by the conservative blend."""
    output_path = new_workspace(spark)
    start_retention_alerts(
        spark, table_path(data_dir, "live_scores"), output_path
    ).awaitTermination()
    return read_appended(spark, output_path)


def stream_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed tree scores by day and risk level for the dashboard."""
    output_path = new_workspace(spark)
    start_daily_risk(
        spark, table_path(data_dir, "live_scores"), output_path
    ).awaitTermination()
    return read_summary(spark, output_path)


def stream_outcome_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed prediction to the outcomes observed within the following 30 days."""
    scores_path, outcomes_path = (
        table_path(data_dir, table) for table in ("live_scores", "churn_outcomes")
    )
    output_path = new_workspace(spark)
    start_outcome_matching(
        spark, scores_path, outcomes_path, output_path
    ).awaitTermination()
    return read_appended(spark, output_path)
