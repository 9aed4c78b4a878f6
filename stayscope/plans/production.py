"""Queries on the score log, the reported outcomes and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.blending import DEFAULT_RULE, Rule, all_blends
from stayscope.functions.decisions import DEFAULT_THRESHOLD
from stayscope.functions.expressions import alias_expressions
from stayscope.jobs import maintenance
from stayscope.operators import evaluation, score_log
from stayscope.operators.registry import get_latest_models
from stayscope.schema import MODEL_SCORES
from stayscope.session import new_workspace
from stayscope.sources.tables import read_table, table_path


def _read_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_scores")


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_outcomes")


def latest_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fully saved version of each registered model and its threshold."""
    return get_latest_models(read_table(spark, data_dir, "model_registry"))


def decide_with_stored_threshold(
    spark: SparkSession, data_dir: str, threshold: float | None = None
) -> DataFrame:
    """Classify each logged score using its model version's saved threshold, or ``threshold`` if given."""
    registry_df = read_table(spark, data_dir, "model_registry")
    return score_log.apply_release_thresholds(
        _read_live_scores(spark, data_dir), registry_df, threshold
    )


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores and customers by tree model version and risk level."""
    return score_log.risk_levels_by_release(_read_live_scores(spark, data_dir))


def score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability range and invalid score count for each model and version."""
    scores_df = score_log.deduplicate_scores(
        _read_live_scores(spark, data_dir), "model_version", "p_tree", "p_net"
    )
    return evaluation.compute_score_ranges(scores_df, MODEL_SCORES, ["model_version"])


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five blending rules to each logged pair of probabilities."""
    scores_df = score_log.deduplicate_scores(
        _read_live_scores(spark, data_dir), "p_tree", "p_net"
    )
    return scores_df.selectExpr("score_id", *alias_expressions(all_blends()))


def ensemble_decisions(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute ensemble predictions from the logged scores."""
    scores_df = score_log.deduplicate_scores(
        _read_live_scores(spark, data_dir), "customer_id", "p_tree", "p_net"
    )
    return score_log.with_ensemble_decision(scores_df, rule, threshold).drop(
        "p_tree", "p_net"
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged tree prediction to the customer's latest known outcome."""
    return score_log.compare_with_latest_outcome(
        _read_live_scores(spark, data_dir), _read_outcomes(spark, data_dir)
    )


def backtest_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each production model version against the first outcome at or after each prediction."""
    return score_log.backtest_releases(
        _read_live_scores(spark, data_dir), _read_outcomes(spark, data_dir)
    )


def upsert_current_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the score log and return the saved table of each customer's current risk."""
    return maintenance.follow_score_log(
        spark, table_path(data_dir, "live_scores"), new_workspace(spark)
    )


def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newer records and reported outcomes into the extract and return the saved table for retraining."""
    subscribers_df, requests_df = (
        read_table(spark, data_dir, table)
        for table in ("subscribers", "score_requests")
    )
    return maintenance.refresh_training_table(
        subscribers_df,
        requests_df,
        _read_outcomes(spark, data_dir),
        new_workspace(spark),
    )
