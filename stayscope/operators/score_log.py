"""Decisions, summaries and backtests computed from the production score log.

The log contains exact duplicates from redelivery and can be heavily skewed by one shared account.
"""

from pyspark.sql import DataFrame

from stayscope.functions.blending import DEFAULT_RULE, Rule, blend
from stayscope.functions.cleaning import parse_outcome_label
from stayscope.functions.decisions import (
    DEFAULT_THRESHOLD,
    decision_columns,
    is_flagged,
    is_probability,
    risk_level,
    verdict_columns,
)
from stayscope.functions.expressions import aggregate, double, text, with_columns
from stayscope.functions.metrics import RATES, confusion_counts
from stayscope.operators.joins import (
    detect_hot_keys,
    forward_asof_join,
    lookup_join,
    salted_join,
)
from stayscope.operators.ordering import get_latest_per_key, over
from stayscope.operators.registry import get_release_thresholds
from stayscope.schema import MODEL_SCORES
from stayscope.session import run_concurrently


def deduplicate_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Select ``score_id`` and the given columns and drop duplicates. Only these columns are read and shuffled."""
    return scores.select("score_id", *columns).distinct()


def get_valid_tree_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Filter to scores with a valid ``p_tree`` and deduplicate them with :func:`deduplicate_scores`."""
    return deduplicate_scores(
        scores.filter(is_probability("p_tree")), *columns, "p_tree"
    )


def get_valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return outcomes with a non-null customer ID and a valid churn label, parsed into ``actual_churn``."""
    return outcomes.selectExpr(
        "customer_id",
        "observed_at",
        "outcome_id",
        f"{parse_outcome_label('churn')} AS actual_churn",
    ).filter("customer_id IS NOT NULL AND actual_churn IS NOT NULL")


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the most recently observed valid outcome for each customer."""
    return get_latest_per_key(
        get_valid_outcomes(outcomes), ["customer_id"], ["observed_at", "outcome_id"]
    )


def get_latest_tree_risk(scores: DataFrame) -> DataFrame:
    """Return the latest valid tree score for each customer as ``churn_probability``."""
    valid_df = scores.filter(f"customer_id IS NOT NULL AND {is_probability('p_tree')}")
    return aggregate(
        valid_df,
        ["customer_id"],
        {"churn_probability": "max_by(p_tree, struct(scored_at, score_id))"},
    )


def with_ensemble_decision(
    scores: DataFrame, rule: Rule = DEFAULT_RULE, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Blend ``p_tree`` and ``p_net`` into ``churn_probability`` and add the resulting decision columns."""
    blended_df = with_columns(scores, {"churn_probability": blend(rule)})
    return with_columns(
        blended_df,
        decision_columns("churn_probability", threshold)
        | {"model_source": "'ensemble'"},
    )


def apply_release_thresholds(
    scores: DataFrame, registry: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Return one decision per score and model, using the threshold registered for that model version.

    An explicit ``threshold`` overrides the registry. Versions with no registered threshold use the default.
    """
    deduped_df = deduplicate_scores(
        scores, "customer_id", "model_version", *MODEL_SCORES.values()
    )
    if threshold is None:
        deduped_df = lookup_join(
            deduped_df, get_release_thresholds(registry), "model_version", source=scores
        )
        thresholds = {
            model: f"coalesce({model}_threshold, {double(DEFAULT_THRESHOLD)})"
            for model in MODEL_SCORES
        }
    else:
        thresholds = dict.fromkeys(MODEL_SCORES, double(threshold))
    stack_args = ", ".join(
        f"{text(model)}, {score}, {thresholds[model]}"
        for model, score in MODEL_SCORES.items()
    )
    per_model_df = (
        deduped_df.selectExpr(
            "*",
            f"stack({len(MODEL_SCORES)}, {stack_args}) AS (model, churn_probability, threshold)",
        )
        .filter(is_probability("churn_probability"))
        .select("score_id", "model", "customer_id", "churn_probability", "threshold")
    )
    return with_columns(
        per_model_df, decision_columns("churn_probability", "threshold")
    )


def risk_level_aggs(threshold: float = DEFAULT_THRESHOLD) -> dict[str, str]:
    """Build aggregate expressions for the count, flagged count and mean of a group of tree scores."""
    return {
        "scores": "count(*)",
        "flagged": f"count_if({is_flagged('p_tree', threshold)})",
        "mean_probability": "avg(p_tree)",
    }


def risk_levels_by_release(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize tree scores and count distinct customers by model version and risk level."""
    risk_levels_df = with_columns(
        get_valid_tree_scores(scores, "customer_id", "model_version"),
        {"risk_level": risk_level("p_tree", threshold)},
    )
    aggs = risk_level_aggs(threshold) | {"customers": "count(DISTINCT customer_id)"}
    return aggregate(risk_levels_df, ["model_version", "risk_level"], aggs).selectExpr(
        "model_version",
        "risk_level",
        "scores",
        "customers",
        "flagged",
        "mean_probability",
        f"scores / sum(scores) {over(['model_version'])} AS share",
    )


def compare_with_latest_outcome(
    scores: DataFrame, outcomes: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Label each tree prediction as correct, false negative or false positive against the customer's latest outcome."""
    predictions_df = get_valid_tree_scores(scores, "customer_id").selectExpr(
        "score_id",
        "customer_id",
        f"int({is_flagged('p_tree', threshold)}) AS predicted_churn",
    )
    labels_df = get_latest_outcomes(outcomes).select("customer_id", "actual_churn")
    joined_df = salted_join(
        predictions_df, labels_df, "customer_id", detect_hot_keys(scores, "customer_id")
    )
    return with_columns(
        joined_df.select(*predictions_df.columns, "actual_churn"), verdict_columns()
    )


def backtest_releases(
    scores: DataFrame, outcomes: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each release's confusion matrix against the first outcome observed at or after each score."""
    score_hot_keys, outcome_hot_keys = run_concurrently(
        scores.sparkSession,
        lambda: detect_hot_keys(scores, "customer_id"),
        lambda: detect_hot_keys(outcomes, "customer_id"),
    )
    deduped_outcomes_df = aggregate(
        get_valid_outcomes(outcomes),
        ["customer_id", "observed_at"],
        {"actual_churn": "max_by(actual_churn, outcome_id)"},
    )
    joined_df = forward_asof_join(
        get_valid_tree_scores(scores, "customer_id", "model_version", "scored_at"),
        deduped_outcomes_df,
        key="customer_id",
        left_time="scored_at",
        right_time="observed_at",
        hot=sorted({*score_hot_keys, *outcome_hot_keys}),
    )
    count_aggs = {"unlabelled": "count_if(actual_churn IS NULL)"} | confusion_counts(
        is_flagged("p_tree", threshold)
    )
    return with_columns(aggregate(joined_df, ["model_version"], count_aggs), RATES)
