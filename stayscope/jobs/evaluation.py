"""Jobs that write threshold tables and decisions for the holdout scores of earlier model versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.decisions import is_probability
from stayscope.functions.expressions import alias_expressions
from stayscope.operators.evaluation import unpivot_model_scores
from stayscope.operators.joins import lookup_join
from stayscope.operators.thresholds import (
    FULL_GRID,
    select_policy_thresholds,
    policy_decision_columns,
    sweep_thresholds,
)
from stayscope.schema import HOLDOUT_SCORES, MODEL_SCORES
from stayscope.sources.outputs import new_version, publish, write_table
from stayscope.sources.tables import conform_to_schema


def _conform_holdout(holdout: DataFrame) -> DataFrame:
    return conform_to_schema(holdout, HOLDOUT_SCORES, "the table of held-out scores")


def store_threshold_table(
    holdout: DataFrame, output: str, grid: Sequence[float] = FULL_GRID
) -> DataFrame:
    """Publish the ``thresholds`` table with metrics for each model and version over a threshold grid."""
    scores = unpivot_model_scores(
        _conform_holdout(holdout), MODEL_SCORES, ["model_version"]
    )
    metrics = sweep_thresholds(scores, ["model_version", "model"], grid).drop(
        "accuracy"
    )
    return publish({"thresholds": metrics}, output)["thresholds"]


def store_policy_decisions(
    holdout: DataFrame, output: str, model_name: str = "net"
) -> DataFrame:
    """Publish one model's ``decisions`` under all four policies, with thresholds selected per model version.

    Also publishes the ``thresholds`` table and the selected ``policies``.
    """
    score_col = MODEL_SCORES[model_name]
    valid_df = _conform_holdout(holdout).filter(
        f"actual_churn IN (0, 1) AND {is_probability(score_col)}"
    )
    with new_version(holdout.sparkSession, output) as version_dir:
        metrics = write_table(
            sweep_thresholds(
                valid_df.withColumnRenamed(score_col, "score"), ["model_version"]
            ),
            f"{version_dir}/thresholds",
        )
        policies = write_table(
            select_policy_thresholds(metrics, ["model_version"]),
            f"{version_dir}/policies",
        )
        scores = valid_df.select("eval_id", "model_version", score_col)
        decisions = lookup_join(scores, policies, "model_version").selectExpr(
            *scores.columns, *alias_expressions(policy_decision_columns(score_col))
        )
        return write_table(decisions, f"{version_dir}/decisions")
