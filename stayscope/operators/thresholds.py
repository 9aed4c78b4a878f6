"""Decision threshold sweeps and policy-based threshold selection.

:func:`sweep_thresholds` scans the scored rows once. Everything else uses its output, which has one row
per group and threshold. Ties are broken by the lowest threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscope.functions.blending import all_blends
from stayscope.functions.decisions import is_flagged
from stayscope.functions.expressions import aggregate, double, with_columns
from stayscope.functions.metrics import CLASS_COUNTS, CONFUSION_COLUMNS, RATES
from stayscope.operators.evaluation import unpivot_model_scores
from stayscope.operators.ordering import get_latest_per_key, over


@dataclass(frozen=True)
class MetricConstraints:
    """The minimum precision and recall that a policy requires."""

    precision: float
    recall: float

    @property
    def met(self) -> str:
        return (
            f"precision >= {double(self.precision)} AND recall >= {double(self.recall)}"
        )


BASELINE_THRESHOLD = 0.5

# Threshold grids: the full range, the tree model's report and the ensemble search.
FULL_GRID = tuple(percent / 100 for percent in range(10, 91, 5))
TREE_GRID = (0.4, 0.45, 0.5, 0.55, 0.6, 0.65)
ENSEMBLE_GRID = (0.45, 0.5, 0.55, 0.6, 0.65)

BALANCED_CONSTRAINTS = MetricConstraints(precision=0.60, recall=0.60)
BUSINESS_CONSTRAINTS = MetricConstraints(precision=0.53, recall=0.75)

# Cost of a false negative (a missed churner) relative to a false positive.
FALSE_NEGATIVE_COSTS = (2, 5, 10)

_IS_BASELINE = f"threshold = {double(BASELINE_THRESHOLD)}"


def _baseline_value_expr(value: str) -> str:
    return f"max(IF({_IS_BASELINE}, {value}, NULL))"


def _argmax_expr(value: str, metric: str, condition: str = "true") -> str:
    return f"max_by({value}, IF({condition}, struct({metric}, -threshold), NULL))"


def _business_policy_expr(value: str, constraints: MetricConstraints) -> str:
    return f"coalesce({_argmax_expr(value, 'precision', constraints.met)}, {_argmax_expr(value, 'f1')})"


def sweep_thresholds(
    scores: DataFrame, keys: Sequence[str], grid: Sequence[float] = FULL_GRID
) -> DataFrame:
    """Compute confusion counts and rates at every grid threshold and at the 0.5 baseline.

    Rows are pre-aggregated by how many thresholds they exceed, so only those counts, not the rows,
    are exploded per threshold.
    """
    grid = sorted({*grid, BASELINE_THRESHOLD})
    when_clauses = " ".join(
        f"WHEN NOT {is_flagged('score', threshold)} THEN {index}"
        for index, threshold in enumerate(grid)
    )
    histogram = aggregate(
        with_columns(scores, {"exceeded": f"CASE {when_clauses} ELSE {len(grid)} END"}),
        [*keys, "exceeded"],
        CLASS_COUNTS,
    )
    counts = aggregate(
        histogram.selectExpr(
            "*",
            f"posexplode(array({', '.join(map(double, grid))})) AS (step, threshold)",
        ),
        [*keys, "threshold"],
        {
            "tp": "sum(IF(exceeded > step, churners, 0))",
            "fp": "sum(IF(exceeded > step, stayers, 0))",
            "fn": "sum(IF(exceeded > step, 0, churners))",
            "tn": "sum(IF(exceeded > step, 0, stayers))",
        },
    )
    return with_columns(
        with_columns(counts, RATES),
        {"f1_gap": f"f1 - {_baseline_value_expr('f1')} {over(keys)}"},
    )


def select_policy_thresholds(
    sweep_df: DataFrame,
    keys: Sequence[str],
    balanced: MetricConstraints = BALANCED_CONSTRAINTS,
    business: MetricConstraints = BUSINESS_CONSTRAINTS,
) -> DataFrame:
    """Select the best-F1, balanced and business thresholds for each group.

    Best F1 is unconstrained. Balanced maximizes F1 subject to its constraints, falling back to 0.5.
    Business maximizes precision subject to its constraints, falling back to the best F1.
    """
    return aggregate(
        sweep_df,
        keys,
        {
            "best_f1_threshold": _argmax_expr("threshold", "f1"),
            "balanced_threshold": f"coalesce({_argmax_expr('threshold', 'f1', balanced.met)}, {double(BASELINE_THRESHOLD)})",
            "business_threshold": _business_policy_expr("threshold", business),
        },
    )


def policy_decision_columns(score: str) -> dict[str, str]:
    """Build decision expressions for 0.5 and for each threshold column of :func:`select_policy_thresholds`."""
    thresholds = {"default": BASELINE_THRESHOLD} | {
        policy: f"{policy}_threshold" for policy in ("best_f1", "balanced", "business")
    }
    return {
        f"{policy}_decision": f"int({is_flagged(score, threshold)})"
        for policy, threshold in thresholds.items()
    }


def compute_business_impact(
    sweep_df: DataFrame,
    keys: Sequence[str],
    policy: MetricConstraints | float = BUSINESS_CONSTRAINTS,
) -> DataFrame:
    """Compare metrics at the business threshold with the 0.5 baseline.

    ``policy`` is either the constraints for selecting that threshold or a grid threshold tuned on other data.
    """
    metrics_struct = "struct(threshold, precision, recall, tp, fp, fn)"
    if isinstance(policy, MetricConstraints):
        chosen_expr = _business_policy_expr(metrics_struct, policy)
    else:
        chosen_expr = f"max(IF(threshold = {double(policy)}, {metrics_struct}, NULL))"
    return aggregate(
        sweep_df,
        keys,
        {"chosen": chosen_expr, "neutral": _baseline_value_expr(metrics_struct)},
    ).selectExpr(
        *keys,
        "chosen.threshold AS business_threshold",
        "chosen.precision - neutral.precision AS precision_change",
        "chosen.recall - neutral.recall AS recall_change",
        "neutral.fp - chosen.fp AS fp_reduction",
        "neutral.tp + neutral.fp - chosen.tp - chosen.fp AS flagged_reduction",
        "chosen.tp AS churners_caught",
        "chosen.tp + chosen.fn AS churners",
    )


def find_cost_optimal_thresholds(
    sweep_df: DataFrame,
    keys: Sequence[str],
    false_negative_costs: Sequence[int] = FALSE_NEGATIVE_COSTS,
) -> DataFrame:
    """Find the lowest-cost threshold for each false negative cost, and its saving over the 0.5 baseline."""
    costs = sweep_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, false_negative_costs))})) AS miss_cost"
    ).selectExpr("*", "fp + miss_cost * fn AS total_cost")
    return aggregate(
        costs,
        [*keys, "miss_cost"],
        {
            "best": _argmax_expr(
                "struct(threshold, fp, fn, total_cost)", "-total_cost"
            ),
            "neutral": _baseline_value_expr("total_cost"),
        },
    ).selectExpr(*keys, "miss_cost", "best.*", "neutral - best.total_cost AS saving")


def search_blends(
    df: DataFrame, keys: Sequence[str] = (), grid: Sequence[float] = ENSEMBLE_GRID
) -> DataFrame:
    """Find the best-F1 threshold and its metrics for each rule that blends ``p_tree`` and ``p_net``.

    Falls back to 0.5 if no grid threshold yields a true positive.
    """
    group_keys = [*keys, "blend_rule"]
    sweep_df = sweep_thresholds(
        unpivot_model_scores(df, all_blends(), keys, "blend_rule"), group_keys, grid
    )
    candidates = sweep_df.select(*group_keys, "threshold", *CONFUSION_COLUMNS, *RATES)
    # The sweep always includes 0.5. If it is not in the grid, rank it with an F1 of 0 so it is only a fallback.
    ranking_metric = (
        "f1" if BASELINE_THRESHOLD in grid else f"IF({_IS_BASELINE}, 0, f1)"
    )
    return get_latest_per_key(
        candidates,
        group_keys,
        [ranking_metric, f"{ranking_metric} = 0 AND {_IS_BASELINE}", "-threshold"],
    )
