"""Training history analysis: best iteration, overfitting and early stopping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscope.functions.cleaning import finite_or_null, is_finite
from stayscope.functions.expressions import aggregate, double, with_columns
from stayscope.operators.ordering import get_latest_per_key
from stayscope.session import materialize


@dataclass(frozen=True)
class EarlyStoppingRule:
    """Stop after ``steps`` consecutive iterations that fail to improve on the best by more than ``min_gain``."""

    steps: int
    min_gain: float = 0.0

    def stops_after(self, metric_values: Sequence[float]) -> int | None:
        """Return how many iterations run until early stopping triggers, or None. Higher values are better."""
        best_index = 0
        for index, value in enumerate(metric_values):
            if value - self.min_gain > metric_values[best_index]:
                best_index = index
            elif index - best_index >= self.steps:
                return index + 1
        return None


# Trees monitor validation log-loss; networks monitor validation AUC.
TREE_EARLY_STOPPING = EarlyStoppingRule(steps=30)
NETWORK_EARLY_STOPPING = EarlyStoppingRule(steps=40, min_gain=0.0005)

RUN_KEYS = ("run_id", "model_name")
_CHUNK_BITS = 16


def _case_by_model(tree: object, other: object) -> str:
    return f"IF(model_name = 'tree', {tree}, {other})"


_MONITORED_METRIC = _case_by_model("-log_loss", "auc")


def compute_overfit_gaps(
    training_log: DataFrame, keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the gaps between training and holdout AUC at each run's best validation iteration."""
    auc_exprs = {
        f"{split}_auc": f"max(IF(data_split = '{split}', {finite_or_null('auc')}, NULL))"
        for split in ("train", "validation", "test")
    }
    metric_expr = (
        f"max(IF(data_split = 'validation', {finite_or_null(_MONITORED_METRIC)}, NULL))"
    )
    iterations = aggregate(
        training_log, [*keys, "iteration"], {"merit": metric_expr, **auc_exprs}
    ).filter("merit IS NOT NULL")
    return get_latest_per_key(
        iterations, keys, ["merit", "-bigint(iteration)"]
    ).selectExpr(
        *keys,
        "iteration AS best_iteration",
        *auc_exprs,
        "train_auc - validation_auc AS train_validation_gap",
        "train_auc - test_auc AS train_test_gap",
    )


def _update_early_stopping_state(
    run_states: DataFrame | None,
    chunk: DataFrame,
    tree: EarlyStoppingRule,
    other: EarlyStoppingRule,
) -> DataFrame:
    """Update each run's early stopping state with one chunk of its iterations."""
    steps = aggregate(
        chunk, RUN_KEYS, {"steps": "sort_array(collect_set(struct(iteration, merit)))"}
    )
    initial_state = "struct(int(NULL) AS kept, double(NULL) AS merit, 0 AS waited, int(NULL) AS stop)"
    if run_states is not None:
        steps = steps.join(run_states, list(RUN_KEYS), "full")
        initial_state = f"coalesce(state, {initial_state})"
    state_expr = f"""aggregate(coalesce(steps, array()), {initial_state}, (so_far, step) -> CASE
        WHEN so_far.stop IS NOT NULL THEN so_far
        WHEN so_far.kept IS NULL
            OR step.merit - {_case_by_model(double(tree.min_gain), double(other.min_gain))} > so_far.merit
            THEN struct(step.iteration AS kept, step.merit AS merit, 0 AS waited, int(NULL) AS stop)
        ELSE struct(so_far.kept AS kept, so_far.merit AS merit, so_far.waited + 1 AS waited,
            IF(so_far.waited + 1 >= {_case_by_model(tree.steps, other.steps)}, step.iteration, NULL) AS stop) END)"""
    return steps.selectExpr(*RUN_KEYS, f"{state_expr} AS state")


def find_early_stopping_points(
    training_log: DataFrame,
    tree: EarlyStoppingRule = TREE_EARLY_STOPPING,
    other: EarlyStoppingRule = NETWORK_EARLY_STOPPING,
) -> DataFrame:
    """Replay early stopping on logged runs to find the iteration to keep and the one to stop at.

    The rule is sequential, so all runs are processed together in chunks of 65,536 iterations. No
    task holds more than one chunk of a run, and typical runs finish within the first chunk.
    """
    validation_log = with_columns(
        training_log.filter(
            f"data_split = 'validation' AND {is_finite(_MONITORED_METRIC)}"
        ),
        {
            "merit": _MONITORED_METRIC,
            "stretch": f"shiftright(iteration, {_CHUNK_BITS})",
        },
    )
    chunk_id, last_chunk_id = validation_log.selectExpr(
        "coalesce(min(stretch), 0)", "coalesce(max(stretch), 0)"
    ).first()
    run_states = _update_early_stopping_state(
        None, validation_log.filter(f"stretch = {chunk_id}"), tree, other
    )
    while chunk_id < last_chunk_id:
        run_states = materialize(run_states)
        next_chunks = aggregate(
            validation_log.filter(f"stretch > {chunk_id}"),
            RUN_KEYS,
            {"stretch": "min(stretch)"},
        )
        active_runs = next_chunks.join(
            run_states.filter("state.stop IS NOT NULL"), list(RUN_KEYS), "left_anti"
        )
        chunk_id = active_runs.selectExpr("min(stretch)").first()[0]
        if chunk_id is None:
            break
        run_states = _update_early_stopping_state(
            run_states, validation_log.filter(f"stretch = {chunk_id}"), tree, other
        )
    return run_states.selectExpr(
        *RUN_KEYS,
        "state.kept AS kept_iteration",
        f"{_case_by_model('-state.merit', 'state.merit')} AS kept_metric",
        "state.stop AS stop_iteration",
    )
