"""Evaluation metrics for scored rows.

Operators take a DataFrame with a probability in ``score`` and a 0/1 label in ``actual_churn``,
plus grouping keys, so one job can evaluate any number of models, releases or iterations.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.decisions import (
    DEFAULT_THRESHOLD,
    Threshold,
    is_flagged,
    is_probability,
)
from stayscope.functions.expressions import aggregate, alias_expressions, with_columns
from stayscope.functions.metrics import (
    CLASS_COUNTS,
    RATES,
    confusion_counts,
    row_log_loss,
)
from stayscope.operators.ordering import (
    SLICE_COLUMN,
    with_running_totals,
    preceding_sum_expr,
)
from stayscope.operators.reshape import stack
from stayscope.session import get_shuffle_partitions

_SLICES_PER_TASK = 4
_SCORES_PER_TASK = 500_000


def unpivot_model_scores(
    df: DataFrame,
    scores: Mapping[str, str],
    keys: Sequence[str] = (),
    name: str = "model",
) -> DataFrame:
    """Unpivot to one row per input row and named score, dropping invalid scores and labels."""
    labelled_df = df.filter("actual_churn IN (0, 1)")
    return stack(labelled_df, scores, [*keys, "actual_churn"], name, "score").filter(
        is_probability("score")
    )


def compute_score_ranges(
    df: DataFrame, scores: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """For each named score, count valid and invalid probabilities and return the min and max of the valid ones."""
    valid_score_exprs = {
        model: f"IF({is_probability(score)}, {score}, NULL)"
        for model, score in scores.items()
    }
    return aggregate(
        stack(df, valid_score_exprs, keys, "model", "score"),
        [*keys, "model"],
        {
            "usable_scores": "count(score)",
            "unusable_scores": "count_if(score IS NULL)",
            "min_probability": "min(score)",
            "max_probability": "max(score)",
        },
    )


def compute_confusion_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1."""
    return with_columns(
        aggregate(scores, keys, confusion_counts(is_flagged("score", threshold))), RATES
    )


def compute_mean_log_loss(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean binary log-loss."""
    return aggregate(
        scores,
        keys,
        {"row_count": "count(*)", "log_loss": f"avg({row_log_loss('score')})"},
    )


def _concordant_pairs_expr(keys: Sequence[str]) -> str:
    """Build an expression counting concordant churner/non-churner pairs per distinct score. Ties count as 0.5."""
    return f"churners * ({preceding_sum_expr('stayers', keys, 'score')} + stayers / 2)"


def _total_exprs(extra_cols: Iterable[str]) -> dict[str, str]:
    return {
        name: f"sum({name})" for name in ("churners", "stayers", "won", *extra_cols)
    }


def compute_auc_from_slices(
    slices_df: DataFrame, keys: Sequence[str], sums: Collection[str] = ()
) -> DataFrame:
    """Compute each group's AUC from per-slice counts of ``churners``, ``stayers`` and concordant pairs (``won``).

    A slice's churners also rank above all non-churners in earlier slices. Columns in ``sums`` are summed too.
    """
    pairs_df = with_columns(
        slices_df,
        {
            "won": f"won + double(churners) * {preceding_sum_expr('stayers', keys, SLICE_COLUMN)}"
        },
    )
    return aggregate(pairs_df, keys, _total_exprs(sums)).selectExpr(
        *keys,
        "churners",
        "stayers",
        "try_divide(won, double(churners) * stayers) AS auc",
        *sums,
    )


def count_classes_with_slices(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts per group and distinct score, along with each score's slice (quantile bucket).

    A quantile sketch balances slice sizes even for skewed scores; its error only causes slight imbalance.
    Scores are mostly distinct, so map-side aggregation would hold a task's entire input in memory.
    Large inputs are therefore repartitioned first, with a partition count based on their size.
    """
    num_tasks = math.ceil(scores.count() / _SCORES_PER_TASK)
    num_slices = _SLICES_PER_TASK * max(
        get_shuffle_partitions(scores.sparkSession), num_tasks
    )
    percentiles = (
        f"array({', '.join(f'{i / num_slices!r}D' for i in range(1, num_slices))})"
    )
    edges = (
        scores.selectExpr(
            f"percentile_approx(score, {percentiles}, {4 * num_slices})"
        ).first()[0]
        or []
    )
    splits = sorted({-math.inf, 0.0, *edges, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="score", outputCol=SLICE_COLUMN, handleInvalid="keep"
    )

    def assign_slices(counts_df: DataFrame) -> DataFrame:
        return with_columns(
            bucketizer.transform(counts_df), {SLICE_COLUMN: f"int({SLICE_COLUMN})"}
        )

    if num_tasks <= 1:
        return assign_slices(aggregate(scores, [*keys, "score"], CLASS_COUNTS))
    frequent_scores = sorted(
        {edge for edge, next_edge in pairwise(edges) if edge == next_edge}
    )
    partitioned_df = assign_slices(
        _preaggregate_frequent_scores(scores, keys, frequent_scores)
    ).repartition(num_tasks, SLICE_COLUMN, *keys)
    return aggregate(
        partitioned_df,
        [*keys, "score", SLICE_COLUMN],
        {name: f"sum({name})" for name in CLASS_COUNTS},
    )


def _preaggregate_frequent_scores(
    scores: DataFrame, keys: Sequence[str], frequent_scores: list[float]
) -> DataFrame:
    """Pre-aggregate class counts per group for ``frequent_scores``. Other rows stay unaggregated, with 0/1 counts."""
    indicator_exprs = {
        "churners": "bigint(actual_churn <=> 1)",
        "stayers": "bigint(actual_churn <=> 0)",
    }
    # Normalise -0.0 so that it falls in the same slice as 0.0.
    per_row_df = scores.selectExpr(
        *keys,
        "IF(score = 0, abs(score), score) AS score",
        *alias_expressions(indicator_exprs),
    )
    if not frequent_scores:
        return per_row_df
    is_frequent = (
        (F.col("score") + 0.0)
        .isin([score + 0.0 for score in frequent_scores])
        .eqNullSafe(True)
    )
    return per_row_df.filter(~is_frequent).unionByName(
        aggregate(scores.filter(is_frequent), [*keys, "score"], CLASS_COUNTS)
    )


def _compute_auc_with_sums(
    scores: DataFrame, keys: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Compute the exact AUC and total the ``sums`` expressions over the per-score class counts."""
    slice_keys = [SLICE_COLUMN, *keys]
    counts_df = count_classes_with_slices(scores, keys)
    slices_df = aggregate(
        with_columns(counts_df, {"won": _concordant_pairs_expr(slice_keys), **sums}),
        slice_keys,
        _total_exprs(sums),
    )
    return compute_auc_from_slices(slices_df, keys, sums)


def compute_exact_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the area under the ROC curve, counting ties as 0.5. The AUC is null if either class is absent.

    Concordant pairs are counted within each slice of the sorted scores and then across slices.
    """
    return _compute_auc_with_sums(scores, keys, {})


def compute_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute exact AUC, log-loss, confusion matrix counts and rates in a single pass over the scores.

    If ``threshold`` is a column, it must be one of the grouping keys.
    """
    flagged = is_flagged("score", threshold)
    sums = {
        "loss": f"churners * {row_log_loss('score', '1')} + stayers * {row_log_loss('score', '0')}",
        "tp": f"IF({flagged}, churners, 0)",
        "fp": f"IF({flagged}, stayers, 0)",
        "fn": f"IF({flagged}, 0, churners)",
        "tn": f"IF({flagged}, 0, stayers)",
    }
    metrics_df = _compute_auc_with_sums(scores, keys, sums)
    return with_columns(
        metrics_df, {"log_loss": "loss / (churners + stayers)", **RATES}
    ).drop("loss")


def compute_approximate_auc(
    scores: DataFrame, keys: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate the AUC to within ``max_error``, shuffling only one quantile sketch per task, group and class.

    Each class is summarised by evenly spaced quantiles, which adapt to skewed score distributions.
    Quantile spacing and sketch error each shift a class's distribution by at most ``max_error / 5``,
    and the AUC error is bounded by the sum of the four shifts.
    """
    num_quantiles = math.ceil(2.5 / max_error)
    accuracy = math.ceil(5 / max_error)
    percentiles = ", ".join(
        f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles)
    )
    sketches_df = aggregate(
        scores,
        [*keys, "actual_churn"],
        {
            "size": "count(*)",
            "quantiles": f"percentile_approx(score, array({percentiles}), {accuracy})",
        },
    )
    class_size_exprs = {
        f"size{label}": f"max(IF(actual_churn = {label}, size, 0))" for label in (0, 1)
    }
    counts_df = aggregate(
        sketches_df.selectExpr("*", "explode(quantiles) AS score"),
        [*keys, "score"],
        CLASS_COUNTS | class_size_exprs,
    )
    return aggregate(
        with_columns(counts_df, {"won": _concordant_pairs_expr(keys)}),
        keys,
        {
            "churners": "max(size1)",
            "stayers": "max(size0)",
            "auc_estimate": "try_divide(sum(won), sum(churners) * sum(stayers))",
        },
    )


def compute_curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as an inclusive threshold."""
    counts_df = aggregate(scores, [*keys, "score"], CLASS_COUNTS)
    cumulative_df = with_columns(
        with_running_totals(counts_df, keys, ["score"], ["churners", "stayers"]),
        {
            "tp": "churners_total - churners_before",
            "fp": "stayers_total - stayers_before",
        },
    )
    rate_exprs = {
        "precision": "tp / (tp + fp)",
        "true_positive_rate": "try_divide(tp, churners_total)",
        "false_positive_rate": "try_divide(fp, stayers_total)",
    }
    return cumulative_df.selectExpr(
        *keys, "score", "tp", "fp", *alias_expressions(rate_exprs)
    )


def compute_model_disagreement(
    df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count how often ``p_tree`` and ``p_net`` predict different classes, and which is correct in those cases."""
    tree_flag = is_flagged("p_tree", threshold)
    net_flag = is_flagged("p_net", threshold)
    return aggregate(
        df,
        keys,
        {
            "both_flag": f"count_if({tree_flag} AND {net_flag})",
            "tree_only": f"count_if({tree_flag} AND NOT {net_flag})",
            "net_only": f"count_if({net_flag} AND NOT {tree_flag})",
            "neither_flags": f"count_if(NOT {tree_flag} AND NOT {net_flag})",
            "tree_right": f"count_if({tree_flag} != {net_flag} AND int({tree_flag}) = actual_churn)",
            "net_right": f"count_if({tree_flag} != {net_flag} AND int({net_flag}) = actual_churn)",
            "mean_abs_difference": "avg(abs(p_tree - p_net))",
        },
    )
