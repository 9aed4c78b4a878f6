"""Tests for metrics, threshold policies and early stopping against hand-computed and brute-force values."""

import re

import pytest
from pyspark.sql import functions as F

from stayscope.operators import evaluation, thresholds
from stayscope.operators.ordering import SLICE_COLUMN
from stayscope.operators.training_runs import (
    EarlyStoppingRule,
    find_early_stopping_points,
)
from stayscope.plans import production
from stayscope.plans.evaluation import approx_roc_auc, roc_auc
from stayscope.schema import TRAINING_LOG
from stayscope.sources.tables import create_small_dataframe
from tests.comparison import pairwise_auc, get_physical_plan


@pytest.fixture
def ten_rows(spark):
    scores = [0.95, 0.80, 0.70, 0.60, 0.55, 0.55, 0.40, 0.30, 0.20, 0.05]
    return create_small_dataframe(
        spark,
        zip(scores, [1, 1, 0, 1, 1, 0, 0, 1, 0, 0]),
        {"score": "double", "actual_churn": "int"},
    )


def make_score_distributions(spark, num_rows):
    """Generate uniform, tightly clustered, discretized and mostly tied scores for the same labels."""
    base_df = spark.range(num_rows, numPartitions=8).selectExpr(
        "rand(1) AS p", "int(rand(99) < p) AS actual_churn"
    )
    score_exprs = {
        "spread": "p",
        "crowded": "0.5 + p * 1e-9",
        "coarse": "floor(p * 3) / 3",
        "tied": "IF(p < 0.9, 0, p)",
    }
    return evaluation.unpivot_model_scores(base_df, score_exprs)


def test_metrics_match_hand_computed_values(ten_rows):
    actual = evaluation.compute_metrics(ten_rows, []).first().asDict()
    expected = {
        "auc": 0.78,
        "log_loss": 0.537482,
        "tp": 3,
        "fp": 1,
        "fn": 2,
        "tn": 4,
        "churners": 5,
        "stayers": 5,
    }
    assert actual == pytest.approx(
        expected | {"accuracy": 0.7, "precision": 0.75, "recall": 0.6, "f1": 2 / 3},
        abs=1e-6,
    )


def test_threshold_policies_match_hand_computed_values(ten_rows):
    sweep_df = thresholds.sweep_thresholds(ten_rows, [])
    assert thresholds.select_policy_thresholds(sweep_df, []).first() == (0.2, 0.2, 0.4)
    infeasible_constraints = thresholds.MetricConstraints(0.99, 0.99)
    assert thresholds.select_policy_thresholds(
        sweep_df, [], infeasible_constraints, infeasible_constraints
    ).first() == (0.2, 0.5, 0.2)
    assert thresholds.compute_business_impact(
        sweep_df, [], 0.7
    ).first() == pytest.approx((0.7, 1 / 3, -0.4, 2, 4, 2, 5))


def test_sweep_counts_every_row_and_recall_is_non_increasing(ten_rows):
    rows = sorted(thresholds.sweep_thresholds(ten_rows, []).collect())
    assert [row.threshold for row in rows] == list(thresholds.FULL_GRID)
    assert {row.tp + row.fp + row.fn + row.tn for row in rows} == {10}
    assert [row.recall for row in rows] == sorted(
        (row.recall for row in rows), reverse=True
    )


@pytest.mark.usefixtures("many_slices")
def test_exact_auc_matches_pairwise_auc(spark):
    scores_df = make_score_distributions(spark, 2000)
    expected = {
        model: pairwise_auc(pdf.score, pdf.actual_churn)
        for model, pdf in scores_df.toPandas().groupby("model")
    }
    actual = {
        row.model: row.auc
        for row in evaluation.compute_exact_auc(scores_df, ["model"]).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-12)


def test_exact_auc_shuffles_twice_without_skew_for_scores_near_zero(spark):
    scores_df = spark.range(40_000).selectExpr(
        "pow(rand(1), 9) * 1e-6 AS score", "int(id % 2) AS actual_churn"
    )
    plan = get_physical_plan(evaluation.compute_exact_auc(scores_df, []))
    assert re.findall(r"Exchange (\w+)\((\w+)", plan) == [
        ("hashpartitioning", SLICE_COLUMN),
        ("hashpartitioning", "score"),
    ]
    slice_sizes_df = (
        evaluation.count_classes_with_slices(scores_df, [])
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2 * 40_000 / 32


@pytest.mark.parametrize(("top_score", "expected"), [(0.85, 0.8), (0.7, 0.5)])
def test_blend_search_uses_grid_unless_it_yields_no_true_positives(
    spark, top_score, expected
):
    rows = [
        (score, score, label) for score, label in ((top_score, 1), (0.65, 1), (0.1, 0))
    ]
    scores_df = create_small_dataframe(
        spark, rows, {"p_tree": "double", "p_net": "double", "actual_churn": "int"}
    )
    assert [
        row.threshold
        for row in thresholds.search_blends(scores_df, grid=(0.8, 0.9)).collect()
    ] == [expected] * 5


def assert_close_aucs(estimates, exact):
    estimates, exact = sorted(estimates.collect()), sorted(exact.collect())
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    assert [row.auc_estimate for row in estimates] == pytest.approx(
        [row.auc for row in exact], abs=0.005
    )


def test_approximate_auc_is_within_tolerance_across_distributions(spark):
    scores_df = make_score_distributions(spark, 60_000)
    assert_close_aucs(
        evaluation.compute_approximate_auc(scores_df, ["model"]),
        evaluation.compute_exact_auc(scores_df, ["model"]),
    )


def test_approximate_auc_is_within_tolerance_on_edge_case_rows(spark, awkward_dir):
    assert_close_aucs(approx_roc_auc(spark, awkward_dir), roc_auc(spark, awkward_dir))


def test_explicit_threshold_overrides_stored_thresholds(spark, awkward_dir):
    rows = production.decide_with_stored_threshold(
        spark, awkward_dir, threshold=0.9
    ).collect()
    assert {row.threshold for row in rows} == {0.9}
    assert all(row.predicted_churn == (row.churn_probability > 0.9) for row in rows)


def test_early_stopping_measures_gain_from_last_accepted_best(spark):
    aucs = [0.5, 0.56, 0.62, 0.66, 0.7, 0.99]
    stopping_rule = EarlyStoppingRule(steps=2, min_gain=0.1)
    assert stopping_rule.stops_after(aucs) == 5
    assert stopping_rule.stops_after(aucs[:4]) is None
    rows = [
        (1, "net", epoch, "validation", auc, None)
        for epoch, auc in enumerate(aucs, start=1)
    ]
    assert find_early_stopping_points(
        create_small_dataframe(spark, rows, TRAINING_LOG), other=stopping_rule
    ).collect() == [(1, "net", 3, 0.62, 5)]


def test_early_stopping_tracks_patience_across_long_run(spark):
    log_df = spark.range(1, 400_000).selectExpr(
        "1L AS run_id",
        "'tree' AS model_name",
        "int(id) AS iteration",
        "'validation' AS data_split",
        "0.5D AS auc",
        "double(abs(id - 131060)) AS log_loss",
    )
    assert find_early_stopping_points(log_df).collect() == [
        (1, "tree", 131060, 0.0, 131090)
    ]


@pytest.mark.parametrize("tied", ["id % 1000 < 2", "id % 10 < 7"])
def test_scores_per_task_bounds_partition_size_without_changing_metrics(
    spark, monkeypatch, tied
):
    scores_df = spark.range(20_000).selectExpr(
        f"IF({tied}, array(0D, -0D, 0.7D)[id % 3], pmod(hash(id), 9000) / 9000) AS score",
        "int(hash(id, 1) > 0) AS actual_churn",
        "IF(id % 7 = 0, NULL, 'tree') AS model",
    )
    expected = {
        row.model: row.asDict()
        for row in evaluation.compute_metrics(scores_df, ["model"]).collect()
    }
    monkeypatch.setattr(evaluation, "_SCORES_PER_TASK", 1000)
    counts_df = evaluation.count_classes_with_slices(scores_df, ["model"])
    assert (
        max(
            row["count"]
            for row in counts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 2000
    )
    actual = {
        row.model: row.asDict()
        for row in evaluation.compute_metrics(scores_df, ["model"]).collect()
    }
    assert actual == {
        model: pytest.approx(metrics, abs=1e-12) for model, metrics in expected.items()
    }
