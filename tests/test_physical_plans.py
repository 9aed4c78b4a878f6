"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from stayscope.models.preprocessing import Preprocessor
from stayscope.operators.uploads import resolve_file_layouts, parse_lines
from stayscope.plans import evaluation, features, insights, preparation, production
from stayscope.schema import FEATURE_NAMES, SUBSCRIBERS
from stayscope.sources.tables import read_table
from tests.comparison import get_physical_plan

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize(
    "query",
    [
        features.risk_features,
        features.peer_features,
        preparation.standard_scale,
        preparation.class_weights,
    ],
    ids=lambda query: query.__name__,
)
def test_fitted_statistics_are_applied_without_shuffle(spark, sample_dir, query):
    assert not re.search(
        "Exchange|Join|Window|EvalPython", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        insights.segment_churn,
        evaluation.model_comparison,
        evaluation.threshold_impact,
        evaluation.approx_roc_auc,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_scan_source_table_once(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(production.blend_scores(spark, sample_dir))
    assert "ReadSchema: struct<score_id:bigint,p_tree:double,p_net:double>" in plan
    assert "In(churn, [No,Yes])" in get_physical_plan(
        insights.churn_by_tenure_and_contract(spark, sample_dir)
    )


def test_wide_projections_stay_under_jit_method_size_limit(spark, sample_dir, capsys):
    subscribers_df, lines_df = (
        read_table(spark, sample_dir, name) for name in ("subscribers", "upload_lines")
    )
    features_df = (
        Preprocessor.fit(subscribers_df)
        .transform(subscribers_df)
        .select("customer_id", *FEATURE_NAMES)
    )
    for df in (
        features_df,
        parse_lines(lines_df, resolve_file_layouts(lines_df, SUBSCRIBERS), SUBSCRIBERS),
    ):
        df.collect()
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < JIT_METHOD_SIZE_LIMIT
        )
