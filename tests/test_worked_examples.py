"""Tests that compare reports on a small synthetic dataset with hand-calculated results."""

from datetime import timedelta
from math import nan

import pytest

from stayscope.plans import evaluation, ingestion, insights, production
from stayscope.schema import CUSTOMERS
from tests.builders import START_TIME, customer, write_data_dir

ROLLING_CONTRACT = "Month-to-month"

# All four share one service bundle, whose mean charge is (100 + 50 + 50 + 0) / 4 = 50.
SUBSCRIBERS = [
    customer(
        "a", tenure=3, monthly_charges=100.0, contract=ROLLING_CONTRACT, churn="Yes"
    ),
    customer("b", churn="Yes"),
    customer("c"),
    customer(
        "d",
        tenure=-1,
        monthly_charges=nan,
        contract=None,
        total_charges=" ",
        churn="yes",
    ),
]

# score_id, customer_id, day offset and p_tree. Score 2 is delivered twice.
SCORES = [
    (1, "a", 0, 0.2),
    (2, "a", 1, 0.6),
    (2, "a", 1, 0.6),
    (3, "a", 2, 1.5),
    (4, "b", 0, 0.9),
    (5, "c", 0, 0.55),
]
SCORES += [(6, None, 0, 0.35)]

# outcome_id, customer_id, day offset and churn.
OUTCOMES = [
    (1, "a", 5, "1"),
    (2, "a", 4, "No"),
    (3, "a", 6, "Pending"),
    (4, "b", 1, "Yes"),
    (5, "b", 1, "0"),
]
OUTCOMES += [(6, "c", 0, "No"), (7, None, 0, "Yes")]

# customer_id, actual_churn, p_tree and p_net.
HELD_OUT = [
    ("a", 1, 0.9, 0.8),
    ("b", 1, 0.3, 0.6),
    ("c", 0, 0.6, 0.2),
    ("c", 0, 0.6, 0.1),
    ("x", 0, 0.4, 0.7),
]
HELD_OUT += [("c", 0, 0.2, None), ("a", None, 0.9, 0.9)]

HEADER, LINE = ",".join(CUSTOMERS), "," * 19
FILES = {
    "new/good.csv": [f",{HEADER}", f"0,{LINE}", LINE, f'"open,{LINE}'],
    "raw/bad.csv": [HEADER.replace("gender", "tenure"), LINE],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    def make_timestamp(day_offset: int):
        return START_TIME + timedelta(days=day_offset)

    rows_by_table = {
        "subscribers": SUBSCRIBERS,
        "live_scores": [
            {
                "score_id": score_id,
                "customer_id": customer_id,
                "scored_at": make_timestamp(day),
                "p_tree": p,
                "model_version": "v",
            }
            for score_id, customer_id, day, p in SCORES
        ],
        "churn_outcomes": [
            {
                "outcome_id": outcome_id,
                "customer_id": customer_id,
                "observed_at": make_timestamp(day),
                "churn": churn,
            }
            for outcome_id, customer_id, day, churn in OUTCOMES
        ],
        "holdout_scores": [
            {
                "customer_id": customer_id,
                "actual_churn": label,
                "p_tree": p_tree,
                "p_net": p_net,
                "model_version": "v",
            }
            for customer_id, label, p_tree, p_net in HELD_OUT
        ],
        "upload_lines": [
            {"file_path": path, "line_no": line_no, "line_text": line}
            for path, lines in FILES.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    }
    return write_data_dir(tmp_path_factory.mktemp("worked"), rows_by_table)


# Maps each query to a filter predicate and the rows expected after filtering.
EXAMPLES = {
    insights.segment_churn: (
        "true",
        [("HighRiskNew", 1, 1, 1, 3, 2), ("Standard", 2, 1, 0.5, 1, 1)],
    ),
    insights.churn_by_attribute: (
        "column_name IN ('contract', 'gender')",
        [
            ("contract", ROLLING_CONTRACT, 1, 1, 1, 1.5),
            ("contract", "One year", 2, 1, 0.5, 0.75),
        ]
        + [("gender", "Female", 3, 2, 2 / 3, 1)],
    ),
    insights.churn_by_tenure_and_contract: (
        "true",
        [
            ("Growing", "One year", 2, 1, 0.5, 50),
            ("New", ROLLING_CONTRACT, 1, 1, 1, 100),
        ],
    ),
    insights.retention_targets: (
        "true",
        [("a", 1, 0.6, 100, 60), ("b", 2, 0.9, 50, 45)],
    ),
    insights.revenue_at_risk: (
        "true",
        [
            ("0", "Unscored", 1, 0, None),
            (ROLLING_CONTRACT, "High Risk", 1, 100, 60),
            ("One year", "High Risk", 1, 50, 27.5),
            ("One year", "Very High Risk", 1, 50, 45),
        ],
    ),
    # The tree model's (false positives, false negatives) are (3, 0) at threshold 0.2, (0, 1) at 0.6 and (2, 1) at 0.5.
    evaluation.cost_optimal_threshold: (
        "model = 'tree'",
        [
            ("v", "tree", 2, 0.6, 0, 1, 2, 2),
            ("v", "tree", 5, 0.2, 3, 0, 3, 4),
            ("v", "tree", 10, 0.2, 3, 0, 3, 9),
        ],
    ),
    evaluation.model_disagreement: (
        "true",
        [("v", 1, 2, 2, 0, 1, 3, (0.1 + 0.3 + 0.4 + 0.5 + 0.3) / 5)],
    ),
    evaluation.metrics_by_contract: (
        "true",
        [
            ("v", "net", "0", 0, 1, 0, 0, 0, 0, 0),
            ("v", "net", ROLLING_CONTRACT, 1, 0, 0, 0, 1, 1, 1),
            ("v", "net", "One year", 1, 0, 0, 2, 1, 1, 1),
            ("v", "tree", "0", 0, 0, 0, 1, 0, 0, 0),
            ("v", "tree", ROLLING_CONTRACT, 1, 0, 0, 0, 1, 1, 1),
            ("v", "tree", "One year", 0, 2, 1, 1, 0, 0, 0),
        ],
    ),
    evaluation.roc_curve: (
        "model = 'tree'",
        [
            ("v", "tree", 0.2, 2, 4, 2 / 6, 1, 1),
            ("v", "tree", 0.3, 2, 3, 2 / 5, 1, 0.75),
            ("v", "tree", 0.4, 1, 3, 1 / 4, 0.5, 0.75),
            ("v", "tree", 0.6, 1, 2, 1 / 3, 0.5, 0.5),
            ("v", "tree", 0.9, 1, 0, 1, 0.5, 0),
        ],
    ),
    production.risk_tier_summary: (
        "true",
        [
            ("v", "High Risk", 2, 2, 1, 0.575, 0.4),
            ("v", "Low Risk", 2, 1, 0, 0.275, 0.4),
            ("v", "Very High Risk", 1, 1, 1, 0.9, 0.2),
        ],
    ),
    production.prediction_outcomes: (
        "true",
        [
            (1, "a", 0, 1, False, "FN"),
            (2, "a", 1, 1, True, "TP"),
            (4, "b", 1, 0, False, "FP"),
            (5, "c", 0, 0, True, "TN"),
            (6, None, 0, None, False, "Unknown"),
        ],
    ),
    ingestion.validate_subscribers: (
        "true",
        [("d", "churn", "invalid"), ("d", "contract", "missing")]
        + [
            ("d", name, "invalid")
            for name in ("monthly_charges", "tenure", "total_charges")
        ],
    ),
    ingestion.check_upload_files: (
        "true",
        [
            ("new/good.csv", "", "", 1, True, 3, 2),
            ("raw/bad.csv", "churn,gender", "tenure", 0, False, 1, 0),
        ],
    ),
}


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_worked_example(spark, tables, query):
    predicate, expected = EXAMPLES[query]
    assert sorted(map(tuple, query(spark, tables).filter(predicate).collect())) == [
        pytest.approx(row) for row in expected
    ]
