"""Boundary tests for row-level expressions against hand-computed values."""

import csv
import math
from itertools import product

import pytest
from stayscope.functions.cleaning import parse_decimal, utc_date
from stayscope.functions.csv_fields import parse_csv_fields, get_field_text
from stayscope.functions.decisions import decision_columns, verdict_columns
from stayscope.functions.expressions import double, alias_expressions, text
from stayscope.operators.cleaning import with_row_features
from stayscope.schema import ADD_ONS, SUBSCRIBERS
from stayscope.sources.tables import create_small_dataframe
from tests.builders import customer, make_dataframe


def evaluate_expressions(spark, expressions, rows, **schema):
    return [
        tuple(row)
        for row in create_small_dataframe(spark, rows, schema)
        .selectExpr(*expressions)
        .collect()
    ]


def test_row_features_at_boundary_values(spark):
    month_to_month_senior = {
        "senior_citizen": 1,
        "contract": "Month-to-month",
        "tenure": 3,
    }
    cases = [
        (
            {"tenure": 0, "total_charges": " "},
            {
                "avg_monthly_spend": 0,
                "spend_to_tenure_ratio": 50,
                "tenure_group": None,
                "spend_increase_recently": 0,
            },
        ),
        ({"tenure": 0, "total_charges": "-5"}, {"spend_increase_recently": 1}),
        (
            {"tenure": 12, "monthly_charges": 99.0},
            {
                "tenure_group": "New",
                "is_new_customer": 1,
                "risk_factor_count": 1,
                "customer_segment": "Standard",
            },
        ),
        (
            {"tenure": 13},
            {"tenure_group": "Growing", "is_new_customer": 0, "is_at_risk_period": 1},
        ),
        ({"tenure": 23}, {"contract_month": 12, "contract_ending_risk": 1}),
        ({"tenure": 24}, {"tenure_group": "Growing", "contract_ending_risk": 0}),
        (
            {"tenure": 25},
            {"tenure_group": "Established", "customer_segment": "LowEngagementLoyal"},
        ),
        ({"tenure": 60}, {"tenure_group": "Loyal"}),
        (
            {"tenure": 2**31 - 1, "monthly_charges": 1e308},
            {"tenure_group": "Veteran", "customer_value_score": 0},
        ),
        ({"tenure": -1}, {"contract_ending_risk": 1}),
        ({"tenure": -(2**31)}, {"tenure_group": None, "is_new_customer": 1}),
        (
            month_to_month_senior | {"monthly_charges": 70.0},
            {"customer_segment": "SeniorFlexible"},
        ),
        (
            month_to_month_senior | {"monthly_charges": 70.01},
            {"customer_segment": "HighRiskNew"},
        ),
        (
            dict.fromkeys(ADD_ONS, "No internet service"),
            {"num_premium_services": 0, "price_per_service": 50},
        ),
        (
            dict.fromkeys(ADD_ONS, "Yes"),
            {"num_premium_services": 6, "service_utilization_rate": 1},
        ),
        (
            {"internet_service": "Satellite", "contract": None},
            {"service_bundle": "Unknown", "contract_month": None},
        ),
        (
            {"monthly_charges": -1.0, "payment_method": None},
            {"value_retention_score": 0, "auto_payment": 0},
        ),
    ]
    rows = with_row_features(
        make_dataframe(
            spark, [customer(**overrides) for overrides, _ in cases], SUBSCRIBERS
        )
    ).collect()
    for row, (overrides, expected) in zip(rows, cases, strict=True):
        assert {name: row[name] for name in expected} == expected, overrides


def test_parse_decimal_accepts_only_decimal_strings(spark):
    valid_cases = {"12": 12, " 7.5 ": 7.5, "-.5": -0.5, "5.": 5, "+1.2e+03": 1200}
    invalid_cases = dict.fromkeys(
        [
            "",
            " ",
            "$84.20",
            "1,204.50",
            "NaN",
            "inf",
            "1d",
            "0x1p3",
            "5\n",
            "\t5",
            "1e",
            None,
        ]
    )
    cases = valid_cases | invalid_cases
    assert evaluate_expressions(
        spark, [parse_decimal("v")], zip(cases), v="string"
    ) == list(zip(cases.values()))


def test_decisions_and_risk_levels(spark):
    columns = decision_columns("p")
    scores = [0.35, 0.36, 0.55, 0.56, 0.75, None]
    assert evaluate_expressions(
        spark,
        [columns["predicted_churn"], columns["risk_level"]],
        zip(scores),
        p="double",
    ) == [
        (0, "Low Risk"),
        (0, "Medium Risk"),
        (0, "High Risk"),
        (1, "High Risk"),
        (1, "Very High Risk"),
        (None, None),
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        decision_columns("p", 55)


def test_verdict_columns_assign_confusion_matrix_labels(spark):
    pairs = [(1, 1), (0, 0), (1, 0), (0, 1), (1, None)]
    actual = evaluate_expressions(
        spark,
        alias_expressions(verdict_columns()),
        pairs,
        predicted_churn="int",
        actual_churn="int",
    )
    assert actual == [
        (True, "TP"),
        (True, "TN"),
        (False, "FP"),
        (False, "FN"),
        (False, "Unknown"),
    ]


def test_sql_literals_round_trip(spark):
    strings = [
        "",
        "plain text",
        "it's",
        "a\\",
        "${env:HOME}",
        "two\nlines",
        "\U0001f600",
        "--",
    ]
    numbers = [0.55, -1e-300, 1 / 3, math.inf]
    assert tuple(
        spark.range(1).selectExpr(*map(text, strings), *map(double, numbers)).first()
    ) == (*strings, *numbers)


def test_dates_are_in_utc(spark):
    dates = evaluate_expressions(
        spark,
        [f"string({utc_date('timestamp_micros(at)')})"],
        zip([-1, 0, 86399999999]),
        at="bigint",
    )
    assert dates == [("1969-12-31",), ("1970-01-01",), ("1970-01-01",)]


def test_parse_csv_fields_matches_strict_reference_for_all_short_lines(spark):
    def parse_strict(line):
        """Parse the line with the csv module, returning None if the fields cannot be serialized back to it."""
        fields = next(csv.reader([line])) or [""]
        quoting_variants = [
            ['"' + f.replace('"', '""') + '"', *([] if {'"', ","} & set(f) else [f])]
            for f in fields
        ]
        return fields if line in map(",".join, product(*quoting_variants)) else None

    lines = [
        "".join(chars) for length in range(8) for chars in product('a",', repeat=length)
    ]
    unescape_expr = f"transform(fields, (field, at) -> coalesce({get_field_text('fields', 'at')}, ''))"
    parsed_df = create_small_dataframe(
        spark, zip(lines), {"line": "string"}
    ).selectExpr(f"{parse_csv_fields('line')} AS fields")
    assert [row[0] for row in parsed_df.selectExpr(unescape_expr).collect()] == [
        parse_strict(line) for line in lines
    ]
