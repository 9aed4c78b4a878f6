"""Validate and clean raw customer attributes, and derive row-level features."""

from pyspark.sql import DataFrame

from stayscope.functions import features
from stayscope.functions.cleaning import (
    fill_missing_category,
    finite_or_null,
    finite_or_zero,
    has_training_label,
    is_finite,
    parse_decimal,
    parse_training_label,
)
from stayscope.functions.expressions import (
    double,
    alias_expressions,
    string_literals,
    with_columns,
)
from stayscope.operators.quantiles import compute_exact_quantile
from stayscope.operators.reshape import stack
from stayscope.schema import CATEGORICAL_COLUMNS, DOMAINS, NUMERIC_COLUMNS


def labelled(df: DataFrame) -> DataFrame:
    """Keep rows whose ``churn`` is exactly Yes or No, and encode the label as 1 or 0."""
    return with_columns(
        df.filter(has_training_label("churn")), {"churn": parse_training_label("churn")}
    )


def get_unlabelled_rows(df: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`labelled`, unchanged except for an added ``reason`` column."""
    return df.filter(f"NOT {has_training_label('churn')}").selectExpr(
        "*", "IF(churn IS NULL, 'missing label', 'invalid label') AS reason"
    )


def _with_parsed_total(df: DataFrame) -> DataFrame:
    """Parse ``total_charges`` in a separate projection, so later steps do not re-parse it on every reference."""
    return with_columns(df, {"total_charges": parse_decimal("total_charges")})


def parse_numeric_columns(df: DataFrame) -> DataFrame:
    """Parse the numeric columns, replacing unparseable or non-finite values with null."""
    return with_columns(
        _with_parsed_total(df), {name: finite_or_null(name) for name in NUMERIC_COLUMNS}
    )


def clean(df: DataFrame) -> DataFrame:
    """Replace missing, unparseable or non-finite numbers with 0, and null categories with '0'."""
    return with_columns(
        _with_parsed_total(df),
        {name: finite_or_zero(name) for name in NUMERIC_COLUMNS}
        | {name: fill_missing_category(name) for name in CATEGORICAL_COLUMNS},
    )


def with_row_features(df: DataFrame) -> DataFrame:
    """Clean raw attributes and add the 24 row-level features."""
    return with_columns(
        with_columns(clean(df), features.BASE_FEATURES),
        features.VALUE_FEATURES
        | features.SERVICE_FEATURES
        | features.CONTRACT_FEATURES
        | features.LIFE_STAGE_FEATURES
        | features.RISK_FEATURES,
    )


def fill_with_medians(df: DataFrame) -> DataFrame:
    """Return each customer's numeric columns imputed with exact medians, plus a count of imputed values."""
    parsed_df = parse_numeric_columns(df)
    medians = compute_exact_quantile(parsed_df, NUMERIC_COLUMNS, 0.5)
    impute_exprs = {
        name: f"coalesce(double({name}), {double(medians.get(name, 0))})"
        for name in NUMERIC_COLUMNS
    }
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in NUMERIC_COLUMNS)
    return parsed_df.selectExpr(
        "customer_id",
        *alias_expressions(impute_exprs),
        f"{null_count_expr} AS filled_values",
    )


def find_bad_values(subscribers_df: DataFrame) -> DataFrame:
    """Return one row per customer and column whose value is missing or outside its domain."""
    validation_rules = {
        name: f"{name} IN ({string_literals(values)})"
        for name, values in DOMAINS.items()
    } | {
        "senior_citizen": "senior_citizen IN (0, 1)",
        "tenure": "tenure >= 0",
        "monthly_charges": f"{is_finite('monthly_charges')} AND monthly_charges >= 0",
        "total_charges": is_finite(parse_decimal("total_charges")),
    }
    problem_exprs = {
        name: f"CASE WHEN {name} IS NULL THEN 'missing' WHEN {condition} THEN NULL ELSE 'invalid' END"
        for name, condition in validation_rules.items()
    }
    return stack(
        subscribers_df, problem_exprs, ["customer_id"], "column_name", "problem"
    ).filter("problem IS NOT NULL")
