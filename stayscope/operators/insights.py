"""Churn and revenue metrics by segment, attribute and risk level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.cleaning import (
    fill_missing_category,
    finite_or_zero,
    safe_divide,
    parse_training_label,
)
from stayscope.functions.decisions import DEFAULT_THRESHOLD, is_flagged, risk_level
from stayscope.functions.expressions import aggregate, text, with_columns
from stayscope.operators.cleaning import clean, labelled, with_row_features
from stayscope.operators.ordering import over, get_top_n
from stayscope.operators.reshape import aggregate_columns
from stayscope.schema import CATEGORICAL_COLUMNS

CAMPAIGN_SIZE = 500

_CHURN_RATE_AGGS = {
    "customers": "count(*)",
    "churners": "sum(churn)",
    "churn_rate": "sum(churn) / count(*)",
}


def compute_class_distribution(subscribers: DataFrame) -> DataFrame:
    """Compute the count and share of each class, treating missing and invalid labels as separate classes."""
    label_class = """CASE WHEN churn = 'Yes' THEN 'churned' WHEN churn = 'No' THEN 'stayed'
        WHEN churn IS NULL THEN 'missing' ELSE 'invalid' END"""
    classes_df = subscribers.selectExpr(f"{label_class} AS label_class")
    return aggregate(classes_df, ["label_class"], {"customers": "count(*)"}).selectExpr(
        "*", f"customers / sum(customers) {over([])} AS share"
    )


def churn_by_segment(subscribers: DataFrame) -> DataFrame:
    """Compute the churn rate, mean risk factor count and mean spend relative to peers per customer segment.

    Peers include unlabelled customers. The peer ratio's denominator is constant within a service
    bundle, so a single scan that pre-aggregates to at most 28 (segment, bundle) groups is enough.
    """
    features_df = with_columns(
        with_row_features(subscribers), {"churn": parse_training_label("churn")}
    )
    segment_bundle_df = aggregate(
        features_df,
        ["customer_segment", "service_bundle"],
        {
            "peers": "count(*)",
            "peer_charges": "sum(monthly_charges)",
            "customers": "count(churn)",
            "churners": "sum(churn)",
            "charges": "sum(IF(churn IS NULL, 0, monthly_charges))",
            "risk_factors": "sum(IF(churn IS NULL, 0, risk_factor_count))",
        },
    )
    window = over(["service_bundle"])
    peer_means_df = with_columns(
        segment_bundle_df,
        {"peer_mean": f"sum(peer_charges) {window} / sum(peers) {window}"},
    )
    return aggregate(
        peer_means_df.filter("customers > 0"),
        ["customer_segment"],
        {
            "customers": "sum(customers)",
            "churners": "sum(churners)",
            "churn_rate": "sum(churners) / sum(customers)",
            "mean_risk_factor_count": "sum(risk_factors) / sum(customers)",
            "mean_spend_vs_peer": f"sum({safe_divide('charges', 'peer_mean')}) / sum(customers)",
        },
    )


def churn_by_category(subscribers: DataFrame) -> DataFrame:
    """Compute the churn rate and its lift over the overall rate for each value of each categorical column."""
    cleaned_df = clean(labelled(subscribers))
    overall_rate = cleaned_df.agg(F.avg("churn")).scalar()
    rates_df = aggregate_columns(
        cleaned_df,
        CATEGORICAL_COLUMNS,
        _CHURN_RATE_AGGS,
        by=["value"],
        name="column_name",
    )
    return rates_df.withColumnRenamed("value", "category").withColumn(
        "lift", F.try_divide("churn_rate", overall_rate)
    )


def churn_by_tenure_and_contract(subscribers: DataFrame) -> DataFrame:
    """Compute the churn rate and lost monthly charges by tenure group and contract type."""
    df = with_columns(
        with_row_features(labelled(subscribers)),
        {"tenure_group": "coalesce(tenure_group, 'None')"},
    )
    lost_charges_agg = {
        "lost_monthly_charges": "sum(IF(churn = 1, monthly_charges, 0))"
    }
    return aggregate(
        df, ["tenure_group", "contract"], _CHURN_RATE_AGGS | lost_charges_agg
    )


def _select_billing_columns(subscribers: DataFrame) -> DataFrame:
    return subscribers.selectExpr(
        "customer_id",
        f"{fill_missing_category('contract')} AS contract",
        f"{finite_or_zero('monthly_charges')} AS monthly_charges",
    )


def select_retention_targets(
    subscribers: DataFrame,
    risks: DataFrame,
    max_targets: int = CAMPAIGN_SIZE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the flagged customers with the highest expected monthly loss.

    ``risks`` has one ``churn_probability`` per customer, so the join has no hot keys.
    """
    candidates_df = (
        _select_billing_columns(subscribers)
        .join(risks.filter(is_flagged("churn_probability", threshold)), "customer_id")
        .selectExpr("*", "churn_probability * monthly_charges AS expected_loss")
    )
    return get_top_n(
        candidates_df,
        [F.desc("expected_loss"), "customer_id"],
        max_targets,
        "target_rank",
    ).select(
        "customer_id",
        "target_rank",
        "churn_probability",
        "monthly_charges",
        "expected_loss",
    )


def compute_revenue_at_risk(
    subscribers: DataFrame, risks: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Sum monthly revenue and expected loss by contract and risk level, grouping unscored customers separately."""
    level_expr = (
        f"coalesce({risk_level('churn_probability', threshold)}, {text('Unscored')})"
    )
    return aggregate(
        _select_billing_columns(subscribers)
        .join(risks, "customer_id", "left")
        .selectExpr("*", f"{level_expr} AS risk_level"),
        ["contract", "risk_level"],
        {
            "customers": "count(*)",
            "monthly_revenue": "sum(monthly_charges)",
            "expected_loss": "sum(churn_probability * monthly_charges)",
        },
    )
