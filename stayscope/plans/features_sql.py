"""DuckDB SQL for the feature engineering queries."""

from stayscope.schema import ADD_ONS, CATEGORICAL_COLUMNS

DECIMAL_TEXT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
PARSED_TOTAL = f"CASE WHEN regexp_full_match(total_charges, ' *{DECIMAL_TEXT} *') THEN TRY_CAST(total_charges AS DOUBLE) END"


def finite_or_default(expr: str, default: str = "0") -> str:
    """Build a SQL expression that replaces null, NaN and infinite values with ``default``."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} ELSE {default} END"


def clean_table_sql(table: str) -> str:
    """Build a query that parses total charges and fills null or non-finite attributes with zero."""
    return f"""SELECT * REPLACE (
        coalesce(senior_citizen, 0) AS senior_citizen, coalesce(tenure, 0) AS tenure,
        {finite_or_default("monthly_charges")} AS monthly_charges, {finite_or_default(PARSED_TOTAL)} AS total_charges,
        {", ".join(f"coalesce({column}, '0') AS {column}" for column in CATEGORICAL_COLUMNS)})
    FROM {table}"""


def _row_features_sql(table: str) -> str:
    return f"""SELECT * EXCLUDE (t, m, k),
        total_charges / if(t = 0, 1, t) AS avg_monthly_spend,
        {finite_or_default("m * t")} AS customer_value_score,
        k AS num_premium_services,
        (internet_service = 'Fiber optic')::INT AS has_fiber_optic,
        (internet_service = 'DSL')::INT AS has_dsl,
        CASE contract WHEN 'Month-to-month' THEN 1 WHEN 'One year' THEN 12 WHEN 'Two year' THEN 24 END
            AS contract_month,
        (payment_method LIKE '%automatic%')::INT AS auto_payment,
        (payment_method LIKE '%automatic%' AND paperless_billing = 'Yes')::INT AS paperless_auto,
        CASE WHEN t <= 0 THEN NULL WHEN t <= 12 THEN 'New' WHEN t <= 24 THEN 'Growing'
            WHEN t <= 36 THEN 'Established' WHEN t <= 48 THEN 'Mature' WHEN t <= 60 THEN 'Loyal'
            ELSE 'Veteran' END AS tenure_group,
        (t <= 12)::INT AS is_new_customer,
        (t BETWEEN 13 AND 24)::INT AS is_at_risk_period,
        coalesce(CASE phone_service
            WHEN 'No' THEN CASE internet_service
                WHEN 'No' THEN 'Basic' WHEN 'DSL' THEN 'DSLOnly' WHEN 'Fiber optic' THEN 'FiberOnly' END
            WHEN 'Yes' THEN CASE internet_service
                WHEN 'No' THEN 'PhoneOnly' WHEN 'DSL' THEN 'DSLBundle' WHEN 'Fiber optic' THEN 'FiberBundle' END
            END, 'Unknown') AS service_bundle,
        m / if(t = 0, 1, t) AS spend_to_tenure_ratio,
        {finite_or_default("total_charges / (m + 1)")} AS value_retention_score,
        (senior_citizen = 1 AND dependents = 'Yes')::INT AS senior_with_dependents,
        (partner = 'Yes' AND dependents = 'No')::INT AS partner_no_dependents,
        (contract = 'Month-to-month' OR (t::BIGINT + 1) % 12 = 0)::INT AS contract_ending_risk,
        m / greatest(k, 1) AS price_per_service,
        k / 6 AS service_utilization_rate,
        (paperless_billing = 'Yes')::INT + (contract = 'Month-to-month')::INT
            + (payment_method = 'Electronic check')::INT + (t < 12)::INT + (k = 0)::INT AS risk_factor_count,
        {finite_or_default("t * m / 100")} AS tenure_spend_interaction,
        2 * (contract = 'Month-to-month')::INT + (paperless_billing = 'Yes')::INT AS contract_risk_score,
        if(t = 0, total_charges < 0, m > total_charges / t)::INT AS spend_increase_recently,
        CASE WHEN t < 12 AND m > 70 THEN 'HighRiskNew' WHEN t > 24 AND k < 2 THEN 'LowEngagementLoyal'
            WHEN contract = 'Month-to-month' AND senior_citizen = 1 THEN 'SeniorFlexible'
            ELSE 'Standard' END AS customer_segment
    FROM (
        SELECT *, tenure AS t, monthly_charges AS m, {" + ".join(f"({column} = 'Yes')::INT" for column in ADD_ONS)} AS k
        FROM ({clean_table_sql(table)}))"""


def _peer_features_sql(table: str) -> str:
    overall_mean_charges = "(SELECT avg(monthly_charges) FROM own_features)"
    return f"""SELECT * EXCLUDE (peer_mean),
        (tenure < 6 AND monthly_charges > (SELECT quantile_cont(monthly_charges, 0.75) FROM own_features))::INT
            AS high_value_new,
        {finite_or_default(f"monthly_charges / coalesce(peer_mean, {overall_mean_charges})")} AS spend_vs_peer,
        {finite_or_default("tenure / (SELECT avg(tenure) FROM own_features)")} AS tenure_vs_peer
    FROM {table} LEFT JOIN peer_means USING (service_bundle)"""


DEDUPLICATED_REQUESTS = "(SELECT DISTINCT * FROM score_requests)"

WITH_FEATURES = f"""WITH own_features AS ({_row_features_sql("subscribers")}),
peer_means AS (SELECT service_bundle, avg(monthly_charges) AS peer_mean FROM own_features GROUP BY 1),
features AS ({_peer_features_sql("own_features")}),
request_features AS ({_peer_features_sql(f"({_row_features_sql(DEDUPLICATED_REQUESTS)})")})"""

VALUE_FEATURES = f"""{WITH_FEATURES}
SELECT customer_id, avg_monthly_spend, customer_value_score, spend_to_tenure_ratio, value_retention_score,
    tenure_spend_interaction
FROM features"""

SERVICE_FEATURES = f"""{WITH_FEATURES}
SELECT customer_id, num_premium_services, has_fiber_optic, has_dsl, service_bundle, price_per_service,
    service_utilization_rate
FROM features"""

CONTRACT_FEATURES = f"""{WITH_FEATURES}
SELECT customer_id, contract_month, auto_payment, paperless_auto, contract_ending_risk FROM features"""

LIFE_STAGE_FEATURES = f"""{WITH_FEATURES}
SELECT customer_id, tenure_group, is_new_customer, is_at_risk_period, senior_with_dependents, partner_no_dependents
FROM features"""

RISK_FEATURES = f"""{WITH_FEATURES}
SELECT customer_id, risk_factor_count, contract_risk_score, spend_increase_recently, customer_segment FROM features"""

PEER_FEATURES = f"{WITH_FEATURES} SELECT customer_id, high_value_new, spend_vs_peer, tenure_vs_peer FROM features"

PEER_FEATURES_OF_REQUESTS = f"""{WITH_FEATURES}
SELECT request_id, high_value_new, spend_vs_peer, tenure_vs_peer FROM request_features"""

BUILD_FEATURE_TABLE = f"""{WITH_FEATURES}
SELECT customer_id, avg_monthly_spend, customer_value_score, num_premium_services, has_fiber_optic, has_dsl,
    contract_month, auto_payment, paperless_auto, tenure_group, is_new_customer, is_at_risk_period, service_bundle,
    spend_to_tenure_ratio, value_retention_score, senior_with_dependents, partner_no_dependents, high_value_new,
    contract_ending_risk, spend_vs_peer, tenure_vs_peer, price_per_service, service_utilization_rate,
    risk_factor_count, tenure_spend_interaction, contract_risk_score, spend_increase_recently, customer_segment
FROM features"""
