"""DuckDB SQL for the churn analysis and retention targeting queries."""

from stayscope.plans.features_sql import WITH_FEATURES, clean_table_sql
from stayscope.plans.preparation_sql import IS_LABELLED, unpivot_sql
from stayscope.plans.production_sql import WITH_LOGS, risk_level
from stayscope.schema import CATEGORICAL_COLUMNS

_CHURN_RATE_AGGS = "count(*) AS customers, count(*) FILTER (churn = 'Yes') AS churners, churners / customers AS churn_rate"

_WITH_RISKS = f"""{WITH_LOGS},
risks AS (
    SELECT customer_id, contract, monthly_charges, p_tree, p_tree * monthly_charges AS loss
    FROM ({clean_table_sql("subscribers")}) LEFT JOIN tree_scores USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1)"""

SEGMENT_CHURN = f"""{WITH_FEATURES}
SELECT customer_segment, {_CHURN_RATE_AGGS}, avg(risk_factor_count) AS mean_risk_factor_count,
    avg(spend_vs_peer) AS mean_spend_vs_peer
FROM features WHERE {IS_LABELLED} GROUP BY 1"""

CHURN_BY_ATTRIBUTE = f"""{WITH_FEATURES}
SELECT *, churn_rate / nullif((SELECT avg((churn = 'Yes')::INT) FROM subscribers WHERE {IS_LABELLED}), 0) AS lift
FROM (
    SELECT column_name, category, {_CHURN_RATE_AGGS}
    FROM ({unpivot_sql("features", CATEGORICAL_COLUMNS, "column_name", "category", "churn,")})
    WHERE {IS_LABELLED} GROUP BY 1, 2)"""

CHURN_BY_TENURE_AND_CONTRACT = f"""{WITH_FEATURES}
SELECT coalesce(tenure_group, 'None') AS tenure_group, contract, {_CHURN_RATE_AGGS},
    coalesce(sum(monthly_charges) FILTER (churn = 'Yes'), 0) AS lost_monthly_charges
FROM features WHERE {IS_LABELLED} GROUP BY 1, 2"""

RETENTION_TARGETS = f"""{_WITH_RISKS}
SELECT customer_id, (row_number() OVER (ORDER BY loss DESC, customer_id))::INT AS target_rank,
    p_tree AS churn_probability, monthly_charges, loss AS expected_loss
FROM risks WHERE p_tree > 0.55 QUALIFY target_rank <= 500"""

REVENUE_AT_RISK = f"""{_WITH_RISKS}
SELECT contract, coalesce({risk_level("p_tree")}, 'Unscored') AS risk_level, count(*) AS customers,
    sum(monthly_charges) AS monthly_revenue, sum(loss) AS expected_loss
FROM risks GROUP BY 1, 2"""
