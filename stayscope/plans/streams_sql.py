"""DuckDB SQL for the final results of the streaming queries."""

from stayscope.plans.preparation_sql import WITH_STATE
from stayscope.plans.production_sql import CONFUSION_STATUS, WITH_LOGS, risk_level

STREAM_RETENTION_ALERTS = f"""{WITH_LOGS}
SELECT score_id, customer_id, scored_at, conservative AS churn_probability, conservative - 0.55 AS confidence,
    {risk_level("conservative")} AS risk_level
FROM blends WHERE customer_id IS NOT NULL AND conservative > 0.55"""

STREAM_DAILY_RISK = f"""{WITH_LOGS}
SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_date, {risk_level("p_tree")} AS risk_level,
    count(*) AS scores, count(*) FILTER (p_tree > 0.55) AS flagged, avg(p_tree) AS mean_probability
FROM tree_scores GROUP BY 1, 2"""

STREAM_UNSEEN_CATEGORIES = f"""{WITH_STATE}
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, column_name, count(*) AS requests,
    count(*) - count(code) AS unseen_requests, unseen_requests / requests AS unseen_share
FROM request_categories LEFT JOIN vocabulary USING (column_name, category) GROUP BY 1, 2"""

STREAM_OUTCOME_MATCHING = f"""{WITH_LOGS}
SELECT score_id, outcome_id, customer_id, predicted_churn, actual_churn, {CONFUSION_STATUS}
FROM tree_scores JOIN outcomes USING (customer_id)
WHERE observed_at BETWEEN scored_at AND scored_at + INTERVAL 720 HOUR"""
