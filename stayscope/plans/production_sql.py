"""DuckDB SQL for the score log queries."""

from stayscope.schema import ATTRIBUTES

BOTH_SCORES_VALID = "p_tree BETWEEN 0 AND 1 AND p_net BETWEEN 0 AND 1"

CLASSIFICATION_METRICS = """coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CONFUSION_STATUS = """CASE (predicted_churn * 2 + actual_churn) WHEN 3 THEN 'TP' WHEN 2 THEN 'FP' WHEN 1 THEN 'FN'
    WHEN 0 THEN 'TN' ELSE 'Unknown' END AS prediction_status"""


def with_blends(table: str) -> str:
    """Build a query that selects rows where both scores are valid and adds the five blended scores."""
    return f"""SELECT * EXCLUDE (x, n, a, b),
        CASE WHEN x > 0.5 AND n > 0.4 THEN greatest(x, n) WHEN x > 0.7 THEN 0.7 * x
            ELSE 0.3 * x + 0.7 * n END AS precision_focused,
        CASE WHEN x > 0.4 OR n > 0.6 THEN greatest(x, n) ELSE least(x, n) END AS recall_focused,
        CASE WHEN n > 0.7 OR n < 0.3 THEN n ELSE 0.4 * x + 0.6 * n END AS balanced,
        CASE WHEN x > 0.6 AND n > 0.5 THEN (x + n) / 2 WHEN x > 0.8 THEN 0.8 * x ELSE least(x, n) END AS conservative,
        CASE WHEN x < 0.3 AND n < 0.3 THEN least(x, n) WHEN x > 0.7 AND n > 0.5 OR a + b = 0 THEN (x + n) / 2
            ELSE (x * a + n * b) / (a + b) END AS threshold_adaptive
    FROM (
        SELECT *, p_tree AS x, p_net AS n, abs(p_tree - 0.5) AS a, abs(p_net - 0.5) AS b
        FROM {table} WHERE {BOTH_SCORES_VALID})"""


def risk_level(score: str) -> str:
    """Build a SQL expression that maps ``score`` to a risk level using the default threshold."""
    return f"""CASE WHEN {score} <= 0.35 THEN 'Low Risk' WHEN {score} < 0.55 THEN 'Medium Risk'
        WHEN {score} < 0.75 THEN 'High Risk' WHEN {score} >= 0.75 THEN 'Very High Risk' END"""


def confusion_counts(score: str, threshold: str = "0.55") -> str:
    """Build a SELECT list of the four confusion matrix counts."""
    return f"""count(*) FILTER ({score} > {threshold} AND actual_churn = 1) AS tp,
        count(*) FILTER ({score} > {threshold} AND actual_churn = 0) AS fp,
        count(*) FILTER ({score} <= {threshold} AND actual_churn = 1) AS fn,
        count(*) FILTER ({score} <= {threshold} AND actual_churn = 0) AS tn"""


def _decision_columns_sql(score: str) -> str:
    return f"""{score} AS churn_probability, ({score} > 0.55)::INT AS predicted_churn,
        abs({score} - 0.55) AS confidence, {risk_level(score)} AS risk_level"""


WITH_LOGS = f"""WITH scores AS (SELECT DISTINCT * FROM live_scores),
blends AS ({with_blends("scores")}),
tree_scores AS (SELECT *, (p_tree > 0.55)::INT AS predicted_churn FROM scores WHERE p_tree BETWEEN 0 AND 1),
outcomes AS (
    SELECT DISTINCT *, (churn IN ('Yes', '1'))::INT AS actual_churn
    FROM churn_outcomes WHERE churn IN ('Yes', '1', 'No', '0')),
latest_outcomes AS (
    SELECT customer_id, actual_churn FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY observed_at DESC, outcome_id DESC) = 1)"""

LATEST_MODEL_LOOKUP = """
SELECT model_name, entry_id IS NOT NULL AS available, entry_id, model_version, threshold, model_path
FROM (SELECT DISTINCT model_name FROM model_registry) LEFT JOIN (
    SELECT * FROM model_registry WHERE model_path != '' AND threshold BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, entry_id DESC) = 1
) USING (model_name)"""

DECIDE_WITH_STORED_THRESHOLD = f"""{WITH_LOGS},
saved AS (
    SELECT model_name AS model, model_version, arg_max(threshold, entry_id) AS stored
    FROM model_registry WHERE threshold BETWEEN 0 AND 1 GROUP BY 1, 2)
SELECT score_id, model, customer_id, p AS churn_probability, coalesce(stored, 0.55) AS threshold,
    (p > threshold)::INT AS predicted_churn, abs(p - threshold) AS confidence,
    CASE WHEN p < threshold - 0.2 THEN 'Low Risk' WHEN p < threshold THEN 'Medium Risk'
        WHEN p < threshold + 0.2 THEN 'High Risk' ELSE 'Very High Risk' END AS risk_level
FROM (SELECT *, 'tree' AS model, p_tree AS p FROM scores UNION ALL SELECT *, 'net', p_net FROM scores)
LEFT JOIN saved USING (model, model_version) WHERE p BETWEEN 0 AND 1"""

RISK_TIER_SUMMARY = f"""{WITH_LOGS}
SELECT model_version, {risk_level("p_tree")} AS risk_level, count(*) AS scores,
    count(DISTINCT customer_id) AS customers, count(*) FILTER (p_tree > 0.55) AS flagged,
    avg(p_tree) AS mean_probability, count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
FROM tree_scores GROUP BY 1, 2"""

SCORE_RANGES = f"""{WITH_LOGS}
SELECT model_version, model, count(p) AS usable_scores, count(*) - count(p) AS unusable_scores,
    min(p) AS min_probability, max(p) AS max_probability
FROM (
    SELECT model_version, 'tree' AS model, if(p_tree BETWEEN 0 AND 1, p_tree, NULL) AS p FROM scores
    UNION ALL SELECT model_version, 'net', if(p_net BETWEEN 0 AND 1, p_net, NULL) FROM scores)
GROUP BY 1, 2"""

BLEND_SCORES = f"""{WITH_LOGS}
SELECT score_id, precision_focused, recall_focused, balanced, conservative, threshold_adaptive
FROM scores LEFT JOIN blends USING (score_id)"""

ENSEMBLE_DECISIONS = f"""{WITH_LOGS}
SELECT score_id, scores.customer_id, {_decision_columns_sql("precision_focused")}, 'ensemble' AS model_source
FROM scores LEFT JOIN blends USING (score_id)"""

PREDICTION_OUTCOMES = f"""{WITH_LOGS}
SELECT score_id, tree_scores.customer_id, predicted_churn, actual_churn,
    (predicted_churn = actual_churn) IS TRUE AS correct_prediction, {CONFUSION_STATUS}
FROM tree_scores LEFT JOIN latest_outcomes USING (customer_id)"""

BACKTEST_LIVE_SCORES = f"""{WITH_LOGS},
matched AS (
    SELECT model_version, p_tree, actual_churn
    FROM tree_scores s LEFT JOIN outcomes o ON s.customer_id = o.customer_id AND observed_at >= scored_at
    QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY observed_at, outcome_id DESC) = 1)
SELECT model_version, count(*) - count(actual_churn) AS unlabelled, {confusion_counts("p_tree")}, {CLASSIFICATION_METRICS}
FROM matched GROUP BY 1"""

UPSERT_CURRENT_RISK = f"""{WITH_LOGS}
SELECT customer_id, score_id, scored_at, model_version, {_decision_columns_sql("conservative")}
FROM blends WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1"""

REFRESH_TRAINING_TABLE = f"""{WITH_LOGS},
latest_requests AS (
    SELECT * FROM score_requests WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT coalesce(s.customer_id, r.customer_id) AS customer_id,
    {", ".join(f"if(request_id IS NULL, s.{column}, r.{column}) AS {column}" for column in ATTRIBUTES)},
    CASE actual_churn WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE s.churn END AS churn,
    CASE WHEN request_id IS NULL THEN 'kept' WHEN s.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM subscribers s FULL JOIN latest_requests r ON s.customer_id = r.customer_id
LEFT JOIN latest_outcomes o ON o.customer_id = coalesce(s.customer_id, r.customer_id)"""
