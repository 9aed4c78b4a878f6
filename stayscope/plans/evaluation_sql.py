"""DuckDB SQL reference implementations of the evaluation and threshold queries."""

from stayscope.functions.blending import BLEND_RULES
from stayscope.plans.preparation_sql import unpivot_sql
from stayscope.plans.production_sql import (
    CLASSIFICATION_METRICS,
    confusion_counts,
    with_blends,
)

_WITH_SCORES = f"""WITH labelled AS (
    SELECT *, p_tree AS tree, p_net AS net FROM holdout_scores WHERE actual_churn IN (0, 1)),
scores AS (
    SELECT *
    FROM ({unpivot_sql("labelled", ["tree", "net"], "model", "score", "model_version, customer_id, actual_churn,")})
    WHERE score BETWEEN 0 AND 1),
blends AS ({with_blends("labelled")}),
contenders AS ({unpivot_sql("blends", ["tree", "net", *BLEND_RULES], "model", "score", "model_version, actual_churn,")}),
sweep AS (
    SELECT model_version, model, threshold, {confusion_counts("score", "threshold")}, {CLASSIFICATION_METRICS}
    FROM (SELECT *, unnest(range(10, 91, 5)) / 100 AS threshold FROM scores) GROUP BY 1, 2, 3),
neutral AS (SELECT * FROM sweep WHERE threshold = 0.5),
policies AS (
    SELECT model_version, model, first(threshold ORDER BY f1 DESC, threshold) AS best_f1_threshold,
        coalesce(first(threshold ORDER BY f1 DESC, threshold) FILTER ("precision" >= 0.6 AND recall >= 0.6), 0.5)
            AS balanced_threshold,
        coalesce(
            first(threshold ORDER BY "precision" DESC, threshold) FILTER ("precision" >= 0.53 AND recall >= 0.75),
            best_f1_threshold) AS business_threshold
    FROM sweep GROUP BY 1, 2)"""

_CLASS_SIZES = "count(*) FILTER (actual_churn = 1) AS churners, count(*) FILTER (actual_churn = 0) AS stayers"

# Mann-Whitney formulation of AUC: uses the churners' rank sum, with tied scores assigned their mean rank.
_MEAN_RANK = """rank() OVER (PARTITION BY model_version, model ORDER BY score)
    + (count(*) OVER (PARTITION BY model_version, model, score) - 1) / 2 AS mean_rank"""
_AUC = "(sum(mean_rank * actual_churn) - churners * (churners + 1) / 2) / nullif(churners * stayers, 0) AS auc"

CONFUSION_METRICS = f"""{_WITH_SCORES}
SELECT model_version, model, {confusion_counts("score")}, {CLASSIFICATION_METRICS} FROM scores GROUP BY 1, 2"""

ROC_AUC = f"""{_WITH_SCORES}
SELECT model_version, model, {_CLASS_SIZES}, {_AUC} FROM (SELECT *, {_MEAN_RANK} FROM scores) GROUP BY 1, 2"""

ROC_CURVE = f"""{_WITH_SCORES}
SELECT DISTINCT model_version, model, score,
    count(*) FILTER (actual_churn = 1) OVER downwards AS tp, count(*) FILTER (actual_churn = 0) OVER downwards AS fp,
    tp / (tp + fp) AS "precision",
    tp / nullif(count(*) FILTER (actual_churn = 1) OVER everyone, 0) AS true_positive_rate,
    fp / nullif(count(*) FILTER (actual_churn = 0) OVER everyone, 0) AS false_positive_rate
FROM scores
WINDOW everyone AS (PARTITION BY model_version, model),
    downwards AS (PARTITION BY model_version, model ORDER BY score DESC)"""

LOG_LOSS = f"""{_WITH_SCORES}
SELECT model_version, model, count(*) AS row_count, -avg(ln(if(actual_churn = 1, p, 1 - p))) AS log_loss
FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM scores) GROUP BY 1, 2"""

THRESHOLD_SWEEP = f"""{_WITH_SCORES}
SELECT sweep.* EXCLUDE (accuracy), sweep.f1 - neutral.f1 AS f1_gap
FROM sweep JOIN neutral USING (model_version, model)"""

THRESHOLD_POLICIES = f"{_WITH_SCORES} SELECT * FROM policies"

THRESHOLD_IMPACT = f"""{_WITH_SCORES}
SELECT model_version, model, business_threshold, s."precision" - n."precision" AS precision_change,
    s.recall - n.recall AS recall_change, n.fp - s.fp AS fp_reduction,
    (n.tp + n.fp) - (s.tp + s.fp) AS flagged_reduction, s.tp AS churners_caught, s.tp + s.fn AS churners
FROM policies JOIN sweep s USING (model_version, model) JOIN neutral n USING (model_version, model)
WHERE s.threshold = business_threshold"""

COST_OPTIMAL_THRESHOLD = f"""{_WITH_SCORES}
SELECT model_version, model, miss_cost, s.threshold, s.fp, s.fn, s.fp + miss_cost * s.fn AS total_cost,
    n.fp + miss_cost * n.fn - total_cost AS saving
FROM (SELECT *, unnest([2, 5, 10]) AS miss_cost FROM sweep) s JOIN neutral n USING (model_version, model)
QUALIFY row_number() OVER (PARTITION BY model_version, model, miss_cost ORDER BY total_cost, s.threshold) = 1"""

POLICY_DECISIONS = f"""{_WITH_SCORES}
SELECT eval_id, model_version, p_net, (p_net > 0.5)::INT AS default_decision,
    (p_net > best_f1_threshold)::INT AS best_f1_decision, (p_net > balanced_threshold)::INT AS balanced_decision,
    (p_net > business_threshold)::INT AS business_decision
FROM labelled JOIN policies USING (model_version) WHERE model = 'net' AND p_net BETWEEN 0 AND 1"""

ENSEMBLE_THRESHOLD_SEARCH = f"""{_WITH_SCORES},
tried AS (
    SELECT model_version, model AS blend_rule, threshold, {confusion_counts("score", "threshold")}, {CLASSIFICATION_METRICS}
    FROM (SELECT *, unnest(range(45, 66, 5)) / 100 AS threshold FROM contenders WHERE model NOT IN ('tree', 'net'))
    GROUP BY 1, 2, 3)
SELECT * FROM tried SEMI JOIN (
    SELECT model_version, blend_rule, if(max(f1) = 0, 0.5, first(threshold ORDER BY f1 DESC, threshold)) AS threshold
    FROM tried GROUP BY 1, 2
) USING (model_version, blend_rule, threshold)"""

MODEL_COMPARISON = f"""{_WITH_SCORES}
SELECT model_version, model, churners + stayers AS row_count, {CLASSIFICATION_METRICS}, auc
FROM (
    SELECT model_version, model, {_CLASS_SIZES}, {_AUC}, {confusion_counts("score")}
    FROM (SELECT *, {_MEAN_RANK} FROM contenders) GROUP BY 1, 2)"""

MODEL_DISAGREEMENT = f"""{_WITH_SCORES}
SELECT model_version, count(*) FILTER (t AND n) AS both_flag, count(*) FILTER (t AND NOT n) AS tree_only,
    count(*) FILTER (n AND NOT t) AS net_only, count(*) FILTER (NOT t AND NOT n) AS neither_flags,
    count(*) FILTER (t != n AND t::INT = actual_churn) AS tree_right, tree_only + net_only - tree_right AS net_right,
    avg(abs(p_tree - p_net)) AS mean_abs_difference
FROM (SELECT *, p_tree > 0.55 AS t, p_net > 0.55 AS n FROM blends) GROUP BY 1"""

METRICS_BY_CONTRACT = f"""{_WITH_SCORES}
SELECT * EXCLUDE (accuracy) FROM (
    SELECT model_version, model, coalesce(contract, '0') AS contract, {confusion_counts("score")}, {CLASSIFICATION_METRICS}
    FROM scores LEFT JOIN subscribers USING (customer_id) GROUP BY 1, 2, 3)"""
