"""DuckDB SQL for the training log queries."""

_WITH_LOG = """WITH RECURSIVE log AS (
    SELECT DISTINCT * REPLACE (if(isfinite(auc), auc, NULL) AS auc, if(isfinite(log_loss), log_loss, NULL) AS log_loss)
    FROM training_log),
watched AS (
    SELECT run_id, model_name, iteration, if(model_name = 'tree', log_loss, auc) AS metric,
        row_number() OVER (PARTITION BY run_id, model_name ORDER BY iteration) AS step
    FROM log WHERE data_split = 'validation' AND metric IS NOT NULL)"""

OVERFIT_GAP = f"""{_WITH_LOG},
best AS (
    SELECT * FROM watched
    QUALIFY row_number() OVER (
        PARTITION BY run_id, model_name ORDER BY if(model_name = 'tree', metric, -metric), iteration) = 1)
SELECT run_id, model_name, iteration AS best_iteration, max(auc) FILTER (data_split = 'train') AS train_auc,
    max(auc) FILTER (data_split = 'validation') AS validation_auc, max(auc) FILTER (data_split = 'test') AS test_auc,
    train_auc - validation_auc AS train_validation_gap, train_auc - test_auc AS train_test_gap
FROM best JOIN log USING (run_id, model_name, iteration) GROUP BY 1, 2, 3"""

EARLY_STOPPING_POINT = f"""{_WITH_LOG},
replay AS (
    SELECT run_id, model_name, step, iteration, iteration AS kept_iteration, metric AS kept_metric, 0 AS waited
    FROM watched WHERE step = 1
    UNION ALL
    SELECT run_id, model_name, step, iteration, if(better, iteration, kept_iteration),
        if(better, metric, kept_metric), if(better, 0, waited + 1)
    FROM (
        SELECT w.*, kept_iteration, kept_metric, waited,
            if(w.model_name = 'tree', metric < kept_metric, metric - 0.0005 > kept_metric) AS better
        FROM replay r JOIN watched w ON w.run_id = r.run_id AND w.model_name = r.model_name AND w.step = r.step + 1
        WHERE waited < if(r.model_name = 'tree', 30, 40)))
SELECT run_id, model_name, kept_iteration, kept_metric,
    if(waited = if(model_name = 'tree', 30, 40), iteration, NULL) AS stop_iteration
FROM replay QUALIFY step = max(step) OVER (PARTITION BY run_id, model_name)"""
