"""DuckDB SQL for the preprocessing queries."""

from collections.abc import Sequence

from stayscope.plans.features_sql import (
    PARSED_TOTAL,
    WITH_FEATURES,
    clean_table_sql,
    finite_or_default,
)
from stayscope.schema import (
    FEATURE_NAMES,
    MODEL_CATEGORIES,
    NUMERIC_COLUMNS,
    SCALED_FEATURES,
    TEXT_FEATURES,
)

IS_LABELLED = "churn IN ('Yes', 'No')"


def unpivot_sql(
    table: str,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    id_cols: str = "",
    cast: str = "",
) -> str:
    """Build a query that unpivots ``columns``. ``id_cols`` lists passthrough columns, each followed by a comma."""
    return " UNION ALL ".join(
        f"SELECT {id_cols} '{column}' AS {name_col}, {column}{cast} AS {value_col} FROM {table}"
        for column in columns
    )


def _category_code_expr(column: str) -> str:
    return f"(SELECT code FROM vocabulary WHERE column_name = '{column}' AND category = {column})"


def encode_categories_sql(columns: Sequence[str]) -> str:
    """Build a SELECT list that ordinal-encodes ``columns``, mapping unseen values to 0."""
    return ", ".join(
        f"coalesce({_category_code_expr(column)}, 0) AS {column}" for column in columns
    )


_REQUEST_COLUMNS = "request_id, customer_id, requested_at,"
_Z_SCORES = ", ".join(
    f"(SELECT ({feature} - mean) / if(std = 0, 1, std) FROM scaler WHERE item = '{feature}') AS {feature}"
    for feature in SCALED_FEATURES
)

SELECT_NUMERIC_COLUMNS = f"""SELECT customer_id, senior_citizen::DOUBLE AS senior_citizen, tenure::DOUBLE AS tenure,
    {finite_or_default("monthly_charges", "NULL")} AS monthly_charges, {finite_or_default(PARSED_TOTAL, "NULL")} AS total_charges
FROM subscribers"""

WITH_STATE = f"""{WITH_FEATURES},
vocabulary AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
    FROM (SELECT DISTINCT *
        FROM ({unpivot_sql("features", [*TEXT_FEATURES, "paperless_billing"], "column_name", "category")}))),
scaler AS (
    SELECT item, if(min(x) = max(x), min(x), avg(x)) AS mean, if(min(x) = max(x), 0, stddev_pop(x)) AS std
    FROM ({unpivot_sql("features", SCALED_FEATURES, "item", "x", cast="::DOUBLE")}) GROUP BY 1),
encoded AS (
    SELECT * REPLACE ({encode_categories_sql([*TEXT_FEATURES, "paperless_billing"])}, (churn = 'Yes')::INT AS churn)
    FROM (SELECT * FROM features WHERE {IS_LABELLED})),
request_categories AS (
    {unpivot_sql("request_features", MODEL_CATEGORIES, "column_name", "category", _REQUEST_COLUMNS)})"""

CLEAN_SUBSCRIBERS = f"""
SELECT * REPLACE (CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn) FROM ({clean_table_sql("subscribers")})"""

IMPUTE_MEDIAN = f"""
SELECT customer_id, {", ".join(f"coalesce(n.{c}, median(n.{c}) OVER (), 0) AS {c}" for c in NUMERIC_COLUMNS)},
    {" + ".join(f"(n.{c} IS NULL)::INT" for c in NUMERIC_COLUMNS)} AS filled_values
FROM ({SELECT_NUMERIC_COLUMNS}) n"""

CATEGORY_VOCABULARY = (
    f"{WITH_STATE} SELECT * FROM vocabulary WHERE column_name != 'paperless_billing'"
)

ENCODE_NEW_CATEGORIES = f"""{WITH_STATE}
SELECT request_id, customer_id,
    {", ".join(f"coalesce(max(code) FILTER (column_name = '{c}'), 0) AS {c}" for c in MODEL_CATEGORIES)},
    count(*) FILTER (code IS NULL)::INT AS unseen_values
FROM request_categories LEFT JOIN vocabulary USING (column_name, category) GROUP BY 1, 2"""

UNSEEN_CATEGORIES = f"""{WITH_STATE}
SELECT column_name, category, count(*) AS requests, count(DISTINCT customer_id) AS customers,
    min(requested_at) AS first_seen
FROM request_categories ANTI JOIN vocabulary USING (column_name, category) GROUP BY 1, 2"""

ENCODE_TRAINING_TABLE = (
    f"{WITH_STATE} SELECT customer_id, {', '.join(FEATURE_NAMES)}, churn FROM encoded"
)

SPLIT_AUDIT = f"""
WITH classes AS (
    SELECT (churn = 'Yes')::INT AS actual_churn, round(count(*) / 5) AS test,
        round((count(*) - test) / 5) AS validation, count(*) - test - validation AS train
    FROM subscribers WHERE {IS_LABELLED} GROUP BY 1)
SELECT data_split, actual_churn, n AS row_count, n AS customers,
    n / sum(n) OVER (PARTITION BY data_split) AS class_share, 0::BIGINT AS leaked
FROM ({unpivot_sql("classes", ["train", "validation", "test"], "data_split", "n", "actual_churn,", "::BIGINT")})
WHERE n > 0"""

CLASS_WEIGHTS = f"""
SELECT customer_id, actual_churn, if(actual_churn = 1, n0 / n1, 1) AS tree_weight,
    greatest(n0, n1) / if(actual_churn = 1, n1, n0) AS balanced_weight
FROM (
    SELECT customer_id, (churn = 'Yes')::INT AS actual_churn,
        count(*) FILTER (churn = 'No') OVER () AS n0, count(*) FILTER (churn = 'Yes') OVER () AS n1
    FROM subscribers WHERE {IS_LABELLED})"""

STANDARD_SCALE = f"{WITH_STATE} SELECT customer_id, {_Z_SCORES} FROM features"

SCALING_AUDIT = f"""{WITH_STATE},
scaled AS (
    SELECT 'training' AS dataset, {_Z_SCORES} FROM features
    UNION ALL SELECT 'new', {_Z_SCORES} FROM request_features)
SELECT dataset, feature, count(*) AS row_count,
    if(abs(avg(x)) < 1e-9, 0, avg(x)) AS scaled_mean, if(stddev_pop(x) < 1e-9, 0, stddev_pop(x)) AS scaled_std,
    if(abs(min(x)) < 1e-9, 0, min(x)) AS scaled_min, if(abs(max(x)) < 1e-9, 0, max(x)) AS scaled_max
FROM ({unpivot_sql("scaled", SCALED_FEATURES, "feature", "x", "dataset,")}) GROUP BY 1, 2"""

FIT_PREPROCESSING_STATE = f"""{WITH_STATE}
SELECT 'p75' AS statistic, 'monthly_charges' AS item, quantile_cont(monthly_charges, 0.75) AS figure FROM features
UNION ALL SELECT 'peer_mean', service_bundle, peer_mean FROM peer_means
UNION ALL SELECT 'mean', item, mean FROM scaler
UNION ALL SELECT 'std', item, std FROM scaler"""

PREPROCESS_NEW_CUSTOMERS = f"""{WITH_STATE}
SELECT request_id, customer_id, {", ".join(FEATURE_NAMES)}
FROM (SELECT * REPLACE ({encode_categories_sql(TEXT_FEATURES)}, {_Z_SCORES}) FROM request_features)"""
