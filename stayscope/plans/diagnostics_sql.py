"""DuckDB SQL reference implementations of the profiling and feature-ranking queries."""

from stayscope.plans.preparation_sql import WITH_STATE, unpivot_sql
from stayscope.schema import ATTRIBUTES, FEATURE_NAMES, SUBSCRIBERS


def _nan_to_null(column: str) -> str:
    return (
        f"if(isnan({column}), NULL, {column})"
        if SUBSCRIBERS[column] == "double"
        else column
    )


def _feature_rank_expr(metric: str) -> str:
    return f"(row_number() OVER (ORDER BY round({metric}, 9) DESC NULLS LAST, feature))::INT AS feature_rank"


_ANALYSIS_COLUMNS = (*FEATURE_NAMES, "paperless_billing", "churn")

_WITH_CELLS = f"""{WITH_STATE},
cells AS ({unpivot_sql("encoded", _ANALYSIS_COLUMNS, "feature", "x", "customer_id, churn,", "::DOUBLE")}),
correlations AS (
    SELECT feature, CASE WHEN min(x) < max(x) AND min(churn) < max(churn) THEN abs(corr(x, churn)) END
        AS abs_correlation
    FROM cells GROUP BY 1),
attributes AS (SELECT unnest({list(ATTRIBUTES)}) AS feature)"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count(*) - count({_nan_to_null(name)}) AS missing_count,
        100 * missing_count / nullif(row_count, 0) AS missing_percent,
        count(DISTINCT {_nan_to_null(name)}) AS distinct_count, distinct_count = 1 AS is_constant
    FROM subscribers"""
    for name, data_type in SUBSCRIBERS.items()
)

MISSING_VALUES = f"SELECT column_name, missing_count, missing_percent FROM ({COLUMN_PROFILE}) WHERE missing_count > 0"

CLASS_DISTRIBUTION = """
SELECT CASE WHEN churn IS NULL THEN 'missing' WHEN churn = 'Yes' THEN 'churned' WHEN churn = 'No' THEN 'stayed'
    ELSE 'invalid' END AS label_class, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM subscribers GROUP BY 1"""

DISTINCT_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name if data_type == "string" else "NULL"}::VARCHAR AS text_value,
        {"NULL" if data_type == "string" else _nan_to_null(name)}::DOUBLE AS number_value, count(*) AS frequency
    FROM subscribers GROUP BY 2, 3"""
    for name, data_type in SUBSCRIBERS.items()
    if name != "customer_id"
)

TARGET_CORRELATION = f"""{_WITH_CELLS}
SELECT *, {_feature_rank_expr("abs_correlation")} FROM attributes LEFT JOIN correlations USING (feature)"""

SELECT_TOP_FEATURES = f"""{_WITH_CELLS}
SELECT *, {_feature_rank_expr("abs_correlation")}
FROM (SELECT unnest({list(FEATURE_NAMES)}) AS feature) LEFT JOIN correlations USING (feature)
QUALIFY feature_rank <= 15"""

FEATURE_CORRELATIONS = f"""{_WITH_CELLS}
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.feature < b.feature
WHERE 'paperless_billing' NOT IN (a.feature, b.feature) GROUP BY 1, 2"""

COLLINEAR_PAIRS = f"""
SELECT feature_a, feature_b, abs(correlation) AS abs_correlation
FROM ({FEATURE_CORRELATIONS}) WHERE abs_correlation > 0.8"""

MUTUAL_INFORMATION = f"""{_WITH_CELLS},
sorted AS (SELECT feature, list(x ORDER BY x) AS xs, count(DISTINCT x) AS kinds FROM cells GROUP BY 1),
deciles AS (SELECT feature, kinds, [xs[(j * len(xs) + 9) // 10] FOR j IN range(1, 10)] AS cuts FROM sorted),
joint AS (
    SELECT feature, if(kinds <= 20, x, len([c FOR c IN cuts IF c < x])) AS bin, churn, count(*)::DOUBLE AS n
    FROM cells JOIN deciles USING (feature) GROUP BY 1, 2, 3),
terms AS (
    SELECT feature, n / sum(n) OVER (PARTITION BY feature) * ln(n * sum(n) OVER (PARTITION BY feature)
        / sum(n) OVER (PARTITION BY feature, bin) / sum(n) OVER (PARTITION BY feature, churn)) AS term
    FROM joint)
SELECT feature, coalesce(sum(term), 0) AS mutual_information, {_feature_rank_expr("mutual_information")}
FROM attributes LEFT JOIN terms USING (feature) GROUP BY 1"""
