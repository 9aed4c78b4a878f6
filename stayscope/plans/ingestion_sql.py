"""DuckDB SQL for the ingestion and validation queries."""

from stayscope.plans.features_sql import DECIMAL_TEXT, PARSED_TOTAL
from stayscope.schema import CUSTOMERS, DOMAINS, SUBSCRIBERS, Schema

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

_WITH_RECORDS = f"""WITH lines AS (
    SELECT file_path, line_no, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) || ',' AS record
    FROM upload_lines),
records AS (
    SELECT file_path, line_no, is_header,
        CASE WHEN regexp_full_match(record, '(?:{_FIELD},)+') THEN [
            if(starts_with(f, '"'), replace(f[2:-3], '""', '"'), f[:-2])
            FOR f IN regexp_extract_all(record, '{_FIELD},')] END AS fields
    FROM lines),
headers AS (
    SELECT file_path, coalesce(fields, []) AS header,
        if(starts_with(file_path, 'raw/'), {sorted(SUBSCRIBERS)}, {sorted(CUSTOMERS)}) AS required
    FROM records WHERE is_header),
files AS (
    SELECT file_path, header,
        coalesce(array_to_string([r FOR r IN required IF NOT list_contains(header, r)], ','), '') AS missing_columns,
        coalesce(array_to_string([r FOR r IN required IF len([h FOR h IN header IF h = r]) > 1], ','), '')
            AS doubled_columns,
        len([h FOR h IN header IF NOT list_contains(required, h)])::INT AS extra_columns,
        missing_columns = '' AND doubled_columns = '' AS accepted
    FROM headers)"""


def _accepted_rows_sql(folder: str, schema: Schema, condition: str) -> str:
    return f"""{_WITH_RECORDS}
    SELECT * REPLACE (TRY_CAST(senior_citizen AS INT) AS senior_citizen, TRY_CAST(tenure AS INT) AS tenure,
        TRY_CAST(monthly_charges AS DOUBLE) AS monthly_charges)
    FROM (
        SELECT file_path, line_no,
            {", ".join(f"nullif(fields[list_position(header, '{column}')], '') AS {column}" for column in schema)}
        FROM records JOIN files USING (file_path)
        WHERE starts_with(file_path, '{folder}') AND accepted AND NOT is_header AND len(fields) = len(header)) r
    WHERE {condition}
        AND (r.senior_citizen IS NULL
            OR regexp_full_match(r.senior_citizen, '[+-]?[0-9]+') AND TRY_CAST(r.senior_citizen AS INT) IS NOT NULL)
        AND (r.tenure IS NULL OR regexp_full_match(r.tenure, '[+-]?[0-9]+') AND TRY_CAST(r.tenure AS INT) IS NOT NULL)
        AND (r.monthly_charges IS NULL OR regexp_full_match(r.monthly_charges, '{DECIMAL_TEXT}')
            AND isfinite(TRY_CAST(r.monthly_charges AS DOUBLE)))"""


INGEST_LABELLED_CSV = _accepted_rows_sql(
    "raw/", SUBSCRIBERS, "customer_id IS NOT NULL AND churn IN ('Yes', 'No')"
)

INGEST_UNLABELLED_CSV = _accepted_rows_sql("new/", CUSTOMERS, "true")

CHECK_UPLOAD_FILES = f"""{_WITH_RECORDS}
SELECT file_path, missing_columns, doubled_columns, extra_columns, accepted, count(*) - 1 AS data_lines,
    count(*) FILTER (NOT is_header AND (fields IS NULL OR len(fields) != len(header))) AS malformed_lines
FROM records JOIN files USING (file_path) GROUP BY ALL"""

_VALIDATION_RULES = {
    column: f"{column} IN {values}" for column, values in DOMAINS.items()
} | {
    "senior_citizen": "senior_citizen IN (0, 1)",
    "tenure": "tenure >= 0",
    "monthly_charges": "isfinite(monthly_charges) AND monthly_charges >= 0",
    "total_charges": f"isfinite({PARSED_TOTAL})",
}

VALIDATE_SUBSCRIBERS = " UNION ALL ".join(
    f"""SELECT customer_id, '{column}' AS column_name, if({column} IS NULL, 'missing', 'invalid') AS problem
    FROM subscribers WHERE ({condition}) IS NOT TRUE"""
    for column, condition in _VALIDATION_RULES.items()
)
