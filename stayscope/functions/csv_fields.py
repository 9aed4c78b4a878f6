"""Strict parsing of single-line CSV records.

Spark's CSV reader silently repairs invalid quoting and requires the same column order in all files.
Neither suits uploads: malformed lines must be detected, and each file has its own header.
"""

# Patterns for the contents of quoted and unquoted RFC 4180 fields. Possessive quantifiers prevent
# regex stack overflows on long fields.
_QUOTED_FIELD = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = '[^",]*+'


def strip_byte_order_mark(line: str) -> str:
    """Remove a leading byte-order mark (BOM) from the line."""
    return rf"regexp_replace({line}, r'\A\x{{FEFF}}', '')"


def parse_csv_fields(line: str) -> str:
    """Split a record into fields and strip their enclosing quotes. Return null if the quoting is invalid."""
    record = f"concat({line}, ',')"
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {record} RLIKE r'\A(?:"{_QUOTED_FIELD}",|{_UNQUOTED_FIELD},)++\z'
            THEN regexp_extract_all({record}, r'"?+((?<="){_QUOTED_FIELD}|{_UNQUOTED_FIELD})"?+,', 1) END"""


def get_field_text(fields: str, index: str) -> str:
    """Return the field at ``index`` with doubled quotes unescaped, or null if it is empty or missing."""
    return f"""nullif(replace(get({fields}, {index}), '""', '"'), '')"""
