"""SQL expressions for parsing fields, numbers and timestamps from raw CSV lines.

Spark's CSV reader applies one header to all files and does not expose line numbers, but each logger
export has its own header and must be auditable line by line.
"""

from __future__ import annotations

# Placeholders that loggers write for missing values.
NULL_TOKENS = ("", "NaN", "nan", "NA", "N/A", "null", "NULL", "inf", "-inf")

_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',({_OPEN_QUOTE_PATTERN}(?:"[^,]*+)?|[^,]*+)'
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"^ *+(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?=Z? *+\z)"
)


def split_lines(content: str) -> str:
    return rf"split({content}, r'\r?\n')"


def extract_first_line(content: str) -> str:
    """Extract the first line, as defined by ``split_lines``, stripping any byte-order mark."""
    return rf"regexp_extract({content}, r'^\x{{FEFF}}?+([^\n]*?)(?:\r?\n|\z)', 1)"


def _extract_raw_fields(line: str) -> str:
    return f"regexp_extract_all(concat(',', {line}), r'{_FIELD_PATTERN}', 1)"


def parse_fields(line: str) -> str:
    """Split a line into fields and unquote them. Only a leading quote opens a quoted field."""
    without_closing_quote = (
        rf"""regexp_replace(field, r'^({_OPEN_QUOTE_PATTERN})"', '$1')"""
    )
    unquoted = f"""replace(substring({without_closing_quote}, 2), '""', '"')"""
    return f"""CASE
        WHEN {line} = '' THEN array()
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        ELSE transform({_extract_raw_fields(line)}, field -> IF(startswith(field, '"'), {unquoted}, field))
    END"""


def has_unclosed_quote(line: str) -> str:
    last_field = f"element_at({_extract_raw_fields(line)}, -1)"
    return rf"""(contains({line}, '"') AND {last_field} RLIKE r'^{_OPEN_QUOTE_PATTERN}\z')"""


def number(text: str) -> str:
    """Parse a finite number, or return null. A plain cast would also accept ``1.0d`` or ``inf``."""
    value = f"try_cast(IF({text} RLIKE r'{_NUMBER_PATTERN}', {text}, NULL) AS DOUBLE)"
    return f"nullif(nullif({value}, double('inf')), double('-inf'))"


def label(text: str) -> str:
    """Parse a binary label (0 or 1), or return null."""
    return f"CASE {number(text)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def parse_timestamp(text: str) -> str:
    """Parse a valid UTC timestamp with at least second precision, or return null."""
    return f"try_cast(regexp_substr({text}, r'{_TIMESTAMP_PATTERN}') AS TIMESTAMP_NTZ)"


def is_missing(text: str) -> str:
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"({text} IS NULL OR trim({text}) IN ({null_tokens_sql}))"
