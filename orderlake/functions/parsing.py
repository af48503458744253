"""Strict parsing of source strings into numbers, timestamps and booleans.

Spark's casts accept formats that feeds must not use (`1e3`, `2026-8`, tab padding), so values are
validated by regex first. The functions return SQL, because the silver views are stored as SQL text.
Invalid input yields null regardless of ANSI mode; `fail_if_invalid` turns that into an error.
"""

from __future__ import annotations

from orderlake.schemas import UNROUNDED

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"^ *[+-]?[0-9]+([.][0-9]+)? *\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
_OFFSET_PATTERN = r"[+-][0-9]{2}:[0-9]{2}"
TIMESTAMP_PATTERN = (
    rf"^ *{_DATE_PATTERN}([T ]{_TIME_PATTERN}(Z|{_OFFSET_PATTERN})?)? *\z"
)

# Accepted boolean strings, matched case-insensitively after trimming spaces.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def parse_decimal(expr: str, data_type: str) -> str:
    """Parse a numeric string as a decimal, rounding half away from zero; null on overflow."""
    return f"try_cast(CASE WHEN {expr} RLIKE r'{NUMBER_PATTERN}' THEN {expr} END AS {data_type})"


def parse_unrounded_decimal(expr: str) -> str:
    """Parse a numeric string to six decimal places without changing how it later rounds.

    Downstream rounding uses at most two decimal places, so from the sixth digit onward it only
    matters whether any is nonzero. The first such digit is stored in the sixth place.
    """
    non_numeric_re = f"(?s)^(?!{NUMBER_PATTERN}).*"
    tail_re = "(?<=[.][0-9]{5})0*([1-9])[0-9]*"
    return f"try_cast(regexp_replace({expr}, r'{tail_re}|{non_numeric_re}', '$1') AS {UNROUNDED})"


def parse_integer(expr: str, data_type: str) -> str:
    """Parse a numeric string as an integer, rounding half to even; null on overflow."""
    # After the first decimal place, it only matters whether any digit is nonzero.
    shortened = f"regexp_replace({expr}, r'(?<=[.][0-9])0*[1-9][0-9]*', '1')"
    rounded = f"bround(try_cast({shortened} AS decimal(22,2)))"
    return (
        f"CASE WHEN {expr} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({expr} AS {data_type}) "
        f"WHEN {expr} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({rounded} AS {data_type}) END"
    )


def parse_timestamp_ntz(expr: str) -> str:
    """Parse an ISO string as `timestamp_ntz`. Any UTC offset is ignored, not applied."""
    # The cast already ignores valid offsets, but out-of-range ones must be stripped first.
    fallback = (
        f"try_cast(regexp_replace({expr}, r'{_OFFSET_PATTERN}', '') AS timestamp_ntz)"
    )
    parsed = f"coalesce(try_cast({expr} AS timestamp_ntz), {fallback})"
    return f"CASE WHEN {expr} RLIKE r'{TIMESTAMP_PATTERN}' THEN {parsed} END"


def parse_boolean(expr: str) -> str:
    """Parse a string in `TRUE_VALUES` or `FALSE_VALUES` as a boolean."""
    normalized = f"lower(trim({expr}))"
    return f"CASE WHEN {normalized} IN {TRUE_VALUES + FALSE_VALUES} THEN {normalized} IN {TRUE_VALUES} END"


def parse(expr: str, data_type: str) -> str:
    """Parse a string as the given type. Empty strings become null, like empty CSV fields."""
    if data_type == "string":
        return f"nullif({expr}, '')"
    if data_type in ("int", "bigint"):
        return parse_integer(expr, data_type)
    if data_type == UNROUNDED:
        return parse_unrounded_decimal(expr)
    if data_type.startswith("decimal"):
        return parse_decimal(expr, data_type)
    if data_type == "timestamp_ntz":
        return parse_timestamp_ntz(expr)
    if data_type == "date":
        return f"date({parse_timestamp_ntz(expr)})"
    if data_type == "boolean":
        return parse_boolean(expr)
    raise ValueError(f"no text form is defined for {data_type}")


def is_invalid(raw_expr: str, parsed_expr: str) -> str:
    """Check whether a non-blank string failed to parse. Never null."""
    return f"({parsed_expr} IS NULL AND coalesce(trim({raw_expr}), '') != '')"


def fail_if_invalid(column: str, parsed_expr: str) -> str:
    """Wrap `parsed_expr` to raise an error with the raw value if `column` fails to parse."""
    error_expr = f"raise_error(concat('invalid {column}: ', {column}))"
    return (
        f"coalesce({parsed_expr}, CASE WHEN trim({column}) != '' THEN {error_expr} END)"
    )
