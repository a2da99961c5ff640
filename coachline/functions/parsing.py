"""Strict parsing of manually entered text. Malformed values become null instead of raising an error.

Spark's built-in casts are too lenient: they accept "12d" and "inf" as doubles and "2024" as a date.
The expressions are built as SQL strings because a single sheet needs dozens of them.
"""

from __future__ import annotations

from pyspark.sql.types import DataType

# Accepted cell formats, excluding leading and trailing spaces.
_INTEGER_PATTERN = r"[+-]?[0-9]++(?:\.0)?"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def build_parse_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that parses the string expression ``expr`` as a string, bigint, double or date.

    Strings keep their whitespace, but empty strings become null. Integers may end in ".0" and must
    fit in 64 bits. Doubles must be finite. Dates must be valid and formatted as yyyy-MM-dd or yyyy/MM/dd;
    a valid time of day may follow and is dropped.
    """
    match data_type.simpleString():
        case "string":
            return f"IF({expr} = '', NULL, {expr})"
        case "bigint":
            return _if_matches_sql(
                expr,
                _INTEGER_PATTERN,
                f"try_cast(substring_index({expr}, '.', 1) AS BIGINT)",
            )
        case "double":
            # Adding 0 normalizes -0.0 to 0.0, so equal numbers serialize identically.
            number = f"try_cast({expr} AS DOUBLE)"
            return _if_matches_sql(
                expr,
                _DECIMAL_PATTERN,
                f"IF(abs({number}) < double('inf'), {number} + 0D, NULL)",
            )
        case "date":
            date = f"try_cast(replace(substr(trim({expr}), 1, 10), '/', '-') AS DATE)"
            return _if_matches_sql(
                expr, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?", date
            )
        case other:
            raise TypeError(f"Cannot parse text as {other}.")


def _if_matches_sql(expr: str, pattern: str, result_expr: str) -> str:
    return rf"IF({expr} RLIKE r'\A *+{pattern} *+\z', {result_expr}, NULL)"
