"""Strict parsers for numbers and dates. Malformed input returns null and never fails a job."""

from deedworks.functions.expressions import literal
from deedworks.functions.text import WHITE_SPACE_PATTERN


def _full_match_pattern(pattern: str) -> str:
    return literal(rf"^{WHITE_SPACE_PATTERN}*+({pattern}){WHITE_SPACE_PATTERN}*+\z")


_MANTISSA = r"[+-]?\d++(?:\.\d++)?"
_NUMBER = _full_match_pattern(rf"{_MANTISSA}(?:[eE][+-]?\d++)?")
# A decimal cast expands the exponent digit by digit, so `1e-999999999` would stall or fail the task.
# Exponents of five or more digits are never cast: such a number either overflows or is effectively zero.
_CASTABLE_NUMBER = _full_match_pattern(rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?")
_ZERO_OR_UNDERFLOW = _full_match_pattern(
    rf"[+-]?0++(?:\.0++)?[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{5,}}"
)

# Supported date formats as (pattern, year-month-day replacement) pairs. Group 1 captures the whole date.
_DATE_FORMATS = (
    (
        _full_match_pattern(
            r"(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
        ),
        "$1",
    ),
    (_full_match_pattern(r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})"), "$4-$2-$3"),
    (_full_match_pattern(r"(\d\d?)/(\d\d?)/(\d\d)"), "20$4-$2-$3"),
)

# Fast paths: these formats are parsed without a regex replacement, which costs several times as much as a match.
_BARE_COUNT = literal(r"^\d{1,9}\z")
_BARE_ISO_DATE = literal(r"^(?!0000)\d{4}-\d\d-\d\d\z")
_BARE_SHORT_DATE = literal(r"^\d\d/\d\d/\d\d\z")


def is_number(text: str) -> str:
    """Check whether the string is numeric: ASCII digits with an optional sign, fraction and exponent."""
    return f"({text} RLIKE {_NUMBER})"


def number(text: str, precision: int, scale: int) -> str:
    """Parse a decimal, rounding HALF_UP to ``scale`` places. Returns null on overflow."""
    parsed = f"try_cast(regexp_extract({text}, {_CASTABLE_NUMBER}, 1) AS DECIMAL({precision},{scale}))"
    return f"coalesce({parsed}, IF({text} RLIKE {_ZERO_OR_UNDERFLOW}, 0BD, NULL))"


def amount(text: str) -> str:
    """Parse a monetary amount as ``decimal(12,2)``, rounded to the nearest cent."""
    return number(text, 12, 2)


def whole_number(text: str) -> str:
    """Parse an integer, truncating toward zero. Returns null on 32-bit overflow."""
    without_fraction = f"regexp_replace({text}, {literal(rf'^([^.eE]*\d)\.\d++{WHITE_SPACE_PATTERN}*+\z')}, '$1')"
    truncated = f"try_cast({number(without_fraction, 38, 27)} AS INT)"
    return f"IF({text} RLIKE {_BARE_COUNT}, try_cast({text} AS INT), {truncated})"


def day(text: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy`` or ``M/d/yy`` (20yy) format."""
    rewrites = (
        f"WHEN {text} RLIKE {pattern} THEN regexp_replace({text}, {pattern}, '{iso}')"
        for pattern, iso in _DATE_FORMATS
    )
    reordered = f"concat('20', substr({text}, 7), '-', substr({text}, 1, 2), '-', substr({text}, 4, 2))"
    fast_paths = f"WHEN {text} RLIKE {_BARE_ISO_DATE} THEN {text} WHEN {text} RLIKE {_BARE_SHORT_DATE} THEN {reordered}"
    return f"try_cast(CASE {fast_paths} {' '.join(rewrites)} END AS DATE)"
