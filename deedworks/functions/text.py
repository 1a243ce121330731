"""String trimming and splitting. Whitespace always means Unicode whitespace."""

import re

from deedworks.functions.expressions import literal

# The characters with the Unicode White_Space property, and the equivalent regex.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"

_SINGLE_SPACED_PATTERN = literal(r"^\P{IsWhite_Space}++(?: \P{IsWhite_Space}++)*+\z")


def is_present(text: str) -> str:
    """Check whether the string is neither null nor empty. Never evaluates to null."""
    return f"({text} IS NOT NULL AND {text} <> '')"


def is_missing(text: str) -> str:
    """Check whether the string is null or empty."""
    return f"(NOT {is_present(text)})"


def default_if_empty(text: str, default: str | None) -> str:
    """Replace a null or empty string with the Python value ``default``."""
    return f"coalesce(nullif({text}, ''), {literal(default)})"


def trim(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def squeeze(text: str) -> str:
    """Trim and collapse whitespace to single spaces. Strings that are already normalised skip the replacement."""
    return f"IF({text} RLIKE {_SINGLE_SPACED_PATTERN}, {text}, trim(regexp_replace({text}, {literal(WHITE_SPACE_PATTERN + '+')}, ' ')))"


def pieces(text: str, separator: str) -> str:
    """Split the string on a literal separator, without trimming the parts."""
    return f"split({text}, {literal(re.escape(separator))})"


def count_parts(text: str, separator: str) -> str:
    """Count the delimited parts without splitting the string."""
    return f"((octet_length({text}) - octet_length(replace({text}, {literal(separator)}))) DIV {len(separator)} + 1)"


def trimmed_element_at(array: str, position: int) -> str:
    """Return the trimmed element at a 1-based position, or null if it is out of bounds."""
    return trim(f"get({array}, {position - 1})")


def split_list_items(text: str) -> str:
    """Split a list formatted as ``a, b, c`` into its trimmed, non-empty items."""
    return f"array_remove(transform({pieces(text, ', ')}, item -> {trim('item')}), '')"


def has_item_longer_than(text: str, length: int) -> str:
    """Check whether any list item is longer than ``length``. Short strings skip the split."""
    return f"(length({text}) > {length} AND exists({split_list_items(text)}, item -> length(item) > {length}))"


def snake_case(text: str) -> str:
    """Lowercase the string and replace spaces with underscores."""
    return f"replace(lower({text}), ' ', '_')"


def first_name(full_name: str) -> str:
    """Extract the first word of a full name."""
    return f"substring_index({squeeze(full_name)}, ' ', 1)"


def last_name(full_name: str) -> str:
    """Extract everything after the first word of a full name, or an empty string if it has only one word."""
    return f"regexp_replace({squeeze(full_name)}, '^[^ ]* ?', '')"
