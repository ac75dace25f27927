"""String splitting, trimming and numeric parsing. Invalid input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding covers U+0000 to U+0020 (control characters and space), but no other whitespace.
_PADDING_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_PADDING_PATTERN = r"[\x00-\x20]*+"

# Possessive quantifiers reject long invalid input without backtracking.
INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
PADDED_DECIMAL_PATTERN = f"{_PADDING_PATTERN}{_DECIMAL_PATTERN}{_PADDING_PATTERN}"


def split_fields(line: Column) -> Column:
    """Split on every comma, even inside quotes, and drop trailing empty fields."""
    return F.split(F.rtrim(line, F.lit(",")), ",")


def strip(text: Column) -> Column:
    """Trim only spaces and control characters (up to U+0020) from both ends."""
    return F.trim(text, F.lit(_PADDING_CHARS))


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it matches ``pattern`` and is in range, otherwise null."""
    return F.when(matches(text, pattern), text.try_cast(data_type))


def unquote(text: Column) -> Column:
    """Remove enclosing double quotes, if present, and unescape the doubled quotes inside them."""
    is_quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner_text = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        text
    )
