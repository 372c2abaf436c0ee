"""String cleaning and parsing helpers. Invalid values become null and never fail a job."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import any_of, column

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
ERROR_TEXT_LIMIT = 500

CAMEL_WORD_START = r"(?s)(?<=[a-z0-9])(?=[A-Z])|(?<=.)(?=[A-Z][a-z])"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null.

    Unlike ``nullif``, this evaluates the input only once, even inside conditionals and lambdas.
    """
    return F.get(F.array_remove(F.array(text), ""), 0)


def clean(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return null_if_empty(trim_whitespace(text))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return F.coalesce(trim_whitespace(text) == "", F.lit(True))


def coalesce_text(text: Column | str, fallback: str) -> Column:
    return F.coalesce(text, F.lit(fallback))


def as_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def extract_decimal_text(text: Column | str) -> Column:
    """Return the trimmed string if it is a plain decimal number, otherwise null."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"), trimmed)


def as_number(text: Column | str) -> Column:
    """Parse a plain decimal number (no exponent) as a double."""
    return extract_decimal_text(text).cast("double")


def as_flag(text: Column | str) -> Column:
    """Parse "true", "1" or "yes" (case-insensitive) as true, otherwise false. Nulls stay null."""
    return F.lower(text).isin("true", "1", "yes")


def shortened(text: Column | str, limit: int = ERROR_TEXT_LIMIT) -> Column:
    """Truncate a string to at most ``limit`` characters, ending in an ellipsis if truncated."""
    truncated = F.concat(F.substring(text, 1, limit - 3), F.lit("..."))
    return F.when(F.length(text) > limit, truncated).otherwise(column(text))


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    text = column(text)
    return any_of(text.contains(substring) for substring in substrings)


def snake_case(name: Column | str) -> Column:
    """Convert camelCase to snake_case, keeping acronyms whole: XMLExportFlag -> xml_export_flag."""
    return F.lower(F.regexp_replace(name, CAMEL_WORD_START, "_"))


def render_template(template: str) -> Column:
    """Replace ``{column}`` placeholders with column values, rendering nulls as empty strings."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(F.col(name).cast("string"))
    return F.concat_ws("", *parts)
