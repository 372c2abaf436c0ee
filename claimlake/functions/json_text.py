"""Strict JSON parsing and serialization.

Spark's parsers are lenient in two ways that would alter stored data: they ignore trailing content
after the first value, and they normalize numeric literals (``2.10`` becomes ``2.1``). The
functions here guard against both.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import column, let, build_struct
from claimlake.functions.text import contains_any
from claimlake.functions.times import ISO_FORMAT

WRITE_OPTIONS = {"timestampFormat": ISO_FORMAT, "timeZone": "UTC"}

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_NEXT_FLOAT = (
    rf'\G((?:"{_STRING_BODY}"|[^"\d-]++|(?!-0){_INTEGER}(?![.eE]))*+)'
    rf"({_INTEGER}(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
# Numbers that may not round-trip unchanged: negative zero, or those with an exponent, a trailing
# zero or many digits.
_LOSSY_NUMBER = (
    r"(?:-0|\d(?=[.eE])(?:\.(?:\d*0|000\d++|\d{9,}+|(?<=\d{8}\.)\d++)|[eE][+-]?\d++))"
    r"(?:\s|\\[nrt])*+[,}\]]"
)


def _wrap_in_json_array(text: Column) -> Column:
    """Wrap text as the first of three array elements to detect partial or trailing content."""
    return F.concat(F.lit("["), text, F.lit(",null,null]"))


def parse_wrapped_json(text: Column | str, ddl: str) -> Column:
    """Wrap and parse JSON as an array of ``ddl``; ``sole_value`` completes the strict parse."""
    return F.from_json(
        _wrap_in_json_array(column(text)), f"array<{ddl}>", _STRICT_PARSE_OPTIONS
    )


def sole_value(listed: Column) -> Column:
    """Unwrap ``parse_wrapped_json`` output; null unless the input was exactly one valid value."""
    return F.when((F.size(listed) == 3) & F.get(listed, 2).isNull(), F.get(listed, 0))


def parse_json_strict(text: Column | str, ddl: str) -> Column:
    """Parse JSON as type ``ddl``; return null unless it is exactly one value of that type."""
    return let(parse_wrapped_json(text, ddl), sole_value)


def may_contain_lossy_number(text: Column | str) -> Column:
    """Check whether JSON text may contain a number that would not round-trip unchanged."""
    return column(text).rlike(_LOSSY_NUMBER)


def quote_floats(text: Column | str) -> Column:
    """Quote every JSON number that has a fraction or an exponent."""
    return F.regexp_replace(text, _NEXT_FLOAT, '$1"$2"')


def preserve_number_literals(text: Column | str) -> Column:
    """Quote JSON numbers as needed to preserve their formatting when parsed as strings."""
    return F.when(may_contain_lossy_number(text), quote_floats(text)).otherwise(
        column(text)
    )


def may_contain_keywords(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether JSON keys or strings may contain a keyword, with no false negatives.

    This cheap prefilter avoids parsing most rows. Keywords must not contain quotes, slashes or
    control characters, so only a Unicode escape could hide one, and such text always passes.
    """
    return contains_any(text, [*keywords, "\\u"])


def parse_json_variant(
    text: Column | str, transform: Callable[[Column], Column] = column
) -> Column:
    """Parse arbitrary JSON as a variant; return null if it is malformed or has duplicate keys.

    ``transform`` derives the result from the variant and may reference it any number of times.
    """

    def unwrap(wrapped: Column) -> Column:
        is_single_value = (F.size(wrapped) == 3) & F.is_variant_null(F.get(wrapped, 2))
        return F.when(is_single_value, transform(F.get(wrapped, 0)))

    return let(
        F.try_parse_json(_wrap_in_json_array(column(text))).cast("array<variant>"),
        unwrap,
    )


def deduplicate_pairs(pairs: Column) -> Column:
    """Deduplicate (name, content) pairs by name, keeping the last occurrence, and sort by name."""

    def keep_first_by_name(reversed_pairs: Column) -> Column:
        names = reversed_pairs["name"]
        return F.filter(
            reversed_pairs,
            lambda pair, index: F.array_position(names, pair["name"]) == index + 1,
        )

    return F.sort_array(let(F.reverse(pairs), keep_first_by_name))


def map_to_pairs(entries: Column | str) -> Column:
    """Convert a string map to an array of (name, content) pairs."""
    return F.map_entries(entries).cast("array<struct<name:string,content:string>>")


def parse_json_map(text: Column | str) -> Column:
    """Parse a JSON object's top-level fields into a string map."""
    return parse_json_strict(text, "map<string,string>")


def parse_json_pairs(text: Column | str) -> Column:
    """Parse a JSON object's top-level fields into (name, content) string pairs, sorted by name."""
    return deduplicate_pairs(map_to_pairs(parse_json_map(text)))


def blank_string_values(text: Column | str) -> Column:
    """Replace every JSON string value with an empty string, preserving keys and structure."""
    return F.regexp_replace(
        text, rf'"(?:({_STRING_BODY})"(?=\s*+:)|{_STRING_BODY}")', '"$1"'
    )


def _quote_json_string(text: Column) -> Column:
    return let(
        F.to_json(F.array(text)), lambda json: F.substring(json, 2, F.length(json) - 2)
    )


def _restore_json_value(content: Column, emptied: Column) -> Column:
    """Rebuild a value's JSON, using its ``blank_string_values`` counterpart to detect strings."""
    return F.when(emptied == "", _quote_json_string(content)).otherwise(
        F.coalesce(content, F.lit("null"))
    )


def _serialize_variants(variants: Column) -> Column:
    return F.transform_values(variants, lambda _, value: F.to_json(value))


def parse_json_members(text: Column | str) -> Column:
    """Parse a JSON object into a map of top-level keys to JSON-encoded values.

    Duplicate keys are allowed at any depth, and the last value takes precedence.
    """

    def build_member(pair: Column, blanked_pair: Column) -> Column:
        return build_struct(
            name=pair["name"],
            value=_restore_json_value(pair["content"], blanked_pair["content"]),
        )

    fallback_entries = F.zip_with(
        parse_json_pairs(text),
        parse_json_pairs(blank_string_values(text)),
        build_member,
    )
    variants = parse_json_variant(text).try_cast("map<string,variant>")
    return F.coalesce(
        _serialize_variants(variants), F.map_from_entries(fallback_entries)
    )


def parse_json_elements(text: Column | str) -> Column:
    """Split a JSON array into JSON-encoded elements; return null for non-array input."""
    elements, blanked_elements = (
        parse_json_strict(source, "array<string>")
        for source in (column(text), blank_string_values(text))
    )
    return F.zip_with(elements, blanked_elements, _restore_json_value)


def build_json_object(members: Column) -> Column:
    """Serialize a map in the ``parse_json_members`` format as a JSON object."""
    fields = F.transform(
        F.map_entries(members),
        lambda pair: F.concat(_quote_json_string(pair.key), F.lit(":"), pair.value),
    )
    return F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))


def to_json(value: Column | str) -> Column:
    """Serialize a value to JSON with full-precision UTC timestamps."""
    return F.to_json(value, WRITE_OPTIONS)


def upsert_json_fields(members: Column, **updates: Column) -> Column:
    """Upsert fields into ``members`` and serialize to JSON, leaving other fields unchanged."""
    unchanged = F.map_filter(members, lambda name, _: ~name.isin(*updates))
    updated = F.parse_json(to_json(build_struct(**updates))).cast("map<string,variant>")
    return build_json_object(F.map_concat(unchanged, _serialize_variants(updated)))
