"""Strict parsers for block explorer responses. Malformed input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    conv,
    explode_outer,
    format_string,
    from_json,
    get,
    lit,
    schema_of_variant,
    substr,
    when,
    xxhash64,
)

BIGINT_DIGITS = 18

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches, including trailing newlines. False for null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column, max_digits: int) -> Column:
    """Check whether the string consists of 1 to `max_digits` ASCII digits."""
    return full_match(text, f"[0-9]{{1,{max_digits}}}")


def is_address(text: Column) -> Column:
    """Check whether the string is `0x` followed by 40 lowercase hex digits."""
    return full_match(text, "0x[0-9a-f]{40}")


def is_hash(text: Column) -> Column:
    """Check whether the string is `0x` followed by 64 lowercase hex digits."""
    return full_match(text, "0x[0-9a-f]{64}")


def whole_number(text: Column) -> Column:
    """Parse a string of decimal digits as a bigint."""
    return when(is_digits(text, BIGINT_DIGITS), text.try_cast("bigint"))


def hex_number(text: Column) -> Column:
    """Parse a `0x`-prefixed string of up to 15 hex digits as a bigint."""
    number = conv(substr(text, lit(3)), 16, 10).try_cast("bigint")
    return when(full_match(text, "0x[0-9a-fA-F]{1,15}"), number)


def once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row. Must be used as a top-level column.

    The optimizer inlines ordinary expressions into downstream filters, but not generators.
    """
    return explode_outer(array(expr))


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse the JSON fields declared in `schema`. Missing or mistyped fields are null.

    If a key is duplicated, its last value is used.
    """
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_strict(text: Column, schema: str) -> Column:
    """Like `parse_json_fields`, but return null unless the text is exactly one complete object.

    Spark's parser ignores trailing content and continues past malformed fields. To validate input
    of any size, the text is first wrapped in an array whose second element holds its checksum.
    The checksum is parsed at that index only if the text is a single well-formed object.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, format_string(',{"text_checksum":%d}]', checksum))
    sentinel = get(
        parse_json_fields(wrapped, "array<struct<text_checksum: bigint>>"), 1
    )
    return when(sentinel["text_checksum"] == checksum, parse_json_fields(text, schema))


def get_string_field(document: Column, name: str) -> Column:
    """Return the value of a variant field if it is a string, otherwise null."""
    field = document[name]
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))
