"""Strict JSON parsing on top of Spark's variant type.

Spark's JSON readers coerce values and ignore trailing text. These expressions accept exactly
one RFC 8259 value and preserve its original types. SQL null represents a missing or unparseable
value; JSON ``null`` is treated as a regular value.
"""

import json
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exists,
    explode,
    greatest,
    is_variant_null,
    left,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

BEYOND_LIMITS = "beyond_limits"
# Limits of Spark's JSON parser.
MAX_DEPTH = 999
MAX_NUMBER = 1000
MAX_KEY = 50_000
MAX_STRING = 20_000_000
LIMITS_COMPLAINT = (
    f"JSON beyond the parser's limits of {MAX_DEPTH} levels, and of {MAX_NUMBER} characters in a "
    f"number, {MAX_KEY} in a key and {MAX_STRING} in a string"
)
STRING = r'(?s)"(?:[^"\\]++|\\.)*+"?'

NUMBERS_AS_ZEROS = bytes.maketrans(b"123456789.eE+-", b"0" * 14)


def with_document(
    rows: DataFrame, text: str = "body", fail_beyond_limits: bool = True
) -> DataFrame:
    """Parse the ``text`` column into a ``document`` column, which is null for invalid JSON.

    Input that exceeds the parser's limits may still be valid, so it fails the job by default. With
    ``fail_beyond_limits=False`` it yields null, and the caller must report those rows using
    ``parse_failure_reason``.

    Duplicate keys keep their last value. Spark only supports this through a session config that
    is read during plan optimization, so the config is left enabled.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append a sentinel: in "[<text>,<hash of text>]" the
    # hash is the second element only if the text is one complete value with no trailing content.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    document = when(is_single_value, try_variant_get("_sealed", "$[0]", "variant"))
    if fail_beyond_limits:
        error_message = concat(lit(f"{LIMITS_COMPLAINT}: "), left(text, lit(100)))
        document = document.when(
            _exceeds_parser_limits(text), raise_error(error_message)
        )
    # The generator blocks predicate pushdown, so each text is parsed only once.
    return (
        rows.withColumn("_sealed", wrapped)
        .withColumn("document", explode(array(document)))
        .drop("_sealed")
    )


def parse_failure_reason(text: str = "body") -> Column:
    """Return the reason ``text`` failed to parse: ``beyond_limits`` or ``bad_json``."""
    return when(_exceeds_parser_limits(text), BEYOND_LIMITS).otherwise("bad_json")


def load_objects(content: bytes) -> list[dict] | None:
    """Parse a small JSON array of objects in a Python task, as strictly as ``with_document``.

    Return None for any other input, or if it might exceed the parser's limits.
    """
    if len(content) > MAX_KEY or b"0" * MAX_NUMBER in content.translate(
        NUMBERS_AS_ZEROS
    ):
        return None
    try:
        # NaN and Infinity are not valid JSON; ``int`` raises on them.
        elements = json.loads(content.decode(), parse_constant=int)
    except (ValueError, RecursionError):
        return None
    if not isinstance(elements, list) or set(map(type, elements)) - {dict}:
        return None
    depth_upper_bound = content.count(b"[") + content.count(b"{") - len(elements) + 1
    return elements if depth_upper_bound < MAX_DEPTH else None


def get_field(value: str | Column, path: str) -> Column:
    """Return the value at a case-sensitive key or dot-separated path."""
    return try_variant_get(value, f"$.{path}", "variant")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of variants; return null for any other value."""
    return value.try_cast("map<string,variant>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants; return null for any other value."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    """Check for an object. Only objects cast to structs, and an empty struct copies no data."""
    return value.try_cast("struct<>").isNotNull()


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_boolean(value: Column) -> Column:
    return schema_of_variant(value) == "BOOLEAN"


def is_integer(value: Column) -> Column:
    """Check whether the value is a 64-bit integer written without a fraction or exponent."""
    return schema_of_variant(value) == "BIGINT"


def is_number(value: Column) -> Column:
    return schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def as_string(value: Column) -> Column:
    return when(is_string(value), value.cast("string"))


def as_integer(value: Column) -> Column:
    return when(is_integer(value), value.try_cast("bigint"))


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return (
        when(is_variant_null(value), "null")
        .when(is_object(value), "object")
        .when(as_array(value).isNotNull(), "array")
        .when(is_string(value), "string")
        .when(is_boolean(value), "boolean")
        .when(value.isNotNull(), "number")
    )


def is_empty(value: Column) -> Column:
    """Check whether the value is ``[]``, ``{}``, ``""``, ``null``, ``false`` or zero."""
    has_element = try_variant_get(value, "$[0]", "variant").isNotNull()
    return ~has_element & to_json(value).isin(
        "[]", "{}", '""', "null", "false", "0", "0.0", "-0.0"
    )


def contains(value: Column, pattern: object) -> Column:
    """Return true if the value contains ``pattern``, a decoded JSON value; otherwise false or null.

    Containment is recursive. Objects must contain every field of the pattern. For arrays, every
    pattern element must be contained in some element of the value. Scalars must be equal.
    """
    if isinstance(pattern, dict):
        members = as_object(value)
        conditions = [
            contains(try_element_at(members, lit(key)), subpattern)
            for key, subpattern in pattern.items()
        ]
        return reduce(and_, conditions) if conditions else members.isNotNull()
    if isinstance(pattern, list):
        elements = as_array(value)
        conditions = [_any_contains(elements, subpattern) for subpattern in pattern]
        return reduce(and_, conditions) if conditions else elements.isNotNull()
    if pattern is None:
        return is_variant_null(value)
    if isinstance(pattern, str):
        return as_string(value) == pattern
    if isinstance(pattern, bool):
        return is_boolean(value) & (value.try_cast("boolean") == pattern)
    return is_number(value) & _equals_number(value, Decimal(str(pattern)))


def _exceeds_parser_limits(text: str) -> Column:
    """Check whether text that failed to parse exceeds a limit and is not obviously truncated."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    without_strings = regexp_replace(text, STRING, " ")
    brackets = regexp_extract_all(without_strings, lit(r"[\[\]{}]"), 0)
    strings = regexp_extract_all(text, lit(rf"{STRING}\s*+:?"), 0)
    exceeds_length_limit = (
        (length(text) > MAX_STRING)
        | without_strings.rlike(rf"(?<![0-9.eE+-])[0-9.eE+-]{{{MAX_NUMBER + 1}}}")
        | exists(strings, lambda key: key.endswith(":") & (length(key) > MAX_KEY))
    )
    return (length(text) > MAX_NUMBER) & aggregate(
        brackets,
        lit([0, 0]).cast("array<int>"),
        track_depth,
        lambda depths: (depths[0] == 0)
        & ((depths[1] > MAX_DEPTH) | exceeds_length_limit),
    )


def _any_contains(elements: Column, pattern: object) -> Column:
    return exists(elements, lambda element: contains(element, pattern))


def _equals_number(value: Column, number: Decimal) -> Column:
    """Compare as double for range, and as decimal to distinguish integers that share a double."""
    decimal_type = "decimal(38,10)"
    decimals_match = value.try_cast(decimal_type).eqNullSafe(
        lit(str(number)).try_cast(decimal_type)
    )
    return (value.try_cast("double") == float(number)) & decimals_match
