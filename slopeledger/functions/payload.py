"""Strict parsing of the JSON payloads uploaded by the back office.

Each ``parse_*`` function returns null for malformed input, so that a bad upload is reported
instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, IntegralType

from slopeledger.functions.text import normalize_enum_value
from slopeledger.schema import MONEY, TIME, Field

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
_NESTED_VALUE = r'"\s*:\s*[\[{]'
_BRACKET_OR_UNQUOTED_TEXT = r'[\[\]{}]|[^"\[\]{}]++'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE_OR_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_object(payload: Column) -> Column:
    """Parse a payload into a map of raw field values; null unless it is one valid JSON object.

    This works around two ``from_json`` behaviors. It reformats unquoted numbers (``5.50`` becomes
    ``5.5``, large values get an exponent), arrays and objects, so these are quoted first. It also
    ignores trailing content after the first value, so the object is wrapped in an array with a
    sentinel element that the parser must reach.
    """
    sentinel = xxhash64(payload).cast("string")

    def unwrap_if_valid(objects: Column) -> Column:
        return when(get(objects, 1)["seal"] == sentinel, get(objects, 0))

    def parse(text: Column) -> Column:
        quoted = regexp_replace(text, f"{_JSON_STRING}|{_JSON_NUMBER}", '"$1$2"')
        wrapped = concat(lit("["), quoted, lit(',{"seal":"'), sentinel, lit('"}]'))
        parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
        # Bind the parsed value to a lambda variable so it is evaluated once, not per reference.
        return transform(array(parsed), unwrap_if_valid)[0]

    # Validate nested values first, because quoting them would hide their syntax errors.
    is_valid_nested = payload.rlike(_NESTED_VALUE) & parse(payload).isNotNull()
    return parse(
        when(is_valid_nested, _stringify_nested_json(payload)).otherwise(payload)
    )


def _stringify_nested_json(payload: Column) -> Column:
    """Replace each nested array or object in a valid JSON object with a string of its raw text."""

    def make_state(depth: Column, offset: Column, splits: Column) -> Column:
        return struct(
            depth.alias("depth"), offset.alias("offset"), splits.alias("cuts")
        )

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        # A nested value starts where depth goes from 1 to 2 and ends just after it returns to 1.
        appended = array_append(state["cuts"], state["offset"] + 2 - depth)
        splits = when(depth + state["depth"] == 3, appended).otherwise(state["cuts"])
        return make_state(depth, state["offset"] + length(token), splits)

    def join_segments(state: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            end = coalesce(get(state["cuts"], index + 1), state["offset"])
            text = substring(payload, start + 1, end - start)
            quoted = btrim(to_json(array(text)), lit("[]"))
            return when(index % 2 == 1, quoted).otherwise(text)

        return array_join(transform(state["cuts"], render_segment), "")

    tokens = regexp_extract_all(
        payload, lit(f"{_JSON_STRING}|{_BRACKET_OR_UNQUOTED_TEXT}"), 0
    )
    return aggregate(
        tokens, make_state(lit(0), lit(0), lit([0])), scan_token, join_segments
    )


def is_integer_string(text: Column) -> Column:
    """Check whether text consists of digits with an optional leading minus sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_numeric_string(text: Column) -> Column:
    """Check whether text is an integer with an optional fractional part."""
    return text.rlike(_NUMBER_PATTERN)


def parse_value(text: Column, field: Field) -> Column:
    """Cast uploaded text to the field's type. Money is rounded half away from zero to cents."""
    if isinstance(field.type, IntegralType):
        return when(is_integer_string(text), text.try_cast(field.type))
    if isinstance(field.type, DecimalType):
        return when(is_numeric_string(text), text.try_cast(MONEY))
    if field.type == TIME:
        return when(text.rlike(_DATE_OR_TIMESTAMP_PATTERN), text.try_cast(TIME))
    return normalize_enum_value(text) if field.values else text
