"""Row-level validation predicates and the status labels derived from them."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    when,
)

from slopeledger.functions.payload import is_numeric_string, is_integer_string
from slopeledger.functions.text import normalize_enum_value
from slopeledger.schema import LONG, MONEY, Field

ACCEPTED = "accepted"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = ACCEPTED
) -> Column:
    """Return the label of the first true condition, or ``default``. Null counts as false."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels))


def is_accepted() -> Column:
    """Check whether a row's ``status`` indicates that it passed validation."""
    return col("status") == ACCEPTED


def is_not_in_enum(text: Column, allowed_values: Iterable[str]) -> Column:
    """Check whether text is not in ``allowed_values``, ignoring case and trailing spaces."""
    return ~normalize_enum_value(text).isin(*allowed_values)


def bounds_violation(value: Column, field: Field) -> Column:
    """Return ``too_long``, ``out_of_range`` or ``overflow`` if a value exceeds the field's limits.

    The value may be typed or a raw string. The result is null for values within the limits, and
    for those that cannot be checked: nulls and non-numeric text in a numeric field.
    """
    if field.max_length is not None:
        return when(length(value) > field.max_length, "too_long")
    if field.bounds is not None:
        in_range = value.try_cast(LONG).between(*field.bounds).eqNullSafe(True)
        return when(~in_range & is_integer_string(value.cast("string")), "out_of_range")
    return when(
        isnull(value.try_cast(MONEY)) & is_numeric_string(value.cast("string")),
        "overflow",
    )
