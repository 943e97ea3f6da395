"""Text normalization for comparison and grouping keys."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

# All precomposed accented Latin, Greek and Cyrillic letters are below this code point.
_ALPHABET_CODE_POINT_LIMIT = 0x2000


@cache
def _build_unaccent_map() -> dict[str, str]:
    """Map each lowercase letter that has an NFD decomposition to its base letter."""
    unaccent_map = {"ς": "σ"}
    for letter in map(chr, range(_ALPHABET_CODE_POINT_LIMIT)):
        base = unicodedata.normalize("NFD", letter)[0]
        if letter.islower() and base != letter:
            unaccent_map[letter] = base
    return unaccent_map


def comparison_key(text: Column) -> Column:
    """Build a comparison key that ignores case, accents and trailing spaces.

    Spark's accent-insensitive collations are too broad: they equate ``ß`` with ``ss`` and skip
    control characters. A plain string key also keeps hash joins and hash aggregation available.
    """
    unaccent_map = _build_unaccent_map()
    lowered = lower(rtrim(text))
    unaccented = translate(
        lowered, "".join(unaccent_map), "".join(unaccent_map.values())
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowered).otherwise(regexp_replace(unaccented, r"\p{Mn}", ""))


def normalize_enum_value(text: Column) -> Column:
    """Normalize text to the stored enum format: uppercase, without trailing spaces."""
    return upper(rtrim(text))


def distinct_terms(text: Column) -> Column:
    """Tokenize text into distinct lowercase terms, each a run of letters."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))


def size_label(size: Column) -> Column:
    """Normalize a size, e.g. ``148 cm`` to ``148CM``. Null or blank sizes become ``UNKNOWN``."""
    normalized = upper(replace(size, lit(" ")))
    return when(normalized != "", normalized).otherwise("UNKNOWN")


def phone_match_key(phone_number: Column) -> Column:
    """Extract the digits of a phone number; null for placeholders with no nonzero digit."""
    return when(phone_number.rlike("[1-9]"), regexp_replace(phone_number, "[^0-9]", ""))


def email_match_key(email: Column) -> Column:
    """Extract the lowercase local part of an email address (before ``@``); null if missing."""
    local_part = lower(trim(substring_index(email, "@", 1)))
    return when(email.contains("@") & (local_part != ""), local_part)
