"""Tests for the column functions. All inputs are synthetic, and some are deliberately malformed."""

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from slopeledger.functions import money, payload, text
from slopeledger.schema import EQUIPMENT, PAYMENTS

few_examples_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def applied(spark, column_func, inputs) -> dict:
    """Apply a column function to each input string and return an input-to-result mapping."""
    df = spark.createDataFrame([(value,) for value in inputs], "value string").coalesce(
        1
    )
    return dict(df.select("value", column_func(col("value"))).collect())


def test_parse_object_returns_null_unless_input_is_one_valid_json_object(spark):
    invalid_payloads = [
        *(None, "", " ", "null", "7", '"a"', "[]", '[{"a": 1}]', "see attachment"),
        *(
            '{"a": 1',
            '{"a": 1,}',
            "{'a': 1}",
            "{1: 2}",
            '{"a": 007}',
            '{"a": NaN}',
            '{"a": 1.}',
        ),
        *('{"a": 1} x', '{"a": 1}{}', '{"a": 1},{}', '{"a": 1}]', '{},{"seal": "1"}]'),
        *('{"a": "\n"}', '{"a": [1,]}', '{"a": [1}}'),
    ]

    assert applied(spark, payload.parse_object, invalid_payloads) == dict.fromkeys(
        invalid_payloads
    )


def test_parse_object_preserves_value_formatting(spark):
    long_text = "\\n" * 50_000
    expected = {
        " {}\n": {},
        '{"a": 5.50, "b": 1e3 , "c": 100000000.0}': {
            "a": "5.50",
            "b": "1e3",
            "c": "100000000.0",
        },
        '{"a": null, "A": true, "b": "1, 2}\\\\"}': {
            "a": None,
            "A": "true",
            "b": "1, 2}\\",
        },
        '{"a":[1.50, {"é": "]\\""}],"b": {} }': {
            "a": '[1.50, {"é": "]\\""}]',
            "b": "{}",
        },
        f'{{"a": "{long_text}"}}': {"a": "\n" * 50_000},
    }

    assert applied(spark, payload.parse_object, expected) == expected


@few_examples_settings
@given(
    st.lists(
        st.dictionaries(st.text(), st.none() | st.text() | st.integers()), min_size=25
    )
)
def test_parse_object_round_trips_flat_objects(spark, objects):
    expected = {
        json.dumps(fields, ensure_ascii=ensure_ascii): {
            name: None if value is None else str(value)
            for name, value in fields.items()
        }
        for fields in objects
        for ensure_ascii in (True, False)
    }

    assert applied(spark, payload.parse_object, expected) == expected


def test_parse_value_requires_strict_number_and_timestamp_formats(spark):
    cases = {
        EQUIPMENT.field("stock"): {"007": 7, "-0": 0}
        | dict.fromkeys(["1.0", "+1", " 1", "1\n", "1e2", "٣", "9" * 20]),
        PAYMENTS.field("amount"): {"-0.005": Decimal("-0.01"), "0.00499": 0, "3": 3}
        | dict.fromkeys([".5", "5.", "1,5", "99999999.995", "9" * 50]),
        PAYMENTS.field("payment_date"): {
            "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)
        }
        | dict.fromkeys(
            ["2023-02-29", "2024-1-02", "0000-01-01", "2024-01-02 23:59:60"]
        ),
    }

    for field, expected in cases.items():
        assert (
            applied(spark, partial(payload.parse_value, field=field), expected)
            == expected
        )


def test_comparison_key_ignores_only_case_accents_and_trailing_spaces(spark):
    equivalent_groups = [
        ["rene", "RENÉ  ", "rene\u0301"],
        ["еж", "ЁЖ"],
        ["οδος", "ΟΔΌΣ", "οδοσ"],
        ["i", "İ"],
    ]
    distinct_values = [" rene", "re.ne", "rene\t", "re\u200bne", "strasse", "straße"]

    keys = applied(spark, text.comparison_key, sum(equivalent_groups, distinct_values))

    assert all(
        len({keys[variant] for variant in group}) == 1 for group in equivalent_groups
    )
    assert len(set(keys.values())) == len(equivalent_groups) + len(distinct_values)


@few_examples_settings
@given(
    st.lists(
        st.tuples(st.integers(1, 10**12), st.integers(-(10**12), 10**12)), min_size=25
    )
)
def test_percent_change_is_rounded_once_and_half_away_from_zero(spark, pairs):
    pairs = [*pairs, (20_000, 20_001), (20_000, 19_999), (10**10 + 1, 10**10 + 500_001)]
    df = spark.createDataFrame(pairs, "before long, after long").coalesce(1)

    changes = df.select(money.percent_change(col("before"), col("after"))).collect()

    exact_changes = [Decimal(after - before) * 100 / before for before, after in pairs]
    assert changes == [
        (value.quantize(Decimal("0.01"), ROUND_HALF_UP),) for value in exact_changes
    ]
