import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopeledger.llm import queries, substring_dedup
from slopeledger.llm.suffix_array import find_min_window_owners, build_suffix_array
from tests.llm import by_hand, corpora
from tests.support.tables import collect_sorted_rows


def generate_overlapping_excerpts(
    rng: Random, count: int, min_length: int
) -> list[str]:
    """Generate overlapping, slightly mutated excerpts of one random text over a small alphabet."""
    base_text = "".join(rng.choices("aab\0", k=min_length + 200))
    starts = rng.choices(range(100), k=count)
    excerpts = [
        list(base_text[start : start + min_length + rng.randrange(90)])
        for start in starts
    ]
    for chars in excerpts:
        chars[rng.randrange(len(chars))] = "b"
    return ["".join(chars) for chars in excerpts]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2), max_size=20), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(pattern, repeats):
    symbols = pattern * repeats

    order = build_suffix_array(np.array(symbols, int)).tolist()

    assert order == sorted(range(len(symbols)), key=lambda start: symbols[start:])


def test_suffix_array_sorts_long_single_symbol_run_in_linear_time():
    assert np.array_equal(
        build_suffix_array(np.zeros(200_000, int)), np.arange(200_000)[::-1]
    )


@pytest.mark.parametrize("length", [1, 3, 8, 31, 50, 120])
def test_finds_min_owner_among_identical_windows(length):
    rng = Random(length)
    for _ in range(30):
        passages = [
            text.encode() for text in generate_overlapping_excerpts(rng, 6, length)
        ]
        owners = rng.choices(range(-4, 5), k=6)
        windows = [
            [p[start : start + length] for start in range(len(p) - length + 1)]
            for p in passages
        ]

        actual = find_min_window_owners(passages, owners, length)

        assert [min_owners.tolist() for min_owners in actual] == [
            [
                min(
                    owner
                    for owner, owner_windows in zip(owners, windows)
                    if window in owner_windows
                )
                for window in passage_windows
            ]
            for passage_windows in windows
        ]


def test_removed_bytes_match_brute_force(spark, corpus):
    expected = by_hand.remove_duplicate_substrings(corpus.texts)

    assert collect_sorted_rows(queries.removed_repeats(spark, corpus.folder)) == [
        (*counts, hashlib.sha256(retained_bytes).hexdigest())
        for *counts, retained_bytes in expected
    ]


def test_tuning_parameters_do_not_change_results(spread_out):
    texts = dict(enumerate(generate_overlapping_excerpts(Random(7), 40, 15)))

    deduplicated_df = substring_dedup.remove_duplicate_spans(
        corpora.table(spread_out, texts), 20, crowd=6, stretch=17
    )

    assert collect_sorted_rows(deduplicated_df) == by_hand.remove_duplicate_substrings(
        texts, 20
    )


def test_deduplication_preserves_valid_utf8_and_unaffected_documents(spark):
    rows = [
        (1, "0123456789é", 0),
        (2, "x0123456789è!", 0),
        (3, "0123456789", 0),
        (4, None, None),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id int, text string, n_chars long")

    deduplicated_df = substring_dedup.deduplicate_substrings(documents_df, 10)

    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == [rows[0], (2, "x!", 2), rows[3]]
