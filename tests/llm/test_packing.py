import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from slopeledger.llm import packing, queries
from slopeledger.llm.bin_evolution import Island, bin_count_lower_bound
from slopeledger.llm.chunks import resolve_tokenizer_path
from tests.llm import corpora
from tests.support.tables import collect_sorted_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def check_contiguous_fills(packed_df) -> list[int]:
    """Assert that pieces are contiguous from offset 0 and return each sequence's token count."""
    fills = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return list(fills.values())


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate length triplets that each fill a bin of 1,000 exactly, a hard case for best fit."""
    rng = np.random.default_rng(5)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def test_packs_each_token_once_with_near_optimal_sequence_count(spark, corpus):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    encodings = tokenizer.encode_batch(
        [*corpus.texts.values()], add_special_tokens=False
    )
    expected = []
    for doc_id, encoding in zip(corpus.texts, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids))
            )

    packed_df = queries.packed_sequences(spark, corpus.folder)

    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    fills = check_contiguous_fills(packed_df)
    assert max(fills, default=0) <= 2048 and len(fills) <= 1.002 * sum(fills) / 2048 + 1


def test_lower_bound_accounts_for_items_that_cannot_share_a_bin():
    cases = ([], [5, 5], [6, 6, 6], [7, 7, 4, 4, 4])

    assert [bin_count_lower_bound(np.array(items), 10) for items in cases] == [
        0,
        1,
        3,
        4,
    ]


def test_evolution_produces_valid_packings_and_beats_best_fit():
    lengths = generate_triplet_lengths(40)
    island = Island(lengths, 1000, np.random.default_rng(0))
    initial_population = island.founders(6)

    final_population = island.evolve(initial_population, 6, 300)

    for assignment in [
        *final_population,
        island.cross(initial_population[0], initial_population[-1]),
    ]:
        fills = np.bincount(assignment, lengths)
        assert 0 < fills.min() and fills.max() <= 1000
    assert final_population[0].max() < min(
        assignment.max() for assignment in initial_population
    )


def test_island_search_beats_best_fit_regardless_of_partitioning(spark):
    rows = [
        (doc_id, 0, int(length))
        for doc_id, length in enumerate(generate_triplet_lengths(80))
    ]
    pieces_df = spark.createDataFrame(rows, ["doc_id", "piece", "length"])
    config = packing.SearchConfig(pool_size=120, epochs=2)

    evolved_df = packing.pack_pieces(pieces_df, 1000, config)
    baseline_df = packing.pack_pieces(
        pieces_df, 1000, replace(config, population=1, epochs=1, children=0)
    )

    assert max(check_contiguous_fills(evolved_df)) <= 1000
    assert len(check_contiguous_fills(evolved_df)) < len(
        check_contiguous_fills(baseline_df)
    )
    assert collect_sorted_rows(
        packing.pack_pieces(pieces_df.repartition(3), 1000, config)
    ) == collect_sorted_rows(evolved_df)
    with pytest.raises(ValueError, match="1 to 300 tokens"):
        packing.pack_pieces(pieces_df, 300)


def test_assembled_sequences_preserve_token_order(spark):
    documents_df = corpora.table(spark, {1: "a b c d e", 2: None, 3: "a b c"})
    a, b, c, d, e = (
        Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
        .encode("a b c d e")
        .ids
    )

    pieces_df = packing.split_into_pieces(
        documents_df, resolve_tokenizer_path(TOKENIZER_FILE), 4
    )
    sequences = collect_sorted_rows(
        packing.assemble_sequences(packing.pack_pieces(pieces_df, 4)),
        "doc_ids",
        "offsets",
        "ids",
    )

    assert [(*row[:2], np.frombuffer(row[2], "<u4").tolist()) for row in sequences] == [
        ([1], [0], [a, b, c, d]),
        ([1, 2], [0, 2], [e, 0, 0]),
        ([3], [0], [a, b, c, 0]),
    ]
