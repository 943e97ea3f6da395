from collections import Counter

import numpy as np

from slopeledger.llm import census
from tests.support.tables import collect_sorted_rows


def test_map_with_key_counts_provides_document_frequency_of_each_key(spread_out):
    def extract_keys(texts):
        numbers = np.array([text.split() for text in texts]).astype(np.uint64)
        return numbers.ravel() * np.uint64(0x9E3779B97F4A7C15), np.arange(
            len(texts)
        ).repeat(3)

    def look_up_counts(key_counts, rows):
        return (
            (doc_id, key_counts.look_up(extract_keys([text])[0])[0].tolist())
            for doc_id, text in rows
        )

    keys_per_doc = [(1, 10_000 + n // 7, 20_000 + n) for n in range(3000)]
    rows = [(n, b"%d %d %d" % keys) for n, keys in enumerate(keys_per_doc)]
    texts = spread_out.createDataFrame(rows, "number long, text binary")

    result = census.map_with_key_counts(
        texts, extract_keys, 5, look_up_counts, "number long, holders array<int>"
    )

    expected_counts = Counter(key for keys in keys_per_doc for key in keys)
    assert collect_sorted_rows(result) == [
        (n, [expected_counts[key] for key in keys])
        for n, keys in enumerate(keys_per_doc)
    ]


def test_block_count_balances_task_size_and_shuffle_message_size():
    words_in_100_tb = 1e14 / 6

    num_blocks = census.compute_block_count(words_in_100_tb)

    assert words_in_100_tb / num_blocks < 2e7 and words_in_100_tb / num_blocks**2 > 15
