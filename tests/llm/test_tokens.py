"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import hashlib
import json
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slopeledger.llm import bpe, queries, token_counts
from slopeledger.llm.bpe_trie import TrieEncoder, iter_trie_branches
from slopeledger.llm.chunks import resolve_tokenizer_path
from tests.llm import corpora
from tests.support.tables import collect_sorted_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

text_fragments = st.sampled_from(
    [*" \t\n\xa0\u3000▁'.?<", "  ", "'s", "Été", "ß", "<|endoftext|>"]
)
text_batches = st.lists(
    st.lists(text_fragments | st.text(max_size=4)).map("".join), min_size=1
)
deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_trie_shares_nodes_for_common_prefixes():
    branches = iter_trie_branches(["a", "tea", "team", "ten"])

    assert list(branches) == [(0, "a"), (0, "tea"), (3, "team"), (2, "ten")]


@pytest.mark.parametrize("seed", range(25))
def test_trie_encoder_matches_naive_bpe(seed):
    rng = Random(seed)
    vocabulary, merges = {"a": 0, "b": 1}, []
    while len(merges) < 14:
        left, right = rng.choices(
            [token for token in vocabulary if len(token) < 4], k=2
        )
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))

    def encode_naive(word: str) -> bytes:
        tokens = list(word)
        while mergeable_pairs := set(pairwise(tokens)).intersection(merges):
            index = list(pairwise(tokens)).index(min(mergeable_pairs, key=merges.index))
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return packed([vocabulary[token] for token in tokens])

    words = sorted(
        "".join(letters) for size in range(10) for letters in product("ab", repeat=size)
    )
    assert list(TrieEncoder(vocabulary, merges).encode(words)) == [
        encode_naive(word) for word in words
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
def test_encoding_arbitrary_text_matches_reference(name):
    codec = bpe.BpeCodec(bpe.read_tokenizer_definition(resolve_tokenizer_path(name)))
    tokenizer = load_reference_tokenizer(name)

    @deterministic_settings
    @given(text_batches)
    def check(texts):
        expected = [
            packed(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert codec.encode([text.encode() for text in texts]) == expected

    check()


def test_document_encoding_matches_reference_and_round_trips(spark, corpus):
    encodings = load_reference_tokenizer(BYTE_LEVEL).encode_batch(
        [*corpus.texts.values()], add_special_tokens=False
    )

    assert collect_sorted_rows(queries.encoded_and_decoded(spark, corpus.folder)) == [
        (doc_id, len(encoding), sha256(packed(encoding.ids)), sha256(text.encode()))
        for (doc_id, text), encoding in zip(corpus.texts.items(), encodings)
    ]


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = Random(4)
    tokenizer = load_reference_tokenizer(BYTE_LEVEL)
    id_lists = [
        [rng.randrange(upper_bound) for _ in range(9)]
        for upper_bound in [256, 60_000] * 20
    ] + [[50_256]]
    rows = [(-1, None), *enumerate(map(packed, id_lists))]

    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    decoded_df = bpe.decode(encoded_df, resolve_tokenizer_path(BYTE_LEVEL))

    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_sorted_rows(decoded_df) == [(-1, ""), *enumerate(expected)]


def test_rejects_unsupported_pre_tokenizer_config(tmp_path):
    config = json.loads(resolve_tokenizer_path(BYTE_LEVEL).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))

    with pytest.raises(ValueError, match="not supported"):
        bpe.read_tokenizer_definition(tmp_path / "other.json")


def test_per_word_token_count_matches_full_text_encoding():
    model_bytes = resolve_tokenizer_path(PIECES).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_bytes)
    count_tokens = token_counts.counter_for("sentencepiece", model_bytes)

    @deterministic_settings
    @given(text_batches)
    def check(texts):
        assert count_tokens([text.encode() for text in texts]) == [
            *map(len, processor.encode(texts))
        ]

    check()


def test_document_token_counts_match_reference(spark, corpus):
    processor = SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECES)))
    counts = [len(processor.encode(text)) for text in corpus.texts.values()]

    assert collect_sorted_rows(queries.document_token_counts(spark, corpus.folder)) == [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(corpus.texts.items(), counts)
    ]


def test_cache_appends_only_distinct_misses_and_is_keyed_by_tokenizer(spark, output):
    def get_token_counts(tokenizer_name: str, *texts: str | None) -> list[int]:
        documents_df = corpora.table(spark, dict(enumerate(texts)))
        counts_df = token_counts.count_tokens(
            documents_df, resolve_tokenizer_path(tokenizer_name), output.path
        )
        return [count for *_, count in collect_sorted_rows(counts_df)]

    assert get_token_counts(PIECES, "the end", "the end", None, "") == [2, 2, 0, 0]
    assert get_token_counts(PIECES, "1234", "the end") == [5, 2]
    assert get_token_counts(PIECES, "the end", "1234") == [2, 5]
    assert get_token_counts(BYTE_LEVEL, "1234") == [2]
    assert [version.read("counts").count() for version in output.versions()] == [
        2,
        1,
        1,
    ]
